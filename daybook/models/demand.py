"""Per-title demand forecasting.

The forecast is the title's share of all sales times the expected volume. The share is a fitted
linear combination of its recent and long-run shares. The volume is a recency-weighted median of
weekly sales, so that one seasonal peak or doubled day is not projected forward.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    zeroifnull,
)

from daybook.frames import collect_bounded, materialize_control_table
from daybook.functions.logic import total
from daybook.models.fitting import LinearModel, fit_least_squares, held_out_cutoff
from daybook.schemas import DAY
from daybook.workspace import materialize

# Feature name -> (source column, exponential decay half-life in days).
_SIGNALS = {
    "recent_lines": ("lines", 7),
    "usual_lines": ("lines", 28),
    "usual_units": ("units", 28),
}
_EQUAL_WEIGHT_MODEL = LinearModel(dict.fromkeys(_SIGNALS, 1 / len(_SIGNALS)))
# Half-life for downweighting older weeks in the volume estimate and older periods in training.
_LOOKBACK_DAYS = 56


def forecast_demand(
    orders: DataFrame, cutoff: date | None = None, horizon: int = 14
) -> DataFrame:
    """Forecast unit sales for the ``horizon`` days after ``cutoff`` from the history up to it.

    The model is trained on every earlier period of that length.

    By default the latest days are held out, so the forecast and ``baseline_units`` (the previous
    period) can be evaluated against ``actual_units``. Pass the latest day to forecast the future.
    """
    cutoff = cutoff or held_out_cutoff(orders, horizon)
    daily_sales = materialize(
        orders.filter("qty > 0 AND ext > 0 AND isbn IS NOT NULL")
        .groupBy("isbn", DAY)
        .agg(F.sum("qty").alias("units"), count("*").alias("lines")),
        "daily-sales",
    )
    history = daily_sales.filter(col(DAY) <= cutoff)
    volume, units_per_line = _estimate_volume(history, cutoff, horizon)

    features = _normalize_to_volume(
        _build_title_period_features(daily_sales, cutoff, horizon), volume
    )
    recency = F.pow(0.5, col("periods_back") * horizon / _LOOKBACK_DAYS)
    # Variance is roughly proportional to sales; inverse weighting stops best sellers dominating.
    weight = recency / (1 + _EQUAL_WEIGHT_MODEL.value())
    examples = features.filter("periods_back > 0").withColumn("weight", weight)
    model = fit_least_squares(examples, _EQUAL_WEIGHT_MODEL)

    # The median minimises absolute error; for lumpy demand it is about half a line below the mean.
    forecast = F.round(greatest(model.value() - units_per_line / 2, lit(0.0)), 3)
    return features.filter("periods_back = 0").select(
        "isbn", "baseline_units", "actual_units", forecast.alias("forecast_units")
    )


def _estimate_volume(
    history: DataFrame, cutoff: date, horizon: int
) -> tuple[float, float]:
    """Return the expected total units over the horizon and the mean units per order line."""
    daily_totals = collect_bounded(
        history.groupBy(DAY).agg(F.sum("units"), F.sum("lines")), "business days"
    )
    if not daily_totals:
        return 0.0, 0.0
    units_by_age = {(cutoff - day).days: units for day, units, _ in daily_totals}
    units = [units_by_age.get(age, 0) for age in range(max(units_by_age) + 1)]
    weeks = {age: units[age : age + 7] for age in range(0, max(len(units) - 6, 1), 7)}
    means, weights = zip(
        *sorted(
            (sum(week) / len(week), 0.5 ** (age / _LOOKBACK_DAYS))
            for age, week in weeks.items()
        )
    )
    median_index = sum(
        cumulative < sum(weights) / 2 for cumulative in accumulate(weights)
    )
    return means[median_index] * horizon, sum(units_by_age.values()) / sum(
        lines for _, _, lines in daily_totals
    )


def _build_title_period_features(
    daily_sales: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Compute features, baseline units and actual units per title and period since its first sale.

    Each row is as of ``periods_back`` periods before the cutoff. The baseline covers the period
    ending then, and the actuals cover the next one.
    """
    age = datediff(lit(cutoff), DAY)
    period = col("period")
    origin = col("periods_back")
    period_sums = (
        F.sum(col(measure) * F.pow(0.5, pmod(age, horizon) / half_life)).alias(name)
        for name, (measure, half_life) in _SIGNALS.items()
    )
    lag_days = (period - origin) * horizon
    decayed_sums = (
        total(col(name) * F.pow(0.5, lag_days / half_life), period >= origin).alias(
            name
        )
        for name, (_, half_life) in _SIGNALS.items()
    )
    # Each title has at most one row per day, and both aggregations reuse this single shuffle.
    features = (
        daily_sales.filter(age >= -horizon)
        .repartition("isbn")
        .groupBy("isbn", floor(age / horizon).alias("period"))
        .agg(F.sum("units").alias("units"), *period_sums)
        .withColumn("periods_back", explode(sequence(lit(0), period + 1)))
        .groupBy("isbn", "periods_back")
        .agg(
            *decayed_sums,
            total("units", period == origin).alias("baseline_units"),
            total("units", period == origin - 1).alias("actual_units"),
            bool_or(period >= origin).alias("sold_before"),
        )
    )
    return materialize(features.filter("sold_before"), "title-periods")


def _normalize_to_volume(features: DataFrame, volume: float) -> DataFrame:
    """Scale each feature and ``label`` (the actual units) to sum to ``volume`` in every period."""
    columns = [*_SIGNALS, "label"]
    labelled = features.withColumn("label", col("actual_units"))
    sums = labelled.groupBy("periods_back").agg(
        *(F.sum(n).alias(f"all_{n}") for n in columns)
    )
    scaled = {n: zeroifnull(try_divide(col(n) * volume, f"all_{n}")) for n in columns}
    return labelled.join(
        broadcast(materialize_control_table(sums, "periods")), "periods_back"
    ).withColumns(scaled)
