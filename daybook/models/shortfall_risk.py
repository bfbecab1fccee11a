"""Predict the probability that a stocked item's daily demand exceeds its ING warehouse stock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    ln,
    log1p,
    sequence,
)

from daybook.functions.logic import total
from daybook.models.fitting import LinearModel, fit_logistic, held_out_cutoff
from daybook.operators.order_lines import classify_lines
from daybook.operators.stock import compute_daily_demand, get_min_stock
from daybook.rules import DEFAULT_RULES, Rules
from daybook.schemas import DAY
from daybook.workspace import materialize

_HALF_LIFE_DAYS = 21

# Fallback weights, used only when there is too little history to train on.
_PRIOR = LinearModel(
    {"short_days": 1.0, "selling_days": 0.5, "day_size": 0.5, "stock": -0.5}, -2.0
)


def score_shortfall_risk(
    orders: DataFrame,
    on_hand: DataFrame,
    cutoff: date | None = None,
    horizon: int = 7,
    rules: Rules = DEFAULT_RULES,
    training_periods: int = 3,
) -> DataFrame:
    """Score each item's shortfall risk over the ``horizon`` days after ``cutoff``.

    The training set has one example per item for each of the latest ``training_periods`` periods
    that end by the cutoff. Their features use the full history before each period.

    By default the latest days are held out and ``went_short`` is the observed outcome. Pass the
    latest day to score the future.
    """
    cutoff = cutoff or held_out_cutoff(orders, horizon)
    demand = compute_daily_demand(classify_lines(orders, rules))
    features = _build_item_period_features(
        demand, get_min_stock(on_hand), cutoff, horizon, training_periods
    )
    features = materialize(features, "periods")
    model = fit_logistic(features.filter("periods_back > 0"), _PRIOR)
    return features.filter("periods_back = 0").select(
        "isbn",
        "ingoh",
        "earlier_short_days",
        col("label").alias("went_short"),
        model.probability().alias("risk"),
    )


def _build_item_period_features(
    demand: DataFrame, stock: DataFrame, cutoff: date, horizon: int, n_periods: int
) -> DataFrame:
    """Compute start-of-period features and a shortfall label for each item and period."""
    age = datediff(lit(cutoff), DAY) - col("periods_back") * horizon
    is_past = age >= 0
    is_shortfall = col("ips_qty") > col("ingoh")
    weight = F.pow(0.5, age / _HALF_LIFE_DAYS)
    selling_days = total(weight, is_past) + 0.1
    units = total(weight * greatest("ips_qty", lit(0)), is_past)
    return (
        stock.join(demand, "isbn", "left")
        .withColumn("periods_back", explode(sequence(lit(0), lit(n_periods))))
        .groupBy("isbn", "ingoh", "periods_back")
        .agg(
            count_if(is_past & is_shortfall).alias("earlier_short_days"),
            (count_if(age.between(-horizon, -1) & is_shortfall) > 0).alias("label"),
            ln(total(weight, is_past & is_shortfall) + 0.1).alias("short_days"),
            ln(selling_days).alias("selling_days"),
            log1p(units / selling_days).alias("day_size"),
        )
        .withColumn("stock", log1p(greatest("ingoh", lit(0))))
    )
