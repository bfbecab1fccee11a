"""Predict the probability that a sale is followed by a return for the same account and title."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    datediff,
    exists,
    expr,
    greatest,
    least,
    lit,
    ln,
    log1p,
)

from daybook.functions.logic import total
from daybook.models.fitting import LinearModel, fit_logistic, held_out_cutoff
from daybook.operators.joins import join_lookup
from daybook.schemas import DAY
from daybook.workspace import materialize

_HELD_OUT_SALES_DAYS = 7

# Smooth each account's or title's return rate with this many pseudo-sales at the global rate.
_SMOOTHING_SALES = 20

# Fallback weights, used only when there is too little history to train on.
_PRIOR = LinearModel(
    {
        "billto_rate": 0.5,
        "billto_returns": 0.5,
        "isbn_rate": 0.5,
        "isbn_returns": 0.5,
        "line_size": 0.0,
        "terms": 0.0,
    },
    intercept=-3.0,
)


def score_return_risk(
    orders: DataFrame,
    cutoff: date | None = None,
    window: int = 28,
    training_days: int = 7,
) -> DataFrame:
    """Score the sales after ``cutoff`` using their own fields and the history up to it.

    The training set is limited to sales from the latest ``training_days`` days whose return
    ``window`` had closed by the cutoff. Their features use the full history before those days.
    ``returned`` reflects only the returns observed so far.
    """
    cutoff = cutoff or held_out_cutoff(orders, window + _HELD_OUT_SALES_DAYS)
    lines = orders.dropna(subset=["billto", "isbn"])
    history = lines.filter(col(DAY) <= cutoff)
    training_end = cutoff - timedelta(days=window)
    training_start = training_end - timedelta(days=training_days)
    examples = _build_sales_features(history, training_start, window).filter(
        col(DAY) <= training_end
    )
    model = fit_logistic(examples, _PRIOR)
    return _build_sales_features(lines, cutoff, window).select(
        "row_pos",
        DAY,
        "billto",
        "isbn",
        col("label").alias("returned"),
        model.probability().alias("risk"),
    )


def _build_sales_features(lines: DataFrame, as_of: date, window: int) -> DataFrame:
    """Return the sales after ``as_of``, with features as of that date and a return ``label``."""
    join_keys = ["billto", "isbn"]
    later_lines = lines.filter(col(DAY) > as_of)
    return_days = (
        later_lines.filter("ext < 0")
        .groupBy(join_keys)
        .agg(collect_set(DAY).alias("return_days"))
    )
    sale_lines = later_lines.filter("qty > 0 AND ext > 0")
    sales = join_lookup(sale_lines, return_days, join_keys)
    return_stats = _compute_return_stats(
        lines.filter(col(DAY) <= as_of), join_keys, as_of, window
    )
    for key in join_keys:
        key_stats = return_stats.filter(col("field") == key).select(
            "value", "rate", "returns"
        )
        features = [f"{key}_rate", f"{key}_returns"]
        sales = join_lookup(
            sales, key_stats.toDF(key, *features), key, like=sale_lines
        ).fillna(0, features)
    is_returned = exists(
        "return_days", lambda day: datediff(day, DAY).between(1, window)
    )
    discount = least(greatest("discount", lit(0)), lit(100)).cast("double")
    return sales.withColumns(
        {
            "label": is_returned.eqNullSafe(True),
            "line_size": ln("qty"),
            "terms": discount / 100,
        }
    )


def _compute_return_stats(
    lines: DataFrame, fields: list[str], as_of: date, window: int
) -> DataFrame:
    """Compute the log relative return ``rate`` and log ``returns`` per window by field and value.

    Both matter: a high-volume account is likely to return a popular title even at a low rate.
    """
    counts = materialize(
        lines.unpivot([DAY, "qty", "ext"], fields, "field", "value")
        .groupBy("field", "value")
        .agg(
            count_if(expr("qty > 0 AND ext > 0")).alias("sales"),
            count_if(expr("ext < 0")).alias("returns"),
            F.max(datediff(lit(as_of), DAY) + 1).alias("days"),
        ),
        "return-counts",
    )
    sales, returns, days = counts.agg(
        total("sales"), total("returns"), F.max("days")
    ).first()
    global_rate = (returns + 1) / (sales + 1)
    n_windows = (days or 1) / window
    relative_rate = (col("returns") / global_rate + _SMOOTHING_SALES) / (
        col("sales") + _SMOOTHING_SALES
    )
    return counts.withColumns(
        {"rate": ln(relative_rate), "returns": log1p(col("returns") / n_windows)}
    )
