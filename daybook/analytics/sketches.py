"""Approximate aggregates using mergeable sketches, to avoid shuffling raw rows for long periods."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from daybook.functions.dates import month_start
from daybook.functions.logic import money_total
from daybook.operators.numbering import ORDER_KEY
from daybook.schemas import DAY

WHOLE_HISTORY = "all"

# 2**14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
_REACH_PRECISION = 14


def month_label() -> Column:
    return date_format(DAY, "yyyy-MM").alias("month")


def _explode_periods(month: Column) -> Column:
    return explode(array(month, lit(WHOLE_HISTORY)))


def build_daily_reach_sketches(orders: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of ship-to addresses per day and title."""
    shipped = orders.filter("qty > 0").dropna(subset=["isbn", "shipto"])
    # Hash first, because the sketch ignores empty strings.
    address_sketch = hll_sketch_agg(xxhash64("shipto"), _REACH_PRECISION)
    return shipped.groupBy(DAY, "isbn").agg(
        count("*").alias("line_count"), address_sketch.alias("addresses")
    )


def build_monthly_reach_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge the daily line counts and sketches by ``month`` and title."""
    return daily_sketches.groupBy(month_label(), "isbn").agg(
        F.sum("line_count").alias("line_count"),
        hll_union_agg("addresses").alias("addresses"),
    )


def estimate_reach(sketches: DataFrame, *group_keys: str) -> DataFrame:
    """Estimate each title's distinct address count across the months in ``sketches``."""
    return sketches.groupBy("isbn", *group_keys).agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("addresses")).alias("reach"),
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each title's reach per month and across all months."""
    period_sketches = sketches.withColumn("period", _explode_periods(col("month")))
    return estimate_reach(period_sketches, "period")


def estimate_order_value_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate monthly and overall order value percentiles within a relative ``rank_error``."""
    valid_orders = orders.dropna(subset="ordnum")
    order_values = valid_orders.groupBy(ORDER_KEY).agg(
        money_total("ext").alias("value")
    )
    quantiles = [pct / 100 for pct in percentiles]
    estimates = (
        order_values.withColumn("period", _explode_periods(month_label()))
        .groupBy("period")
        .agg(
            count("*").alias("order_count"),
            percentile_approx("value", quantiles, math.ceil(1 / rank_error)).alias(
                "values"
            ),
        )
    )
    percentile_cols = [
        get("values", i).alias(f"p{pct}") for i, pct in enumerate(percentiles)
    ]
    return estimates.select("period", "order_count", *percentile_cols)


def find_frequent_items(
    movements: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return items that account for at least ``min_share`` of a month's movements.

    The result is approximate, but never includes items below ``min_share - tolerance``. A
    frequent-items sketch with m counters has a maximum error of 3.5 / m of the row count. The
    sketch is sized for half the tolerance, and the threshold is ``min_share - tolerance / 2``.
    """
    num_counters = math.ceil(3.5 / (tolerance / 2))
    max_items = math.ceil(1 / (min_share - tolerance))
    sketch = expr(f"approx_top_k(ean, {max_items}, {num_counters})")
    return (
        movements.groupBy(month_start(DAY).alias("month_start"))
        .agg(count("*").alias("month_lines"), sketch.alias("items"))
        .select(
            "month_start",
            "month_lines",
            inline("items").alias("ean", "estimated_lines"),
        )
        .filter(
            col("estimated_lines") >= col("month_lines") * (min_share - tolerance / 2)
        )
        .select("month_start", "ean", "month_lines", "estimated_lines")
    )
