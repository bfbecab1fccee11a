"""Track stock movements between locations and reconcile them with snapshots.

All windows here operate on daily totals, so their size is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    datediff,
    desc,
    expr,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    percentile,
    row_number,
    struct,
    when,
    zeroifnull,
)

from daybook.frames import collect_business_days, union_all
from daybook.functions.dates import week_start
from daybook.functions.items import ean_digits, strip_leading_zeros
from daybook.functions.logic import first_matching_label, total
from daybook.operators.joins import join_lookup
from daybook.operators.movements import has_source, is_exported
from daybook.operators.stock import (
    filter_main_site_stock,
    get_daily_positions,
    with_snapshot_numbers,
)
from daybook.rules import DEFAULT_RULES, Rules
from daybook.schemas import DAY


def build_location_ledger(inventory: DataFrame) -> DataFrame:
    """Compute units in, units out and the cumulative net change per location, item and day."""

    def build_entry(location_col: str, change: Column) -> Column:
        return struct(col(location_col).alias("location"), change.alias("change"))

    qty, change = col("qty"), col("change")
    entries = when(
        has_source(), array(build_entry("fromloc", -qty), build_entry("toloc", qty))
    ).otherwise(array(build_entry("whs", qty)))
    running_window = Window.partitionBy("location", "ean").orderBy(DAY)
    return (
        inventory.select(inline(entries), "ean", DAY)
        .dropna(subset="location")
        .groupBy("location", "ean", DAY)
        .agg(
            total(change, change > 0).alias("qty_in"),
            total(-change, change < 0).alias("qty_out"),
        )
        .withColumn(
            "running_change", F.sum(col("qty_in") - col("qty_out")).over(running_window)
        )
    )


def aggregate_weekly_movements(
    inventory: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate movements by week and route, including those from DAMAGE, which uploads omit."""
    destination = coalesce("toloc", lit("UNROUTED")).alias("toloc")
    return (
        inventory.filter(has_source())
        .groupBy(week_start(DAY).alias("week_start"), "fromloc", destination)
        .agg(
            F.count("*").alias("movement_count"),
            F.sum("qty").alias("units"),
            count_distinct("ean").alias("item_count"),
        )
        .withColumn("exported", is_exported(rules))
    )


def find_unexplained_stock_changes(stock: DataFrame, movements: DataFrame) -> DataFrame:
    """Find stock changes between snapshots of a site and item that raw movements do not explain.

    Stock levels and movements are unioned into one timeline per site and item. The quantity moved
    between two snapshots is the difference of their running totals, which avoids a range join.
    """
    stock_levels = (
        get_daily_positions(stock.dropna(subset=["san", "isbn"]))
        .groupBy("san", "isbn", DAY)
        .agg(F.sum("qty").alias("closing_qty"))
        .withColumn("digits", strip_leading_zeros("isbn"))
    )
    site = col("whs").alias("san")
    digits = ean_digits("ean").alias("digits")
    daily_movements = movements.groupBy(site, digits, DAY).agg(
        F.sum("qty").alias("moved")
    )
    running_window = Window.partitionBy("san", "digits").orderBy(DAY)
    snapshot_window = Window.partitionBy("san", "digits", "isbn").orderBy(DAY)
    return (
        union_all([stock_levels, daily_movements])
        .withColumn("moved_so_far", zeroifnull(F.sum("moved").over(running_window)))
        .dropna(subset="isbn")
        .select(
            "san",
            "isbn",
            DAY,
            lag(DAY).over(snapshot_window).alias("previous_date"),
            lag("closing_qty").over(snapshot_window).alias("opening_qty"),
            "closing_qty",
            (col("moved_so_far") - lag("moved_so_far").over(snapshot_window)).alias(
                "moved_qty"
            ),
        )
        .withColumn("unexplained_qty", expr("closing_qty - opening_qty - moved_qty"))
        .filter("unexplained_qty != 0")
    )


def compute_held_stock_ages(
    stock: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the continuous hold time of items currently locked or in process at the main site."""
    days = collect_business_days(stock)
    held_stock = filter_main_site_stock(stock, rules.held_states, rules).dropna(
        subset="isbn"
    )
    held_positions = with_snapshot_numbers(
        get_daily_positions(held_stock).filter("qty > 0"), days
    )
    # Gaps and islands: counting back from the latest snapshot, a streak has one row per snapshot.
    recency_rank = row_number().over(
        Window.partitionBy("isbn", "invcode").orderBy(desc(DAY))
    )
    age = col("age_days")
    return (
        held_positions.withColumn(
            "unbroken", col("snapshot_no") + recency_rank == len(days)
        )
        .filter("unbroken")
        .groupBy("isbn", "invcode")
        .agg(
            max_by("qty", DAY).alias("qty"),
            F.min(DAY).alias("held_since"),
            datediff(F.max(DAY), F.min(DAY)).alias("age_days"),
            F.max("qty").alias("peak_qty"),
        )
        .withColumn(
            "age_band", first_matching_label({"0-6": age < 7, "7-29": age < 30}, "30+")
        )
    )


def detect_adjustment_outliers(
    movements: DataFrame,
    min_adjustments: int = 8,
    min_score: float = 10.0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find adjustments far above their item's median size, scored by median absolute deviation.

    Both medians are exact and computed from a histogram of sizes. The histogram stays small
    because k distinct sizes require at least k * (k - 1) / 2 units in total.
    """
    adjustments = movements.filter(col("acttype").isin(*rules.adjustment_activities))
    adjustments = adjustments.withColumn("size", F.abs("qty"))
    count = col("count")
    deviation = col("size") - col("median_size")
    item_stats = (
        adjustments.groupBy("ean", "size")
        .count()
        .withColumn(
            "median_size",
            percentile("size", 0.5, count).over(Window.partitionBy("ean")),
        )
        .groupBy("ean", "median_size")
        .agg(
            percentile(F.abs(deviation), 0.5, count).alias("median_deviation"),
            F.sum(count).alias("adjustments"),
        )
        .filter(col("adjustments") >= min_adjustments)
    )
    score = deviation / greatest("median_deviation", lit(1.0))
    return (
        join_lookup(adjustments, item_stats, "ean", "inner")
        .filter(score > min_score)
        .select(
            "row_pos",
            DAY,
            "ean",
            "acttype",
            "qty",
            "median_size",
            "median_deviation",
            score.alias("score"),
        )
    )
