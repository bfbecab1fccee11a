"""Feed quality checks: duplicates, delays, volume outliers, and unknown items and codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    trim,
    weekday,
    when,
    zeroifnull,
)

from daybook.frames import materialize_control_table, union_all
from daybook.functions.dates import strip_time, parse_posting_date
from daybook.functions.items import (
    ean_digits,
    has_valid_check_digit,
    strip_leading_zeros,
)
from daybook.functions.logic import first_matching_label, total
from daybook.functions.text import ascii_upper
from daybook.operators.checks import count_daily_volumes, build_expected_feeds
from daybook.operators.copies import later_copies, with_line_hash
from daybook.rules import DEFAULT_RULES, Rules
from daybook.schemas import DAY
from daybook.sources.landing import Landing


def _first_and_last_seen() -> list[Column]:
    return [F.min(DAY).alias("first_seen"), F.max(DAY).alias("last_seen")]


def compare_redeliveries(landing: Landing) -> DataFrame:
    """Count unchanged, added and removed lines between each chosen file and its previous delivery.

    Lines are compared byte for byte, ignoring order and counting duplicates.
    """
    rank = col("delivery_rank")
    file_id = col("file_id")
    delivery_window = Window.partitionBy(DAY, "feed")
    files = materialize_control_table(
        landing.catalog.filter(rank <= 2)
        .withColumn(
            "previous_file_id", F.max(when(rank == 2, file_id)).over(delivery_window)
        )
        .dropna(subset="previous_file_id"),
        "landed files",
    )
    lines = landing.lines_of(files).filter(octet_length("raw_line") > 0)
    line_counts = (
        lines.join(broadcast(files.select("file_id", "chosen")), "file_id")
        .groupBy(DAY, "feed", "raw_line")
        .agg(count_if("chosen").alias("now"), count_if(~col("chosen")).alias("before"))
    )
    unchanged_count = least("now", "before")
    changes = line_counts.groupBy(DAY, "feed").agg(
        F.sum(unchanged_count).alias("lines_same"),
        F.sum(col("now") - unchanged_count).alias("lines_added"),
        F.sum(col("before") - unchanged_count).alias("lines_removed"),
    )
    return (
        files.filter("chosen")
        .select(DAY, "feed", "file_id", "previous_file_id")
        .join(changes, [DAY, "feed"], "left")
        .fillna(0)
        .withColumn("changed", col("lines_added") + col("lines_removed") > 0)
    )


def find_uncatalogued_items(
    orders: DataFrame,
    movements: DataFrame,
    stock: DataFrame,
    items: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find codes not in the catalogue. A valid check digit suggests a new title, not a typo."""
    sources = {
        "order_lines": (orders, trim("isbn")),
        "movement_lines": (movements, ean_digits("ean")),
        "stock_lines": (stock, trim("isbn")),
    }
    occurrences = union_all(
        df.select(code.alias("item_code"), DAY, lit(source).alias("source"))
        for source, (df, code) in sources.items()
    )
    code = col("item_code")
    counts = [count_if(col("source") == source).alias(source) for source in sources]
    catalogue_codes = items.select(trim("itemno").alias("item_code")).distinct()
    return (
        occurrences.filter(code.isNotNull() & ~code.isin(*rules.placeholder_isbns))
        .groupBy(code)
        .agg(*counts, *_first_and_last_seen())
        .join(catalogue_codes, "item_code", "left_anti")
        .withColumn("check_digit_ok", has_valid_check_digit(code))
    )


def find_duplicate_lines(orders: DataFrame) -> DataFrame:
    """Return each duplicate order line with its occurrence number and its original's position."""
    return later_copies(with_line_hash(orders)).select(
        "row_pos",
        DAY,
        "ordnum",
        "isbn",
        "qty",
        "ext",
        "copy_no",
        col("original.row_pos").alias("first_row_pos"),
        datediff(DAY, f"original.{DAY}").alias("days_apart"),
    )


def compute_posting_delays(
    orders: DataFrame, percentiles: Sequence[int] = (95, 99)
) -> DataFrame:
    """Compute daily statistics, with exact percentiles, for the days between posting and arrival.

    Lines are grouped by date string so each distinct value is parsed once, then by delay so that
    malformed strings cannot inflate the histogram used for the percentiles.
    """
    histogram = (
        orders.groupBy(DAY, strip_time("pdate").alias("text"))
        .count()
        .groupBy(DAY, datediff(DAY, parse_posting_date("text")).alias("delay"))
        .agg(F.sum("count").alias("count"))
    )
    delay = col("delay")
    day_window = Window.partitionBy(DAY)
    parsed_count = F.sum(when(delay.isNotNull(), col("count")))
    cumulative_histogram = histogram.withColumns(
        {
            "up_to": parsed_count.over(day_window.orderBy(delay)),
            "readable": parsed_count.over(day_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("up_to") * 100 >= col("readable") * percent
        return F.min(when(reaches_percentile, delay)).alias(f"p{percent}_delay")

    return cumulative_histogram.groupBy(DAY).agg(
        total("count").alias("line_count"),
        total("count", delay.isNull()).alias("unreadable_lines"),
        total("count", delay > 0).alias("late_lines"),
        total("count", delay < 0).alias("early_lines"),
        *map(percentile, percentiles),
        F.max(delay).alias("max_delay"),
    )


def detect_volume_outliers(
    orders: DataFrame,
    movements: DataFrame,
    stock: DataFrame,
    lookback_weeks: int = 4,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Compare each feed's daily row count with the median for that weekday in previous weeks."""
    volumes = materialize_control_table(
        count_daily_volumes(orders, movements, stock), "business days"
    )
    calendar = volumes.select(explode(sequence(F.min(DAY), F.max(DAY))).alias(DAY))
    weekday_window = (
        Window.partitionBy("feed", weekday(DAY))
        .orderBy(DAY)
        .rowsBetween(-lookback_weeks, -1)
    )
    row_count = col("row_count")
    expected = col("expected")
    statuses = {
        "missing": row_count == 0,
        "no_history": expected.isNull(),
        "low": row_count < expected * min_ratio,
        "high": row_count > expected * max_ratio,
    }
    return (
        build_expected_feeds(calendar)
        .join(volumes, [DAY, "feed"], "left")
        .select(DAY, "feed", zeroifnull("line_count").alias("row_count"))
        .withColumn("expected", F.percentile(row_count, 0.5).over(weekday_window))
        .withColumn("status", first_matching_label(statuses, "ok"))
    )


def find_unknown_codes(
    orders: DataFrame,
    movements: DataFrame,
    stock: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find codes not listed in the rules, with the likely intended code in ``near_code``."""
    return union_all(
        [
            _count_unknown_codes(movements, "acttype", rules.known_activities),
            _count_unknown_codes(orders, "rettyp", rules.return_codes),
            _count_unknown_codes(stock, "invcode", rules.held_states),
        ]
    )


def _count_unknown_codes(
    df: DataFrame, field: str, known_codes: Sequence[str]
) -> DataFrame:
    normalized_code = ascii_upper(strip_leading_zeros(trim("code")))
    return (
        df.filter(col(field).isNotNull() & ~col(field).isin(*known_codes))
        .groupBy(lit(field).alias("field_name"), col(field).alias("code"))
        .agg(count("*").alias("line_count"), *_first_and_last_seen())
        .withColumn(
            "near_code", when(normalized_code.isin(*known_codes), normalized_code)
        )
    )
