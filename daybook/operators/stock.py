"""Compare demand with stock on hand and build extracts of the daily stock snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, max_by

from daybook.frames import create_local_dataframe
from daybook.operators.order_lines import has_doc_type
from daybook.rules import DEFAULT_RULES, ING, SALE, Rules
from daybook.schemas import DAY, STOCK

LOCKED_FIELDS = STOCK.fields[:8]
POSITION_KEY = ["san", "isbn", "invcode"]


def select_ing_sales(lines_df: DataFrame) -> DataFrame:
    """Filter classified order lines to ING warehouse sales with a non-null ISBN."""
    return lines_df.filter(
        has_doc_type(SALE) & (col("whs") == ING) & col("isbn").isNotNull()
    )


def compute_daily_demand(lines_df: DataFrame) -> DataFrame:
    """Sum the signed quantities sold from the ING warehouse per day and item (``ips_qty``)."""
    return (
        select_ing_sales(lines_df)
        .groupBy(DAY, "isbn")
        .agg(F.sum("qty").alias("ips_qty"))
    )


def find_shortfalls(demand_df: DataFrame, on_hand_df: DataFrame) -> DataFrame:
    """Return rows where stock minus daily demand (``total_qty_ing``) is negative.

    Days are evaluated independently. Each ``on_hand_df`` row is compared separately, and items
    without one are not reported. The join key includes the day if ``on_hand_df`` has that column.
    """
    join_keys = [DAY, "isbn"] if DAY in on_hand_df.columns else ["isbn"]
    remaining_qty = col("ingoh") - col("ips_qty")
    return (
        demand_df.join(on_hand_df, join_keys)
        .filter(remaining_qty < 0)
        .select(DAY, "isbn", remaining_qty.alias("total_qty_ing"))
    )


def get_min_stock(on_hand_df: DataFrame) -> DataFrame:
    """Return the minimum ``ingoh`` per item, from its latest day if there is a day column."""
    valid_df = on_hand_df.dropna(subset=["isbn", "ingoh"])
    min_expr = (
        f"max_by(ingoh, struct({DAY}, ~ingoh))"
        if DAY in on_hand_df.columns
        else "min(ingoh)"
    )
    return valid_df.groupBy("isbn").agg(expr(f"{min_expr} AS ingoh"))


def filter_main_site_stock(
    stock: DataFrame, states: tuple[str, ...], rules: Rules
) -> DataFrame:
    return stock.filter((col("san") == rules.main_site) & col("invcode").isin(*states))


def select_locked_stock(stock: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select the first eight fields of the main site's locked stock lines, without aggregating."""
    return filter_main_site_stock(stock, (rules.locked_state,), rules).select(
        "row_pos", DAY, *LOCKED_FIELDS
    )


def select_in_process_stock(
    stock: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select all fields of the main site's in-process stock lines, without aggregating."""
    in_process_df = filter_main_site_stock(stock, (rules.in_process_state,), rules)
    return in_process_df.select("row_pos", DAY, *STOCK.fields)


def get_daily_positions(stock: DataFrame) -> DataFrame:
    """Deduplicate by day, site, item and state, keeping the last ``qty`` in file order."""
    return stock.groupBy(DAY, *POSITION_KEY).agg(max_by("qty", "row_pos").alias("qty"))


def with_snapshot_numbers(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Add ``snapshot_no`` (zero-based index in the sorted ``days``) and the ``next_snapshot`` date.

    Runs are measured in snapshots, so a calendar day without a snapshot does not break a run.
    """
    calendar_df = create_local_dataframe(
        df.sparkSession,
        zip(days, range(len(days)), [*days[1:], None]),
        f"{DAY} date, snapshot_no int, next_snapshot date",
    )
    return df.join(broadcast(calendar_df), DAY)
