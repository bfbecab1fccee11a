"""Stock coverage, shortfalls and unfilled order lines at the ING warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from daybook.functions.items import ean_digits, strip_leading_zeros
from daybook.functions.logic import total
from daybook.operators.joins import join_lookup
from daybook.operators.running import split_skewed_groups, with_preceding_aggregates
from daybook.operators.stock import select_ing_sales, get_min_stock, find_shortfalls
from daybook.rules import ING, IPS
from daybook.schemas import DAY


def compute_transfer_coverage(
    demand: DataFrame, on_hand: DataFrame, transfers: DataFrame, within_days: int = 7
) -> DataFrame:
    """Sum IPS-to-ING transfers from each shortfall's date and find when they first covered it.

    Each shortfall is evaluated independently.
    """
    daily_transfers = (
        transfers.filter((col("fromloc") == IPS) & (col("toloc") == ING))
        .groupBy(ean_digits("ean").alias("digits"), col(DAY).alias("sent_on"))
        .agg(F.sum("qty").alias("sent"))
    )
    shortfall_days = find_shortfalls(demand, get_min_stock(on_hand)).select(
        DAY,
        "isbn",
        F.abs("total_qty_ing").alias("short_qty"),
        strip_leading_zeros("isbn").alias("digits"),
        explode(sequence(DAY, date_add(DAY, within_days))).alias("sent_on"),
    )
    cumulative_sent = F.sum("sent").over(
        Window.partitionBy(DAY, "isbn").orderBy("sent_on")
    )
    return (
        shortfall_days.join(daily_transfers, ["digits", "sent_on"], "left")
        .withColumn(
            "covered_on", when(cumulative_sent >= col("short_qty"), col("sent_on"))
        )
        .groupBy(DAY, "isbn", "short_qty")
        .agg(
            total("sent").alias("transferred_qty"),
            F.min("covered_on").alias("covered_on"),
        )
    )


def find_unfilled_lines(lines: DataFrame, on_hand: DataFrame) -> DataFrame:
    """Allocate the full stock to each day's sales in file order and return underfilled lines."""
    keys = [DAY, "isbn"]
    sales = (
        select_ing_sales(lines)
        .filter("qty > 0")
        .select("row_pos", *keys, "ordnum", "billto", "qty")
    )
    sales_with_prior_demand = with_preceding_aggregates(
        join_lookup(sales, get_min_stock(on_hand), "isbn", "inner"),
        keys,
        ["row_pos"],
        split_skewed_groups(sales, keys),
        taken=(F.sum, col("qty")),
    )
    filled_qty = least("qty", greatest(col("ingoh") - zeroifnull("taken"), lit(0)))
    return sales_with_prior_demand.select(
        "row_pos",
        DAY,
        "ordnum",
        "billto",
        "isbn",
        "qty",
        filled_qty.alias("filled_qty"),
        (col("qty") - filled_qty).alias("unfilled_qty"),
    ).filter("unfilled_qty > 0")


def compute_days_of_supply(
    demand: DataFrame,
    on_hand: DataFrame,
    as_of: date | None,
    recent_days: int = 28,
    target_days: int = 14,
) -> DataFrame:
    """Compute each item's days of supply from recent sales and the transfer to reach the target."""
    is_recent = datediff(lit(as_of).cast("date"), DAY).between(0, recent_days - 1)
    item_sales = demand.groupBy("isbn").agg(
        total("ips_qty", is_recent).alias("recent_units"),
        F.max(when(col("ips_qty") > 0, col(DAY))).alias("last_sold"),
    )
    recent_units = col("recent_units")
    stock_qty = col("ingoh")
    zero = lit(0)
    target_qty = ceil(
        greatest(recent_units, zero).cast("decimal(20,0)") * target_days / recent_days
    )
    days_of_supply = greatest(stock_qty, zero) * float(recent_days) / recent_units
    return (
        get_min_stock(on_hand)
        .join(item_sales, "isbn", "left")
        .fillna(0, ["recent_units"])
        .select(
            "isbn",
            stock_qty,
            recent_units,
            when(recent_units > 0, days_of_supply).alias("cover_days"),
            greatest(target_qty.cast("bigint") - stock_qty, zero).alias("transfer_qty"),
            "last_sold",
        )
    )
