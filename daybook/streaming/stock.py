"""Streaming jobs for stock: transfers, shortfall alerts and current stock levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when, zeroifnull

from daybook.frames import (
    collect_business_days,
    get_latest_day,
    filter_by_days,
    union_all,
)
from daybook.operators.joins import join_lookup
from daybook.operators.movements import (
    TRANSFER_COLUMNS,
    stage_movements,
    select_transfers,
)
from daybook.operators.order_lines import classify_lines
from daybook.operators.running import split_skewed_groups, with_preceding_aggregates
from daybook.operators.stock import POSITION_KEY, select_ing_sales, get_min_stock
from daybook.rules import DEFAULT_RULES, Rules
from daybook.schemas import DAY
from daybook.sinks.folder import OutputFolder, Release
from daybook.streaming.runner import run_available_now, publish_batches
from daybook.workspace import materialize

TRANSFERS = "transfers"
RUNNING_DEMAND = "running_demand"
SHORTFALL_ALERTS = "shortfall_alerts"
CURRENT_STOCK = "current_stock"

_TRANSFER_SCHEMA = (
    "row_pos bigint, linenum string, ean bigint, fromloc string, toloc string, qty bigint, "
    f"ponum string, qtyreq bigint, {DAY} date"
)
_ITEM_DAY_KEY = [DAY, "isbn"]


def export_arriving_transfers(
    movements: DataFrame, out: OutputFolder, rules: Rules = DEFAULT_RULES
) -> None:
    """Append transfers to ``<out>/transfers``, partitioned by day.

    The file sink's metadata log guarantees exactly-once output.
    """
    transfers = select_transfers(stage_movements(movements, rules), rules)
    writer = transfers.writeStream.format("parquet").partitionBy(DAY)
    run_available_now(writer.option("path", f"{out.root}/{TRANSFERS}"), out, TRANSFERS)


def read_transfers(out: OutputFolder) -> DataFrame:
    df = out.spark.read.schema(_TRANSFER_SCHEMA).parquet(f"{out.root}/{TRANSFERS}")
    return df.select(*TRANSFER_COLUMNS)


def emit_shortfall_alerts(
    orders: DataFrame,
    on_hand: DataFrame,
    out: OutputFolder,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Append to ``shortfall_alerts`` the first line where an item's daily ING sales exceed stock.

    Lines must arrive in file order. Alerts are written once and never updated, while
    ``running_demand`` keeps accumulating demand per day and item.
    """
    stock = materialize(get_min_stock(on_hand), "stock")

    def publish(batch_df: DataFrame, release: Release) -> None:
        days = collect_business_days(batch_df)
        demand_dfs = [join_lookup(batch_df, stock, "isbn", "inner")]
        if release.has(RUNNING_DEMAND):
            demand_dfs.append(filter_by_days(release.read(RUNNING_DEMAND, days), days))
        blocks = split_skewed_groups(batch_df, _ITEM_DAY_KEY)
        running_totals = with_preceding_aggregates(
            union_all(demand_dfs),
            _ITEM_DAY_KEY,
            ["row_pos"],
            blocks,
            before=(F.sum, col("qty")),
        )
        release.replace(
            RUNNING_DEMAND, _aggregate_running_demand(running_totals, release.id), days
        )
        alerts = release.read(RUNNING_DEMAND, days).filter(
            col("alert.raised_in") == release.id
        )
        release.append(
            SHORTFALL_ALERTS, alerts.select(*_ITEM_DAY_KEY, "ingoh", "alert.*"), days
        )

    sales = select_ing_sales(classify_lines(orders, rules)).select(
        *_ITEM_DAY_KEY, "row_pos", "qty"
    )
    publish_batches(sales, out, SHORTFALL_ALERTS, publish)


def _aggregate_running_demand(running_totals: DataFrame, release_id: str) -> DataFrame:
    """Aggregate to one state row per day and item for the next batch, keeping the first alert."""
    demand = zeroifnull("before") + col("qty")
    alert_details = struct(
        col("row_pos").alias("trigger_row_pos"),
        demand.alias("demand_at_trigger"),
        lit(release_id).alias("raised_in"),
    )
    alert = when(demand > col("ingoh"), alert_details)
    if "alert" in running_totals.columns:
        alert = coalesce("alert", alert)
    return running_totals.groupBy(_ITEM_DAY_KEY).agg(
        max_by("ingoh", "row_pos").alias("ingoh"),
        F.max("row_pos").alias("row_pos"),
        F.sum("qty").alias("qty"),
        F.min(alert).alias("alert"),
    )


def read_shortfall_alerts(out: OutputFolder) -> DataFrame:
    """Return shortfall alerts joined with the current demand for their day and item."""
    snapshot = out.contents()
    demand = snapshot.read(RUNNING_DEMAND).select(
        *_ITEM_DAY_KEY, col("qty").alias("final_demand")
    )
    alerts = (
        snapshot.read(SHORTFALL_ALERTS).drop("raised_in").join(demand, _ITEM_DAY_KEY)
    )
    return alerts.withColumn("still_short", col("final_demand") > col("ingoh"))


def upsert_current_stock(stock: DataFrame, out: OutputFolder) -> None:
    """Upsert the latest row per site, item and state into ``current_stock``.

    Rows may arrive in any order. The table is fully overwritten because it is about the size of
    one snapshot and each snapshot updates most of its rows.
    """

    def publish(batch_df: DataFrame, release: Release) -> None:
        latest_day = max(
            str(get_latest_day(batch_df) or ""), release.notes.get(CURRENT_STOCK, "")
        )
        release.notes[CURRENT_STOCK] = latest_day
        df = batch_df.dropna(subset=POSITION_KEY)
        if release.has(CURRENT_STOCK):
            df = df.unionByName(release.read(CURRENT_STOCK).select(df.columns))
        latest_df = df.groupBy(POSITION_KEY).agg(
            F.max(struct(DAY, "row_pos", "qty")).alias("newest")
        )
        is_latest = col(f"newest.{DAY}").cast("string") == latest_day
        current_df = latest_df.select(
            *POSITION_KEY, "newest.*", is_latest.alias("in_latest_snapshot")
        )
        release.overwrite(CURRENT_STOCK, current_df)

    publish_batches(
        stock.select(*POSITION_KEY, DAY, "row_pos", "qty"), out, CURRENT_STOCK, publish
    )
