"""Queries for end-to-end pipeline runs and persistent tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.frames import union_all
from daybook.operators.checks import profile_lookup_keys
from daybook.plans import history
from daybook.plans.loading import import_feeds, load_feeds
from daybook.plans.nightly import run_nightly
from daybook.plans.rerun import rerun_days
from daybook.queries.dry_run import create_scratch_output
from daybook.schemas import DAY, FEEDS, LINES_PER_FILE, LOOKUP_SCHEMAS, Feed
from daybook.sources.landing import TableLanding
from daybook.sources.lookups import Lookups
from daybook.sources.tables import Folder, read_feeds, read_table, get_rules

_BACKFILL_BATCHES = 2


def nightly_run(spark: SparkSession, folder: Folder) -> DataFrame:
    """Process each landed day, returning one row per published output or one with the failure reason."""
    landing = TableLanding.from_tables(spark, folder)
    lookups = Lookups.from_tables(spark, folder)
    return run_nightly(
        landing, lookups, create_scratch_output(spark), rules=get_rules(folder)
    )


def load_landed_feeds(spark: SparkSession, folder: Folder) -> DataFrame:
    """Overwrite each valid landed day in the three feed tables and return all stored lines."""
    out = create_scratch_output(spark)
    import_feeds(read_feeds(spark, folder), out)
    load_feeds(TableLanding.from_tables(spark, folder), out)

    def read_feed_as_text(feed: Feed) -> DataFrame:
        fields = ", ".join(f"string({field})" for field in feed.fields)
        return out.read(feed.table).selectExpr(
            f"'{feed.name}' AS feed",
            DAY,
            f"pmod(row_pos, {LINES_PER_FILE}) AS line_no",
            "file_id",
            f"array_join(array({fields}), '|', '') AS row_text",
        )

    return union_all(map(read_feed_as_text, FEEDS))


def manual_rerun(spark: SparkSession, folder: Folder) -> DataFrame:
    """Rebuild every loaded day that has all three feeds and return one row per day and output."""
    lookups = Lookups.from_tables(spark, folder, "account_crossref", "on_hand")
    out = create_scratch_output(spark)
    rules = get_rules(folder)
    manifest = rerun_days(*read_feeds(spark, folder), lookups, out, rules=rules)
    output_name = col("sheet").alias("output_name")
    return manifest.select(DAY, output_name, "column_count", "row_count", "qty_total")


def replace_redelivered_days(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the order history after overwriting each day that has a landed order file."""
    out = create_scratch_output(spark)
    history.store_order_history(read_table(spark, folder, "order_feed"), out)
    history.load_landed_orders(TableLanding.from_tables(spark, folder), out)
    return out.read(history.ORDER_HISTORY).select(
        "origin", "row_pos", DAY, "ordnum", "billto", "isbn", "qty", "ext"
    )


def upsert_order_line_ledger(spark: SparkSession, folder: Folder) -> DataFrame:
    """Upsert all days into the ledger and return the latest version of each order line."""
    out = create_scratch_output(spark)
    orders = read_table(spark, folder, "order_feed")
    history.backfill(history.merge_line_ledger, orders, out, _BACKFILL_BATCHES)
    history.compact_line_ledger(out)
    return history.read_line_ledger(out)


def stock_status_history(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return one row per interval of consecutive snapshots in which a stock position is unchanged."""
    out = create_scratch_output(spark)
    stock = read_table(spark, folder, "stock_feed")
    history.backfill(history.merge_stock_history, stock, out, _BACKFILL_BATCHES)
    return history.read_stock_history(out)


def snapshot_lookup_tables(spark: SparkSession, folder: Folder) -> DataFrame:
    """Snapshot the four lookup tables and count their null, duplicate and conflicting keys."""
    sources = {name: f"{folder}/{name}.parquet" for name in LOOKUP_SCHEMAS}
    snapshot = history.snapshot_lookups(
        Lookups.from_sources(spark, sources), create_scratch_output(spark)
    )
    return profile_lookup_keys(snapshot.present())
