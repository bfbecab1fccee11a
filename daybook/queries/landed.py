"""Queries over files in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics.feed_quality import compare_redeliveries
from daybook.plans import intake
from daybook.plans.archive import read_restored, restore_days
from daybook.queries.dry_run import create_scratch_output
from daybook.schemas import DAY, MOVEMENTS, ORDERS, STOCK
from daybook.sources.catalog import catalog_files
from daybook.sources.feeds import decode_lines
from daybook.sources.landing import TableLanding
from daybook.sources.tables import Folder, read_table
from daybook.workspace import make_scratch_path

_ARCHIVE_RUNS = 2


def catalog_feed_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """List each file's feed and business day, and whether it was selected for processing."""
    catalog = catalog_files(read_table(spark, folder, "feed_files"))
    return catalog.select("file_id", "file_name", "feed", DAY, "chosen")


def feed_intake(spark: SparkSession, folder: Folder) -> DataFrame:
    """Archive the selected deliveries and return one row for each, with its staged name and size."""
    return intake.run_intake(
        TableLanding.from_tables(spark, folder), create_scratch_output(spark)
    )


def restore_archived_feeds(spark: SparkSession, folder: Folder) -> DataFrame:
    """Archive the landed files in several runs, then restore all days using only the archive.

    Returns each line of the restored files, hex-encoded.
    """
    archive = create_scratch_output(spark)
    restore_path = make_scratch_path(spark, "restored")
    intake.archive_backlog(
        TableLanding.from_tables(spark, folder), archive, _ARCHIVE_RUNS
    )
    lines = read_restored(restore_path, restore_days(archive, restore_path))
    return lines.selectExpr("*", "hex(raw_line) AS line_hex").drop("raw_line")


def read_order_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Parse the well-formed lines of the selected order files into typed rows."""
    return intake.read_feed(
        TableLanding.from_tables(spark, folder), ORDERS, create_scratch_output(spark)
    )


def read_movement_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Parse the well-formed lines of the selected movement files into typed rows."""
    landing = TableLanding.from_tables(spark, folder)
    return intake.read_feed(landing, MOVEMENTS, create_scratch_output(spark))


def read_stock_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Parse the well-formed lines of the selected stock snapshots into typed rows."""
    return intake.read_feed(
        TableLanding.from_tables(spark, folder), STOCK, create_scratch_output(spark)
    )


def quarantine_feed_lines(spark: SparkSession, folder: Folder) -> DataFrame:
    """Quarantine malformed lines from all deliveries and return each with its first failure reason."""
    landing = TableLanding.from_tables(spark, folder)
    return intake.quarantine_deliveries(landing, create_scratch_output(spark)).select(
        "row_pos", "file_id", "feed", DAY, "chosen", "field_count", "reason"
    )


def repair_feed_encoding(spark: SparkSession, folder: Folder) -> DataFrame:
    """Decode every landed line both with its file's encoding and with invalid bytes replaced."""
    return decode_lines(read_table(spark, folder, "feed_lines")).drop("raw_line")


def scrub_order_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Decode the lines of the selected order files and remove quotes, apostrophes and commas."""
    landing = TableLanding.from_tables(spark, folder)
    return intake.write_scrubbed_orders(landing, create_scratch_output(spark))


def check_required_feeds(spark: SparkSession, folder: Folder) -> DataFrame:
    """Check whether each feed is present and non-empty for each day."""
    landing = TableLanding.from_tables(spark, folder)
    return intake.check_feeds_arrived(landing, create_scratch_output(spark))


def check_feed_dates(spark: SparkSession, folder: Folder) -> DataFrame:
    """Check whether the date in each movement and stock file matches its run date."""
    landing = TableLanding.from_tables(spark, folder)
    return intake.check_feeds_current(landing, create_scratch_output(spark)).drop(
        "file_name"
    )


def redelivery_changes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Summarise the differences between each redelivered file and the one it supersedes.

    A day whose file changed must be reposted.
    """
    return compare_redeliveries(TableLanding.from_tables(spark, folder))
