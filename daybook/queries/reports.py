"""Queries for the daily reports and report flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.frames import collect_business_days
from daybook.operators import reports
from daybook.operators.checks import get_report_flag_status
from daybook.operators.movements import stage_movements
from daybook.plans.nightly import run_nightly
from daybook.plans.reporting import publish_reports, read_reports, republish_reports
from daybook.queries.dry_run import publish, create_scratch_output
from daybook.schemas import DAY
from daybook.sinks.folder import OutputFolder
from daybook.sources.landing import TableLanding
from daybook.sources.lookups import Lookups
from daybook.sources.published import verify_files
from daybook.sources.tables import Folder, read_table, get_rules
from daybook.workspace import materialize

_ADJUSTMENT_COLUMNS = (
    "report_name",
    DAY,
    "row_pos",
    "acttype AS reasoncode",
    "whs",
    "item_number AS ean",
    "title",
    "qty",
)


def _publish_movement_reports(
    spark: SparkSession, folder: Folder, *names: str
) -> DataFrame:
    movements = read_table(spark, folder, "movement_feed")
    items = read_table(spark, folder, "item_master")
    inventory = stage_movements(movements, get_rules(folder))
    rows = reports.build_movement_report_rows(
        inventory, items, names, get_rules(folder)
    )
    rows = materialize(rows, "reports")
    publish([reports.build_report_bundle(rows, name) for name in names], movements)
    return rows


def _publish_flagged(
    spark: SparkSession, folder: Folder, out: OutputFolder
) -> DataFrame:
    feeds = (
        read_table(spark, folder, name) for name in ("order_feed", "movement_feed")
    )
    lookups = Lookups.from_tables(spark, folder, "item_master", "report_flags")
    return publish_reports(*feeds, lookups, out, rules=get_rules(folder))


def cycle_count_reports(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the cycle count reports for the IPS and ING warehouses and return their rows."""
    rows = _publish_movement_reports(spark, folder, "INV_ADJ_CC_IPS", "INV_ADJ_CC_ING")
    return rows.selectExpr(*_ADJUSTMENT_COLUMNS)


def on_hand_adjustment_reports(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the on-hand adjustment reports for the IPS and ING warehouses and return their rows."""
    rows = _publish_movement_reports(spark, folder, "INV_ADJ_OH_IPS", "INV_ADJ_OH_ING")
    return rows.selectExpr(*_ADJUSTMENT_COLUMNS)


def rr_activity_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the RR movement report for all warehouses and return its rows."""
    return _publish_movement_reports(spark, folder, "INV_RR").selectExpr(
        DAY,
        "row_pos",
        "acttype AS reasoncode",
        "whs",
        "item_number AS isbn",
        "title",
        "qty",
    )


def ti_activity_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the TI movement report for all warehouses and return its rows."""
    return _publish_movement_reports(spark, folder, "INV_TI").selectExpr(
        DAY, "row_pos", "whs", "item_number AS ean", "title", "qty", "acttype"
    )


def order_adjustment_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the report of adjustment lines excluded from the uploads and return its rows."""
    orders, items = (
        read_table(spark, folder, name) for name in ("order_feed", "item_master")
    )
    rows = materialize(
        reports.build_adjustment_report_rows(orders, items, get_rules(folder)),
        "reports",
    )
    publish([reports.build_report_bundle(rows, reports.ORDER_ADJUSTMENTS)], orders)
    return rows.selectExpr(
        DAY,
        "row_pos",
        "item_number AS isbn",
        "title",
        "ordnum",
        "otype",
        "ponumber",
        "otypesra",
        "billto",
        "billtoname",
        "qty",
        "price",
        "ext",
        "discount",
    )


def publish_flagged_reports(spark: SparkSession, folder: Folder) -> DataFrame:
    """Publish the flagged reports and return one row per day and non-empty report."""
    manifest = _publish_flagged(spark, folder, create_scratch_output(spark))
    return manifest.selectExpr(
        DAY, "sheet AS report_name", "header_line", "row_count", "qty_total"
    )


def republish_stored_reports(spark: SparkSession, folder: Folder) -> DataFrame:
    """Process the landed days, then publish the flagged reports using only the stored tables.

    Returns all report rows, read back from the published files.
    """
    nightly_out = create_scratch_output(spark)
    out = create_scratch_output(spark)
    run_nightly(
        TableLanding.from_tables(spark, folder),
        Lookups(),
        nightly_out,
        rules=get_rules(folder),
    )
    lookups = Lookups.from_tables(spark, folder, "item_master", "report_flags")
    republish_reports(nightly_out, lookups, out, rules=get_rules(folder))
    return read_reports(out).withColumnRenamed("item_number", "item")


def verify_published_reports(spark: SparkSession, folder: Folder) -> DataFrame:
    """Publish the flagged reports, then check each file against its manifest row."""
    out = create_scratch_output(spark)
    _publish_flagged(spark, folder, out)
    return verify_files(out)


def check_report_flags(spark: SparkSession, folder: Folder) -> DataFrame:
    """Check whether each report's flag is consistent with its data for each day."""
    table_names = ("order_feed", "movement_feed", "item_master", "report_flags")
    orders, movements, items, flags = (
        read_table(spark, folder, name) for name in table_names
    )
    inventory = stage_movements(movements, get_rules(folder))
    counts = reports.count_report_rows(inventory, orders, items, get_rules(folder))
    return get_report_flag_status(
        collect_business_days(orders, movements), reports.read_flags(flags), counts
    )
