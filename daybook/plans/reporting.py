"""Publish the reports enabled in the report flags control table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daybook.frames import (
    Days,
    collect_business_days,
    collect_control_days,
    create_local_dataframe,
    filter_by_days,
    union_all,
)
from daybook.operators import checks
from daybook.operators.movements import stage_movements
from daybook.operators.reports import (
    REPORTS,
    ReportFlags,
    read_flags,
    build_report_bundle,
    build_report_rows,
)
from daybook.operators.sheets import Bundle
from daybook.plans.loading import DAY_STATUS, PUBLISHED
from daybook.plans.staging import INVENTORY, NUMBERED_ORDERS
from daybook.rules import DEFAULT_RULES, Rules
from daybook.schemas import AMOUNT, DAY
from daybook.sinks.files import publish_bundles
from daybook.sinks.findings import record_findings
from daybook.sinks.folder import OutputFolder
from daybook.sources.lookups import Lookups
from daybook.sources.published import read_manifest, read_sheet
from daybook.workspace import materialize

# Combined schema covering the columns of every report.
_REPORT_SCHEMA = (
    f"{DAY} date, report_name string, acttype string, whs string, item_number string, "
    "title string, qty bigint, ordnum string, otype string, ponumber string, otypesra string, "
    f"billto string, billtoname string, price {AMOUNT}, ext decimal(19,2), discount {AMOUNT}"
)


def report_bundles(
    inventory: DataFrame,
    orders: DataFrame,
    items: DataFrame | None,
    flags: ReportFlags | None,
    rules: Rules,
) -> list[Bundle]:
    """Build one bundle per report. Skipped reports get an empty one, which unpublishes old output."""
    names = [name for name in REPORTS if flags is None or name in flags.reports]
    if items is None or not names:
        return [Bundle(name) for name in REPORTS]
    rows = materialize(
        build_report_rows(inventory, orders, items, names, rules), "reports"
    )
    return [
        build_report_bundle(rows, name) if name in names else Bundle(name)
        for name in REPORTS
    ]


def build_flag_findings(
    manifest: DataFrame, flags: ReportFlags | None, days: Sequence[date]
) -> DataFrame:
    """Validate the flags against the manifest. Return no findings if there is no control table."""
    if flags is None:
        return create_local_dataframe(manifest.sparkSession, [], checks.FINDING_SCHEMA)
    counts = manifest.filter(col("sheet").isin(*REPORTS)).select(
        DAY, col("sheet").alias("report_name"), "row_count"
    )
    return checks.build_report_flag_findings(
        checks.get_report_flag_status(days, flags, counts)
    )


def publish_reports(
    orders: DataFrame,
    movements: DataFrame,
    lookups: Lookups,
    out: OutputFolder,
    days: Days = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the flagged reports for ``days`` (default: all days) and return their manifest.

    Records an error if a flagged report is empty or no flag is set, and a warning for an unknown
    report name. Neither blocks the other reports.
    """
    orders = filter_by_days(orders, days)
    movements = filter_by_days(movements, days)
    days = collect_business_days(orders, movements) if days is None else days
    return _publish(
        stage_movements(movements, rules), orders, lookups, out, days, days, rules
    )


def republish_reports(
    source: OutputFolder,
    lookups: Lookups,
    out: OutputFolder,
    days: Days = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Republish the flagged reports from the nightly inventory and numbered orders in ``source``.

    Run this after correcting the catalogue or the flags. It does not read feeds or modify stored
    tables. Days that were never run are skipped, and failed days produce no reports.
    """
    contents = source.contents()
    days = [day for day in contents.days(DAY_STATUS) if days is None or day in days]
    valid_days = collect_control_days(
        contents.read(DAY_STATUS, days).filter(col("status") == PUBLISHED)
    )
    inventory, orders = (
        contents.read(table, valid_days) for table in (INVENTORY, NUMBERED_ORDERS)
    )
    return _publish(inventory, orders, lookups, out, days, valid_days, rules)


def read_reports(out: OutputFolder, days: Days = None) -> DataFrame:
    """Read all published reports into one typed DataFrame, filling missing columns with null."""
    sheets = (
        read_manifest(out, days).filter(col("sheet").isin(*REPORTS)).select("sheet")
    )
    empty_df = create_local_dataframe(out.spark, [], _REPORT_SCHEMA)
    dtypes = dict(empty_df.dtypes)

    def read_typed_report(name: str) -> DataFrame:
        column_pairs = REPORTS[name].items()
        columns = (
            col(header).cast(dtypes[column]).alias(column)
            for header, column in column_pairs
        )
        return read_sheet(out, name, days).select(
            DAY, lit(name).alias("report_name"), *columns
        )

    return union_all(
        [
            empty_df,
            *(read_typed_report(row.sheet) for row in sheets.distinct().collect()),
        ]
    )


def _publish(
    inventory: DataFrame,
    orders: DataFrame,
    lookups: Lookups,
    out: OutputFolder,
    days: Sequence[date],
    valid_days: Sequence[date],
    rules: Rules,
) -> DataFrame:
    flags = read_flags(lookups.report_flags)
    bundles = report_bundles(inventory, orders, lookups.item_master, flags, rules)
    with out.release() as release:
        manifest = publish_bundles(release, bundles, days)
        record_findings(
            release,
            {"report_flags": build_flag_findings(manifest, flags, valid_days)},
            days,
        )
    return manifest
