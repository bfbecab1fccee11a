"""Nightly pipeline: transform landed files into uploads, extracts and reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daybook.concurrency import run_concurrently
from daybook.frames import create_local_dataframe, filter_by_days
from daybook.operators import documents
from daybook.operators.movements import stage_movements
from daybook.operators.numbering import number_lines
from daybook.operators.order_lines import stage_numbered_lines
from daybook.operators.reports import ReportFlags, read_flags
from daybook.operators.sheets import Bundle
from daybook.plans.loading import DAY_STATUS, PUBLISHED, receive, store_received
from daybook.plans.reporting import build_flag_findings, report_bundles
from daybook.plans.staging import INVENTORY, NUMBERED_ORDERS, ORDER_LINES
from daybook.plans.uploads import build_nightly_upload_bundles, build_warehouse_bundles
from daybook.rules import DEFAULT_RULES, Rules
from daybook.schemas import DAY
from daybook.sinks.files import MANIFEST, publish_bundles
from daybook.sinks.findings import record_findings
from daybook.sinks.folder import OutputFolder, Release, repartition_by_folder
from daybook.sources.landing import Landing
from daybook.sources.lookups import Lookups


def run_nightly(
    landing: Landing,
    lookups: Lookups,
    out: OutputFolder,
    days: Sequence[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Process ``days`` (default: the landing area's full date range) and return the run summary.

    Days are processed independently. A day fails as ``incomplete`` if a feed is missing or empty,
    or as ``malformed`` if any line is malformed. A failed day publishes nothing and its previous
    outputs are withdrawn, but its rows remain in the feed tables. Stale dates and empty flagged
    reports only produce findings. Files no longer in the landing area are read from the archive.
    """
    landing = landing.for_run(out, days)
    days = landing.days() if days is None else days
    with out.release() as release:
        run_days(release, landing, lookups, days, rules)
    return build_run_summary(out, days)


def run_days(
    release: Release,
    landing: Landing,
    lookups: Lookups,
    days: Sequence[date],
    rules: Rules,
) -> None:
    """Run the nightly pipeline for ``days`` within an open release."""
    received, flags = run_concurrently(
        release.spark,
        partial(receive, release, landing, days),
        partial(read_flags, lookups.report_flags),
    )
    valid_days = received.sound_days

    def publish() -> None:
        bundles = _transform(release, *received.feeds, lookups, flags, days, rules)
        release.withdraw(
            MANIFEST, [(bundle.name, day) for bundle in bundles for day in days]
        )
        flag_findings_df = build_flag_findings(
            publish_bundles(release, bundles, valid_days), flags, valid_days
        )
        record_findings(
            release, {**received.findings, "report_flags": flag_findings_df}, days
        )

    status_rows = [(day, received.failures.get(day, PUBLISHED)) for day in days]
    status_df = create_local_dataframe(
        release.spark, status_rows, f"{DAY} date, status string"
    )
    run_concurrently(
        release.spark,
        publish,
        partial(store_received, release, received),
        partial(release.replace, DAY_STATUS, status_df, days),
    )


def _transform(
    release: Release,
    orders: DataFrame,
    movements: DataFrame,
    stock: DataFrame,
    lookups: Lookups,
    flags: ReportFlags | None,
    days: Sequence[date],
    rules: Rules,
) -> list[Bundle]:
    """Stage the feeds, clearing the partitions of failed ``days``, and build the output bundles."""
    inventory_df = stage_movements(movements, rules)

    def stage_table(table: str, df: DataFrame) -> DataFrame:
        release.replace(table, df, days, folders=[DAY])
        return release.read(table, days)

    def build_uploads() -> list[Bundle]:
        numbered_df = stage_table(NUMBERED_ORDERS, number_lines(orders, rules))
        lines_df = stage_table(
            ORDER_LINES,
            stage_numbered_lines(numbered_df, lookups.account_crossref, rules),
        )
        return [
            documents.build_numbered_feed(numbered_df),
            *build_nightly_upload_bundles(lines_df),
            *build_warehouse_bundles(
                lines_df, inventory_df, stock, lookups.on_hand, rules
            ),
        ]

    uploads, reports, _ = run_concurrently(
        release.spark,
        build_uploads,
        partial(
            report_bundles, inventory_df, orders, lookups.item_master, flags, rules
        ),
        partial(
            release.replace,
            INVENTORY,
            repartition_by_folder(inventory_df, DAY),
            days,
            folders=[DAY],
        ),
    )
    return [*uploads, *reports]


def build_run_summary(
    out: OutputFolder, days: Sequence[date] | None = None
) -> DataFrame:
    """Return one row per published output, with its control totals, and one per failed day."""
    snapshot = out.contents()
    published_df = (
        filter_by_days(snapshot.read(MANIFEST), days)
        .filter(col("sheet") != documents.NUMBERED_FEED)
        .select(DAY, "sheet", lit(PUBLISHED), "row_count", "qty_total")
    )
    failed_df = (
        snapshot.read(DAY_STATUS, days)
        .filter(col("status") != PUBLISHED)
        .select(DAY, lit("none"), "status", lit(0), lit(0))
    )
    return published_df.union(failed_df).toDF(
        DAY, "output_name", "status", "row_count", "qty_total"
    )
