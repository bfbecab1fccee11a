"""Load landed files into the three feed tables used by reruns, reports and audits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daybook.concurrency import run_concurrently
from daybook.frames import (
    Days,
    collect_business_days,
    create_days_dataframe,
    collect_control_days,
    filter_by_days,
    materialize_control_table,
)
from daybook.operators import checks
from daybook.operators.running import split_skewed_groups, with_preceding_aggregates
from daybook.plans.archive import archive_lines, select_current_files, record_deliveries
from daybook.plans.intake import keep_rejected
from daybook.schemas import DAY, FEEDS, LINES_PER_FILE, ORDERS, Feed
from daybook.sinks.findings import record_findings
from daybook.sinks.folder import OutputFolder, Release
from daybook.sources.feeds import select_malformed_lines, parse_lines, well_formed
from daybook.sources.landing import Landing
from daybook.workspace import materialize

DAY_STATUS = "day_status"

PUBLISHED = "published"
INCOMPLETE = "incomplete"
MALFORMED = "malformed"


class ReceivedFeeds(NamedTuple):
    """Selected files, typed feeds for valid days, malformed lines and validation results."""

    files: DataFrame
    feeds: list[DataFrame]
    rejected: DataFrame
    sound_days: list[date]
    failures: dict[date, str]
    findings: dict[str, DataFrame]


def load_feeds(landing: Landing, out: OutputFolder, days: Days = None) -> None:
    """Run only the load step of the nightly job, without publishing files.

    A day with all three feeds present and valid is replaced atomically in all three tables. Any
    other day keeps its existing rows and gets error findings explaining the rejection.
    """
    landing = landing.for_run(out, days)
    days = landing.days() if days is None else days
    with out.release() as release:
        received = receive(release, landing, days)
        store_received(release, received)
        record_findings(release, received.findings, days)


def import_feeds(
    feeds: Sequence[DataFrame], out: OutputFolder, days: Days = None
) -> None:
    """Import externally loaded order, movement and stock feeds."""
    null_file_id = lit(None).cast("bigint")
    feeds = [
        filter_by_days(df, days).withColumn("file_id", null_file_id) for df in feeds
    ]
    with out.release() as release:
        _replace_days(release, feeds, collect_business_days(*feeds))


def receive(release: Release, landing: Landing, days: Sequence[date]) -> ReceivedFeeds:
    """Archive the selected files, then parse and validate the archived copy."""
    files = select_current_files(release, landing, days)
    archived_df = archive_lines(release, landing, files)

    def parse_feed(feed: Feed) -> DataFrame:
        return materialize(parse_lines(archived_df, feed), feed.name)

    def check_arrival() -> DataFrame:
        deliveries_df = record_deliveries(release, files, archived_df, days)
        return materialize_control_table(
            checks.required_feeds(
                create_days_dataframe(release.spark, days), deliveries_df
            ),
            "feeds",
        )

    def check_dates() -> DataFrame:
        has_date_field = col("feed") != ORDERS.name
        return materialize_control_table(
            checks.feed_dates(
                files.filter(has_date_field), archived_df.filter(has_date_field)
            ),
            "feeds",
        )

    *parsed_dfs, feed_status_df, date_checks_df = run_concurrently(
        release.spark,
        *(partial(parse_feed, feed) for feed in FEEDS),
        check_arrival,
        check_dates,
    )
    rejected_df = select_malformed_lines(*parsed_dfs)
    malformed_findings_df = materialize_control_table(
        checks.build_malformed_findings(rejected_df, files), "findings"
    )
    failures = {
        **dict.fromkeys(collect_control_days(malformed_findings_df), MALFORMED),
        **dict.fromkeys(
            collect_control_days(feed_status_df.filter("NOT day_ready")), INCOMPLETE
        ),
    }
    findings = {
        "required_feeds": checks.build_required_feed_findings(feed_status_df),
        "feed_dates": checks.build_feed_date_findings(date_checks_df),
        "malformed_lines": malformed_findings_df,
    }
    valid_days = [day for day in days if day not in failures]
    feeds = [filter_by_days(well_formed(df), valid_days) for df in parsed_dfs]
    return ReceivedFeeds(files, feeds, rejected_df, valid_days, failures, findings)


def store_received(release: Release, received: ReceivedFeeds) -> None:
    """Store the feeds for valid days and quarantine the malformed lines for all days."""
    run_concurrently(
        release.spark,
        partial(_replace_days, release, received.feeds, received.sound_days),
        partial(keep_rejected, release, received.rejected, received.files),
    )


def _replace_days(
    release: Release, feeds: Sequence[DataFrame], days: Sequence[date]
) -> None:
    """Overwrite the partitions for ``days`` in each feed table.

    The stored ``row_pos`` combines the day with the one-based line number within that day, so it
    is unique regardless of source and stable across reloads.
    """

    def store_feed(feed: Feed, df: DataFrame) -> None:
        blocks = split_skewed_groups(df, [DAY])
        numbered_df = with_preceding_aggregates(
            df, [DAY], ["row_pos"], blocks, before=(F.sum, lit(1))
        )
        row_pos_expr = (
            f"unix_date({DAY}) * {LINES_PER_FILE} + zeroifnull(before) + 1 AS row_pos"
        )
        output_df = numbered_df.selectExpr(row_pos_expr, DAY, *feed.fields, "file_id")
        release.replace(feed.table, output_df, days, folders=[DAY])

    run_concurrently(
        release.spark, *(partial(store_feed, *args) for args in zip(FEEDS, feeds))
    )
