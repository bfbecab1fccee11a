"""Landing area jobs: archive, validate, quarantine and scrub delivered files."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from daybook.frames import (
    Days,
    collect_bounded,
    create_days_dataframe,
    collect_control_days,
    materialize_control_table,
)
from daybook.operators import checks
from daybook.operators.sheets import Bundle, Sheet
from daybook.plans.archive import archive_lines, select_current_files, record_deliveries
from daybook.schemas import DAY, FEEDS, MOVEMENTS, ORDERS, STOCK, Feed
from daybook.sinks.files import publish_bundles
from daybook.sinks.findings import record_findings
from daybook.sinks.folder import OutputFolder, Release, repartition_by_folder
from daybook.sources.feeds import (
    select_malformed_lines,
    parse_lines,
    raise_if_malformed,
    scrub_lines,
    well_formed,
)
from daybook.sources.landing import Landing
from daybook.workspace import materialize, scratch_scope

QUARANTINE = "quarantine"
# The spelling is intentional: downstream tools expect this exact file name.
SCRUBBED_FILE = "IPS_DALY.txt"


def run_intake(landing: Landing, out: OutputFolder, days: Days = None) -> DataFrame:
    """Archive the latest delivery of each feed for ``days`` (default: all days with a delivery)."""
    landing = landing.for_run(out, days)
    days = collect_control_days(landing.chosen())
    with out.release() as release:
        files = select_current_files(release, landing, days)
        return record_deliveries(
            release, files, archive_lines(release, landing, files), days
        )


def archive_backlog(landing: Landing, out: OutputFolder, num_batches: int) -> None:
    """Archive a backlog in batches, oldest files first, so a failure loses at most one batch.

    Each batch reads only its own files, so files from earlier batches can be deleted meanwhile.
    """
    files = landing.for_run(out).files
    # Cast to string, since Python would interpret these naive timestamps in the local time zone.
    arrival_col = col("modified_at").cast("string")
    arrival_times = sorted(
        row[0] for row in collect_bounded(files.select(arrival_col).distinct(), "files")
    )
    batch_size = max(math.ceil(len(arrival_times) / num_batches), 1)
    for start in range(0, max(len(arrival_times), 1), batch_size):
        batch_df = files.filter(
            arrival_col.isin(arrival_times[start : start + batch_size])
        )
        with scratch_scope(out.spark):
            run_intake(replace(landing, listing=batch_df), out)


def keep_rejected(
    release: Release, rejected_df: DataFrame, files: DataFrame
) -> DataFrame:
    """Overwrite the quarantined lines for ``files`` only and return the stored rows."""
    key_cols = [DAY, "file_id"]
    partitions = [
        tuple(row) for row in collect_bounded(files.select(key_cols), "landed files")
    ]
    release.replace(
        QUARANTINE,
        repartition_by_folder(rejected_df, DAY),
        partitions,
        key_cols,
        folders=[DAY],
    )
    return release.read(QUARANTINE, partitions)


def quarantine_deliveries(
    landing: Landing, out: OutputFolder, days: Days = None
) -> DataFrame:
    """Quarantine malformed lines from all deliveries, superseded or not, for distributor review.

    Malformed lines in a selected file also produce an error finding.
    """
    landing = landing.for_run(out, days)
    files = landing.catalog.filter("feed IS NOT NULL")
    lines_df = landing.lines_of(files)
    days = collect_control_days(files)
    with out.release() as release:
        rejected_df = select_malformed_lines(
            *(parse_lines(lines_df, feed) for feed in FEEDS)
        )
        quarantined_df = keep_rejected(release, rejected_df, files)
        findings_df = checks.build_malformed_findings(
            quarantined_df, files.filter("chosen")
        )
        record_findings(release, {"malformed_lines": findings_df}, days)
    return quarantined_df.join(broadcast(files.select("file_id", "chosen")), "file_id")


def read_feed(
    landing: Landing,
    feed: Feed,
    out: OutputFolder,
    days: Days = None,
    strict: bool = False,
) -> DataFrame:
    """Parse a feed's selected files into typed rows.

    Malformed lines are written to ``rejected_<feed>`` in ``out``. With ``strict``, they also
    raise ``MalformedFeedError`` after being written.
    """
    landing = landing.for_run(out, days)
    files = landing.chosen(feed)
    rejected_table = f"rejected_{feed.name}"
    parsed_df = materialize(parse_lines(landing.lines_of(files), feed), feed.name)
    days = collect_control_days(files)
    with out.release() as release:
        release.replace(rejected_table, select_malformed_lines(parsed_df), days)
    if strict:
        raise_if_malformed(out.read(rejected_table, days))
    return well_formed(parsed_df)


def check_feeds_arrived(
    landing: Landing, out: OutputFolder, days: Days = None
) -> DataFrame:
    """Check that each day has all three feeds; record an error if any is missing or empty."""
    landing = landing.for_run(out, days)
    days = landing.days() if days is None else days
    files = landing.chosen()
    file_sizes_df = checks.with_file_sizes(files, landing.lines_of(files))
    received_df = file_sizes_df.select(DAY, "feed", "file_id", "line_count")
    feed_status_df = materialize_control_table(
        checks.required_feeds(create_days_dataframe(out.spark, days), received_df),
        "feeds",
    )
    with out.release() as release:
        record_findings(
            release,
            {"required_feeds": checks.build_required_feed_findings(feed_status_df)},
            days,
        )
    return feed_status_df


def check_feeds_current(
    landing: Landing, out: OutputFolder, days: Days = None
) -> DataFrame:
    """Check the dates in movement and stock files; record a warning for each stale file."""
    landing = landing.for_run(out, days)
    files = landing.chosen(MOVEMENTS, STOCK)
    date_checks_df = materialize_control_table(
        checks.feed_dates(files, landing.lines_of(files)), "deliveries"
    )
    with out.release() as release:
        record_findings(
            release,
            {"feed_dates": checks.build_feed_date_findings(date_checks_df)},
            collect_control_days(files),
        )
    return date_checks_df


def write_scrubbed_orders(
    landing: Landing, out: OutputFolder, days: Days = None
) -> DataFrame:
    """Write a scrubbed UTF-8 copy of each order file for tools that cannot parse quotes or commas."""
    landing = landing.for_run(out, days)
    files = landing.chosen(ORDERS)
    scrubbed_df = materialize(scrub_lines(landing.lines_of(files)), "scrubbed")
    sheet = Sheet(SCRUBBED_FILE, {"line": "line_text"}, scrubbed_df, has_header=False)
    with out.release() as release:
        publish_bundles(release, [Bundle.of(sheet)], collect_control_days(files))
    return scrubbed_df
