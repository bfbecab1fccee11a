"""Manual rerun that rebuilds four upload bundles and four extracts for one day or a backfill."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, upper

from daybook.concurrency import run_concurrently
from daybook.frames import (
    collect_bounded,
    create_days_dataframe,
    collect_control_days,
    filter_by_days,
    materialize_control_table,
)
from daybook.functions.logic import first_matching_label
from daybook.operators import checks, documents
from daybook.operators.movements import stage_movements
from daybook.operators.order_lines import stage_lines
from daybook.plans.uploads import build_warehouse_bundles
from daybook.rules import DEFAULT_RULES, Rules
from daybook.schemas import DAY, FEEDS
from daybook.sinks.files import publish_bundles
from daybook.sinks.findings import record_findings
from daybook.sinks.folder import OutputFolder, Release
from daybook.sources.feeds import (
    select_malformed_lines,
    parse_lines,
    raise_if_malformed,
    well_formed,
)
from daybook.sources.landing import FolderLanding
from daybook.sources.lookups import Lookups
from daybook.workspace import materialize


def rerun_days(
    orders: DataFrame,
    movements: DataFrame,
    stock: DataFrame,
    lookups: Lookups,
    out: OutputFolder,
    days: Sequence[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild ``days`` (default: all days in the feeds) and return the manifest.

    If any feed has no rows for a day, that day is skipped with an error finding and its previously
    published output is preserved.
    """
    feeds = [filter_by_days(df, days) for df in (orders, movements, stock)]
    volumes = materialize_control_table(
        checks.count_daily_volumes(*feeds), "business days"
    )
    days = collect_control_days(volumes) if days is None else days
    feed_status = materialize_control_table(
        checks.required_feeds(create_days_dataframe(out.spark, days), volumes), "feeds"
    )
    ready_days = collect_control_days(feed_status.filter("day_ready"))

    orders, movements, stock = (filter_by_days(df, ready_days) for df in feeds)

    def publish(release: Release) -> DataFrame:
        lines = materialize(
            stage_lines(orders, lookups.account_crossref, rules), "order-lines"
        )
        inventory = stage_movements(movements, rules)
        bundles = [
            documents.sales_bundle(lines),
            documents.credit_bundle(lines),
            *build_warehouse_bundles(lines, inventory, stock, lookups.on_hand, rules),
        ]
        return publish_bundles(release, bundles, ready_days)

    findings = {"required_feeds": checks.build_required_feed_findings(feed_status)}
    with out.release() as release:
        steps = partial(publish, release), partial(
            record_findings, release, findings, days
        )
        return run_concurrently(out.spark, *steps)[0]


def rerun_folder(
    folder: str,
    day: date,
    lookups: Lookups,
    out: OutputFolder,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild one day from a folder containing its three feed files, which may have any names.

    Files are matched to feeds by extension; if several match, the first by name is used. A missing
    file or malformed line raises an error before anything is published.
    """
    landing = FolderLanding.from_folder(out.spark, folder)
    file_name = upper("file_name")
    feed_label = first_matching_label(
        {feed.name: file_name.endswith(feed.extension) for feed in FEEDS}
    )
    files = materialize_control_table(
        landing.files.withColumns({"feed": feed_label, DAY: lit(day)})
        .withColumn("first_id", F.min("file_id").over(Window.partitionBy("feed")))
        .filter("feed IS NOT NULL AND file_id = first_id"),
        "landed files",
    )
    found_feeds = {file.feed for file in collect_bounded(files, "landed files")}
    missing_extensions = [
        feed.extension for feed in FEEDS if feed.name not in found_feeds
    ]
    if missing_extensions:
        raise FileNotFoundError(
            f"{folder} has no {' or '.join(missing_extensions)} file"
        )
    lines = landing.lines_of(files)
    parsed = [materialize(parse_lines(lines, feed), feed.name) for feed in FEEDS]
    raise_if_malformed(select_malformed_lines(*parsed))
    return rerun_days(*map(well_formed, parsed), lookups, out, [day], rules)
