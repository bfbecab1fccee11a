"""Run the daily jobs from the command line or a scheduler.

The exit status is 1 if the job fails or records an error finding for any of its days.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.frames import collect_bounded, filter_by_days
from daybook.operators.checks import ERROR
from daybook.plans import history, intake, staging
from daybook.plans.archive import restore_days
from daybook.plans.loading import import_feeds, load_feeds
from daybook.plans.nightly import run_nightly
from daybook.plans.reporting import publish_reports, republish_reports
from daybook.plans.rerun import rerun_days, rerun_folder
from daybook.plans.uploads import export_staged_lines
from daybook.queries.registry import all_queries
from daybook.rules import Rules
from daybook.schemas import DAY, MOVEMENTS, ORDERS, STOCK
from daybook.session import build_session
from daybook.sinks.findings import FINDINGS
from daybook.sinks.folder import OutputFolder
from daybook.sources import published
from daybook.sources.feeds import MalformedFeedError
from daybook.sources.landing import FolderLanding, Landing
from daybook.sources.lookups import Lookups
from daybook.sources.tables import Inputs, read_feeds, read_table
from daybook.streaming import orders, stock
from daybook.streaming.landed_feeds import run_new_files
from daybook.streaming.runner import CheckpointMismatchError, read_stream

# Errors that are reported as a one-line message, without a traceback.
_EXPECTED_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    MalformedFeedError,
    CheckpointMismatchError,
)

# Maps each streaming table to its source feed.
_STREAMED_FEEDS = {
    orders.NUMBERED_LINES: ORDERS,
    orders.FIRST_DELIVERIES: ORDERS,
    orders.POSTING_DAY_TOTALS: ORDERS,
    stock.SHORTFALL_ALERTS: ORDERS,
    stock.TRANSFERS: MOVEMENTS,
    stock.CURRENT_STOCK: STOCK,
}


class Commands:
    """CLI command handlers. Each method's docstring is used as the command's help text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self._spark = spark
        self._source = getattr(args, "source", None)
        self._settings = json.loads(args.settings.read_text()) if args.settings else {}
        self._rules = Rules.from_settings(self._settings.get("rules", {}))
        self._out = OutputFolder(spark, args.out)
        self._days = getattr(args, "days", None)
        self._name = getattr(args, "name", None)
        self._cutoff = getattr(args, "cutoff", None)

    def nightly(self) -> bool:
        """Archive, validate and stage landed files, then publish uploads, extracts and reports."""
        run_nightly(self._landing, self._lookups, self._out, self._days, self._rules)
        return self._report(
            "required_feeds", "feed_dates", "malformed_lines", "report_flags"
        )

    def catch_up(self) -> bool:
        """Run the nightly job for the days whose files have changed since the last catch-up."""
        run_new_files(self._source, self._lookups, self._out, self._rules)
        return True

    def intake(self) -> bool:
        """Archive and validate landed files and write scrubbed order files, without posting."""
        steps = (
            intake.run_intake,
            intake.check_feeds_arrived,
            intake.check_feeds_current,
            intake.quarantine_deliveries,
            intake.write_scrubbed_orders,
        )
        for step in steps:
            step(self._landing, self._out, self._days)
        return self._report("required_feeds", "feed_dates", "malformed_lines")

    def load(self) -> bool:
        """Archive and validate landed files and store feeds for valid days, without publishing."""
        load_feeds(self._landing, self._out, self._days)
        return self._report("required_feeds", "feed_dates", "malformed_lines")

    def import_feeds(self) -> bool:
        """Import externally loaded feeds into the stored feed tables."""
        import_feeds(read_feeds(self._spark, self._source), self._out, self._days)
        return True

    def restore(self) -> bool:
        """Restore archived days to --out as folders of feed files, for use with rerun-files."""
        restored = restore_days(
            OutputFolder(self._spark, self._source), self._out.root, self._days
        )
        failed_feeds = sorted(
            collect_bounded(restored.filter("status != 'ok'"), "feeds")
        )
        for feed in failed_feeds:
            print(
                feed[DAY],
                ERROR,
                feed.feed,
                f"The archived feed is {feed.status}",
                sep="\t",
            )
        return not failed_feeds

    def load_orders(self) -> bool:
        """Overwrite the delivered days in the stored order history."""
        history.load_landed_orders(self._landing, self._out, self._days)
        return True

    def rerun(self) -> bool:
        """Rebuild the uploads and extracts from the loaded feeds."""
        feeds = read_feeds(self._spark, self._source)
        rerun_days(*feeds, self._lookups, self._out, self._days, self._rules)
        return self._report("required_feeds")

    def rerun_files(self) -> bool:
        """Rebuild one day from a folder containing its .TXT, .CDT and .CDP files."""
        if len(self._days or ()) != 1:
            raise SystemExit("rerun-files needs --days with a single day")
        rerun_folder(self._source, self._days[0], self._lookups, self._out, self._rules)
        return self._report("required_feeds")

    def stage(self) -> bool:
        """Store the staged order lines and the inventory table."""
        args = (self._out, self._days, self._rules)
        staging.store_order_lines(
            self._table("order_feed"), self._lookups.account_crossref, *args
        )
        staging.store_inventory(self._table("movement_feed"), *args)
        return True

    def reports(self) -> bool:
        """Publish the flagged reports, reusing the nightly tables if the source has them."""
        source = OutputFolder(self._spark, self._source)
        args = (self._out, self._days, self._rules)
        if source.contents().has(staging.NUMBERED_ORDERS):
            republish_reports(source, self._lookups, *args)
        else:
            feeds = self._table("order_feed"), self._table("movement_feed")
            publish_reports(*feeds, self._lookups, *args)
        return self._report("report_flags")

    def merge_history(self) -> bool:
        """Merge days into the order line ledger and the stock history."""
        history.merge_line_ledger(self._table("order_feed"), self._out, self._days)
        history.merge_stock_history(self._table("stock_feed"), self._out, self._days)
        return self._report("changed_snapshots")

    def query(self) -> bool:
        """Run an audit, analysis or model and store its result in a table of the same name."""
        inputs = Inputs(
            self._source, self._rules, self._lookups.present(), self._cutoff
        )
        with self._out.release() as release:
            release.overwrite(
                self._name, all_queries()[self._name](self._spark, inputs)
            )
        self._out.read(self._name).show()
        return True

    def stream(self) -> bool:
        """Update a streaming table with newly arrived feed files."""
        df = read_stream(
            self._spark, self._source, _STREAMED_FEEDS[self._name].table_schema
        )
        match self._name:
            case orders.NUMBERED_LINES:
                orders.number_arriving_lines(df, self._out, self._rules)
            case orders.FIRST_DELIVERIES:
                orders.deduplicate_order_stream(df, self._out)
            case orders.POSTING_DAY_TOTALS:
                orders.keep_posting_day_totals(df, self._out)
            case stock.SHORTFALL_ALERTS:
                if self._lookups.on_hand is None:
                    raise SystemExit(
                        f"{self._name} needs the on_hand lookup in --settings"
                    )
                stock.emit_shortfall_alerts(
                    df, self._lookups.on_hand, self._out, self._rules
                )
            case stock.TRANSFERS:
                stock.export_arriving_transfers(df, self._out, self._rules)
            case stock.CURRENT_STOCK:
                stock.upsert_current_stock(df, self._out)
        return True

    def uploads(self) -> bool:
        """Publish the nightly sales and credit bundles from the stored order lines."""
        export_staged_lines(self._out, self._days)
        return True

    def files(self) -> bool:
        """List the published sheets with their row counts and folders."""
        manifest = published.read_manifest(self._out, self._days)
        for file in sorted(collect_bounded(manifest, "files")):
            print(
                file[DAY],
                file.sheet,
                file.row_count,
                f"{self._out.root}/{file.path}",
                sep="\t",
            )
        return True

    def verify(self) -> bool:
        """Verify the published sheets against their manifest and list any mismatches."""
        mismatches = published.verify_files(self._out, self._days).filter("NOT agrees")
        files = sorted(collect_bounded(mismatches, "files"))
        for file in files:
            print(
                file[DAY],
                file.sheet,
                f"{file.rows_found} of {file.row_count} rows",
                f"quantity {file.qty_found} of {file.qty_total}",
                f"{file.misshapen_rows} misshapen",
                "header right" if file.header_ok else "header wrong",
                sep="\t",
            )
        return not files

    def compact(self) -> bool:
        """Compact streaming appends and consolidate merged days into the order line ledger."""
        with self._out.release() as release:
            release.compact()
        if release.has(history.LINE_VERSIONS):
            history.compact_line_ledger(self._out)
        return True

    def unused(self) -> bool:
        """List orphaned paths left by superseded or incomplete runs."""
        for path in published.unused_paths(self._out):
            print(path)
        return True

    @cached_property
    def _landing(self) -> Landing:
        return FolderLanding.from_folder(self._spark, self._source).for_run(
            self._out, self._days
        )

    @cached_property
    def _lookups(self) -> Lookups:
        lookups = Lookups.from_sources(self._spark, self._settings.get("lookups", {}))
        return history.snapshot_lookups(lookups, self._out)

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._source, name)

    def _report(self, *check_names: str) -> bool:
        """Print the findings for the given checks and return True if there are no errors."""
        findings_df = self._out.read(FINDINGS).filter(
            col("check_name").isin(*check_names)
        )
        findings = sorted(
            collect_bounded(filter_by_days(findings_df, self._days), "findings")
        )
        for finding in findings:
            print(
                finding[DAY],
                finding.severity,
                finding.subject,
                finding.message,
                sep="\t",
            )
        return all(finding.severity != ERROR for finding in findings)


# Commands grouped by input source.
_COMMANDS: dict[str | None, tuple[Callable[[Commands], bool], ...]] = {
    "folder of delivered files": (
        Commands.nightly,
        Commands.catch_up,
        Commands.intake,
        Commands.load,
        Commands.load_orders,
        Commands.rerun_files,
    ),
    "output folder of nightly runs, or folder of Parquet feeds": (
        Commands.rerun,
        Commands.stage,
        Commands.reports,
        Commands.merge_history,
        Commands.query,
        Commands.import_feeds,
    ),
    "output folder that holds the archive": (Commands.restore,),
    "folder in which Parquet files of one feed arrive": (Commands.stream,),
    None: (
        Commands.uploads,
        Commands.files,
        Commands.verify,
        Commands.compact,
        Commands.unused,
    ),
}


def day_range(text: str) -> list[date]:
    """Parse a single date (``2025-03-11``) or an inclusive range (``2025-03-01..2025-03-11``)."""
    start, _, end = text.partition("..")
    first = date.fromisoformat(start)
    last = date.fromisoformat(end or start)
    if last < first:
        raise ValueError(f"{last} is before {first}")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    names = {
        Commands.query: sorted(all_queries()),
        Commands.stream: sorted(_STREAMED_FEEDS),
    }
    for source_help, methods in _COMMANDS.items():
        for method in methods:
            name = method.__name__.replace("_", "-")
            command = subparsers.add_parser(
                name, help=method.__doc__, description=method.__doc__
            )
            command.set_defaults(run=method)
            if method in names:
                name_help = ", ".join(names[method])
                command.add_argument(
                    "name", choices=names[method], metavar="name", help=name_help
                )
            if source_help:
                command.add_argument("source", help=source_help)
            command.add_argument("--out", required=True, help="output folder")
            command.add_argument(
                "--settings", type=Path, help="JSON file of lookups and rules"
            )
            if method is Commands.query:
                cutoff_help = "the last day that a model learns from"
                command.add_argument(
                    "--cutoff", type=date.fromisoformat, help=cutoff_help
                )
            if method not in (
                Commands.catch_up,
                Commands.compact,
                Commands.unused,
                *names,
            ):
                command.add_argument(
                    "--days", type=day_range, help="DAY or FIRST..LAST; else all"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    try:
        return 0 if args.run(Commands(build_session(), args)) else 1
    except _EXPECTED_ERRORS as error:
        print(f"daybook: {error}", file=sys.stderr)
        return 1
