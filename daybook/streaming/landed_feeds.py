"""Streaming version of the nightly run that processes or reprocesses each day as its files land."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from daybook.filesystem import Location
from daybook.frames import collect_control_days, materialize_control_table
from daybook.plans.archive import select_current_files
from daybook.plans.loading import DAY_STATUS
from daybook.plans.nightly import run_days
from daybook.rules import DEFAULT_RULES, Rules
from daybook.schemas import LISTING_SCHEMA
from daybook.sinks.folder import OutputFolder, Release
from daybook.sources.landing import FolderLanding, Landing
from daybook.sources.lookups import Lookups
from daybook.streaming.runner import publish_batches, read_stream

LANDED_FILES = "landed_files"


def run_as_files_land(
    listing_stream: DataFrame,
    landing: Landing,
    lookups: Lookups,
    out: OutputFolder,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Process an unordered stream of file listing rows, reading the files through ``landing``.

    A day is processed whenever one of its selected files changes. It stays ``incomplete`` until
    all three feeds arrive, an invalid redelivery unpublishes it, and a stale delivery is ignored.
    The archive is the only state: it supplies the feeds received in earlier batches.
    """

    def publish(batch_df: DataFrame, release: Release) -> None:
        batch_landing = replace(landing, listing=batch_df)
        files = select_current_files(
            release, batch_landing, collect_control_days(batch_landing.chosen())
        )
        days = collect_control_days(files.filter("is_landed"))
        if days or not release.has(DAY_STATUS):
            run_days(release, batch_landing, lookups, days, rules)

    publish_batches(listing_stream, out, LANDED_FILES, publish)


def run_new_files(
    folder: str, lookups: Lookups, out: OutputFolder, rules: Rules = DEFAULT_RULES
) -> None:
    """Process the files that have landed in ``folder`` since the last call, then stop.

    Spark's file source ignores empty files and files overwritten in place, but both affect a
    day's status. New files are therefore recorded in a journal, which is streamed instead.
    """
    landing = FolderLanding.from_folder(out.spark, folder).for_run(out)
    journal_path = f"{out.root}/arrivals"
    _record_new_files(landing.files, journal_path)
    run_as_files_land(
        read_stream(out.spark, journal_path, LISTING_SCHEMA),
        landing,
        lookups,
        out,
        rules,
    )


def _record_new_files(listing: DataFrame, journal_path: str) -> None:
    spark = listing.sparkSession
    journal_exists = Location(spark, journal_path).exists()
    seen_files = (
        spark.read.schema(LISTING_SCHEMA).parquet(journal_path)
        if journal_exists
        else listing.limit(0)
    )
    new_files = materialize_control_table(
        listing.join(seen_files, "file_id", "left_anti"), "landed files"
    )
    if not (journal_exists and new_files.isEmpty()):
        new_files.coalesce(1).write.parquet(journal_path, mode="append")
