"""Archive exact copies of each day's selected deliveries, so they outlast the landing folder."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, date_format, lit, size

from daybook.filesystem import NO_CHECKSUM_FILES, Location
from daybook.frames import (
    Days,
    collect_bounded,
    create_days_dataframe,
    collect_control_days,
    create_local_dataframe,
    filter_by_days,
    materialize_control_table,
)
from daybook.functions.logic import first_matching_label
from daybook.operators import checks
from daybook.schemas import DAY, FEEDS, LINES_PER_FILE
from daybook.sinks.folder import (
    FolderSnapshot,
    OutputFolder,
    Release,
    repartition_by_folder,
)
from daybook.sources.landing import FolderLanding, Landing

ARCHIVE = "archive"
DELIVERIES = "deliveries"

_PARTITION_COLUMNS = [DAY, "feed"]
_FILE_COLUMNS = [*_PARTITION_COLUMNS, "file_id", "folder", "file_name", "modified_at"]


def select_current_files(
    snapshot: FolderSnapshot, landing: Landing, days: Sequence[date]
) -> DataFrame:
    """Select the latest delivery per day and feed across landed and archived files.

    ``is_landed`` is false for archive-only files. ``delivery_ids`` lists every delivery ever seen.
    """
    landed_df = filter_by_days(landing.catalog, days).selectExpr(
        *_FILE_COLUMNS, "true AS is_landed", "array(file_id) AS delivery_ids"
    )
    files = collect_bounded(landed_df, "landed files")
    if snapshot.has(DELIVERIES):
        archived_df = snapshot.read(DELIVERIES, days).withColumn(
            "is_landed", lit(False)
        )
        files += collect_bounded(
            archived_df.select(landed_df.columns), "archived files"
        )
    files_by_partition = defaultdict(list)
    for file in files:
        files_by_partition[file[DAY], file.feed].append(file)
    current_files = []
    for candidates in files_by_partition.values():
        latest = max(
            candidates,
            key=lambda file: (file.modified_at, -file.file_id, file.is_landed),
        )
        current_files.append(
            (
                *latest[:-1],
                sorted(
                    {file_id for file in candidates for file_id in file.delivery_ids}
                ),
            )
        )
    return create_local_dataframe(snapshot.spark, current_files, landed_df.schema)


def archive_lines(release: Release, landing: Landing, files: DataFrame) -> DataFrame:
    """Archive the landed files from ``select_current_files`` and return the lines of all ``files``.

    A (day, feed) partition with no newer delivery is left unchanged.
    """
    landed_df = files.filter("is_landed")
    lines_df = repartition_by_folder(landing.lines_of(landed_df), *_PARTITION_COLUMNS)
    release.replace(
        ARCHIVE,
        lines_df,
        _collect_partitions(landed_df),
        key=_PARTITION_COLUMNS,
        folders=_PARTITION_COLUMNS,
    )
    return release.read(ARCHIVE, _collect_partitions(files))


def record_deliveries(
    release: Release, files: DataFrame, archived_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Record the source file and archived size for each day's staged file names."""
    staged_name = first_matching_label(
        {feed.staged_name: col("feed") == feed.name for feed in FEEDS}
    )
    metadata_df = checks.with_file_sizes(files, archived_df).select(
        *_FILE_COLUMNS,
        date_format(DAY, "MMddyyyy").alias("day_folder"),
        staged_name.alias("staged_name"),
        (size("delivery_ids") - 1).cast("bigint").alias("superseded"),
        "line_count",
        "byte_count",
        "delivery_ids",
    )
    deliveries_df = materialize_control_table(metadata_df, "deliveries")
    release.replace(DELIVERIES, deliveries_df, days)
    return deliveries_df.drop("folder", "modified_at", "delivery_ids")


def restore_days(
    archive: OutputFolder, target_dir: str, days: Days = None
) -> DataFrame:
    """Restore files for ``days`` (default: all) to ``<target_dir>/<day_folder>/<staged_name>``.

    Each day's folder can be passed to ``rerun_folder``. Files are restored as delivered, except
    that a missing trailing newline is added. The archive is not modified, and an existing target
    file raises ``FileExistsError``.

    Returns each day's three feeds with their ``status``: ``ok``, ``empty`` or ``missing``.
    """
    spark = archive.spark
    snapshot = archive.contents()
    deliveries_df = materialize_control_table(
        snapshot.read(DELIVERIES, days), "archived files"
    )
    destinations = {
        (file[DAY], file.feed): Location(
            spark, f"{target_dir}/{file.day_folder}/{file.staged_name}"
        )
        for file in collect_bounded(deliveries_df, "archived files")
    }
    for destination in destinations.values():
        if destination.exists():
            raise FileExistsError(f"{destination} exists already")
    temp_dir = (
        f"{Location(spark, str(target_dir)).make_temporary_folder('_restoring-')}/files"
    )
    # Large deliveries are sorted and written in parallel; only part file concatenation is serial.
    (
        snapshot.read(ARCHIVE, destinations)
        .repartitionByRange(*_PARTITION_COLUMNS, "row_pos")
        .sortWithinPartitions(*_PARTITION_COLUMNS, "row_pos")
        .selectExpr(
            *_PARTITION_COLUMNS,
            "string(concat(raw_line, if(crlf, X'0D', X''))) AS line",
        )
        .write.options(**NO_CHECKSUM_FILES)
        .partitionBy(_PARTITION_COLUMNS)
        .text(temp_dir)
    )
    for (day, feed), destination in destinations.items():
        partition_dir = f"{temp_dir}/{DAY}={day}/feed={feed}"
        part_names = sorted(
            Location(spark, partition_dir).names(), key=_parse_part_numbers
        )
        match [Location(spark, f"{partition_dir}/{name}") for name in part_names]:
            case []:
                destination.create()
            case [output_file]:
                output_file.move_to(destination)
            case part_files:
                output_file = Location(spark, f"{partition_dir}/whole")
                output_file.concatenate(part_files)
                output_file.move_to(destination)
    requested_days_df = create_days_dataframe(
        spark, collect_control_days(deliveries_df) if days is None else days
    )
    restored_df = deliveries_df.select(
        *_PARTITION_COLUMNS, "day_folder", "staged_name", "file_id", "line_count"
    )
    return materialize_control_table(
        checks.required_feeds(requested_days_df, restored_df), "feeds"
    )


def read_restored(target_dir: str, restored_df: DataFrame) -> DataFrame:
    """Read the current lines of the files listed by ``restore_days`` from ``target_dir``.

    An empty file produces one row, with ``line_no`` 0 and a null ``raw_line``.
    """
    landing = FolderLanding.from_folder(restored_df.sparkSession, target_dir)
    join_keys = ["day_folder", "staged_name"]
    listing_df = landing.files.selectExpr(
        "*", "split_part(folder, '/', -1) AS day_folder", "file_name AS staged_name"
    )
    files = materialize_control_table(
        listing_df.join(
            restored_df.withColumnRenamed("file_id", "source_id"), join_keys
        ),
        "files",
    )
    lines_df = landing.lines_of(files).selectExpr(
        "file_id", f"row_pos % {LINES_PER_FILE} AS line_no", "raw_line"
    )
    empty_files_df = files.join(
        lines_df.select("file_id").distinct(), "file_id", "left_anti"
    )
    return (
        lines_df.union(empty_files_df.selectExpr("file_id", "0L", "NULL"))
        .join(broadcast(files), "file_id")
        .selectExpr(DAY, *join_keys, "source_id AS file_id", "line_no", "raw_line")
    )


def _parse_part_numbers(name: str) -> tuple[int, int]:
    """Parse the task number and the per-task file number from a part file name."""
    task_number, file_number = re.fullmatch(
        r"part-(\d+)-.*[.-]c(\d+)\.txt.*", name
    ).groups()
    return int(task_number), int(file_number)


def _collect_partitions(files: DataFrame) -> list[tuple]:
    return [
        tuple(row)
        for row in collect_bounded(files.select(_PARTITION_COLUMNS), "landed files")
    ]
