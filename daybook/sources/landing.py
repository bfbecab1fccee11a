"""List the files delivered to the landing zone and read their lines as raw bytes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from codecs import BOM_UTF8
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from daybook.filesystem import FileEntry, Location, escape_glob
from daybook.frames import (
    Days,
    collect_bounded,
    collect_control_days,
    create_local_dataframe,
    filter_by_days,
    materialize_control_table,
)
from daybook.schemas import DAY, LINES_PER_FILE, LINES_SCHEMA, LISTING_SCHEMA, Feed
from daybook.sinks.folder import OutputFolder
from daybook.sources.catalog import catalog_files, build_file_glob
from daybook.sources.tables import Folder, read_table
from daybook.workspace import materialize


@dataclass(frozen=True, kw_only=True)
class Landing(ABC):
    """Base landing zone. ``scope`` filters files by day; ``listing`` overrides file discovery."""

    scope: Days = None
    listing: DataFrame | None = None

    @cached_property
    def files(self) -> DataFrame:
        """One row per file: ``file_id``, ``folder``, ``file_name`` and ``modified_at``."""
        return self._list() if self.listing is None else self.listing

    @cached_property
    def catalog(self) -> DataFrame:
        """The file catalog, materialized on first access so the whole run sees the same files."""
        return materialize_control_table(
            filter_by_days(catalog_files(self.files), self.scope), "landed files"
        )

    def for_run(self, output: OutputFolder, days: Days = None) -> Landing:
        """Return this landing zone scoped to ``days``, with file IDs stable within ``output``."""
        return self if days in (None, self.scope) else replace(self, scope=days)

    def days(self) -> list[date]:
        """Return every date from the first to the last business date that has a file."""
        dates = collect_control_days(self.chosen())
        num_days = (dates[-1] - dates[0]).days + 1 if dates else 0
        return [dates[0] + timedelta(days=offset) for offset in range(num_days)]

    def chosen(self, *feeds: Feed, days: Days = None) -> DataFrame:
        """Return catalog rows for the latest deliveries, optionally filtered by feed and day."""
        files = filter_by_days(self.catalog, days).filter("chosen")
        return (
            files.filter(col("feed").isin([feed.name for feed in feeds]))
            if feeds
            else files
        )

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Read ``row_pos``, ``file_id``, ``raw_line``, feed and day for the given catalog rows.

        ``crlf`` flags line endings that included a carriage return. Only these files are read.
        """
        file_rows = collect_bounded(files, "landed files")
        file_metadata = create_local_dataframe(
            files.sparkSession,
            [(file.file_id, file.feed, file[DAY]) for file in file_rows],
            f"file_id bigint, feed string, {DAY} date",
        )
        return self._read(file_rows).join(broadcast(file_metadata), "file_id")

    @abstractmethod
    def _list(self) -> DataFrame: ...

    @abstractmethod
    def _read(self, files: Sequence[Row]) -> DataFrame: ...


@dataclass(frozen=True)
class TableLanding(Landing):
    """A landing zone backed by preloaded file listing and line tables."""

    all_files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: Folder) -> TableLanding:
        return cls(
            read_table(spark, folder, "feed_files"),
            read_table(spark, folder, "feed_lines"),
        )

    def _list(self) -> DataFrame:
        return self.all_files

    def _read(self, files: Sequence[Row]) -> DataFrame:
        file_lines = self.lines.filter(
            col("file_id").isin([file.file_id for file in files])
        )
        return file_lines.withColumn("crlf", lit(False))


@dataclass(frozen=True)
class FolderLanding(Landing):
    """A landing zone backed by a filesystem directory, listed recursively.

    File IDs are assigned in name order. With ``register``, a registry stored in the job's output
    folder, IDs stay stable and are never reused, even as files are added or removed.
    """

    spark: SparkSession
    folder: str
    register: str | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> FolderLanding:
        location = Location(spark, str(folder))
        if not location.exists():
            raise FileNotFoundError(f"There is no folder {location}")
        return cls(spark, str(location))

    def for_run(self, output: OutputFolder, days: Days = None) -> Landing:
        scoped = super().for_run(output, days)
        registry_path = f"{output.root}/file_ids"
        return (
            scoped
            if self.register == registry_path
            else replace(scoped, register=registry_path)
        )

    def _list(self) -> DataFrame:
        files = sorted(
            Location(self.spark, self.folder).files(build_file_glob(self.scope))
        )
        if self.register:
            listing_rows = _register_files(self.spark, files, self.register)
        else:
            listing_rows = [
                (file_id, *file) for file_id, file in enumerate(files, start=1)
            ]
        return create_local_dataframe(self.spark, listing_rows, LISTING_SCHEMA)

    def _read(self, files: Sequence[Row]) -> DataFrame:
        """Read raw lines, checking each file's first bytes to restore the BOM that Spark strips."""
        schema = f"{LINES_SCHEMA}, crlf boolean"
        if not files:
            return create_local_dataframe(self.spark, [], schema)
        paths = {
            f.file_id: Location(self.spark, f"{f.folder}/{f.file_name}") for f in files
        }
        prefixes = {
            file_id: path.head(len(BOM_UTF8) + 1) for file_id, path in paths.items()
        }
        file_metadata = create_local_dataframe(
            self.spark,
            [
                (path.uri(), file_id, prefixes[file_id].startswith(BOM_UTF8))
                for file_id, path in paths.items()
            ],
            "uri string, file_id bigint, has_mark boolean",
        )
        bom_sql = f"if(has_mark AND line_no = 1, X'{BOM_UTF8.hex()}', X'')"
        lines = (
            _read_numbered_lines(self.spark, [str(path) for path in paths.values()])
            .join(broadcast(file_metadata), "uri")
            .withColumn("crlf", expr("substring(line, -1) = X'0D'"))
            .selectExpr(
                f"file_id * {LINES_PER_FILE} + line_no AS row_pos",
                "file_id",
                f"concat({bom_sql}, substring(line, 1, length(line) - int(crlf))) AS raw_line",
                "crlf",
            )
        )
        # Spark returns no rows for a file containing only a BOM, so add those rows explicitly.
        bom_only_rows = [
            (file_id * LINES_PER_FILE + 1, file_id, BOM_UTF8, False)
            for file_id in prefixes
            if prefixes[file_id] == BOM_UTF8
        ]
        return lines.union(create_local_dataframe(self.spark, bom_only_rows, schema))


def _register_files(
    spark: SparkSession, files: Sequence[FileEntry], registry_path: str
) -> list[tuple]:
    """Return listing rows with registry IDs, registering new files under the next available IDs."""
    existing_rows, max_id = [], 0
    if Location(spark, registry_path).exists():
        registry = spark.read.schema(LISTING_SCHEMA).parquet(registry_path)
        listing = create_local_dataframe(
            spark, [(None, *file) for file in files], LISTING_SCHEMA
        )
        matched = registry.join(
            broadcast(listing), list(FileEntry._fields), "left_semi"
        )
        existing_rows = collect_bounded(
            matched.select(registry.columns), "landed files"
        )
        max_id = registry.agg(F.max("file_id")).first()[0] or 0
    new_files = sorted(set(files) - {row[1:] for row in existing_rows})
    new_rows = [
        (file_id, *file) for file_id, file in enumerate(new_files, start=max_id + 1)
    ]
    if new_rows:
        # Write a single file so the append is atomic if the job is interrupted.
        create_local_dataframe(spark, new_rows, LISTING_SCHEMA).coalesce(
            1
        ).write.parquet(registry_path, mode="append")
    return [*existing_rows, *new_rows]


def _read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files in parallel splits, with LF as the only separator, and number lines per file.

    Scan IDs are consecutive within a split, but their starting value is nondeterministic. The scan
    is therefore materialized once, and each split's IDs are offset to follow the previous split.
    """
    scan = spark.read.text(
        [escape_glob(path) for path in paths], lineSep="\n"
    ).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS scan_no",
        "CAST(value AS binary) AS line",
    )
    lines = materialize(scan, "landed-lines")
    split_stats = lines.groupBy("uri", "split").agg(
        count("*").alias("size"), F.max("scan_no").alias("last")
    )
    cumulative_count = F.sum("size").over(Window.partitionBy("uri").orderBy("split"))
    offsets = split_stats.select(
        "uri", "split", (cumulative_count - col("last")).alias("shift")
    )
    return lines.join(materialize(offsets, "splits"), ["uri", "split"]).select(
        "uri", (col("scan_no") + col("shift")).alias("line_no"), "line"
    )
