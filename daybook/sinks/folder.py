"""A versioned output folder in which each run commits atomically.

A run writes its tables to new directories, then commits a small index file that maps each table's
releases to the logical partitions (usually days) they contain::

    <root>/tables/<table>/release=<id>/...
    <root>/index/0000000007.json

Readers use the latest index, so uncommitted runs are never visible. A rerun replaces only the days
it covers, including any that are now empty. Files are never deleted or overwritten. Concurrent
writers to the same folder are not supported.
"""

from __future__ import annotations

import fnmatch
import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from daybook.filesystem import Location
from daybook.frames import create_local_dataframe
from daybook.schemas import DAY

# The single logical partition of a table with no partition key.
WHOLE_TABLE = [()]

_ROWS_PER_CHUNK = 16_384
_TASKS_PER_FOLDER = 8


def _labels(partitions: Iterable[Any]) -> set[str]:
    """Convert partition key values (scalars or tuples) to the labels used in the index."""
    return {
        "/".join(map(str, key if isinstance(key, tuple) else (key,)))
        for key in partitions
    }


class FolderSnapshot:
    """A point-in-time view of an output folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        names = fnmatch.filter(Location(spark, f"{root}/index").names(), "*.json")
        index_json = (
            Location(spark, f"{root}/index/{names[-1]}").read_text() if names else "{}"
        )
        index = json.loads(index_json)
        self._older_indexes = [f"{root}/index/{name}" for name in names[:-1]]
        self.number: int = index.get("number", 0)
        self.notes: dict[str, Any] = index.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = index.get("tables", {})

    def has(self, table: str) -> bool:
        return table in self._tables

    def days(self, table: str) -> list[date]:
        """Return the partition dates of a table keyed by day, including empty partitions."""
        labels = set().union(*self._entry(table)["releases"].values())
        return sorted(map(date.fromisoformat, labels))

    def read(self, table: str, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a table's current rows, optionally limited to the given partitions."""
        entry = self._entry(table)
        schema = StructType.fromJson(entry["schema"])
        requested_labels = None if partitions is None else _labels(partitions)
        active_partitions = [
            (release_id, label)
            for release_id, labels in entry["releases"].items()
            for label in labels
            if requested_labels is None or label in requested_labels
        ]
        if not active_partitions:
            return create_local_dataframe(self.spark, [], schema)
        paths = sorted(
            {self._folder(table, release_id) for release_id, _ in active_partitions}
        )
        reader = self.spark.read.schema(
            StructType(list(schema)).add("release", "string")
        )
        df = reader.option("basePath", f"{self.root}/tables/{table}").parquet(*paths)
        if entry["key"]:
            in_list = ", ".join(
                f"'{release_id}/{label}'" for release_id, label in active_partitions
            )
            df = df.filter(
                f"concat_ws('/', release, {', '.join(entry['key'])}) IN ({in_list})"
            )
        return df.selectExpr(schema.names)

    def unused_paths(self) -> list[str]:
        """List table directories from superseded or uncommitted runs, plus old index files."""
        referenced_paths = {
            self._folder(table, release_id)
            for table, entry in self._tables.items()
            for release_id in entry["releases"]
        }
        all_paths = [
            f"{self.root}/tables/{table}/{name}"
            for table in Location(self.spark, f"{self.root}/tables").names()
            for name in Location(self.spark, f"{self.root}/tables/{table}").names()
        ]
        return [
            path for path in all_paths if path not in referenced_paths
        ] + self._older_indexes

    def _entry(self, table: str) -> dict[str, Any]:
        if not self.has(table):
            raise FileNotFoundError(
                f"No table {table} has been published in {self.root}"
            )
        return self._tables[table]

    def _folder(self, table: str, release_id: str) -> str:
        return f"{self.root}/tables/{table}/release={release_id}"


class Release(FolderSnapshot):
    """A run's transaction. It can read its own writes; other readers see them after commit."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.number += 1
        self.id = f"{self.number}-{uuid4().hex[:8]}"

    def replace(
        self,
        table: str,
        df: DataFrame,
        partitions: Sequence[Any],
        key: Sequence[str] = (DAY,),
        folders: Sequence[str] = (),
    ) -> None:
        """Overwrite ``partitions``, the values of ``key`` covered by this run, with ``df``.

        For large tables, set ``folders`` to the physical partition columns. If this produces
        many directories, call ``repartition_by_folder`` first.
        """
        self.withdraw(table, partitions)
        self.append(table, df, partitions, key, folders)

    def overwrite(self, table: str, df: DataFrame) -> None:
        self.replace(table, df, WHOLE_TABLE, key=())

    def append(
        self,
        table: str,
        df: DataFrame,
        partitions: Sequence[Any],
        key: Sequence[str] = (DAY,),
        folders: Sequence[str] = (),
    ) -> None:
        """Append ``df`` to ``partitions``. A release can write to each table at most once."""
        if self.has(table) and self._entry(table)["key"] != list(key):
            raise ValueError(
                f"{table} in {self.root} is stored by another key than {list(key)}"
            )
        # Coalesce driver-local control tables to avoid writing one file per core.
        df = df.coalesce(1) if df.isLocal() else df
        df.write.partitionBy(*folders).parquet(self._folder(table, self.id))
        entry = self._tables.setdefault(table, {"releases": {}})
        entry.update(key=list(key), folders=list(folders), schema=df.schema.jsonValue())
        entry["releases"][self.id] = sorted(_labels(partitions))

    def withdraw(self, table: str, partitions: Iterable[Any]) -> None:
        if self.has(table):
            removed = _labels(partitions)
            entry = self._tables[table]
            remaining = {
                release_id: sorted(set(labels) - removed)
                for release_id, labels in entry["releases"].items()
            }
            entry["releases"] = {
                release_id: labels for release_id, labels in remaining.items() if labels
            }

    def compact(self) -> None:
        """Rewrite partitions fragmented by appends so that each is stored in a single release."""
        for table, entry in list(self._tables.items()):
            release_counts = Counter(
                label for labels in entry["releases"].values() for label in labels
            )
            if fragmented := [
                label for label, count in release_counts.items() if count > 1
            ]:
                df = self.read(table, fragmented).hint("rebalance", *entry["folders"])
                self.replace(table, df, fragmented, entry["key"], entry["folders"])

    def commit(self) -> None:
        index = {"number": self.number, "notes": self.notes, "tables": self._tables}
        Location(self.spark, f"{self.root}/index/{self.number:010d}.json").create(
            json.dumps(index)
        )


def repartition_by_folder(df: DataFrame, *folders: str) -> DataFrame:
    """Repartition by output directory to limit small files, keeping rows in source file order.

    Chunks of consecutive row positions are salted round-robin, spreading large partitions across
    tasks while keeping small ones together. Rebalancing splits any that are still too large.
    """
    salt = expr(f"pmod(row_pos div {_ROWS_PER_CHUNK}, {_TASKS_PER_FOLDER})")
    rebalanced = (
        df.withColumn("_turn", salt).hint("rebalance", *folders, "_turn").drop("_turn")
    )
    return rebalanced.sortWithinPartitions(*folders, "row_pos")


class OutputFolder:
    """Entry point for publishing and reading a job's output."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(Location(spark, str(root)))

    def contents(self) -> FolderSnapshot:
        return FolderSnapshot(self.spark, self.root)

    def read(self, table: str, partitions: Iterable[Any] | None = None) -> DataFrame:
        return self.contents().read(table, partitions)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Yield a release and commit it atomically on exit, unless the block raises."""
        release = Release(self.spark, self.root)
        yield release
        release.commit()
