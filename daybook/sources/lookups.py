"""Readers for lookup and control tables stored in a database, catalog or folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from daybook.schemas import LOOKUP_SCHEMAS
from daybook.sources.tables import Folder, conform_to_schema, read_table

Source = str | Mapping[str, Any]


@dataclass(frozen=True)
class Lookups:
    """Optional lookup tables. Jobs skip any step whose lookup is missing.

    Without ``report_flags``, every non-empty report is published.
    """

    account_crossref: DataFrame | None = None
    item_master: DataFrame | None = None
    on_hand: DataFrame | None = None
    report_flags: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: Folder, *names: str) -> Lookups:
        """Load the named lookups (all four by default) from a folder of Parquet tables."""
        return cls(
            **{
                name: read_table(spark, folder, name)
                for name in names or LOOKUP_SCHEMAS
            }
        )

    @classmethod
    def from_sources(
        cls, spark: SparkSession, sources: Mapping[str, Source]
    ) -> Lookups:
        return cls(
            **{
                name: read_lookup(spark, name, source)
                for name, source in sources.items()
            }
        )

    def present(self) -> dict[str, DataFrame]:
        tables = {field.name: getattr(self, field.name) for field in fields(self)}
        return {name: table for name, table in tables.items() if table is not None}


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a table from its configured source.

    A source is a path to Parquet files, ``{"table": name}`` for a catalog table, or
    ``{"format": ..., "options": {...}}`` for any Spark data source. For a database, use the
    ``jdbc`` format and set ``partitionColumn`` and its bounds in the options to read in
    parallel. An optional ``"columns"`` entry maps source column names to target names.
    """
    if isinstance(source, str):
        return spark.read.parquet(source)
    if "table" in source:
        df = spark.read.table(source["table"])
    else:
        df = (
            spark.read.format(source["format"])
            .options(**source.get("options", {}))
            .load()
        )
    return df.withColumnsRenamed(dict(source["columns"])) if "columns" in source else df


def read_lookup(spark: SparkSession, name: str, source: Source) -> DataFrame:
    """Read a lookup and cast it to its declared schema. Raise if a column is missing."""
    return conform_to_schema(read_source(spark, source), name)
