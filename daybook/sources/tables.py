"""Read loaded feeds and lookups from ``<name>.parquet`` files or tables published by jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from daybook.filesystem import Location
from daybook.rules import DEFAULT_RULES, Rules
from daybook.schemas import DATED_LOOKUPS, DAY, FEEDS, TABLE_SCHEMAS
from daybook.sinks.folder import OutputFolder


@dataclass(frozen=True)
class Inputs:
    """An input folder and the settings used to query its tables.

    ``tables`` overrides tables in the folder. ``cutoff`` is the last day of model training data.
    """

    path: str
    rules: Rules = DEFAULT_RULES
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    cutoff: date | None = None


# A plain path is shorthand for Inputs with the default settings.
Folder = str | Inputs


def resolve_inputs(folder: Folder) -> Inputs:
    return folder if isinstance(folder, Inputs) else Inputs(str(folder))


def get_rules(folder: Folder) -> Rules:
    return resolve_inputs(folder).rules


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid inferring it from the file footers."""
    inputs = resolve_inputs(folder)
    path = f"{inputs.path}/{name}.parquet"
    if name in inputs.tables:
        return inputs.tables[name]
    if not Location(spark, path).exists():
        return conform_to_schema(OutputFolder(spark, inputs.path).read(name), name)
    if name in DATED_LOOKUPS:
        return conform_to_schema(spark.read.parquet(path), name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_feeds(spark: SparkSession, folder: Folder) -> list[DataFrame]:
    """Return the order, movement and stock feeds, in that order."""
    return [read_table(spark, folder, feed.table) for feed in FEEDS]


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns, keeping a dated lookup's day column if present."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    columns = set(map(str.lower, df.columns))
    if missing := set(schema.names) - columns:
        raise ValueError(
            f"The source of {name} lacks the columns {', '.join(sorted(missing))}"
        )
    if name in DATED_LOOKUPS and DAY in columns:
        schema.add(DAY, DateType())
    return df.select(
        [F.col(col.name).cast(col.dataType).alias(col.name) for col in schema]
    )
