"""Helpers for control tables (days, file listings, manifests) that grow only with the day count."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from daybook.schemas import DAY

MAX_CONTROL_ROWS = 500_000

# The days that a job should process; None means all days.
Days = Sequence[date] | None


def collect_bounded(
    df: DataFrame, label: str, max_rows: int = MAX_CONTROL_ROWS
) -> list[Row]:
    """Collect a control table to the driver, raising ValueError if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"More than {max_rows} {label}; run the job over fewer days at a time"
        )
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow so the planner knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows))
    if not columns:
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in struct
        ]
        return spark.range(0).select(null_cols).limit(0)
    return spark.createDataFrame(
        pa.table(dict(zip(struct.names, map(list, columns)))), struct
    )


def materialize_control_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize a control table so that its size is known and it is safe to broadcast."""
    return create_local_dataframe(
        df.sparkSession, collect_bounded(df, label), df.schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used in any of the DataFrames, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def collect_business_days(*dfs: DataFrame) -> list[date]:
    """Return the sorted distinct business days across the DataFrames."""
    days = union_all(df.select(DAY) for df in dfs).distinct()
    return sorted(row[DAY] for row in collect_bounded(days, "business days"))


def collect_control_days(control_df: DataFrame) -> list[date]:
    """Return a control table's sorted distinct days. Runs no Spark job if it is materialized."""
    return sorted(
        {row[DAY] for row in collect_bounded(control_df.select(DAY), "control rows")}
    )


def create_days_dataframe(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    return create_local_dataframe(spark, [(day,) for day in days], f"{DAY} date")


def filter_by_days(df: DataFrame, days: Iterable[date] | None) -> DataFrame:
    """Filter to ``days``, or return all rows if None. The filter allows partition pruning."""
    if days is None:
        return df
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in days)
    return df.filter(f"{DAY} IN ({literals})" if literals else "false")


def get_latest_day(df: DataFrame) -> date | None:
    return df.agg(F.max(DAY)).first()[0]
