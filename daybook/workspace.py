"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from daybook.filesystem import NO_CHECKSUM_FILES, Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch tables are only read by the job that wrote them, so skip checksum and _SUCCESS files.
_SCRATCH_OPTIONS = {
    **NO_CHECKSUM_FILES,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_folder_by_application: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to the temp folder."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is valid for the lifetime of the application."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _folder_by_application:
        parent = Location(spark, get_shared_folder(spark))
        _folder_by_application[app_id] = parent.make_temporary_folder("daybook-")
    return _make_unique_path(_folder_by_application[app_id], label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits.

    Loops and streams use this to limit scratch storage to one iteration or micro-batch.
    """
    folder = make_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage, allows downstream column pruning, and gives the planner an
    accurate table size for broadcast decisions.
    """
    spark = df.sparkSession
    scope = _scope_folder.get()
    path = _make_unique_path(scope, label) if scope else make_scratch_path(spark, label)
    df.write.options(**_SCRATCH_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_reduced(df: DataFrame, label: str) -> DataFrame:
    """Coalesce and ``materialize`` a shuffled result that is not much larger than its inputs.

    The file count is based on the input size, plus one file per core. Otherwise there would be
    one file per shuffle partition whenever adaptive execution does not coalesce partitions.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sql_conf = spark._jsparkSession.sessionState().conf()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    num_files = (
        input_bytes // sql_conf.filesMaxPartitionBytes()
        + spark.sparkContext.defaultParallelism
    )
    should_coalesce = num_files < sql_conf.numShufflePartitions()
    return materialize(df.coalesce(int(num_files)) if should_coalesce else df, label)


def _make_unique_path(folder: str, label: str) -> str:
    return f"{folder}/{label}-{uuid4().hex[:12]}"
