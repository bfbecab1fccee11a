"""Run streaming queries with exactly-once writes to an output folder."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from daybook.filesystem import Location
from daybook.sinks.folder import FolderSnapshot, OutputFolder, Release
from daybook.workspace import scratch_scope

_LAST_BATCH = "last_batch/"


class CheckpointMismatchError(RuntimeError):
    """Raised when the current checkpoint is not the one used to write the stream's tables."""


def read_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def run_available_now(writer: DataStreamWriter, out: OutputFolder, name: str) -> None:
    """Process all data that has arrived since the stream ``name`` last ran, then stop.

    Sinks skip batch IDs they have already committed, and those IDs are only valid within one
    checkpoint. The output folder therefore stores the checkpoint's query ID, and a missing,
    replaced or rolled-back checkpoint is rejected.
    """
    checkpoint = f"{out.root}/checkpoints/{name}"
    query_id_file = Location(out.spark, f"{out.root}/stream_ids/{name}")
    if not _is_checkpoint_consistent(checkpoint, query_id_file, out.contents(), name):
        raise CheckpointMismatchError(
            f"{checkpoint} is not the checkpoint under which {name} was written. "
            "Restore it, or run the stream from its start into a new output folder."
        )
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if not query_id_file.exists():
        query_id_file.create(query.id)
    query.awaitTermination()


def publish_batches(
    stream: DataFrame,
    out: OutputFolder,
    name: str,
    publish: Callable[[DataFrame, Release], None],
) -> None:
    """Call ``publish`` for each new micro-batch, using a separate release per batch.

    Spark may replay the last batch after a restart. The batch ID is committed atomically with
    its tables, so a batch that was already committed is skipped.
    """
    last_batch_key = _LAST_BATCH + name

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > out.contents().notes.get(last_batch_key, -1):
            with scratch_scope(out.spark), out.release() as release:
                publish(batch_df, release)
                release.notes[last_batch_key] = batch_id

    run_available_now(stream.writeStream.foreachBatch(process_batch), out, name)


def _is_checkpoint_consistent(
    checkpoint: str, query_id_file: Location, snapshot: FolderSnapshot, name: str
) -> bool:
    """Return whether the checkpoint has the stored query ID and the last committed batch."""
    spark = snapshot.spark
    last_batch_id = snapshot.notes.get(_LAST_BATCH + name)
    offsets = Location(spark, f"{checkpoint}/offsets/{last_batch_id}")
    if last_batch_id is not None and not offsets.exists():
        return False
    if not query_id_file.exists():
        return True
    metadata = Location(spark, f"{checkpoint}/metadata")
    return (
        metadata.exists()
        and json.loads(metadata.read_text())["id"] == query_id_file.read_text()
    )
