"""A string lookup table that executors search using sorted, memory-mapped 64-bit digests."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from daybook.filesystem import Location
from daybook.llm.batches import (
    find_equal_runs,
    lengths_to_parent_indices,
    concat_ranges,
    ship_library,
)
from daybook.workspace import make_scratch_path

ABSENT = -1


@dataclass(frozen=True)
class DigestArray:
    """Shard file names by shard ID. A key's shard ID is its digest modulo ``shards``."""

    files: dict[int, str]
    shards: int
    digest_bits: int

    def digest(self, key: Column) -> Column:
        return shiftright(xxhash64(key), 64 - self.digest_bits)

    def find(self, keys: pa.Array, digests: np.ndarray) -> np.ndarray:
        """Return each key's value, or ``ABSENT``. Runs on executors.

        Full keys are compared, so digest collisions never cause a false match.
        """
        values = np.full(len(keys), ABSENT, np.int32)
        shard_order = np.argsort(digests % self.shards, kind="stable")
        for shard_slice in find_equal_runs(digests[shard_order] % self.shards):
            query_rows = shard_order[shard_slice]
            if file_name := self.files.get(digests[query_rows[0]] % self.shards):
                shard = _memory_map_shard(SparkFiles.get(file_name))
                starts, ends = (
                    np.searchsorted(
                        shard["digest"].to_numpy(), digests[query_rows], side
                    )
                    for side in ("left", "right")
                )
                query_rows, shard_rows = query_rows[
                    lengths_to_parent_indices(ends - starts)
                ], concat_ranges(starts, ends - starts)
                is_match = np.asarray(
                    pc.equal(keys.take(query_rows), shard["key"].take(shard_rows))
                )
                values[query_rows[is_match]] = shard["value"].to_numpy()[
                    shard_rows[is_match]
                ]
        return values


def build_digest_array(
    entries: DataFrame, shard_size: int = 500_000, digest_bits: int = 64
) -> DigestArray:
    """Build and distribute a lookup table from distinct ``key`` strings to an integer ``value``.

    Tasks sort shards of about ``shard_size`` keys into Arrow files, which are written to shared
    storage one at a time. Spark copies them to every executor, including replacements for lost
    ones. Workers memory-map the files read-only, which keeps the table off-heap. Tests lower
    ``digest_bits`` to force collisions.
    """
    spark = entries.sparkSession
    lookup = DigestArray({}, entries.count() // shard_size + 1, digest_bits)
    hashed_entries = entries.select(
        lookup.digest(col("key")).alias("digest"), "key", "value"
    )
    ship_library(spark)
    shards = (
        hashed_entries.withColumn("shard", pmod("digest", lit(lookup.shards)))
        .groupBy("shard")
        .applyInArrow(_serialize_shard, "shard long, content binary")
    )
    for shard_id, content in shards.coalesce(lookup.shards).toLocalIterator():
        path = f"{make_scratch_path(spark, 'digests')}.arrow"
        Location(spark, path).create(bytes(content))
        spark.sparkContext.addFile(path)
        lookup.files[shard_id] = path.rpartition("/")[2]
    return lookup


def _serialize_shard(entries: pa.Table) -> pa.Table:
    sorted_entries = entries.drop_columns("shard").sort_by("digest").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, sorted_entries.schema) as writer:
        writer.write_table(sorted_entries)
    return pa.table(
        {"shard": entries["shard"][:1], "content": [sink.getvalue().to_pybytes()]}
    )


@lru_cache(maxsize=256)
def _memory_map_shard(path: str) -> pa.RecordBatch:
    return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
