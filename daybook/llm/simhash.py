"""Near-duplicate document detection using SimHash fingerprints (Charikar, STOC 2002)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from daybook.frames import unique_column_name
from daybook.llm.batches import (
    slice_by_budget,
    from_lists,
    lengths_to_offsets,
    ship_library,
)
from daybook.llm.hamming import link_fingerprints
from daybook.llm.pigeonhole import BITS
from daybook.llm.text import ascii_lower, let, coerce_to_text, split_on_whitespace
from daybook.operators.graph import connected_components
from daybook.operators.joins import join_lookup
from daybook.workspace import materialize, materialize_reduced

_HASH_BATCH_SIZE = 1 << 16


def group_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` (a long) and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and blank texts have fingerprint 0 and are
    linked like any other. Duplicate rows are preserved. ``component_id`` is null only if every id
    in the component is null. Only ``doc_id`` and ``text`` are read.
    """
    fingerprints = _compute_fingerprints(docs, col("doc_id"), shingle_size)
    return _with_component_representatives(fingerprints, max_distance).toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to one unchanged row per component, keeping the smallest ``doc_id``.

    Null ids sort last. Ties are broken by a hash of the whole row, and only one copy of fully
    identical rows is kept.
    """
    key_col = unique_column_name("name", docs)
    row_key = struct(
        isnull("doc_id").alias("has_no_id"),
        col("doc_id").alias("doc_id"),
        xxhash64(struct("*").cast("string"), "text").alias("content"),
    )
    fingerprints = _compute_fingerprints(docs, row_key, shingle_size)
    representatives = (
        _with_component_representatives(fingerprints, max_distance)
        .filter("name = leader")
        .select("name")
        .distinct()
    )
    distinct_docs = docs.withColumn(key_col, row_key).dropDuplicates([key_col])
    # An inner join reuses the deduplication shuffle; a semi-join would be pushed below it.
    return distinct_docs.join(representatives.toDF(key_col), key_col).drop(key_col)


def _compute_fingerprints(
    docs: DataFrame, row_key: Column, shingle_size: int
) -> DataFrame:
    """Return each row's key as ``name`` and its ``fingerprint``, a majority vote on each hash bit.

    A shingle is ``shingle_size`` consecutive ASCII-lowercased words joined by spaces; a shorter
    text is one shingle. Shingles are hashed with XXH64 (seed 42), and every occurrence counts.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return xxhash64(
                concat_ws(" ", *(get(words, start + n) for n in range(shingle_size)))
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_size, lit(0)))
        return when(size(words) > 0, transform(starts, hash_at)).otherwise(lit([0]))

    ship_library(docs.sparkSession)
    # Spark cannot plan a UDF whose argument has nested lambdas, so separate them with a generator.
    shingle_hashes = explode(
        array(let(split_on_whitespace(ascii_lower(coerce_to_text())), hash_shingles))
    )
    hashed = docs.select(row_key.alias("name"), shingle_hashes.alias("votes"))
    return hashed.select(
        "name", arrow_udf(_majority_bits, "long")("votes").alias("fingerprint")
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    hashes, counts = from_lists(hash_lists)
    offsets = lengths_to_offsets(counts)
    fingerprints = np.zeros(len(counts), np.int64)
    for row_slice in slice_by_budget(counts, _HASH_BATCH_SIZE):
        batch_hashes = hashes[offsets[row_slice.start] : offsets[row_slice.stop]]
        starts = offsets[row_slice] - offsets[row_slice.start]
        for bit in range(BITS):
            is_set = (
                2 * np.add.reduceat(batch_hashes >> bit & 1, starts) > counts[row_slice]
            )
            fingerprints[row_slice] |= is_set.astype(np.int64) << bit
    return pa.array(fingerprints)


def _with_component_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Add ``leader``, the smallest ``name`` in the component, to each ``(name, fingerprint)``."""
    fingerprints = materialize(fingerprints, "fingerprints")
    # Deduplicate so that each fingerprint is searched once, however many copies a text has.
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("name"), count("*"))
    distinct = materialize_reduced(
        distinct.toDF("fingerprint", "name", "n"), "distinct"
    )
    components = connected_components(link_fingerprints(distinct, max_distance))
    duplicates = (
        distinct.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter("n > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "name",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    duplicates = materialize_reduced(duplicates, "shared-fingerprints")
    representatives = duplicates.groupBy("component").agg(F.min("name").alias("leader"))
    lookup = join_lookup(
        duplicates, representatives, "component", spread_by="fingerprint"
    )
    lookup = materialize_reduced(lookup.select("fingerprint", "leader"), "leaders")
    joined = join_lookup(fingerprints, lookup, "fingerprint", spread_by="name")
    return joined.select(
        "name", "fingerprint", coalesce("leader", "name").alias("leader")
    )
