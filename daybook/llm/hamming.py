"""Link 64-bit fingerprints by Hamming distance, probing buckets and verifying the candidates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from daybook.llm import pigeonhole
from daybook.llm.batches import (
    slice_by_budget,
    from_lists,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
)
from daybook.llm.pigeonhole import BITS, SearchPlan, bit_flip_masks, mask_of
from daybook.operators.joins import join_lookup
from daybook.workspace import materialize_reduced

_PROBE_BATCH_SIZE = 1 << 18
_COMPARISON_BATCH_SIZE = 1 << 18


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    tile: int = 512,
) -> DataFrame:
    """Return edges ``(one, other)`` that connect fingerprints within ``max_distance``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each belongs
    to one bucket per bit partition and probes the buckets within its own thresholds. Skewed buckets
    are split across tasks in tiles of about ``tile`` members by ``tile`` probes. Tasks emit
    spanning forests, which have the same connected components as the full set of matching pairs.

    Neither ``tile`` nor ``num_partitions`` (by default the cheapest) affects the components.
    """
    plan = plan_search(fingerprints, max_distance, num_partitions)
    broadcast_plan = fingerprints.sparkSession.sparkContext.broadcast(plan)
    entries = map_batches(
        fingerprints.select("fingerprint"),
        lambda batch: _generate_members_and_probes(
            _to_uint64(batch["fingerprint"]), broadcast_plan.value
        ),
        "part int, bucket long, is_probe boolean, fingerprint long",
    )
    tiles = _build_tiles(entries, tile)
    return map_batches(
        tiles,
        lambda batch: _verify_candidates(batch, max_distance),
        "one long, other long",
    )


def plan_search(
    fingerprints: DataFrame, max_distance: int, num_partitions: int | None = None
) -> SearchPlan:
    """Partition the bits and build histograms of their values over all fingerprints.

    Only aggregates are collected: 64 x 64 for the correlations and at most 2**16 for each piece.
    """
    total = max(fingerprints.count(), 1)
    num_partitions = num_partitions or pigeonhole.choose_partition_count(
        total, max_distance
    )
    partitions = pigeonhole.group_correlated_bits(
        _count_bit_cooccurrences(fingerprints), total, num_partitions
    )
    pieces = [
        piece for bits in partitions for piece in pigeonhole.split_into_pieces(bits)
    ]
    masked = [
        col("fingerprint").bitwiseAND(int(mask_of(p).view(np.int64))) for p in pieces
    ]
    values = fingerprints.select(posexplode(array(*masked)).alias("piece", "value"))
    value_counts = values.groupBy("piece", "value").count().toArrow()
    neighbor_counts = {}
    for index, piece in enumerate(pieces):
        piece_counts = value_counts.filter(value_counts["piece"].to_numpy() == index)
        histogram = np.zeros(1 << len(piece))
        histogram[pigeonhole.project(_to_uint64(piece_counts["value"]), piece)] = (
            piece_counts["count"].to_numpy()
        )
        neighbor_counts[piece] = pigeonhole.counts_by_distance(histogram, max_distance)
    return SearchPlan(max_distance, total, partitions, neighbor_counts)


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _count_bit_cooccurrences(fingerprints: DataFrame) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        positions = np.arange(BITS, dtype=np.uint64)
        bits = (_to_uint64(batch["fingerprint"])[:, None] >> positions & 1).astype(
            float
        )
        yield {"cell": np.arange(BITS * BITS), "both": (bits.T @ bits).ravel()}

    partial_counts = map_batches(
        fingerprints.select("fingerprint"), count_batch, "cell long, both double"
    )
    cooccurrences = np.zeros((BITS, BITS))
    for cell, count in partial_counts.groupBy("cell").sum("both").collect():
        cooccurrences.flat[cell] = count
    return cooccurrences


def _generate_members_and_probes(
    fingerprints: np.ndarray, plan: SearchPlan
) -> Iterator[dict]:
    def emit_entries(
        part: int, radius: int, values: np.ndarray, is_probe: bool
    ) -> Iterator[dict]:
        mask = mask_of(plan.partitions[part])
        flips = bit_flip_masks(plan.partitions[part], radius)
        for row_slice in slice_by_budget(
            np.full(len(values), len(flips)), _PROBE_BATCH_SIZE
        ):
            buckets = ((values[row_slice] & mask)[:, None] ^ flips).ravel()
            yield {
                "part": np.full(len(buckets), part, np.int32),
                "bucket": buckets.view(np.int64),
                "is_probe": np.full(len(buckets), is_probe),
                "fingerprint": np.repeat(values[row_slice], len(flips)).view(np.int64),
            }

    for part, thresholds in enumerate(plan.thresholds(fingerprints)):
        yield from emit_entries(part, 0, fingerprints, is_probe=False)
        for radius in np.unique(thresholds[thresholds >= 0]).tolist():
            yield from emit_entries(
                part, radius, fingerprints[thresholds == radius], is_probe=True
            )


def _build_tiles(entries: DataFrame, tile: int) -> DataFrame:
    """Group each bucket into ``members`` and ``probes`` lists that cover every pair once."""
    bucket_keys = ["part", "bucket"]
    is_probe = col("is_probe")
    fingerprint = col("fingerprint")
    grid_sizes = entries.groupBy(*bucket_keys).agg(
        floor(count_if(~is_probe) / tile + 1).alias("height"),
        floor(count_if(is_probe) / tile + 1).alias("width"),
    )
    skewed = materialize_reduced(
        grid_sizes.filter("height > 1 OR width > 1"), "crowded-buckets"
    )
    height, width = (coalesce(dimension, lit(1)) for dimension in ("height", "width"))
    # Replicate each member across one row of its bucket's grid, and each probe across one column.
    salt = pmod(xxhash64(fingerprint), when(is_probe, width).otherwise(height))
    replica_ids = sequence(lit(0), when(is_probe, height).otherwise(width) - 1)
    entries_with_grid = join_lookup(
        entries, skewed, bucket_keys, spread_by="fingerprint"
    )
    return (
        entries_with_grid.withColumn("across", explode(replica_ids))
        .groupBy(
            *bucket_keys,
            when(is_probe, col("across")).otherwise(salt),
            when(is_probe, salt).otherwise(col("across")),
        )
        .agg(
            collect_list(when(~is_probe, fingerprint)).alias("members"),
            collect_list(when(is_probe, fingerprint)).alias("probes"),
        )
        .filter("size(members) > 0 AND size(probes) > 0")
        .select("members", "probes")
    )


def _verify_candidates(tiles: pa.RecordBatch, max_distance: int) -> Iterator[dict]:
    members, member_counts = from_lists(tiles["members"])
    probes, probe_counts = from_lists(tiles["probes"])
    member_offsets = np.repeat(lengths_to_offsets(member_counts)[:-1], probe_counts)
    candidate_counts = np.repeat(member_counts, probe_counts)
    for row_slice in slice_by_budget(candidate_counts, _COMPARISON_BATCH_SIZE):
        src = np.repeat(probes[row_slice], candidate_counts[row_slice])
        dst = members[
            concat_ranges(member_offsets[row_slice], candidate_counts[row_slice])
        ]
        distances = np.bitwise_count((src ^ dst).view(np.uint64))
        is_match = (distances > 0) & (distances <= max_distance)
        yield _build_spanning_forest(src[is_match], dst[is_match])


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> dict:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = nodes[root] != nodes
    return {"one": nodes[is_leaf], "other": nodes[root[is_leaf]]}
