"""Exact top-k inner product search using a pivot-distance index.

A vector at distance d from a pivot is at least ``|d - e|`` away from a query at distance e from
that pivot. An annulus is pruned if this lower bound exceeds the distance to the k-th best match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from daybook.llm.batches import map_batches, concat_ranges, to_lists
from daybook.llm.pivot_index import (
    NO_SCORE,
    PivotIndex,
    LiftedSpace,
    squared_norms,
    filter_valid_vectors,
)
from daybook.operators.joins import join_lookup
from daybook.operators.running import get_top_n_per_group
from daybook.workspace import materialize

ANNULUS_SIZE = 256


def search(
    index: PivotIndex, queries: DataFrame, k: int, block_size: int = 2048
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``query_id, rank, vec_id, score``.

    ``queries`` must have ``vec_id`` and ``vector``; other columns are ignored. Each query first
    scans the cells of its nearest pivot, then uses the k-th best score to prune the other cells.
    Queries are never broadcast; they are shuffled to the cells in blocks of about ``block_size``.

    Ties are broken by ascending ``vec_id``, and rows with the query's own id are excluded. A query
    with fewer than ``k`` candidates returns all of them. Rows with a null id, vector or component
    are dropped, and duplicate rows are counted separately. Scores are clipped to the int64 range.
    """
    valid_queries = filter_valid_vectors(queries).toDF("query_id", "vector")
    queries = materialize(
        valid_queries.withColumn("query", monotonically_increasing_id()), "queries"
    )

    def get_top_k(candidates: DataFrame) -> DataFrame:
        return get_top_n_per_group(
            candidates, ["query"], [desc("score"), "vec_id"], k, "rank"
        )

    unbounded_queries = queries.withColumn("floor", lit(None).cast("long"))
    initial_hits = materialize(
        get_top_k(_search_cells(index, unbounded_queries, k, block_size, at_home=True)),
        "nearest",
    )
    min_scores = initial_hits.filter(col("rank") == k).select(
        "query", col("score").alias("floor")
    )
    other_hits = _search_cells(
        index, queries.join(min_scores, "query", "left"), k, block_size, at_home=False
    )
    return get_top_k(initial_hits.drop("rank").unionByName(other_hits)).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_cells(
    index: PivotIndex, queries: DataFrame, k: int, block_size: int, at_home: bool
) -> DataFrame:
    """Return each query's top ``k`` matches in every cell that overlaps its search radius.

    The radius is derived from the query's minimum score, ``floor``. Searches the cells of the
    query's nearest pivot if ``at_home`` is true, and those of all other pivots otherwise.
    """
    space = index.space

    def locate_queries(batch: pa.RecordBatch) -> Iterator[dict]:
        vectors = space.matrix(batch["vector"])
        min_scores = batch["floor"].fill_null(NO_SCORE)
        distances = space.from_pivots(vectors)
        yield {
            **{name: batch[name] for name in ("query", "query_id", "vector")},
            "floor": min_scores,
            "reach": space.reach(vectors, min_scores.to_numpy()),
            "home": distances.argmin(axis=1),
            "centres": to_lists(
                distances.ravel(), np.full(len(batch), len(space.pivots))
            ),
        }

    def scan_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for row in zip(*batch.columns):
            yield _scan_cell(space, k, *(field.values for field in row))

    located_queries = map_batches(
        queries,
        locate_queries,
        "query long, query_id long, vector array<long>, floor long, reach double, home long, "
        "centres array<double>",
    )
    query_pivots = located_queries.select(
        "*", posexplode("centres").alias("pivot", "centre")
    )
    query_pivots = query_pivots.filter((col("pivot") == col("home")) == at_home)
    lower_bound = greatest(col("inner") - col("centre"), col("centre") - col("outer"))

    def join_candidate_cells(directory: DataFrame) -> DataFrame:
        cells = join_lookup(
            query_pivots, directory, "pivot", "inner", spread_by="query"
        )
        return cells.filter(lower_bound <= col("reach"))

    # Replicate each cell once per block of queries that probe it. Unprobed cells are skipped.
    cell_cols = index.directory.columns
    num_blocks = ceil(count("*") / block_size).alias("blocks")
    probed_cells = materialize(
        join_candidate_cells(index.directory).groupBy(cell_cols).agg(num_blocks),
        "visited-cells",
    )
    query_struct = struct("query", "query_id", "vector", "floor", "centre")
    query_blocks = (
        join_candidate_cells(probed_cells)
        .groupBy("cell", pmod(xxhash64("query"), "blocks").alias("block"))
        .agg(collect_list(query_struct).alias("visitors"))
    )
    replicated_cells = index.cells.join(
        probed_cells.select("cell", "blocks"), "cell"
    ).withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    joined = query_blocks.join(replicated_cells, ["cell", "block"]).select(
        "visitors", "ids", "distances", "vectors"
    )
    return map_batches(
        joined, scan_batch, "query long, query_id long, vec_id long, score long"
    )


def _scan_cell(
    space: LiftedSpace,
    k: int,
    query_block: pa.StructArray,
    ids: pa.Array,
    distances: pa.Array,
    vectors: pa.ListArray,
) -> dict:
    """Find each query's top ``k`` in a cell, scanning annuli nearest first with early stopping."""
    ids = ids.to_numpy()
    distances = distances.to_numpy()
    vectors = space.matrix(vectors)
    queries = space.matrix(query_block.field("vector"))
    query_keys, query_ids, min_scores, pivot_distances = (
        query_block.field(name).to_numpy().copy()
        for name in ("query", "query_id", "floor", "centre")
    )
    starts = np.arange(0, len(ids), ANNULUS_SIZE)
    inner = distances[starts]
    outer = np.maximum.reduceat(distances, starts)
    lower_bounds = np.maximum(
        inner - pivot_distances[:, None], pivot_distances[:, None] - outer
    )
    # One column per hit: query index, vector id and score.
    hits = np.empty((3, 0), np.int64)
    for annuli in np.argsort(lower_bounds, axis=1).T:
        is_active = lower_bounds[np.arange(len(lower_bounds)), annuli] <= space.reach(
            queries, min_scores
        )
        if not is_active.any():
            break
        candidates = [hits]
        for annulus in np.unique(annuli[is_active]):
            active_idx = np.flatnonzero(is_active & (annuli == annulus))
            rows = slice(starts[annulus], starts[annulus] + ANNULUS_SIZE)
            scores = inner_products(queries[active_idx], vectors[rows])
            is_hit = (scores >= min_scores[active_idx, None]) & (
                ids[rows] != query_ids[active_idx, None]
            )
            hit_queries, hit_rows = np.nonzero(is_hit)
            candidates.append(
                np.array([active_idx[hit_queries], ids[rows][hit_rows], scores[is_hit]])
            )
        hits = np.hstack(candidates)
        hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
        ranks = concat_ranges(1, np.bincount(hits[0]))
        min_scores[hits[0, ranks == k]] = hits[2, ranks == k]
        hits = hits[:, ranks <= k]
    query_idx, vec_id, score = hits
    return dict(
        query=query_keys[query_idx],
        query_id=query_ids[query_idx],
        vec_id=vec_id,
        score=score,
    )


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using floats if no sum can exceed 2**52, else Python ints."""
    if squared_norms(queries).max() * squared_norms(vectors).max() < 2.0**104:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    products = queries.astype(object) @ vectors.T.astype(object)
    return np.clip(products, NO_SCORE, ~NO_SCORE).astype(np.int64)
