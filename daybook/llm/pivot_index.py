"""A pivot-distance index (iDistance; Jagadish et al., TODS 2005) over integer vectors.

Inner products do not satisfy the triangle inequality, so each vector gets an extra component that
lifts it onto a sphere of radius R. For a query q with 0 in that component, the squared distance to
a vector x is ``|q|**2 + R**2 - 2 q.x``, so the nearest neighbors have the highest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    sqrt,
    transform,
    when,
)

from daybook.llm.batches import (
    find_equal_runs,
    from_lists,
    map_batches,
    lengths_to_parent_indices,
    concat_ranges,
    to_lists,
)
from daybook.llm.sampling import hash_sample
from daybook.workspace import materialize

# Minimum possible score. Using it as a threshold disables pruning.
NO_SCORE = np.iinfo(np.int64).min
_LLOYD_STEPS = 8


@dataclass(frozen=True)
class LiftedSpace:
    """The lifted space, defined by the maximum vector dimension, sphere radius and pivots."""

    dimensions: int
    radius: float
    pivots: np.ndarray | None = None

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Return a dense matrix with one row per vector, zero-padded or truncated as needed.

        Truncation is safe because the extra components would only be multiplied by zeros.
        """
        values, lengths = from_lists(vectors)
        dense = np.zeros((len(lengths), lengths.max(initial=self.dimensions)), np.int64)
        dense[lengths_to_parent_indices(lengths), concat_ranges(0, lengths)] = values
        return dense[:, : self.dimensions]

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        extra_component = np.sqrt(
            np.maximum(self.radius**2 - squared_norms(vectors), 0)
        )
        return np.column_stack([vectors, extra_component])

    def from_pivots(self, points: np.ndarray) -> np.ndarray:
        """Return the distance from each point to each pivot. Queries omit the extra component."""
        products = points @ self.pivots[:, : points.shape[1]].T
        squared_distances = (
            squared_norms(points)[:, None] + squared_norms(self.pivots) - 2 * products
        )
        return np.sqrt(np.maximum(squared_distances, 0))

    def reach(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return each query's search radius for its minimum score, with a rounding tolerance."""
        scale = squared_norms(queries) + self.radius**2
        search_radii = np.sqrt(
            np.maximum(scale - 2.0 * min_scores, 0)
        ) + 1e-5 * np.sqrt(scale)
        return np.where(min_scores == NO_SCORE, np.inf, search_radii)


@dataclass(frozen=True)
class PivotIndex:
    """An index of cells, each holding a contiguous range of one pivot's vectors.

    ``cells`` is a materialized table with one row per cell: the ``cell`` id, its ``pivot``, the
    minimum (``inner``) and maximum (``outer``) distance from that pivot, and arrays of ``ids``,
    ``distances`` and ``vectors`` sorted by distance. ``directory`` is the same table without the
    array columns.
    """

    space: LiftedSpace
    cells: DataFrame
    directory: DataFrame


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if it does not fit a 64-bit integer."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector``, dropping rows with a null id, vector or component."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.filter(isnotnull("vec_id") & forall("vector", isnotnull))


def build_index(
    vectors: DataFrame, pivots: int = 32, sample_size: int = 8192, cell_size: int = 4096
) -> PivotIndex:
    """Build an index of the valid vectors, sorted by nearest pivot and distance to that pivot.

    The pivots are k-means centroids of at most ``sample_size`` vectors. They affect how much a
    search can prune, but never its results. A cell holds at most ``cell_size`` vectors, so skewed
    pivots and heavily duplicated vectors are spread across many cells and tasks.
    """
    vectors = filter_valid_vectors(vectors)
    space = _fit_space(vectors, pivots, sample_size)

    def assign_pivots(batch: pa.RecordBatch) -> Iterator[dict]:
        distances = space.from_pivots(space.lift(space.matrix(batch["vector"])))
        yield {
            "pivot": distances.argmin(axis=1),
            "distance": distances.min(axis=1),
            "vec_id": batch["vec_id"],
            "vector": batch["vector"],
        }

    sort_cols = ("pivot", "distance", "vec_id")
    schema = "pivot long, distance double, vec_id long, vector array<long>"
    assignments = map_batches(vectors, assign_pivots, schema)
    cells = map_batches(
        assignments.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        lambda batch: _split_into_cells(batch, cell_size),
        "pivot long, `inner` double, `outer` double, ids array<long>, distances array<double>, "
        "vectors array<array<long>>",
    )
    cells = materialize(
        cells.withColumn("cell", monotonically_increasing_id()), "pivot-cells"
    )
    directory = materialize(
        cells.select("pivot", "cell", "inner", "outer"), "pivot-directory"
    )
    return PivotIndex(space, cells, directory)


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points, dtype=float).sum(axis=1)


def _fit_space(vectors: DataFrame, pivots: int, sample_size: int) -> LiftedSpace:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    dimensions, radius = vectors.agg(
        F.max(size("vector")), sqrt(F.max(squared_norm))
    ).first()
    if dimensions is None:
        return LiftedSpace(0, 0.0, np.zeros((1, 1)))
    sample = hash_sample(vectors, "vec_id", sample_size).toArrow()
    base_space = LiftedSpace(dimensions, radius)
    points = base_space.lift(base_space.matrix(sample["vector"].combine_chunks()))
    space = LiftedSpace(dimensions, radius, np.unique(points[:pivots], axis=0))
    for _ in range(_LLOYD_STEPS):
        nearest_pivots = space.from_pivots(points).argmin(axis=1)
        for pivot in np.unique(nearest_pivots):
            space.pivots[pivot] = points[nearest_pivots == pivot].mean(axis=0)
    return space


def _split_into_cells(sorted_batch: pa.RecordBatch, cell_size: int) -> Iterator[dict]:
    for run in find_equal_runs(sorted_batch["pivot"].to_numpy()):
        for start in range(run.start, run.stop, cell_size):
            cell = sorted_batch[start : min(start + cell_size, run.stop)]
            yield {
                "pivot": cell["pivot"][:1],
                "inner": cell["distance"][:1],
                "outer": cell["distance"][-1:],
                "ids": to_lists(cell["vec_id"], [len(cell)]),
                "distances": to_lists(cell["distance"], [len(cell)]),
                "vectors": to_lists(cell["vector"], [len(cell)]),
            }
