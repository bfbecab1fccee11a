"""Skew-aware running totals over groups of any size.

A window function sorts each group in a single task. To avoid that, this module splits large
groups into blocks of consecutive positions. It aggregates each block, accumulates the results
across blocks, and uses them as the starting offset for each block's running total.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from daybook.operators.skew import find_skewed_groups
from daybook.workspace import materialize_reduced

# One task accumulates the sums of at most 2**22 blocks.
_LEVEL_BITS = 22

Aggregate = Callable[[str], Column]


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``.

    This needs no blocks: Spark applies a limit of up to 1,000 to each partition before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(keys).orderBy(order))
    )
    return ranked.filter(col(rank_col) <= n)


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("row_pos",)
) -> list[Column]:
    """Detect skewed groups and return block id expressions that split them, coarsest first.

    The last ``order`` column must be an integer that is unique within its group. Each block covers
    a range of that integer, which bounds its size. Sparse values get additional block levels, so
    the number of blocks per task is also bounded. Rows in small groups get null block ids, and the
    list is empty when no group is skewed.
    """
    *leading_cols, position_col = order
    skew = find_skewed_groups(df, keys, position_col)
    if skew is None:
        return []
    # Blocks are hash-partitioned, so keep them several times smaller than a task's share of rows.
    block_bits = max(skew.share.bit_length() - 3, 0)
    shifts = range(block_bits, max(skew.span.bit_length(), block_bits + 1), _LEVEL_BITS)
    block_ids = [
        *map(col, leading_cols),
        *(shiftright(position_col, bits) for bits in reversed(shifts)),
    ]
    return (
        [when(skew.is_listed, block_id) for block_id in block_ids]
        if skew.complete
        else block_ids
    )


def assign_range_blocks(
    df: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, list[Column]]:
    """Range-partition by ``order``; return the rows with ``range_no`` and its block id expression.

    Range boundaries are resampled on each evaluation, so the rows are materialized to keep the
    block ids stable.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "range_no", spark_partition_id()
    )
    return materialize_reduced(partitioned, "ranges"), [col("range_no")]


def with_prefix_sum(
    df: DataFrame, order: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Range-sort the whole table and add the exclusive prefix sum of ``value``, starting at 0."""
    partitioned, blocks = assign_range_blocks(df, order)
    single_group = partitioned.withColumn("_whole", lit(True))
    summed = with_preceding_aggregates(
        single_group, ["_whole"], order, blocks, **{output_col: (F.sum, value)}
    )
    return summed.fillna(0, [output_col]).drop("_whole", "range_no")


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    blocks: Sequence[Column],
    **agg_specs: tuple[Aggregate, Column],
) -> DataFrame:
    """Add a column per ``name=(aggregate, value)``, computed over the group's preceding rows.

    The aggregate must be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    It is null on a group's first row. ``blocks`` come from ``split_skewed_groups`` or
    ``assign_range_blocks`` and never affect the result.
    """
    block_cols = {f"_block{level}": block for level, block in enumerate(blocks)}
    value_cols = {name: value for name, (_, value) in agg_specs.items()}
    aggregates = {name: aggregate for name, (aggregate, _) in agg_specs.items()}
    prepared = df.withColumns({**block_cols, **value_cols})
    return _accumulate(prepared, keys, list(block_cols), order, aggregates).drop(
        *block_cols
    )


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    if not block_cols:
        return _aggregate_preceding_rows(df, keys, order, aggregates)
    block_totals = (
        df.filter(col(block_cols[-1]).isNotNull())
        .groupBy(*keys, *block_cols)
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregates.items()))
    )
    block_offsets = _accumulate(
        block_totals, keys, block_cols[:-1], block_cols[-1:], aggregates
    )
    # Prepend each block's offset as an extra row to avoid a join.
    seeded = df.unionByName(
        block_offsets.withColumn("_carried", lit(True)), allowMissingColumns=True
    )
    accumulated = _aggregate_preceding_rows(
        seeded, [*keys, *block_cols], [desc_nulls_last("_carried"), *order], aggregates
    )
    return accumulated.filter(col("_carried").isNull()).drop("_carried")


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    # A hash as the leading sort key resolves most comparisons without reading the full rows.
    # Repartitioning by it stops Spark from reusing an upstream partitioning on fewer keys, which
    # would put all of a group's blocks back in one task.
    group_window = Window.partitionBy("_group", *keys).orderBy(*order)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    partitioned = df.withColumn("_group", xxhash64(*keys)).repartition("_group")
    window_cols = {
        name: aggregate(name).over(preceding_window)
        for name, aggregate in aggregates.items()
    }
    return partitioned.withColumns(window_cols).drop("_group")
