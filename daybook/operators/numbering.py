"""Assign line numbers and daily order ids in file order.

An order consists of the lines with the same day and ``ordnum``, which need not be adjacent. Lines
with a null order number form one order per day. Numbering runs before any filtering, so lines
dropped by later rules leave permanent gaps in the sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    dense_rank,
    first,
    lit,
    row_number,
    struct,
)

from daybook.operators.running import split_skewed_groups, with_preceding_aggregates
from daybook.rules import DEFAULT_RULES, Rules
from daybook.schemas import DAY
from daybook.workspace import materialize

ORDER_KEY = [DAY, "ordnum"]

_OFFSET_TYPE = "struct<orders_before: bigint, lines_before: bigint>"


def number_lines(
    orders: DataFrame,
    rules: Rules = DEFAULT_RULES,
    within: Sequence[str] = (DAY,),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``line_num`` and ``order_id``.

    ``line_num`` starts at 1 within each order. ``order_id`` starts at ``rules.first_order_id``,
    follows the position of each order's first line and restarts for each ``within`` group.

    The lines are shuffled once and the output is partitioned by day. A day too large for one task
    is split into blocks, and in each block every order is preceded by a marker row holding its
    offsets. If ``orders`` is expensive to compute, pass a cheaper DataFrame of the same lines as
    ``like`` to derive the blocks and offsets from.
    """
    positions = orders if like is None else like
    blocks = split_skewed_groups(positions, within)
    block_cols = {f"_part{level}": block for level, block in enumerate(blocks)}
    df = orders.withColumns({**block_cols, "_marker": lit(None).cast(_OFFSET_TYPE)})
    if blocks:
        offset_markers = _compute_block_offsets(
            positions.withColumns(block_cols), within, list(block_cols), blocks
        )
        df = df.unionByName(offset_markers, allowMissingColumns=True)
    return _rank_within_tasks(df, [*within, *block_cols]).selectExpr(
        *orders.columns,
        "coalesce(_marker.lines_before + _place - 1, _place) AS line_num",
        f"coalesce(_marker.orders_before, _rank - 1) + {rules.first_order_id} AS order_id",
    )


def _rank_within_tasks(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rank lines and orders per day or block, and propagate each marker to its order's lines."""
    order_window = Window.partitionBy(*partition_cols, "ordnum").orderBy(
        asc_nulls_first("row_pos")
    )
    window_cols = {
        "_place": row_number().over(order_window),
        "_start": F.min("row_pos").over(order_window),
        "_marker": first("_marker").over(order_window),
    }
    return (
        df.repartition(*partition_cols)
        .withColumns(window_cols)
        .filter("row_pos IS NOT NULL")
        .withColumn(
            "_rank",
            dense_rank().over(Window.partitionBy(*partition_cols).orderBy("_start")),
        )
    )


def _compute_block_offsets(
    df: DataFrame,
    within: Sequence[str],
    block_cols: Sequence[str],
    blocks: Sequence[Column],
) -> DataFrame:
    """Count preceding orders and the order's earlier lines, per order and block of a large day."""
    order_key = [*within, "ordnum"]
    order_blocks = (
        df.dropna(subset=block_cols)
        .groupBy(*order_key, *block_cols)
        .agg(count("*").alias("lines"), F.min("row_pos").alias("row_pos"))
    )
    # There is now one row per order and block, so only the coarser block levels, if any, apply.
    line_count_agg = (F.sum, col("lines"))
    order_blocks = with_preceding_aggregates(
        order_blocks, order_key, ["row_pos"], blocks[:-1], before=line_count_agg
    )
    order_blocks = materialize(order_blocks, "order-pieces").withColumn(
        "order", struct(order_key)
    )
    order_starts = order_blocks.filter("before IS NULL").select(
        *within, "order", "row_pos"
    )
    order_ranks = with_preceding_aggregates(
        order_starts, within, ["row_pos"], blocks, earlier=(F.sum, lit(1))
    )
    marker_expr = f"CAST(struct(zeroifnull(earlier), zeroifnull(before)) AS {_OFFSET_TYPE}) AS _marker"
    offsets = order_blocks.join(order_ranks.select("order", "earlier"), "order")
    return offsets.selectExpr(*order_key, *block_cols, marker_expr)
