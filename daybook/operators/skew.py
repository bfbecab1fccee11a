"""Data skew detection: find groups that are too large for a single task.

A single day, order, account or title may hold a third of all rows. Skew detection only affects
how work is partitioned and never changes a result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

MAX_GROUP_ROWS_SETTING = "spark.daybook.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 4_000_000

# Below this size, splitting a group costs more than it saves.
_MIN_GROUP_ROWS = 8192
_MAX_LISTED_GROUPS = 1000


def get_skew_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum group size for one task: rows per core, clamped to the size limits."""
    max_rows = int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))
    return min(
        max(total_rows // spark.sparkContext.defaultParallelism, _MIN_GROUP_ROWS),
        max_rows,
    )


@dataclass(frozen=True)
class SkewedGroups:
    """Groups whose row count exceeds the skew threshold, ``share``.

    ``is_listed`` matches rows in the largest skewed groups, or in all of them if ``complete``.
    ``largest_unlisted`` is an upper bound on the size of any other group. ``span`` is an upper
    bound on the difference between two positions in a skewed group.
    """

    is_listed: Column
    complete: bool
    share: int
    largest: int
    largest_unlisted: int
    span: int


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], position_expr: str = "0"
) -> SkewedGroups | None:
    """Find skewed groups in one scan of the keys and position; return None if there are none."""
    key_hash_expr = f"xxhash64({', '.join(keys)})"
    size_stats = (
        df.selectExpr(f"{key_hash_expr} AS group", f"{position_expr} AS position")
        .rollup("group")
        .agg(
            expr("count(*) AS size"),
            expr("CAST(max(position) AS decimal(20, 0)) - min(position) AS span"),
        )
        .filter(f"size > {get_skew_threshold(df.sparkSession, 0)}")
        .orderBy(desc("size"), "group")
        .take(_MAX_LISTED_GROUPS + 1)
    )
    if not size_stats:
        return None
    grand_total, *groups = size_stats
    threshold = get_skew_threshold(df.sparkSession, grand_total.size)
    skewed = [group for group in groups if group.size > threshold]
    if not skewed:
        return None
    is_complete = len(skewed) < _MAX_LISTED_GROUPS
    return SkewedGroups(
        is_listed=expr(
            f"{key_hash_expr} IN ({', '.join(f'{group.group}L' for group in skewed)})"
        ),
        complete=is_complete,
        share=threshold,
        largest=skewed[0].size,
        largest_unlisted=threshold if is_complete else skewed[-1].size,
        span=int(
            max(group.span for group in skewed) if is_complete else grand_total.span
        ),
    )
