"""Duplicate detection for resent order lines, using null-safe equality on all fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from daybook.operators.joins import join_lookup
from daybook.operators.running import split_skewed_groups, with_preceding_aggregates
from daybook.schemas import DAY, ORDERS
from daybook.workspace import materialize


def with_line_hash(orders: DataFrame) -> DataFrame:
    return orders.withColumn("line_hash", xxhash64(*ORDERS.fields))


def later_copies(hashed_lines: DataFrame) -> DataFrame:
    """Return duplicates of earlier lines, with ``copy_no`` and the position of the ``original``.

    The hash only prefilters the feed to a small set of candidate duplicates, which avoids
    shuffling all fields of every line. The candidates are then compared field by field.
    """
    duplicate_hashes = (
        hashed_lines.groupBy("line_hash")
        .count()
        .filter("count > 1")
        .select("line_hash")
    )
    candidates = join_lookup(
        hashed_lines,
        materialize(duplicate_hashes, "shared-hashes"),
        "line_hash",
        "left_semi",
    )
    candidates = materialize(candidates, "suspects")
    sort_cols = [DAY, "row_pos"]
    ranked = with_preceding_aggregates(
        candidates,
        ORDERS.fields,
        sort_cols,
        split_skewed_groups(candidates, ["line_hash"], sort_cols),
        copy_no=(F.sum, lit(1)),
        original=(F.min, struct(sort_cols)),
    )
    return ranked.dropna(subset="original").withColumn("copy_no", col("copy_no") + 1)
