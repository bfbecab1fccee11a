"""Skew-aware joins against lookup tables that grow with the feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from daybook.frames import unique_column_name
from daybook.operators.skew import SkewedGroups, find_skewed_groups

# Salt buckets are hash-partitioned, so keep them several times smaller than a task's share of rows.
_SALT_FACTOR = 4
_NEGLIGIBLE_BYTES = 64 * 1024

# Blocked Bloom filter: each key sets _PREFILTER_BITS bits in one of _SIEVE_BLOCKS 64-bit blocks.
# The false positive rate is under 1% with two million keys.
_PREFILTER_BITS = 4
_SIEVE_BLOCKS = 1 << 19


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: Column | str = "row_pos",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table (inner, left, semi or anti), spreading hot keys across tasks.

    A lookup under ``spark.sql.autoBroadcastJoinThreshold`` is left for Spark to broadcast.
    Otherwise, rows with hot keys are salted by ``spread_by`` and only those keys' lookup rows are
    replicated. If ``df`` is expensive to compute, pass a cheaper DataFrame with the same keys as
    ``like`` to use for skew detection.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_source = df if like is None else like
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    is_small = _estimate_size_bytes(
        lookup
    ) <= broadcast_threshold or _estimate_size_bytes(key_source) <= max(
        broadcast_threshold, _NEGLIGIBLE_BYTES
    )
    skew = None if is_small else find_skewed_groups(key_source, keys)
    if skew is None:
        return df.join(lookup, keys, how)
    # Align the key types: hot keys are identified by their hash, which is type-dependent.
    lookup = lookup.withColumns(
        {key: col(key).cast(dict(df.dtypes)[key]) for key in keys}
    )
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = salt_count(skew, tasks)
    salt_col = unique_column_name("_salt", df, lookup)
    salted = df.withColumn(salt_col, pmod(F.hash(spread_by), num_salts))
    replicated = lookup.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def salt_count(skew: SkewedGroups, tasks: int) -> Column:
    """Return the salt count for a row's key. All keys are salted if too many are hot to list."""

    def count_buckets(group_size: int) -> int:
        return _SALT_FACTOR * min(group_size // skew.share + 1, tasks)

    default_buckets = 1 if skew.complete else count_buckets(skew.largest_unlisted)
    return when(skew.is_listed, count_buckets(skew.largest)).otherwise(default_buckets)


def split_by_candidate_keys(
    df: DataFrame, lookup: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may be in ``lookup`` and the rest.

    ``keys`` are SQL expressions that must have the same types in both DataFrames. Only a Bloom
    filter of bounded size is broadcast, so the first result may contain false positives and needs
    an exact check. The second contains no matching keys.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * n}) & 63))"
        for n in range(_PREFILTER_BITS)
    )
    bitmask = expr(" | ".join(bit_exprs))
    block_index = expr(f"shiftrightunsigned({hash_expr}, 32) % {_SIEVE_BLOCKS}")
    block_col = unique_column_name("_block", df)
    bits_col = unique_column_name("_bits", df)
    bloom_filter = lookup.groupBy(block_index.alias(block_col)).agg(
        bit_or(bitmask).alias(bits_col)
    )
    probed = df.withColumn(block_col, block_index).join(
        broadcast(bloom_filter), block_col, "left"
    )
    may_match = col(bits_col).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(may_match).drop(block_col, bits_col), probed.filter(
        ~may_match
    ).drop(block_col, bits_col)


def _estimate_size_bytes(table: DataFrame) -> int:
    """Return the size estimate that the planner uses to decide whether to broadcast."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
