"""Helpers for ranking each title's co-purchased titles (partners) by ``shared_orders``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, inline, struct

from daybook.operators.running import get_top_n_per_group

PAIR_COLUMNS = ["isbn", "other_isbn"]


@dataclass(frozen=True)
class RankingConfig:
    """Settings for selecting each title's ``top`` partners sharing at least ``min_shared`` orders."""

    top: int
    min_shared: int

    def best(self, pairs: DataFrame) -> DataFrame:
        eligible = pairs.filter(col("shared_orders") >= self.min_shared)
        sort_keys = [desc("shared_orders"), "other_isbn"]
        return get_top_n_per_group(eligible, ["isbn"], sort_keys, self.top, "pair_rank")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions: (a, b) and (b, a)."""
    reversed_pair = struct(
        col("other_isbn").alias("isbn"), col("isbn").alias("other_isbn")
    )
    return pairs.select(
        inline(array(struct(PAIR_COLUMNS), reversed_pair)), "shared_orders"
    )


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Set an explicit partition count, as sizing by input would give too few tasks for the fan-out."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
