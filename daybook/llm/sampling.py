"""Deterministic, size-bounded sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``key`` hashes.

    A hash threshold prefilters to about twice that many, so the sort does not grow with the input.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    candidates = df.filter(xxhash64(key) / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy(xxhash64(key), key).limit(max_rows)
