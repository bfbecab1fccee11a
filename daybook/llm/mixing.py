"""Mix sources to target weights by upsampling or downsampling their documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from daybook.frames import unique_column_name
from daybook.llm.text import coerce_to_text, word_count
from daybook.operators.joins import join_lookup
from daybook.operators.running import with_prefix_sum
from daybook.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Total size and per-source weights of a data mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned round-robin to the sources in code point order, nulls last. The target size is
    ``volume`` times the corpus word count. Each source is capped at ``max_epochs`` epochs, and any
    excess is redistributed to the other sources in proportion to their weights.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row, unchanged, the number of times computed by ``count_copies``."""
    packed = docs.select(struct("*").alias("row"), "doc_id", "source", "text")
    copies = explode(array_repeat(lit(True), col("copies")))
    return count_copies(packed, config).select("row", copies).select("row.*")


def count_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's ``size`` in words, its source statistics and its number of ``copies``.

    ``copies`` is the integer part of the source's ``rate``, plus one with probability equal to the
    fractional part. Sampling hashes the seed, ``doc_id`` and ``text``, so it is deterministic
    across reruns, task retries and duplicate rows. A null ``source`` is treated as its own source,
    null text has size 0, and rows with a null id are sampled by their text. Existing columns with
    the same names as the outputs are overwritten.
    """
    join_key = unique_column_name("source_key", docs)
    stats_col = unique_column_name("figures", docs)
    # Wrap the key in a struct to make the join null-safe.
    source = struct(col("source").cast("string").alias("source"))
    stat_names = ("source_size", "target", "rate")
    rates = compute_source_rates(docs, config).select(
        source.alias(join_key), struct(*stat_names).alias(stats_col)
    )
    row_hash = xxhash64(lit(config.seed), "doc_id", coerce_to_text())
    joined = join_lookup(
        docs.withColumn(join_key, source), rates, join_key, spread_by=row_hash
    )
    rate = col(stats_col)["rate"]
    uniform_draw = shiftrightunsigned(row_hash, 11) / 2.0**53
    new_columns = {
        "size": word_count(coerce_to_text()),
        **{name: col(stats_col)[name] for name in stat_names},
        "copies": floor(rate).cast("int")
        + (uniform_draw < rate - floor(rate)).cast("int"),
    }
    return joined.withColumns(new_columns).drop(join_key, stats_col)


def compute_source_rates(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``source_size`` in words, ``weight``, ``target`` and sampling ``rate`` per source.

    A source with no words has a target and rate of 0. Sources are never collected to the driver,
    so this scales to high-cardinality sources such as web hosts.
    """
    sizes = docs.groupBy(col("source").cast("string").alias("source")).agg(
        F.sum(word_count(coerce_to_text())).alias("source_size")
    )
    sources = materialize(
        _with_weights(materialize(sizes, "sizes"), config.weights), "sources"
    )
    max_words = col("source_size") * float(config.max_epochs)
    target = least(
        max_words,
        col("weight") * _solve_words_per_weight(sources, max_words, config.volume),
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def _with_weights(sizes: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sizes.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_prefix_sum(sizes, [asc_nulls_last("source")], lit(1), "rank")
    weight_idx = (col("rank") % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[weight_idx]
    return ranked.select("source", "source_size", weight.alias("weight"))


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, volume: float
) -> float:
    """Find the words per unit of weight by water-filling until no more sources hit their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= col("weight") * words_per_weight
        remaining_words, remaining_weight = sources.agg(
            F.sum("source_size") * float(volume)
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_words / remaining_weight
