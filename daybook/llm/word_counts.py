"""Exact word counts and a unigram model with add-0.5 smoothing, the baseline for larger models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from daybook.frames import unique_column_name
from daybook.llm.batches import (
    ASCII_LOWER,
    iter_text_slices,
    map_batches,
    compute_text_metrics,
    lengths_to_parent_indices,
    split_words,
    to_lists,
    to_structs,
)
from daybook.llm.text import coerce_to_text
from daybook.operators.joins import join_lookup
from daybook.workspace import materialize, materialize_reduced

PSEUDO_COUNT = 0.5
_MAX_COMMON_WORD_LENGTH = 64


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``word`` and ``count`` table. Totals include one end token per text."""

    words: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int

    @property
    def mass(self) -> float:
        """Total token count, plus a pseudo-count for each known token and the unknown token."""
        return self.tokens + PSEUDO_COUNT * (self.distinct_tokens + 1)


def count_words(docs: DataFrame) -> WordCounts:
    """Count word occurrences in ``text`` after ASCII lowercasing."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for texts in iter_text_slices(batch[0]):
            words = split_words(texts, ASCII_LOWER)
            yield {"word": words.distinct, "count": np.bincount(words.codes)}

    partial_counts = map_batches(
        docs.select(coerce_to_text()), count_batch, "word string, count long"
    )
    words = materialize_reduced(
        partial_counts.groupBy("word").sum("count").toDF("word", "count"), "words"
    )
    (n_words, n_distinct), n_texts = (
        words.agg(F.sum("count"), F.count("*")).first(),
        docs.count(),
    )
    return WordCounts(
        words, n_texts, (n_words or 0) + n_texts, n_distinct + min(n_texts, 1)
    )


def score_unigrams(
    docs: DataFrame, counts: WordCounts, common_words: int = 500_000
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score``, its log10 probability.

    At most ``common_words`` short words are broadcast. Every other word is looked up by a join,
    once per document containing it, so the limit does not affect results. Null or empty text is
    just the end token. Rows are scored independently, and existing output columns are replaced.
    """
    short_words = counts.words.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    common = short_words.filter(
        col("count") > _find_count_threshold(short_words, common_words)
    ).toArrow()
    common_broadcast = docs.sparkSession.sparkContext.broadcast(common.combine_chunks())
    id_col, common_col, rare_col = (
        unique_column_name(name, docs) for name in ("row", "common", "rare")
    )
    common_scores = compute_text_metrics(
        docs,
        lambda texts: _score_common_words(texts, common_broadcast.value),
        "words long, known long, gain double, others array<struct<word: string, uses: long>>",
    )
    scored = docs.withColumns(
        {common_col: common_scores, id_col: monotonically_increasing_id()}
    ).drop("text")
    scored = materialize(scored, "common-word-scores")
    rare_words = scored.select(id_col, inline(col(common_col)["others"]))
    rare_words = join_lookup(
        rare_words, counts.words, "word", "inner", spread_by=id_col
    )
    gain = F.sum(col("uses") * F.log10(1 + col("count") / PSEUDO_COUNT))
    rare_scores = rare_words.groupBy(id_col).agg(
        struct(F.sum("uses").alias("known"), gain.alias("gain"))
    )
    n_known, gain = (
        col(common_col)[n] + coalesce(col(rare_col)[n], lit(0))
        for n in ("known", "gain")
    )
    n_tokens = col(common_col)["words"] + 1
    all_oov_score = n_tokens * log10(PSEUDO_COUNT / counts.mass)
    results = {
        "n_tokens": n_tokens,
        "n_known": n_known + min(counts.texts, 1),
        "base_score": all_oov_score + gain + log10(1 + counts.texts / PSEUDO_COUNT),
    }
    return (
        scored.join(rare_scores.toDF(id_col, rare_col), id_col, "left")
        .withColumns(results)
        .drop(id_col, common_col, rare_col)
    )


def _find_count_threshold(words: DataFrame, max_words: int) -> int:
    """Return the lowest count that at most ``max_words`` words exceed."""
    cumulative_words = 0
    histogram = words.groupBy("count").agg(F.count("*"))
    for count, n_words in histogram.orderBy(desc("count")).take(max_words + 1):
        cumulative_words += n_words
        if cumulative_words > max_words:
            return count
    return 0


def _score_common_words(texts: pa.Array, common: pa.Table) -> pa.Array:
    """Score the words in ``common``. ``gain`` is their log10 likelihood ratio to unknown words."""
    words = split_words(texts, ASCII_LOWER)
    vocab_indices = pc.index_in(words.distinct, common["word"])
    counts = common["count"].take(vocab_indices).fill_null(0).to_numpy()
    doc_indices = lengths_to_parent_indices(words.counts)
    is_rare = counts[words.codes] == 0
    gains = np.log10(1 + counts / PSEUDO_COUNT)[words.codes]
    pairs = doc_indices[is_rare] * len(counts) + words.codes[is_rare]
    pairs, occurrences = np.unique(pairs, return_counts=True)
    rare_doc_indices, rare_codes = np.divmod(pairs, len(counts))
    rare_words = to_structs(word=words.distinct.take(rare_codes), uses=occurrences)
    return to_structs(
        words=words.counts,
        known=np.bincount(doc_indices[~is_rare], minlength=len(texts)),
        gain=np.bincount(doc_indices, gains, len(texts)).astype(float),
        others=to_lists(
            rare_words, np.bincount(rare_doc_indices, minlength=len(texts))
        ),
    )
