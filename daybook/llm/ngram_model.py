"""An n-gram language model that stores its counts in a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from daybook.frames import unique_column_name
from daybook.llm import bloom
from daybook.llm.batches import (
    ASCII_LOWER,
    SLICE_BYTES,
    iter_text_slices,
    map_batches,
    compute_text_metrics,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
    to_lists,
)
from daybook.llm.bloom import LogFrequencyFilter
from daybook.llm.text import coerce_to_text
from daybook.llm.word_counts import PSEUDO_COUNT, WordCounts, count_words
from daybook.workspace import materialize

# Hash keys of the start and end tokens added to every text.
_START = np.uint64(0x5EED << 48)
_END = np.uint64(0xE0D << 48)

# A slice's n-gram arrays use about 20x as much memory as its text.
_NGRAM_SLICE_BYTES = 1 << 20

# Maps (keys, max_levels) to each key's log-frequency level, capped at its maximum.
Lookup = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model.

    ``bits`` is a materialized table of ``shard`` and ``content``, totaling ``size`` bytes.
    """

    order: int
    words: WordCounts
    shards: int
    bits: DataFrame
    size: int


def train_ngram_model(
    docs: DataFrame, order: int = 2, shard_size: int = 1 << 20
) -> NgramModel:
    """Count all n-grams of up to ``order`` words in ``text`` and store them in a sharded filter.

    Counts are pre-aggregated per slice before the shuffle, so frequent n-grams do not become hot
    keys. Each shard holds up to roughly ``shard_size`` n-grams and is built by its own task.
    """
    word_counts = count_words(docs)
    num_shards = order * word_counts.tokens // shard_size + 1

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[dict]:
        for texts in iter_text_slices(batch[0], _NGRAM_SLICE_BYTES):
            keys, counts = _Ngrams(texts, order).counts()
            local_keys = bloom.shard_local_keys(keys).view(np.int32)
            yield _group_by_shard(
                num_shards, keys, keys=local_keys, counts=counts.astype(np.int32)
            )

    def build_filter_shard(group: pa.Table) -> pa.Table:
        keys, inverse = np.unique(
            _flatten_to_numpy(group["keys"]).view(np.uint32), return_inverse=True
        )
        content = bloom.build_shard(
            keys, np.bincount(inverse, _flatten_to_numpy(group["counts"]))
        )
        return pa.table({"shard": group["shard"][:1], "content": [content]})

    schema = "shard long, keys array<int>, counts array<int>"
    partial_counts = map_batches(docs.select(coerce_to_text()), count_ngrams, schema)
    bits = partial_counts.groupBy("shard").applyInArrow(
        build_filter_shard, "shard long, content binary"
    )
    bits = materialize(bits, "ngram-filter")
    size_bytes = bits.agg(F.sum(octet_length("content"))).first()[0] or 0
    return NgramModel(order, word_counts, num_shards, bits, size_bytes)


def score_ngrams(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = 128 << 20
) -> DataFrame:
    """Add ``score``, the log10 probability of the entire ``text`` including its end token.

    Each word's probability is estimated from its count in context and interpolated with the next
    lower-order estimate, down to a unigram with add-0.5 smoothing. More frequent contexts get more
    weight. An n-gram's count is capped at those of its sub-n-grams, which also avoids most probes.

    Filters of up to ``max_broadcast_bytes`` are broadcast. For larger filters, the lookup keys are
    shuffled to the shards instead, giving identical scores. Null or empty text is scored as just
    the end token, identical texts get the same score, and an existing ``score`` column is
    overwritten. A model trained on an empty corpus scores every text as 0.
    """
    if model.size > max_broadcast_bytes:
        return _score_with_shard_join(docs, model)
    full_filter = LogFrequencyFilter.of(
        dict(model.bits.toLocalIterator()), model.shards
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(full_filter)
    order, mass = model.order, model.words.mass

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            _Ngrams(texts, order).scores(broadcast_filter.value.levels, mass)
        )

    return docs.withColumn(
        "score", compute_text_metrics(docs, score_texts, "double", _NGRAM_SLICE_BYTES)
    )


class _Ngrams:
    """Hash keys of the n-grams ending at each token of ``texts``, for each n up to ``order``."""

    def __init__(self, texts: pa.Array, order: int):
        words = split_words(texts, ASCII_LOWER)
        word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64)
        self._distinct = np.append(hashes, [_START, _END])
        self._offsets = lengths_to_offsets(words.counts + 2)
        self._codes = np.full(self._offsets[-1], len(hashes))
        self._codes[concat_ranges(self._offsets[:-1] + 1, words.counts)] = words.codes
        self._codes[self._offsets[1:] - 1] = len(hashes) + 1
        self._positions = concat_ranges(0, words.counts + 2)
        self._keys = [self._distinct[self._codes]]
        for _ in range(1, order):
            self._keys.append(splitmix64(np.roll(self._keys[-1], 1)) + self._keys[0])

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and their counts."""
        valid_keys = [keys[self._positions >= n] for n, keys in enumerate(self._keys)]
        return np.unique(np.concatenate(valid_keys), return_counts=True)

    def scores(self, lookup: Lookup, mass: float) -> np.ndarray:
        levels = lookup(self._distinct, np.full(len(self._distinct), bloom.MAX_LEVEL))[
            self._codes
        ]
        probs = np.minimum((bloom.expected_counts(levels) + PSEUDO_COUNT) / mass, 1)
        for context_length, keys in enumerate(self._keys[1:], start=1):
            context_levels = np.where(
                self._positions >= context_length, np.roll(levels, 1), 0
            )
            levels = lookup(keys, np.minimum(levels, context_levels))
            context_counts = bloom.expected_counts(context_levels)
            # Approximate the number of distinct words after the context for Witten-Bell smoothing.
            num_successors = 1 + 4 * context_counts**0.75
            probs = (bloom.expected_counts(levels) + num_successors * probs) / (
                context_counts + num_successors
            )
        return np.add.reduceat(
            np.log10(probs) * (self._positions > 0), self._offsets[:-1]
        )


def _group_by_shard(
    num_shards: int, sorted_keys: np.ndarray, **columns: np.ndarray
) -> dict:
    """Group columns aligned with ``sorted_keys`` into one row of lists per shard."""
    shard_ids, sizes = np.unique(
        bloom.shard_of(sorted_keys, num_shards), return_counts=True
    )
    return {
        "shard": shard_ids,
        **{name: to_lists(values, sizes) for name, values in columns.items()},
    }


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _score_with_shard_join(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score texts in groups, joining each group's distinct keys to the shards to get levels."""
    order = model.order
    num_shards = model.shards
    mass = model.words.mass
    row_id_col = unique_column_name("row", docs)
    docs_with_id = materialize(
        docs.withColumn(row_id_col, monotonically_increasing_id()), "texts"
    )
    texts = docs_with_id.select(
        col(row_id_col).alias("row"), coerce_to_text().alias("text")
    )
    num_groups = (
        texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // SLICE_BYTES + 1
    texts = texts.withColumn("part", pmod(xxhash64("row"), lit(num_groups))).groupBy(
        "part"
    )

    def build_requests(group: pa.Table) -> pa.Table:
        keys, _ = _Ngrams(group["text"].combine_chunks(), order).counts()
        requests = _group_by_shard(num_shards, keys, keys=keys.view(np.int64))
        return pa.table(
            {"asker": pa.repeat(group["part"][0], len(requests["shard"])), **requests}
        )

    def probe_shard(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        key_lists = requests["keys"].combine_chunks()
        keys = key_lists.flatten().to_numpy().view(np.uint64)
        shard = LogFrequencyFilter.of(
            dict(enumerate(shard_table["content"].to_pylist())), 1
        )
        levels = shard.levels(keys, np.full(len(keys), bloom.MAX_LEVEL)).view(np.int8)
        level_lists = to_lists(levels, key_lists.value_lengths().to_numpy())
        return requests.select(["asker", "shard"]).append_column("levels", level_lists)

    def score_group(group: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams = _Ngrams(group["text"].combine_chunks(), order)
        (requested_keys, _), levels = ngrams.counts(), _flatten_to_numpy(
            responses.sort_by("shard")["levels"]
        )

        def lookup(keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
            return np.minimum(
                levels.take(np.searchsorted(requested_keys, keys), mode="clip"),
                max_levels,
            )

        return pa.table({"row": group["row"], "score": ngrams.scores(lookup, mass)})

    # Salt the shards to split up their requests when the input is far larger than the training set.
    num_salts = lit(num_groups // num_shards + 1).cast("long")
    requests = texts.applyInArrow(
        build_requests, "asker long, shard long, keys array<long>"
    )
    requests = requests.withColumn("turn", col("asker") % num_salts).groupBy(
        "shard", "turn"
    )
    salted_shards = model.bits.withColumn(
        "turn", explode(sequence(lit(0), num_salts - 1))
    )
    responses = requests.cogroup(salted_shards.groupBy("shard", "turn")).applyInArrow(
        probe_shard, "asker long, shard long, levels array<byte>"
    )
    scores = texts.cogroup(responses.groupBy("asker")).applyInArrow(
        score_group, "row long, score double"
    )
    return (
        docs_with_id.drop("score")
        .join(scores.toDF(row_id_col, "score"), row_id_col)
        .drop(row_id_col)
    )
