import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from daybook.llm import bloom, queries
from daybook.llm.ngram_model import score_ngrams, train_ngram_model
from daybook.llm.word_counts import count_words, score_unigrams
from tests.helpers import to_multiset, executed_plans, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_lowercase_words,
    generate_text,
    create_documents_df_from_texts,
    with_conflicting_columns,
)

START, END = 0, 1


class ReferenceNgramModel:
    """Reference n-gram model that stores exact counts in a dictionary."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for text in texts:
            tokens = (START, *split_lowercase_words(text), END)
            for n in range(1, order + 1):
                self.counts.update(
                    tokens[pos : pos + n] for pos in range(len(tokens) - n + 1)
                )
        unigram_counts = [
            c
            for ngram, c in self.counts.items()
            if len(ngram) == 1 and ngram != (START,)
        ]
        self.tokens = sum(unigram_counts)
        self.mass = self.tokens + 0.5 * (len(unigram_counts) + 1)

    def base(self, text):
        counts = [self.counts[token,] for token in (*split_lowercase_words(text), END)]
        score = sum(log10((count + 0.5) / self.mass) for count in counts)
        return len(counts), sum(map(bool, counts)), round(score, 4)

    def score(self, text):
        def get_quantized_count(ngram):
            return (
                0.75 * 2 ** self.counts[ngram].bit_length() - 0.5
                if self.counts[ngram]
                else 0
            )

        tokens = (START, *split_lowercase_words(text), END)
        log_prob = 0
        for pos in range(1, len(tokens)):
            prob = (get_quantized_count(tokens[pos : pos + 1]) + 0.5) / self.mass
            for start in range(pos - 1, max(pos - self.order, -1), -1):
                context_count = get_quantized_count(tokens[start:pos])
                backoff_weight = 1 + 4 * context_count**0.75
                count = get_quantized_count(tokens[start : pos + 1])
                prob = (count + backoff_weight * prob) / (
                    context_count + backoff_weight
                )
            log_prob += log10(prob)
        return log_prob


def get_base_metrics(row):
    return row.n_tokens, row.n_known, round(row.base_score, 4)


def test_corpus_scores_match_reference_model(spark, corpus_dir, corpus_texts):
    held_out_ids = {i for i in corpus_texts if zlib.crc32(str(i).encode()) % 5 == 1}
    reference = ReferenceNgramModel(
        [text for i, text in corpus_texts.items() if i not in held_out_ids], order=2
    )
    rows = queries.language_model_scores(spark, corpus_dir).collect()
    assert to_multiset(
        (r.doc_id, r.held_out, r.train_tokens, *get_base_metrics(r)) for r in rows
    ) == to_multiset(
        (i, i in held_out_ids, reference.tokens, *reference.base(text))
        for i, text in corpus_texts.items()
    )
    error = sum(
        abs(row.score - reference.score(corpus_texts[row.doc_id])) for row in rows
    )
    assert error < 0.015 * -sum(row.score for row in rows)


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(0)
    phrases = [generate_text(n, 5) for n in range(40)]
    texts = [" ".join(rng.choices(phrases, k=10)) for _ in range(201)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 50))
    model = train_ngram_model(
        create_documents_df_from_texts(spark, texts[1:]), order=3, shard_size=5000
    )
    original_row, shuffled_row = sorted(
        score_ngrams(
            create_documents_df_from_texts(spark, [texts[0], shuffled_text]), model
        ).collect()
    )
    assert original_row.score > shuffled_row.score / 2
    assert original_row.score == pytest.approx(
        ReferenceNgramModel(texts[1:], 3).score(texts[0]), rel=0.05
    )


def test_edge_case_scores_match_with_and_without_broadcast(odd_docs):
    docs = with_conflicting_columns(odd_docs, "score", "part")
    model = train_ngram_model(docs.filter("doc_id < 9"), order=3, shard_size=20_000)
    broadcast_rows, non_broadcast_rows = (
        collect_rows(
            score_ngrams(docs, model, broadcast_threshold), "doc_id", "score", "row"
        )
        for broadcast_threshold in (2**30, 0)
    )
    assert broadcast_rows == non_broadcast_rows and broadcast_rows.total() == len(
        EDGE_CASE_ROWS
    )
    assert all(-1e6 < score < 0 for _, score, _ in broadcast_rows)


@pytest.mark.parametrize("common_words", [0, 100, 10**6])
def test_unigram_scores_are_independent_of_broadcast_vocabulary_size(
    odd_docs, common_words
):
    docs = with_conflicting_columns(odd_docs, "n_tokens", "word", "count")
    reference = ReferenceNgramModel(
        [row[1] for row in EDGE_CASE_ROWS if row[3] == "a"], order=1
    )
    rows = score_unigrams(
        docs, count_words(docs.filter("source = 'a'")), common_words
    ).collect()
    expected = [(row[0], *reference.base(row[1])) for row in EDGE_CASE_ROWS]
    assert to_multiset(
        (row.doc_id, *get_base_metrics(row)) for row in rows
    ) == to_multiset(expected)


def test_ngram_and_unigram_scoring_share_one_python_worker_per_task(spark):
    docs = create_documents_df_from_texts(spark, [generate_text(n) for n in range(4)])
    model = train_ngram_model(docs)
    with executed_plans(spark) as plans:
        score_unigrams(score_ngrams(docs, model), model.words).collect()
    assert (
        len(re.findall(r"^\(\d+\) ArrowEvalPython", "\n".join(plans), re.MULTILINE))
        == 1
    )


def test_scores_stay_aligned_with_rows_across_batch_slices(spark):
    texts = [generate_text(n, 5 + n) for n in range(7)]
    model = train_ngram_model(create_documents_df_from_texts(spark, texts[:4]))

    def collect_scores(docs):
        scored_df = score_unigrams(
            score_ngrams(docs.coalesce(1), model), model.words, common_words=5
        )
        return collect_rows(
            scored_df.selectExpr("doc_id % 7", "n_known", "base_score", "score")
        )

    baseline = collect_scores(create_documents_df_from_texts(spark, texts))
    assert collect_scores(
        create_documents_df_from_texts(spark, texts * 1000)
    ) == dict.fromkeys(baseline, 1000)


def test_handles_empty_training_set(spark, no_docs):
    model = train_ngram_model(no_docs)
    scored_df = score_unigrams(
        score_ngrams(create_documents_df_from_texts(spark, ["a b"]), model), model.words
    )
    assert collect_rows(
        scored_df, "n_tokens", "n_known", "base_score", "score"
    ) == to_multiset([(3, 0, 0, 0)])
    assert score_unigrams(score_ngrams(no_docs, model), model.words).collect() == []


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, dtype=np.uint64)
    counts = rng.zipf(2, len(keys)) * (np.arange(len(keys)) % 2)
    shard = bloom.build_shard(keys[counts > 0], counts[counts > 0])
    levels = bloom.LogFrequencyFilter.of({0: shard}, 1).levels(
        keys, np.full(len(keys), 64)
    )
    level_errors = levels - np.array([count.bit_length() for count in counts.tolist()])
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.03
