from collections import Counter
from fractions import Fraction

import pytest

from daybook.llm import queries
from daybook.llm.mixing import (
    MixConfig,
    count_copies,
    mix_sources,
    compute_source_rates,
)
from tests.helpers import collect_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
    words,
)


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    remaining_budget, targets = Fraction(3, 2) * sum(source_sizes.values()), {}
    while True:
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return {
                source: float(target) for source, target in (targets | shares).items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_targets_match_expected(rows):
    source_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
    assert {row.source: row.source_size for row in rows} == source_sizes
    assert {row.source: row.target for row in rows} == pytest.approx(
        compute_expected_targets(source_sizes)
    )


def test_corpus_targets_and_copy_counts(spark, corpus_dir, corpus_texts):
    rows = queries.source_mix(spark, corpus_dir).collect()
    assert {r.doc_id: r.size for r in rows} == {
        i: len(words(t)) for i, t in corpus_texts.items()
    }
    assert_targets_match_expected(rows)
    assert all(abs(row.copies - row.target / row.source_size) < 1 for row in rows)
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)


def test_mix_meets_targets_regardless_of_partitioning(spark, small_tasks):
    sources = ["hot"] * 4 + ["b", "b", "c", "c", "c", None]
    rows = [(n, "word " * (1 + n % 7), "en", sources[n % 10], 0) for n in range(20_000)]
    docs = create_documents_df(spark, rows)
    source_sizes = Counter()
    sampled_sizes = Counter()
    mixed_rows = collect_rows(mix_sources(docs, queries.MIX_CONFIG))
    for row in rows:
        source_sizes[row[3]] += len(words(row[1]))
        sampled_sizes[row[3]] += len(words(row[1])) * mixed_rows[row]
    assert sampled_sizes == pytest.approx(
        compute_expected_targets(source_sizes), rel=0.03
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_rows(mix_sources(docs.repartition(5), queries.MIX_CONFIG))
            == mixed_rows
        )


def test_per_source_weights_with_unreachable_volume(spark):
    docs = create_documents_df(
        spark, [(n, "a b", "en", s, 0) for n, s in enumerate(["x", "y", None])]
    )
    rates = compute_source_rates(
        docs, MixConfig({"x": 1, None: 9}, volume=5, max_epochs=3)
    ).collect()
    assert {row.source: row.rate for row in rates} == {"x": 3, "y": 0, None: 3}
    with pytest.raises(ValueError):
        MixConfig([1, -1])


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, no_docs):
    docs = with_conflicting_columns(odd_docs, "size", "rate", "copies", "source_key")
    rows = count_copies(docs, queries.MIX_CONFIG).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.figures for row in rows} == {
        "extra"
    }
    assert_targets_match_expected(rows)
    mixed_df = mix_sources(docs, queries.MIX_CONFIG)
    assert mixed_df.columns == docs.columns and mixed_df.count() == sum(
        row.copies for row in rows
    )
    assert mix_sources(no_docs, queries.MIX_CONFIG).collect() == []
