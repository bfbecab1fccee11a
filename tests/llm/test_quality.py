from collections import Counter

import pytest

from daybook.llm import queries
from daybook.llm.quality import assess_quality, clean_documents
from tests.helpers import to_multiset, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_executed_plan,
    generate_text,
    create_documents_df_from_texts,
    with_conflicting_columns,
    words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(tokens),
        len("".join(tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def test_corpus_counts_match_reference(spark, corpus_dir, corpus_texts):
    result_df = queries.document_quality(spark, corpus_dir)
    expected = [
        (doc_id, *compute_expected_counts(text))
        for doc_id, text in corpus_texts.items()
    ]
    assert collect_rows(result_df, "doc_id", *COUNT_COLUMNS) == to_multiset(expected)
    assert not any(
        node in get_executed_plan(result_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_filter_decisions_agree_with_quality_labels(spark, corpus_dir):
    labels = queries.read_table(spark, corpus_dir, "labels")
    quality_df = queries.document_quality(spark, corpus_dir).filter("NOT base_failed")
    confusion_matrix = collect_rows(
        quality_df.join(labels, "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, no_docs):
    quality_df = assess_quality(
        with_conflicting_columns(odd_docs, "kept", "n_words", "lost_share")
    )
    expected = [
        (row[0], *compute_expected_counts(row[1]), "extra") for row in EDGE_CASE_ROWS
    ]
    assert collect_rows(quality_df, "doc_id", *COUNT_COLUMNS, "fields") == to_multiset(
        expected
    )
    assert assess_quality(no_docs).collect() == clean_documents(no_docs).collect() == []


def test_repetition_edge_cases(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c a b c",
        "a b c x a b\nc",
        "A b c a b c",
        "x\nx\n \n \nx\r",
    ]
    quality_df = assess_quality(create_documents_df_from_texts(spark, texts))
    assert collect_rows(quality_df, "text", *COUNT_COLUMNS) == to_multiset(
        (t, *compute_expected_counts(t)) for t in texts
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    """Use 300,000 distinct words so that some trigrams collide on their 32-bit hash."""
    text = " ".join(f"w{n}" for n in range(300_000))
    hash_expr = "hash(concat('w', id), concat('w', id + 1), concat('w', id + 2))"
    assert spark.range(299_998).selectExpr(hash_expr).distinct().count() < 299_998
    assert (
        assess_quality(create_documents_df_from_texts(spark, [text]))
        .first()
        .n_repeat_words
        == 0
    )


def test_splits_words_on_ascii_whitespace_only(spark):
    texts = [" a\tb\nc\vd\fe\rf  g ", "a\xa0b\u2003c\x1cd\x85e", "\t\r\n"]
    quality_df = assess_quality(create_documents_df_from_texts(spark, texts))
    assert collect_rows(quality_df, "text", "n_words") == to_multiset(
        zip(texts, (7, 1, 0))
    )


def test_line_filter_rules(spark):
    expected_reasons = {
        "Home | News | Sport | Contact.": "navigation",
        "Shop > Books > Poetry": "navigation",
        "» Read more.": "navigation",
        "This site uses cookies.": "boilerplate",
        "ALL RIGHTS RESERVED.": "boilerplate",
        "cheap flights hotels cars": "punctuation",
        "BUY!! NOW!! TODAY!!": "punctuation",
        'She said: "It is late."': None,
        "It ended well. 192.0.2.1": None,
        "Really?!": None,
        "天气很好。": None,
        "They read more than we do.": None,
        f"The privacy policy {generate_text(1, 30)}": None,
        "  ": None,
    }
    for row in assess_quality(
        create_documents_df_from_texts(spark, expected_reasons)
    ).collect():
        removal_reasons = [
            r
            for r in ("navigation", "boilerplate", "punctuation")
            if row[f"n_{r}_lines"]
        ]
        assert removal_reasons == [expected_reasons[row.text]] * bool(
            expected_reasons[row.text]
        ), row.text
        assert row.clean_text == ("" if removal_reasons else row.text)


@pytest.mark.parametrize("junk_words, is_kept", [(30, True), (31, False)])
def test_drops_document_when_removed_fraction_exceeds_threshold(
    spark, junk_words, is_kept
):
    junk_line = " ".join(f"tag{n}" for n in range(junk_words))
    docs = with_conflicting_columns(
        create_documents_df_from_texts(spark, [f"{junk_line}\n{generate_text(3, 70)}"]),
        "kept",
        "clean_text",
    )
    cleaned_df = clean_documents(docs)
    assert cleaned_df.columns == docs.columns
    assert collect_rows(cleaned_df, "text", "kept") == to_multiset(
        [(generate_text(3, 70), "extra")] * is_kept
    )
