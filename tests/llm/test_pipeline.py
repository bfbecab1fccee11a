import pytest

import corpus_pipeline
from daybook.llm import queries
from daybook.workspace import materialize
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    clean_text = generate_text(1, 3000)
    # Synthetic cases: toxic text, a menu, a text with one navigation line, and exact and near duplicates.
    synthetic_texts = {
        100: generate_text(2)
        + " You pathetic idiot, you worthless clown, you stupid loser.",
        101: " | ".join(generate_text(3).split()),
        102: "Home | News | Sport\n" + generate_text(4),
        103: clean_text,
        104: clean_text,
        105: clean_text + " Fin.",
    }
    rows = [
        *EDGE_CASE_ROWS,
        *((n, text, "en", "a", len(text)) for n, text in synthetic_texts.items()),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows),
        "score",
        "kept",
        "copies",
        "fingerprint",
        "ids",
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    input_ids, non_toxic_ids, cleaned_ids, deduplicated_ids, mixed_ids = (
        collect_rows(r, "doc_id") for r in results[:-1]
    )

    assert input_ids - non_toxic_ids == {(100,): 1}
    assert {doc_id for doc_id, in non_toxic_ids - cleaned_ids} == {
        1,
        2,
        3,
        4,
        5,
        6,
        8,
        None,
        101,
    }
    assert results[2].filter("doc_id = 102").first()[1:5:3] == (
        generate_text(4),
        len(generate_text(4)),
    )
    assert cleaned_ids - deduplicated_ids == {(9,): 1, (10,): 1, (104,): 1, (105,): 1}
    assert deduplicated_ids < mixed_ids <= deduplicated_ids + deduplicated_ids
    assert collect_rows(results[-1].filter("start = 0"), "doc_id") == mixed_ids


def test_end_to_end_run_produces_full_sequences(spark, data_dir):
    pieces_df = corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    *full_sequences, last_sequence = sorted(
        pieces_df.groupBy("sequence_id").sum("length").collect()
    )
    assert {n_tokens for _, n_tokens in full_sequences} == {
        queries.SEQUENCE_LENGTH
    } and last_sequence[0] == len(full_sequences)


def test_empty_corpus_warns_and_returns_no_rows(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    no_docs.selectExpr("doc_id", "0 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    with pytest.warns(UserWarning, match="cannot be learned"):
        assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
