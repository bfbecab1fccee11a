import numpy as np
import pytest
from pyspark.sql.functions import col, when

from daybook.frames import create_local_dataframe
from daybook.llm import queries
from daybook.llm.pu_learning import SparseRows, fit_non_negative_pu
from daybook.llm.text import in_fold
from daybook.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, score_toxicity
from tests.helpers import to_multiset, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    create_documents_df_from_texts,
    with_conflicting_columns,
)

# Synthetic toxic terms.
INSULTS = ("Snarkwit", "grumblok!", "zyx")


def test_held_out_accuracy(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    scores = queries.toxicity_scores(spark, dataset_dir).filter("held_out")
    labels = queries.read_table(spark, dataset_dir, "labels")
    confusion = collect_rows(scores.join(labels, "doc_id"), "toxic", "predicted")
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] <= 0.01 * (confusion[0, 1] + confusion[0, 0])


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    flipped = when(in_fold(queries.TOXICITY_FOLD), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels = queries.read_table(spark, corpus_dir, "labels").withColumn(
        "toxic", flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    assert queries.toxicity_model(spark, str(tmp_path)) == queries.toxicity_model(
        spark, corpus_dir
    )


def test_detects_unlabelled_positives_with_edge_case_rows(spark):
    toxic_ids = range(100, 500, 5)
    texts = {
        n: generate_text(n) + f" {INSULTS[n % 3]}" * (n in toxic_ids)
        for n in range(100, 500)
    }
    rows = [*EDGE_CASE_ROWS, *((n, text, "en", "a", 0) for n, text in texts.items())]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "predicted", "is_positive", "word"
    )
    known_positives = create_local_dataframe(
        spark, zip([*toxic_ids[::2], 100, None, 9999]), "doc_id long"
    )
    model = fit_toxicity(docs, known_positives, prior=0.2, max_unlabelled=300)
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.predicted} == set(toxic_ids)
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns and filtered.count() == len(rows) - len(
        toxic_ids
    )


def test_scoring_matches_stems_and_includes_end_of_long_text(spark):
    model = ToxicityModel(("snark*", "zyx"), (20.0, 20.0), -5.0)
    texts = [
        "SNARKY",
        "snar zyxw",
        generate_text(1, 20_000) + " zyx" * 100,
        generate_text(1, 20_000) + " zyx",
    ]
    scored = score_toxicity(create_documents_df_from_texts(spark, texts), model)
    assert collect_rows(scored, "doc_id", "predicted") == to_multiset(
        enumerate([1, 0, 1, 0])
    )


def test_empty_training_set_falls_back_to_prior(odd_docs, no_docs):
    with pytest.warns(UserWarning, match="cannot be learned"):
        model = fit_toxicity(no_docs, no_docs, prior=0.1)
    scores = [row.score for row in score_toxicity(odd_docs, model).collect()]
    assert scores == pytest.approx([0.1] * len(EDGE_CASE_ROWS))
    assert drop_toxic(no_docs, model).collect() == []


def test_class_prior_corrects_for_unlabelled_positives():
    """Feature 0 identifies all 300 positives, of which 30 are labelled; feature 1 is noise."""
    row_indices = np.concatenate([np.arange(300), np.arange(0, 1000, 2)])
    features = SparseRows(
        row_indices, np.repeat([0, 1], [300, 500]), np.ones(800), (1000, 2)
    )
    weights, bias = fit_non_negative_pu(
        features, np.arange(1000) < 30, np.ones(1000), 0.3, 1e-4
    )
    assert ((features.times(weights) + bias > 0) == (np.arange(1000) < 300)).all()
