from dataclasses import replace

import numpy as np
from pyspark.sql.functions import col, explode, lit, transform, when

from daybook.frames import create_local_dataframe
from daybook.llm import queries
from daybook.llm.pivot_index import build_index, quantize
from daybook.llm.pivot_search import search
from daybook.llm.statements import NEAREST_VECTORS_SQL
from tests.helpers import assert_matches_sql, to_multiset, collect_rows
from tests.llm.corpus import connect_duckdb_with_table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, query_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def test_corpus_search_matches_sql(spark, corpus_dir):
    result_df = queries.nearest_vectors(spark, corpus_dir)
    assert_matches_sql(
        result_df,
        connect_duckdb_with_table(corpus_dir, "embeddings"),
        NEAREST_VECTORS_SQL,
    )


def test_search_handles_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-9, 10, (2400, 3)) * rng.integers(1, 9, (2400, 1))
    points[::3] = (70, 0, -70)
    rows = list(enumerate(points.tolist()))
    index = build_index(
        create_local_dataframe(spark, rows, VECTOR_SCHEMA), pivots=4, cell_size=600
    )
    assert collect_rows(index.cells.select(explode("ids"))) == to_multiset(
        zip(range(2400))
    )
    result_df = search(
        index,
        create_local_dataframe(spark, rows[::17], VECTOR_SCHEMA),
        k=7,
        block_size=40,
    )
    assert collect_rows(result_df) == to_multiset(
        brute_force_top_k(rows, rows[::17], 7)
    )


def test_search_prunes_distant_cells(spark):
    """Replace the distant cluster's stored vectors with ones that would rank first if scanned."""
    rows = [(n, [1000 if n % 2 else -1000, n % 9]) for n in range(200)]
    index = build_index(create_local_dataframe(spark, rows, VECTOR_SCHEMA), pivots=2)
    modified_vectors = transform(
        "vectors", lambda v: when(v[0] < 0, lit([10**6, 0])).otherwise(v)
    )
    modified_index = replace(
        index, cells=index.cells.withColumn("vectors", modified_vectors)
    )
    result_df = search(
        modified_index, create_local_dataframe(spark, rows[1::20], VECTOR_SCHEMA), k=3
    )
    assert collect_rows(result_df) == to_multiset(
        brute_force_top_k(rows, rows[1::20], 3)
    )


def test_handles_edge_case_vectors(spark):
    large_value = 2**30 + 1
    valid_rows = [
        (0, [1, 2]),
        (1, [0, 0]),
        (2, []),
        (3, [5]),
        (3, [5]),
        (4, [large_value, 1]),
        (5, [large_value, 0, 7]),
    ]
    rows = [*valid_rows, (6, None), (7, [1, None]), (None, [9, 9])]
    vectors = with_conflicting_columns(
        create_local_dataframe(spark, rows, VECTOR_SCHEMA), "score", "pivot", "rank"
    )
    result_df = search(build_index(vectors), vectors, k=10)
    assert collect_rows(result_df) == to_multiset(
        brute_force_top_k(valid_rows, valid_rows, 10)
    )


def test_empty_index_returns_no_results(spark):
    empty_df = create_local_dataframe(spark, [], VECTOR_SCHEMA)
    assert (
        search(
            build_index(empty_df),
            create_local_dataframe(spark, [(0, [1])], VECTOR_SCHEMA),
            k=5,
        ).collect()
        == []
    )


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = [0.999, -0.001, float("nan"), float("-inf"), 1e30, None]
    quantized_df = create_local_dataframe(spark, [(values,)], "v array<double>").select(
        quantize(col("v"), 256)
    )
    assert quantized_df.first()[0] == [255, -1, None, None, None, None]
