import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture
def odd_docs(spark):
    return create_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return create_documents_df(spark, [])
