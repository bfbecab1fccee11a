"""Compare each query with an independent SQL reference implementation."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from daybook import queries
from daybook.operators.skew import MAX_GROUP_ROWS_SETTING
from daybook.queries.registry import all_queries
from daybook.queries.statements import load_sql_statement
from tests.helpers import assert_matches_sql, connect_duckdb, executed_plans
from tests.odd_tables import write_edge_case_tables

SQL_QUERY_NAMES = {
    path.stem for path in Path(queries.__file__).parent.glob("sql/*.sql")
}
QUERIES = {
    name: query for name, query in all_queries().items() if name in SQL_QUERY_NAMES
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def check(spark, name, folder):
    with executed_plans(spark) as plans:
        result = QUERIES[name](spark, str(folder))
        assert_matches_sql(result, connect_duckdb(folder), load_sql_statement(name))
    assert plans
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in "".join(plans)
    ]


@pytest.fixture(scope="module")
def checks(request, spark, data_dir, tmp_path_factory):
    """Run the selected checks concurrently, since each mostly waits on very small Spark jobs.

    For the edge-case tables, any group with more than 16 rows is treated as skewed.
    """
    skew_session = spark.newSession()
    edge_case_dir = tmp_path_factory.mktemp("odd")
    skew_session.conf.set(MAX_GROUP_ROWS_SETTING, "16")
    write_edge_case_tables(spark, edge_case_dir)
    setups = {
        "sample": (spark, data_dir / "sf0.001"),
        "odd": (skew_session, edge_case_dir),
    }
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for item in selected_tests:
        name = item.callspec.params["name"]
        tables = item.callspec.params["tables"]
        session, folder = setups[tables]
        futures[name, tables] = pool.submit(check, session, name, folder)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()
