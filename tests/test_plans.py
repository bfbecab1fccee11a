"""Tests for the physical plan properties that determine whether the jobs scale."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from daybook.analytics.cover import find_unfilled_lines
from daybook.frames import create_local_dataframe
from daybook.operators.accounts import remap_accounts
from daybook.operators.joins import join_lookup, salt_count
from daybook.operators.numbering import number_lines
from daybook.operators.order_lines import stage_lines
from daybook.operators.stock import select_locked_stock
from daybook.operators.skew import find_skewed_groups
from daybook.queries.warehouse import warehouse_demand
from daybook.sources.tables import read_table
from daybook.workspace import get_shared_folder
from tests.helpers import collect_rows, settings

# Simulate tables too large to broadcast, with adaptive query execution disabled.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def folder(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield str(data_dir / "sf0.001")


@pytest.fixture
def skewed(spark):
    """Yield sales lines where most rows share one account and title."""
    key_expr = "if(id % 10 > 0, '0', string(id))"
    with settings(spark, LARGE_TABLE_CONF):
        yield spark.range(100_000, numPartitions=8).selectExpr(
            "id AS row_pos",
            "DATE'2025-03-11' AS business_date",
            f"{key_expr} AS billto",
            f"{key_expr} AS isbn",
            "string(id) AS shipto",
            "string(id) AS ordnum",
            "1L AS qty",
            "'SL' AS doc_type",
            "'ING' AS whs",
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, folder):
    plan = get_final_plan(select_locked_stock(read_table(spark, folder, "stock_feed")))
    assert "EqualTo(san,631760X)" in plan and "EqualTo(invcode,QH)" in plan
    assert "column9" not in plan


def test_demand_is_partially_aggregated_before_single_shuffle(spark, folder):
    plan = get_final_plan(warehouse_demand(spark, folder))
    assert plan.count("Exchange ") == 1 and "partial_sum" in plan
    assert "Not(EqualTo(qty,0))" in plan and "billtoname" not in plan


def test_staging_shuffles_lines_once(spark, folder):
    orders = read_table(spark, folder, "order_feed")
    crossref = read_table(spark, folder, "account_crossref")
    plan = get_final_plan(stage_lines(orders, crossref))
    lines_subplan = plan.split("BroadcastQueryStage")[0]
    assert lines_subplan.count("Exchange ") == 1 and "order_feed" in lines_subplan


def get_max_partition_rows(df):
    return max(collect_rows(df, spark_partition_id()).values())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, small_tasks, how):
    df = spark.range(300).selectExpr(
        "id AS row_pos", "nullif(greatest(id % 99, 60), 61) AS key"
    )
    df = df.union(df.selectExpr("-row_pos", "nullif(key, 60)"))
    tags = [(60, "a"), (60, "b"), (70, "c"), (None, "d")]
    lookup = create_local_dataframe(spark, tags, "key int, tag string")
    assert collect_rows(join_lookup(df, lookup, "key", how)) == collect_rows(
        df.join(lookup, "key", how)
    )


def test_skewed_account_is_salted_when_lookup_is_too_large_to_broadcast(spark, skewed):
    crossref = spark.range(2000).selectExpr("string(id) AS billto", "'L' AS ssacct")
    assert (
        get_max_partition_rows(
            remap_accounts(skewed, crossref).filter("customer = 'L'")
        )
        < 30_000
    )


def test_skewed_keys_beyond_collection_limit_are_also_salted(spark, small_tasks):
    df = spark.range(1500 * 20).selectExpr("id AS row_pos", "id % 1500 AS account")
    num_salts = salt_count(find_skewed_groups(df, ["account"]), tasks=8)
    assert df.filter(num_salts == 1).isEmpty()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = join_lookup(df, spark.range(1500).toDF("account"), "account", "inner")
        assert joined.count() == 30_000


def test_running_total_splits_skewed_title_across_partitions(spark, skewed):
    on_hand = spark.range(2000).selectExpr("string(id) AS isbn", "5 AS ingoh")
    assert get_max_partition_rows(find_unfilled_lines(skewed, on_hand)) < 30_000


def test_numbering_splits_large_day_across_partitions(skewed):
    assert get_max_partition_rows(number_lines(skewed)) < 30_000


def test_cluster_requires_shared_checkpoint_dir():
    def create_stub_session(master, checkpoint_dir=None):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert (
        get_shared_folder(create_stub_session("yarn", "hdfs:///scratch"))
        == "hdfs:///scratch"
    )
    assert get_shared_folder(create_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(create_stub_session("yarn"))
