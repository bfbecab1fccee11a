from daybook.workspace import materialize, materialize_reduced
from tests.helpers import collect_rows, settings

NO_COALESCE_CONF = {
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_materialize_reduced_avoids_one_file_per_shuffle_partition(spark):
    keys_df = materialize(spark.range(1000).selectExpr("id % 500 AS key"), "keys")
    with settings(spark, NO_COALESCE_CONF):
        counts_df = materialize_reduced(keys_df.groupBy("key").count(), "counts")
    assert len(counts_df.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert collect_rows(counts_df, "key", "count") == {
        (key, 2): 1 for key in range(500)
    }
