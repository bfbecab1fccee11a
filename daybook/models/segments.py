"""Account segmentation by order, return and free-copy behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from daybook.workspace import materialize

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def account_habits(orders: DataFrame) -> DataFrame:
    """Compute each account's line count, mean units per line, and return and free line shares."""
    line_count, ext = count("*"), col("ext")
    return (
        orders.dropna(subset="billto")
        .groupBy("billto")
        .agg(
            line_count.alias("line_count"),
            avg(F.abs("qty")).alias("mean_units"),
            (count_if(ext < 0) / line_count).alias("return_share"),
            (count_if(ext == 0) / line_count).alias("free_share"),
        )
    )


def cluster_accounts(
    orders: DataFrame, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return account features with a ``segment`` from k-means on their standardised values.

    Segments are numbered in ascending order of lines per account.
    """
    accounts = materialize(account_habits(orders), "account-habits")
    log_features = [log1p("line_count"), log1p("mean_units")]
    features = [*log_features, col("return_share"), col("free_share")]
    n_accounts, *moments = accounts.agg(
        count("*"), *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    if not n_accounts:
        return accounts.withColumn("segment", lit(0))
    standardised = [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
    points = accounts.withColumn("features", array_to_vector(array(standardised)))
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    model = KMeans(k=n_segments, seed=seed, tol=0.01, solver="row").fit(points)
    centres = [tuple(centre) for centre in model.clusterCenters()]
    segment_ids = lit([sorted(centres).index(centre) for centre in centres])
    segment = get(segment_ids, "prediction").alias("segment")
    return model.transform(points).select(*accounts.columns, segment)
