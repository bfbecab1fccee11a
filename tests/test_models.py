"""Tests for holdout accuracy, data leakage from after the cutoff, and behaviour on sparse data."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from daybook.frames import get_latest_day
from daybook.models.demand import forecast_demand
from daybook.models.fitting import UnfittedModelWarning
from daybook.models.return_risk import score_return_risk
from daybook.models.segments import cluster_accounts
from daybook.models.shortfall_risk import score_shortfall_risk
from daybook.queries import sales
from daybook.queries.statements import load_sql_statement
from daybook.schemas import DAY, ORDERS
from daybook.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    get_field_values,
    connect_duckdb,
    create_feed_df,
    table,
)


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def orders(spark, folder):
    return read_table(spark, folder, "order_feed")


def assert_facts_match_sql(df, folder, statement_name):
    assert_matches_sql(df, connect_duckdb(folder), load_sql_statement(statement_name))


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def in_last_days(orders, days):
    return col(DAY) > get_latest_day(orders) - timedelta(days=days)


def with_larger_late_orders(orders, days):
    factor = when(in_last_days(orders, days), 9).otherwise(1)
    return orders.withColumn("qty", col("qty") * factor)


def assert_same_scores(left_df, right_df, key_col, score_col):
    scores = [
        dict(df.select(key_col, score_col).collect()) for df in (left_df, right_df)
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-4, abs=1e-3)


def test_demand_forecast(spark, folder, orders):
    forecast = sales.forecast_title_demand(spark, folder)
    assert_facts_match_sql(
        forecast.drop("forecast_units"), folder, "title_sales_around_cutoff"
    )
    result = forecast.toPandas()
    predictions = result[["forecast_units", "baseline_units"]]
    errors = predictions.sub(result.actual_units, axis=0).abs().sum()
    assert (result.forecast_units >= 0).all()
    assert errors.forecast_units <= 0.95 * errors.baseline_units
    perturbed = forecast_demand(with_larger_late_orders(orders, 14))
    assert_same_scores(forecast, perturbed, "isbn", "forecast_units")


def test_shortfall_risk(spark, folder, orders):
    scored = sales.predict_shortfall_risk(spark, folder)
    assert_facts_match_sql(scored.drop("risk"), folder, "shortfall_outcomes")
    result = scored.toPandas()
    assert result.risk.between(0, 1).all()
    assert area_under_curve(result.risk, result.went_short) >= 0.75
    on_hand = read_table(spark, folder, "on_hand")
    perturbed = score_shortfall_risk(with_larger_late_orders(orders, 7), on_hand)
    assert_same_scores(scored, perturbed, "isbn", "risk")


def test_return_risk(spark, folder, orders):
    scored = sales.predict_return_risk(spark, folder)
    assert_facts_match_sql(scored.drop("risk"), folder, "return_outcomes")
    matured_sales = scored.where(~in_last_days(orders, 28)).toPandas()
    assert scored.where("risk IS NULL OR risk NOT BETWEEN 0 AND 1").isEmpty()
    assert area_under_curve(matured_sales.risk, matured_sales.returned) >= 0.70
    without_late_returns = orders.where(~in_last_days(orders, 35) | (col("ext") > 0))
    assert_same_scores(
        scored, score_return_risk(without_late_returns), "row_pos", "risk"
    )


def test_return_risk_auc_on_large_sample(spark, data_dir):
    orders = read_table(spark, data_dir / "sf0.1", "order_feed")
    matured_sales = (
        score_return_risk(orders).where(~in_last_days(orders, 28)).toPandas()
    )
    assert matured_sales.returned.sum() >= 1000
    assert area_under_curve(matured_sales.risk, matured_sales.returned) >= 0.78


def test_account_segmentation(spark, folder):
    segmented = sales.segment_accounts(spark, folder)
    assert_facts_match_sql(segmented.drop("segment"), folder, "account_habits")
    result = segmented.toPandas()
    log_sizes = np.log1p(result[["line_count", "mean_units"]])
    features = np.c_[log_sizes, result[["return_share", "free_share"]]]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(6))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(features)), result.segment].sum()
        <= 0.4 * (features**2).sum()
    )


@pytest.mark.filterwarnings("error::daybook.models.fitting.UnfittedModelWarning")
def test_models_fit_on_few_historical_examples(spark):
    sales_lines = [
        {DAY: get_field_values(7 * week), "isbn": isbn, "qty": 20 - week}
        for week in range(18)
        for isbn in "ab"
    ]
    orders = create_feed_df(
        spark,
        ORDERS,
        [*sales_lines, {DAY: get_field_values(10), "isbn": "a", "qty": -1, "ext": -6}],
    )
    on_hand = table(spark, "on_hand", [("a", 15)])
    assert forecast_demand(orders, get_field_values(120)).count() == 2
    assert score_return_risk(orders, get_field_values(120), training_days=100).isEmpty()
    assert (
        score_shortfall_risk(
            orders, on_hand, get_field_values(120), training_periods=16
        ).count()
        == 1
    )


def test_models_return_scores_with_insufficient_training_history(spark):
    lines = [
        {"qty": 4},
        {"billto": None},
        {"isbn": None},
        {DAY: get_field_values(1), "discount": None},
    ]
    orders = create_feed_df(spark, ORDERS, lines)
    on_hand = table(
        spark, "on_hand", [("101", 1), ("never sold", 50), (None, 1), ("lost", None)]
    )

    with pytest.warns(UnfittedModelWarning):
        (forecast,) = forecast_demand(orders, cutoff=get_field_values(1)).collect()
    assert forecast.actual_units == 0 and forecast.forecast_units > 0
    scored = score_shortfall_risk(orders, on_hand, cutoff=get_field_values(0))
    risks = dict(scored.select("isbn", "risk").collect())
    assert len(risks) == 2 and 0 <= risks["never sold"] < risks["101"] <= 1
    with pytest.warns(UnfittedModelWarning):
        (sale,) = score_return_risk(orders, cutoff=get_field_values(0)).collect()
    assert 0 < sale.risk < 1
    assert [account.segment for account in cluster_accounts(orders).collect()] == [0]
