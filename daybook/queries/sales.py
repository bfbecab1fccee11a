"""Queries for sales metrics, approximate aggregates and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import sales, sketches
from daybook.analytics.baskets import find_co_purchased_titles
from daybook.models.demand import forecast_demand
from daybook.models.return_risk import score_return_risk
from daybook.models.segments import cluster_accounts
from daybook.models.shortfall_risk import score_shortfall_risk
from daybook.operators.accounts import remap_accounts
from daybook.operators.order_lines import classify_lines
from daybook.plans.history import store_reach_summaries
from daybook.queries.dry_run import create_scratch_output
from daybook.sources.tables import Folder, resolve_inputs, read_table, get_rules


def _read_orders(spark: SparkSession, folder: Folder) -> DataFrame:
    return read_table(spark, folder, "order_feed")


def _lines(spark: SparkSession, folder: Folder) -> DataFrame:
    return classify_lines(_read_orders(spark, folder), get_rules(folder))


def monthly_title_sales(spark: SparkSession, folder: Folder) -> DataFrame:
    """Aggregate sales by title and month."""
    items = read_table(spark, folder, "item_master")
    return sales.title_sales_by_month(_lines(spark, folder), items)


def customer_sales_rollup(spark: SparkSession, folder: Folder) -> DataFrame:
    """Roll up sales and credits per ledger customer, with subtotals by country and month.

    The rollup levels match those used in the month-end ledger reconciliation.
    """
    crossref = read_table(spark, folder, "account_crossref")
    remapped = remap_accounts(_lines(spark, folder), crossref, get_rules(folder))
    return sales.customer_totals(remapped)


def weekly_top_titles(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the ten best-selling titles per imprint and week."""
    return sales.top_titles_by_week(_lines(spark, folder))


def returns_to_last_sale(spark: SparkSession, folder: Folder) -> DataFrame:
    """Match each credit line to the sale it most likely reverses.

    Returns with no matching sale, or credited at a smaller discount than the sale, need review.
    """
    return sales.match_returns_to_sales(_lines(spark, folder))


def title_abc_classes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Classify each title as A, B or C by its share of sales.

    The class determines the title's cycle count frequency in the warehouse.
    """
    return sales.abc_classes(_lines(spark, folder))


def titles_ordered_together(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the five titles most frequently co-purchased with each title.

    Stocking co-purchased titles in the same warehouse avoids split shipments.
    """
    return find_co_purchased_titles(
        _read_orders(spark, folder), rules=get_rules(folder)
    )


def approx_title_reach(spark: SparkSession, folder: Folder) -> DataFrame:
    """Store monthly sketches and estimate distinct addresses per title, by month and overall."""
    summaries = store_reach_summaries(
        _read_orders(spark, folder), create_scratch_output(spark)
    )
    return sketches.estimate_reach_by_period(summaries)


def approx_order_value_quantiles(spark: SparkSession, folder: Folder) -> DataFrame:
    """Estimate the median and upper quantiles of order value, by month and overall."""
    return sketches.estimate_order_value_quantiles(_read_orders(spark, folder))


def approx_frequent_titles(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each month's fastest-moving items, with approximate counts.

    These items should be stored closest to the loading dock.
    """
    return sketches.find_frequent_items(read_table(spark, folder, "movement_feed"))


def forecast_title_demand(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each title's forecast demand and actual sales for the last two weeks."""
    return forecast_demand(_read_orders(spark, folder), resolve_inputs(folder).cutoff)


def predict_shortfall_risk(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each stocked item's shortfall risk score and actual outcome for the last week.

    On current data, the scores identify which items to transfer to prevent a stockout.
    """
    on_hand = read_table(spark, folder, "on_hand")
    cutoff = resolve_inputs(folder).cutoff
    return score_shortfall_risk(
        _read_orders(spark, folder), on_hand, cutoff, rules=get_rules(folder)
    )


def predict_return_risk(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score each recent sale's return risk and include the outcome observed to date.

    Weighted by amount, the scores estimate the reserve needed for credit notes.
    """
    return score_return_risk(_read_orders(spark, folder), resolve_inputs(folder).cutoff)


def segment_accounts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Cluster accounts by ordering behaviour and return each account's features and segment.

    Discounts and free copies can then be agreed per segment.
    """
    return cluster_accounts(_read_orders(spark, folder))
