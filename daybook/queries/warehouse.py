"""Inventory queries: movements, transfers, shortfalls, extracts and related analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import cover, inventory
from daybook.frames import get_latest_day
from daybook.operators import documents
from daybook.operators.movements import stage_movements, select_transfers
from daybook.operators.order_lines import classify_lines
from daybook.operators.stock import (
    compute_daily_demand,
    select_in_process_stock,
    select_locked_stock,
    find_shortfalls,
)
from daybook.plans.staging import INVENTORY, store_inventory
from daybook.queries.dry_run import publish, create_scratch_output
from daybook.sources.tables import Folder, read_table, get_rules
from daybook.workspace import materialize


def _build_inventory(spark: SparkSession, folder: Folder) -> DataFrame:
    return stage_movements(
        read_table(spark, folder, "movement_feed"), get_rules(folder)
    )


def stage_stock_movements(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the inventory table and read it back."""
    output = create_scratch_output(spark)
    store_inventory(
        read_table(spark, folder, "movement_feed"), output, rules=get_rules(folder)
    )
    return output.read(INVENTORY)


def transfer_export(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the transfer and upload files and return the exported movements."""
    movements = read_table(spark, folder, "movement_feed")
    transfers = select_transfers(
        stage_movements(movements, get_rules(folder)), get_rules(folder)
    )
    publish(documents.build_transfer_bundles(transfers), movements)
    return transfers


def warehouse_demand(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the quantity sold from the ING warehouse per day and item."""
    return compute_daily_demand(
        classify_lines(read_table(spark, folder, "order_feed"), get_rules(folder))
    )


def stock_shortfall_export(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the shortfall file and return items whose daily demand exceeds ING on-hand stock."""
    shortfalls = find_shortfalls(
        warehouse_demand(spark, folder), read_table(spark, folder, "on_hand")
    )
    shortfalls = materialize(shortfalls, "shortfalls")
    publish(
        [documents.build_shortfall_extract(shortfalls)],
        read_table(spark, folder, "order_feed"),
    )
    return shortfalls


def locked_stock_extract(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the main site's locked stock extract and return its rows."""
    stock = read_table(spark, folder, "stock_feed")
    locked_stock = select_locked_stock(stock, get_rules(folder))
    publish([documents.build_locked_extract(locked_stock)], stock)
    return locked_stock


def in_process_stock_extract(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the main site's in-process stock extract and return its rows."""
    stock = read_table(spark, folder, "stock_feed")
    in_process_stock = select_in_process_stock(stock, get_rules(folder))
    publish([documents.build_in_process_extract(in_process_stock)], stock)
    return in_process_stock


def location_stock_ledger(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return daily inbound, outbound and cumulative net quantities per location and item."""
    return inventory.build_location_ledger(_build_inventory(spark, folder))


def warehouse_flow_summary(spark: SparkSession, folder: Folder) -> DataFrame:
    """Aggregate stock movements between locations by week."""
    return inventory.aggregate_weekly_movements(
        _build_inventory(spark, folder), get_rules(folder)
    )


def stock_movement_reconciliation(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return changes between stock snapshots that do not reconcile with the movements.

    Each row indicates shrinkage, a miscount or an unreported movement.
    """
    stock = read_table(spark, folder, "stock_feed")
    return inventory.find_unexplained_stock_changes(
        stock, read_table(spark, folder, "movement_feed")
    )


def locked_stock_aging(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return how long currently locked or in-process stock has been on hold.

    Held stock cannot be sold, so old holds need follow-up.
    """
    return inventory.compute_held_stock_ages(
        read_table(spark, folder, "stock_feed"), get_rules(folder)
    )


def unusual_stock_adjustments(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return adjustments that are unusually large for their item and warrant a recount."""
    movements = read_table(spark, folder, "movement_feed")
    return inventory.detect_adjustment_outliers(movements, rules=get_rules(folder))


def shortfall_transfer_cover(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report whether transfers from IPS covered each shortfall within a week."""
    demand = warehouse_demand(spark, folder)
    on_hand = read_table(spark, folder, "on_hand")
    transfers = select_transfers(_build_inventory(spark, folder), get_rules(folder))
    return cover.compute_transfer_coverage(demand, on_hand, transfers)


def allocate_on_hand_to_orders(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the order lines that cannot be filled from ING stock.

    These identify the customers affected by each shortfall.
    """
    order_lines = classify_lines(
        read_table(spark, folder, "order_feed"), get_rules(folder)
    )
    return cover.find_unfilled_lines(order_lines, read_table(spark, folder, "on_hand"))


def days_of_cover(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each item's days of supply at ING and suggested transfer as of the latest day."""
    as_of = get_latest_day(read_table(spark, folder, "order_feed"))
    on_hand = read_table(spark, folder, "on_hand")
    return cover.compute_days_of_supply(warehouse_demand(spark, folder), on_hand, as_of)
