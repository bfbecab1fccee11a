"""Rules for assigning stock movements to warehouses and routing them between locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    date_format,
    lit,
    when,
)

from daybook.functions.logic import first_matching_label
from daybook.rules import DAMAGE, DEFAULT_RULES, ING, IPS, Rules
from daybook.schemas import DAY

INVENTORY_COLUMNS = (
    "row_pos",
    DAY,
    "whs",
    "ean",
    "acttype",
    "linenum",
    "fromloc",
    "toloc",
    "qty",
    "qtyreq",
    "ponum",
)
TRANSFER_COLUMNS = (
    "row_pos",
    DAY,
    "linenum",
    "ean",
    "fromloc",
    "toloc",
    "qty",
    "ponum",
    "qtyreq",
)


def has_source() -> Column:
    """True for a movement with a non-empty source location; whitespace counts as non-empty."""
    return col("fromloc") != ""


def is_exported(rules: Rules = DEFAULT_RULES) -> Column:
    """True for a movement out of a selling warehouse."""
    return col("fromloc").startswith(rules.exported_location_prefix)


def drop_ignored_activity(
    movements: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter out activities that the ledger does not track, keeping rows with a null activity."""
    activity = col("acttype")
    return movements.filter(
        activity.isNull() | ~activity.isin(*rules.ignored_activities)
    )


def classify_warehouse(movements: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Map the distributor's site code in ``whs`` to the ledger's location."""
    site = col("whs")
    warehouse_conditions = {
        IPS: site.startswith(rules.ips_site_prefix),
        DAMAGE: site == rules.damage_site,
    }
    return movements.withColumn("whs", first_matching_label(warehouse_conditions, ING))


def route_movements(movements: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Set the locations by activity. Unrouted rows keep ``fromloc`` and get a null ``toloc``."""
    activity = col("acttype")
    warehouse = col("whs")
    is_repaired = activity.isin(*rules.from_damage_activities)
    is_damaged = activity.isin(*rules.to_damage_activities)
    is_shipped = activity.isin(*rules.to_ing_activities)
    source = (
        when(is_repaired, DAMAGE)
        .when(is_damaged | is_shipped, warehouse)
        .otherwise(col("fromloc"))
    )
    destination = (
        when(is_repaired, warehouse).when(is_damaged, DAMAGE).when(is_shipped, ING)
    )
    return movements.withColumns({"fromloc": source, "toloc": destination})


def stamp_transfers(movements: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Set the absolute quantity and the run's purchase order number on movements with a source."""
    run_date = date_add(DAY, 1) if rules.run_date is None else lit(rules.run_date)
    purchase_order = concat(
        lit(rules.transfer_po_prefix), date_format(run_date, "MMddyy")
    )
    requested_qty = when(has_source(), F.abs("qty"))
    return movements.withColumns(
        {
            "qtyreq": requested_qty,
            "qty": coalesce(requested_qty, "qty"),
            "ponum": when(has_source(), purchase_order),
        }
    )


def stage_movements(movements: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Transform the movement feed into the inventory table used by transfers and reports."""
    return (
        movements.transform(drop_ignored_activity, rules)
        .transform(classify_warehouse, rules)
        .transform(route_movements, rules)
        .transform(stamp_transfers, rules)
        .select(*INVENTORY_COLUMNS)
    )


def select_transfers(inventory: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select movements from a selling warehouse, including ING to ING but not those from DAMAGE."""
    return inventory.filter(is_exported(rules)).select(*TRANSFER_COLUMNS)
