"""Jobs that write the staging tables used to build all uploads and reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from daybook.frames import collect_business_days, filter_by_days
from daybook.operators.movements import stage_movements
from daybook.operators.order_lines import stage_lines
from daybook.rules import DEFAULT_RULES, Rules
from daybook.schemas import DAY
from daybook.sinks.folder import OutputFolder, repartition_by_folder

NUMBERED_ORDERS = "numbered_orders"
ORDER_LINES = "order_lines"
INVENTORY = "inventory"


def store_order_lines(
    orders: DataFrame,
    crossref: DataFrame | None,
    out: OutputFolder,
    days: Sequence[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Stage the order feed for ``days`` (default: all days in the feed)."""
    lines = stage_lines(filter_by_days(orders, days), crossref, rules)
    days = collect_business_days(orders) if days is None else days
    with out.release() as release:
        release.replace(ORDER_LINES, lines, days, folders=[DAY])


def store_inventory(
    movements: DataFrame,
    out: OutputFolder,
    days: Sequence[date] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Stage the movement feed for ``days`` (default: all days in the feed)."""
    inventory = stage_movements(filter_by_days(movements, days), rules)
    days = collect_business_days(movements) if days is None else days
    with out.release() as release:
        release.replace(
            INVENTORY, repartition_by_folder(inventory, DAY), days, folders=[DAY]
        )
