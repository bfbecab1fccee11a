"""The seven daily reports and the control table that selects them."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    rtrim,
    substring,
    trim,
    when,
)

from daybook.frames import union_all
from daybook.functions.items import ean_digits, pad_item_number
from daybook.functions.logic import any_of
from daybook.operators.joins import join_lookup
from daybook.operators.order_lines import is_adjustment
from daybook.operators.sheets import Bundle, Sheet
from daybook.rules import DEFAULT_RULES, ING, IPS, Rules
from daybook.schemas import DAY

ORDER_ADJUSTMENTS = "ADJ_S_R"

# Mappings from each report's headers to the output columns of ``build_report_rows``.
_STOCK_ADJUSTMENT = {
    "REASONCODE": "acttype",
    "WHS": "whs",
    "EAN": "item_number",
    "TITLE": "title",
    "QTY": "qty",
}
REPORTS = {
    "INV_ADJ_CC_IPS": _STOCK_ADJUSTMENT,
    "INV_ADJ_CC_ING": _STOCK_ADJUSTMENT,
    "INV_ADJ_OH_IPS": _STOCK_ADJUSTMENT,
    "INV_ADJ_OH_ING": _STOCK_ADJUSTMENT,
    "INV_RR": {
        "REASONCODE": "acttype",
        "WHS": "whs",
        "ISBN": "item_number",
        "TITLE": "title",
        "QTY": "qty",
    },
    "INV_TI": {
        "WHS": "whs",
        "EAN": "item_number",
        "TITLE": "title",
        "QTY": "qty",
        "ACTTYPE": "acttype",
    },
    ORDER_ADJUSTMENTS: {
        "ISBN": "item_number",
        "TITLE": "title",
        "Ordnum": "ordnum",
        "Otype": "otype",
        "Ponumber": "ponumber",
        "Otypesra": "otypesra",
        "Billto": "billto",
        "Billtoname": "billtoname",
        "QTY": "qty",
        "Price": "price",
        "Ext": "ext",
        "Discount": "discount",
    },
}

# The control table flag that selects a report, and the length report names are truncated to.
SELECTED_FLAG = "X"
REPORT_NAME_LENGTH = 50


def _build_movement_filters(rules: Rules) -> dict[str, Column]:
    activity = col("acttype")
    warehouse = col("whs")
    is_cycle_count = activity.isin(*rules.cycle_count_activities)
    is_on_hand_adjustment = activity.isin(*rules.on_hand_activities)
    return {
        "INV_ADJ_CC_IPS": is_cycle_count & (warehouse == IPS),
        "INV_ADJ_CC_ING": is_cycle_count & (warehouse == ING),
        "INV_ADJ_OH_IPS": is_on_hand_adjustment & (warehouse == IPS),
        "INV_ADJ_OH_ING": is_on_hand_adjustment & (warehouse == ING),
        "INV_RR": activity.isin(*rules.rr_activities),
        "INV_TI": activity.isin(*rules.ti_activities),
    }


def _titles(items: DataFrame, item_code: Column) -> DataFrame:
    return items.select(item_code.alias("code"), col("item_desc").alias("title"))


def with_titles(inventory: DataFrame, items: DataFrame) -> DataFrame:
    """Left join the catalogue ``title``. Unmatched rows are kept; duplicate items fan out rows."""
    keyed_inventory = inventory.withColumn("code", ean_digits("ean"))
    return join_lookup(keyed_inventory, _titles(items, trim("itemno")), "code").drop(
        "code"
    )


def _select_report_movements(
    inventory: DataFrame, report_names: Collection[str], rules: Rules
) -> DataFrame:
    """Return one row per movement and matching report in ``report_names``."""
    filters = {
        name: condition
        for name, condition in _build_movement_filters(rules).items()
        if name in report_names
    }
    matching_reports = array(
        [when(condition, name) for name, condition in filters.items()]
    )
    return (
        inventory.filter(any_of(filters.values()))
        .withColumn("report_name", explode(matching_reports.cast("array<string>")))
        .filter("report_name IS NOT NULL")
    )


def _select_report_adjustments(orders: DataFrame, rules: Rules) -> DataFrame:
    adjustments = orders.filter(is_adjustment(rules)).drop("title")
    return adjustments.withColumns(
        {"report_name": lit(ORDER_ADJUSTMENTS), "code": rtrim("isbn")}
    )


def build_movement_report_rows(
    inventory: DataFrame,
    items: DataFrame,
    report_names: Collection[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the rows of the requested movement reports with one scan and one join."""
    return with_titles(
        _select_report_movements(inventory, report_names, rules), items
    ).select(
        "report_name",
        DAY,
        "row_pos",
        "acttype",
        "whs",
        "title",
        "qty",
        pad_item_number(ean_digits("ean")).alias("item_number"),
    )


def build_adjustment_report_rows(
    orders: DataFrame, items: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build report rows from the feed's unstaged adjustment lines, for catalogued items only."""
    titles = _titles(items, rtrim("itemno"))
    return join_lookup(
        _select_report_adjustments(orders, rules), titles, "code", "inner"
    ).select(
        "report_name",
        DAY,
        "row_pos",
        "title",
        "ordnum",
        "otype",
        "ponumber",
        "otypesra",
        "billto",
        "billtoname",
        "qty",
        "price",
        "discount",
        pad_item_number("isbn").alias("item_number"),
        F.round("ext", 2).cast("decimal(19,2)").alias("ext"),
    )


def count_report_rows(
    inventory: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each report's daily ``row_count`` from per-item counts, without building its rows."""

    def join_item_counts(
        report_lines: DataFrame, item_code: Column, how: str
    ) -> DataFrame:
        line_counts = report_lines.groupBy(DAY, "report_name", "code").agg(
            count("*").alias("lines")
        )
        title_counts = (
            _titles(items, item_code).groupBy("code").agg(count("*").alias("titles"))
        )
        return line_counts.join(title_counts, "code", how)

    movements = _select_report_movements(inventory, REPORTS, rules).withColumn(
        "code", ean_digits("ean")
    )
    return (
        join_item_counts(movements, trim("itemno"), "left")
        .unionByName(
            join_item_counts(
                _select_report_adjustments(orders, rules), rtrim("itemno"), "inner"
            )
        )
        .groupBy(DAY, "report_name")
        .agg(expr("sum(lines * coalesce(titles, 1)) AS row_count"))
    )


def build_report_rows(
    inventory: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    report_names: Collection[str] = tuple(REPORTS),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the union of all requested reports' rows, tagged with ``report_name``."""
    report_dfs = [build_movement_report_rows(inventory, items, report_names, rules)]
    if ORDER_ADJUSTMENTS in report_names:
        report_dfs.append(build_adjustment_report_rows(orders, items, rules))
    return union_all(report_dfs)


def build_report_bundle(df: DataFrame, name: str) -> Bundle:
    """Build the bundle for one report, skipping days with no rows."""
    report_rows = df.filter(col("report_name") == name)
    return Bundle.of(
        Sheet(name, REPORTS[name], report_rows, quantity="qty"), skip_empty_days=True
    )


class ReportFlags(NamedTuple):
    """The reports selected by the control table.

    ``names`` holds each distinct flagged ``report_name``, including unknown ones. ``reports``
    lists only the known ones, and ``any_flagged`` is true if any name is flagged.
    """

    names: DataFrame
    reports: list[str]
    any_flagged: bool


def read_flags(report_flags: DataFrame | None) -> ReportFlags | None:
    """Return the reports flagged in the control table, or None if there is no control table."""
    if report_flags is None:
        return None
    name = trim(substring("reportname", 1, REPORT_NAME_LENGTH))
    flagged = report_flags.filter((rtrim("data_flag") == SELECTED_FLAG) & (name != ""))
    known_names = collect_set(when(name.isin(*REPORTS), name))
    reports, flagged_count = flagged.agg(known_names, count("*")).first()
    return ReportFlags(
        flagged.select(name.alias("report_name")).distinct(), reports, flagged_count > 0
    )
