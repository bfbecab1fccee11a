"""Build and publish the accounting uploads and their accompanying extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from daybook.operators import documents
from daybook.operators.movements import select_transfers
from daybook.operators.sheets import Bundle
from daybook.operators.stock import (
    compute_daily_demand,
    select_in_process_stock,
    select_locked_stock,
    find_shortfalls,
)
from daybook.plans.staging import ORDER_LINES
from daybook.rules import Rules
from daybook.sinks.files import publish_bundles
from daybook.sinks.folder import OutputFolder
from daybook.workspace import materialize


def build_nightly_upload_bundles(lines: DataFrame) -> list[Bundle]:
    return [
        documents.build_nightly_sales_bundle(lines),
        documents.nightly_credit_bundle(lines),
    ]


def build_warehouse_bundles(
    lines: DataFrame,
    inventory: DataFrame,
    stock: DataFrame,
    on_hand: DataFrame | None,
    rules: Rules,
) -> list[Bundle]:
    """Build the review copy, transfer and stock extract bundles for nightly runs and reruns."""
    if on_hand is None:
        shortfall_bundle = Bundle(documents.SHORTFALL_FILE)
    else:
        shortfalls = materialize(
            find_shortfalls(compute_daily_demand(lines), on_hand), "shortfalls"
        )
        shortfall_bundle = documents.build_shortfall_extract(shortfalls)
    return [
        documents.review_bundle(lines),
        *documents.build_transfer_bundles(select_transfers(inventory, rules)),
        shortfall_bundle,
        documents.build_locked_extract(select_locked_stock(stock, rules)),
        documents.build_in_process_extract(select_in_process_stock(stock, rules)),
    ]


def export_staged_lines(
    out: OutputFolder, days: Sequence[date] | None = None
) -> list[Bundle]:
    """Publish the nightly sales and credit bundles from the order lines staged in ``out``.

    Days that were never staged are skipped. Returns the published bundles.
    """
    with out.release() as release:
        days = [day for day in release.days(ORDER_LINES) if days is None or day in days]
        bundles = build_nightly_upload_bundles(release.read(ORDER_LINES, days))
        publish_bundles(release, bundles, days)
    return bundles
