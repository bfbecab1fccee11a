"""Queries on order lines, from numbering to the accounting uploads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import documents
from daybook.operators.accounts import remap_accounts
from daybook.operators.numbering import number_lines
from daybook.operators.order_lines import classify_lines, has_doc_type, stage_lines
from daybook.operators.sheets import Bundle, list_sheet_rows, stack_sheets
from daybook.plans.staging import ORDER_LINES, store_order_lines
from daybook.plans.uploads import export_staged_lines
from daybook.queries.dry_run import publish, create_scratch_output
from daybook.rules import CREDIT, REVIEW_COPY, SALE
from daybook.schemas import DAY
from daybook.sources.tables import Folder, read_table, get_rules
from daybook.workspace import materialize


def _read_orders_and_crossref(spark: SparkSession, folder: Folder) -> list[DataFrame]:
    return [
        read_table(spark, folder, name) for name in ("order_feed", "account_crossref")
    ]


def _export(
    spark: SparkSession,
    folder: Folder,
    doc_type: str,
    build_bundle: Callable[[DataFrame], Bundle],
) -> tuple[Bundle, DataFrame]:
    """Stage and publish the lines of one document type, returning the bundle and its manifest."""
    orders, crossref = _read_orders_and_crossref(spark, folder)
    lines = stage_lines(orders, crossref, get_rules(folder)).filter(
        has_doc_type(doc_type)
    )
    bundle = build_bundle(materialize(lines, "lines"))
    return bundle, publish([bundle], orders)


def number_order_lines(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the numbered feed and return each line's number within its order and daily order ID."""
    orders = read_table(spark, folder, "order_feed")
    numbered = materialize(number_lines(orders, get_rules(folder)), "numbered")
    publish([documents.build_numbered_feed(numbered)], numbered)
    return numbered.select("row_pos", DAY, "ordnum", "line_num", "order_id")


def classify_order_lines(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the posted lines with their document type and warehouse."""
    return classify_lines(
        read_table(spark, folder, "order_feed"), get_rules(folder)
    ).select(
        "row_pos",
        DAY,
        "doc_type",
        "otype",
        "isbn",
        "qty",
        "ext",
        "price",
        "discount",
        "whs",
    )


def remap_billing_accounts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Map each order line to its ledger customer."""
    remapped = remap_accounts(
        *_read_orders_and_crossref(spark, folder), rules=get_rules(folder)
    )
    return remapped.select(
        "row_pos", "billto", "lookup_account", "customer", "crossref"
    )


def stage_order_lines(spark: SparkSession, folder: Folder) -> DataFrame:
    """Store the staged order lines and read them back."""
    out = create_scratch_output(spark)
    store_order_lines(
        *_read_orders_and_crossref(spark, folder), out, rules=get_rules(folder)
    )
    return out.read(ORDER_LINES)


def sales_order_export(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the sales order bundle and return its header and detail rows."""
    bundle, _ = _export(spark, folder, SALE, documents.sales_bundle)
    return stack_sheets(bundle)


def credit_note_export(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the credit note bundle and return its header and detail rows."""
    bundle, _ = _export(spark, folder, CREDIT, documents.credit_bundle)
    return stack_sheets(bundle)


def review_copy_export(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the review copy bundle and return its header and detail rows."""
    bundle, _ = _export(spark, folder, REVIEW_COPY, documents.review_bundle)
    return stack_sheets(bundle)


def credit_bundle_manifest(spark: SparkSession, folder: Folder) -> DataFrame:
    """Write the seven-sheet credit bundle and return its manifest."""
    _, manifest = _export(spark, folder, CREDIT, documents.nightly_credit_bundle)
    return manifest.select(
        DAY, "sheet", "sheet_position", "header_line", "column_count", "row_count"
    )


def nightly_accounting_uploads(spark: SparkSession, folder: Folder) -> DataFrame:
    """Stage the order lines, export the stored table and return each sheet row with its position."""
    out = create_scratch_output(spark)
    store_order_lines(
        *_read_orders_and_crossref(spark, folder), out, rules=get_rules(folder)
    )
    return list_sheet_rows(export_staged_lines(out))
