"""Audit queries for feeds, postings and account mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import account_links, feed_quality, postings
from daybook.analytics.account_matching import suggest_mappings
from daybook.analytics.item_corrections import suggest_corrections
from daybook.frames import collect_business_days, collect_control_days, filter_by_days
from daybook.operators.accounts import remap_accounts
from daybook.operators.order_lines import classify_lines, stage_lines
from daybook.schemas import ORDERS
from daybook.sources.feeds import parse_lines, well_formed
from daybook.sources.landing import TableLanding
from daybook.sources.tables import Folder, read_feeds, read_table, get_rules
from daybook.workspace import materialize


def _read_orders(spark: SparkSession, folder: Folder) -> DataFrame:
    return read_table(spark, folder, "order_feed")


def _read_crossref(spark: SparkSession, folder: Folder) -> DataFrame:
    return read_table(spark, folder, "account_crossref")


def order_feed_reconciliation(spark: SparkSession, folder: Folder) -> DataFrame:
    """Reconcile received order lines by outcome, with daily control totals.

    Each day's rows sum to that day's feed totals, confirming that no lines were lost in processing.
    """
    return postings.reconcile_order_feed(_read_orders(spark, folder), get_rules(folder))


def headerless_documents(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find upload details that are exported without a header row.

    The import cannot link these details to a customer, so they must be entered manually.
    """
    return postings.find_documents_without_header(
        _read_orders(spark, folder), get_rules(folder)
    )


def document_control_totals(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compare each document's distributor amount with the amount the ledger will compute.

    Only quantity, price and discount are uploaded, so the two amounts can silently diverge.
    """
    return postings.compute_control_totals(
        _read_orders(spark, folder), get_rules(folder)
    )


def nightly_rerun_differences(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find lines that the nightly export and a rerun would post differently.

    Review these before manually rerunning a day.
    """
    return postings.find_export_differences(
        classify_lines(_read_orders(spark, folder), get_rules(folder))
    )


def redelivery_corrections(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the net postings that reconcile each loaded day with its redelivered order file."""
    loaded_orders = _read_orders(spark, folder)
    landing = TableLanding.from_tables(spark, folder)
    files = landing.chosen(ORDERS, days=collect_business_days(loaded_orders))
    landed_orders = well_formed(parse_lines(landing.lines_of(files), ORDERS))
    rules = get_rules(folder)
    posted, redelivered = (
        remap_accounts(
            classify_lines(orders, rules), _read_crossref(spark, folder), rules
        )
        for orders in (
            filter_by_days(loaded_orders, collect_control_days(files)),
            landed_orders,
        )
    )
    return postings.compute_posting_deltas(posted, redelivered)


def check_upload_lines(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return staged lines that the accounting import would reject, with the reason."""
    lines = stage_lines(
        _read_orders(spark, folder), _read_crossref(spark, folder), get_rules(folder)
    )
    lines = materialize(lines, "lines")
    return postings.find_upload_errors(lines, read_table(spark, folder, "item_master"))


def unknown_items(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find item codes in any feed that are missing from the catalogue.

    They have no title in the reports and must be set up or corrected before they can be posted.
    """
    items = read_table(spark, folder, "item_master")
    return feed_quality.find_uncatalogued_items(
        *read_feeds(spark, folder), items, get_rules(folder)
    )


def suggest_item_corrections(spark: SparkSession, folder: Folder) -> DataFrame:
    """Suggest likely catalogue matches for unknown item codes."""
    items = read_table(spark, folder, "item_master")
    return suggest_corrections(
        unknown_items(spark, folder), items, _read_orders(spark, folder)
    )


def double_posted_lines(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find duplicate order lines that would be posted more than once.

    Daily processing does not deduplicate lines, so each one is a candidate for reversal.
    """
    return feed_quality.find_duplicate_lines(_read_orders(spark, folder))


def posting_delay_profile(spark: SparkSession, folder: Folder) -> DataFrame:
    """Profile the delay between posting date and arrival for each day's lines.

    This shows how long a period must stay open before its figures are final.
    """
    return feed_quality.compute_posting_delays(_read_orders(spark, folder))


def feed_volume_outliers(spark: SparkSession, folder: Folder) -> DataFrame:
    """Check each feed's daily volume for signs of missing, truncated or duplicated data.

    A file can pass every format check and still contain a partial or duplicated day.
    """
    return feed_quality.detect_volume_outliers(*read_feeds(spark, folder))


def unrecognised_codes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find activity, return and stock codes not covered by any rule.

    Such rows fall through to the defaults, so a misspelt return code is posted as a sale.
    """
    return feed_quality.find_unknown_codes(
        *read_feeds(spark, folder), rules=get_rules(folder)
    )


def account_remap_audit(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each account's mapping status and the amount posted under that mapping.

    Sort by amount to prioritise fixes to the cross-reference table.
    """
    orders = _read_orders(spark, folder)
    crossref = _read_crossref(spark, folder)
    return postings.audit_account_mappings(orders, crossref, get_rules(folder))


def resolve_account_chains(spark: SparkSession, folder: Folder) -> DataFrame:
    """Resolve each mapping transitively to its final account.

    The daily remap follows only one hop, so a longer chain posts to an outdated account.
    """
    return account_links.resolve_account_mappings(_read_crossref(spark, folder))


def account_families(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each account's group of linked accounts, with the group's size and turnover.

    One business often uses different account numbers for ordering, shipping and billing.
    """
    orders = _read_orders(spark, folder)
    crossref = _read_crossref(spark, folder)
    return account_links.group_linked_accounts(orders, crossref, get_rules(folder))


def suggest_account_matches(spark: SparkSession, folder: Folder) -> DataFrame:
    """Suggest mappings for unmapped accounts based on their similarity to mapped accounts."""
    return suggest_mappings(
        _read_orders(spark, folder), _read_crossref(spark, folder), get_rules(folder)
    )
