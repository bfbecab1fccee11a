"""Posting audits that reconcile received order lines with the accounting uploads."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    lit,
    rtrim,
    when,
    zeroifnull,
)

from daybook.functions.logic import first_matching_label, money_total, total
from daybook.operators.accounts import lookup_account
from daybook.operators.joins import join_lookup
from daybook.operators.numbering import number_lines
from daybook.operators.order_lines import (
    FREE_DISCOUNT,
    drop_reason,
    has_doc_type,
    is_posted,
    with_line_classes,
)
from daybook.rules import CREDIT, DEFAULT_RULES, RETURN, REVIEW_COPY, SALE, Rules
from daybook.schemas import DAY, TOTAL

DROPPED = "dropped"
AMOUNT_TOLERANCE = Decimal("0.01")


def reconcile_order_feed(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute control totals per day and ``fate`` (drop reason, or document type if posted)."""
    outcome = coalesce(drop_reason(rules), "doc_type").alias("fate")
    return (
        with_line_classes(orders, rules)
        .groupBy(DAY, outcome)
        .agg(
            count("*").alias("line_count"),
            total("qty").alias("qty_total"),
            money_total("ext").alias("ext_total"),
        )
    )


def _number_lines_including_dropped(orders: DataFrame, rules: Rules) -> DataFrame:
    """Number all lines, setting ``doc_type`` to 'dropped' for those that are not posted."""
    doc_type = when(is_posted(rules), col("doc_type")).otherwise(DROPPED)
    return number_lines(
        with_line_classes(orders, rules).withColumn("doc_type", doc_type), rules
    )


def find_documents_without_header(
    orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return documents missing line 1 of their order, along with that line's classification."""
    documents = (
        _number_lines_including_dropped(orders, rules)
        .groupBy(DAY, "order_id", "doc_type", "ordnum")
        .agg(
            count("*").alias("line_count"),
            F.min("line_num").alias("first_line_num"),
            money_total("ext").alias("ext_total"),
        )
    )
    order_window = Window.partitionBy(DAY, "order_id").orderBy("first_line_num")
    return documents.withColumn(
        "first_line_fate", first("doc_type").over(order_window)
    ).filter((col("first_line_num") > 1) & ~has_doc_type(DROPPED))


def upload_amount() -> Column:
    """Return the ledger's line amount: qty * price * (100 - discount) / 100, rounded to cents.

    The paid fraction is scaled to integer millionths. Multiplying the decimals directly would make
    Spark reduce the product's scale to six, and double rounding can be off by a cent.
    """
    paid_millionths = ((FREE_DISCOUNT - zeroifnull("discount")) * 10_000).cast(
        "decimal(20,0)"
    )
    scaled_amount = col("qty") * zeroifnull("price") * paid_millionths
    return (F.round(scaled_amount, -4) * lit(Decimal("0.000001"))).cast(TOTAL)


def compute_control_totals(
    orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the distributor's amounts with the expected ledger amounts for each document."""
    lines = _number_lines_including_dropped(orders, rules).filter(
        ~has_doc_type(DROPPED)
    )
    abs_diff = F.abs(col("amount") - zeroifnull("ext"))
    return (
        lines.withColumn("amount", upload_amount())
        .groupBy(DAY, "order_id", "doc_type")
        .agg(
            count("*").alias("line_count"),
            total("qty").alias("qty_total"),
            money_total("ext").alias("feed_amount"),
            money_total("amount").alias("upload_amount"),
            (money_total("amount") - money_total("ext"))
            .cast(TOTAL)
            .alias("difference"),
            count_if(abs_diff > AMOUNT_TOLERANCE).alias("mismatched_lines"),
        )
    )


def find_export_differences(lines: DataFrame) -> DataFrame:
    """Return classified lines that the nightly export filters would post differently from a rerun.

    A sale with a null order type or discount is ``lost``. A fully discounted return would be
    ``posted_twice`` if review copies were not filtered out first.
    """
    otype = col("otype")
    discount = col("discount")
    is_lost = (otype.isNull() | discount.isNull()) & has_doc_type(SALE)
    is_free_return = (discount == FREE_DISCOUNT) & (otype == RETURN)
    is_review_copy = has_doc_type(REVIEW_COPY)
    return lines.filter(is_lost | is_free_return).select(
        "row_pos",
        DAY,
        col("doc_type").alias("rerun_class"),
        when(is_review_copy, CREDIT).otherwise("none").alias("nightly_class"),
        when(is_review_copy, "posted_twice").otherwise("lost").alias("effect"),
        "isbn",
        "qty",
        "ext",
    )


def compute_posting_deltas(posted: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Compute the adjustments needed to reconcile already posted lines with a redelivery.

    Both inputs must contain classified lines with a ``customer`` column and cover the same days.
    They are compared by customer, item, warehouse and document type, because a redelivery
    renumbers the orders.
    """
    group_keys = [DAY, "doc_type", "customer", "isbn", "whs"]
    reversals = posted.selectExpr(*group_keys, "-qty AS qty", "-ext AS ext")
    return (
        redelivered.select(*group_keys, "qty", "ext")
        .unionByName(reversals)
        .groupBy(group_keys)
        .agg(total("qty").alias("qty_change"), money_total("ext").alias("ext_change"))
        .filter("qty_change != 0 OR ext_change != 0")
    )


def find_upload_errors(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per staged line and ``problem`` that would fail the accounting import.

    Header fields are validated on line 1 only. An order number counts as reused if it appeared on
    a header of the same document type on an earlier day.
    """
    line_cols = [DAY, "row_pos", "doc_type", "order_id", "line_num"]

    def find_failures(df: DataFrame, checks: dict[str, str]) -> DataFrame:
        failures = array(
            [when(expr(check), problem) for problem, check in checks.items()]
        )
        return df.select(*line_cols, explode(failures).alias("problem")).dropna(
            subset="problem"
        )

    headers = lines.filter("line_num = 1")
    header_keys = ["ordnum", "doc_type"]
    first_use = headers.groupBy(header_keys).agg(F.min(DAY).alias("first_used"))
    header_checks = {
        "blank_customer": "coalesce(trim(customer), '') = ''",
        "blank_order_number": "ordnum IS NULL",
        "reused_order_number": f"first_used < {DAY}",
        "unreadable_date": "posted_on IS NULL",
    }
    catalogue = items.selectExpr("trim(itemno) AS code", "true AS known").distinct()
    details = join_lookup(lines.withColumn("code", rtrim("isbn")), catalogue, "code")
    return find_failures(
        join_lookup(headers, first_use, header_keys), header_checks
    ).unionByName(
        find_failures(
            details, {"unknown_item": "known IS NULL", "blank_price": "price IS NULL"}
        )
    )


def audit_account_mappings(
    orders: DataFrame, crossref: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ledger customer, mapping status and order totals for each ordering account."""
    accounts = (
        orders.withColumn("account", lookup_account(rules))
        .dropna(subset="account")
        .groupBy("account")
        .agg(
            count("*").alias("line_count"),
            money_total("ext").alias("ext_total"),
            F.max(DAY).alias("last_seen"),
        )
    )
    mappings = (
        crossref.dropna(subset="billto")
        .select(col("billto").alias("account"), "ssacct")
        .distinct()
        .groupBy("account")
        .agg(F.max("ssacct").alias("target"), count("*").alias("target_count"))
    )
    chain_lookup = mappings.select(
        col("account").alias("target"), lit(True).alias("goes_on")
    )
    account = col("account")
    target = col("target")
    target_count = col("target_count")
    status_conditions = {
        "unmapped": target_count.isNull(),
        "conflict": target_count > 1,
        "blanked": target.isNull(),
        "chained": (target != account) & col("goes_on"),
    }
    mappings = join_lookup(mappings, chain_lookup, "target", spread_by="account")
    return accounts.join(mappings, "account", "left").select(
        account,
        when(target_count.isNull(), account).otherwise(target).alias("customer"),
        first_matching_label(status_conditions, "mapped").alias("status"),
        zeroifnull(target_count).alias("target_count"),
        "line_count",
        "ext_total",
        "last_seen",
    )
