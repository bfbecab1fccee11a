"""Rules for filtering order lines for posting and assigning their document type and warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_format, lit, when

from daybook.functions.dates import parse_posting_date
from daybook.functions.logic import all_of, first_matching_label, starts_with_any
from daybook.operators.accounts import remap_accounts
from daybook.operators.numbering import number_lines
from daybook.rules import (
    CREDIT,
    DAMAGE,
    DEFAULT_RULES,
    ING,
    IPS,
    RETURN,
    REVIEW_COPY,
    SALE,
    Rules,
)
from daybook.schemas import DAY

STAGED_COLUMNS = (
    "row_pos",
    DAY,
    "order_id",
    "line_num",
    "doc_type",
    "ordnum",
    "otype",
    "ponumber",
    "customer",
    "crossref",
    "isbn",
    "qty",
    "ext",
    "price",
    "discount",
    "whs",
    "rep_inv",
    "repqty",
    "review",
    "post",
    "posted_on",
    "traninfo",
)

FREE_DISCOUNT = 100


def is_adjustment(rules: Rules = DEFAULT_RULES) -> Column:
    """True for the subtypes that are reported instead of posted."""
    return starts_with_any(col("otypesra"), rules.adjustment_prefixes)


def _build_drop_rules(rules: Rules) -> dict[str, tuple[Column, Column]]:
    """Map each drop reason to its column and condition, in order of precedence."""
    qty = col("qty")
    isbn = col("isbn")
    billto = col("billto")
    return {
        "zero_qty": (qty, qty == 0),
        "no_isbn": (isbn, isbn.isin(*rules.placeholder_isbns)),
        "excluded_account": (billto, billto.isin(*rules.excluded_accounts)),
        "excluded_isbn": (isbn, starts_with_any(isbn, rules.excluded_isbn_prefixes)),
        "adjustment": (col("otypesra"), is_adjustment(rules)),
    }


def drop_reason(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the reason a line is dropped, or null if it is posted."""
    return first_matching_label(
        {
            reason: condition
            for reason, (_, condition) in _build_drop_rules(rules).items()
        }
    )


def is_posted(rules: Rules = DEFAULT_RULES) -> Column:
    """True where no drop rule matches; nulls never match. Written to allow predicate pushdown."""
    return all_of(
        column.isNull() | ~condition
        for column, condition in _build_drop_rules(rules).values()
    )


def with_line_classes(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normalize ``otype``, ``price`` and ``discount``, and add ``whs`` and ``doc_type``.

    A free line is a review copy even if it is also a return, so every line has exactly one
    document type.
    """
    return_code = col("rettyp")
    price = col("price")
    ext = col("ext")
    otype = col("otype")
    discount = col("discount")
    is_return = (price == 0) | (ext < 0) | return_code.isin(*rules.return_codes)
    warehouse_conditions = {
        DAMAGE: return_code.isin(*rules.damage_return_codes),
        IPS: col("ingwhs") == rules.ips_shipping_site,
    }
    normalized = orders.withColumns(
        {
            "otype": when(is_return, RETURN).otherwise(otype),
            "price": F.abs(price),
            "discount": when(ext == 0, FREE_DISCOUNT).otherwise(discount),
            "whs": first_matching_label(warehouse_conditions, ING),
        }
    )
    doc_type_conditions = {
        REVIEW_COPY: discount == FREE_DISCOUNT,
        CREDIT: otype == RETURN,
    }
    return normalized.withColumn(
        "doc_type", first_matching_label(doc_type_conditions, SALE)
    )


def classify_lines(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to the lines to post and classify each as a sale, a credit or a review copy."""
    return with_line_classes(orders.filter(is_posted(rules)), rules)


def has_doc_type(*doc_types: str) -> Column:
    return col("doc_type").isin(*doc_types)


def with_posting_fields(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the invoice number, posting date, batch tag and constant columns for the uploads."""
    invoice_number = concat("ordnum", lit(rules.invoice_suffix))
    batch_prefix = when(has_doc_type(SALE), rules.sale_batch_prefix).when(
        has_doc_type(REVIEW_COPY), rules.review_batch_prefix
    )
    return lines.withColumns(
        {
            "rep_inv": invoice_number,
            "ordnum": invoice_number,
            "repqty": col("qty"),
            "review": lit("REVIEW"),
            "post": lit("FALSE"),
            "posted_on": parse_posting_date("pdate"),
        }
    ).withColumn("traninfo", concat(batch_prefix, date_format("posted_on", "MMddyy")))


def stage_lines(
    orders: DataFrame, crossref: DataFrame | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Transform the order feed into the staged lines used by all uploads, partitioned by day.

    Account remapping neither adds nor drops lines, so it can run first, which preserves the
    numbering step's partitioning for the write.
    """
    return _build_posted_lines(
        number_lines(remap_accounts(orders, crossref, rules), rules, like=orders), rules
    )


def stage_numbered_lines(
    numbered_lines: DataFrame, crossref: DataFrame | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stage lines that have already been numbered by ``number_lines``."""
    return _build_posted_lines(remap_accounts(numbered_lines, crossref, rules), rules)


def _build_posted_lines(lines: DataFrame, rules: Rules) -> DataFrame:
    return with_posting_fields(classify_lines(lines, rules), rules).selectExpr(
        *STAGED_COLUMNS
    )
