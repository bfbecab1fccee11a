"""Suggest catalogue matches for unknown item codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    lower,
    rank,
    row_number,
    struct,
    trim,
    when,
)


def suggest_corrections(
    unknown_items: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per uncatalogued ``item_code`` and catalogue item that differ by one error.

    ``slip`` holds the error type. ``spelling`` means the codes differ only in hyphens, spaces or
    leading zeros. ``wrong_digit`` and ``swapped_digits`` are tried only if the check digit is
    invalid; a valid code is assumed to be a new title. Candidates are generated and looked up to
    avoid a cross join.

    ``suggestion_rank`` 1 is the best match. Items whose title matches an order line for the code
    (``title_agrees``) rank first, then ``spelling`` matches. Ties are ordered by code, and a tie
    for first place sets ``is_ambiguous`` and needs manual review.
    """
    is_mistyped = col("item_code").rlike(r"\A[0-9]{13}\z") & ~col("check_digit_ok")
    variants_by_error = {
        "spelling": array("item_code"),
        "wrong_digit": when(is_mistyped, _digit_substitutions()),
        "swapped_digits": when(is_mistyped, _adjacent_transpositions()),
    }
    variant_structs = [
        struct(lit(error_type).alias("slip"), codes.alias("codes"))
        for error_type, codes in variants_by_error.items()
    ]
    line_count = expr("order_lines + movement_lines + stock_lines AS line_count")
    candidates = (
        unknown_items.select("item_code", line_count, inline(array(variant_structs)))
        .withColumn("candidate", explode("codes"))
        .filter("slip = 'spelling' OR candidate != item_code")
    )
    catalogue = items.groupBy(trim("itemno").alias("suggested_code")).agg(
        F.max("item_desc").alias("title")
    )
    order_titles = orders.selectExpr(
        "trim(isbn) AS item_code", "lower(trim(title)) AS plain_title"
    )
    order_titles = order_titles.distinct().withColumn("title_agrees", lit(True))
    code_window = Window.partitionBy("item_code")
    sort_keys = [desc("title_agrees"), col("slip") != "spelling"]
    return (
        candidates.join(
            catalogue,
            _normalize_item_code("candidate") == _normalize_item_code("suggested_code"),
        )
        .withColumn("plain_title", lower(trim("title")))
        .join(order_titles, ["item_code", "plain_title"], "left")
        .fillna(False, ["title_agrees"])
        .withColumn("leads", rank().over(code_window.orderBy(sort_keys)) == 1)
        .select(
            "item_code",
            row_number()
            .over(code_window.orderBy(*sort_keys, "suggested_code"))
            .alias("suggestion_rank"),
            "suggested_code",
            "title",
            "slip",
            "title_agrees",
            (count_if("leads").over(code_window) > 1).alias("is_ambiguous"),
            "line_count",
        )
    )


def _normalize_item_code(code_col: str) -> Column:
    return expr(f"nullif(trim(LEADING '0' FROM translate({code_col}, '- ', '')), '')")


def _digit_substitutions() -> Column:
    """Generate ``item_code`` variants by substituting every digit at each of the 13 positions."""
    replaced = "overlay(item_code, string(n % 10), int(n div 10) + 1)"
    return expr(f"transform(sequence(0, 129), n -> {replaced})")


def _adjacent_transpositions() -> Column:
    swapped = "overlay(item_code, reverse(substr(item_code, n, 2)), n)"
    return expr(f"transform(sequence(1, 12), n -> {swapped})")
