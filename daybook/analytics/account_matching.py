"""Suggest cross-reference entries for unmapped accounts.

Accounts are joined on blocking keys that guarantee a match, keeping only the mapped account with
the most order lines per key. This avoids a cross join, and common names cost no more than rare ones.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    md5,
    nullif,
    regexp_replace,
    sequence,
    struct,
    substr,
    transform,
    translate,
    trim,
    unhex,
    upper,
    when,
    zeroifnull,
)

from daybook.functions.items import strip_leading_zeros
from daybook.functions.logic import first_matching_label
from daybook.operators.accounts import get_account_targets, lookup_account
from daybook.operators.joins import join_lookup
from daybook.rules import DEFAULT_RULES, Rules
from daybook.workspace import materialize

# Confidence score for each match type.
MATCH_SCORES = {
    "same_number": 1.0,
    "same_name_and_place": 0.95,
    "same_name": 0.8,
    "similar_name_and_place": 0.6,
}

# Words that do not help distinguish business names.
NAME_STOP_WORDS = (
    "the",
    "and",
    "co",
    "company",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "llp",
    "ltd",
    "plc",
    "pty",
)

_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def normalize_business_name(name: Column | str) -> Column:
    """Lowercase a business name and strip accents, stop words, punctuation and whitespace.
    Return null if the result is empty."""
    unaccented = translate(
        lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    words = regexp_replace(unaccented, r"[.'’\p{M}]", "")
    normalized = regexp_replace(
        words, rf"(?U)\b({'|'.join(NAME_STOP_WORDS)})\b|[\W_]", ""
    )
    return nullif(normalized, lit(""))


def suggest_mappings(
    orders: DataFrame, crossref: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Suggest one (``billto``, ``ssacct``) mapping per unmapped account that matches a mapped one.

    ``evidence`` is the highest-scoring match type: the same number ignoring spaces and leading
    zeros, the same name with or without the same country and region, or a name within one edit in
    the same location. ``ambiguous`` flags tied matches that post to different ledger accounts.
    """
    targets = get_account_targets(crossref).withColumn("mapped", lit(True))
    accounts = materialize(
        _build_account_profiles(orders, rules).join(targets, "account", "full"),
        "profiles",
    )
    keyed_accounts = accounts.select("*", inline(_blocking_keys())).dropna(subset="key")

    rank = (-zeroifnull("line_count")).alias("rank")
    candidates = (
        keyed_accounts.dropna(subset="target")
        .groupBy("score", "key")
        .agg(
            F.min(struct(rank, "account", "name", "target")).alias("match"),
            F.min("target").alias("lowest"),
            F.max("target").alias("highest"),
        )
    )
    # Materialize so the planner does not underestimate the keys per name and broadcast the result.
    candidates = materialize(candidates, "offers")
    unmapped = keyed_accounts.filter("mapped IS NULL")
    matches_by_score = (
        join_lookup(
            unmapped, candidates, ["score", "key"], "inner", spread_by="account"
        )
        .groupBy("account", "name", "line_count", "score")
        .agg(
            F.min("match").alias("match"),
            expr("min(lowest) != max(highest) AS ambiguous"),
        )
    )
    best_matches = matches_by_score.groupBy("account", "name", "line_count").agg(
        F.max(struct("score", "match", "ambiguous")).alias("best")
    )
    match_type = first_matching_label(
        {name: col("best.score") == score for name, score in MATCH_SCORES.items()}
    )
    return best_matches.select(
        col("account").alias("billto"),
        col("name").alias("billtoname"),
        col("best.match.target").alias("ssacct"),
        col("best.match.account").alias("matched_billto"),
        col("best.match.name").alias("matched_name"),
        match_type.alias("evidence"),
        "best.score",
        "best.ambiguous",
        "line_count",
    )


def _build_account_profiles(orders: DataFrame, rules: Rules) -> DataFrame:
    """Return each posted account's most frequent name and location, and its order line count."""
    is_pass_through = col("billto") == rules.pass_through_account
    name = when(is_pass_through, col("shipname")).otherwise(col("billtoname"))
    variant_counts = (
        orders.select(lookup_account(rules), name, "bcntry", "st_name", is_pass_through)
        .toDF("account", "name", "country", "region", "second_hand")
        .dropna(subset="account")
        .groupBy("account", "name", "country", "region", "second_hand")
        .count()
    )

    def most_frequent(field: str) -> Column:
        sort_key = struct(~col("second_hand"), "count", field)
        return F.max(when(col(field).isNotNull(), sort_key))[field]

    profiles = variant_counts.groupBy("account").agg(
        most_frequent("name").alias("name"),
        upper(
            concat_ws(
                "/", trim(most_frequent("country")), trim(most_frequent("region"))
            )
        ).alias("place"),
        F.sum("count").alias("line_count"),
    )
    return profiles.withColumn("plain_name", normalize_business_name("name"))


def _blocking_keys() -> Column:
    """Build an array of blocking keys; two accounts match if and only if they share a key."""
    name = col("plain_name")
    location = col("place")
    account_number = strip_leading_zeros(trim("account"))

    def build_key(match_type: str, condition: Column, *parts: Column) -> Column:
        digest = when(condition, unhex(md5(concat_ws("\n", *parts))))
        return struct(lit(MATCH_SCORES[match_type]).alias("score"), digest.alias("key"))

    has_name_and_location = name.isNotNull() & (location != "")

    def build_wildcard_keys(width: int) -> Column:
        """Build one key per position, masking a character (width 1) or insertion point (width 0)."""
        return transform(
            sequence(lit(0), greatest(length(name) - width, lit(0))),
            lambda pos: build_key(
                "similar_name_and_place",
                has_name_and_location,
                location,
                left(name, pos),
                substr(name, pos + width + 1),
            ),
        )

    exact_keys = array(
        build_key("same_number", account_number != "", account_number),
        build_key("same_name_and_place", has_name_and_location, location, name),
        build_key("same_name", name.isNotNull(), name),
    )
    return concat(exact_keys, build_wildcard_keys(1), build_wildcard_keys(0))
