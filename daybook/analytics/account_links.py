"""Resolve transitive account mappings and group linked accounts into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    when,
)

from daybook.functions.logic import first_matching_label, money_total
from daybook.operators.accounts import get_account_targets
from daybook.operators.graph import connected_components
from daybook.operators.joins import join_lookup
from daybook.rules import DEFAULT_RULES, Rules
from daybook.workspace import materialize

RESOLVED = "resolved"
_JUMPS_PER_PASS = 3


def resolve_account_mappings(crossref: DataFrame) -> DataFrame:
    """Resolve each mapping to its ``final_account``, or set its status to ``blank`` (ends in a
    null target) or ``cycle``.

    Uses pointer jumping, so each iteration multiplies the path length covered. While any acyclic
    path is pending, an iteration completes at least the one nearest its end. If an iteration
    completes none, only cycles remain.
    """
    account = col("account")
    target = col("target")
    paths = get_account_targets(crossref).select(
        account,
        target.alias("reached"),
        (account != target).cast("bigint").alias("hops"),
        first_matching_label(
            {"blank": target.isNull(), RESOLVED: target == account}
        ).alias("status"),
    )
    previous_pending_count = None
    while True:
        paths = materialize(paths, "walks")
        pending_count = paths.filter("status IS NULL").count()
        if pending_count in (0, previous_pending_count):
            break
        previous_pending_count = pending_count
        next_paths = paths.selectExpr(
            "account AS via", "struct(reached, hops, status) AS next"
        )
        for _ in range(_JUMPS_PER_PASS):
            paths = _extend_paths(paths, next_paths)
    is_resolved = col("status") == RESOLVED
    return paths.select(
        account.alias("billto"),
        coalesce("status", lit("cycle")).alias("status"),
        when(is_resolved, col("reached")).alias("final_account"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
    )


def _extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each pending path with its endpoint's path; resolve it if the endpoint is unmapped."""
    keyed_paths = paths.withColumn("via", when(col("status").isNull(), col("reached")))
    return join_lookup(keyed_paths, next_paths, "via", spread_by="account").selectExpr(
        "account",
        "coalesce(next.reached, reached) AS reached",
        "hops + zeroifnull(next.hops) AS hops",
        f"if(next IS NULL, coalesce(status, '{RESOLVED}'), next.status) AS status",
    )


def group_linked_accounts(
    orders: DataFrame, crossref: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group accounts linked by order lines or mappings, with each group's size and billed total.

    Edges involving the pass-through account are excluded because it ships to unrelated businesses.
    """
    shipments = orders.select("billto", col("shipto").alias("linked"), "ext")
    mappings = crossref.select("billto", col("ssacct").alias("linked"))
    pairs = shipments.unionByName(mappings, allowMissingColumns=True).groupBy(
        "billto", "linked"
    )
    pairs = materialize(pairs.agg(F.sum("ext").alias("billed")), "account-pairs")

    endpoints = array("billto", "linked")
    edges = pairs.filter(~array_contains(endpoints, rules.pass_through_account))
    components = connected_components(edges.select("billto", "linked"))
    accounts = (
        pairs.select(posexplode(endpoints).alias("side", "account"), "billed")
        .dropna(subset="account")
        .groupBy("account")
        .agg(money_total("billed", col("side") == 0).alias("billed"))
        .join(components.toDF("account", "component"), "account", "left")
        .withColumn("component", coalesce("component", "account"))
    )
    accounts = materialize(accounts, "accounts")
    component_stats = accounts.groupBy("component").agg(
        F.min("account").alias("family_id"),
        count("*").alias("family_size"),
        money_total("billed").alias("family_amount"),
    )
    members = join_lookup(
        accounts, component_stats, "component", "inner", spread_by="account"
    )
    return members.drop("component", "billed")
