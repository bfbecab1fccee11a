"""Map distributor account numbers to ledger customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from daybook.operators.joins import join_lookup
from daybook.rules import DEFAULT_RULES, Rules

# The value of ``crossref`` on a line whose account was remapped.
REMAPPED = "X"


def lookup_account(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a line's posting account: the ship-to if it is billed to the pass-through account,
    otherwise the bill-to."""
    billto = col("billto")
    return when(billto == rules.pass_through_account, col("shipto")).otherwise(billto)


def get_account_targets(crossref: DataFrame) -> DataFrame:
    """Deduplicate to one ``target`` per ``account``, taking the maximum for determinism."""
    mappings = crossref.filter(col("billto").isNotNull())
    return mappings.groupBy(col("billto").alias("account")).agg(
        F.max("ssacct").alias("target")
    )


def remap_accounts(
    orders: DataFrame, crossref: DataFrame | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``lookup_account``, the ledger ``customer`` and the ``crossref`` flag; never adds rows.

    Mappings are not transitive. A null target gives a null customer. Unmapped accounts are posted
    unchanged, as are all accounts when ``crossref`` is None.
    """
    orders = orders.withColumn("lookup_account", lookup_account(rules))
    source_account = col("lookup_account")
    if crossref is None:
        return orders.withColumns(
            {"customer": source_account, "crossref": lit(None).cast("string")}
        )
    targets = get_account_targets(crossref).select(
        col("account").alias("lookup_account"),
        "target",
        lit(REMAPPED).alias("crossref"),
    )
    customer = when(col("crossref").isNull(), source_account).otherwise(col("target"))
    mapped = join_lookup(orders, targets, "lookup_account")
    return mapped.withColumn("customer", customer).drop("target")
