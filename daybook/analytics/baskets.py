"""Find the most frequently co-purchased titles, with exact counts for orders of any size.

Pairs are enumerated only for small orders, where the fan-out per line is bounded.
Large orders are handled by ``large_orders`` without being exploded into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from daybook.analytics.large_orders import LargeOrders
from daybook.analytics.partners import (
    PAIR_COLUMNS,
    RankingConfig,
    symmetrize_pairs,
    repartition_for_fan_out,
)
from daybook.operators.joins import join_lookup
from daybook.operators.numbering import ORDER_KEY
from daybook.rules import DEFAULT_RULES, Rules
from daybook.workspace import materialize

SMALL_ORDER_TITLES = 256


def find_co_purchased_titles(
    orders: DataFrame,
    top: int = 5,
    min_shared: int = 2,
    small_order_titles: int = SMALL_ORDER_TITLES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each title's ``top`` co-purchased titles by ``shared_orders``, with their lift.

    ``small_order_titles`` is the size threshold between the two algorithms; it never affects results.
    """
    purchases = orders.filter("qty > 0 AND ext > 0").select(*ORDER_KEY, "isbn").dropna()
    lines = purchases.filter(~col("isbn").isin(*rules.placeholder_isbns)).distinct()
    lines = materialize(lines, "basket-lines")
    order_count = lines.select(ORDER_KEY).distinct().count()
    # Titles below minimum support cannot form a qualifying pair, so prune them to shrink orders.
    title_counts = lines.groupBy("isbn").count().filter(col("count") >= min_shared)
    title_counts = materialize(title_counts, "title-orders")
    lines = join_lookup(
        lines, title_counts.drop("count"), "isbn", "left_semi", spread_by="ordnum"
    )
    lines = materialize(lines, "pairable-lines")
    order_sizes = lines.groupBy(ORDER_KEY).agg(count("*").alias("size"))
    large_orders = materialize(
        order_sizes.filter(col("size") > small_order_titles), "large-baskets"
    )

    ranking = RankingConfig(top, min_shared)
    if not large_orders.isEmpty():
        pairs = _count_pairs(
            join_lookup(lines, large_orders, ORDER_KEY, "left_anti", spread_by="isbn")
        )
        top_pairs = LargeOrders(
            lines, large_orders, ranking, small_order_titles
        ).best_partners(pairs)
    else:
        top_pairs = ranking.best(symmetrize_pairs(_count_pairs(lines)))

    support_product = col("own").cast("double") * col("other")
    top_pairs = materialize(top_pairs, "best-partners").join(
        title_counts.toDF("isbn", "own"), "isbn"
    )
    partner_counts = title_counts.toDF("other_isbn", "other")
    return join_lookup(
        top_pairs, partner_counts, "other_isbn", spread_by="isbn"
    ).select(
        "isbn",
        "pair_rank",
        "other_isbn",
        "shared_orders",
        (col("shared_orders") * float(order_count) / support_product).alias("lift"),
    )


def _count_pairs(small_order_lines: DataFrame) -> DataFrame:
    """Count ``shared_orders`` for each unordered pair of titles in orders of bounded size."""
    later_titles = F.slice("titles", col("place") + 2, size("titles"))
    return (
        repartition_for_fan_out(small_order_lines, *ORDER_KEY)
        .groupBy(ORDER_KEY)
        .agg(sort_array(collect_list("isbn")).alias("titles"))
        .select("titles", posexplode("titles").alias("place", "isbn"))
        .select("isbn", explode(later_titles).alias("other_isbn"))
        .groupBy(PAIR_COLUMNS)
        .agg(count("*").alias("shared_orders"))
    )
