"""Find exact top-N co-purchased titles (partners) for orders too large to explode into pairs.

Each title has a bitmap of the large orders containing it, so the number shared by two titles is
the popcount of their bitmaps' intersection. XOR-folding the bitmaps to a fixed size gives an upper
bound on that number (the bitmap filter of Sandes, Teodoro and Melo, 2020), which is exact when
every order has its own bit. The search has three steps:

1. Complete the counts for pairs found in small orders and for a few heuristic seed candidates.
   This gives each title an initial top-N list, whose last entry sets the pruning threshold.
2. Find candidates that could meet the threshold, probing as few orders per title as necessary.
3. Compute exact counts for those candidates and merge them into the top-N list.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct, when

from daybook.analytics.partners import (
    PAIR_COLUMNS,
    RankingConfig,
    symmetrize_pairs,
    repartition_for_fan_out,
)
from daybook.functions.logic import total
from daybook.operators.joins import join_lookup
from daybook.operators.numbering import ORDER_KEY
from daybook.operators.running import (
    get_top_n_per_group,
    split_skewed_groups,
    with_preceding_aggregates,
    with_prefix_sum,
)
from daybook.workspace import materialize

_FOLDED_WORDS = 4


class LargeOrders:
    """Bitmap-based top-N partner search over large orders.

    ``lines`` has one row per order and title; ``large_orders`` has each large order's ``size``.
    """

    def __init__(
        self,
        lines: DataFrame,
        large_orders: DataFrame,
        ranking: RankingConfig,
        chunk_titles: int,
    ):
        self._ranking = ranking
        self._chunk_titles = chunk_titles
        numbered_orders = _number_by_size(large_orders)
        self._bound_is_exact = numbered_orders.count() <= 64 * _FOLDED_WORDS
        order_titles = join_lookup(
            lines, numbered_orders, ORDER_KEY, "inner", spread_by="isbn"
        )
        order_titles = materialize(
            order_titles.select("isbn", "order_no"), "large-members"
        )
        self._members = materialize(
            _with_remaining_orders(order_titles), "counted-members"
        )
        self._bitmaps = materialize(_bitmaps(self._members), "bitmaps")
        self._titles = materialize(_fold_bitmaps(self._bitmaps), "large-titles")
        self._others = self._titles.toDF(
            *(f"other_{column}" for column in self._titles.columns)
        )

    def best_partners(self, small_order_pairs: DataFrame) -> DataFrame:
        top_pairs = self._merge(
            symmetrize_pairs(self._add_shared(small_order_pairs)), self._guesses()
        )
        top_pairs = materialize(top_pairs, "known-partners")
        return self._merge(top_pairs, self._challengers(top_pairs))

    def _merge(self, counted_pairs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the top N among fully counted pairs and candidates counted on large orders only."""
        top_pairs = self._ranking.best(counted_pairs).drop("pair_rank")
        counted_candidates = self._add_shared(
            candidates.select(*PAIR_COLUMNS, lit(0).alias("shared_orders"))
        )
        pairs = top_pairs.unionByName(counted_candidates).groupBy(PAIR_COLUMNS)
        return self._ranking.best(
            pairs.agg(F.max("shared_orders").alias("shared_orders"))
        )

    def _add_shared(self, pairs: DataFrame) -> DataFrame:
        """Add shared large orders to each pair's count, scanning the sparser bitmap if needed."""
        input_pairs = materialize(pairs, "pairs")
        pairs = join_lookup(input_pairs, self._titles, "isbn", spread_by="other_isbn")
        pairs = join_lookup(
            pairs, self._others, "other_isbn", spread_by="isbn", like=input_pairs
        )
        isbn_is_rarer = col("orders") <= col("other_orders")
        if self._bound_is_exact:
            large_order_count = when(
                isbn_is_rarer.isNotNull(), _shared_orders_upper_bound()
            ).otherwise(0)
            return pairs.select(
                *PAIR_COLUMNS,
                (col("shared_orders") + large_order_count).alias("shared_orders"),
            )
        isbn = col("isbn")
        other_isbn = col("other_isbn")
        large_order_count = total(expr("bit_count(rare_bits & common_bits)"))
        rare_isbn = (
            when(isbn_is_rarer, isbn).when(~isbn_is_rarer, other_isbn).alias("rare")
        )
        common_isbn = when(isbn_is_rarer, other_isbn).otherwise(isbn).alias("common")
        pairs = materialize(
            pairs.select(*PAIR_COLUMNS, "shared_orders", rare_isbn, common_isbn),
            "pairs",
        )
        rare_words = self._bitmaps.toDF("rare", "word", "rare_bits")
        common_words = self._bitmaps.toDF("common", "word", "common_bits")
        pair_words = join_lookup(
            pairs, rare_words, "rare", spread_by=struct(PAIR_COLUMNS)
        )
        pair_words = join_lookup(
            pair_words, common_words, ["common", "word"], spread_by=struct(PAIR_COLUMNS)
        )
        return pair_words.groupBy(PAIR_COLUMNS).agg(
            (F.max("shared_orders") + large_order_count).alias("shared_orders")
        )

    @cached_property
    def _partners(self) -> DataFrame:
        """Candidate partners. Titles with identical order sets tie, so ``top + 1`` per set suffice."""
        signature_cols = ["other_digest", "other_folded"]
        representatives = get_top_n_per_group(
            self._others, signature_cols, ["other_isbn"], self._ranking.top + 1, "twin"
        )
        order_titles = self._members.withColumnsRenamed(
            {"isbn": "other_isbn", "left": "other_left"}
        )
        representatives = materialize(
            representatives.drop("twin", "other_digest"), "first-twins"
        )
        partners = join_lookup(
            order_titles, representatives, "other_isbn", "inner", spread_by="order_no"
        )
        return materialize(partners, "partners")

    def _guesses(self) -> DataFrame:
        """Seed each title's threshold from the most frequent titles in its smallest large order."""
        by_popularity = [desc("other_orders"), "other_isbn"]
        seed_titles = get_top_n_per_group(
            self._partners, ["order_no"], by_popularity, self._chunk_titles
        )
        smallest_orders = self._members.groupBy("isbn").agg(
            F.min("order_no").alias("order_no")
        )
        probes = self._titles.filter(col("orders") >= self._ranking.min_shared)
        probes = repartition_for_fan_out(probes.join(smallest_orders, "isbn"), "isbn")
        return self._ranking.best(
            join_lookup(
                probes, materialize(seed_titles, "starts"), "order_no", "inner", "isbn"
            )
            .filter("isbn != other_isbn")
            .select(*PAIR_COLUMNS, _shared_orders_upper_bound().alias("shared_orders"))
        )

    def _challengers(self, top_pairs: DataFrame) -> DataFrame:
        """Return all candidate pairs that could enter a title's current top N.

        Uses prefix filtering: two titles that share k orders both have ``left >= k`` at their
        first shared order. Each order's titles are sorted by ``left`` and chunked, so a probe can
        skip chunks below its threshold.
        """
        chunk_keys = ["order_no", "chunk"]
        sort_keys = ["order_no", "other_left", "other_isbn"]
        ranked = with_prefix_sum(self._partners, sort_keys, lit(1), "n")
        partners = ranked.withColumn("chunk", expr(f"n div {self._chunk_titles}"))
        partners = materialize(partners.drop("n"), "partner-chunks")
        chunks = partners.groupBy(chunk_keys).agg(
            F.max("other_left").alias("most_left")
        )
        probes = repartition_for_fan_out(self._probes(top_pairs), "isbn", "order_no")
        probes = join_lookup(
            probes, materialize(chunks, "chunks"), "order_no", "inner", "isbn"
        )
        tiebreak_penalty = expr("int((other_isbn >= last_partner) IS TRUE)")
        return (
            repartition_for_fan_out(probes.filter("most_left >= needed"), *chunk_keys)
            .join(partners, chunk_keys)
            .filter(_shared_orders_upper_bound() >= col("needed") + tiebreak_penalty)
            .filter("isbn != other_isbn")
            .select(PAIR_COLUMNS)
            .distinct()
        )

    def _probes(self, top_pairs: DataFrame) -> DataFrame:
        """Return the large orders to probe for each title's new candidates.

        A candidate must share at least as many orders as the title's current Nth partner.
        """
        nth_partners = top_pairs.filter(
            col("pair_rank") == self._ranking.top
        ).selectExpr("isbn", "shared_orders AS needed", "other_isbn AS last_partner")
        thresholds = self._titles.drop("digest").join(nth_partners, "isbn", "left")
        eligible_titles = thresholds.fillna(
            self._ranking.min_shared, ["needed"]
        ).filter("orders >= needed")
        eligible_titles = materialize(eligible_titles, "undecided-titles")
        probes = join_lookup(
            self._members, eligible_titles, "isbn", "inner", spread_by="order_no"
        )
        return probes.filter("left >= needed")


def _number_by_size(orders: DataFrame) -> DataFrame:
    """Add ``order_no``, a contiguous zero-based index in ascending order of size."""
    numbered_orders = with_prefix_sum(orders, ["size", *ORDER_KEY], lit(1), "order_no")
    return materialize(numbered_orders, "large-orders")


def _with_remaining_orders(order_titles: DataFrame) -> DataFrame:
    """Add ``left``, the number of the title's large orders at or after this ``order_no``."""
    order_titles = order_titles.withColumn("from_last", -col("order_no"))
    blocks = split_skewed_groups(order_titles, ["isbn"], ["from_last"])
    counted = with_preceding_aggregates(
        order_titles, ["isbn"], ["from_last"], blocks, larger=(F.sum, lit(1))
    )
    return counted.selectExpr("isbn", "order_no", "zeroifnull(larger) + 1 AS left")


def _bitmaps(order_titles: DataFrame) -> DataFrame:
    """Build bitmaps with one row per title and 64-bit word to avoid huge values for popular titles."""
    words = order_titles.groupBy("isbn", expr("order_no div 64 AS word"))
    return words.agg(expr("bit_or(shiftleft(1L, int(order_no % 64))) AS bits"))


def _fold_bitmaps(bitmaps: DataFrame) -> DataFrame:
    word_exprs = [
        f"bit_xor(if(word % {_FOLDED_WORDS} = {i}, bits, 0))"
        for i in range(_FOLDED_WORDS)
    ]
    return bitmaps.groupBy("isbn").agg(
        expr("sum(bit_count(bits)) AS orders"),
        expr(f"array({', '.join(word_exprs)}) AS folded"),
        expr(
            "array(bit_xor(xxhash64(word, bits)), bit_xor(xxhash64(bits, word))) AS digest"
        ),
    )


def _shared_orders_upper_bound() -> Column:
    word_distances = (
        f"bit_count(folded[{i}] ^ other_folded[{i}])" for i in range(_FOLDED_WORDS)
    )
    hamming_distance = " + ".join(word_distances)
    return expr(
        f"least(orders, other_orders, (orders + other_orders - ({hamming_distance})) div 2)"
    )
