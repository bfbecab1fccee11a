"""Check analytics that use non-trivial algorithms against brute-force results."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import pytest

from daybook.analytics.account_links import resolve_account_mappings
from daybook.analytics.account_matching import suggest_mappings
from daybook.analytics.baskets import find_co_purchased_titles
from daybook.analytics.postings import compute_control_totals
from daybook.frames import create_local_dataframe
from daybook.operators.graph import connected_components
from daybook.operators.stock import find_shortfalls
from daybook.schemas import ORDERS
from tests.helpers import (
    to_multiset,
    get_field_values,
    create_feed_df,
    collect_rows,
    table,
)


def generate_baskets(sizes, num_titles):
    rng = random.Random(5)
    return [rng.sample(range(num_titles), size) for size in sizes]


BASKETS = {
    "mixed_sizes": generate_baskets([1, 2, 3, 4] * 20 + [9, 15, 25, 40] * 3, 60),
    "identical_giants": [list(range(50))] * 3 + [[48, 49], [0, 60]],
    "more_large_orders_than_sketch_bits": generate_baskets(
        [5, 6, 7] * 110 + [2] * 20, 90
    ),
}


@pytest.mark.parametrize("baskets", BASKETS.values(), ids=BASKETS)
def test_co_purchased_titles_in_large_orders(spark, baskets):
    baskets = [[f"T{title:02}" for title in basket] for basket in baskets]
    co_purchases = defaultdict(list)
    pair_counts = Counter(
        pair for titles in baskets for pair in permutations(titles, 2)
    )
    for (title, other), count in pair_counts.items():
        if count >= 2:
            co_purchases[title].append((-count, other))
    expected = [
        (title, rank, other, -count)
        for title, candidates in co_purchases.items()
        for rank, (count, other) in enumerate(sorted(candidates)[:5], start=1)
    ]
    lines = [
        {"ordnum": str(order_number), "isbn": title}
        for order_number, titles in enumerate(baskets)
        for title in titles
    ]
    result = find_co_purchased_titles(
        create_feed_df(spark, ORDERS, lines + lines[:9]), small_order_titles=4
    )
    assert collect_rows(result.drop("lift")) == to_multiset(expected)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = [(f"p{i}", f"p{i + 1}") for i in range(300)]
    star = [("s", f"s{i}") for i in range(100)]
    cycle = [(f"r{i}", f"r{(i + 1) % 9}") for i in range(9)]
    degenerate_edges = [("s0", "s"), ("alone", "alone"), ("p0", None)]
    components = defaultdict(set)
    graph = create_local_dataframe(
        spark, path + star + cycle + degenerate_edges, "a string, b string"
    )
    for node, component in connected_components(graph).collect():
        components[component].add(node)
    expected = [
        {node for edge in edges for node in edge} for edges in (cycle, star, path)
    ]
    assert sorted(components.values(), key=len) == expected


def test_resolves_account_mapping_chains_of_any_length(spark):
    chain = [(f"a{i}", f"a{i + 1}") for i in range(200)]
    cycle = [(f"r{i}", f"r{(i + 1) % 4}") for i in range(4)]
    edge_cases = [("in", "r0"), ("self", "self"), ("to_self", "self")]
    edge_cases += [("void", None), ("to_void", "void"), (None, "a0"), ("a0", None)]
    expected = [
        (account, "resolved", "a200", 200 - i) for i, (account, _) in enumerate(chain)
    ]
    expected += [
        (account, "cycle", None, None) for account in ("r0", "r1", "r2", "r3", "in")
    ]
    expected += [("self", "resolved", "self", 0), ("to_self", "resolved", "self", 1)]
    expected += [("void", "blank", None, None), ("to_void", "blank", None, None)]
    crossref = table(spark, "account_crossref", chain + cycle + edge_cases)
    assert collect_rows(resolve_account_mappings(crossref)) == to_multiset(expected)


def test_account_suggestions(spark):
    # Fictional businesses; accounts that start with M are already mapped.
    accounts = [
        ("M1", "Café Livres & Co.", "North"),
        ("M2", "Harbour Books", "South"),
        ("M3", "Twin Shop", "East"),
        ("M4", "Twin Shop", "East"),
        ("M4", "Twin Shop", "East"),
        ("M5", "The Co.", "East"),
        ("U1", "THE CAFE LIVRES, LLC", "North"),
        ("U2", "Harbour Books Ltd", "West"),
        ("U3", "Harbor Books", "South"),
        ("U4", "Harbor Books", "West"),
        ("U5", "Twin Shop", "East"),
        ("U6", "Inc.", "East"),
        ("U7", None, None),
        ("0042", "Elsewhere", "West"),
    ]
    lines = [
        dict(zip(("billto", "billtoname", "st_name"), account)) for account in accounts
    ]
    orders = create_feed_df(spark, ORDERS, lines)
    crossref = [(f"M{i}", f"L{i}") for i in range(1, 6)] + [("42 ", "L42")]
    suggestions = suggest_mappings(orders, table(spark, "account_crossref", crossref))
    assert collect_rows(
        suggestions, "billto", "ssacct", "evidence", "ambiguous"
    ) == to_multiset(
        [
            ("0042", "L42", "same_number", False),
            ("U1", "L1", "same_name_and_place", False),
            ("U2", "L2", "same_name", False),
            ("U3", "L2", "similar_name_and_place", False),
            ("U5", "L4", "same_name_and_place", True),
        ]
    )


def test_upload_amounts_are_rounded_only_once(spark):
    # 0.0067 * 74.6268% is 0.0049999956; intermediate rounding would make it a whole cent.
    lines = [
        {"ordnum": "just under", "price": "0.0067", "discount": "25.3732"},
        {"ordnum": "a hair under", "price": "0.0007", "discount": "-614.2857"},
        {"ordnum": "half", "qty": -1, "price": "0.01", "discount": 50},
    ]
    totals = compute_control_totals(create_feed_df(spark, ORDERS, lines))
    amounts = dict(totals.select("order_id", "upload_amount").collect())
    assert amounts == {6300: 0, 6301: 0, 6302: Decimal("-0.01")}


def test_shortfalls_join_dated_stock_on_business_date(spark):
    key_schema = "business_date date, isbn string"
    demand = create_local_dataframe(
        spark,
        [(get_field_values(0), "1", 5), (get_field_values(1), "1", 5)],
        f"{key_schema}, ips_qty bigint",
    )
    on_hand = create_local_dataframe(
        spark,
        [(get_field_values(0), "1", 2), (get_field_values(1), "1", 5)],
        f"{key_schema}, ingoh bigint",
    )
    assert collect_rows(find_shortfalls(demand, on_hand)) == to_multiset(
        [(get_field_values(0), "1", -3)]
    )
