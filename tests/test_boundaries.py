"""Boundary tests for each audit and analysis, with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from daybook.queries.registry import all_queries
from daybook.schemas import DAY, FEEDS, ORDERS, TABLE_SCHEMAS
from daybook.sources.tables import Inputs
from tests.helpers import (
    to_multiset,
    get_field_values,
    create_feed_df,
    render_feed_file,
    collect_rows,
    table,
)

# The first test day is a Tuesday.
MONDAY = get_field_values(-1)
NEXT_MONDAY = get_field_values(6)
RETURN = {"qty": -1, "ext": -6}
ING_SITE = "1111111"


@pytest.fixture
def run(spark):
    """Return a query runner that takes tables as records or rows; omitted tables are empty."""

    def run_query(name, columns, **table_rows):
        tables = {
            f.table: create_feed_df(spark, f, table_rows.pop(f.name, [])) for f in FEEDS
        }
        tables |= {
            n: table(spark, n, table_rows.get(n, []))
            for n in TABLE_SCHEMAS.keys() - tables
        }
        return collect_rows(
            all_queries()[name](spark, Inputs("", tables=tables)), *columns.split()
        )

    return run_query


def make_order_deliveries(*contents):
    """Build file and line rows for deliveries of the first day's order file, an hour apart."""
    file_name = "TransactionFile20250312.txt"
    files = [
        (n, f"at {n}", file_name, datetime(2025, 3, 12, n))
        for n in range(len(contents))
    ]
    lines = [
        (n, line.encode())
        for n, text in enumerate(contents)
        for line in text.splitlines()
    ]
    return {
        "feed_files": files,
        "feed_lines": [(pos, *line) for pos, line in enumerate(lines)],
    }


def test_location_stock_ledger(run):
    movements = [
        {"acttype": "RR", "qty": 5},
        {DAY: get_field_values(1), "qty": -7},
        {"whs": ING_SITE, "qty": 2},
    ]
    columns = f"location {DAY} qty_in qty_out running_change"
    actual = run("location_stock_ledger", columns, movements=movements)
    assert actual == to_multiset(
        [
            ("IPS", get_field_values(0), 5, 0, 5),
            ("IPS", get_field_values(1), 0, 7, -2),
            ("ING", get_field_values(0), 2, 2, 0),
            ("ING", get_field_values(1), 7, 0, 7),
        ]
    )


def test_warehouse_flow_summary(run):
    movements = [
        {DAY: get_field_values(5), "qty": -2},
        {"ean": 102},
        {},
        {DAY: get_field_values(6)},
        {"acttype": "XX", "fromloc": "ing"},
        {"acttype": "XX", "fromloc": ""},
    ]
    assert run("warehouse_flow_summary", "", movements=movements) == to_multiset(
        [
            (MONDAY, "IPS", "ING", 3, 4, 2, True),
            (NEXT_MONDAY, "IPS", "ING", 1, 1, 1, True),
            (MONDAY, "ing", "UNROUTED", 1, 1, 1, False),
        ]
    )


def test_stock_movement_reconciliation(run):
    levels = [(0, "QH", 99), (0, "QH", 7), (0, None, 3), (2, "QH", 15), (3, "QH", 23)]
    stock = [
        {DAY: get_field_values(n), "isbn": "0101", "invcode": code, "qty": qty}
        for n, code, qty in levels
    ]
    movements = [
        {DAY: get_field_values(n), "qty": 2**n, "acttype": "SS"} for n in range(4)
    ]
    actual = run("stock_movement_reconciliation", "", stock=stock, movements=movements)
    assert actual == to_multiset(
        [("631760X", "0101", get_field_values(2), get_field_values(0), 10, 15, 6, -1)]
    )


def test_locked_stock_aging(run):
    locked_levels = {
        "a": (9, 1, 1, 2),
        "b": (0, 1, 5, 2),
        "c": (8, None, 3, 2),
        "d": (1, 1, 1, 0),
    }
    stock = [
        {DAY: get_field_values(n), "isbn": isbn, "qty": qty}
        for isbn, levels in locked_levels.items()
        for n, qty in zip((0, 23, 24, 30), levels)
        if qty is not None
    ]
    assert run(
        "locked_stock_aging", "isbn age_days peak_qty age_band", stock=stock
    ) == to_multiset([("a", 30, 9, "30+"), ("b", 7, 5, "7-29"), ("c", 6, 3, "0-6")])


def test_unusual_stock_adjustments(run):
    movements = [{"acttype": "CC", "qty": qty} for qty in (2, 2, 2, 2, 2, 2, 12, -13)]
    small_sample = [
        {"acttype": "KA", "ean": 102, "qty": qty} for qty in (1, 1, 1, 1, 1, 1, 500)
    ]
    actual = run(
        "unusual_stock_adjustments",
        "qty median_size score",
        movements=movements + small_sample,
    )
    assert actual == to_multiset([(-13, 2, 11)])


def test_shortfall_transfer_cover(run):
    actual = run(
        "shortfall_transfer_cover",
        "",
        orders=[{"qty": 6}, {DAY: get_field_values(-1), "qty": 6}],
        movements=[
            {"qty": 2},
            {DAY: get_field_values(7), "qty": 3},
            {DAY: get_field_values(8)},
            {"whs": ING_SITE, "qty": 9},
        ],
        on_hand=[("101", 1), ("101", 4)],
    )
    assert actual == to_multiset(
        [
            (get_field_values(0), "101", 5, 5, get_field_values(7)),
            (get_field_values(-1), "101", 5, 2, None),
        ]
    )


def test_allocate_on_hand_to_orders(run):
    orders = [
        {"qty": 3},
        {"qty": 4},
        {},
        {DAY: get_field_values(1), "qty": 5},
        {"isbn": "102"},
        {"isbn": "103"},
    ]
    on_hand = [("101", 5), ("102", -4), ("103", None)]
    columns = "row_pos filled_qty unfilled_qty"
    actual = run("allocate_on_hand_to_orders", columns, orders=orders, on_hand=on_hand)
    assert actual == to_multiset([(2, 2, 2), (3, 0, 1), (5, 0, 1)])


def test_days_of_cover(run):
    orders = [
        {"qty": 100},
        {DAY: get_field_values(1), "qty": 6},
        {DAY: get_field_values(28)},
        {"isbn": "102"},
    ]
    assert run(
        "days_of_cover", "", orders=orders, on_hand=[("101", 2), ("102", -3)]
    ) == to_multiset(
        [
            ("101", 2, 7, 8.0, 2, get_field_values(28)),
            ("102", -3, 0, None, 3, get_field_values(0)),
        ]
    )


def test_redelivery_changes(run):
    actual = run(
        "redelivery_changes", "", **make_order_deliveries("x", "a\na\nb\n\n", "c\na\nc")
    )
    assert actual == to_multiset([(get_field_values(0), "orders", 2, 1, 1, 2, 2, True)])


def test_redelivery_corrections(run):
    deliveries = make_order_deliveries(
        render_feed_file(
            ORDERS, [{"qty": 3, "ext": 18}, {"isbn": "102", "ordnum": "Z"}]
        )
    )
    loaded_orders = [{}, {"isbn": "102"}, {"isbn": "103"}, {DAY: get_field_values(1)}]
    actual = run(
        "redelivery_corrections",
        "isbn qty_change ext_change",
        orders=loaded_orders,
        **deliveries,
    )
    assert actual == to_multiset([("101", 2, 12), ("103", -1, -6)])


def test_unknown_items(run):
    actual = run(
        "unknown_items",
        "",
        orders=[{"isbn": code} for code in (" 101", "0101", "0", "", "9780000000002 ")],
        movements=[{DAY: get_field_values(2), "ean": 9780000000002}],
        item_master=[("101   ", "Alpha")],
    )
    assert actual == to_multiset(
        [
            ("0101", 1, 0, 0, get_field_values(0), get_field_values(0), False),
            ("9780000000002", 1, 1, 0, get_field_values(0), get_field_values(2), True),
        ]
    )


def test_suggest_item_corrections(run):
    items = [
        ("9780000000019", "Alpha"),
        ("9780000000026", "Beta"),
        ("9781234000004", "Gamma"),
    ]
    titles_by_code = {
        "978-0000000019": None,
        "9782134000004": None,
        "9780000000029": None,
        "9780000000016": "BETA",
    }
    orders = [{"isbn": code, "title": title} for code, title in titles_by_code.items()]
    columns = "item_code suggestion_rank title slip is_ambiguous"
    assert run(
        "suggest_item_corrections", columns, orders=orders, item_master=items
    ) == to_multiset(
        [
            ("978-0000000019", 1, "Alpha", "spelling", False),
            ("9782134000004", 1, "Gamma", "swapped_digits", False),
            ("9780000000029", 1, "Alpha", "wrong_digit", True),
            ("9780000000029", 2, "Beta", "wrong_digit", True),
            ("9780000000016", 1, "Beta", "wrong_digit", False),
            ("9780000000016", 2, "Alpha", "wrong_digit", False),
        ]
    )


def test_double_posted_lines(run):
    orders = [{DAY: get_field_values(3)}, {}, {}, {"qty": 2}, {"title": ""}]
    actual = run(
        "double_posted_lines", "row_pos copy_no first_row_pos days_apart", orders=orders
    )
    assert actual == to_multiset([(3, 2, 2, 0), (1, 3, 2, 3)])


def test_posting_delay_profile(run):
    dates = [
        "3/12/25",
        *["20250311"] * 17,
        "2025-03-09 10:00",
        "03/01/2025",
        "2/30/2025",
        None,
    ]
    actual = run(
        "posting_delay_profile", "", orders=[{"pdate": text} for text in dates]
    )
    assert actual == to_multiset([(get_field_values(0), 22, 2, 2, 1, 2, 10, 10)])


def test_feed_volume_outliers(run):
    orders = [
        {DAY: get_field_values(7 * week)}
        for week, count in enumerate((4, 6, 2, 7, 0))
        for _ in range(count)
    ]
    actual = run(
        "feed_volume_outliers", "", orders=orders, stock=[{DAY: get_field_values(28)}]
    )
    weekly = [
        row[3:]
        for row in sorted(actual)
        if row[1] == "orders" and row[0].weekday() == 1
    ]
    assert weekly == [
        (None, "no_history"),
        (4, "ok"),
        (5, "low"),
        (4, "high"),
        (5, "missing"),
    ]
    assert actual.total() == 29 * 3


def test_unrecognised_codes(run):
    actual = run(
        "unrecognised_codes",
        "field_name code line_count near_code",
        orders=[{"rettyp": code} for code in ("020", "020", "20", None)],
        movements=[{"acttype": " tc"}, {"acttype": "??"}],
        stock=[{"invcode": "TC"}],
    )
    expected = [
        ("rettyp", "020", 2, "20"),
        ("acttype", " tc", 1, "TC"),
        ("invcode", "TC", 1, None),
    ]
    assert actual == to_multiset(expected)


def test_monthly_title_sales(run):
    april_return = {DAY: date(2025, 4, 1), **RETURN}
    orders = [{"qty": 4, "ext": 24}, RETURN, {"ext": 0, "qty": 2}, april_return]
    items = [(" 101 ", "alpha"), ("101", "Beta")]
    assert run(
        "monthly_title_sales", "", orders=orders, item_master=items
    ) == to_multiset(
        [
            (date(2025, 3, 1), "101", "alpha", 4, 1, 2, 18, 0.25),
            (date(2025, 4, 1), "101", "alpha", 0, 1, 0, -6, None),
        ]
    )


def test_customer_sales_rollup(run):
    orders = [
        {"bcntry": "US"},
        {"bcntry": "US", "billto": "C3", **RETURN},
        {"ordnum": None},
    ]
    columns = "total_level bcntry customer order_count net_amount"
    actual = run(
        "customer_sales_rollup", columns, orders=orders, account_crossref=[("C3", "L")]
    )
    assert actual == to_multiset(
        [
            ("customer", "US", "C2", 1, 6),
            ("customer", "US", "L", 1, -6),
            ("country", "US", None, 1, 0),
            ("customer", None, "C2", 1, 6),
            ("country", None, None, 1, 6),
            ("month", None, None, 2, 6),
            ("all", None, None, 2, 6),
        ]
    )


def test_weekly_top_titles(run):
    orders = [{"client": "X", "isbn": isbn} for isbn in "kjihgfedcba"]
    orders += [
        {"client": "X", "isbn": "k", DAY: get_field_values(n)} for n in (6, 20)
    ] + [{"qty": 9}]
    actual = run(
        "weekly_top_titles", "week_start sales_rank isbn previous_rank", orders=orders
    )
    assert actual == to_multiset(
        [
            *(
                (MONDAY, rank, isbn, None)
                for rank, isbn in enumerate("abcdefghij", start=1)
            ),
            (NEXT_MONDAY, 1, "k", 11),
            (get_field_values(20), 1, "k", None),
        ]
    )


def test_returns_to_last_sale(run):
    orders = [
        {DAY: get_field_values(4), "discount": 30, **RETURN},
        RETURN,
        {},
        {"qty": 2},
        {DAY: get_field_values(4)},
    ]
    columns = "row_pos sale_row_pos days_held discount_gap"
    actual = run("returns_to_last_sale", columns, orders=orders)
    assert actual == to_multiset([(1, 4, 4, 10), (2, None, None, None)])


def test_title_abc_classes(run):
    orders = [
        {"isbn": isbn, "ext": ext} for isbn, ext in zip("bacde", (40, 40, 15, 5, None))
    ]
    assert run(
        "title_abc_classes", "isbn cumulative_share abc_class", orders=orders
    ) == to_multiset(
        [("a", 0.4, "A"), ("b", 0.8, "A"), ("c", 0.95, "B"), ("d", 1.0, "C")]
    )


def test_order_feed_reconciliation(run):
    orders = [
        {"qty": 0, "isbn": "0"},
        {"isbn": "", "billto": "000799074"},
        {"isbn": None, "ext": None},
        {"billto": "000647955", "isbn": "978146291"},
        {"isbn": "978146291", "otypesra": "S"},
        {"otypesra": "R1", **RETURN},
    ]
    assert run(
        "order_feed_reconciliation", "fate qty_total ext_total", orders=orders
    ) == to_multiset(
        [
            ("zero_qty", 0, 6),
            ("no_isbn", 1, 6),
            ("SL", 1, 0),
            ("excluded_account", 1, 6),
            ("excluded_isbn", 1, 6),
            ("adjustment", -1, -6),
        ]
    )


def test_headerless_documents(run):
    orders = [{"qty": 0}, {"ordnum": "B"}, {}, {"ordnum": "B", **RETURN}, {}]
    assert run("headerless_documents", "", orders=orders) == to_multiset(
        [
            (get_field_values(0), 6300, "SL", "A", 2, 2, 12, "dropped"),
            (get_field_values(0), 6301, "CR", "B", 1, 2, -6, "SL"),
        ]
    )


def test_document_control_totals(run):
    orders = [
        {"ext": 6.01},
        {"ext": 6.02},
        {"price": 0.25, "discount": 50, "ext": 0.13},
    ]
    columns = "upload_amount difference mismatched_lines"
    actual = run("document_control_totals", columns, orders=orders)
    assert actual == to_multiset([(Decimal("12.13"), Decimal("-0.03"), 1)])


def test_nightly_rerun_differences(run):
    zero_amount = {"ext": 0}
    orders = [
        {"otype": None},
        {"discount": None},
        {"otype": "Return", **zero_amount},
        zero_amount,
        RETURN,
    ]
    actual = run("nightly_rerun_differences", "row_pos effect", orders=orders)
    assert actual == to_multiset([(1, "lost"), (2, "lost"), (3, "posted_twice")])


def test_account_remap_audit(run):
    orders = [{"billto": account} for account in "abcd"] + [
        {"billto": "000808073", "shipto": "e"}
    ]
    crossref = [
        ("a", "x"),
        ("a", None),
        ("b", None),
        ("c", "d"),
        ("d", "d"),
        ("d", "d"),
    ]
    columns = "account customer status"
    assert run(
        "account_remap_audit", columns, orders=orders, account_crossref=crossref
    ) == to_multiset(
        [
            ("a", "x", "conflict"),
            ("b", None, "blanked"),
            ("c", "d", "chained"),
            ("d", "d", "mapped"),
            ("e", "e", "unmapped"),
        ]
    )


def test_check_upload_lines(run):
    orders = [
        {},
        {"billto": None, "isbn": "999"},
        {DAY: get_field_values(1), "price": None},
        {"ordnum": None, "billto": " ", "pdate": "soon"},
    ]
    actual = run(
        "check_upload_lines",
        "row_pos problem",
        orders=orders,
        item_master=[("101", "A")],
    )
    assert actual == to_multiset(
        [
            (2, "unknown_item"),
            (3, "reused_order_number"),
            (3, "blank_price"),
            (4, "blank_order_number"),
            (4, "blank_customer"),
            (4, "unreadable_date"),
        ]
    )
