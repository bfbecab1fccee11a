"""Merges are idempotent, and their results do not depend on how days are batched."""

import pytest

from daybook.analytics.sketches import estimate_reach
from daybook.plans import history
from daybook.schemas import DAY, ORDERS, STOCK
from daybook.sinks.findings import FINDINGS
from daybook.sources.landing import FolderLanding
from tests.helpers import (
    to_multiset,
    get_field_values,
    write_landing_file,
    executed_plans,
    create_feed_df,
    collect_rows,
)


def test_ledger_merge_is_idempotent_and_order_independent(spark, out):
    orders = create_feed_df(
        spark,
        ORDERS,
        [
            {DAY: get_field_values(0), "linekey": "fixed", "qty": 1},
            {DAY: get_field_values(0), "linekey": "resent", "qty": 2},
            {DAY: get_field_values(0), "linekey": None},
            {DAY: get_field_values(10), "linekey": "fixed", "qty": 3},
            {DAY: get_field_values(10), "linekey": "once", "qty": 4},
            {DAY: get_field_values(20), "linekey": "resent", "qty": 2},
            {DAY: get_field_values(20), "linekey": "fixed", "qty": 1, "isbn": None},
        ],
    )
    for offsets in ([20], [0], [0, 10], [20]):
        history.merge_line_ledger(
            orders, out, [get_field_values(offset) for offset in offsets]
        )
    ledger = history.read_line_ledger(out)
    columns = ["linekey", "row_pos", "isbn", "first_seen", "deliveries", "corrected"]
    assert collect_rows(ledger, *columns) == to_multiset(
        [
            ("fixed", 7, None, get_field_values(0), 3, True),
            ("resent", 6, "101", get_field_values(0), 2, False),
            ("once", 5, "101", get_field_values(10), 1, False),
        ]
    )


def test_redelivered_day_replaces_its_ledger_versions(spark, out):
    def merge_day(offset, **quantities):
        lines = [
            {DAY: get_field_values(offset), "linekey": key, "qty": qty}
            for key, qty in quantities.items()
        ]
        with executed_plans(spark) as plans:
            history.merge_line_ledger(create_feed_df(spark, ORDERS, lines), out)
        assert "Scan parquet" not in "".join(plans)
        return collect_rows(
            history.read_line_ledger(out), "linekey", "qty", "deliveries", "corrected"
        )

    merge_day(0, a=1, b=1)
    history.compact_line_ledger(out)
    assert merge_day(1, b=2) == to_multiset([("a", 1, 1, False), ("b", 2, 2, True)])
    assert merge_day(0, a=5, c=1) == to_multiset(
        [("a", 5, 1, False), ("b", 2, 1, False), ("c", 1, 1, False)]
    )


def test_changed_snapshot_is_reported_as_error(spark, out):
    for qty, expected_errors in ((1, 0), (1, 0), (2, 1)):
        history.merge_stock_history(create_feed_df(spark, STOCK, [{"qty": qty}]), out)
        assert (
            out.read(FINDINGS).filter("severity = 'error'").count() == expected_errors
        )


def test_reach_summaries_update_incrementally(spark, out):
    for offset, addresses, expected in (
        (0, "abc", (3, 3)),
        (1, "ad", (5, 4)),
        (1, "a", (4, 3)),
    ):
        orders = create_feed_df(
            spark,
            ORDERS,
            [
                {DAY: get_field_values(offset), "shipto": address}
                for address in addresses
            ],
        )
        summaries = history.store_reach_summaries(orders, out)
        assert collect_rows(
            estimate_reach(summaries), "line_count", "reach"
        ) == to_multiset([expected])


def test_merges_late_arriving_rows_for_previously_empty_day(spark, out):
    lines = [
        {DAY: get_field_values(0), "linekey": "early"},
        {DAY: get_field_values(1), "linekey": "late"},
    ]
    history.merge_line_ledger(
        create_feed_df(spark, ORDERS, lines[:1]),
        out,
        [get_field_values(0), get_field_values(1)],
    )
    history.merge_line_ledger(
        create_feed_df(spark, ORDERS, lines),
        out,
        [get_field_values(0), get_field_values(1)],
    )
    ledger = history.read_line_ledger(out)
    assert collect_rows(ledger, "linekey", "deliveries") == to_multiset(
        [("early", 1), ("late", 1)]
    )


def test_stock_history_merges_incrementally(spark, out):
    snapshots = {
        0: {"a": 5, "b": 1},
        1: {"a": 5},
        4: {"a": 5, "b": 1},
        5: {"a": 6, "b": 1},
    }
    records = [
        {DAY: get_field_values(offset), "isbn": isbn, "qty": qty}
        for offset, snapshot in snapshots.items()
        for isbn, qty in snapshot.items()
    ]
    stock = create_feed_df(spark, STOCK, [{"isbn": "a", "qty": 99}, *records])
    for offsets in ([0], [1, 2], [1], [4, 5]):
        history.merge_stock_history(
            stock, out, [get_field_values(offset) for offset in offsets]
        )
    intervals = history.read_stock_history(out)
    assert collect_rows(
        intervals, "isbn", "qty", "valid_from", "valid_to", "snapshot_count"
    ) == to_multiset(
        [
            ("a", 5, get_field_values(0), get_field_values(5), 3),
            ("a", 6, get_field_values(5), None, 1),
            ("b", 1, get_field_values(0), get_field_values(1), 1),
            ("b", 1, get_field_values(4), None, 2),
        ]
    )
    with pytest.raises(ValueError, match="older than"):
        history.merge_stock_history(
            create_feed_df(spark, STOCK, [{DAY: get_field_values(3)}]), out
        )


def test_redelivered_days_are_fully_overwritten(spark, tmp_path, out):
    history.store_order_history(
        create_feed_df(
            spark, ORDERS, [{DAY: get_field_values(offset)} for offset in range(3)]
        ),
        out,
    )
    write_landing_file(
        tmp_path / "in", ORDERS, get_field_values(1), [{"qty": 8}, {"qty": 8}]
    )
    write_landing_file(tmp_path / "in", ORDERS, get_field_values(2), [{"qty": "none"}])
    for _ in range(2):
        history.load_landed_orders(
            FolderLanding.from_folder(spark, tmp_path / "in"), out
        )
    assert collect_rows(
        out.read(history.ORDER_HISTORY), DAY, "origin", "qty"
    ) == to_multiset(
        [
            (get_field_values(0), "history", 1),
            (get_field_values(1), "landed", 8),
            (get_field_values(1), "landed", 8),
        ]
    )
