"""Synthetic tables with nulls, duplicates, near-miss codes, hot keys and shuffled row positions."""

import random
from datetime import datetime, time

from daybook.rules import DEFAULT_RULES
from daybook.schemas import DAY, MOVEMENTS, ORDERS, STOCK
from daybook.sources.catalog import get_expected_file_glob
from tests.helpers import get_field_values, create_feed_df, render_feed_file, table

DAYS = [get_field_values(offset) for offset in (0, 0, 0, 1, 2, 7, 8, 25, 40)]
ITEMS = ["101"] * 3 + [
    "102",
    "0102",
    "103",
    "9780000000002",
    "9780000000020",
    " 101",
    "101 ",
]
ACCOUNTS = [
    "C1",
    "C1",
    "C1",
    "C2",
    "C3",
    "C4",
    "c1",
    "C1 ",
    "000808073",
    "000799074",
    "é",
    None,
]

CHOICES = {
    ORDERS.name: {
        "ordnum": ["A", "A", "A", "B", "b", "B ", "C", "D", "", None],
        "otype": ["Sale"] * 6 + ["Return", "return", None],
        "otypesra": ["N"] * 9 + ["S1", "R", "s", "", None],
        "billto": ACCOUNTS,
        "shipto": ACCOUNTS,
        "bcntry": ["US", "us", None],
        "isbn": [*ITEMS, "0", "", "9781462900001", "1-01", None],
        "client": ["01", "02", None],
        "qty": [1, 1, 2, 3, 9, 0, -2],
        "ext": [6, 6, 6, 12.345, 0.005, 100, 0, -6.125, None],
        "price": [10, 10, 10, 10, 0.5, 12.2505, -10, 0, None],
        "discount": [40, 40, 40, 33.3333, 0, 100, None],
        "rettyp": [None] * 12 + ["20", "2018", "020", " 50", ""],
        "linekey": [None, "K", "K", "K", *map(str, range(40))],
        "ingwhs": ["XX", "XX", "HH", "hh", None],
        "pdate": [
            "3/11/2025",
            "03/1/25 9:00",
            "2025-03-20",
            "20250312",
            "2/30/2025",
            "x",
            None,
        ],
    },
    MOVEMENTS.name: {
        "whs": ["631760X", "631760X", "6317601", "6318681", "6318681 ", "1111111"],
        "ean": [101, 101, 102, 103, 0, 9780000000002],
        "qty": [1, 2, 3, -1, -2, 0, -400],
        "acttype": [
            *DEFAULT_RULES.known_activities,
            "TC",
            "TC",
            "CC",
            "CC",
            "tc",
            " CC",
            "",
            None,
        ],
        "fromloc": [None, None, None, "", " ", "IX", "ing"],
    },
    STOCK.name: {
        "san": ["631760X"] * 4 + ["1111111", None],
        "isbn": [*ITEMS, None],
        "invcode": ["QH", "QH", "OP", "AV", "qh", None],
        "qty": [5, 5, 5, 6, 0, -1],
    },
}

LOOKUPS = {
    "account_crossref": [
        ("C1", "L1"),
        ("C1", "L1"),
        ("C1", "L0"),
        ("C2", None),
        ("C3", "C1"),
        ("C4", "C4"),
        ("X", "Y"),
        ("Y", "X"),
        ("W", "X"),
        ("V", "C2"),
        (None, "L9"),
        ("é", None),
        ("é", "ü"),
    ],
    "item_master": [
        ("101".ljust(24), "Alpha"),
        ("101", "Alpha, again"),
        (" 102", None),
        (None, "No code"),
        ("9780000000002", 'The "Quoted" One'),
    ],
    "on_hand": [
        ("101", 4),
        ("101", 4),
        ("101", 9),
        ("102", -1),
        ("0102", 0),
        ("103", None),
        (None, 3),
    ],
    "report_flags": [
        ("INV_RR ", "X "),
        ("ADJ_S_R", "X"),
        ("INV_TI", "x"),
        ("OTHER", "X"),
        (None, "X"),
    ],
}


def generate_edge_case_records(feed, count, seed=0):
    """Generate random records with about 20% duplicates and unique, shuffled row positions."""
    rng, records = random.Random(seed), []
    for position in rng.sample(range(-count, 3 * count), count):
        new_record = {
            field: rng.choice(values) for field, values in CHOICES[feed.name].items()
        }
        record = (
            rng.choice(records[:3]) if records and rng.random() < 0.2 else new_record
        )
        records.append({**record, "row_pos": position, DAY: rng.choice(DAYS)})
    return records


def write_edge_case_tables(spark, output_dir):
    tables = {name: table(spark, name, rows) for name, rows in LOOKUPS.items()}
    files, lines = [], []
    for name, feed in (
        ("order_feed", ORDERS),
        ("movement_feed", MOVEMENTS),
        ("stock_feed", STOCK),
    ):
        tables[name] = create_feed_df(
            spark, feed, generate_edge_case_records(feed, 900)
        )
        for offset in (0, 0, 1, 3):
            file_id = len(files) + 1
            file_name = get_expected_file_glob(
                feed.name, get_field_values(offset)
            ).replace("????", "0001")
            files.append(
                (
                    file_id,
                    f"in/{file_id}",
                    file_name,
                    datetime.combine(get_field_values(4), time()),
                )
            )
            text = render_feed_file(
                feed, generate_edge_case_records(feed, 40, seed=file_id)
            )
            # Deliberately corrupted: cp1252 on the first day, a truncated line on the last.
            content = text.encode("cp1252" if offset == 0 else "utf-8", "replace")
            content += b"cut" if offset == 3 else b""
            lines += [(file_id, line) for line in content.split(b"\n")]
    tables["feed_files"] = table(spark, "feed_files", files)
    indexed_lines = [(3 * position, *line) for position, line in enumerate(lines)]
    tables["feed_lines"] = table(spark, "feed_lines", indexed_lines)
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
