from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from daybook.plans import archive, intake
from daybook.schemas import DAY, MOVEMENTS, ORDERS, STOCK
from daybook.sources.catalog import catalog_files, get_expected_file_glob
from daybook.sources.feeds import MalformedFeedError
from daybook.sources.landing import LINES_PER_FILE, FolderLanding
from daybook.sources.lookups import read_lookup
from daybook.sources.published import verify_files
from tests.helpers import (
    to_multiset,
    get_field_values,
    write_landing_file,
    render_feed_file,
    read_published_sheets,
    collect_rows,
    settings,
    table,
)


def test_expected_file_glob_uses_next_day():
    feeds = ("orders", "movements", "stock")
    globs = [get_expected_file_glob(feed, date(2025, 3, 11)) for feed in feeds]
    assert globs == ["TransactionFile20250312.txt", "0312????.CDT", "0312????.CDP"]
    with pytest.raises(ValueError, match="Unknown feed"):
        get_expected_file_glob("invoices", date(2025, 3, 11))


def test_catalog_parses_file_names_and_selects_one_file_per_feed_and_day(spark):
    new_year = datetime(2025, 1, 1, 3)
    new_years_eve = datetime(2024, 12, 31, 23)
    cases = [
        ("0101abcd.CDT", new_years_eve, "movements", date(2024, 12, 31), False),
        ("01010002.cdt", new_year, "movements", date(2024, 12, 31), True),
        ("01010003.CDT", new_year, "movements", date(2024, 12, 31), False),
        ("12310001.CDP", new_year, "stock", date(2024, 12, 30), True),
        ("02290001.CDP", datetime(2025, 3, 1), "stock", date(2024, 2, 28), True),
        ("01010001.CDP", datetime(2024, 7, 2), "stock", date(2023, 12, 31), True),
        (
            "TRANSACTIONFILE20250101.TXT",
            new_years_eve,
            "orders",
            date(2024, 12, 31),
            True,
        ),
        ("02290001.CDT", datetime(2026, 3, 1), None, None, False),
        ("TransactionFile20250230.txt", new_years_eve, None, None, False),
        ("TranſactionFile20250101.txt", new_years_eve, None, None, False),
        ("01010001.CDT.bak", new_years_eve, None, None, False),
    ]
    files = [
        (file_id, "in", name, modified_at)
        for file_id, (name, modified_at, *_) in enumerate(cases)
    ]
    catalog_df = catalog_files(table(spark, "feed_files", files))
    assert collect_rows(
        catalog_df, "file_name", "modified_at", "feed", DAY, "chosen"
    ) == to_multiset(cases)


def test_archive_preserves_bytes_and_order_across_splits(spark, tmp_path, out):
    # Synthetic lines with blanks, duplicates and invalid UTF-8 bytes.
    lines = [
        b"%d \xe9\x81" % (number // 2) if number % 7 else b""
        for number in range(1, 3000)
    ]
    write_landing_file(
        tmp_path / "in [1]", STOCK, get_field_values(), b"\r\n".join(lines) + b"\r\n"
    )
    write_landing_file(tmp_path / "in [1]", ORDERS, get_field_values(), [{}], hour=1)
    write_landing_file(tmp_path / "in [1]", ORDERS, get_field_values(), b"", hour=5)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        deliveries_df = intake.run_intake(
            FolderLanding.from_folder(spark, tmp_path / "in [1]"), out
        )
    archived_rows = out.read(archive.ARCHIVE).orderBy("row_pos").collect()
    numbered_lines = [
        (row.row_pos % LINES_PER_FILE, row.raw_line) for row in archived_rows
    ]
    assert numbered_lines == list(enumerate(lines, start=1))
    assert collect_rows(
        deliveries_df, "day_folder", "staged_name", "superseded", "line_count"
    ) == to_multiset(
        [
            ("03112025", "LOCKED.CDP", 0, 2999),
            ("03112025", "IPS_DAILY_NO_LINE_NUM.TXT", 1, 0),
        ]
    )


def test_read_feed_parses_numbers_strictly_and_rejects_malformed_lines(
    spark, tmp_path, out
):
    template = render_feed_file(ORDERS, [{"qty": "{0}", "ext": 777}]).replace(
        "777", "{1}"
    )
    valid_cases = {
        ("+007", "1.00005"): (7, Decimal("1.0001")),
        ('"-1"', '""'): (-1, None),
    }
    invalid_cases = {
        ("", "1"): "bad_qty",
        (" 1", "1"): "bad_qty",
        ("1.0", "x"): "bad_qty",
        ("9223372036854775808", "1"): "bad_qty",
        ("1", "1e3"): "bad_amount",
        ("1", "999999999999999.99995"): "bad_amount",
        ("1\t1", "1"): "field_count",
    }
    content = "\n" + "".join(
        template.format(*values) for values in [*valid_cases, *invalid_cases]
    )
    write_landing_file(tmp_path / "in", ORDERS, get_field_values(), content.encode())
    landing = FolderLanding.from_folder(spark, tmp_path / "in")

    assert collect_rows(
        intake.read_feed(landing, ORDERS, out), "qty", "ext"
    ) == to_multiset(valid_cases.values())
    assert collect_rows(
        out.read("rejected_orders"), "raw_line", "reason"
    ) == to_multiset(
        (template.format(*values).rstrip("\n").encode(), reason)
        for values, reason in invalid_cases.items()
    )
    with pytest.raises(
        MalformedFeedError, match=f"bad_qty .* position {LINES_PER_FILE + 4}"
    ):
        intake.read_feed(landing, ORDERS, out, strict=True)


def test_only_the_first_ten_lines_raise_a_date_warning(spark, tmp_path, out):
    write_landing_file(
        tmp_path / "in",
        MOVEMENTS,
        get_field_values(),
        [{}] * 10 + [{"filedate": "20250301"}],
    )
    write_landing_file(
        tmp_path / "in", STOCK, get_field_values(), [{}, {"fdate": "20250311"}]
    )
    date_checks_df = intake.check_feeds_current(
        FolderLanding.from_folder(spark, tmp_path / "in"), out
    )
    assert collect_rows(
        date_checks_df, "feed", "sample_lines", "file_mismatches", "warning"
    ) == to_multiset([("movements", 10, 1, False), ("stock", 2, 1, True)])
    assert collect_rows(out.read("findings"), "severity", "subject") == to_multiset(
        [("warning", "stock")]
    )


def test_scrub_decodes_whole_file_as_cp1252_if_any_line_is_invalid_utf8(
    spark, tmp_path, out
):
    # Synthetic input: the first line is UTF-8 and the last is cp1252.
    write_landing_file(
        tmp_path / "in",
        ORDERS,
        get_field_values(),
        b'caf\xc3\xa9, "x"\n\n\x93it\'s\x94\t\x81\n',
    )
    intake.write_scrubbed_orders(FolderLanding.from_folder(spark, tmp_path / "in"), out)
    assert read_published_sheets(out, get_field_values()) == {
        intake.SCRUBBED_FILE: "cafÃ© x\n\n“its”\t�\n"
    }
    assert collect_rows(verify_files(out), "rows_found", "agrees") == to_multiset(
        [(3, True)]
    )


def test_all_malformed_lines_are_quarantined_but_only_chosen_files_report_errors(
    spark, tmp_path, out
):
    write_landing_file(
        tmp_path / "in", MOVEMENTS, get_field_values(), [{"ean": "x"}], hour=1
    )
    write_landing_file(
        tmp_path / "in", MOVEMENTS, get_field_values(), [{}, {"whs": None}], hour=2
    )
    quarantined_df = intake.quarantine_deliveries(
        FolderLanding.from_folder(spark, tmp_path / "in"), out
    )
    assert collect_rows(quarantined_df, "reason", "chosen") == to_multiset(
        [("bad_ean", False), ("blank_whs", True)]
    )
    (finding,) = out.read("findings").collect()
    assert finding.message == "Malformed lines in 03120001.CDT: 1 with blank_whs"


def test_read_lookup_applies_declared_schema_to_any_source(spark, tmp_path):
    (tmp_path / "stock.csv").write_text("ISBN,Copies,Bin\n0101,7,A\n")
    source = {
        "format": "csv",
        "options": {"path": str(tmp_path / "stock.csv"), "header": True},
    }
    on_hand_df = read_lookup(
        spark, "on_hand", source | {"columns": {"Copies": "ingoh"}}
    )
    on_hand_df.createOrReplaceTempView("stock_view")
    assert collect_rows(
        read_lookup(spark, "on_hand", {"table": "stock_view"})
    ) == to_multiset([("0101", 7)])
    with pytest.raises(ValueError, match="lacks the columns ingoh"):
        read_lookup(spark, "on_hand", source)
    with pytest.raises(AnalysisException):
        read_lookup(spark, "on_hand", str(tmp_path / "absent"))
