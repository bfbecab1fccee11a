"""Test that the archive, ids and stored tables persist when landing files change or are removed."""

import json
from codecs import BOM_UTF8

import pytest

from daybook import cli
from daybook.operators.reports import REPORTS
from daybook.plans import history, intake, loading
from daybook.plans.archive import ARCHIVE, restore_days
from daybook.plans.nightly import run_nightly
from daybook.plans.reporting import republish_reports
from daybook.plans.rerun import rerun_folder
from daybook.schemas import DAY, FEEDS, MOVEMENTS, ORDERS, STOCK
from daybook.sinks.findings import FINDINGS
from daybook.sinks.folder import OutputFolder
from daybook.sources.landing import FolderLanding
from daybook.sources.lookups import Lookups
from tests.helpers import (
    to_multiset,
    get_field_values,
    write_landing_file,
    write_daily_landing_files,
    create_feed_df,
    render_feed_file,
    read_published_sheets,
    collect_rows,
    settings,
    table,
)


@pytest.fixture
def landing(spark, tmp_path):
    """Return a factory for named landing folders. Use a new name to simulate a cleared folder."""

    def create_landing(name="in"):
        (tmp_path / name).mkdir(exist_ok=True)
        return FolderLanding.from_folder(spark, tmp_path / name)

    return create_landing


def test_restores_files_byte_for_byte(spark, tmp_path, landing, out):
    # Synthetic bytes: BOMs, lone and doubled carriage returns, blank lines and invalid UTF-8.
    lines = [
        BOM_UTF8 + b"a\rb",
        b"",
        BOM_UTF8,
        b"\xe9\x00",
        *(b"line %d" % n for n in range(40)),
    ]
    contents = [b"\r\n".join([*lines, b"x\r", b""]), b"\n".join([*lines[1:], b""]), b""]
    for feed, content in zip(FEEDS, contents):
        write_landing_file(tmp_path / "in", feed, get_field_values(0), content)
    write_landing_file(tmp_path / "in", STOCK, get_field_values(1), BOM_UTF8)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "61"}):
        intake.run_intake(landing(), out)
    archived = out.read(ARCHIVE).filter("feed = 'orders'").orderBy("row_pos")
    assert [row.raw_line for row in archived.collect()] == [*lines, b"x\r"]

    restored = restore_days(
        out, tmp_path / "back", [get_field_values(0), get_field_values(1)]
    )
    restored_contents = [
        (tmp_path / "back" / "03112025" / feed.staged_name).read_bytes()
        for feed in FEEDS
    ]
    assert restored_contents == contents
    assert (
        tmp_path / "back" / "03122025" / STOCK.staged_name
    ).read_bytes() == BOM_UTF8 + b"\n"
    assert collect_rows(
        restored.filter("status != 'ok'"), DAY, "feed", "status"
    ) == to_multiset(
        [
            (get_field_values(0), "stock", "empty"),
            (get_field_values(1), "orders", "missing"),
            (get_field_values(1), "movements", "missing"),
        ]
    )
    with pytest.raises(FileExistsError):
        restore_days(out, tmp_path / "back")


@pytest.mark.parametrize("lines_per_file", ["0", "70"])
def test_restores_single_delivery_across_multiple_tasks(
    spark, tmp_path, landing, out, lines_per_file
):
    content = b"".join(b"line %d\r\n" % n for n in range(2000))
    write_landing_file(tmp_path / "in", ORDERS, get_field_values(0), content)
    intake.run_intake(landing(), out)
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": lines_per_file,
    }
    with settings(spark, small_files_conf):
        restore_days(out, tmp_path / "back")
    restored = {
        file.name: file.read_bytes()
        for file in (tmp_path / "back" / "03112025").iterdir()
    }
    assert restored == {ORDERS.staged_name: content}
    task_ids = {
        part_file.name.split("-")[1]
        for part_file in (tmp_path / "back").rglob("part-*")
    }
    assert len(task_ids) > 1


def test_reprocesses_day_from_archive(spark, tmp_path, landing, out):
    write_daily_landing_files(tmp_path / "in", get_field_values(0))
    write_landing_file(
        tmp_path / "in",
        ORDERS,
        get_field_values(0),
        BOM_UTF8 + render_feed_file(ORDERS, [{}, {}]).encode(),
        5,
    )
    run_nightly(landing(), Lookups(), out)
    original_sheets = read_published_sheets(out, get_field_values(0))
    assert len(original_sheets["Orders"].splitlines()) == 2

    write_landing_file(
        tmp_path / "later", ORDERS, get_field_values(0), [{"qty": 9}], hour=3
    )
    run_nightly(landing("later"), Lookups(), out, [get_field_values(0)])
    assert read_published_sheets(out, get_field_values(0)) == original_sheets

    write_landing_file(
        tmp_path / "last", STOCK, get_field_values(0), [{}, {}, {}], hour=9
    )
    deliveries = intake.run_intake(landing("last"), out)
    assert collect_rows(deliveries, "feed", "superseded", "line_count") == to_multiset(
        [("orders", 2, 2), ("movements", 0, 1), ("stock", 1, 3)]
    )
    assert cli.main(["restore", out.root, "--out", str(tmp_path / "back")]) == 0
    rerun_out = OutputFolder(spark, tmp_path / "again")
    rerun_folder(
        tmp_path / "back" / "03112025", get_field_values(0), Lookups(), rerun_out
    )
    assert (
        read_published_sheets(rerun_out, get_field_values(0))["Order_Details"]
        == original_sheets["Order_Details"]
    )


def test_loading_preserves_quarantined_rows_from_superseded_files(
    tmp_path, landing, out
):
    write_landing_file(
        tmp_path / "in", ORDERS, get_field_values(0), [{"qty": "none"}], hour=1
    )
    write_daily_landing_files(tmp_path / "in", get_field_values(0))
    intake.quarantine_deliveries(landing(), out)
    loading.load_feeds(landing(), out)
    assert collect_rows(out.read(intake.QUARANTINE), "reason") == to_multiset(
        [["bad_qty"]]
    )


def test_late_arriving_file_that_sorts_first_gets_new_id(tmp_path, landing, out):
    for offset in (1, 0, 1):
        write_landing_file(tmp_path / "in", ORDERS, get_field_values(offset), [{}])
        history.load_landed_orders(landing(), out, [get_field_values(offset)])
    positions = collect_rows(out.read(history.ORDER_HISTORY), DAY, "row_pos")
    assert positions == to_multiset(
        [(get_field_values(1), 10**12 + 1), (get_field_values(0), 2 * 10**12 + 1)]
    )


def test_run_lists_only_files_for_requested_days(tmp_path, landing, out):
    for offset in (0, 1, 2, 366):
        write_daily_landing_files(tmp_path / "in", get_field_values(offset))
    run_landing = landing().for_run(out, [get_field_values(2)])
    assert run_landing.files.count() == 3 and collect_rows(
        run_landing.catalog, DAY
    ) == {(get_field_values(2),): 3}
    assert collect_rows(landing().for_run(out, [get_field_values(1)]).catalog, DAY) == {
        (get_field_values(1),): 3
    }
    assert landing().for_run(out, []).catalog.isEmpty()


def test_only_valid_days_overwrite_stored_feeds(spark, tmp_path, landing, out):
    history_rows = [
        {DAY: get_field_values(0), "row_pos": 2**62},
        {DAY: get_field_values(1), "row_pos": -5},
    ]
    loading.import_feeds(
        [create_feed_df(spark, feed, history_rows) for feed in FEEDS], out
    )
    for offset in range(3):
        write_daily_landing_files(tmp_path / "in", get_field_values(offset), qty=7)
    write_landing_file(
        tmp_path / "in", STOCK, get_field_values(1), [{"qty": "none"}], hour=5
    )
    for name, days in (
        ("in", [get_field_values(2)]),
        ("in", None),
        ("cleared", [get_field_values(0), get_field_values(3)]),
    ):
        loading.load_feeds(landing(name), out, days)
    for feed in FEEDS:
        stored = out.read(feed.table)
        assert collect_rows(stored, DAY, "qty") == to_multiset(
            [
                (get_field_values(0), 7),
                (get_field_values(1), 1),
                (get_field_values(2), 7),
            ]
        )
        assert len(collect_rows(stored, "row_pos")) == 3
    failed_checks = collect_rows(
        out.read(FINDINGS).filter("severity = 'error'"), DAY, "check_name"
    )
    assert set(failed_checks) == {
        (get_field_values(1), "malformed_lines"),
        (get_field_values(3), "required_feeds"),
    }


def test_republishes_all_reports_from_stored_tables(spark, tmp_path, landing, out):
    ing_site = {"whs": "1111111"}
    movements = [
        {"acttype": "CC", "qty": -1},
        {"acttype": "CC", "qty": 2, **ing_site},
        {"acttype": "KA", "qty": 3},
        {"acttype": "KW", "qty": -4, "fromloc": "X", **ing_site},
        {"acttype": "RR", "ean": 999},
        {"acttype": "TI", "qty": 6, "whs": "6318681"},
        {"acttype": "OH", "whs": "6318681"},
    ]
    for feed, records in zip(
        FEEDS, ([{}, {"otypesra": "S1", "ext": 6.005}], movements, [{}])
    ):
        write_landing_file(tmp_path / "in", feed, get_field_values(0), records)
    run_nightly(landing(), Lookups(), out)
    updated_lookups = Lookups(
        item_master=table(spark, "item_master", [("101 ", "Alpha, again")])
    )
    reports_out = OutputFolder(spark, tmp_path / "reports")
    republish_reports(out, updated_lookups, reports_out)

    item = f'{"101":24},"Alpha, again"'
    rows = {
        "INV_ADJ_CC_IPS": f"CC,IPS,{item},-1",
        "INV_ADJ_CC_ING": f"CC,ING,{item},2",
        "INV_ADJ_OH_IPS": f"KA,IPS,{item},3",
        "INV_ADJ_OH_ING": f"KW,ING,{item},4",
        "INV_RR": f"RR,IPS,{'999':24},,1",
        "INV_TI": f"DAMAGE,{item},6,TI",
        "ADJ_S_R": f"{item},A,Sale,,S1,C2,,1,10.0,6.01,40.0",
    }
    expected = {
        name: f"{','.join(REPORTS[name])}\n{row}\n" for name, row in rows.items()
    }
    assert read_published_sheets(reports_out, get_field_values(0)) == expected


def test_cli_commands_run_sequentially_on_shared_output_folder(spark, tmp_path, out):
    for offset in range(2):
        write_landing_file(
            tmp_path / "in",
            ORDERS,
            get_field_values(offset),
            [{"qty": 2}, {"billto": "SKIP", "qty": 3}],
        )
        write_landing_file(
            tmp_path / "in", MOVEMENTS, get_field_values(offset), [{"acttype": "RR"}]
        )
        write_landing_file(tmp_path / "in", STOCK, get_field_values(offset), [{}])
    table(spark, "item_master", [("101", "Alpha")]).write.parquet(
        str(tmp_path / "items")
    )
    lookups = {"item_master": str(tmp_path / "items")}
    config = {"lookups": lookups, "rules": {"excluded_accounts": ["SKIP"]}}
    (tmp_path / "settings.json").write_text(json.dumps(config))
    common_args = [
        out.root,
        "--out",
        out.root,
        "--settings",
        str(tmp_path / "settings.json"),
    ]

    assert cli.main(["nightly", str(tmp_path / "in"), "--out", out.root]) == 0
    for command in (["reports"], ["merge-history"], ["query", "warehouse_demand"]):
        assert cli.main([*command, *common_args]) == 0
    with pytest.warns(UserWarning, match="preset weights"):
        assert (
            cli.main(
                [
                    "query",
                    "forecast_title_demand",
                    *common_args,
                    "--cutoff",
                    str(get_field_values(0)),
                ]
            )
            == 0
        )
    assert cli.main(["compact", "--out", out.root]) == 0

    assert "Alpha" in read_published_sheets(out, get_field_values(1))["INV_RR"]
    assert collect_rows(out.read("warehouse_demand")) == to_multiset(
        [(get_field_values(0), "101", 2), (get_field_values(1), "101", 2)]
    )
    forecast = out.read("forecast_title_demand")
    assert collect_rows(forecast, "baseline_units", "actual_units") == {(5, 5): 1}
