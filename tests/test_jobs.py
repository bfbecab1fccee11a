"""Tests for how the jobs handle missing, malformed and redelivered input."""

import json

import pytest

from daybook import cli
from daybook.frames import create_local_dataframe
from daybook.plans import nightly
from daybook.plans.reporting import publish_reports
from daybook.plans.rerun import rerun_days
from daybook.plans.staging import ORDER_LINES
from daybook.schemas import DAY, FEEDS, MOVEMENTS, ORDERS, STOCK
from daybook.sinks.findings import FINDINGS
from daybook.sources.landing import FolderLanding
from daybook.sources.lookups import Lookups
from daybook.sources.published import read_manifest
from daybook.streaming.landed_feeds import run_new_files
from tests.helpers import (
    to_multiset,
    get_field_values,
    write_landing_file,
    write_daily_landing_files,
    executed_plans,
    create_feed_df,
    read_published_sheets,
    collect_rows,
    table,
)


def read_day_statuses(out):
    return dict(out.read(nightly.DAY_STATUS).collect())


def read_posted_quantities(out):
    details = read_manifest(out).filter("sheet = 'Order_Details'")
    return dict(details.select(DAY, "qty_total").collect())


def test_failed_days_and_aborted_runs_publish_nothing(
    spark, tmp_path, out, monkeypatch
):
    landing_dir = tmp_path / "in"

    def run_job(days=None):
        return nightly.run_nightly(
            FolderLanding.from_folder(spark, landing_dir), Lookups(), out, days
        )

    for offset in (0, 1, 3, 4):
        write_daily_landing_files(landing_dir, get_field_values(offset))
    write_landing_file(landing_dir, STOCK, get_field_values(3), b"", hour=6)
    write_landing_file(
        landing_dir, MOVEMENTS, get_field_values(4), [{}, {"whs": None}], hour=6
    )
    summary = run_job()
    assert collect_rows(
        summary.filter("output_name = 'none'"), DAY, "status"
    ) == to_multiset(
        [
            (get_field_values(2), "incomplete"),
            (get_field_values(3), "incomplete"),
            (get_field_values(4), "malformed"),
        ]
    )
    errors = out.read(FINDINGS).filter("severity = 'error'")
    assert collect_rows(errors, DAY, "subject") == to_multiset(
        [
            *((get_field_values(2), feed.name) for feed in FEEDS),
            (get_field_values(3), "stock"),
            (get_field_values(4), "movements"),
        ]
    )
    assert read_posted_quantities(out) == {
        get_field_values(0): 1,
        get_field_values(1): 1,
    }

    write_daily_landing_files(landing_dir, get_field_values(1), qty=5, hour=9)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(nightly, "record_findings", lambda *_: 1 / 0)
        run_job([get_field_values(1)])
    assert read_posted_quantities(out) == {
        get_field_values(0): 1,
        get_field_values(1): 1,
    }
    run_job([get_field_values(1)])
    assert read_posted_quantities(out) == {
        get_field_values(0): 1,
        get_field_values(1): 5,
    }
    assert collect_rows(out.read(ORDER_LINES), DAY, "qty") == to_multiset(
        read_posted_quantities(out).items()
    )


def test_days_are_reprocessed_as_new_files_arrive(tmp_path, out):
    landing_dir = tmp_path / "in"
    write_daily_landing_files(landing_dir, get_field_values(0))
    write_daily_landing_files(
        landing_dir, get_field_values(1), qty=2, feeds=[ORDERS, MOVEMENTS]
    )
    run_new_files(landing_dir, Lookups(), out)
    assert read_day_statuses(out) == {
        get_field_values(0): "published",
        get_field_values(1): "incomplete",
    }

    write_landing_file(landing_dir, ORDERS, get_field_values(0), b"", hour=5)
    write_daily_landing_files(landing_dir, get_field_values(1), feeds=[STOCK])
    run_new_files(landing_dir, Lookups(), out)
    assert read_posted_quantities(out) == {get_field_values(1): 2}
    assert read_published_sheets(out, get_field_values(0)) == {}

    write_landing_file(landing_dir, ORDERS, get_field_values(0), [{"qty": 7}], hour=8)
    run_new_files(landing_dir, Lookups(), out)
    assert read_posted_quantities(out) == {
        get_field_values(0): 7,
        get_field_values(1): 2,
    }

    published_paths = collect_rows(read_manifest(out), "path")
    write_landing_file(landing_dir, ORDERS, get_field_values(1), [{"qty": 9}], hour=1)
    (landing_dir / "notes.txt").write_text("not a feed")
    run_new_files(landing_dir, Lookups(), out)
    run_new_files(landing_dir, Lookups(), out)
    assert collect_rows(read_manifest(out), "path") == published_paths


def test_rerun_rejects_day_with_missing_feed_and_preserves_its_outputs(spark, out):
    def create_feeds(qty, stock_offsets):
        offsets_by_feed = {
            ORDERS.name: (0, 1),
            MOVEMENTS.name: (0, 1),
            STOCK.name: stock_offsets,
        }
        return [
            create_feed_df(
                spark,
                feed,
                [
                    {DAY: get_field_values(offset), "qty": qty}
                    for offset in offsets_by_feed[feed.name]
                ],
            )
            for feed in FEEDS
        ]

    rerun_days(*create_feeds(1, (0, 1)), Lookups(), out)
    rerun_days(*create_feeds(0, (0,)), Lookups(), out)
    assert read_posted_quantities(out) == {
        get_field_values(0): 0,
        get_field_values(1): 1,
    }
    findings = out.read(FINDINGS)
    assert collect_rows(findings, DAY, "message") == to_multiset(
        [(get_field_values(1), "The stock feed is missing")]
    )


def test_lookup_readers_preserve_stock_dates_for_shortfall(spark, tmp_path, out):
    stock_levels = [("101", 50, get_field_values(0)), ("101", 2, get_field_values(1))]
    path = str(tmp_path / "on_hand.parquet")
    create_local_dataframe(
        spark, stock_levels, f"isbn string, ingoh bigint, {DAY} date"
    ).write.parquet(path)
    assert collect_rows(
        Lookups.from_tables(spark, tmp_path, "on_hand").on_hand
    ) == to_multiset(stock_levels)
    feeds = [
        create_feed_df(
            spark,
            feed,
            [{DAY: get_field_values(offset), "qty": 5} for offset in (0, 1)],
        )
        for feed in FEEDS
    ]
    with executed_plans(spark) as plans:
        manifest = rerun_days(
            *feeds, Lookups.from_sources(spark, {"on_hand": path}), out
        )
    transfers = manifest.filter("sheet = 'ING_Transfers.csv'")
    assert collect_rows(transfers, DAY, "row_count", "qty_total") == to_multiset(
        [(get_field_values(0), 0, 0), (get_field_values(1), 1, -3)]
    )
    assert sum("ips_qty" in plan for plan in plans) == 1


def test_nightly_run_numbers_lines_once(spark, tmp_path, out):
    write_daily_landing_files(tmp_path / "in", get_field_values(0))
    with executed_plans(spark) as plans:
        nightly.run_nightly(
            FolderLanding.from_folder(spark, tmp_path / "in"), Lookups(), out
        )
    assert sum("dense_rank" in plan for plan in plans) == 1


def test_many_unknown_report_names_only_produce_warnings(spark, out):
    flags = table(spark, "report_flags", [(f"REPORT_{n}", "X") for n in range(12_000)])
    feeds = (create_feed_df(spark, feed, [{}]) for feed in (ORDERS, MOVEMENTS))
    publish_reports(*feeds, Lookups(report_flags=flags), out)
    assert collect_rows(out.read(FINDINGS), "severity") == {("warning",): 12_000}


@pytest.mark.parametrize(
    ("flags", "written", "findings"),
    [
        (["INV_ADJ_CC_IPS"], ["INV_ADJ_CC_IPS"], []),
        (
            ["INV_ADJ_CC_IPS", "INV_ADJ_CC_ING"],
            ["INV_ADJ_CC_ING", "INV_ADJ_CC_IPS"],
            [],
        ),
        (["INV_ADJ_CC_IPS", "INV_RR"], ["INV_ADJ_CC_IPS"], [("error", "INV_RR")]),
        (["NO_SUCH_REPORT"], [], [("warning", "NO_SUCH_REPORT")]),
        ([], [], [("error", "")]),
    ],
)
def test_report_flags(spark, out, flags, written, findings):
    cycle_counts = [{"acttype": "CC"}, {"acttype": "CC", "whs": "1111111"}]
    lookups = Lookups(
        item_master=table(spark, "item_master", [("101", "Alpha")]),
        report_flags=table(spark, "report_flags", [(name, "X") for name in flags]),
    )
    orders = create_feed_df(spark, ORDERS, [{}])
    movements = create_feed_df(spark, MOVEMENTS, cycle_counts)
    publish_reports(orders, movements, lookups, out)
    assert sorted(read_published_sheets(out, get_field_values())) == written
    assert collect_rows(out.read(FINDINGS), "severity", "subject") == to_multiset(
        findings
    )


def test_cli_batch_commands(spark, tmp_path, out, capsys):
    write_daily_landing_files(tmp_path / "in", get_field_values(0))
    table(spark, "account_crossref", [("C2", "LEDGER")]).write.parquet(
        str(tmp_path / "crossref")
    )
    lookups = {"account_crossref": str(tmp_path / "crossref")}
    config = {"lookups": lookups, "rules": {"first_order_id": 1}}
    (tmp_path / "settings.json").write_text(json.dumps(config))
    options = ["--out", out.root, "--settings", str(tmp_path / "settings.json")]

    date_range_args = ["--days", f"{get_field_values(0)}..{get_field_values(1)}"]
    assert cli.main(["nightly", str(tmp_path / "in"), *date_range_args, *options]) == 1
    assert (
        "2025-03-12\terror\torders\tThe orders feed is missing"
        in capsys.readouterr().out
    )
    for command in ("uploads", "verify", "files"):
        assert cli.main([command, *options]) == 0
    assert "2025-03-11\tOrders\t1\t" in capsys.readouterr().out
    assert (
        read_published_sheets(out, get_field_values(0))["Orders"]
        .splitlines()[1]
        .startswith("1,AI,LEDGER,")
    )


def test_cli_query_and_stream_commands(spark, tmp_path, out):
    feed_path = str(tmp_path / "tables" / "order_feed.parquet")
    create_feed_df(spark, ORDERS, [{"qty": 2}, {"qty": 3}]).write.parquet(feed_path)
    assert (
        cli.main(
            ["query", "warehouse_demand", str(tmp_path / "tables"), "--out", out.root]
        )
        == 0
    )
    assert cli.main(["stream", "numbered_lines", feed_path, "--out", out.root]) == 0
    assert collect_rows(out.read("warehouse_demand")) == to_multiset(
        [(get_field_values(), "101", 5)]
    )
    assert collect_rows(out.read("numbered_lines"), "qty", "line_num") == to_multiset(
        [(2, 1), (3, 2)]
    )


def test_cli_reports_missing_landing_folder(tmp_path, out, capsys):
    assert cli.main(["nightly", str(tmp_path / "nowhere"), "--out", out.root]) == 1
    assert "There is no folder" in capsys.readouterr().err
