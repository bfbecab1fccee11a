"""Test that streaming jobs match batch results despite failures just before or after a commit."""

import random
from collections import Counter
from shutil import copytree, ignore_patterns

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from daybook.operators import joins
from daybook.operators.movements import stage_movements, select_transfers
from daybook.operators.numbering import number_lines
from daybook.schemas import DAY, MOVEMENTS, ORDERS, STOCK
from daybook.sinks.folder import OutputFolder, Release
from daybook.streaming import orders, stock
from daybook.streaming.runner import CheckpointMismatchError, read_stream
from tests.helpers import (
    to_multiset,
    get_field_values,
    create_feed_df,
    field_values,
    collect_rows,
    settings,
    get_shuffle_write_bytes,
    table,
)
from tests.odd_tables import generate_edge_case_records


@pytest.fixture
def feed_in_batches(spark, tmp_path, monkeypatch):
    """Run a job on three batches, failing once before the first commit and once after the second."""
    original_commit = Release.commit
    input_dir = str(tmp_path / "inbox")

    def fail_before_commit(release):
        raise RuntimeError("stopped")

    def fail_after_commit(release):
        original_commit(release)
        raise RuntimeError("stopped")

    def run_batches(
        job, feed, records, failures=(fail_before_commit, fail_after_commit, None)
    ):
        batch_size = -(-len(records) // 3)
        for start, failing_commit in zip(range(0, len(records), batch_size), failures):
            create_feed_df(
                spark, feed, records[start : start + batch_size]
            ).write.parquet(input_dir, "append")
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Release, "commit", failing_commit)
                    job(read_stream(spark, input_dir, feed.table_schema))
            job(read_stream(spark, input_dir, feed.table_schema))

    return run_batches


def test_streaming_line_numbering_matches_batch(spark, out, feed_in_batches):
    records = sorted(
        generate_edge_case_records(ORDERS, 90), key=lambda record: record["row_pos"]
    )
    feed_in_batches(
        lambda stream_df: orders.number_arriving_lines(stream_df, out), ORDERS, records
    )
    expected_df = number_lines(create_feed_df(spark, ORDERS, records))
    assert collect_rows(out.read(orders.NUMBERED_LINES)) == collect_rows(expected_df)


def test_numbering_continues_within_a_large_day(spark, small_tasks):
    lines_df = create_feed_df(
        spark, ORDERS, generate_edge_case_records(ORDERS, 300)
    ).select("row_pos", DAY, "ordnum")
    numbered_df = number_lines(lines_df)
    new_df = lines_df.filter("row_pos >= -250")
    existing_df = numbered_df.filter("row_pos < -250")
    actual_df = orders.continue_numbering(new_df, existing_df)
    assert collect_rows(actual_df) == collect_rows(
        numbered_df.filter("row_pos >= -250")
    )


def test_deduplication_keeps_first_occurrence(out, feed_in_batches):
    records = sorted(
        generate_edge_case_records(ORDERS, 90),
        key=lambda record: (record[DAY], record["row_pos"]),
    )
    feed_in_batches(
        lambda stream_df: orders.deduplicate_order_stream(stream_df, out),
        ORDERS,
        records,
    )
    first_occurrences = {}
    for record in records:
        first_occurrences.setdefault(
            tuple(field_values(ORDERS, record)), (record["row_pos"],)
        )
    assert len(first_occurrences) < len(records)
    assert collect_rows(out.read(orders.FIRST_DELIVERIES), "row_pos") == to_multiset(
        first_occurrences.values()
    )


def test_deduplication_shuffles_only_candidate_duplicates(spark, out, feed_in_batches):
    # Use random hex titles so that shuffle compression cannot shrink them.
    titles = [random.Random(seed).randbytes(2000).hex() for seed in range(600)]
    records = [
        {"row_pos": row_pos, "title": title}
        for row_pos, title in enumerate(titles + titles[::50])
    ]
    bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        feed_in_batches(
            lambda stream_df: orders.deduplicate_order_stream(stream_df, out),
            ORDERS,
            records,
            [None] * 3,
        )
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < sum(map(len, titles)) / 4
    assert collect_rows(
        out.read(orders.FIRST_DELIVERIES), "row_pos", "title"
    ) == to_multiset(enumerate(titles))


def test_deduplication_is_exact_with_saturated_bloom_filter(
    out, feed_in_batches, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_BLOCKS", 1)
    quantities = random.Random(0).choices(range(300), k=600)
    records = [
        {"row_pos": row_pos, "qty": qty} for row_pos, qty in enumerate(quantities)
    ]
    feed_in_batches(
        lambda stream_df: orders.deduplicate_order_stream(stream_df, out),
        ORDERS,
        records,
        [None] * 3,
    )
    first_occurrences = [(quantities.index(qty), qty) for qty in set(quantities)]
    assert collect_rows(
        out.read(orders.FIRST_DELIVERIES), "row_pos", "qty"
    ) == to_multiset(first_occurrences)
    assert out.read(orders.DELIVERED_KEYS).count() == len(first_occurrences)


def test_streaming_posting_day_totals_match_batch(spark, out, feed_in_batches):
    records = generate_edge_case_records(ORDERS, 90)
    feed_in_batches(
        lambda stream_df: orders.keep_posting_day_totals(stream_df, out),
        ORDERS,
        records,
    )
    expected_df = orders.aggregate_by_posting_day(
        create_feed_df(spark, ORDERS, records)
    )
    assert collect_rows(out.read(orders.POSTING_DAY_TOTALS)) == collect_rows(
        expected_df
    )


def test_posting_day_totals_exclude_lines_over_seven_days_late(spark):
    lines_df = create_feed_df(
        spark,
        ORDERS,
        [
            {DAY: get_field_values(7)},
            {DAY: get_field_values(8), "ext": None},
            {"pdate": "x"},
        ],
    )
    assert collect_rows(orders.aggregate_by_posting_day(lines_df)) == to_multiset(
        [(get_field_values(0), 1, 1, 6, 1, 0)]
    )


def test_streaming_transfers_match_batch(spark, out, feed_in_batches):
    def export_transfers(stream_df):
        stock.export_arriving_transfers(stream_df, out)

    records = generate_edge_case_records(MOVEMENTS, 90)
    feed_in_batches(export_transfers, MOVEMENTS, records, failures=(None, None, None))
    expected_df = select_transfers(
        stage_movements(create_feed_df(spark, MOVEMENTS, records))
    )
    assert collect_rows(stock.read_transfers(out)) == collect_rows(expected_df)


def test_transfer_export_recovers_from_mid_batch_failure(spark, tmp_path, out):
    input_dir = str(tmp_path / "inbox")
    records = [{"qty": qty} for qty in range(1, 9)]
    create_feed_df(spark, MOVEMENTS, records).repartition(4).write.parquet(input_dir)
    stream_df = read_stream(spark, input_dir, MOVEMENTS.table_schema)
    failing_df = stream_df.withColumn(
        "qty", expr("if(qty = 8, raise_error('stopped'), qty)")
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        stock.export_arriving_transfers(failing_df, out)
    stock.export_arriving_transfers(stream_df, out)
    assert collect_rows(stock.read_transfers(out), "qty") == to_multiset(
        zip(range(1, 9))
    )


@pytest.mark.parametrize(
    "job, feed",
    [
        (orders.keep_posting_day_totals, ORDERS),
        (stock.export_arriving_transfers, MOVEMENTS),
    ],
)
def test_missing_checkpoint_raises_mismatch_error(spark, tmp_path, out, job, feed):
    input_dir = str(tmp_path / "inbox")
    create_feed_df(spark, feed, [{}]).write.parquet(input_dir)
    job(read_stream(spark, input_dir, feed.table_schema), out)
    copytree(tmp_path / "out", tmp_path / "copy", ignore=ignore_patterns("checkpoints"))
    with pytest.raises(CheckpointMismatchError):
        job(
            read_stream(spark, input_dir, feed.table_schema),
            OutputFolder(spark, tmp_path / "copy"),
        )


def test_shortfall_alerts_trigger_when_cumulative_demand_exceeds_stock(
    spark, out, feed_in_batches, small_tasks
):
    on_hand = {"101": 60, "102": 0, "103": 3}
    isbns = ["101"] * 3 + ["102"] + ["101"] * 3 + ["103"] + ["101"] * 3 + ["104"]
    records = [
        {
            "row_pos": row_pos,
            DAY: get_field_values(row_pos % 7 // 6),
            "isbn": isbns[row_pos % len(isbns)],
            "qty": qty,
        }
        for row_pos, qty in enumerate([2, 3, -1, 4, 1] * 20 + [-5] * 20)
    ]
    demand, first_alerts = Counter(), {}
    for line in (record for record in records if record["isbn"] in on_hand):
        key = line[DAY], line["isbn"]
        demand[key] += line["qty"]
        if demand[key] > on_hand[line["isbn"]]:
            first_alerts.setdefault(
                key, (on_hand[line["isbn"]], line["row_pos"], demand[key])
            )
    expected = [
        (*key, *alert, demand[key], demand[key] > alert[0])
        for key, alert in first_alerts.items()
    ]

    on_hand_df = table(
        spark, "on_hand", [*on_hand.items(), ("101", 500), ("104", None)]
    )
    feed_in_batches(
        lambda stream_df: stock.emit_shortfall_alerts(stream_df, on_hand_df, out),
        ORDERS,
        records,
    )
    assert {alert[-1] for alert in expected} == {True, False}
    assert collect_rows(stock.read_shortfall_alerts(out)) == to_multiset(expected)


def test_upsert_current_stock_handles_out_of_order_records(out, feed_in_batches):
    records = generate_edge_case_records(STOCK, 90)
    feed_in_batches(
        lambda stream_df: stock.upsert_current_stock(stream_df, out), STOCK, records
    )
    latest_day = max(record[DAY] for record in records)
    latest_by_key = {}
    for row in sorted(records, key=lambda record: (record[DAY], record["row_pos"])):
        key = row["san"], row["isbn"], row["invcode"]
        if None not in key:
            latest_by_key[key] = (
                *key,
                row[DAY],
                row["row_pos"],
                row["qty"],
                row[DAY] == latest_day,
            )
    assert collect_rows(out.read(stock.CURRENT_STOCK)) == to_multiset(
        latest_by_key.values()
    )
