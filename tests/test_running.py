"""Compare running totals and numbering with Python loops on groups over the per-task row limit."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daybook.frames import create_local_dataframe
from daybook.operators.numbering import number_lines
from daybook.operators.running import split_skewed_groups, with_preceding_aggregates
from daybook.rules import Rules
from tests.helpers import to_multiset, get_field_values, collect_rows

ROW_COUNT = 600
POSITIONS = {
    "dense": list(range(ROW_COUNT)),
    "two_distant_runs": [*range(-300, 0), *range(10**9, 10**9 + 300)],
    "whole_range": [-(2**63), *(step * 2**54 for step in range(-299, 299)), 2**63 - 1],
}
ORDER_SCHEMA = "row_pos bigint, business_date date, ordnum string"


def generate_order_lines(positions, seed=0):
    rng = random.Random(seed)
    order_numbers = [None] * 20 + ["HOT"] * 20 + [str(number) for number in range(60)]
    days = (
        [get_field_values(0)] * 60 + [get_field_values(1)] * 20 + [get_field_values(2)]
    )
    return [
        (position, rng.choice(days), rng.choice(order_numbers))
        for position in positions
    ]


def compute_expected_numbering(lines, first_id=6300):
    line_counts = Counter()
    order_ids = defaultdict(dict)
    for position, business_day, ordnum in sorted(lines):
        line_counts[business_day, ordnum] += 1
        order_id = order_ids[business_day].setdefault(
            ordnum, first_id + len(order_ids[business_day])
        )
        yield position, business_day, ordnum, line_counts[
            business_day, ordnum
        ], order_id


@pytest.mark.parametrize("positions", POSITIONS.values(), ids=POSITIONS)
def test_running_totals_match_reference_with_bounded_block_sizes(
    spark, small_tasks, positions
):
    rng = random.Random(3)
    keys = ["hot"] * 40 + [None] * 20 + ["cold"]
    records = [
        (rng.choice(keys), pos, rng.choice([None, -3, 1, 8])) for pos in positions
    ]
    expected, values_by_key = [], defaultdict(list)
    for key, position, value in records:
        preceding = [value for value in values_by_key[key] if value is not None]
        expected.append(
            (
                position,
                sum(preceding) if preceding else None,
                max(preceding, default=None),
            )
        )
        values_by_key[key].append(value)

    rng.shuffle(records)
    df = create_local_dataframe(
        spark, records, "key string, row_pos bigint, value bigint"
    )
    block_cols, value = split_skewed_groups(df, ["key"]), col("value")
    aggregates = {"sum": (F.sum, value), "max": (F.max, value)}
    result = with_preceding_aggregates(
        df, ["key"], ["row_pos"], block_cols, **aggregates
    )
    assert collect_rows(result, "row_pos", "sum", "max") == to_multiset(expected)

    block_sizes = collect_rows(df, "key", *block_cols)
    assert max(block_sizes.values()) <= 16
    for level in range(1, len(block_cols) + 1):
        block_ids_by_parent = defaultdict(list)
        for block in block_sizes:
            block_ids_by_parent[block[:level]].append(block[level] or 0)
        assert all(
            max(block_ids) - min(block_ids) <= 2**22
            for block_ids in block_ids_by_parent.values()
        )


def test_small_groups_are_not_split(spark):
    lines = create_local_dataframe(spark, generate_order_lines(range(50)), ORDER_SCHEMA)
    assert split_skewed_groups(lines, ["ordnum"]) == []


def test_all_groups_are_split_when_skewed_keys_exceed_collection_limit(
    spark, small_tasks
):
    df = spark.range(1100 * 20).selectExpr("id AS row_pos", "id div 20 AS key")
    block_cols = split_skewed_groups(df, ["key"])
    result = with_preceding_aggregates(
        df, ["key"], ["row_pos"], block_cols, before=(F.sum, lit(1))
    )
    assert result.filter("zeroifnull(before) = row_pos % 20").count() == 1100 * 20


def test_numbering_matches_reference_for_small_days(spark):
    lines = generate_order_lines(POSITIONS["whole_range"])
    numbered = number_lines(
        create_local_dataframe(spark, lines[::-1], ORDER_SCHEMA),
        Rules(first_order_id=1),
    )
    assert collect_rows(numbered) == to_multiset(
        compute_expected_numbering(lines, first_id=1)
    )


@pytest.mark.parametrize("spacing", ["dense", "two_distant_runs"])
def test_numbering_matches_reference_for_split_days_and_orders(
    spark, small_tasks, spacing
):
    lines = generate_order_lines(POSITIONS[spacing])
    numbered = number_lines(create_local_dataframe(spark, lines[::-1], ORDER_SCHEMA))
    assert collect_rows(numbered) == to_multiset(compute_expected_numbering(lines))
