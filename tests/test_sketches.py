"""Check that sketch estimates match the exact results within their error bounds."""

import math
from collections import Counter

from daybook.analytics import sketches
from daybook.plans.history import store_reach_summaries
from daybook.queries import sales
from daybook.queries.statements import load_sql_statement
from daybook.schemas import DAY, ORDERS
from tests.helpers import (
    to_multiset,
    get_field_values,
    connect_duckdb,
    create_feed_df,
    collect_rows,
)


def fetch_exact_rows(folder, statement_name):
    return connect_duckdb(folder).execute(load_sql_statement(statement_name)).fetchall()


def test_title_reach(spark, data_dir):
    folder = data_dir / "sf0.01"
    exact_rows = fetch_exact_rows(folder, "exact_title_reach")
    expected = {row[:3]: row[3] for row in exact_rows}
    result = sales.approx_title_reach(spark, str(folder))
    estimates = {row[:3]: row.reach for row in result.collect()}
    assert estimates.keys() == expected.keys()
    assert all(
        abs(estimates[key] - reach) <= max(1, 0.05 * reach)
        for key, reach in expected.items()
    )


def test_title_reach_with_high_address_cardinality(spark):
    orders = spark.range(300_000).selectExpr(
        "date_add(DATE'2025-01-01', int(id % 89)) AS business_date",
        "'101' AS isbn",
        "string(id % 100000) AS shipto",
        "1 AS qty",
    )
    reach = sketches.estimate_reach(sketches.build_daily_reach_sketches(orders)).first()
    assert reach.line_count == 300_000 and abs(reach.reach - 100_000) < 3000


def test_stored_sketches_merge_across_months_without_source_feed(spark, out):
    march_lines = [
        {"shipto": "a"},
        {"shipto": "a"},
        {"shipto": ""},
        {"shipto": None},
        {"qty": 0},
    ]
    april_lines = [
        {DAY: get_field_values(30), "shipto": "a"},
        {DAY: get_field_values(30), "shipto": "b"},
    ]
    for lines in (march_lines, april_lines, april_lines):
        summaries = store_reach_summaries(create_feed_df(spark, ORDERS, lines), out)
    assert collect_rows(sketches.estimate_reach_by_period(summaries)) == to_multiset(
        [("101", "2025-03", 3, 2), ("101", "2025-04", 2, 2), ("101", "all", 5, 3)]
    )


def test_order_value_quantiles(spark, data_dir):
    folder = data_dir / "sf0.1"
    exact_rows = fetch_exact_rows(folder, "sorted_order_values")
    sorted_values = dict(exact_rows)
    estimates = sales.approx_order_value_quantiles(spark, str(folder)).collect()
    expected_counts = [
        (period, len(values)) for period, values in sorted_values.items()
    ]
    assert to_multiset(row[:2] for row in estimates) == to_multiset(expected_counts)
    for period, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert (
                sorted_values[period][min_rank - 1]
                <= estimate
                <= sorted_values[period][max_rank - 1]
            )


def assert_frequent_items(estimates, exact_counts):
    monthly_totals = Counter()
    for (month, _), count in exact_counts.items():
        monthly_totals[month] += count
    reported_items = {(row.month_start, row.ean): row for row in estimates.collect()}
    frequent_keys = {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * monthly_totals[key[0]]
    }
    assert frequent_keys <= set(reported_items)
    for key, row in reported_items.items():
        assert row.month_lines == monthly_totals[row.month_start]
        assert exact_counts[key] >= 0.004 * row.month_lines
        assert abs(row.estimated_lines - exact_counts[key]) <= 0.001 * row.month_lines


def test_frequent_titles(spark, data_dir):
    folder = data_dir / "sf0.01"
    exact_counts = Counter(
        {row[:2]: row[2] for row in fetch_exact_rows(folder, "monthly_item_counts")}
    )
    assert_frequent_items(
        sales.approx_frequent_titles(spark, str(folder)), exact_counts
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    movements = spark.range(200_000, numPartitions=3).selectExpr(
        "DATE'2025-03-01' AS business_date",
        "if(id < 1000, -1, if(id < 1799, -2, if(id % 3 = 0, 0, id))) AS ean",
    )
    assert_frequent_items(
        sketches.find_frequent_items(movements), collect_rows(movements)
    )
