"""Helpers to build test inputs and compare results. All accounts, names and codes are synthetic."""

import os
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb

from daybook.frames import create_local_dataframe
from daybook.schemas import AMOUNT, DAY, FEEDS, MOVEMENTS, ORDERS, STOCK, TABLE_SCHEMAS
from daybook.sources.catalog import get_expected_file_glob
from daybook.sources.published import read_manifest, list_sheet_files

FIRST_DAY = date(2025, 3, 11)

DEFAULTS = {
    ORDERS.name: {
        "ordnum": "A",
        "otype": "Sale",
        "otypesra": "N",
        "billto": "C2",
        "shipto": "SHIP",
        "isbn": "101",
        "qty": 1,
        "ext": 6,
        "price": 10,
        "discount": 40,
        "ingwhs": "XX",
        "pdate": "3/11/2025",
    },
    MOVEMENTS.name: {
        "filedate": "20250312",
        "whs": "631760X",
        "ean": 101,
        "qty": 1,
        "acttype": "TC",
    },
    STOCK.name: {
        "fdate": "20250312",
        "san": "631760X",
        "isbn": "101",
        "invcode": "QH",
        "qty": 1,
    },
}


def get_field_values(offset=0):
    return FIRST_DAY + timedelta(days=offset)


def field_values(feed, record):
    values = {**DEFAULTS[feed.name], **record}
    return [
        (
            Decimal(str(value))
            if value is not None and feed.type_of(field) == AMOUNT
            else value
        )
        for field, value in ((field, values.get(field)) for field in feed.fields)
    ]


def create_feed_df(spark, feed, records):
    """Build a feed DataFrame from dicts in file order, using defaults for omitted fields."""
    rows = [
        (
            record.get("row_pos", position),
            record.get(DAY, FIRST_DAY),
            *field_values(feed, record),
        )
        for position, record in enumerate(records, start=1)
    ]
    return create_local_dataframe(spark, rows, feed.table_schema)


def render_feed_file(feed, records):
    """Render records as the delimited text of a feed file."""
    rows = (field_values(feed, record) for record in records)
    fields = (["" if value is None else str(value) for value in row] for row in rows)
    return "".join(feed.separator.join(line) + "\n" for line in fields)


def write_landing_file(landing_dir, feed, business_day, content, hour=2):
    """Write records or bytes to a landing file, with mtime at ``hour`` the following day."""
    name = get_expected_file_glob(feed.name, business_day).replace("????", "0001")
    path = landing_dir / f"{business_day} at {hour}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        content
        if isinstance(content, bytes)
        else render_feed_file(feed, content).encode()
    )
    arrival_time = datetime.combine(
        business_day + timedelta(days=1), time(hour)
    ).timestamp()
    os.utime(path, (arrival_time, arrival_time))
    return path


def write_daily_landing_files(landing_dir, business_day, qty=1, hour=2, feeds=FEEDS):
    for feed in feeds:
        write_landing_file(landing_dir, feed, business_day, [{"qty": qty}], hour)


def table(spark, name, rows):
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS[name])


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats so results are comparable across engines."""
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def collect_rows(df, *columns):
    return to_multiset(df.select(*(columns or df.columns)).collect())


def read_published_sheets(out, business_day):
    """Return a day's published sheets by name, each as the concatenated text of its part files."""
    return {
        entry.sheet: b"".join(
            Path(part.removeprefix("file:")).read_bytes()
            for part in list_sheet_files(out, entry)
        ).decode()
        for entry in read_manifest(out, [business_day]).collect()
    }


def connect_duckdb(folder):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df, connection, statement):
    expected = connection.execute(statement)
    assert df.columns == [column[0] for column in expected.description]
    assert collect_rows(df) == to_multiset(expected.fetchall())


@contextmanager
def executed_plans(spark):
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""
    plans, job_description = [], uuid4().hex
    store = spark._jsparkSession.sharedState().statusStore()
    prior_executions = store.executionsList()
    first_id = (
        prior_executions.last().executionId() + 1 if prior_executions.nonEmpty() else 0
    )
    spark.sparkContext.setJobDescription(job_description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    for execution_id in range(
        first_id, store.executionsList().last().executionId() + 1
    ):
        execution = store.execution(execution_id)
        if execution.nonEmpty() and execution.get().description() == job_description:
            plans.append(execution.get().physicalPlanDescription())


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty(60_000)
    return context.statusStore().executorList(True).head().totalShuffleWrite()


@contextmanager
def settings(spark, overrides):
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
