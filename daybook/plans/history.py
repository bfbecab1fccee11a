"""Idempotent jobs that incrementally update the history tables by day."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from daybook.analytics.sketches import (
    build_daily_reach_sketches,
    build_monthly_reach_sketches,
)
from daybook.concurrency import run_concurrently
from daybook.frames import (
    Days,
    collect_business_days,
    collect_bounded,
    collect_control_days,
    create_local_dataframe,
    filter_by_days,
)
from daybook.operators.checks import ERROR, FINDING_SCHEMA
from daybook.operators.stock import (
    POSITION_KEY,
    get_daily_positions,
    with_snapshot_numbers,
)
from daybook.plans.intake import read_feed
from daybook.schemas import DAY, ORDERS
from daybook.sinks.findings import record_findings
from daybook.sinks.folder import (
    FolderSnapshot,
    OutputFolder,
    Release,
    repartition_by_folder,
)
from daybook.sources.landing import Landing
from daybook.sources.lookups import Lookups
from daybook.workspace import scratch_scope

ORDER_HISTORY = "order_history"
LINE_VERSIONS = "line_versions"
LINE_LEDGER = "line_ledger"
STOCK_HISTORY = "stock_history"
DAILY_REACH = "daily_reach"
REACH_SUMMARIES = "reach_summaries"

_LINE_VERSION_COLUMNS = ["row_pos", "ordnum", "billto", "isbn", "qty", "ext"]


def backfill(
    merge_fn: Callable[[DataFrame, OutputFolder, Days], None],
    df: DataFrame,
    out: OutputFolder,
    num_batches: int,
) -> None:
    """Merge history in batches of days, oldest first, so a failure loses at most one batch."""
    days = collect_business_days(df)
    batch_size = max(math.ceil(len(days) / num_batches), 1)
    for start in range(0, max(len(days), 1), batch_size):
        with scratch_scope(out.spark):
            merge_fn(df, out, days[start : start + batch_size])


def store_order_history(
    orders: DataFrame, out: OutputFolder, days: Days = None, origin: str = "history"
) -> None:
    """Overwrite the order history partitions for ``days`` (default: all days in ``orders``)."""
    columns = [lit(origin).alias("origin"), "row_pos", DAY, *ORDERS.fields]
    history_df = filter_by_days(orders, days).select(columns)
    days = collect_business_days(orders) if days is None else days
    with out.release() as release:
        release.replace(
            ORDER_HISTORY, repartition_by_folder(history_df, DAY), days, folders=[DAY]
        )


def load_landed_orders(landing: Landing, out: OutputFolder, days: Days = None) -> None:
    """Overwrite the order history for each delivered day, even if it has no valid lines."""
    landing = landing.for_run(out, days)
    delivered_days = collect_control_days(landing.chosen(ORDERS))
    store_order_history(read_feed(landing, ORDERS, out), out, delivered_days, "landed")


def merge_line_ledger(orders: DataFrame, out: OutputFolder, days: Days = None) -> None:
    """Merge whole days, in any order, into the ledger of each ``linekey``'s latest version.

    Each merge writes the versions for its days without reading existing history. Reprocessing a
    day overwrites its versions, so corrections take effect and identical input changes nothing.
    """
    orders = filter_by_days(orders, days)
    days = collect_business_days(orders)
    versions_df = orders.dropna(subset="linekey").selectExpr(
        DAY,
        "linekey",
        *_LINE_VERSION_COLUMNS,
        f"{DAY} AS first_seen",
        f"{DAY} AS last_seen",
        "1L AS deliveries",
        "false AS corrected",
    )
    with out.release() as release:
        release.replace(LINE_VERSIONS, _get_latest_versions(versions_df, DAY), days)
        if not set(map(str, days)).isdisjoint(release.notes.get(LINE_LEDGER, ())):
            del release.notes[LINE_LEDGER]


def compact_line_ledger(out: OutputFolder) -> None:
    """Materialize the current ledger, so readers only need to apply days merged afterwards.

    If a compacted day is reprocessed, readers fall back to the versions until the next compaction.
    """
    with out.release() as release:
        release.overwrite(LINE_LEDGER, _build_ledger(release))
        release.notes[LINE_LEDGER] = list(map(str, release.days(LINE_VERSIONS)))


def read_line_ledger(out: OutputFolder) -> DataFrame:
    """Return one row per ``linekey``; ``corrected`` flags quantity changes between deliveries."""
    return _build_ledger(out.contents())


def _build_ledger(snapshot: FolderSnapshot) -> DataFrame:
    compacted_days = set(snapshot.notes.get(LINE_LEDGER, ()))
    pending_days = [
        day for day in snapshot.days(LINE_VERSIONS) if str(day) not in compacted_days
    ]
    versions_df = snapshot.read(LINE_VERSIONS, pending_days).drop(DAY)
    if not compacted_days:
        return _get_latest_versions(versions_df)
    ledger_df = snapshot.read(LINE_LEDGER)
    matched_df = ledger_df.join(versions_df, "linekey", "left_semi")
    unmatched_df = ledger_df.join(versions_df, "linekey", "left_anti")
    return unmatched_df.unionByName(
        _get_latest_versions(matched_df.unionByName(versions_df))
    )


def _get_latest_versions(versions_df: DataFrame, *group_cols: str) -> DataFrame:
    merged_df = versions_df.groupBy(*group_cols, "linekey").agg(
        F.max(struct("last_seen", *_LINE_VERSION_COLUMNS)).alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.sum("deliveries").alias("deliveries"),
        (bool_or("corrected") | (F.min("qty") != F.max("qty"))).alias("corrected"),
    )
    latest_cols = (f"latest.{column}" for column in _LINE_VERSION_COLUMNS)
    return merged_df.select(
        *group_cols,
        "linekey",
        *latest_cols,
        "first_seen",
        "latest.last_seen",
        "deliveries",
        "corrected",
    )


def merge_stock_history(stock: DataFrame, out: OutputFolder, days: Days = None) -> None:
    """Merge newer snapshots into the SCD Type 2 stock history.

    Only open intervals are read and rewritten; closed intervals are immutable. A new day older
    than the latest merged day therefore raises ``ValueError``, and a merged day redelivered with
    different stock records an error finding. The history must then be rebuilt.
    """
    with out.release() as release:
        latest_day = max(release.notes.get(STOCK_HISTORY, []), default="")
        days = _register_new_snapshots(release, filter_by_days(stock, days))
        if days and days[0].isoformat() < latest_day:
            raise ValueError(
                f"Snapshot {days[0]} is older than {latest_day}, which is already merged"
            )
        positions_df = get_daily_positions(
            filter_by_days(stock, days).dropna(subset=POSITION_KEY)
        )
        intervals_df = with_snapshot_numbers(positions_df, days).selectExpr(
            *POSITION_KEY,
            "qty",
            "snapshot_no",
            f"{DAY} AS valid_from",
            "next_snapshot AS valid_to",
            "1L AS snapshot_count",
        )
        if release.has(STOCK_HISTORY):
            first_new_day = lit(min(days, default=None)).cast("date")
            open_df = release.read(STOCK_HISTORY, ["open"]).drop("state")
            open_df = open_df.withColumns(
                {"snapshot_no": lit(-1), "valid_to": first_new_day}
            )
            intervals_df = intervals_df.unionByName(open_df)
        release.withdraw(STOCK_HISTORY, ["open"])
        release.append(
            STOCK_HISTORY,
            _merge_consecutive_intervals(intervals_df),
            ["open", "closed"],
            ["state"],
            ["state"],
        )


def _register_new_snapshots(release: Release, stock: DataFrame) -> list[date]:
    """Return the days not yet in the history. They are marked as merged when the release commits."""
    checksum_expr = F.sum(xxhash64(*POSITION_KEY, "qty").cast("decimal(38, 0)")).cast(
        "string"
    )
    incoming_checksums = dict(
        collect_bounded(stock.groupBy(DAY).agg(checksum_expr), "business days")
    )
    merged_checksums = release.notes.get(STOCK_HISTORY, {})
    mismatches = [
        (day, ERROR, STOCK_HISTORY, "The snapshot differs from the one that was merged")
        for day, checksum in incoming_checksums.items()
        if merged_checksums.get(str(day), checksum) != checksum
    ]
    findings = {
        "changed_snapshots": create_local_dataframe(
            release.spark, mismatches, FINDING_SCHEMA
        )
    }
    record_findings(release, findings, list(incoming_checksums))
    release.notes[STOCK_HISTORY] = {
        str(day): checksum for day, checksum in incoming_checksums.items()
    } | merged_checksums
    return sorted(day for day in incoming_checksums if str(day) not in merged_checksums)


def _merge_consecutive_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge consecutive intervals with the same quantity (gaps and islands).

    ``snapshot_no`` minus the row number is constant within each run.
    """
    window = Window.partitionBy(*POSITION_KEY, "qty").orderBy("snapshot_no")
    return (
        intervals_df.withColumn("run", col("snapshot_no") - row_number().over(window))
        .groupBy(*POSITION_KEY, "qty", "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "snapshot_no").alias("valid_to"),
            F.sum("snapshot_count").alias("snapshot_count"),
        )
        .drop("run")
        .withColumn("state", when(col("valid_to").isNull(), "open").otherwise("closed"))
    )


def read_stock_history(out: OutputFolder) -> DataFrame:
    """Return one row per interval; ``valid_to`` is the next snapshot date, or null if still open."""
    return out.read(STOCK_HISTORY).select(
        *POSITION_KEY, "valid_from", "valid_to", "qty", "snapshot_count"
    )


def store_reach_summaries(orders: DataFrame, out: OutputFolder) -> DataFrame:
    """Upsert the days in ``orders`` into the monthly summaries and return all stored months.

    A day cannot be removed from a sketch, so affected months are rebuilt from stored daily sketches.
    """
    days = collect_business_days(orders)
    months = {f"{day:%Y-%m}" for day in days}
    with out.release() as release:
        release.replace(DAILY_REACH, build_daily_reach_sketches(orders), days)
        days_in_months = [
            day for day in release.days(DAILY_REACH) if f"{day:%Y-%m}" in months
        ]
        monthly_df = build_monthly_reach_sketches(
            release.read(DAILY_REACH, days_in_months)
        )
        release.replace(REACH_SUMMARIES, monthly_df, list(months), ["month"], ["month"])
    return out.read(REACH_SUMMARIES)


def snapshot_lookups(lookups: Lookups, out: OutputFolder) -> Lookups:
    """Snapshot the lookup tables in one release, so a run and its retries read the same rows."""
    tables = lookups.present()
    with out.release() as release:
        run_concurrently(
            out.spark, *(partial(release.overwrite, *table) for table in tables.items())
        )
        return Lookups(**{name: release.read(name) for name in tables})
