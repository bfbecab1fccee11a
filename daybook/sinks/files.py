"""Write delimited files partitioned by business date and sheet, along with their manifest.

    <root>/files/release=<id>/business_date=<day>/sheet=<name>/part-*

Each sheet is written as one part file, or several on high-volume days. Concatenating the parts in
name order produces the complete file: a single header followed by the sorted rows. A file is
considered published only while a current row of the ``manifest`` table references it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from daybook.concurrency import run_concurrently
from daybook.filesystem import NO_CHECKSUM_FILES, Location
from daybook.frames import collect_bounded, create_local_dataframe
from daybook.functions.text import join_fields
from daybook.operators.sheets import (
    Bundle,
    Sheet,
    get_sheets_with_data,
    render_sheet_lines,
    compute_sheet_totals,
)
from daybook.operators.skew import get_skew_threshold
from daybook.schemas import DAY
from daybook.sinks.folder import Release

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    f"{DAY} date, bundle string, sheet string, sheet_position int, header_line string, "
    "column_count int, row_count bigint, qty_total bigint, separator string, has_header boolean, "
    "path string, qty_column int"
)

_ROWS_PER_TASK = 2_000_000
_FILE_KEY = [DAY, "sheet"]
# Headers sort first because their sort keys are null; the line text is the tiebreaker.
_LINE_ORDER = [*_FILE_KEY, "major", "minor", "line"]


def publish_bundles(
    release: Release, bundles: Sequence[Bundle], days: Sequence[date] | DataFrame
) -> DataFrame:
    """Write the bundles for ``days``, replacing earlier versions, and return their manifest.

    All sheets are output in a single write, and their rows must fall within ``days``. If ``days``
    is a feed DataFrame, its dates are collected in the same job as the control totals.
    """
    sheets = get_sheets_with_data(bundles)
    if isinstance(days, DataFrame):
        totals = _collect_control_totals([*sheets, Sheet("", {}, days)])
        days = sorted({day for day, _ in totals})
    else:
        totals = _collect_control_totals(sheets)
    entries = list(_build_manifest_entries(release, bundles, days, totals))
    manifest = create_local_dataframe(release.spark, entries, MANIFEST_SCHEMA)
    partitions = [(bundle.name, day) for bundle in bundles for day in days]
    run_concurrently(
        release.spark,
        lambda: _write_files(release, sheets, entries),
        lambda: release.replace(MANIFEST, manifest, partitions, key=("bundle", DAY)),
    )
    return manifest


def _render_line(sheet: Sheet) -> Column:
    """Render a row as delimited text. Single-field sheets are preformatted and written as is."""
    cells = sheet.cells()
    return expr(cells[0]) if len(cells) == 1 else join_fields(cells, sheet.separator)


def _collect_control_totals(
    sheets: Sequence[Sheet],
) -> dict[tuple[date, str], tuple[int, int]]:
    totals = collect_bounded(compute_sheet_totals(sheets), "files") if sheets else []
    return {
        (day, sheet): (row_count, qty_total)
        for day, sheet, row_count, qty_total in totals
    }


def _write_files(
    release: Release, sheets: Sequence[Sheet], entries: Sequence[Row]
) -> None:
    if not entries:
        return
    header_entries = [entry for entry in entries if entry.has_header]
    lines = create_local_dataframe(
        release.spark,
        [
            (entry[DAY], entry.sheet, None, None, entry.header_line)
            for entry in header_entries
        ],
        f"{DAY} date, sheet string, major bigint, minor bigint, line string",
    )
    if sheets:
        lines = lines.unionByName(render_sheet_lines(sheets, _render_line))
    with _repartition_for_write(lines, entries) as repartitioned:
        sorted_lines = repartitioned.sortWithinPartitions(_LINE_ORDER).select(
            *_FILE_KEY, "line"
        )
        writer = sorted_lines.write.options(**NO_CHECKSUM_FILES).partitionBy(_FILE_KEY)
        writer.text(f"{release.root}/files/release={release.id}")
    for entry in entries:
        if not entry.has_header and not entry.row_count:
            Location(
                release.spark, f"{release.root}/{entry.path}/part-00000-empty.txt"
            ).create()


def _build_manifest_entries(
    release: Release,
    bundles: Sequence[Bundle],
    days: Sequence[date],
    totals: dict[tuple[date, str], tuple[int, int]],
) -> Iterator[Row]:
    for bundle in bundles:
        for position, sheet in enumerate(bundle.sheets, start=1):
            for day in days:
                row_count, qty_total = totals.get((day, sheet.name), (0, 0))
                if row_count or not bundle.skip_empty_days:
                    yield Row(
                        business_date=day,
                        bundle=bundle.name,
                        sheet=sheet.name,
                        sheet_position=position,
                        header_line=sheet.header_line,
                        column_count=len(sheet.fields),
                        row_count=row_count,
                        qty_total=qty_total,
                        separator=sheet.separator,
                        has_header=sheet.has_header,
                        path=f"files/release={release.id}/{DAY}={day}/sheet={sheet.name}",
                        qty_column=sheet.quantity_column,
                    )


@contextmanager
def _repartition_for_write(
    lines: DataFrame, entries: Sequence[Row]
) -> Iterator[DataFrame]:
    """Hash-partition lines by day, or range-partition if any day exceeds the skew threshold."""
    daily_counts: Counter[date] = Counter()
    for entry in entries:
        daily_counts[entry[DAY]] += entry.row_count
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, daily_counts.total() // _ROWS_PER_TASK)
    if max(daily_counts.values()) <= get_skew_threshold(
        lines.sparkSession, daily_counts.total()
    ):
        yield lines.repartition(num_partitions, DAY)
        return
    try:
        # Range partitioning needs a sampling pass; persist the lines to avoid rendering them twice.
        yield lines.persist(StorageLevel.DISK_ONLY).repartitionByRange(
            num_partitions, *_LINE_ORDER
        )
    finally:
        lines.unpersist()
