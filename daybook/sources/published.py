"""List, read and verify the files published to an output folder."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, try_sum

from daybook.filesystem import Location
from daybook.frames import collect_bounded, filter_by_days, union_all
from daybook.functions.text import CSV_DIALECT
from daybook.schemas import DAY
from daybook.sinks.files import MANIFEST
from daybook.sinks.folder import OutputFolder

_EXPECTED_COLUMNS = ("has_header", "row_count", "qty_total")
_ACTUAL_COLUMNS = ("headers", "rows_found", "qty_found", "misshapen_rows")
# Holds the raw text of a record with too few or too many fields.
_CORRUPT_RECORD_COLUMN = "misshapen_record"


def read_manifest(out: OutputFolder, days: Sequence[date] | None = None) -> DataFrame:
    """Return one row per published day and sheet, with its layout, control totals and folder."""
    return filter_by_days(out.read(MANIFEST), days)


def list_sheet_files(out: OutputFolder, entry: Row) -> list[str]:
    """List the part files of a manifest entry, sorted by part number."""
    folder = _folder(out, entry)
    parts = [
        name for name in Location(out.spark, folder).names() if name.startswith("part-")
    ]
    return [
        f"{folder}/{name}"
        for name in sorted(parts, key=lambda name: int(name.split("-")[1]))
    ]


def read_sheet(
    out: OutputFolder, sheet: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read a published sheet as string columns named after its headers, plus the day column."""
    entries = collect_bounded(
        read_manifest(out, days).filter(col("sheet") == sheet), "files"
    )
    if not entries:
        raise FileNotFoundError(f"No sheet {sheet} has been published in {out.root}")
    layout = entries[0]
    files = [list_sheet_files(out, entry) for entry in entries]
    df = _read(out, layout, [parts[0] for parts in files], layout.has_header)
    remaining_parts = [path for parts in files for path in parts[1:]]
    if remaining_parts:
        df = df.unionByName(_read(out, layout, remaining_parts))
    return df.select(DAY, *_parse_headers(layout))


def verify_files(out: OutputFolder, days: Sequence[date] | None = None) -> DataFrame:
    """Reconcile each published sheet against its manifest entry.

    ``agrees`` is true when the header, row count and total quantity match the manifest and every
    row has the expected number of fields.
    """
    manifest = read_manifest(out, days)
    entries_by_layout: dict[tuple, list[Row]] = defaultdict(list)
    for entry in collect_bounded(manifest, "files"):
        if Location(out.spark, _folder(out, entry)).exists():
            entries_by_layout[
                entry.header_line, entry.has_header, entry.qty_column
            ].append(entry)
    actual_dfs = [
        _validate_records(out, entries) for entries in entries_by_layout.values()
    ]
    zero_metrics = dict.fromkeys(_ACTUAL_COLUMNS, lit(0))
    expected_df = manifest.select(DAY, "sheet", *_EXPECTED_COLUMNS).withColumns(
        zero_metrics
    )
    comparison_df = (
        union_all([expected_df, *actual_dfs])
        .groupBy(DAY, "sheet")
        .agg(
            *(F.max(c).alias(c) for c in _EXPECTED_COLUMNS),
            *(try_sum(c).alias(c) for c in _ACTUAL_COLUMNS),
        )
        .selectExpr(
            DAY,
            "sheet",
            "row_count",
            "rows_found",
            "qty_total",
            "qty_found",
            "headers = int(has_header) AS header_ok",
            "misshapen_rows",
        )
    )
    totals_match = "rows_found = row_count AND qty_found <=> qty_total"
    return comparison_df.selectExpr(
        "*", f"header_ok AND misshapen_rows = 0 AND {totals_match} AS agrees"
    )


def _validate_records(out: OutputFolder, entries: Sequence[Row]) -> DataFrame:
    """Compute per-record validation metrics for files that share a layout."""
    layout = entries[0]
    records = _read(out, layout, [_folder(out, entry) for entry in entries])
    fields = [records[f"`{header}`"] for header in _parse_headers(layout)]
    is_header = concat_ws(layout.separator, *fields) == layout.header_line
    if _is_plain_text(layout) and not layout.has_header:
        is_header = lit(False)
    quantity = lit(0) if layout.qty_column is None else fields[layout.qty_column]
    metrics = (is_header, ~is_header, quantity, isnotnull(_CORRUPT_RECORD_COLUMN))
    counts = (
        value.try_cast("bigint").alias(name)
        for name, value in zip(_ACTUAL_COLUMNS, metrics)
    )
    return records.select(DAY, "sheet", *counts)


def unused_paths(out: OutputFolder) -> list[str]:
    """List unreferenced paths that a retention job can delete between runs."""
    snapshot = out.contents()
    active_releases = set()
    if snapshot.has(MANIFEST):
        releases = (
            snapshot.read(MANIFEST).selectExpr("split_part(path, '/', 2)").distinct()
        )
        active_releases = {row[0] for row in collect_bounded(releases, "releases")}
    release_dirs = Location(out.spark, f"{out.root}/files").names()
    orphaned = [
        f"{out.root}/files/{name}"
        for name in release_dirs
        if name not in active_releases
    ]
    return orphaned + snapshot.unused_paths()


def _folder(out: OutputFolder, entry: Row) -> str:
    return f"{out.root}/{entry.path}"


def _parse_headers(entry: Row) -> list[str]:
    return entry.header_line.split(entry.separator)


def _is_plain_text(entry: Row) -> bool:
    return entry.column_count == 1


def _read(
    out: OutputFolder, layout: Row, paths: list[str], skip_header: bool = False
) -> DataFrame:
    fields = ", ".join(f"`{header}` string" for header in _parse_headers(layout))
    schema = f"{fields}, release string, {DAY} date, sheet string"
    reader = out.spark.read.options(basePath=f"{out.root}/files", lineSep="\n")
    if _is_plain_text(layout) and not skip_header:
        return (
            reader.schema(schema)
            .text(paths)
            .withColumn(_CORRUPT_RECORD_COLUMN, lit(None))
        )
    dialect = {
        "sep": layout.separator,
        "header": skip_header,
        "multiLine": True,
        **CSV_DIALECT,
    }
    # Disable column pruning so the parser also counts fields that the query does not select.
    strict_options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "columnPruning": False,
    }
    return (
        reader.schema(f"{schema}, {_CORRUPT_RECORD_COLUMN} string")
        .options(**dialect, **strict_options)
        .csv(paths)
    )
