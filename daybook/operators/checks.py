"""Data quality checks that run before posting, and the findings they produce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    date_add,
    date_format,
    explode,
    format_string,
    lit,
    octet_length,
    split_part,
    when,
    zeroifnull,
)

from daybook.frames import create_local_dataframe, union_all
from daybook.functions.logic import first_matching_label, total
from daybook.operators.reports import REPORTS, ReportFlags
from daybook.operators.running import get_top_n_per_group
from daybook.schemas import DAY, FEEDS

ERROR = "error"
WARNING = "warning"

DATE_SAMPLE_LINES = 10

FINDING_SCHEMA = f"{DAY} date, severity string, subject string, message string"

# Join key expression and value column for each lookup table.
LOOKUP_KEYS_AND_VALUES = {
    "account_crossref": ("billto", "ssacct"),
    "item_master": ("trim(itemno)", "item_desc"),
    "on_hand": ("isbn", "ingoh"),
    "report_flags": ("reportname", "data_flag"),
}


def _build_findings(
    df: DataFrame, severity: Column | str, subject_col: str, message: Column
) -> DataFrame:
    return df.select(DAY, lit(severity), subject_col, message).toDF(
        DAY, "severity", "subject", "message"
    )


def with_file_sizes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each file's ``line_count`` and ``byte_count``, excluding line terminators."""
    sizes = lines.groupBy("file_id").agg(
        count("*").alias("line_count"),
        F.sum(octet_length("raw_line")).alias("byte_count"),
    )
    return files.join(sizes, "file_id", "left").fillna(0, ["line_count", "byte_count"])


def count_daily_volumes(
    orders: DataFrame, movements: DataFrame, stock: DataFrame
) -> DataFrame:
    """Return the ``line_count`` per day and loaded feed, omitting days with no rows."""
    tagged = union_all(
        df.select(DAY, lit(feed.name).alias("feed"))
        for feed, df in zip(FEEDS, (orders, movements, stock))
    )
    return tagged.groupBy(DAY, "feed").agg(count("*").alias("line_count"))


def build_expected_feeds(days: DataFrame) -> DataFrame:
    """Return one row per day and expected feed."""
    return days.select(DAY, explode(lit([feed.name for feed in FEEDS])).alias("feed"))


def required_feeds(days: DataFrame, received: DataFrame) -> DataFrame:
    """Return the status (``missing``, ``empty`` or ``ok``) of each feed per day.

    ``received`` has one row with a ``line_count`` per day and received feed. A day is ready
    when all three of its feeds are ok.
    """
    line_count = col("line_count")
    status = first_matching_label(
        {"missing": line_count.isNull(), "empty": line_count == 0}, "ok"
    )
    return (
        build_expected_feeds(days)
        .join(received, [DAY, "feed"], "left")
        .withColumns({"status": status, "line_count": zeroifnull(line_count)})
        .withColumn(
            "day_ready", bool_and(col("status") == "ok").over(Window.partitionBy(DAY))
        )
    )


def build_required_feed_findings(feed_statuses: DataFrame) -> DataFrame:
    """Return an error for each missing or empty feed."""
    message = format_string("The %s feed is %s", "feed", "status")
    return _build_findings(
        feed_statuses.filter("status != 'ok'"), ERROR, "feed", message
    )


def feed_dates(
    files: DataFrame, lines: DataFrame, sample_size: int = DATE_SAMPLE_LINES
) -> DataFrame:
    """Count the lines in each comma-separated file whose second field is not the run date.

    ``warning`` is based only on the first ``sample_size`` lines, because late-arriving rows
    further down the file are expected to have older dates.
    """
    line_date = split_part(col("raw_line").cast("string"), lit(","), lit(2))
    is_mismatch = line_date != date_format(date_add(DAY, 1), "yyyyMMdd")
    flagged_lines = lines.filter(octet_length("raw_line") > 0).select(
        "file_id", "row_pos", is_mismatch.alias("stale")
    )
    file_counts = flagged_lines.groupBy("file_id").agg(
        count_if("stale").alias("file_mismatches")
    )
    sample_counts = (
        get_top_n_per_group(flagged_lines, ["file_id"], ["row_pos"], sample_size)
        .groupBy("file_id")
        .agg(
            count("*").alias("sample_lines"),
            count_if("stale").alias("sample_mismatches"),
        )
    )
    count_cols = ["sample_lines", "sample_mismatches", "file_mismatches"]
    file_stats = files.join(
        sample_counts.join(file_counts, "file_id"), "file_id", "left"
    ).fillna(0, count_cols)
    warning = (col("sample_mismatches") > 0).alias("warning")
    return file_stats.select(DAY, "feed", "file_id", "file_name", *count_cols, warning)


def build_feed_date_findings(mismatch_counts: DataFrame) -> DataFrame:
    """Return a warning for each file with date mismatches in its sampled lines."""
    message = format_string(
        "%d of the first %d lines of %s carry another date than the run date",
        "sample_mismatches",
        "sample_lines",
        "file_name",
    )
    return _build_findings(mismatch_counts.filter("warning"), WARNING, "feed", message)


def build_malformed_findings(rejected: DataFrame, files: DataFrame) -> DataFrame:
    """Return one error per file in ``files`` and line rejection reason."""
    reason_counts = rejected.groupBy("file_id", "reason").count().join(files, "file_id")
    message = format_string(
        "Malformed lines in %s: %d with %s", "file_name", "count", "reason"
    )
    return _build_findings(reason_counts, ERROR, "feed", message)


def get_report_flag_status(
    days: Sequence[date], flags: ReportFlags, row_counts: DataFrame
) -> DataFrame:
    """Validate the report flags against each report's daily ``row_count`` in ``row_counts``.

    It is an error if a flagged report is empty or if no report is flagged. The latter is
    represented by a row with an empty report name.
    """
    name = col("report_name")
    report_names = [*REPORTS] if flags.any_flagged else [*REPORTS, ""]
    names_df = create_local_dataframe(
        row_counts.sparkSession, zip(report_names), "report_name string"
    )
    is_flagged = name.isin(flags.reports)
    has_rows = col("row_count") > 0
    status_conditions = {
        "none_flagged": name == "",
        "unknown": ~name.isin(*REPORTS),
        "ok": is_flagged & has_rows,
        "flagged_empty": is_flagged,
        "unflagged_rows": has_rows,
    }
    return (
        names_df.union(flags.names.filter(~name.isin(*REPORTS)))
        .select(explode(lit(list(days)).cast("array<date>")).alias(DAY), name)
        .join(row_counts, [DAY, "report_name"], "left")
        .fillna(0, ["row_count"])
        .withColumn(
            "status", first_matching_label(status_conditions, "unflagged_empty")
        )
        .withColumn("is_error", col("status").isin("flagged_empty", "none_flagged"))
    )


def build_report_flag_findings(flag_statuses: DataFrame) -> DataFrame:
    """Return errors for empty flagged reports or no flags, and warnings for unknown names."""
    status = col("status")
    message = first_matching_label(
        {
            "No report is flagged": status == "none_flagged",
            "The report is flagged but has no rows": status == "flagged_empty",
            "The flagged name is not a known report": status == "unknown",
        }
    )
    severity = when(col("is_error"), ERROR).otherwise(WARNING)
    return _build_findings(
        flag_statuses.filter(message.isNotNull()), severity, "report_name", message
    )


def profile_lookup_keys(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each lookup table for nulls, duplicate keys and keys with conflicting values."""
    return union_all(_profile_keys(name, table) for name, table in lookups.items())


def _profile_keys(name: str, table: DataFrame) -> DataFrame:
    key, value = LOOKUP_KEYS_AND_VALUES[name]
    pair_counts = (
        table.selectExpr(f"{key} AS key", f"{value} AS value")
        .groupBy("key", "value")
        .count()
    )
    key_stats = pair_counts.groupBy("key").agg(
        total("count").alias("rows"),
        total("count", col("value").isNull()).alias("blank_rows"),
        count("*").alias("values"),
    )
    has_key = col("key").isNotNull()
    return key_stats.agg(
        lit(name).alias("lookup_name"),
        total("rows").alias("row_count"),
        total("rows", ~has_key).alias("null_keys"),
        total("blank_rows").alias("null_values"),
        count("key").alias("distinct_keys"),
        count_if(has_key & (col("rows") > 1)).alias("repeated_keys"),
        count_if(has_key & (col("values") > 1)).alias("conflicting_keys"),
    )
