"""Parse raw feed lines into typed rows and flag malformed lines with a rejection reason."""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    when,
)

from daybook.frames import materialize_control_table, union_all
from daybook.functions.encoding import decode_cp1252, decode_utf8, is_utf8
from daybook.functions.text import scrub, split_fields
from daybook.schemas import AMOUNT, DAY, INTEGER, LINES_PER_FILE, Feed

_NUMBER_PATTERNS = {INTEGER: r"\A[+-]?[0-9]+\z", AMOUNT: r"\A[+-]?[0-9]+(\.[0-9]+)?\z"}


class MalformedFeedError(ValueError):
    """Raised in strict mode when a line does not match its feed's layout."""


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's lines into typed columns, setting ``reason`` on malformed lines.

    Invalid bytes become U+FFFD, whitespace is preserved, and only empty fields are read as null.
    Empty lines are skipped, as is the leading byte order mark (BOM) of a file on the filesystem.
    """
    has_bom = (
        f"row_pos % {LINES_PER_FILE} = 1 AND row_pos div {LINES_PER_FILE} = file_id"
    )
    has_bom += f" AND startswith(raw_line, X'{BOM_UTF8.hex()}')"
    raw = expr(f"if({has_bom}, substring(raw_line, {len(BOM_UTF8) + 1}), raw_line)")
    fields = split_fields(decode_utf8(raw), feed.separator)
    cast_exprs = [
        f"try_cast(nullif({_text(feed, field)}, '') AS {feed.type_of(field)}) AS {field}"
        for field in feed.fields
    ]
    return (
        lines.filter((col("feed") == feed.name) & (octet_length(raw) > 0))
        # Use explode so the optimizer does not inline and repeat the split in every later check.
        .withColumn("fields", explode(array(fields)))
        .selectExpr("*", f"{_build_rejection_reason_sql(feed)} AS reason")
        .selectExpr(
            "row_pos",
            "file_id",
            "feed",
            DAY,
            "size(fields) AS field_count",
            "reason",
            "if(reason IS NULL, NULL, raw_line) AS raw_line",
            *cast_exprs,
        )
    )


def well_formed(parsed_df: DataFrame) -> DataFrame:
    """Return valid lines as typed rows with ``row_pos``, ``file_id`` and ``business_date``."""
    return parsed_df.filter("reason IS NULL").drop(
        "feed", "field_count", "reason", "raw_line"
    )


def select_malformed_lines(*parsed_dfs: DataFrame) -> DataFrame:
    """Return malformed lines with their raw bytes, ``field_count`` and ``reason``."""
    columns = ["row_pos", "file_id", "feed", DAY, "field_count", "reason", "raw_line"]
    return union_all(
        df.filter("reason IS NOT NULL").selectExpr(columns) for df in parsed_dfs
    )


def raise_if_malformed(malformed_lines: DataFrame) -> None:
    """Raise ``MalformedFeedError`` for the first malformed line, if any."""
    line = malformed_lines.orderBy("row_pos").first()
    if line is not None:
        raise MalformedFeedError(
            f"{line.reason} in file {line.file_id} at position {line.row_pos} "
            f"({line.feed} of {line[DAY]})"
        )


def _text(feed: Feed, field: str) -> str:
    return f"get(fields, {feed.fields.index(field)})"


def _build_rejection_reason_sql(feed: Feed) -> str:
    checks = {"field_count": f"size(fields) != {len(feed.fields)}"} | {
        reason: " OR ".join(f"({_is_invalid(feed, field)})" for field in fields)
        for reason, fields in feed.checks.items()
    }
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
        )
        + " END"
    )


def _is_invalid(feed: Feed, field: str) -> str:
    """Build a SQL predicate that matches invalid field values. Only amounts may be empty."""
    value_sql = _text(feed, field)
    data_type = feed.type_of(field)
    if data_type not in _NUMBER_PATTERNS:
        return f"{value_sql} = ''"
    pattern = _NUMBER_PATTERNS[data_type]
    invalid_number = f"{value_sql} NOT RLIKE r'{pattern}' OR try_cast({value_sql} AS {data_type}) IS NULL"
    return (
        f"{value_sql} != '' AND ({invalid_number})"
        if data_type == AMOUNT
        else invalid_number
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode each line's raw bytes into two text columns.

    ``fallback_text`` uses the file's detected ``encoding``: cp1252 if any of its lines is not
    ``valid_utf8``. ``replaced_text`` always uses UTF-8, with invalid bytes replaced.
    """
    raw = col("raw_line")
    cp1252_files = lines.filter(~is_utf8(raw)).select(
        "file_id", lit(True).alias("legacy")
    )
    flagged_lines = lines.join(
        broadcast(materialize_control_table(cp1252_files.distinct(), "files")),
        "file_id",
        "left",
    )
    is_cp1252 = col("legacy")
    return flagged_lines.select(
        *lines.columns,
        is_utf8(raw).alias("valid_utf8"),
        when(is_cp1252, "cp1252").otherwise("utf-8").alias("encoding"),
        when(is_cp1252, decode_cp1252(raw))
        .otherwise(raw.cast("string"))
        .alias("fallback_text"),
        decode_utf8(raw).alias("replaced_text"),
    )


def scrub_lines(lines: DataFrame) -> DataFrame:
    """Decode lines using their file's encoding and remove quotes, apostrophes and commas."""
    scrubbed = decode_lines(lines).withColumn("line_text", scrub("fallback_text"))
    removed_count = octet_length("fallback_text") - octet_length("line_text")
    return scrubbed.select(
        "row_pos",
        "file_id",
        DAY,
        "encoding",
        "line_text",
        removed_count.cast("bigint").alias("removed"),
    )
