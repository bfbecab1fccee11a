"""Parse delimited lines and format values for the accounting import."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    to_csv,
    transform,
    translate,
    when,
)

# Escape quotes by doubling, preserve whitespace, and write nulls and empty strings as empty fields.
CSV_DIALECT = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Characters removed by ``scrub``: double quote, apostrophe and comma.
SCRUBBED_CHARACTERS = "\"',"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def split_fields(line: Column, separator: str) -> Column:
    """Split a delimited line into an array of fields.

    A field fully enclosed in double quotes is unquoted and may contain separators and escaped
    (doubled) quotes. Any other quote is treated as a literal character.
    """
    escaped_sep = rf"\x{ord(separator):02x}"
    field = rf"{escaped_sep}({_QUOTED_FIELD}(?={escaped_sep}|\z)|[^{escaped_sep}]*+)"
    raw_fields = regexp_extract_all(concat(lit(separator), line), lit(field), 1)
    simple_split = split(line, f"\\{separator}")
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        simple_split
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD}\z")
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def join_fields(fields: Sequence[str], separator: str) -> Column:
    """Build a delimited line from SQL expressions, quoting fields where needed."""
    return to_csv(
        F.expr(f"struct({', '.join(fields)})"), {"sep": separator, **CSV_DIALECT}
    )


def upload_format_sql(expr: str, data_type: str) -> str:
    """Return SQL to format a value for upload, e.g. ``-5``, ``12.5``, ``100.0`` or ``3/9/2025``."""
    if data_type == "date":
        return f"date_format({expr}, 'M/d/yyyy')"
    if data_type.startswith("decimal") and not data_type.endswith(",0)"):
        # The space is an end-of-string sentinel, used to turn a trailing "." into ".0".
        return (
            f"rtrim(replace(trim(TRAILING '0' FROM string({expr})) || ' ', '. ', '.0'))"
        )
    return f"string({expr})"


def scrub(text: Column | str) -> Column:
    return regexp_replace(text, f"[{SCRUBBED_CHARACTERS}]", "")


def ascii_upper(text: Column | str) -> Column:
    """Uppercase a-z only, leaving non-ASCII letters such as the long s unchanged."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return translate(text, letters, letters.upper())
