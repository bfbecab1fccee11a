"""Normalize and validate item codes, which arrive as numbers, strings or padded strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    regexp_replace,
    rpad,
    sequence,
    when,
)

# Width of an item number in the ledger's catalogue and in the reports.
ITEM_NUMBER_WIDTH = 24


def pad_item_number(code: Column | str) -> Column:
    """Right-pad a code with spaces, or truncate it, to the catalogue's item number width."""
    return rpad(code, ITEM_NUMBER_WIDTH, " ")


def ean_digits(ean: str) -> Column:
    """Cast the movement feed's numeric item code to a string."""
    return col(ean).cast("string")


def strip_leading_zeros(code: Column | str) -> Column:
    """Strip leading zeros so that a string code can be compared with ``ean_digits``."""
    return regexp_replace(code, "^0+", "")


def has_valid_check_digit(code: Column) -> Column:
    """Validate an EAN-13 code: 13 digits whose sum, weighted 1, 3, 1, ..., is a multiple of 10."""
    weighted_sum = aggregate(
        sequence(lit(1), lit(13)),
        lit(0),
        lambda acc, pos: acc + code.substr(pos, lit(1)).cast("int") * (3 - pos % 2 * 2),
    )
    return when(code.rlike(r"\A[0-9]{13}\z"), weighted_sum % 10 == 0).otherwise(False)
