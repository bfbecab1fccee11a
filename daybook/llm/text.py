"""Shared text and URL helpers based on built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract,
    replace,
    size,
    split,
    transform,
    translate,
)

from daybook.frames import unique_column_name

# ASCII whitespace characters other than the space.
_OTHER_SPACES = "\t\n\v\f\r"

# Captures the host and path after a URL's first "://".
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def coerce_to_text(column: str = "text") -> Column:
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace and drop empty tokens. A one-character delimiter avoids a regex."""
    for char in _OTHER_SPACES:
        text = replace(text, lit(char), lit(" "))
    return array_remove(split(text, " "), "")


def word_count(text: Column) -> Column:
    return size(split_on_whitespace(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the lowercased host, including any port or username; empty if there is no ``://``."""
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    return regexp_extract(url, _HOST_AND_PATH, 2)


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Check fold membership by CRC-32 of the ``doc_id`` string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any of the same name."""
    struct_col = unique_column_name("fields", df)
    # A generator blocks predicate pushdown, which would re-evaluate the struct in later filters.
    df = df.withColumn(struct_col, explode(array(struct)))
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
