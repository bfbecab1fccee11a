"""Predicates and sums with the feeds' null semantics: nulls never match and are summed as zero."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from daybook.schemas import TOTAL


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [lit(True)])


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    return any_of(text.startswith(prefix) for prefix in prefixes)


def first_matching_label(
    conditions: Mapping[str, Column], default: Column | str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none matches."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr if default is None else case_expr.otherwise(default)


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return zeroifnull(F.sum(value if condition is None else when(condition, value)))


def money_total(value: Column | str, condition: Column | None = None) -> Column:
    """Return ``total`` cast to the decimal type used for all reported amounts."""
    return total(value, condition).cast(TOTAL)
