"""Parsing and truncation of feed dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, substring_index, trunc, when

# Regexes for the supported posting date formats (M/d/yyyy, yyyy-MM-dd, yyyyMMdd, M/d/yy), each
# mapped to the replacement that normalizes it to year-month-day.
POSTING_DATE_FORMATS = {
    r"(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})": "$3-$1-$2",
    r"(?!0000)(\d{4})-(\d{2})-(\d{2})": "$1-$2-$3",
    r"(?!0000)(\d{4})(\d{2})(\d{2})": "$1-$2-$3",
    r"(\d{1,2})/(\d{1,2})/(\d{2})": "20$3-$1-$2",
}


def strip_time(pdate: Column | str) -> Column:
    """Remove the optional space-separated time from a posting date string."""
    return substring_index(pdate, " ", 1)


def parse_posting_date(pdate: Column | str) -> Column:
    """Parse a posting date. Unsupported formats and invalid dates return null, regardless of the
    session's time parser policy."""
    text = strip_time(pdate)
    candidates = [
        when(text.rlike(rf"\A{pattern}\z"), regexp_replace(text, pattern, replacement))
        for pattern, replacement in POSTING_DATE_FORMATS.items()
    ]
    return coalesce(*candidates).try_cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")
