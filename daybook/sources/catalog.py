"""Classify landed files by feed and business date, and select the latest delivery of each.

The date in a file name is one day after the business date it covers.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_sub,
    datediff,
    desc,
    least,
    regexp_extract,
    row_number,
    struct,
    to_date,
    when,
)

from daybook.frames import Days
from daybook.functions.logic import first_matching_label
from daybook.schemas import DAY, MOVEMENTS, ORDERS, STOCK

# File name patterns for each feed: a regex and a glob with strftime placeholders.
FILE_NAMES = {
    ORDERS.name: (r"TransactionFile[0-9]{8}\.txt", "TransactionFile%Y%m%d.txt"),
    MOVEMENTS.name: (r"[0-9]{4}.{4}\.CDT", "%m%d????.CDT"),
    STOCK.name: (r"[0-9]{4}.{4}\.CDP", "%m%d????.CDP"),
}


def get_expected_file_glob(feed: str, day: date) -> str:
    """Return the glob pattern for fetching a feed's file for the given business date."""
    if feed not in FILE_NAMES:
        raise ValueError(
            f"Unknown feed {feed!r}; expected one of {', '.join(FILE_NAMES)}"
        )
    _, glob_template = FILE_NAMES[feed]
    return (day + timedelta(days=1)).strftime(glob_template)


def build_file_glob(days: Days) -> str:
    """Build a glob pattern that matches all files for ``days``, and possibly a few others."""
    if days is None:
        return "*"
    date_stamps = sorted({f"{day + timedelta(days=1):%m%d}" for day in days})
    return "{" + ",".join(f"{stamp}*,*{stamp}.*" for stamp in date_stamps) + "}"


def catalog_files(files: DataFrame) -> DataFrame:
    """Add ``feed``, ``business_date``, ``delivery_rank`` and ``chosen`` to a file listing.

    ``deliveries`` counts the files per business date and feed. The most recently modified one is
    ranked 1 and chosen, even if empty; ties go to the lowest ``file_id``. Files with unrecognized
    names or invalid dates get a null ``feed``.
    """
    name = col("file_name")
    feed = first_matching_label(
        {
            feed: name.rlike(rf"(?is)\A{pattern}\z")
            for feed, (pattern, _) in FILE_NAMES.items()
        }
    )
    is_orders = feed == ORDERS.name
    is_feed = feed.isNotNull()
    file_date = when(is_orders, _parse_full_date_stamp(name)).when(
        is_feed, _parse_short_date_stamp(name)
    )
    dated_files = files.withColumn(DAY, date_sub(file_date, 1))
    has_day = col(DAY).isNotNull()
    window = Window.partitionBy(DAY, "feed")
    rank = when(
        has_day, row_number().over(window.orderBy(desc("modified_at"), "file_id"))
    )
    return dated_files.withColumn("feed", when(has_day, feed)).withColumns(
        {
            "deliveries": count(DAY).over(window),
            "delivery_rank": rank,
            "chosen": rank.eqNullSafe(1),
        }
    )


def _parse_date(year: Column, month_day: Column) -> Column:
    iso_date = concat_ws("-", year, month_day.substr(1, 2), month_day.substr(3, 2))
    return when(year != "0000", iso_date.try_cast("date"))


def _parse_full_date_stamp(file_name: Column) -> Column:
    digits = regexp_extract(file_name, "[0-9]{8}", 0)
    return _parse_date(digits.substr(1, 4), digits.substr(5, 4))


def _parse_short_date_stamp(file_name: Column) -> Column:
    """Parse an MMDD prefix, inferring the year that puts it closest to the file's arrival date."""
    arrival_date = to_date("modified_at")
    candidates = []
    for offset in (-1, 0, 1):
        day = _parse_date(
            (F.year(arrival_date) + offset).cast("string"), file_name.substr(1, 4)
        )
        distance = F.abs(datediff(day, arrival_date)).alias("distance")
        candidates.append(when(day.isNotNull(), struct(distance, day.alias("day"))))
    return least(*candidates)["day"]
