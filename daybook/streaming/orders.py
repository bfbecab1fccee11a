"""Streaming jobs for the order feed: line numbering, deduplication and totals by posting date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_format,
    datediff,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from daybook.frames import (
    collect_business_days,
    collect_bounded,
    filter_by_days,
    materialize_control_table,
)
from daybook.functions.dates import parse_posting_date
from daybook.functions.logic import money_total, total
from daybook.operators.joins import join_lookup, split_by_candidate_keys
from daybook.operators.numbering import ORDER_KEY, number_lines
from daybook.rules import DEFAULT_RULES, Rules
from daybook.schemas import DAY, ORDERS
from daybook.sinks.folder import OutputFolder, Release
from daybook.streaming.runner import publish_batches
from daybook.workspace import materialize

NUMBERED_LINES = "numbered_lines"
FIRST_DELIVERIES = "first_deliveries"
DELIVERED_KEYS = "delivered_keys"
POSTING_DAY_TOTALS = "posting_day_totals"

_UNREADABLE_BUCKETS = 16
_LINE_KEY = [DAY, "row_pos"]


def number_arriving_lines(
    orders: DataFrame, out: OutputFolder, rules: Rules = DEFAULT_RULES
) -> None:
    """Number order lines and append them to ``numbered_lines``. Lines must arrive in file order.

    The numbering matches a batch run over the whole file. The output table serves as the state,
    because keyed state would route a whole day through one task to assign its order IDs.
    """

    def publish(batch_df: DataFrame, release: Release) -> None:
        days = collect_business_days(batch_df)
        existing_days = set(days) & set(
            release.days(NUMBERED_LINES) if release.has(NUMBERED_LINES) else ()
        )
        if existing_days:
            existing_lines = filter_by_days(
                release.read(NUMBERED_LINES, existing_days), existing_days
            )
            numbered_lines = continue_numbering(batch_df, existing_lines, rules)
        else:
            numbered_lines = number_lines(batch_df, rules)
        release.append(NUMBERED_LINES, numbered_lines, days)

    publish_batches(orders, out, NUMBERED_LINES, publish)


def continue_numbering(
    orders: DataFrame, existing_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Number new lines, continuing from the numbered ``existing_lines`` of the same files."""
    order_key = struct(ORDER_KEY).alias("order")
    existing_orders = existing_lines.groupBy(order_key).agg(
        F.max("order_id").alias("known_id"), F.max("line_num").alias("lines_before")
    )
    existing_orders = materialize(existing_orders, "known-orders")
    order_counts = existing_orders.groupBy(f"order.{DAY}").agg(
        count("*").alias("orders_before")
    )
    joined_df = join_lookup(orders.select("*", order_key), existing_orders, "order")
    joined_df = joined_df.withColumn("is_new", col("known_id").isNull())
    return (
        number_lines(joined_df, rules, within=(DAY, "is_new"))
        .join(
            broadcast(materialize_control_table(order_counts, "business days")),
            DAY,
            "left",
        )
        .selectExpr(
            *orders.columns,
            "line_num + zeroifnull(lines_before) AS line_num",
            "coalesce(known_id, order_id + zeroifnull(orders_before)) AS order_id",
        )
    )


def deduplicate_order_stream(orders: DataFrame, out: OutputFolder) -> None:
    """Deduplicate lines on all fields and append each first occurrence to ``first_deliveries``.

    Batches must arrive in day and row position order. Duplicates are detected however late they
    arrive, by looking up a digest of their fields in the narrow ``delivered_keys`` table. A
    duplicate has the same posting date as its original, so a batch reads only the keys for its own
    posting months and never the stored lines. Only candidate duplicates are shuffled; all other
    lines are written directly.
    """
    bucket_cols = ["bucket"]
    fallback_bucket = concat(
        lit("unreadable-"), pmod(F.hash("pdate"), lit(_UNREADABLE_BUCKETS))
    )
    bucket = coalesce(
        date_format(parse_posting_date("pdate"), "yyyy-MM"), fallback_bucket
    )
    digest = unhex(sha2(to_json(struct(*ORDERS.fields)), 256)).alias("digest")

    def publish(batch_df: DataFrame, release: Release) -> None:
        keys = materialize(
            batch_df.select(digest, bucket.alias("bucket"), *_LINE_KEY), "batch-keys"
        )
        buckets = [
            row[0]
            for row in collect_bounded(keys.select("bucket").distinct(), "months")
        ]
        is_first_batch = not release.has(DELIVERED_KEYS)
        stored_keys = (
            keys.limit(0) if is_first_batch else release.read(DELIVERED_KEYS, buckets)
        )
        new_keys, duplicates = _split_new_and_duplicates(keys, stored_keys)
        release.append(
            DELIVERED_KEYS, new_keys.drop(*_LINE_KEY), buckets, bucket_cols, bucket_cols
        )
        candidate_lines, unique_lines = split_by_candidate_keys(
            batch_df.dropna(subset=_LINE_KEY), duplicates, *_LINE_KEY
        )
        candidate_keys, _ = split_by_candidate_keys(new_keys, duplicates, *_LINE_KEY)
        deduplicated_df = unique_lines.unionByName(
            candidate_lines.join(candidate_keys, _LINE_KEY, "left_semi")
        )
        release.append(
            FIRST_DELIVERIES, deduplicated_df, collect_business_days(new_keys)
        )

    publish_batches(orders, out, FIRST_DELIVERIES, publish)


def _split_new_and_duplicates(
    keys: DataFrame, stored_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the first key per digest not in ``stored_keys``, and the line keys of the duplicates.

    A 64-bit hash of the 256-bit digest identifies candidate duplicates. Only those candidates are
    then compared on the full digest.
    """
    keys, stored_keys = (
        df.withColumn("short", xxhash64("digest")) for df in (keys, stored_keys)
    )
    hash_counts = keys.groupBy("short").count()
    seen_hashes = stored_keys.select("short").join(hash_counts, "short", "left_semi")
    shared_hashes = materialize(
        hash_counts.filter("count > 1").select("short").union(seen_hashes),
        "shared-hashes",
    )
    (candidates, unique_keys), (stored_candidates, _) = split_by_candidate_keys(
        keys, shared_hashes, "short"
    ), split_by_candidate_keys(stored_keys, shared_hashes, "short")
    first_keys = candidates.groupBy("digest", "bucket").agg(
        F.min(struct(_LINE_KEY)).alias("first")
    )
    first_keys = first_keys.join(stored_candidates, "digest", "left_anti").select(
        "digest", "bucket", "first.*"
    )
    first_keys = materialize(first_keys, "first-keys")
    duplicates = candidates.join(
        first_keys, ["digest", *_LINE_KEY], "left_anti"
    ).select(_LINE_KEY)
    return unique_keys.drop("short").unionByName(first_keys), materialize(
        duplicates, "copies"
    )


def aggregate_by_posting_day(orders: DataFrame, close_after_days: int = 7) -> DataFrame:
    """Aggregate orders by posting date, with separate totals for lines arriving after its close."""
    is_late = datediff(DAY, "posted_on") > close_after_days
    return (
        orders.withColumn("posted_on", parse_posting_date("pdate"))
        .dropna(subset="posted_on")
        .groupBy("posted_on")
        .agg(
            count_if(~is_late).alias("line_count"),
            total("qty", ~is_late).alias("qty_total"),
            money_total("ext", ~is_late).alias("ext_total"),
            count_if(is_late).alias("late_lines"),
            money_total("ext", is_late).alias("late_ext"),
        )
    )


def keep_posting_day_totals(
    orders: DataFrame, out: OutputFolder, close_after_days: int = 7
) -> None:
    """Add each batch's totals to ``posting_day_totals``, which has one row per calendar day.

    No watermark is used, because late-arriving lines must never be dropped.
    """

    def publish(batch_df: DataFrame, release: Release) -> None:
        totals = aggregate_by_posting_day(batch_df, close_after_days)
        if release.has(POSTING_DAY_TOTALS):
            sum_exprs = [
                F.sum(name).cast(dtype).alias(name) for name, dtype in totals.dtypes[1:]
            ]
            combined_df = totals.unionByName(release.read(POSTING_DAY_TOTALS))
            totals = combined_df.groupBy("posted_on").agg(*sum_exprs)
        release.overwrite(POSTING_DAY_TOTALS, totals)

    publish_batches(
        orders.select(DAY, "pdate", "qty", "ext"), out, POSTING_DAY_TOTALS, publish
    )
