"""Sales metrics by title and customer. All functions take classified order lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_list,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    get,
    grouping_id,
    lit,
    row_number,
    struct,
    trim,
    try_divide,
    when,
)

from daybook.frames import collect_bounded, create_local_dataframe
from daybook.functions.dates import month_start, week_start
from daybook.functions.logic import first_matching_label, money_total, total
from daybook.operators.joins import join_lookup
from daybook.operators.order_lines import has_doc_type
from daybook.operators.running import (
    get_top_n_per_group,
    split_skewed_groups,
    assign_range_blocks,
    with_preceding_aggregates,
)
from daybook.rules import CREDIT, REVIEW_COPY, SALE
from daybook.schemas import DAY, TOTAL
from daybook.workspace import materialize


def title_sales_by_month(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate sold, returned and review units, net amount and return rate by month and title."""
    metrics = (
        lines.dropna(subset="isbn")
        .groupBy(month_start(DAY).alias("month_start"), "isbn")
        .agg(
            total("qty", has_doc_type(SALE)).alias("sold_units"),
            total(F.abs("qty"), has_doc_type(CREDIT)).alias("returned_units"),
            total("qty", has_doc_type(REVIEW_COPY)).alias("review_units"),
            money_total("ext").alias("net_amount"),
        )
    )
    titles = items.groupBy(trim("itemno").alias("code")).agg(
        F.max("item_desc").alias("title")
    )
    sold_units = col("sold_units")
    return metrics.join(titles, trim("isbn") == col("code"), "left").select(
        "month_start",
        "isbn",
        "title",
        "sold_units",
        "returned_units",
        "review_units",
        "net_amount",
        when(sold_units > 0, col("returned_units") / sold_units).alias("return_rate"),
    )


def customer_totals(lines: DataFrame) -> DataFrame:
    """Roll up sales and credits by month, country and ledger ``customer``, with all subtotals."""
    documents = (
        lines.filter(has_doc_type(SALE, CREDIT))
        .groupBy(DAY, "ordnum", "bcntry", "customer")
        .agg(
            total("ext", has_doc_type(SALE)).alias("sales"),
            total("ext", has_doc_type(CREDIT)).alias("credits"),
        )
        .withColumn("month_start", month_start(DAY))
    )
    levels = lit(["customer", "country", "month", "all"])
    totals = documents.rollup("month_start", "bcntry", "customer").agg(
        get(levels, bit_count(grouping_id())).alias("total_level"),
        count_distinct(struct(DAY, "ordnum")).alias("order_count"),
        money_total("sales").alias("sales_amount"),
        money_total("credits").alias("credit_amount"),
    )
    return totals.select(
        "total_level",
        "month_start",
        "bcntry",
        "customer",
        "order_count",
        "sales_amount",
        "credit_amount",
        (col("sales_amount") + col("credit_amount")).cast(TOTAL).alias("net_amount"),
    )


def top_titles_by_week(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each imprint's ``top_n`` titles per week, with their rank in the previous week.

    The previous rank is not limited to the top N. It is computed by counting higher-ranked titles,
    which avoids a full sort of each week.
    """
    group_keys = ["week_start", "client"]
    weekly = materialize(
        lines.filter(has_doc_type(SALE))
        .dropna(subset=["isbn", "client"])
        .groupBy(week_start(DAY).alias("week_start"), "client", "isbn")
        .agg(F.sum("qty").alias("units"))
        .filter("units > 0"),
        "weekly-units",
    )
    top_titles = get_top_n_per_group(
        weekly, group_keys, [desc("units"), "isbn"], top_n, "sales_rank"
    )

    sort_key = struct(*group_keys, (-col("units")).alias("deficit"), "isbn")
    previous_week = weekly.withColumn("week_start", date_add("week_start", 7))
    previous_week = previous_week.withColumn("standing", sort_key)
    top_sort_keys = (
        previous_week.join(top_titles, [*group_keys, "isbn"], "left_semi")
        .groupBy(group_keys)
        .agg(collect_list("standing").alias("charted"))
    )
    previous_ranks = (
        join_lookup(previous_week, top_sort_keys, group_keys, "inner", spread_by="isbn")
        .select("standing", explode("charted").alias("own"))
        .filter("standing <= own")
        .groupBy("own")
        .agg(F.count("*").cast("int").alias("previous_rank"))
        .select("own.*", "previous_rank")
    )
    return top_titles.join(previous_ranks, [*group_keys, "isbn"], "left").select(
        *group_keys, "sales_rank", "isbn", "units", "previous_rank"
    )


def match_returns_to_sales(lines: DataFrame) -> DataFrame:
    """As-of join each credit line to the latest prior sale for its account and title, if any."""
    keys = ["billto", "isbn"]
    order_by = [DAY, "row_pos"]
    is_sale = has_doc_type(SALE) & col("billto").isNotNull() & col("isbn").isNotNull()
    events = lines.filter(is_sale | has_doc_type(CREDIT)).select(
        *keys, *order_by, "doc_type", "qty", "discount"
    )
    sale = when(has_doc_type(SALE), struct(*order_by, "qty", "discount"))
    blocks = split_skewed_groups(events, keys, order_by)
    matched = with_preceding_aggregates(
        events, keys, order_by, blocks, sale=(F.max, sale)
    )
    return matched.filter(has_doc_type(CREDIT)).select(
        "row_pos",
        DAY,
        *keys,
        F.abs("qty").alias("returned_units"),
        col("sale.row_pos").alias("sale_row_pos"),
        col("sale.qty").alias("sale_qty"),
        datediff(DAY, f"sale.{DAY}").alias("days_held"),
        (col("sale.discount") - col("discount")).cast(TOTAL).alias("discount_gap"),
    )


def abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank titles by sales and assign ABC classes by the cumulative share of higher-ranked titles.

    Titles are range-partitioned and ranked in parallel. Each range is then offset by the title
    count and sales amount of the preceding ranges.
    """
    order_by = [desc("sales_amount"), "isbn"]
    sales = (
        lines.filter(has_doc_type(SALE))
        .dropna(subset="isbn")
        .groupBy("isbn")
        .agg(money_total("ext").alias("sales_amount"))
        .filter("sales_amount > 0")
    )
    partitioned, _ = assign_range_blocks(sales, order_by)
    subtotals = partitioned.groupBy("range_no").agg(F.count("*"), F.sum("sales_amount"))
    offset_rows = []
    title_count = 0
    total_sales = Decimal(0)
    for range_no, count, amount in sorted(collect_bounded(subtotals, "ranges")):
        offset_rows.append((range_no, title_count, total_sales))
        title_count = title_count + count
        total_sales = total_sales + amount
    offsets = create_local_dataframe(
        lines.sparkSession,
        offset_rows,
        f"range_no int, titles_before bigint, amount_before {TOTAL}",
    )
    range_window = Window.partitionBy("range_no").orderBy(order_by)
    ranked = partitioned.join(broadcast(offsets), "range_no").withColumns(
        {
            "sales_rank": col("titles_before") + row_number().over(range_window),
            "so_far": col("amount_before") + F.sum("sales_amount").over(range_window),
        }
    )
    preceding_x100 = (col("so_far") - col("sales_amount")) * 100
    classes = {
        "A": preceding_x100 < total_sales * a_percent,
        "B": preceding_x100 < total_sales * b_percent,
    }
    cumulative_share = try_divide(col("so_far").cast("double"), lit(float(total_sales)))
    return ranked.select(
        "isbn",
        "sales_amount",
        "sales_rank",
        cumulative_share.alias("cumulative_share"),
        first_matching_label(classes, "C").alias("abc_class"),
    )
