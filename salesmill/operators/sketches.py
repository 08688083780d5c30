"""Approximate aggregations using mergeable sketches: sales are scanned once and only sketches are shuffled."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from salesmill.functions.labels import label_key
from salesmill.operators.facts import join_dimensions
from salesmill.operators.trends import build_date_spine
from salesmill.sources.scratch import materialize
from salesmill.star import StarSchema

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# Per-partition sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 512


def estimate_active_customers(
    sales: DataFrame, window_days: tuple[int, ...] = (1, 7, 90)
) -> DataFrame:
    """For each day with sales, estimate the distinct customers over each trailing window in ``window_days``.

    Dates are split into blocks of the window length. Each window is then a suffix of one block plus
    a prefix of the next, so it takes three sketch unions per day regardless of window length.
    """
    daily = materialize(
        sales.groupBy("sale_day").agg(
            count("*").alias("total_orders"),
            hll_sketch_agg("customer_id", REGISTER_BITS).alias("buyers"),
        )
    )
    epoch_day = unix_date("sale_day")
    span = col("span")
    blocks = (
        build_date_spine(daily, lead_days=max(window_days))
        .join(daily, "sale_day", "left")
        .withColumn("span", explode(lit(list(window_days))))
        .withColumn("block", floor(epoch_day / span))
    )
    block_window = Window.partitionBy("span", "block")
    prefix = _union_customer_sketches(
        block_window.orderBy(epoch_day).rowsBetween(Window.unboundedPreceding, 0)
    )
    suffix = _union_customer_sketches(
        block_window.orderBy(-epoch_day).rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_sketches = array(
        struct("sale_day", "total_orders", col("head").alias("buyers")),
        expr(
            "struct(date_add(sale_day, span) AS sale_day, NULL AS total_orders, tail AS buyers)"
        ),
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(span == days, col("buyers")))).alias(
            f"buyers_{days}d"
        )
        for days in window_days
    ]
    return (
        blocks.withColumns({"head": prefix, "tail": suffix})
        .select("span", inline(partial_sketches))
        .groupBy("sale_day")
        .agg(F.max("total_orders").alias("total_orders"), *estimates)
        .dropna(subset="total_orders")
    )


def _union_customer_sketches(window: WindowSpec) -> Column:
    """Union the sketches in ``window``. Return null if there are none, as an empty union has fewer registers."""
    return when(count("buyers").over(window) > 0, hll_union_agg("buyers").over(window))


def estimate_order_value_percentiles(
    star: StarSchema, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate ``percentiles`` of revenue per sale by month and category. Each result is an observed value."""
    categories = star.products.select(
        "product_id", "category", label_key("category").alias("category_key")
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    aggregated = (
        join_dimensions(
            star.sales,
            [star.reps.select("rep_id"), star.customers.select("customer_id")],
            "left_semi",
        )
        .join(categories, "product_id")
        .groupBy("sale_month", "category_key")
        .agg(
            F.min("category").alias("category"),
            count("*").alias("total_orders"),
            percentile_approx("revenue", quantiles, PERCENTILE_ACCURACY).alias(
                "revenues"
            ),
        )
    )
    percentile_cols = [
        col("revenues")[i].alias(f"p{percentile}_revenue")
        for i, percentile in enumerate(percentiles)
    ]
    return aggregated.select("sale_month", "category", "total_orders", *percentile_cols)


def find_heavy_hitters(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the customers, products and reps with approximately ``min_share`` or more of all orders.

    Counts come from frequent-item sketches, with an error below 10% of ``min_share``. Every id whose
    true share reaches ``min_share`` is reported, and no id below 80% of that threshold is.
    """
    dimensions = ["customer", "product", "rep"]
    sketch_size = math.ceil(40 / min_share)
    threshold = 0.9 * min_share
    sketches = sales.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        count("*").alias("orders"),
        *(
            expr(f"approx_top_k_accumulate({name}_id, {sketch_size})").alias(name)
            for name in dimensions
        ),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {math.ceil(2 / min_share)})"
    )
    return (
        sketches.unpivot("orders", dimensions, "dimension", "sketch")
        .groupBy("dimension")
        .agg(F.sum("orders").alias("orders"), top_k.alias("leaders"))
        .select(
            "dimension",
            "orders",
            inline("leaders").alias("member_id", "estimated_orders"),
        )
        .filter(col("estimated_orders") >= col("orders") * threshold)
        .drop("orders")
    )
