"""Breakdowns of the measures by time, geography and product."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, lit, row_number, when

from salesmill.functions.labels import RETURNED, has_status, label_key
from salesmill.functions.money import zero_if_null, percent
from salesmill.operators.facts import customer_subtotals, star_subtotals, star_totals
from salesmill.operators.grouping import (
    merge_label_variants,
    subtotals,
    subtotals_by_grain,
)
from salesmill.operators.measures import ADDITIVE_MEASURES, MEASURES, with_ratios
from salesmill.schema import TOTAL
from salesmill.star import StarSchema

CUBE_DIMENSIONS = ("sale_month", "region", "category", "channel")
GEOGRAPHY = ("region", "state", "city")


def measure_cube(
    summary: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute all measures for every subset of ``dimensions``. A null dimension means "all"."""
    grouping_sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    raw_subtotals = subtotals_by_grain(
        summary,
        {",".join(subset): subset for subset in grouping_sets},
        **ADDITIVE_MEASURES
    )
    return with_ratios(
        merge_label_variants(raw_subtotals, ["grain", *dimensions])
    ).select(*dimensions, *MEASURES)


def geography_drilldown(star: StarSchema) -> DataFrame:
    """Roll up revenue, orders and buyers by region, state and city, with each row's share of its parent's revenue.

    Each customer has one location, so buyer counts are additive once sales are aggregated per customer.
    """
    levels = {level: GEOGRAPHY[: depth + 1] for depth, level in enumerate(GEOGRAPHY)}
    buyers = customer_subtotals(star, revenue="revenue", orders=lit(1)).join(
        star.customers, "customer_id"
    )
    raw_subtotals = subtotals_by_grain(
        buyers, levels, total_revenue="revenue", total_orders="orders", buyers=lit(1)
    )
    geo_totals = merge_label_variants(raw_subtotals, ["grain", *GEOGRAPHY])
    level = col("grain")
    parent_window = Window.partitionBy(
        level,
        when(level != "region", label_key("region")),
        when(level == "city", label_key("state")),
    )
    share = zero_if_null(
        percent("total_revenue", F.sum("total_revenue").over(parent_window))
    )
    return geo_totals.select(
        level.alias("geo_level"),
        *GEOGRAPHY,
        "total_revenue",
        "total_orders",
        "buyers",
        share.alias("parent_share_pct")
    )


def top_products_by_region(star: StarSchema, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue for each month and customer region.

    A region's display label is chosen from all of its sales in the month. The region total is
    therefore ranked ahead of the products, so that its label can be propagated to the top rows.
    """
    grains = {
        "region": ["sale_month", "region"],
        "product": ["sale_month", "region", "product_id"],
    }
    product_sales = star_subtotals(
        star, grains["product"], total_revenue="revenue", total_units="quantity"
    )
    raw_subtotals = subtotals_by_grain(
        product_sales, grains, total_revenue="total_revenue", total_units="total_units"
    ).drop("grain")
    merged = merge_label_variants(raw_subtotals, grains["product"]).withColumn(
        "region_key", label_key("region")
    )
    rank_window = Window.partitionBy("sale_month", "region_key").orderBy(
        col("product_id").isNotNull(), desc("total_revenue"), "product_id"
    )
    top_ranked = merged.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= count + 1
    )
    return (
        top_ranked.withColumns(
            {"region": first("region").over(rank_window), "place": col("position") - 1}
        )
        .join(star.products.select("product_id", "product_name"), "product_id")
        .select(
            "sale_month",
            "region",
            "place",
            "product_id",
            "product_name",
            "total_revenue",
            "total_units",
        )
    )


def margin_bridge(star: StarSchema) -> DataFrame:
    """Break down profit per month and category into list value, price variance, discounts and cost.

    ``rounding_gap`` is the residual from rounding each sale's revenue and profit to cents separately.
    """
    category_totals = star_totals(
        star,
        ["sale_month", "category"],
        listed=col("quantity") * col("list_price"),
        charged=col("quantity") * col("unit_price"),
        cost=col("quantity") * col("cost_price"),
        total_revenue="revenue",
        total_profit="profit",
    )
    wide_decimal = "decimal(30,2)"
    return category_totals.select(
        "sale_month",
        "category",
        col("listed").cast(wide_decimal).alias("list_value"),
        (col("charged") - col("listed")).cast(wide_decimal).alias("price_variance"),
        (col("charged") - col("total_revenue"))
        .cast(wide_decimal)
        .alias("discount_given"),
        "total_revenue",
        col("cost").cast(wide_decimal).alias("total_cost"),
        (col("total_profit") - col("total_revenue") + col("cost"))
        .cast(TOTAL)
        .alias("rounding_gap"),
        "total_profit",
    )


def product_return_rates(star: StarSchema) -> DataFrame:
    """Compute returns and the return rate for each product with sales, alongside its category's rate."""
    is_returned = has_status(RETURNED)
    per_product = subtotals(
        star.sales,
        ["product_id"],
        total_orders=lit(1),
        returns=is_returned.cast("int"),
        returned_revenue=when(is_returned, col("revenue")),
    )
    category_window = Window.partitionBy(label_key("category"))
    return per_product.join(star.products, "product_id").select(
        "product_id",
        "category",
        "total_orders",
        "returns",
        zero_if_null("returned_revenue").alias("returned_revenue"),
        percent("returns", "total_orders").alias("return_pct"),
        percent(
            F.sum("returns").over(category_window),
            F.sum("total_orders").over(category_window),
        ).alias("category_return_pct"),
    )
