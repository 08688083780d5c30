"""Estimate the effect of discounts on units sold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from salesmill.functions.clock import daypart
from salesmill.functions.labels import label_key
from salesmill.functions.money import ratio
from salesmill.operators.grouping import subtotals
from salesmill.star import StarSchema


def fit_discount_response(star: StarSchema) -> DataFrame:
    """Fit a least-squares regression of quantity on discount and peak/slow-hour indicators for each category.

    Only sales with a positive quantity and a discount in [0, 1) are used. The model has a shared
    slope and one intercept per daypart, so it is solved in closed form from exact per-daypart sums.
    The solution is unique if all three dayparts have sales and the discount varies within at least
    one of them; otherwise the coefficients are null.
    """
    discount = col("discount")
    orders = col("orders")
    units = col("units")
    eligible_sales = star.sales.filter(
        (col("quantity") > 0) & (discount >= 0) & (discount < 1)
    )
    categorised_sales = eligible_sales.join(
        star.products.select("product_id", "category"), "product_id"
    )
    discount_totals = subtotals(
        categorised_sales.withColumn("daypart", daypart("sale_date")),
        ["category", "daypart", "discount"],
        orders=lit(1),
        units="quantity",
    )

    discount_pct = (discount * 100).cast("decimal(2,0)")
    n = F.sum(orders)
    sum_x = F.sum(discount_pct * orders)
    sum_y = F.sum(units)
    daypart_stats = discount_totals.groupBy(
        label_key("category").alias("category_key"), "daypart"
    ).agg(
        F.min("category").alias("category"),
        n.alias("orders"),
        (ratio(sum_x, n) / 100).alias("mean_discount"),
        ratio(sum_y, n).alias("mean_quantity"),
        (
            ratio(n * F.sum(discount_pct * discount_pct * orders) - sum_x * sum_x, n)
            / 100**2
        ).alias("variation"),
        (ratio(n * F.sum(discount_pct * units) - sum_x * sum_y, n) / 100).alias(
            "covariation"
        ),
    )

    slope = when(count("*") == 3, try_divide(F.sum("covariation"), F.sum("variation")))

    def compute_intercept(daypart_name: str) -> Column:
        mean_quantity, mean_discount = (
            F.max(when(col("daypart") == daypart_name, col(f"mean_{c}")))
            for c in ("quantity", "discount")
        )
        return mean_quantity - slope * mean_discount

    coefficients = daypart_stats.groupBy("category_key").agg(
        F.min("category").alias("category"),
        F.sum("orders").alias("total_orders"),
        compute_intercept("other").alias("intercept"),
        slope.alias("discount_effect"),
        (compute_intercept("peak") - compute_intercept("other")).alias("peak_effect"),
        (compute_intercept("slow") - compute_intercept("other")).alias("slow_effect"),
    )
    return coefficients.drop("category_key")
