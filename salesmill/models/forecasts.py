"""Forecast daily revenue per category using a linear trend with multiplicative weekday seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    datediff,
    explode,
    lit,
    median,
    regr_slope,
    sequence,
    weekday,
)

from salesmill.functions.labels import label_key
from salesmill.functions.money import zero_if_null, ratio
from salesmill.operators.grouping import totals
from salesmill.operators.trends import expand_to_date_spine
from salesmill.sources.scratch import materialize
from salesmill.star import StarSchema


def forecast_revenue(star: StarSchema, first_day: date, days: int = 28) -> DataFrame:
    """Return forecast and actual revenue for ``days`` days starting at ``first_day``, training only on earlier sales.

    Weekday seasonality is pooled across categories, so sparse categories benefit from the others' data.
    Seasonality and level are medians, which are robust to outages, demand spikes and bulk orders.
    """
    categorised_sales = star.sales.join(
        star.products.select("product_id", "category"), "product_id"
    )
    sales_through_horizon = categorised_sales.filter(
        col("sale_day") < first_day + timedelta(days=days)
    )
    daily_revenue = totals(
        sales_through_horizon, ["category", "sale_day"], revenue="revenue"
    )
    daily_revenue = materialize(
        daily_revenue.withColumn("category_key", label_key("category"))
    )
    actuals = daily_revenue.drop("category")
    join_keys = ["category_key", "sale_day"]

    training = daily_revenue.filter(col("sale_day") < first_day)
    categories = training.groupBy("category_key").agg(
        F.min("category").alias("category")
    )
    history = materialize(
        expand_to_date_spine(categories, training)
        .join(actuals, join_keys, "left")
        .withColumns(
            {
                "revenue": zero_if_null("revenue").cast("double"),
                "weekday": weekday("sale_day"),
            }
        )
    )
    daily_totals = history.groupBy("weekday", "sale_day").agg(
        F.sum("revenue").alias("revenue")
    )
    # Small enough to broadcast: one row per weekday.
    seasonality = broadcast(
        daily_totals.groupBy("weekday").agg(median("revenue").alias("usual"))
    )

    day_offset = datediff("sale_day", lit(first_day))
    deseasonalised = ratio("revenue", "usual")
    category_window = Window.partitionBy("category_key").orderBy("sale_day")
    full_window = category_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trends = (
        history.join(seasonality, "weekday")
        .withColumn(
            "slope",
            zero_if_null(regr_slope(deseasonalised, day_offset).over(full_window)),
        )
        .groupBy("category_key", "category", "slope")
        .agg(
            zero_if_null(median(deseasonalised - col("slope") * day_offset)).alias(
                "level"
            )
        )
    )
    horizon = trends.withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
    forecast = zero_if_null((col("level") + col("slope") * day_offset) * col("usual"))
    return (
        horizon.withColumn("sale_day", date_add(lit(first_day), col("ahead")))
        .withColumn("weekday", weekday("sale_day"))
        .join(seasonality, "weekday", "left")
        .join(actuals, join_keys, "left")
        .select(
            "category",
            "sale_day",
            zero_if_null("revenue").alias("actual_revenue"),
            forecast.alias("forecast_revenue"),
        )
    )
