"""Plans that produce estimates using sketches and ML models."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from salesmill.functions.clock import current_time
from salesmill.models import discounts, forecasts, returns, segments, target_hits
from salesmill.operators import sketches
from salesmill.sources.warehouse import open_star

HOLDOUT_DAYS = 28


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per day and over trailing 7-day and 90-day windows."""
    return sketches.estimate_active_customers(open_star(spark, data_dir).sales)


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month and category."""
    return sketches.estimate_order_value_percentiles(open_star(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and reps that account for roughly 0.5% or more of all orders."""
    return sketches.find_heavy_hitters(open_star(spark, data_dir).sales)


def revenue_forecast(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Forecast daily revenue per category for a holdout of the last four weeks, training on earlier data."""
    now = now or current_time()
    holdout_start = now.date() - timedelta(days=HOLDOUT_DAYS)
    return forecasts.forecast_revenue(
        open_star(spark, data_dir), holdout_start, HOLDOUT_DAYS
    )


def return_risk(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Predict the return probability of each of this year's sales, training on earlier years."""
    now = now or current_time()
    return returns.score_return_risk(
        open_star(spark, data_dir), score_from=date(now.year, 1, 1)
    )


def target_hit_forecast(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Predict the probability, as of the 15th of the month, that a rep reaches each of this year's targets."""
    now = now or current_time()
    return target_hits.forecast_target_hits(
        open_star(spark, data_dir), date(now.year, 1, 1), now.date()
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue (RFM)."""
    now = now or current_time()
    return segments.cluster_customers(open_star(spark, data_dir).sales, now.date())


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of discounts on units per order for each category, controlling for time of day."""
    return discounts.fit_discount_response(open_star(spark, data_dir))
