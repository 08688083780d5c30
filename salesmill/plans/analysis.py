"""Plans for analysis beyond the dashboard: breakdowns, trends, customers and targets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salesmill.functions.clock import current_time
from salesmill.operators import baskets, customers, drilldown, profiles, targets, trends
from salesmill.operators.measures import summarize_sales_by
from salesmill.schema import CUSTOMER_EDITS
from salesmill.sources.extracts import Extracts
from salesmill.sources.warehouse import open_star


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six measures for every combination of month, region, category and channel."""
    return drilldown.measure_cube(
        summarize_sales_by(open_star(spark, data_dir), drilldown.CUBE_DIMENSIONS)
    )


def geography_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and buyers at the region, state and city levels."""
    return drilldown.geography_drilldown(open_star(spark, data_dir))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per region and month."""
    return drilldown.top_products_by_region(open_star(spark, data_dir))


def margin_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin bridge from list value to profit, per month and category."""
    return drilldown.margin_bridge(open_star(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's return rate with that of its category."""
    return drilldown.product_return_rates(open_star(spark, data_dir))


def daypart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile order volume and size in peak, slow and other hours."""
    return profiles.daypart_profile(open_star(spark, data_dir).sales)


def sales_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down sales by status, channel and discount."""
    return profiles.sales_mix(open_star(spark, data_dir).sales)


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category."""
    return trends.category_growth(open_star(spark, data_dir))


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 90-day revenue per channel for every calendar day."""
    return trends.rolling_revenue(open_star(spark, data_dir))


def revenue_anomalies(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Detect anomalies by comparing daily revenue with the recent baseline for the same weekday."""
    now = now or current_time()
    return trends.revenue_anomalies(open_star(spark, data_dir), now.date())


def hourly_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly revenue alert on both all-time and daily revenue."""
    return trends.hourly_alert_history(open_star(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with their cumulative share."""
    return customers.customer_concentration(open_star(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly cohort."""
    return customers.customer_retention(open_star(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that belong to the same customer, with their combined revenue."""
    return customers.linked_customer_accounts(open_star(spark, data_dir))


def restate_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly regional revenue before and after the pending customer edits."""
    return customers.restate_region_revenue(
        open_star(spark, data_dir), Extracts(spark, data_dir).read(CUSTOMER_EDITS)
    )


def revenue_by_region_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the customer's region at the time of sale, based on edit timestamps."""
    edits = Extracts(spark, data_dir).read(CUSTOMER_EDITS)
    return customers.revenue_by_region_as_sold(open_star(spark, data_dir), edits)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in baskets, as cross-selling leads."""
    return baskets.products_bought_together(open_star(spark, data_dir).sales)


def target_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rep's month-to-date revenue with the prorated target."""
    return targets.target_pacing(open_star(spark, data_dir))


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report targets without sales, sales without targets, and attainment of revenue and unit targets."""
    return targets.target_coverage(open_star(spark, data_dir))


def missed_target_streaks(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Find streaks of consecutive months in which a rep missed their target."""
    now = now or current_time()
    return targets.missed_target_streaks(open_star(spark, data_dir), now.date())


def manager_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up team revenue and targets through the management hierarchy."""
    return targets.manager_rollup(open_star(spark, data_dir))
