"""Query plans for the fact table, the three reporting views and the dashboard."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from salesmill.functions.clock import current_time
from salesmill.jobs.sql_views import run_sql
from salesmill.operators import dashboard, facts, measures, trends, views
from salesmill.operators.dashboard import PAGE_GRAIN, VISUALS
from salesmill.schema import SALES
from salesmill.sources.warehouse import open_star

_PRICED_SALE_COLUMNS = (*SALES.columns, "revenue", "profit")

REVENUE_BY_CUSTOMER_AND_REP_REGION = """
WITH sides AS (
    SELECT trunc(sale_day, 'month') AS sale_month, region, sum(total_revenue) AS by_customer, NULL AS by_rep
    FROM daily_sales_summary
    GROUP BY 1, 2
    UNION ALL
    SELECT CAST(sale_month AS DATE), region, NULL, sum(actual_revenue)
    FROM rep_performance
    GROUP BY 1, 2
)
SELECT sale_month,
       min(region) AS region,
       CAST(sum(by_customer) AS DECIMAL(22,2)) AS customer_revenue,
       CAST(sum(by_rep) AS DECIMAL(22,2)) AS rep_revenue
FROM (SELECT *, label_key(region) AS region_key FROM sides)
GROUP BY sale_month, region_key
"""


def sale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue and profit of each sale, rounded to the cent."""
    return open_star(spark, data_dir).sales.select("sale_id", "revenue", "profit")


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize sales with their product, customer and rep attributes for drill-through."""
    star = open_star(spark, data_dir)
    product_cols = ("product_name", "category", "sub_category")
    customer_cols = ("customer_name", "city", "state", "region", "segment")
    rep_cols = ("rep_name", "department", "rep_region")
    return facts.enrich_sales(star.sales, star).select(
        *_PRICED_SALE_COLUMNS, *product_cols, *customer_cols, *rep_cols
    )


def trailing_sales(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return sales from the last 90 days, with revenue and profit."""
    now = now or current_time()
    return facts.trailing_sales(open_star(spark, data_dir).sales, now).select(
        *_PRICED_SALE_COLUMNS
    )


def sales_on_day(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return the sales included in today's KPIs, with revenue and profit."""
    now = now or current_time()
    return facts.sales_on_day(open_star(spark, data_dir).sales, now.date()).select(
        *_PRICED_SALE_COLUMNS
    )


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, revenue, profit and average discount by day and ten attributes."""
    return views.daily_sales_summary(open_star(spark, data_dir))


def latest_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest rows of the daily summary as a post-load spot check."""
    return views.latest_summary_rows(open_star(spark, data_dir))


def rep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's monthly revenue, profit, orders and target."""
    return views.rep_performance(open_star(spark, data_dir))


def today_kpi(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Compute today's KPIs: orders, revenue, profit, average order value and returns."""
    now = now or current_time()
    return views.today_kpi(open_star(spark, data_dir).sales, now.date())


def kpi_digest(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return today's KPIs with a formatted log message."""
    now = now or current_time()
    return trends.with_digest(today_kpi(spark, data_dir, now))


def hourly_kpi_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of each day's running KPIs over the full history, with log messages."""
    return trends.with_digest(trends.hourly_kpis(open_star(spark, data_dir).sales))


def query_published_views(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    query: str = REVENUE_BY_CUSTOMER_AND_REP_REGION,
) -> DataFrame:
    """Run ad-hoc SQL on the published views. The default query compares revenue by customer and rep region."""
    now = now or current_time()
    return run_sql(spark, open_star(spark, data_dir), now.date(), query)


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI card measures as a single row."""
    return dashboard.kpi_cards(measures.summarize_sales_by(open_star(spark, data_dir)))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by day and channel for the trend chart."""
    return dashboard.revenue_trend(
        measures.summarize_sales_by(open_star(spark, data_dir), VISUALS["trend"])
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category and subcategory for the category chart."""
    return dashboard.revenue_by_category(
        measures.summarize_sales_by(open_star(spark, data_dir), VISUALS["category"])
    )


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share by customer region for the region chart."""
    return dashboard.revenue_by_region(
        measures.summarize_sales_by(open_star(spark, data_dir), VISUALS["region"])
    )


def rep_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name, month, revenue, target and achievement percentage for the rep table."""
    return dashboard.rep_table(rep_performance(spark, data_dir))


def rep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rep-months by percentage of target achieved."""
    return dashboard.rep_leaderboard(rep_performance(spark, data_dir))


def sliced_dashboard(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = ("North", "West")
) -> DataFrame:
    """Return the KPI cards and all three charts, filtered to the given customer regions."""
    return dashboard.dashboard_page(
        measures.summarize_sales_by(open_star(spark, data_dir), PAGE_GRAIN), regions
    )


def target_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare company revenue with the sum of all targets, overall and per month."""
    star = open_star(spark, data_dir)
    return measures.target_achievement(
        measures.summarize_sales_by(star, ["sale_month"]), star.targets
    )


def completed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month and region, split into completed, pending, returned and other sales."""
    grain = ["sale_month", "region"]
    return measures.revenue_by_status(
        measures.summarize_sales_by(open_star(spark, data_dir), [*grain, "status"]),
        grain,
    )
