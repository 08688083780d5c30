"""Revenue time series.

Sales are aggregated by month, day or hour first, so the size of every window here is bounded
by the number of calendar periods.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    format_number,
    format_string,
    hour,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    unix_date,
    weekday,
    when,
)

from salesmill.functions.clock import floor_timestamp, month_index, timestamp_at
from salesmill.functions.labels import label_key
from salesmill.functions.money import zero_if_null, percent
from salesmill.operators.dashboard import ALERT_THRESHOLD
from salesmill.operators.facts import star_totals
from salesmill.operators.grouping import subtotals
from salesmill.operators.ranking import add_running_sums
from salesmill.operators.views import finalize_kpis, aggregate_kpis
from salesmill.schema import SALES, TOTAL
from salesmill.sources.scratch import materialize
from salesmill.star import StarSchema

# Format of the line written to the KPI log.
DIGEST_FORMAT = (
    "TODAY KPI | Orders=%s | Revenue=₹%s | Profit=₹%s | AvgOrder=₹%s | Returns=%s"
)

BASELINE_WEEKS = 8


def build_date_spine(daily: DataFrame, lead_days: int = 0) -> DataFrame:
    """Return one ``sale_day`` row per date in the range of ``daily``, starting ``lead_days`` earlier."""
    return daily.agg(_date_sequence(lead_days).alias("days")).select(
        explode("days").alias("sale_day")
    )


def expand_to_date_spine(df: DataFrame, daily: DataFrame) -> DataFrame:
    """Repeat each row of ``df`` for every ``sale_day`` in the date range of ``daily``."""
    with_days = df.withColumn("sale_day", daily.agg(_date_sequence()).scalar())
    return with_days.withColumn("sale_day", explode("sale_day"))


def _date_sequence(lead_days: int = 0) -> Column:
    first_day = unix_date(F.min("sale_day")) - lead_days
    last_day = unix_date(F.max("sale_day"))
    return transform(
        sequence(first_day, last_day), lambda epoch_day: date_from_unix_date(epoch_day)
    )


def _explode_hours() -> Column:
    return explode(sequence(lit(0), lit(23)))


def category_growth(star: StarSchema) -> DataFrame:
    """Compute month-over-month and year-over-year growth in monthly revenue per category.

    Growth is null unless the prior period's revenue is positive.
    """
    category_window = Window.partitionBy(label_key("category")).orderBy(
        month_index("sale_month")
    )

    def lag_revenue(months: int) -> Column:
        return F.max("total_revenue").over(
            category_window.rangeBetween(-months, -months)
        )

    def compute_growth(prior_col: str) -> Column:
        return when(
            col(prior_col) > 0,
            percent(col("total_revenue") - col(prior_col), prior_col),
        )

    return (
        star_totals(star, ["category", "sale_month"], total_revenue="revenue")
        .withColumns(
            {
                "prior_month_revenue": lag_revenue(1),
                "prior_year_revenue": lag_revenue(12),
            }
        )
        .withColumn("month_growth_pct", compute_growth("prior_month_revenue"))
        .withColumn("year_growth_pct", compute_growth("prior_year_revenue"))
    )


def rolling_revenue(
    star: StarSchema, window_days: tuple[int, ...] = (7, 90)
) -> DataFrame:
    """Return gap-filled daily revenue per channel, with a rolling sum for each length in ``window_days``."""
    daily = star_totals(star, ["channel", "sale_day"], day_revenue="revenue")
    daily = materialize(daily.withColumn("channel_key", label_key("channel")))
    channels = daily.groupBy("channel_key").agg(F.min("channel").alias("channel"))
    gap_filled = expand_to_date_spine(channels, daily).join(
        daily.drop("channel"), ["channel_key", "sale_day"], "left"
    )
    window = Window.partitionBy("channel_key").orderBy("sale_day")
    rolling_sums = [
        zero_if_null(F.sum("day_revenue").over(window.rowsBetween(1 - days, 0)))
        .cast(TOTAL)
        .alias(f"revenue_{days}d")
        for days in window_days
    ]
    return gap_filled.select(
        "channel",
        "sale_day",
        zero_if_null("day_revenue").alias("day_revenue"),
        *rolling_sums,
    )


def revenue_anomalies(star: StarSchema, today: date) -> DataFrame:
    """Compare each completed day's revenue with the median for that weekday over the previous eight weeks.

    A day is ``low`` below half the median and ``high`` above twice the median, so the thresholds
    scale as the business grows. ``verdict`` is null unless the median is positive.
    """
    daily = materialize(star_totals(star, ["sale_day"], day_revenue="revenue"))
    through_today = daily.select("sale_day").union(
        daily.sparkSession.range(1, numPartitions=1).select(lit(today))
    )
    days = (
        build_date_spine(through_today)
        .filter(col("sale_day") < today)
        .join(daily, "sale_day", "left")
    )
    baseline_window = (
        Window.partitionBy(weekday("sale_day"))
        .orderBy("sale_day")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    baseline = col("baseline")
    middle = BASELINE_WEEKS // 2
    revenue = col("day_revenue")
    median = col("usual_revenue")
    anomaly_label = (
        when(revenue * 2 < median, "low")
        .when(revenue > median * 2, "high")
        .otherwise("normal")
    )
    return (
        days.withColumn("day_revenue", zero_if_null("day_revenue"))
        .withColumn(
            "baseline", sort_array(collect_list("day_revenue").over(baseline_window))
        )
        .filter(size(baseline) == BASELINE_WEEKS)
        .withColumn(
            "usual_revenue",
            ((baseline[middle - 1] + baseline[middle]) / 2).cast("decimal(23,3)"),
        )
        .select(
            "sale_day",
            revenue,
            median,
            when(median > 0, anomaly_label).alias("verdict"),
        )
    )


def hourly_alert_history(
    star: StarSchema, threshold: Decimal = ALERT_THRESHOLD
) -> DataFrame:
    """Backtest the hourly alert against both all-time and day-to-date revenue.

    Each check covers the sales dated before it, so the midnight check reports on the previous day.
    """
    star_with_hour = star.replace(
        SALES, star.sales.withColumn("hour_start", floor_timestamp("sale_date", 60))
    )
    hourly = materialize(
        star_totals(star_with_hour, ["sale_day", "hour_start"], revenue="revenue")
    )
    first_hour, last_hour = (
        hourly.select(agg_fn("hour_start")).scalar() for agg_fn in (F.min, F.max)
    )
    hours = (
        build_date_spine(hourly)
        .withColumn("hour", _explode_hours())
        .withColumn("hour_start", timestamp_at(col("sale_day"), col("hour")))
        .filter(col("hour_start").between(first_hour, last_hour))
        .join(hourly, ["sale_day", "hour_start"], "left")
    )
    day_window = Window.partitionBy("sale_day").orderBy("hour")
    checks = add_running_sums(hours, ["hour_start"], so_far=col("revenue")).select(
        timestamp_at(col("sale_day"), col("hour") + 1).alias("checked_at"),
        col("so_far").cast(TOTAL).alias("total_revenue"),
        zero_if_null(F.sum("revenue").over(day_window))
        .cast(TOTAL)
        .alias("day_revenue"),
    )
    return checks.withColumns(
        {
            f"{scope}_below": col(f"{scope}_revenue") < threshold
            for scope in ("total", "day")
        }
    )


def hourly_kpis(sales: DataFrame) -> DataFrame:
    """Return day-to-date KPIs as of the end of each of the 24 hours, for every day with sales."""
    group_cols = ["sale_day", "sale_hour"]
    hourly = aggregate_kpis(
        sales.withColumn("sale_hour", hour("sale_date")), group_cols
    )
    exploded = hourly.withColumnRenamed("sale_hour", "sold_in").withColumn(
        "sale_hour", _explode_hours()
    )
    is_elapsed = col("sold_in") <= col("sale_hour")
    measures = {
        name: when(is_elapsed, col(name))
        for name in hourly.columns
        if name not in group_cols
    }
    return finalize_kpis(subtotals(exploded, group_cols, **measures), group_cols)


def with_digest(kpis: DataFrame) -> DataFrame:
    """Add the KPI log line as ``digest``. Amounts use two decimal places with half-even rounding."""
    amounts = [
        format_number(name, 2)
        for name in ("revenue_today", "profit_today", "avg_order_value")
    ]
    returns = coalesce(col("returns").cast("string"), lit("None"))
    return kpis.withColumn(
        "digest", format_string(DIGEST_FORMAT, "orders_today", *amounts, returns)
    )
