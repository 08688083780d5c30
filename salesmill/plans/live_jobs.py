"""Plans that run the streaming jobs in scratch space. Each drains its input and returns its job's output table."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, count, lit, to_date

from salesmill.functions.clock import current_time, truncate_to_month
from salesmill.functions.money import money_sum
from salesmill.jobs.ingest import BurstWriter, read_feed_sales
from salesmill.operators.grouping import subtotals
from salesmill.operators.id_blocks import block_index, count_distinct_in_block
from salesmill.operators.views import finalize_summary
from salesmill.plans.common import create_scratch_warehouse, view_totals
from salesmill.schema import SALE_FEED, SALES, STAR_TABLES
from salesmill.sources.extracts import Extracts
from salesmill.streaming import alerts, closing, flows, health, ingest, summary, views


def stream_ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the live feed into the sales table with exactly-once semantics."""
    inputs = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir, SALES)
    ingest.ingest_feed(
        inputs.stream(SALE_FEED), inputs.star(), warehouse, every=None
    ).awaitTermination()
    return read_feed_sales(warehouse)


def stream_feed_to_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming pipeline: append the feed to historical sales and update the cards and alert."""
    inputs = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir, SALES)
    ingest.run_live_system(
        inputs.stream(SALE_FEED), inputs.star(), warehouse, every=None
    ).awaitTermination()
    return ingest.live_cards(warehouse)


def stream_kpi_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the live feed with KPI logging; return the entries from before the first burst and after the last."""
    inputs = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir, SALES)
    flows.run_feed_with_kpi_log(
        inputs.stream(SALE_FEED), inputs.star(), warehouse, every=None
    )
    return (
        flows.kpi_log(warehouse)
        .read()
        .filter(col("stage") != "check")
        .drop("logged_at")
    )


def compact_live_sales(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Ingest the feed up to two weeks ago, compact, ingest the rest, and aggregate sales and live views by month."""
    feed = Extracts(spark, data_dir).read(SALE_FEED)
    warehouse = create_scratch_warehouse(spark, data_dir, *STAR_TABLES)
    older_rows = feed.filter(
        to_date("sent_at") < (now or current_time()).date() - timedelta(weeks=2)
    )
    flows.process_delivery(feed.join(older_rows, "burst_id", "left_semi"), warehouse)
    flows.process_delivery(feed, warehouse, compact=False)

    def group_by_month(
        dataset: str, df: DataFrame, date_col: str, *extra_keys: Column
    ) -> GroupedData:
        return df.groupBy(
            lit(dataset).alias("dataset"),
            truncate_to_month(date_col).alias("sale_month"),
            *extra_keys,
        )

    block_totals = group_by_month(
        SALES.name,
        warehouse.stored(SALES).read(),
        "sale_date",
        block_index("sale_id").alias("block"),
    ).agg(
        count("*").alias("row_count"),
        count_distinct_in_block("sale_id").alias("total_orders"),
        *(
            money_sum(amount).alias(f"total_{amount}")
            for amount in ("revenue", "profit")
        ),
    )
    measures = ("row_count", "total_orders", "total_revenue", "total_profit")
    totals = subtotals(
        block_totals, ["dataset", "sale_month"], **{name: name for name in measures}
    )
    grouped_views = {
        "today_kpi": group_by_month(
            "stream_today_kpi", views.day_kpis(warehouse).read(), "sale_day"
        ),
        "daily_sales_summary": group_by_month(
            "stream_daily_summary", summary.LiveSummary(warehouse).read(), "sale_day"
        ),
        "rep_performance": group_by_month(
            "stream_rep_performance",
            views.rep_performance(warehouse).read(),
            "sale_month",
        ),
    }
    for view, grouped in grouped_views.items():
        totals = totals.union(grouped.agg(*view_totals(view)))
    return totals


def stream_enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the streaming feed with product, customer and rep attributes."""
    inputs = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    ingest.enrich_feed(
        inputs.stream(SALE_FEED), inputs.star(), warehouse, every=None
    ).awaitTermination()
    return ingest.enriched_feed(warehouse).read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed's hourly throughput, duplicates and lateness."""
    inputs = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    health.monitor_feed_health(
        inputs.stream(SALE_FEED), warehouse, every=None
    ).awaitTermination()
    return health.feed_health(warehouse).read().drop("sent_month")


def stream_today_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each day's KPIs."""
    inputs = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    views.keep_day_kpis(inputs.stream(SALES), warehouse, every=None).awaitTermination()
    return views.day_kpis(warehouse).read().drop("sale_month")


def stream_closed_day_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each day's KPIs once, when no more sales are expected for it."""
    inputs = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    closing.close_days(inputs.stream(SALES), warehouse, every=None).awaitTermination()
    return closing.closed_days(warehouse).read().drop("batch_id")


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored daily summary."""
    inputs = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    summary.keep_daily_summary(
        inputs.stream(SALES), inputs.star(), warehouse, every=None
    ).awaitTermination()
    return finalize_summary(summary.LiveSummary(warehouse).read())


def merge_feed_into_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the summary from historical sales, then upsert and return the groups affected by the feed."""
    inputs = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    sales = inputs.stream(SALES).unionByName(
        warehouse.stream(SALES).select(SALES.columns)
    )
    summary.catch_up_daily_summary(sales, inputs.star(), warehouse)
    BurstWriter(warehouse, inputs.star()).append(inputs.read(SALE_FEED))
    return summary.LiveSummary(warehouse).changes(
        summary.catch_up_daily_summary(sales, inputs.star(), warehouse)
    )


def stream_rep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each rep's monthly performance against target."""
    inputs = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    views.keep_rep_performance(
        inputs.stream(SALES), inputs.star(), warehouse, every=None
    ).awaitTermination()
    return views.rep_performance(warehouse).read()


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue per channel over a one-hour window that slides every 15 minutes."""
    inputs = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    views.keep_sliding_revenue(
        inputs.stream(SALES), warehouse, every=None
    ).awaitTermination()
    return views.sliding_revenue(warehouse).read().drop("window_month")


def stream_revenue_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the running revenue against the alert threshold; return the latest check."""
    inputs = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    alerts.watch_revenue(
        inputs.stream(SALES), inputs.star(), warehouse, every=None
    ).awaitTermination()
    return alerts.latest_revenue_check(warehouse)


def stream_target_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification for the sale that brings a rep to their monthly target."""
    inputs = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    alerts.announce_targets(
        inputs.stream(SALES), inputs.star(), warehouse, every=None
    ).awaitTermination()
    return alerts.target_notifications(warehouse).read().drop("batch_id")
