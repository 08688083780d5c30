"""Plans that run the batch jobs in scratch space. Each returns its job's output, read back from storage."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from salesmill.functions.clock import current_time
from salesmill.functions.money import money_sum
from salesmill.jobs import build, database, ingest, loads, publish, sql_views
from salesmill.operators.facts import star_totals
from salesmill.plans.common import VIEW_AMOUNTS, create_scratch_warehouse, view_totals
from salesmill.schema import (
    AMOUNT,
    CUSTOMER_EDITS,
    CUSTOMERS,
    LATE_EXTRACTS,
    NEW_CUSTOMERS,
    NEW_PRODUCTS,
    NEW_REPS,
    NEW_TARGETS,
    PRODUCTS,
    REPS,
    SALE_FEED,
    SALE_MESSAGES,
    SALES,
    STAR_TABLES,
    TARGETS,
    TOTAL,
)
from salesmill.sources.embedded import create_sales_table, embedded_database
from salesmill.sources.extracts import Extracts
from salesmill.sources.jdbc import read_jdbc
from salesmill.sources.scratch import materialize, store
from salesmill.sources.warehouse import open_star


def build_star_schema(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Build a warehouse from the extracts and return its row counts."""
    now = now or current_time()
    return build.build_warehouse(
        open_star(spark, data_dir),
        create_scratch_warehouse(spark, data_dir),
        now.date(),
    )


def cluster_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sales by month, rep and time, and return totals per month and rep."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build.cluster_sales(open_star(spark, data_dir).sales, warehouse, by="rep_id")
    clustered_sales = warehouse.stored(SALES).read()
    return clustered_sales.groupBy("sale_month", "rep_id").agg(
        count("*").alias("row_count"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.sum("quantity").alias("total_units"),
        money_sum("revenue").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
    )


def load_customers(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Bulk-load the new customers."""
    now = now or current_time()
    incoming = Extracts(spark, data_dir).read(NEW_CUSTOMERS)
    return loads.load_table(
        incoming, create_scratch_warehouse(spark, data_dir, CUSTOMERS), CUSTOMERS, now
    )


def load_products(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Bulk-load the new products, whose prices arrive as strings."""
    now = now or current_time()
    incoming = Extracts(spark, data_dir).read(NEW_PRODUCTS)
    return loads.load_table(
        incoming, create_scratch_warehouse(spark, data_dir, PRODUCTS), PRODUCTS, now
    )


def load_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the new sales reps."""
    incoming = Extracts(spark, data_dir).read(NEW_REPS)
    return loads.load_table(
        incoming, create_scratch_warehouse(spark, data_dir, REPS), REPS, current_time()
    )


def load_monthly_targets(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Load this month's targets."""
    now = now or current_time()
    incoming = Extracts(spark, data_dir).read(NEW_TARGETS)
    return loads.load_targets(
        incoming,
        create_scratch_warehouse(spark, data_dir, TARGETS, *TARGETS.parents),
        now,
    )


def merge_customer_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest valid edit."""
    edits = Extracts(spark, data_dir).read(CUSTOMER_EDITS)
    return loads.merge_customer_edits(
        edits, create_scratch_warehouse(spark, data_dir, CUSTOMERS)
    )


def append_sale_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to the sales table, treating each burst as atomic."""
    warehouse = create_scratch_warehouse(spark, data_dir, SALES)
    ingest.BurstWriter(warehouse, open_star(spark, data_dir)).append(
        Extracts(spark, data_dir).read(SALE_FEED)
    )
    return ingest.read_feed_sales(warehouse)


def retry_quarantined_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed as received, then recover the bursts quarantined only for a missing price or cost."""
    star = open_star(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir, SALES)
    ingest.BurstWriter(warehouse, star).append(
        Extracts(spark, data_dir).read(SALE_FEED)
    )
    recovered = ingest.BurstWriter(
        warehouse, star, look_up_prices=True
    ).retry_quarantine()
    return ingest.read_feed_sales(warehouse).join(
        recovered, SALE_FEED.key_columns, "left_semi"
    )


def retry_bursts_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed, load late-arriving customers, products and reps, and recover the bursts that reference them."""
    inputs = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir, SALES, *SALES.parents)
    ingest.BurstWriter(warehouse, warehouse.star(), look_up_prices=True).append(
        inputs.read(SALE_FEED)
    )
    late_dimensions = {
        spec: inputs.read(extract) for spec, extract in LATE_EXTRACTS.items()
    }
    recovered = ingest.load_late_rows_and_retry(late_dimensions, warehouse)
    return ingest.read_feed_sales(warehouse).join(
        recovered, SALE_FEED.key_columns, "left_semi"
    )


def ingest_sale_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw messages into typed, validated and priced sales."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    ingest.ingest_messages(
        Extracts(spark, data_dir).read(SALE_MESSAGES),
        warehouse,
        open_star(spark, data_dir),
    )
    return ingest.message_sales(warehouse).drop("sale_id")


def append_sale_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the messages twice to exercise idempotency, then aggregate all sales by day, channel and status."""
    star = open_star(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir, SALES)
    for _ in range(2):
        ingest.ingest_messages(
            Extracts(spark, data_dir).read(SALE_MESSAGES), warehouse, star
        )
    return star_totals(
        star.replace(SALES, warehouse.stored(SALES).read()),
        ["sale_day", "channel", "status"],
        total_orders=lit(1),
        added_orders=col("message_id").isNotNull().cast("int"),
        total_revenue="revenue",
        total_profit="profit",
    )


def views_follow_appends(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Publish the views once and return their totals before and after appending the feed, and on the next day."""
    today = (now or current_time()).date()
    warehouse = create_scratch_warehouse(spark, data_dir, *STAR_TABLES)

    def summarize_views(stage: str) -> DataFrame:
        """Return each view's totals, bound to the file listing and report date at call time."""
        totals = (
            spark.table(name).agg(
                lit(stage).alias("stage"),
                lit(name).alias("view_name"),
                *view_totals(name)
            )
            for name in VIEW_AMOUNTS
        )
        return reduce(DataFrame.union, totals)

    sql_views.publish_warehouse(warehouse, today)
    # Materialize separately: within one query plan, Spark treats scans of the same path as equal despite appends.
    before_append = store(summarize_views("before"))
    ingest.BurstWriter(warehouse, warehouse.star()).append(
        Extracts(spark, data_dir).read(SALE_FEED)
    )
    after_append = summarize_views("appended")
    sql_views.set_report_date(spark, today + timedelta(days=1))
    # Nothing is written between these two stages, so one query plan lets them share all date-independent work.
    return before_append.union(
        materialize(after_append.union(summarize_views("next_day")))
    )


def database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's valid bursts into the sales table of an embedded database (local mode only)."""
    with embedded_database(spark) as target:
        create_sales_table(spark, target, "sales")
        database.export_bursts(
            Extracts(spark, data_dir).read(SALE_FEED),
            open_star(spark, data_dir),
            target,
            "sales",
        )
        read_schema = SALES.schema.add("revenue", AMOUNT).add("profit", AMOUNT)
        return materialize(
            read_jdbc(spark, target, "sales", read_schema, split_by="sale_id")
        )


def refresh_snapshot(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Rebuild the dashboard snapshot and return control totals for each dataset."""
    now = now or current_time()
    datasets = publish.refresh_snapshot(
        open_star(spark, data_dir),
        create_scratch_warehouse(spark, data_dir),
        now.date(),
    )
    amount_cols = {
        "daily_sales_summary": "total_revenue",
        "rep_performance": "actual_revenue",
        "today_kpi": "revenue_today",
        "rep_targets": "revenue_target",
    }
    return _control_totals(datasets, amount_cols, "total_amount")


def dashboard_from_snapshot(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    regions: Sequence[str] = ("North", "West"),
) -> DataFrame:
    """Write the snapshot, then serve the full dashboard page for the selected regions using only that snapshot."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    publish.refresh_snapshot(
        open_star(spark, data_dir), warehouse, (now or current_time()).date()
    )
    return publish.serve_dashboard(warehouse, regions)


def weekly_report(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Write the weekly report for ``now`` (default: the next scheduled run) and return control totals per dataset."""
    now = now or publish.next_report_time(current_time())
    datasets = publish.write_weekly_report(
        open_star(spark, data_dir), create_scratch_warehouse(spark, data_dir), now
    )
    amount_cols = dict.fromkeys(datasets, "total_revenue") | {
        "rep_table": "actual_revenue"
    }
    week = lit(publish.report_week(now)).alias("report_week")
    return _control_totals(datasets, amount_cols, "total_revenue").select(week, "*")


def revenue_alert(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Check total revenue against the alert threshold."""
    now = now or current_time()
    return publish.check_revenue_threshold(
        open_star(spark, data_dir), create_scratch_warehouse(spark, data_dir), now
    )


def _control_totals(
    datasets: Mapping[str, DataFrame], amount_cols: Mapping[str, str], total_col: str
) -> DataFrame:
    """Return one row per dataset with its row count and the sum of its amount column."""
    totals = (
        df.agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            F.sum(amount_cols[name]).cast(TOTAL).alias(total_col),
        )
        for name, df in datasets.items()
    )
    return reduce(DataFrame.union, totals)
