"""Streaming jobs that maintain the daily KPI, rep performance and sliding-window revenue tables.

Late sales are always included, so once a stream is drained its table equals the batch view. Small
aggregates are kept in Spark's state store. Sliding-window state would grow without bound, so those
aggregates are merged into the table's partitions instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from salesmill.functions.clock import floor_timestamp, truncate_to_month
from salesmill.operators import views
from salesmill.operators.grouping import subtotals, totals
from salesmill.schema import REPS, TARGETS
from salesmill.sources.parquet import ParquetTable
from salesmill.sources.scratch import materialize
from salesmill.sources.warehouse import Warehouse
from salesmill.star import StarSchema, with_derived_columns
from salesmill.streaming.runner import (
    REFRESH_INTERVAL,
    snapshot_tables,
    start,
    start_stateful,
)
from salesmill.streaming.sinks import MergeSink

WINDOW_MINUTES, SLIDE_MINUTES = 60, 15

# The state holds only one row per day, so a few partitions are enough on any cluster.
_DAILY_STATE_PARTITIONS = 4

DAY_KPIS_SCHEMA = (
    "sale_day date, orders_today bigint, revenue_today decimal(22,2), profit_today decimal(22,2), "
    "avg_order_value decimal(16,6), returns bigint"
)


def keep_day_kpis(
    sales: DataFrame, warehouse: Warehouse, every: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain one row of KPIs per day in ``day_kpis``."""
    sink = MergeSink(day_kpis(warehouse), warehouse.checkpoint("day_kpis"))
    group_keys = ["sale_day", "sale_month"]

    def upsert_batch(daily_totals: DataFrame, batch_id: int) -> None:
        sink.upsert(batch_id, views.finalize_kpis(daily_totals, group_keys), group_keys)

    writer = views.aggregate_kpis(
        with_derived_columns(sales), group_keys
    ).writeStream.outputMode("update")
    return start_stateful(
        writer.foreachBatch(upsert_batch),
        warehouse,
        "day_kpis",
        every,
        _DAILY_STATE_PARTITIONS,
    )


def day_kpis(warehouse: Warehouse) -> ParquetTable:
    """Return the table of KPIs for each day with sales, partitioned by month."""
    return warehouse.table(
        "live/day_kpis", f"{DAY_KPIS_SCHEMA}, sale_month date", "sale_month"
    )


def keep_rep_performance(
    sales: DataFrame,
    star: StarSchema,
    warehouse: Warehouse,
    every: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Maintain the rows for each rep and month in ``rep_performance``."""
    dimensions = snapshot_tables(warehouse.spark, star, [REPS, TARGETS])
    sink = MergeSink(
        rep_performance(warehouse), warehouse.checkpoint("rep_performance")
    )

    def upsert_batch(actuals: DataFrame, batch_id: int) -> None:
        sink.upsert(
            batch_id, views.join_targets(actuals, dimensions), ["rep_id", "sale_month"]
        )

    writer = views.aggregate_monthly_actuals(
        with_derived_columns(sales)
    ).writeStream.outputMode("update")
    return start_stateful(
        writer.foreachBatch(upsert_batch), warehouse, "rep_performance", every
    )


def rep_performance(warehouse: Warehouse) -> ParquetTable:
    """Return the rep performance table, partitioned by month."""
    return warehouse.table(
        "live/rep_performance",
        "rep_id bigint, rep_name string, region string, department string, sale_month string, "
        "actual_revenue decimal(22,2), actual_profit decimal(22,2), total_orders bigint, "
        "revenue_target decimal(12,2), unit_target int, target_achieved_pct decimal(26,2)",
        "sale_month",
    )


def keep_sliding_revenue(
    sales: DataFrame, warehouse: Warehouse, every: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain orders and revenue per channel in ``sliding_revenue``, over one-hour windows sliding every 15 minutes.

    Sales are pre-aggregated into 15-minute buckets before being exploded into their four overlapping windows.
    """
    sink = MergeSink(
        sliding_revenue(warehouse), warehouse.checkpoint("sliding_revenue")
    )
    group_keys = ["window_start", "window_end", "window_month", "channel"]
    sum_columns = {"total_orders": "total_orders", "total_revenue": "total_revenue"}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        bucket_totals = materialize(
            subtotals(
                batch, ["step", "channel"], total_orders=lit(1), total_revenue="revenue"
            )
        )
        windows = (
            bucket_totals.withColumn(
                "lead", explode(lit(list(range(0, WINDOW_MINUTES, SLIDE_MINUTES))))
            )
            .withColumn("window_start", col("step") - make_dt_interval(mins="lead"))
            .withColumn(
                "window_end",
                col("window_start") + make_dt_interval(mins=lit(WINDOW_MINUTES)),
            )
            .withColumn("window_month", truncate_to_month("window_start"))
            .select(*group_keys, *sum_columns)
        )
        sink.merge(
            batch_id,
            windows,
            lambda existing: totals(
                existing.unionByName(windows), group_keys, **sum_columns
            ),
        )

    sales_stream = with_derived_columns(sales).select(
        floor_timestamp("sale_date", SLIDE_MINUTES).alias("step"), "channel", "revenue"
    )
    return start(
        sales_stream.writeStream.foreachBatch(process_batch),
        warehouse.checkpoint("sliding_revenue"),
        every,
    )


def sliding_revenue(warehouse: Warehouse) -> ParquetTable:
    """Return the table of orders and revenue per window and channel, partitioned by window start month."""
    return warehouse.table(
        "live/sliding_revenue",
        "window_start timestamp_ntz, window_end timestamp_ntz, channel string, total_orders bigint, "
        "total_revenue decimal(22,2), window_month date",
        "window_month",
    )
