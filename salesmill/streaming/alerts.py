"""Streaming jobs that alert when revenue is below the threshold or a rep reaches their target."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    localtimestamp,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from salesmill.functions.money import zero_if_null
from salesmill.operators.dashboard import ALERT_THRESHOLD, check_threshold
from salesmill.operators.facts import star_subtotals
from salesmill.operators.grouping import subtotals
from salesmill.operators.ranking import add_running_sums
from salesmill.operators.sizing import prepare_lookup
from salesmill.operators.targets import REP_MONTH_KEY, positive_monthly_targets
from salesmill.schema import ID, SALES, TOTAL
from salesmill.sources.parquet import ParquetTable
from salesmill.sources.scratch import materialize
from salesmill.sources.warehouse import Warehouse
from salesmill.star import StarSchema, with_derived_columns
from salesmill.streaming.runner import (
    ALERT_INTERVAL,
    REFRESH_INTERVAL,
    snapshot_tables,
    start,
)
from salesmill.streaming.sinks import MergeSink, write_batch

_NOTIFICATION_SCHEMA = "sale_id bigint, sale_date timestamp_ntz, running_revenue decimal(22,2), month_target decimal(22,2)"


def watch_revenue(
    sales: DataFrame,
    star: StarSchema,
    warehouse: Warehouse,
    every: str | None = ALERT_INTERVAL,
    threshold: Decimal = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Check cumulative revenue after every batch, and log an alert whenever it is below ``threshold``.

    Each check adds its batch to the previous totals and is stored under its batch id, so a
    replayed batch neither double-counts nor duplicates alerts.
    """
    dimensions = snapshot_tables(warehouse.spark, star, SALES.parents)
    checks = revenue_checks(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_totals = star_subtotals(
            dimensions.for_batch(batch),
            [],
            total_orders=lit(1),
            total_revenue="revenue",
        )
        previous_totals = (
            checks.partition(batch_id - 1).read().select(batch_totals.columns)
        )
        running_totals = subtotals(
            previous_totals.union(batch_totals),
            [],
            **{name: zero_if_null(name) for name in batch_totals.columns},
        )
        result = materialize(check_threshold(running_totals, threshold))
        write_batch(checks, batch_id, result)
        log_alert(alert_log(warehouse, "watch_revenue"), result, batch_id)

    return start(
        sales.writeStream.foreachBatch(process_batch),
        warehouse.checkpoint("watch_revenue"),
        every,
    )


def revenue_checks(warehouse: Warehouse) -> ParquetTable:
    """Return the table of all check results written by ``watch_revenue``."""
    return warehouse.table(
        "live/revenue_checks",
        "total_orders bigint, total_revenue decimal(22,2), threshold decimal(12,2), is_below boolean, batch_id bigint",
        "batch_id",
    )


def latest_revenue_check(
    warehouse: Warehouse, threshold: Decimal = ALERT_THRESHOLD
) -> DataFrame:
    """Return the latest row of ``revenue_checks``, or a zero-sales result if no batch has run yet."""
    checks = revenue_checks(warehouse)
    default_row = checks.conform(
        warehouse.spark.range(1).selectExpr("0L AS total_orders", "-1L AS batch_id")
    )
    combined = checks.read().unionByName(check_threshold(default_row, threshold))
    return combined.orderBy(desc("batch_id")).limit(1).drop("batch_id")


def alert_log(warehouse: Warehouse, job: str) -> ParquetTable:
    """Return a streaming job's revenue alert table, with at most one row per batch."""
    schema = "checked_at timestamp_ntz, total_revenue decimal(22,2), threshold decimal(12,2), batch_id bigint"
    return warehouse.table(f"alerts/{job}", schema, "batch_id")


def log_alert(
    alert_table: ParquetTable, check_result: DataFrame, batch_id: int
) -> None:
    """Write the single-row ``check_result`` as the batch's alert if revenue is below the threshold."""
    if check_result.first().is_below:
        alert_table.partition(batch_id).overwrite(
            check_result.withColumn("checked_at", localtimestamp())
        )


def announce_targets(
    sales: DataFrame,
    star: StarSchema,
    warehouse: Warehouse,
    every: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Write a notification for the sale that first meets a rep's monthly target. Sales must arrive in id order.

    Late sales count towards their sale month. Subsequent negative revenue does not retract a notification.
    """
    targets = materialize(positive_monthly_targets(star.targets))
    progress = warehouse.table(
        "live/target_progress",
        f"rep_id bigint, sale_month date, so_far decimal(22,2), reached struct<{_NOTIFICATION_SCHEMA}>, batch_id bigint",
        "sale_month",
    )
    sink = MergeSink(progress, warehouse.checkpoint("announce_targets"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sink.merge(
            batch_id,
            batch,
            lambda existing: _update_target_progress(
                existing, batch, targets, batch_id
            ),
        )
        notifications = (
            progress.read()
            .filter(col("batch_id") == batch_id)
            .select(*REP_MONTH_KEY, "reached.*")
        )
        write_batch(target_notifications(warehouse), batch_id, notifications)

    sales_stream = with_derived_columns(sales).select(
        *REP_MONTH_KEY, "sale_id", "sale_date", "revenue"
    )
    return start(
        sales_stream.writeStream.foreachBatch(process_batch),
        warehouse.checkpoint("announce_targets"),
        every,
    )


def target_notifications(warehouse: Warehouse) -> ParquetTable:
    """Return the table of reached targets, one row per rep and month, partitioned by the triggering batch."""
    schema = f"rep_id bigint, sale_month date, {_NOTIFICATION_SCHEMA}, batch_id bigint"
    return warehouse.table("alerts/targets_reached", schema, "batch_id")


def _update_target_progress(
    progress: DataFrame, sales: DataFrame, targets: DataFrame, batch_id: int
) -> DataFrame:
    """Add ``sales`` to each rep's monthly progress, and record the first sale that reaches the target.

    Sales are sorted only where the target is still unmet and the batch's positive revenue could reach it.
    """
    batch_totals = subtotals(
        sales,
        REP_MONTH_KEY,
        count=lit(1),
        added="revenue",
        gains=greatest("revenue", lit(0)),
    )
    rep_months = materialize(
        progress.join(batch_totals, REP_MONTH_KEY, "full").withColumn(
            "before", zero_if_null("so_far")
        )
    )
    reachable_targets = (
        rep_months.filter(col("reached").isNull())
        .join(targets, REP_MONTH_KEY)
        .filter(col("before") + col("gains") >= col("month_target"))
        .select(*REP_MONTH_KEY, "before", "month_target")
    )
    (max_group_size,) = rep_months.select(F.max("count")).first()
    candidates = sales.join(prepare_lookup(reachable_targets), REP_MONTH_KEY)
    running_totals = add_running_sums(
        candidates, ["sale_id"], REP_MONTH_KEY, max_group_size, in_batch=col("revenue")
    )
    target_crossings = (
        running_totals.withColumn(
            "running_revenue", (col("before") + col("in_batch")).cast(TOTAL)
        )
        .filter(col("running_revenue") >= col("month_target"))
        .groupBy(*REP_MONTH_KEY)
        .agg(
            F.min(
                struct("sale_id", "sale_date", "running_revenue", "month_target")
            ).alias("crossing")
        )
    )
    return rep_months.join(target_crossings, REP_MONTH_KEY, "left").select(
        *REP_MONTH_KEY,
        (col("before") + zero_if_null("added")).cast(TOTAL).alias("so_far"),
        coalesce("reached", "crossing").alias("reached"),
        when(col("crossing").isNull(), col("batch_id"))
        .otherwise(lit(batch_id).cast(ID))
        .alias("batch_id"),
    )
