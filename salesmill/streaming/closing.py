"""Finalize each day's KPIs once, keeping streaming state bounded without dropping late sales."""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, unix_date
from pyspark.sql.streaming import StreamingQuery

from salesmill.functions.clock import current_time
from salesmill.operators import views
from salesmill.operators.grouping import subtotals
from salesmill.schema import ID, SALES, TEXT
from salesmill.session import run_concurrently
from salesmill.sources.markers import VersionedDatasets
from salesmill.sources.parquet import ParquetTable
from salesmill.sources.scratch import materialize
from salesmill.sources.warehouse import Warehouse
from salesmill.star import with_derived_columns
from salesmill.streaming.runner import REFRESH_INTERVAL, start
from salesmill.streaming.sinks import write_batch
from salesmill.streaming.views import DAY_KPIS_SCHEMA

# Sales can be posted up to this many days after their sale date.
ALLOWED_LATENESS_DAYS = 60
# A day advances the watermark only if there were also sales within this many days before it.
_CONFIRMATION_DAYS = 7

_JOB = "close_days"
_EPOCH = date(1970, 1, 1)
_MIN_EPOCH_DAY = -(2**31)


def close_days(
    sales: DataFrame,
    warehouse: Warehouse,
    every: str | None = REFRESH_INTERVAL,
    lateness_days: int = ALLOWED_LATENESS_DAYS,
    clock: Callable[[], datetime] = current_time,
) -> StreamingQuery:
    """Move a day from ``open_days`` to ``closed_days`` once event time is ``lateness_days`` past its end.

    Sales dated after the ``clock`` date, or on an outlier date (e.g. a mistyped year), count towards
    their own day but do not advance the watermark. Sales for a closed day go to ``late_sales``.
    Every sale is therefore counted in exactly one of the three datasets.
    """
    state = _open_days_state(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_commit = {
            "batch_id": -1,
            "first_open": _MIN_EPOCH_DAY,
        } | state.marker.read()
        if batch_id <= last_commit["batch_id"]:
            return
        epoch_day = unix_date("sale_day")
        daily_totals = views.aggregate_kpis(
            batch.filter(epoch_day >= last_commit["first_open"]), ["sale_day"]
        )
        if state.exists():
            combined = daily_totals.unionByName(state.read()["days"])
            daily_totals = subtotals(
                combined,
                ["sale_day"],
                **{name: name for name in daily_totals.columns[1:]},
            )
        daily_totals = materialize(daily_totals)
        watermark = max(
            last_commit["first_open"],
            _latest_trading_day(daily_totals, clock().date()) - lateness_days,
        )
        late_rows = batch.filter(epoch_day < last_commit["first_open"]).withColumn(
            "reason", lit("day closed")
        )
        closed_kpis = views.finalize_kpis(
            daily_totals.filter(epoch_day < watermark), ["sale_day"]
        )
        outputs = [
            (closed_days(warehouse), closed_kpis),
            (late_sales(warehouse), late_rows),
        ]
        run_concurrently(
            warehouse.spark,
            [partial(write_batch, table, batch_id, rows) for table, rows in outputs],
        )
        state.replace(
            {"days": daily_totals.filter(epoch_day >= watermark)},
            batch_id=batch_id,
            first_open=watermark,
        )

    return start(
        with_derived_columns(sales).writeStream.foreachBatch(process_batch),
        warehouse.checkpoint(_JOB),
        every,
    )


def closed_days(warehouse: Warehouse) -> ParquetTable:
    """Return the table of final KPIs for closed days, partitioned by the batch that closed them."""
    return warehouse.table(
        "live/closed_days", f"{DAY_KPIS_SCHEMA}, batch_id bigint", "batch_id"
    )


def open_days(warehouse: Warehouse) -> DataFrame:
    """Return the current KPIs for days that are still open."""
    return views.finalize_kpis(_open_days_state(warehouse).read()["days"], ["sale_day"])


def late_sales(warehouse: Warehouse) -> ParquetTable:
    """Return the table of sales that arrived after their day was closed, each with a ``reason``."""
    return warehouse.table(
        "live/set_aside_sales",
        SALES.schema.add("reason", TEXT).add("batch_id", ID),
        "batch_id",
    )


def restated_days(warehouse: Warehouse) -> DataFrame:
    """Return corrected KPIs for the ``closed_days`` that have late sales, with a ``late_orders`` count."""
    late_totals = views.aggregate_kpis(
        with_derived_columns(late_sales(warehouse).read()), ["sale_day"]
    )
    closed_totals = (
        closed_days(warehouse)
        .read()
        .select(late_totals.columns)
        .withColumn("late_orders", lit(0))
    )
    combined = late_totals.withColumn("late_orders", col("orders_today")).unionByName(
        closed_totals
    )
    daily_totals = subtotals(
        combined, ["sale_day"], **{name: name for name in combined.columns[1:]}
    )
    return views.finalize_kpis(
        daily_totals.filter(col("late_orders") > 0), ["sale_day", "late_orders"]
    )


def _open_days_state(warehouse: Warehouse) -> VersionedDatasets:
    return VersionedDatasets(warehouse.spark, f"{warehouse.checkpoint(_JOB)}/open_days")


def _latest_trading_day(daily_totals: DataFrame, today: date) -> int:
    """Return the latest confirmed trading day up to ``today``, in days since the Unix epoch."""
    days = daily_totals.select(unix_date("sale_day").alias("day"))
    confirmed_days = days.select(
        explode(sequence(col("day") + 1, col("day") + _CONFIRMATION_DAYS)).alias("day")
    )
    trading_days = days.filter(col("day") <= (today - _EPOCH).days).join(
        confirmed_days, "day", "left_semi"
    )
    return trading_days.select(coalesce(F.max("day"), lit(_MIN_EPOCH_DAY))).first()[0]
