"""Hourly health metrics for the live feed: throughput, duplicate deliveries and late sales."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from salesmill.functions.clock import (
    truncate_to_day,
    floor_timestamp,
    truncate_to_month,
    seconds_between,
)
from salesmill.operators.sizing import prefilter_by_batch_keys
from salesmill.session import run_concurrently
from salesmill.sources.ledger import LedgerPages, ledger_table
from salesmill.sources.parquet import ParquetTable
from salesmill.sources.scratch import materialize
from salesmill.sources.warehouse import Warehouse
from salesmill.streaming.runner import REFRESH_INTERVAL, start
from salesmill.streaming.sinks import MergeSink

_COUNT_COLUMNS = ("delivered_rows", "line_count", "burst_count", "late_lines")
_BURST_KEY = ["sent_hour", "burst_id"]
_LINE_KEY = [*_BURST_KEY, "line_no"]


def monitor_feed_health(
    feed: DataFrame, warehouse: Warehouse, every: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain one row of metrics per ``sent_hour`` in ``feed_health``.

    Duplicates may arrive at any time, so seen lines are tracked in a ledger table rather than the
    state store. Each batch reads only the ledger pages for its own hours, as of the previous batch.
    """
    schema = "sent_hour timestamp_ntz, burst_id bigint, line_no int, batch_id bigint"
    ledger = ledger_table(warehouse, "live/feed_lines_seen", schema)
    sink = MergeSink(feed_health(warehouse), warehouse.checkpoint("watch_feed"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lines = materialize(
            batch.groupBy(batch.columns).agg(count("*").alias("deliveries"))
        )
        pages = LedgerPages.of(ledger, lines, slot_minutes=60)
        ledger_rows = ledger.empty() if batch_id == 0 else pages.read()
        seen_lines = prefilter_by_batch_keys(ledger_rows, batch, "burst_id").filter(
            col("batch_id") < batch_id
        )
        deltas = _compute_burst_deltas(lines, seen_lines.select(_LINE_KEY).distinct())
        write_ledger = ledger.overwrite if batch_id == 0 else ledger.append
        writes = [
            partial(
                sink.merge,
                batch_id,
                lines,
                lambda existing: _aggregate_by_hour(existing.unionByName(deltas)),
            ),
            partial(
                write_ledger,
                pages.filed(lines).withColumn("batch_id", lit(batch_id).cast("long")),
            ),
        ]
        run_concurrently(warehouse.spark, writes)

    deliveries = feed.select(
        "burst_id",
        "line_no",
        floor_timestamp("sent_at", 60).alias("sent_hour"),
        "sent_at",
        truncate_to_month("sent_at").alias("sent_month"),
        (truncate_to_day("sale_date") < truncate_to_day("sent_at")).alias("is_late"),
        seconds_between(col("sale_date"), col("sent_at")).alias("delay_seconds"),
    )
    return start(
        deliveries.writeStream.foreachBatch(process_batch),
        warehouse.checkpoint("watch_feed"),
        every,
    )


def feed_health(warehouse: Warehouse) -> ParquetTable:
    """Return the hourly metrics table: delivered rows, distinct lines and bursts, lines from earlier days, and max delay."""
    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    schema = f"sent_hour timestamp_ntz, {count_fields}, max_delay_seconds bigint, sent_month date"
    return warehouse.table("live/feed_health", schema, "sent_month")


def _compute_burst_deltas(lines: DataFrame, seen_lines: DataFrame) -> DataFrame:
    """Compute each burst's contribution to the hourly metrics, using ``seen_lines`` to detect duplicates."""
    is_new = col("known_line").isNull()
    bursts = (
        lines.join(seen_lines.withColumn("known_line", lit(True)), _LINE_KEY, "left")
        .groupBy("sent_month", *_BURST_KEY)
        .agg(
            F.sum("deliveries").alias("delivered_rows"),
            count_if(is_new).alias("line_count"),
            count_if(is_new & col("is_late")).alias("late_lines"),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
    )
    seen_bursts = seen_lines.select(*_BURST_KEY, lit(0).alias("burst_count")).distinct()
    return (
        bursts.join(seen_bursts, _BURST_KEY, "left")
        .fillna({"burst_count": 1})
        .drop("burst_id")
    )


def _aggregate_by_hour(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("sent_hour", "sent_month").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )
