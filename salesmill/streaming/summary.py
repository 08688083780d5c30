"""Maintain the daily summary incrementally, at a cost proportional to batch size rather than to the affected days."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from salesmill.operators import views
from salesmill.schema import ID, SALES
from salesmill.sources.parquet import ParquetTable
from salesmill.sources.scratch import materialize
from salesmill.sources.warehouse import Warehouse
from salesmill.star import StarSchema
from salesmill.streaming.runner import REFRESH_INTERVAL, snapshot_tables, start
from salesmill.streaming.sinks import MergeSink

# Number of batches between compactions of the deltas into the daily partitions.
FOLD_EVERY = 120

_JOB = "daily_summary"
_SUMMARY_SCHEMA = (
    f"sale_day date, {', '.join(f'{label} string' for label in views.SUMMARY_LABELS)}, total_orders bigint, "
    "total_units bigint, total_revenue decimal(22,2), total_profit decimal(22,2), discount_sum decimal(22,2), "
    "first_batch bigint, last_batch bigint"
)


@dataclass(frozen=True)
class LiveSummary:
    """Additive summary rows, each with the first and last batch to update it. ``finalize_summary`` builds the view.

    Uses merge-on-read: each batch writes only its deltas to ``additions``, and reads merge them with ``days``.
    """

    warehouse: Warehouse

    @property
    def days(self) -> ParquetTable:
        return self.warehouse.table("live/daily_summary", _SUMMARY_SCHEMA, "sale_day")

    @property
    def additions(self) -> ParquetTable:
        return self.warehouse.table(
            "live/daily_summary_additions", _SUMMARY_SCHEMA, "last_batch"
        )

    def read(self) -> DataFrame:
        """Return one row per group, re-aggregating only days with deltas and ignoring deltas already compacted."""
        deltas = self.additions.read()
        affected_days = self.days.partition_values(deltas)
        if not affected_days:
            return self.days.read()
        is_affected = col("sale_day").cast("string").isin(affected_days)
        existing = self.days.read()
        # Rows older than the oldest delta cannot include any deltas, and Parquet statistics let the scan skip them.
        is_recent = col("last_batch") >= deltas.select(F.min("last_batch")).first()[0]
        last_compacted = (
            existing.filter(is_affected & is_recent)
            .groupBy("sale_day")
            .agg(F.max("last_batch").alias("folded"))
        )
        # Safe to broadcast: at most one row per calendar day.
        pending = deltas.join(broadcast(last_compacted), "sale_day", "left")
        pending = pending.filter(col("last_batch") > coalesce("folded", lit(-1))).drop(
            "folded"
        )
        return existing.filter(~is_affected).unionByName(
            _merge_rows(existing.filter(is_affected).unionByName(pending))
        )

    def add(
        self, batch_star: StarSchema, batch_id: int, day_orders: DataFrame | None = None
    ) -> None:
        """Add a batch's sales to the summary. Replays are idempotent, and batch 0 resets the summary."""
        batch_id_col = lit(batch_id).cast(ID)
        batch_totals = views.aggregate_daily_summary(
            batch_star, by_day=batch_id == 0, day_orders=day_orders
        )
        batch_totals = batch_totals.withColumns(
            {"first_batch": batch_id_col, "last_batch": batch_id_col}
        )
        if batch_id == 0 or batch_id % FOLD_EVERY == 1:
            self.additions.overwrite(self.additions.empty())
        if batch_id == 0:
            self.days.overwrite(batch_totals, arranged=True)
            return
        if batch_id % FOLD_EVERY:
            self.additions.partition(batch_id).overwrite(batch_totals)
            return
        pending = self.additions.read()
        MergeSink(self.days, self.warehouse.checkpoint(_JOB)).merge(
            batch_id,
            pending.select("sale_day").union(batch_star.sales.select("sale_day")),
            lambda existing: _merge_rows(
                existing.unionByName(pending).unionByName(materialize(batch_totals))
            ),
        )

    def changes(self, batches: list[int]) -> DataFrame:
        """Return the view rows changed by the latest ``batches``, with a ``merge_action`` of insert or update."""
        action = when(col("first_batch").isin(batches), "insert").otherwise("update")
        return views.finalize_summary(
            self.read().filter(col("last_batch").isin(batches)),
            action.alias("merge_action"),
        )


def keep_daily_summary(
    sales: DataFrame,
    star: StarSchema,
    warehouse: Warehouse,
    every: str | None = REFRESH_INTERVAL,
    day_orders: DataFrame | None = None,
) -> StreamingQuery:
    """Incrementally aggregate incoming sales into the warehouse's ``LiveSummary``.

    Passing ``day_orders`` (see ``views.aggregate_daily_summary``) saves the first batch a scan of the full history.
    """
    return _start_summary_query(
        sales, star, warehouse, every, batches=[], day_orders=day_orders
    )


def catch_up_daily_summary(
    sales: DataFrame, star: StarSchema, warehouse: Warehouse
) -> list[int]:
    """Add all unprocessed sales to the ``LiveSummary`` and return the ids of the batches processed."""
    batches = []
    _start_summary_query(sales, star, warehouse, None, batches).awaitTermination()
    return batches


def _start_summary_query(
    sales: DataFrame,
    star: StarSchema,
    warehouse: Warehouse,
    every: str | None,
    batches: list[int],
    day_orders: DataFrame | None = None,
) -> StreamingQuery:
    dimensions = snapshot_tables(warehouse.spark, star, SALES.parents)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        LiveSummary(warehouse).add(dimensions.for_batch(batch), batch_id, day_orders)
        if every is None:
            batches.append(batch_id)

    return start(
        sales.writeStream.foreachBatch(process_batch), warehouse.checkpoint(_JOB), every
    )


def _merge_rows(rows: DataFrame) -> DataFrame:
    batch_id_bounds = F.min("first_batch").alias("first_batch"), F.max(
        "last_batch"
    ).alias("last_batch")
    return views.merge_summary_rows(rows, *batch_id_bounds)
