"""Entry points that orchestrate multiple streaming jobs."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from salesmill.functions.clock import current_time, timestamp_ntz_literal
from salesmill.jobs.build import compact_sales
from salesmill.jobs.ingest import BurstWriter
from salesmill.operators.trends import with_digest
from salesmill.operators.views import today_kpi
from salesmill.schema import SALES
from salesmill.session import run_concurrently
from salesmill.sources.parquet import ParquetTable
from salesmill.sources.warehouse import Warehouse
from salesmill.star import StarSchema
from salesmill.streaming.ingest import ingest_feed
from salesmill.streaming.runner import INGEST_INTERVAL
from salesmill.streaming.summary import keep_daily_summary
from salesmill.streaming.views import (
    DAY_KPIS_SCHEMA,
    day_kpis,
    keep_day_kpis,
    keep_rep_performance,
)

KPI_CHECK_SECONDS = 3600


def run_feed_with_kpi_log(
    feed: DataFrame,
    star: StarSchema,
    warehouse: Warehouse,
    every: str | None = INGEST_INTERVAL,
    clock: Callable[[], datetime] = current_time,
    check_seconds: float = KPI_CHECK_SECONDS,
    job: Callable[
        [DataFrame, StarSchema, Warehouse, str | None], StreamingQuery
    ] = ingest_feed,
) -> None:
    """Run ``job`` on the feed until it terminates, appending the KPIs for the ``clock`` date to ``kpi_log``.

    An entry is logged at the start, every ``check_seconds`` whether or not sales have arrived, and at the end.
    """

    def log_kpis(stage: str) -> None:
        now = clock()
        entry = with_digest(today_kpi(warehouse.star().sales, now.date()))
        kpi_log(warehouse).append(
            entry.withColumns(
                {"logged_at": timestamp_ntz_literal(now), "stage": lit(stage)}
            )
        )

    log_kpis("start")
    query = job(feed, star, warehouse, every)
    try:
        while not query.awaitTermination(check_seconds):
            log_kpis("check")
    finally:
        query.stop()
    log_kpis("final")


def kpi_log(warehouse: Warehouse) -> ParquetTable:
    """Return the table of daily KPI snapshots and text digests logged at each ``stage`` of a run."""
    kpi_schema = DAY_KPIS_SCHEMA.replace("sale_day", "today")
    return warehouse.table(
        "live/kpi_log",
        f"logged_at timestamp_ntz, stage string, {kpi_schema}, digest string",
    )


def process_delivery(
    delivery: DataFrame, warehouse: Warehouse, compact: bool = True
) -> None:
    """Ingest a feed delivery, refresh the three live views, and optionally compact the resulting small files."""
    star = warehouse.star()
    BurstWriter(warehouse, star, look_up_prices=True).append(delivery)
    sales = warehouse.stream(SALES)
    queries = [
        keep_day_kpis(sales, warehouse, every=None),
        keep_rep_performance(sales, star, warehouse, every=None),
    ]
    run_concurrently(
        warehouse.spark,
        [partial(StreamingQuery.awaitTermination, query) for query in queries],
    )
    # Run the summary last, because it sizes its files using the order counts from the refreshed daily KPIs.
    day_orders = (
        day_kpis(warehouse).read().selectExpr("sale_day", "orders_today AS orders")
    )
    keep_daily_summary(
        sales, star, warehouse, every=None, day_orders=day_orders
    ).awaitTermination()
    if compact:
        compact_sales(warehouse)
