"""Streaming jobs that ingest and enrich the live feed and refresh the dashboard cards."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from salesmill.functions.money import zero_if_null
from salesmill.jobs.ingest import BurstWriter
from salesmill.operators import measures
from salesmill.operators.dashboard import ALERT_THRESHOLD, check_threshold
from salesmill.operators.facts import enrich_sales
from salesmill.operators.grouping import subtotals
from salesmill.schema import SALE_FEED, SALES, TEXT
from salesmill.sources.parquet import ParquetTable
from salesmill.sources.scratch import materialize
from salesmill.sources.warehouse import Warehouse
from salesmill.star import StarSchema
from salesmill.streaming.alerts import alert_log, log_alert
from salesmill.streaming.runner import INGEST_INTERVAL, snapshot_tables, start

_CARDS_PATH = "live/cards"
_CARD_COLUMNS = (
    "total_revenue",
    "total_orders",
    "avg_order_value",
    "profit_margin_pct",
    "is_below",
)
_ATTRIBUTES = (
    "category",
    "sub_category",
    "region",
    "state",
    "city",
    "segment",
    "rep_name",
    "department",
)


def ingest_feed(
    feed: DataFrame,
    star: StarSchema,
    warehouse: Warehouse,
    every: str | None = INGEST_INTERVAL,
) -> StreamingQuery:
    """Price, validate and append incoming bursts exactly once; quarantine invalid bursts and continue.

    All lines of a burst must arrive in the same micro-batch. Duplicates may arrive at any time.
    """
    dimensions = snapshot_tables(warehouse.spark, star, SALES.parents)
    writer = BurstWriter(warehouse, dimensions, look_up_prices=True, job="ingest feed")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        writer.append(batch)

    return start(
        feed.writeStream.foreachBatch(process_batch),
        warehouse.checkpoint("ingest_feed"),
        every,
    )


def run_live_system(
    feed: DataFrame,
    star: StarSchema,
    warehouse: Warehouse,
    every: str | None = INGEST_INTERVAL,
    threshold: Decimal = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Ingest the feed like ``ingest_feed``, refreshing ``live_cards`` and checking revenue after every batch.

    The card totals are stored with the last arrival they include as a high-water mark. Aggregation
    resumes from that mark after a restart, or when another job has appended sales.
    """
    dimensions = snapshot_tables(warehouse.spark, star, SALES.parents)
    writer = BurstWriter(warehouse, dimensions, look_up_prices=True, job="live system")
    published = warehouse.published(_CARDS_PATH)

    def refresh_cards(appended_sales: DataFrame | None = None) -> DataFrame:
        published_state = published.marker.read()
        warehouse_state = warehouse.book.state()
        if published_state.get("build") == warehouse_state["build"]:
            previous_totals = published.read()["totals"]
            high_water_mark = published_state["arrival"]
        else:
            history = warehouse.stored(SALES).read().filter(col("arrival").isNull())
            previous_totals = measures.summarize_sales_by(
                dimensions.replace(SALES, history)
            )
            high_water_mark = 0
        if high_water_mark == warehouse_state["arrival"]:
            new_sales = warehouse.stored(SALES).empty()
        elif high_water_mark + 1 == warehouse_state["arrival"] == writer.last_arrival:
            new_sales = appended_sales
        else:
            new_sales = (
                warehouse.stored(SALES)
                .read()
                .filter(
                    col("arrival").between(
                        high_water_mark + 1, warehouse_state["arrival"]
                    )
                )
            )
        deltas = subtotals(new_sales, [], **measures.sale_amounts())
        totals = materialize(
            subtotals(
                previous_totals.unionByName(deltas), [], **measures.ADDITIVE_MEASURES
            )
        )
        check_result = check_threshold(measures.with_ratios(totals), threshold)
        cards = check_result.withColumn(
            "total_orders", zero_if_null("total_orders")
        ).select(*_CARD_COLUMNS)
        published.replace(
            {"cards": cards, "totals": totals},
            build=warehouse_state["build"],
            arrival=warehouse_state["arrival"],
        )
        return check_result

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        log_alert(
            alert_log(warehouse, "live_system"),
            refresh_cards(writer.append(batch)),
            batch_id,
        )

    refresh_cards()
    return start(
        feed.writeStream.foreachBatch(process_batch),
        warehouse.checkpoint("live_system"),
        every,
    )


def live_cards(warehouse: Warehouse) -> DataFrame:
    """Return a single row with the four dashboard card values and the revenue alert status."""
    return warehouse.published(_CARDS_PATH).read()["cards"]


def enrich_feed(
    feed: DataFrame,
    star: StarSchema,
    warehouse: Warehouse,
    every: str | None = INGEST_INTERVAL,
) -> StreamingQuery:
    """Append feed lines with matching dimension keys to ``enriched_feed``, without validation or deduplication."""
    table = enriched_feed(warehouse)
    dimensions = snapshot_tables(warehouse.spark, star, SALES.parents)
    writer = (
        table.conform(enrich_sales(feed, dimensions))
        .writeStream.format("parquet")
        .option("path", table.path)
    )
    return start(writer, warehouse.checkpoint("enrich_feed", across_builds=True), every)


def enriched_feed(warehouse: Warehouse) -> ParquetTable:
    """Return the table of feed lines enriched with product, customer and rep attributes."""
    feed_fields = [field for field in SALE_FEED.schema if field.name != "sent_at"]
    return warehouse.table(
        "live/enriched_feed",
        StructType(feed_fields + [StructField(name, TEXT) for name in _ATTRIBUTES]),
    )
