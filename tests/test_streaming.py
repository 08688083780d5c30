"""Tests that streaming job output matches the reference SQL across micro-batches and restarts."""

import os
import shutil
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesmill.jobs.build import cluster_sales, compact_sales
from salesmill.jobs.ingest import BurstWriter, read_feed_sales, rejected_lines_table
from salesmill.operators.views import (
    daily_sales_summary,
    finalize_summary,
    rep_performance,
)
from salesmill.plans.common import load_reference_sql
from salesmill.schema import CUSTOMERS, SALE_FEED, SALES, TableSpec
from salesmill.sources.extracts import Extracts
from salesmill.streaming import alerts, closing, flows, health, ingest, summary, views
from tests.comparison import assert_same_rows, run_sql, to_sorted_tuples
from tests.samples import (
    make_arrow_table,
    make_feed_line,
    make_df,
    make_sale,
    make_small_star,
)


class StreamInputDir:
    """A streaming file source directory in which each file written by a test becomes one micro-batch."""

    def __init__(self, spark, folder: Path, spec: TableSpec):
        self._files = folder / f"{spec.name}.parquet"
        self._files.mkdir()
        self.stream = Extracts(spark, str(folder)).stream(spec, max_bytes=1)

    def deliver(self, table: pa.Table) -> None:
        file_index = len(list(self._files.iterdir()))
        staging_path = self._files / "_unfinished"
        pq.write_table(table, staging_path)
        os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
        staging_path.rename(self._files / f"{file_index}.parquet")


@pytest.fixture
def interrupted(spark, tmp_path, awkward_data, warehouse):
    """Run a job over the edge-case data in three batches, simulating a crash just before the second commit."""

    def run_with_restart(
        spec: TableSpec, job: Callable[[DataFrame], StreamingQuery]
    ) -> None:
        source = StreamInputDir(spark, tmp_path, spec)
        table = pq.read_table(f"{awkward_data}/{spec.name}.parquet")
        first, second, third = (
            split_feed(table)
            if spec == SALE_FEED
            else (table[:60], table[60:300], table[300:])
        )
        source.deliver(first)
        source.deliver(second)
        job(source.stream).awaitTermination()
        delete_checkpoint_commit(warehouse, batch_id=1)
        source.deliver(third)
        resumed_query = job(source.stream)
        resumed_query.awaitTermination()
        assert [progress["batchId"] for progress in resumed_query.recentProgress] == [
            1,
            2,
        ]

    return run_with_restart


@pytest.fixture
def defined(awkward_data):
    return lambda name: run_sql(awkward_data, load_reference_sql(name))


@pytest.fixture
def awkward_star(spark, awkward_data):
    return Extracts(spark, awkward_data).star()


def split_feed(feed: pa.Table) -> list[pa.Table]:
    """Split the edge-case feed into two batches of bursts and a third with the duplicates, which come last in it."""
    distinct_count = feed.group_by(SALE_FEED.key_columns).aggregate([]).num_rows
    is_early = pc.field("burst_id") <= 40
    return [
        feed[:distinct_count].filter(is_early),
        feed[:distinct_count].filter(~is_early),
        feed[distinct_count:],
    ]


def delete_checkpoint_commit(warehouse, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash after its output was written."""
    for file in Path(warehouse.root).glob("checkpoints/*/commits/*"):
        if file.name in (str(batch_id), f".{batch_id}.crc"):
            file.unlink()


def test_live_system_updates_cards_and_alerts_once_per_batch(
    interrupted, defined, awkward_star, warehouse
):
    warehouse.store(awkward_star, [SALES])
    interrupted(
        SALE_FEED,
        lambda feed: ingest.run_live_system(
            feed, awkward_star, warehouse, None, threshold=10**9
        ),
    )
    cards = ingest.live_cards(warehouse)
    assert_same_rows(
        cards.drop("is_below"), defined("cards_with_feed").drop_columns("is_below")
    )
    assert to_sorted_tuples(
        alerts.alert_log(warehouse, "live_system").read(), "batch_id"
    ) == [(0,), (1,), (2,)]


def test_enriched_feed_preserves_source_duplicates_and_adds_none(
    interrupted, defined, awkward_star, warehouse
):
    interrupted(
        SALE_FEED,
        lambda feed: ingest.enrich_feed(feed, awkward_star, warehouse, every=None),
    )
    assert_same_rows(ingest.enriched_feed(warehouse).read(), defined("enriched_feed"))


def test_feed_health_detects_duplicates_across_batches(interrupted, defined, warehouse):
    interrupted(
        SALE_FEED, lambda feed: health.monitor_feed_health(feed, warehouse, every=None)
    )
    assert_same_rows(
        health.feed_health(warehouse).read().drop("sent_month"), defined("feed_health")
    )


@pytest.mark.parametrize("fold_every", [1, 2, 100])
def test_daily_summary_counts_late_sales(
    interrupted, defined, awkward_star, warehouse, monkeypatch, fold_every
):
    monkeypatch.setattr(summary, "FOLD_EVERY", fold_every)
    interrupted(
        SALES,
        lambda sales: summary.keep_daily_summary(
            sales, awkward_star, warehouse, every=None
        ),
    )
    assert_same_rows(
        finalize_summary(summary.LiveSummary(warehouse).read()),
        defined("daily_sales_summary"),
    )


def test_day_kpis_count_late_sales(interrupted, defined, warehouse):
    interrupted(SALES, lambda sales: views.keep_day_kpis(sales, warehouse, every=None))
    assert_same_rows(
        views.day_kpis(warehouse).read().drop("sale_month"), defined("kpis_by_day")
    )


def test_rep_performance_counts_late_sales(
    interrupted, defined, awkward_star, warehouse
):
    interrupted(
        SALES,
        lambda sales: views.keep_rep_performance(
            sales, awkward_star, warehouse, every=None
        ),
    )
    assert_same_rows(
        views.rep_performance(warehouse).read(), defined("rep_performance")
    )


def test_sliding_windows_merge_label_variants_across_batches(
    interrupted, defined, warehouse
):
    interrupted(
        SALES, lambda sales: views.keep_sliding_revenue(sales, warehouse, every=None)
    )
    assert_same_rows(
        views.sliding_revenue(warehouse).read().drop("window_month"),
        defined("sliding_revenue"),
    )


def test_target_notifications_are_emitted_exactly_once(
    interrupted, defined, awkward_star, warehouse
):
    interrupted(
        SALES,
        lambda sales: alerts.announce_targets(
            sales, awkward_star, warehouse, every=None
        ),
    )
    notifications = alerts.target_notifications(warehouse).read()
    assert_same_rows(notifications.drop("batch_id"), defined("targets_reached"))
    assert set(to_sorted_tuples(notifications, "batch_id")) == {(0,), (1,), (2,)}


def test_revenue_alerts_use_running_total(spark, tmp_path, star, warehouse):
    source = StreamInputDir(spark, tmp_path, SALES)
    for sale_id, quantity in enumerate([1, 1, -1]):
        source.deliver(make_arrow_table(SALES, [make_sale(sale_id, quantity=quantity)]))
    for _ in range(2):
        delete_checkpoint_commit(warehouse, batch_id=2)
        alerts.watch_revenue(
            source.stream, star, warehouse, every=None, threshold=20
        ).awaitTermination()
    checks = alerts.revenue_checks(warehouse).read()
    assert to_sorted_tuples(checks, "batch_id", "total_orders", "total_revenue") == [
        (0, 1, 10),
        (1, 2, 20),
        (2, 3, 10),
    ]
    assert to_sorted_tuples(
        alerts.alert_log(warehouse, "watch_revenue").read(), "batch_id"
    ) == [(0,), (2,)]


def test_job_rebuilds_tables_when_checkpoint_is_missing(
    spark, tmp_path, star, warehouse
):
    source = StreamInputDir(spark, tmp_path, SALES)
    for sale_id in (1, 2):
        source.deliver(make_arrow_table(SALES, [make_sale(sale_id, quantity=50)]))
    alerts.announce_targets(
        source.stream, star, warehouse, every=None
    ).awaitTermination()
    shutil.rmtree(warehouse.checkpoint("announce_targets"))
    single_batch_stream = Extracts(spark, str(tmp_path)).stream(SALES)
    alerts.announce_targets(
        single_batch_stream, star, warehouse, every=None
    ).awaitTermination()
    assert to_sorted_tuples(
        alerts.target_notifications(warehouse).read(), "sale_id", "running_revenue"
    ) == [(2, 1000)]


def test_revenue_check_reports_zero_sales_for_empty_stream(
    spark, tmp_path, star, warehouse
):
    alerts.watch_revenue(
        StreamInputDir(spark, tmp_path, SALES).stream, star, warehouse, every=None
    ).awaitTermination()
    assert to_sorted_tuples(alerts.latest_revenue_check(warehouse)) == [
        (0, 0, 500_000, True)
    ]


def test_every_sale_is_routed_to_closed_days_open_days_or_late_sales(
    spark, tmp_path, warehouse
):
    def run_batches(*batches: list[str]) -> None:
        for days in batches:
            source.deliver(
                make_arrow_table(
                    SALES, [make_sale(1, sale_date=f"{day} 02:30:00") for day in days]
                )
            )
        closing.close_days(
            source.stream, warehouse, None, 2, clock=lambda: datetime(2030, 1, 1)
        ).awaitTermination()

    def collect_orders_by_day(df: DataFrame) -> dict[str, int]:
        return {
            str(day): count
            for day, count in to_sorted_tuples(df, "sale_day", "orders_today")
        }

    source = StreamInputDir(spark, tmp_path, SALES)
    mistyped_dates = ["2025-03-10", "2204-03-10", "2204-03-11"]
    run_batches(
        [*mistyped_dates, "1924-03-10", "2024-03-10", "2024-03-12"],
        ["2024-03-10", "2024-03-13"],
    )
    delete_checkpoint_commit(warehouse, batch_id=1)
    run_batches(["2024-03-10", "2024-03-12", "2024-03-15"])
    assert collect_orders_by_day(closing.closed_days(warehouse).read()) == {
        "1924-03-10": 1,
        "2024-03-10": 2,
        "2024-03-12": 2,
    }
    assert collect_orders_by_day(closing.open_days(warehouse)) == dict.fromkeys(
        [*mistyped_dates, "2024-03-13", "2024-03-15"], 1
    )
    assert to_sorted_tuples(
        closing.late_sales(warehouse).read(), "batch_id", "reason"
    ) == [(2, "day closed")]
    (restated,) = closing.restated_days(warehouse).collect()
    assert (restated.late_orders, restated.orders_today, restated.revenue_today) == (
        1,
        3,
        30,
    )


def test_late_sales_write_only_summary_deltas_until_compaction(
    spark, star, stocked, monkeypatch
):
    def append_and_catch_up(lines: list[dict]) -> DataFrame:
        BurstWriter(stocked, star).append(make_df(spark, SALE_FEED, lines))
        return live_summary.changes(
            summary.catch_up_daily_summary(stocked.stream(SALES), star, stocked)
        )

    def list_summary_files() -> set[Path]:
        return set(Path(live_summary.days.path).glob("*/*.parquet"))

    monkeypatch.setattr(summary, "FOLD_EVERY", 2)
    live_summary = summary.LiveSummary(stocked)
    append_and_catch_up([])
    files_before = list_summary_files()
    late_lines = [
        make_feed_line(
            1, n, sale_date=datetime(2024, 3, 1) - timedelta(days=n), channel="Kiosk"
        )
        for n in range(60)
    ]
    assert (
        append_and_catch_up(late_lines).count()
        == live_summary.additions.read().count()
        == 60
    )
    assert list_summary_files() == files_before

    changes = append_and_catch_up(
        [
            make_feed_line(2, n, channel=channel)
            for n, channel in enumerate(["DIRECT", "kiosk", ""])
        ]
    )
    expected = [("", 1, "insert"), ("DIRECT", 4, "update"), ("Kiosk", 2, "update")]
    assert (
        to_sorted_tuples(changes, "channel", "total_orders", "merge_action") == expected
    )
    assert {file.parent.name for file in files_before & list_summary_files()} == {
        "sale_day=2024-03-04"
    }

    # Simulate a crash after the old day partitions are removed but before the new ones are in place.
    for file in list_summary_files() - files_before:
        file.unlink()
    delete_checkpoint_commit(stocked, batch_id=2)
    append_and_catch_up(late_lines)
    assert_same_rows(
        finalize_summary(live_summary.read()), daily_sales_summary(stocked.star())
    )


def test_downstream_jobs_resume_after_sales_table_is_rewritten(spark, star, stocked):
    def run_downstream_jobs() -> None:
        sales = stocked.stream(SALES)
        fact_only_jobs = (
            views.keep_day_kpis,
            views.keep_sliding_revenue,
            closing.close_days,
        )
        star_join_jobs = (
            summary.keep_daily_summary,
            views.keep_rep_performance,
            alerts.watch_revenue,
            alerts.announce_targets,
        )
        queries = [job(sales, stocked, None) for job in fact_only_jobs] + [
            job(sales, star, stocked, None) for job in star_join_jobs
        ]
        for query in queries:
            query.awaitTermination()

    def append_burst(burst_id: int) -> None:
        BurstWriter(stocked, star).append(
            make_df(spark, SALE_FEED, [make_feed_line(burst_id, 1, quantity=20)])
        )

    def sum_column(df: DataFrame, column: str) -> int:
        return sum(value for (value,) in to_sorted_tuples(df, column))

    append_burst(1)
    run_downstream_jobs()
    append_burst(2)
    compact_sales(stocked)
    cluster_sales(stocked.star().sales, stocked, by="rep_id")
    append_burst(3)
    run_downstream_jobs()
    assert_same_rows(
        finalize_summary(summary.LiveSummary(stocked).read()),
        daily_sales_summary(stocked.star()),
    )
    assert_same_rows(
        views.rep_performance(stocked).read(), rep_performance(stocked.star())
    )
    assert sum_column(views.day_kpis(stocked).read(), "orders_today") == 10
    assert sum_column(closing.open_days(stocked), "orders_today") == 10
    assert sum_column(views.sliding_revenue(stocked).read(), "total_orders") == 4 * 10
    assert to_sorted_tuples(
        alerts.revenue_checks(stocked).read(), "batch_id", "total_orders"
    ) == [(0, 8), (1, 10)]
    assert to_sorted_tuples(alerts.target_notifications(stocked).read(), "sale_id") == [
        (10,)
    ]


def test_live_view_is_rebuilt_when_sales_table_is_replaced(spark, stocked):
    views.keep_day_kpis(stocked.stream(SALES), stocked, every=None).awaitTermination()
    stocked.store(make_small_star(spark, sale_facts=[make_sale(1)]), [SALES])
    views.keep_day_kpis(stocked.stream(SALES), stocked, every=None).awaitTermination()
    assert to_sorted_tuples(views.day_kpis(stocked).read(), "orders_today") == [(1,)]


def test_live_system_restart_includes_external_writes_without_scanning_history(
    spark, tmp_path, star, stocked
):
    def ingest_burst(burst_id: int) -> list[tuple]:
        source.deliver(make_arrow_table(SALE_FEED, [make_feed_line(burst_id, 1)]))
        ingest.run_live_system(
            source.stream, star, stocked, every=None
        ).awaitTermination()
        return to_sorted_tuples(ingest.live_cards(stocked), "total_orders")

    source = StreamInputDir(spark, tmp_path, SALE_FEED)
    assert ingest_burst(1) == [(8,)]
    BurstWriter(stocked, star).append(make_df(spark, SALE_FEED, [make_feed_line(2, 1)]))
    assert ingest_burst(3) == [(10,)]
    for file in Path(stocked.stored(SALES).path).glob("*/*.parquet"):
        # Corrupt the file so that any read of the stored sales would fail.
        file.write_bytes(b"not parquet")
    assert ingest_burst(4) == [(11,)]


def test_kpi_log_advances_with_clock_while_stream_is_idle(
    spark, tmp_path, star, stocked
):
    timestamps = [datetime(2024, 3, 2), datetime(2024, 3, 1, 23)]
    feed = StreamInputDir(spark, tmp_path, SALE_FEED).stream
    with pytest.raises(IndexError):
        flows.run_feed_with_kpi_log(
            feed, star, stocked, "1 second", clock=timestamps.pop, check_seconds=1
        )
    entries = to_sorted_tuples(
        flows.kpi_log(stocked).read(), "today", "stage", "orders_today"
    )
    assert entries == [(date(2024, 3, 1), "start", 5), (date(2024, 3, 2), "check", 0)]
    assert not spark.streams.active


def test_running_job_uses_dimension_snapshot_from_startup(spark, tmp_path, stocked):
    source = StreamInputDir(spark, tmp_path, SALE_FEED)
    query = ingest.ingest_feed(source.stream, stocked.star(), stocked, every="1 second")
    try:
        customers = stocked.stored(CUSTOMERS)
        customers.overwrite(customers.empty())
        source.deliver(
            make_arrow_table(
                SALE_FEED, [make_feed_line(1, 1, product_id=2, unit_price=None)]
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(read_feed_sales(stocked), "sale_id", "revenue") == [
        (8, 100)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
