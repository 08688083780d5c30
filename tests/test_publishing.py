"""Tests for warehouse build and publishing jobs."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from salesmill.jobs import build, publish, sql_views
from salesmill.jobs.ingest import BurstWriter
from salesmill.operators import facts, views
from salesmill.schema import CUSTOMERS, SALE_FEED, SALES, TARGETS
from salesmill.sources.parquet import ParquetTable
from salesmill.sources.warehouse import open_star
from tests.comparison import assert_same_rows, physical_plan, to_sorted_tuples
from tests.samples import (
    SMALL_STAR,
    make_feed_line,
    make_df,
    make_sale,
    make_small_star,
)

TODAY = date(2024, 3, 1)


def test_warehouse_and_view_build_is_idempotent(spark, star, warehouse):
    first_result = build.build_warehouse(star, warehouse, TODAY).toArrow()
    assert_same_rows(build.build_warehouse(star, warehouse, TODAY), first_result)
    for name, view in views.build_views(star, TODAY).items():
        assert_same_rows(spark.table(name), view)
    assert (
        spark.sql(
            "SELECT count(*) FROM customers WHERE label_key(region) = label_key('WÉST ')"
        ).first()[0]
        == 1
    )


def test_constraint_violation_fails_build_before_any_write(spark, warehouse):
    invalid_star = make_small_star(
        spark,
        sale_facts=[make_sale(1, status=None), make_sale(None)],
        customers=SMALL_STAR[CUSTOMERS] * 2,
    )
    with pytest.raises(build.ConstraintViolation) as exc_info:
        build.build_warehouse(invalid_star, warehouse, TODAY)
    assert str(exc_info.value).split("; ") == [
        "customers.customer_id repeats 2 value(s)",
        "sale_facts.sale_id is null in 1 row(s)",
        "sale_facts.status is null in 1 row(s)",
    ]
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize("by", [None, "rep_id", "status"])
def test_cluster_sales_overwrites_table_with_sorted_files(
    spark, typical_data, stocked, by
):
    sales = open_star(spark, typical_data).sales
    build.cluster_sales(sales, stocked, by)
    assert_same_rows(stocked.star().sales.select(sales.columns), sales)
    sort_columns = [by, "sale_date"] if by else ["sale_date"]
    files = list(Path(stocked.stored(SALES).path).glob("*/*.parquet"))
    assert files
    for file in files:
        rows = [
            tuple(row.values())
            for row in pq.ParquetFile(file).read().select(sort_columns).to_pylist()
        ]
        assert rows == sorted(rows)
        assert {f"sale_month={row[-1]:%Y-%m}-01" for row in rows} == {file.parent.name}


def test_cluster_sales_in_place_preserves_rows(spark, star, stocked):
    BurstWriter(stocked, star).append(make_df(spark, SALE_FEED, [make_feed_line(1, 1)]))
    before = stocked.star().sales.toArrow()
    build.cluster_sales(stocked.star().sales, stocked, by="customer_id")
    assert_same_rows(stocked.star().sales, before)


def test_feed_can_be_replayed_after_rebuild_from_extracts(spark, star, stocked):
    feed = make_df(spark, SALE_FEED, [make_feed_line(1, 1)])
    BurstWriter(stocked, star).append(feed)
    build.build_warehouse(star, stocked, TODAY)
    assert BurstWriter(stocked, star).append(feed).count() == 1


def test_sales_on_day_prunes_other_month_partitions(spark, stocked):
    for file in Path(stocked.stored(SALES).path).glob(
        "sale_month=2024-02-01/*.parquet"
    ):
        # Corrupt the February partition so the query fails unless it is pruned.
        file.write_bytes(b"not parquet")
    day_sales = facts.sales_on_day(open_star(spark, stocked.root).sales, TODAY)
    assert day_sales.count() == 5
    assert "GreaterThanOrEqual(sale_date" in physical_plan(day_sales)


def test_refresh_replaces_entire_snapshot(spark, star, warehouse):
    publish.refresh_snapshot(star, warehouse, TODAY)
    smaller_star = make_small_star(spark, sale_facts=[make_sale(1)], rep_targets=[])
    snapshot = publish.refresh_snapshot(smaller_star, warehouse, TODAY)
    for name, view in views.build_views(smaller_star, TODAY).items():
        assert_same_rows(snapshot[name], view)
    assert snapshot["rep_targets"].isEmpty()


def test_dashboard_serves_previous_snapshot_after_failed_refresh(
    spark, star, warehouse
):
    publish.refresh_snapshot(star, warehouse, TODAY)
    pages = [publish.serve_dashboard(warehouse, regions) for regions in ([], ["wést "])]
    assert [
        to_sorted_tuples(page.filter("visual = 'cards'"), "total_orders")
        for page in pages
    ] == [[(7,)], [(3,)]]
    assert all("/snapshot/" in path for path in pages[0].inputFiles())
    before = pages[0].toArrow()

    failing_df = star.targets.withColumn(
        "target_id", raise_error("stopped").cast("long")
    )
    with pytest.raises(Exception, match="stopped"):
        publish.refresh_snapshot(
            make_small_star(spark, sale_facts=[]).replace(TARGETS, failing_df),
            warehouse,
            TODAY,
        )
    assert_same_rows(publish.serve_dashboard(warehouse), before)


def test_sql_views_match_dataframe_views(spark, awkward_data, warehouse):
    star = open_star(spark, awkward_data)
    today = date(2025, 3, 19)
    build.build_warehouse(star, warehouse, today)
    for name, view in views.build_views(star, today).items():
        assert_same_rows(spark.table(name), view)
    sql_views.set_report_date(spark, None)
    assert spark.sql("SELECT today = current_date() FROM today_kpi").first()[0]


def test_compaction_rewrites_only_appended_partitions_and_recovers_from_failure(
    spark, star, stocked, monkeypatch
):
    def list_partition_files(month: str) -> list[Path]:
        return list(
            Path(stocked.stored(SALES).path).glob(
                f"sale_month=2024-{month}-01/*.parquet"
            )
        )

    def fail_mid_overwrite(table, df):
        list_partition_files("03")[0].unlink()
        raise OSError("stopped")

    BurstWriter(stocked, star).append(make_df(spark, SALE_FEED, [make_feed_line(1, 1)]))
    before = stocked.star().sales.toArrow()
    february_files = list_partition_files("02")
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(ParquetTable, "overwrite_partitions", fail_mid_overwrite)
        build.compact_sales(stocked)
    build.compact_sales(stocked)
    assert_same_rows(stocked.star().sales, before)
    assert (
        len(list_partition_files("03")) == 1
        and list_partition_files("02") == february_files
    )


def test_weekly_report_rerun_overwrites_only_its_partition(spark, star, warehouse):
    publish.write_weekly_report(star, warehouse, datetime(2024, 3, 4, 8))
    publish.write_weekly_report(star, warehouse, datetime(2024, 3, 11, 8))
    publish.write_weekly_report(
        make_small_star(spark, sale_facts=[]), warehouse, datetime(2024, 3, 17, 23)
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{warehouse.root}/weekly_report/revenue_by_region"),
        "report_week",
        "region",
    ) == [
        (date(2024, 3, 4), "South"),
        (date(2024, 3, 4), "West"),
    ]


def test_records_alert_on_every_check_with_revenue_strictly_below_threshold(
    star, warehouse
):
    for hour, threshold in enumerate(["893.46", "893.47", "893.47"]):
        publish.check_revenue_threshold(
            star, warehouse, datetime(2024, 3, 5, hour), Decimal(threshold)
        )
    assert [
        checked_at.hour
        for checked_at, *_ in to_sorted_tuples(
            publish.revenue_alerts_table(warehouse).read()
        )
    ] == [1, 2]
