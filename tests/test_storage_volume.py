"""Tests for shuffle and write volume when storing, appending and compacting sales."""

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from salesmill.jobs.build import compact_sales
from salesmill.jobs.ingest import BurstWriter
from salesmill.operators import feed, validation
from salesmill.plans import live_jobs
from salesmill.schema import SALE_FEED, SALES
from salesmill.sources.parquet import ParquetTable
from salesmill.star import with_derived_columns
from salesmill.streaming.runner import start
from tests.comparison import assert_same_rows, physical_plan, to_sorted_tuples
from tests.samples import (
    DEFAULT_SALE,
    SMALL_STAR,
    make_feed_line,
    make_df,
    make_sale,
    write_extracts,
)


@pytest.fixture
def last_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the last write to each directory, keyed by directory name."""
    plans, original_writer = {}, ParquetTable._writer

    def writer_spy(table, df, mode):
        plans[Path(table.path).name] = physical_plan(df)
        return original_writer(table, df, mode)

    monkeypatch.setattr(ParquetTable, "_writer", writer_spy)
    return plans


@pytest.mark.parametrize(
    ("tasks", "is_shuffled", "file_count"), [(2, False, 4), (20, True, 2)]
)
def test_sales_are_repartitioned_by_month_only_to_avoid_small_files(
    spark, star, warehouse, configure, last_plans, tasks, is_shuffled, file_count
):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    values = {
        name: lit(value).cast(SALES.schema[name].dataType)
        for name, value in DEFAULT_SALE.items()
    }
    values["sale_date"] = expr(
        "make_timestamp_ntz(2024, 1 + sale_id % 2, 1 + sale_id % 27, 0, 0, 0)"
    )
    sales = (
        spark.range(240_000, numPartitions=tasks).toDF("sale_id").withColumns(values)
    )
    warehouse.store(star.replace(SALES, sales), [SALES])
    assert ("Exchange" in last_plans[SALES.name]) == is_shuffled
    assert_same_rows(
        warehouse.star().sales.select(with_derived_columns(sales).columns),
        with_derived_columns(sales),
    )
    files = list(Path(warehouse.stored(SALES).path).glob("*/*.parquet"))
    assert len(files) == file_count
    for file in files:
        timestamps = pq.ParquetFile(file).read(["sale_date"])["sale_date"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_arrivals_log_omits_historical_amounts_but_stream_includes_them(
    spark, star, stocked, tmp_path
):
    BurstWriter(stocked, star).append(make_df(spark, SALE_FEED, [make_feed_line(1, 1)]))
    stream_writer = (
        stocked.stream(SALES)
        .writeStream.format("parquet")
        .option("path", str(tmp_path / "copy"))
    )
    start(stream_writer, str(tmp_path / "progress"), every=None).awaitTermination()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "copy")), stocked.stored(SALES).read()
    )
    history = spark.read.parquet(f"{stocked.stored(SALES).path}.arrivals/*/history-*")
    assert to_sorted_tuples(history.select("revenue", "profit").distinct()) == [
        (None, None)
    ]


def test_append_and_compaction_do_not_shuffle_sales_by_month(
    spark, star, stocked, last_plans
):
    def count_files_per_month() -> list[int]:
        partition_dirs = Path(stocked.stored(SALES).path).glob("sale_month=*")
        return [
            len(list(partition_dir.glob("*.parquet")))
            for partition_dir in partition_dirs
        ]

    lines = [
        make_feed_line(1, month, sale_date=datetime(2024, month, 2)) for month in (2, 3)
    ]
    BurstWriter(stocked, star).append(make_df(spark, SALE_FEED, lines))
    assert "REBALANCE" not in last_plans[SALES.name]
    assert count_files_per_month() == [2, 2]
    sales_before = stocked.star().sales.toArrow()
    for _ in range(2):
        compact_sales(stocked)
        assert (
            "Exchange"
            not in last_plans[f"{SALES.name}.merged"] + last_plans[SALES.name]
        )
        assert count_files_per_month() == [1, 1]
        assert_same_rows(stocked.star().sales, sales_before)


def test_single_shuffle_deduplicates_within_and_across_batches(
    spark, star, stocked, configure, monkeypatch
):
    plans, original_check_sales = [], feed.check_sales

    def check_sales_spy(lines, *args):
        plans.append(physical_plan(lines))
        return original_check_sales(lines, *args)

    writer = BurstWriter(stocked, star)
    writer.append(make_df(spark, SALE_FEED, [make_feed_line(1, 1)]))
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    monkeypatch.setattr(feed, "check_sales", check_sales_spy)
    appended = writer.append(
        make_df(
            spark,
            SALE_FEED,
            [make_feed_line(1, 1), make_feed_line(2, 1), make_feed_line(2, 1)],
        )
    )
    assert to_sorted_tuples(appended, "burst_id") == [(2,)]
    assert not re.search(r"hashpartitioning\(.*quantity#", plans[0])


def test_rejecting_few_invalid_bursts_does_not_shuffle_batch(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    lines = spark.range(6).selectExpr(
        "id AS line_no", "id DIV 2 AS burst_id", "if(id = 3, 'x: null', NULL) AS faults"
    )
    accepted, rejected = validation.split_valid_and_rejected(
        lines, "burst_id", "line_no"
    )
    assert "hashpartitioning" not in physical_plan(accepted) + physical_plan(rejected)
    assert to_sorted_tuples(accepted, "line_no") == [(0,), (1,), (4,), (5,)]
    assert to_sorted_tuples(rejected, "line_no", "reason") == [
        (2, "line 3: x: null"),
        (3, "line 3: x: null"),
    ]


def test_distinct_sale_count_does_not_shuffle_by_sale_id(spark, tmp_path):
    sales = [make_sale(sale_id) for sale_id in (-1, 0, 0, 31, 32, 63, 64, 10**12, None)]
    data_dir = write_extracts(tmp_path, SMALL_STAR | {SALES: sales, SALE_FEED: []})
    totals = live_jobs.compact_live_sales(spark, data_dir).filter(
        col("dataset") == SALES.name
    )
    assert not re.search(r"hashpartitioning\(.*sale_id#", physical_plan(totals))
    assert to_sorted_tuples(totals, "row_count", "total_orders") == [(9, 7)]
