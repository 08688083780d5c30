"""Tests for the shuffle volume of each job that computes the daily summary."""

import re
from datetime import date, datetime
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from salesmill.functions.labels import composite_label_key
from salesmill.jobs import publish, sql_views
from salesmill.operators import id_blocks, skew, views
from salesmill.plans import batch_jobs, live_jobs, reporting
from salesmill.plans.common import load_reference_sql
from salesmill.schema import CUSTOMERS, SALE_FEED, SALES
from salesmill.sources.parquet import ParquetTable
from salesmill.sources.warehouse import open_star
from salesmill.streaming.flows import process_delivery
from salesmill.streaming.summary import LiveSummary
from tests.comparison import assert_same_rows, physical_plan, run_sql, to_sorted_tuples
from tests.samples import (
    SMALL_STAR,
    make_feed_line,
    make_df,
    make_sale,
    make_small_star,
    write_extracts,
)


@pytest.fixture
def many_sales(configure):
    """Prevent broadcasts based on size estimates; lookups whose size is measured can still be broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the first write to each directory, keyed by directory name."""
    plans, original_writer = {}, ParquetTable._writer

    def writer_spy(table, df, mode):
        plans.setdefault(Path(table.path).name, physical_plan(df))
        return original_writer(table, df, mode)

    monkeypatch.setattr(ParquetTable, "_writer", writer_spy)
    return plans


@pytest.fixture
def repeated_customers(spark, awkward_data):
    """Return a star where every customer id appears twice with its original city and once with another."""
    star = open_star(spark, awkward_data)
    relocated_customers = star.customers.withColumn("city", lit("Elsewhere"))
    return star.replace(
        CUSTOMERS, star.customers.union(star.customers).union(relocated_customers)
    )


def shuffled_labels(plan: str) -> set[str]:
    """Return the labels that the summary's repartition shuffles as strings, whether raw or normalized."""
    (columns,) = re.findall(r"REPARTITION_BY_COL.*\n.*Project \[(.*)", plan)
    return {
        label
        for label in views.SUMMARY_LABELS
        if re.search(rf"\b{label}(_key)?#", columns)
    }


def test_large_sales_table_is_shuffled_with_encoded_dimension_labels(
    spark, awkward_data, many_sales
):
    result = reporting.daily_sales_summary(spark, awkward_data)
    assert shuffled_labels(physical_plan(result)) == {"channel", "status"}
    assert physical_plan(result).count("Sort [group_hash") == 1
    assert_same_rows(
        result, run_sql(awkward_data, load_reference_sql("daily_sales_summary"))
    )


def test_only_high_cardinality_dimension_labels_are_shuffled_as_strings(
    spark, larger_data, many_sales, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 30_000)
    result = reporting.daily_sales_summary(spark, larger_data)
    assert shuffled_labels(physical_plan(result)) == {
        "region",
        "state",
        "city",
        "segment",
        "channel",
        "status",
    }
    assert_same_rows(
        result, run_sql(larger_data, load_reference_sql("daily_sales_summary"))
    )


def test_label_encoding_limit_scales_with_sales_volume(
    spark, larger_data, many_sales, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    result = reporting.daily_sales_summary(spark, larger_data)
    assert shuffled_labels(physical_plan(result)) == {
        "region",
        "state",
        "city",
        "segment",
        "channel",
        "status",
    }


def test_label_encoding_preserves_dimension_rows_with_duplicate_ids(
    repeated_customers, configure
):
    unencoded = views.daily_sales_summary(repeated_customers).toArrow()
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    assert_same_rows(views.daily_sales_summary(repeated_customers), unencoded)


def test_live_summary_writes_first_batch_without_extra_shuffle(
    spark, awkward_data, warehouse, many_sales, written_plans, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(views, "_SALES_PER_FILE", 2)
    live_summary = LiveSummary(warehouse)
    live_summary.add(open_star(spark, awkward_data), batch_id=0)
    assert "REBALANCE" not in written_plans["daily_summary"]
    assert (
        max(
            len(list(day.glob("*.parquet")))
            for day in Path(live_summary.days.path).glob("sale_day=*")
        )
        > 1
    )
    assert_same_rows(
        views.finalize_summary(live_summary.read()),
        run_sql(awkward_data, load_reference_sql("daily_sales_summary")),
    )


def test_published_summary_totals_do_not_shuffle_dimension_strings(
    spark, repeated_customers
):
    sql_views.publish_star(spark, repeated_customers, date(2025, 3, 19))
    published = spark.table("daily_sales_summary")
    assert shuffled_labels(physical_plan(published.agg(F.sum("total_revenue")))) == {
        "channel",
        "status",
    }
    assert_same_rows(published, views.daily_sales_summary(repeated_customers))


def test_large_feed_is_merged_on_encoded_labels(
    spark, awkward_data, many_sales, written_plans
):
    result = live_jobs.merge_feed_into_summary(spark, awkward_data)
    assert shuffled_labels(written_plans["last_batch=1"]) == {"channel", "status"}
    assert shuffled_labels(physical_plan(result)) == {"channel", "status"}
    assert_same_rows(
        result,
        run_sql(awkward_data, load_reference_sql("summary_groups_touched_by_feed")),
    )


def test_snapshot_is_aggregated_on_encoded_labels(
    spark, awkward_data, many_sales, written_plans
):
    result = batch_jobs.refresh_snapshot(spark, awkward_data)
    assert shuffled_labels(written_plans["daily_sales_summary"]) == {
        "channel",
        "status",
    }
    assert_same_rows(
        result, run_sql(awkward_data, load_reference_sql("snapshot_totals"))
    )


def test_snapshot_joins_dimensions_without_shuffling_sales(
    spark, star, warehouse, many_sales, written_plans
):
    publish.refresh_snapshot(star, warehouse, date(2024, 3, 1))
    assert not re.search(
        r"hashpartitioning\((sale|customer|rep|product)_id#",
        written_plans["daily_sales_summary"],
    )


def test_oversized_label_code_lookup_falls_back_to_shuffle_join(
    spark, awkward_data, many_sales, monkeypatch
):
    monkeypatch.setattr(id_blocks, "MAX_PACKED_BYTES", 0)
    result = reporting.daily_sales_summary(spark, awkward_data)
    assert "hashpartitioning(customer_id#" in physical_plan(result)
    assert_same_rows(
        result, run_sql(awkward_data, load_reference_sql("daily_sales_summary"))
    )


def test_dashboard_summary_is_compressed_and_clustered_by_rep(
    spark, typical_data, warehouse
):
    publish.refresh_snapshot(
        open_star(spark, typical_data), warehouse, date(2025, 3, 19)
    )
    files = [
        pq.ParquetFile(path)
        for path in Path(warehouse.root).glob(
            "snapshot/*/daily_sales_summary/*.parquet"
        )
    ]
    assert files
    for file in files:
        reps = spark.createDataFrame(file.read(["rep_name", "department"]))
        runs = [
            rep
            for rep, _ in groupby(
                reps.select(composite_label_key(*reps.columns)).collect()
            )
        ]
        assert len(runs) == len(set(runs))
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_batches_before_and_after_compaction_use_encoded_labels(
    spark, awkward_data, many_sales, written_plans
):
    result = live_jobs.compact_live_sales(spark, awkward_data)
    assert shuffled_labels(written_plans["daily_summary"]) == {"channel", "status"}
    assert_same_rows(
        result, run_sql(awkward_data, load_reference_sql("live_totals_by_month"))
    )


def test_process_delivery_scans_sales_once_for_summary_and_splits_skewed_day(
    spark, stocked, written_plans, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(views, "_SALES_PER_FILE", 1)
    process_delivery(
        make_df(spark, SALE_FEED, [make_feed_line(1, 1)]), stocked, compact=False
    )
    live_summary = LiveSummary(stocked)
    assert written_plans["daily_summary"].count("Scan ExistingRDD[sale_id#") == 1
    assert (
        len(list(Path(live_summary.days.path).glob("sale_day=2024-03-01/*.parquet")))
        > 1
    )
    assert_same_rows(
        views.finalize_summary(live_summary.read()),
        views.daily_sales_summary(stocked.star()),
    )


@pytest.mark.parametrize(
    "counts", [[], [(date(2024, 3, 1), 10**9), (date(2024, 3, 1), 1), (None, 1)]]
)
def test_missing_incorrect_or_duplicate_day_counts_do_not_change_summary(spark, counts):
    star = make_small_star(
        spark,
        sale_facts=[
            *SMALL_STAR[SALES] * 2,
            make_sale(8, sale_date=None),
            make_sale(9, status=None),
        ],
    )
    day_orders = spark.createDataFrame(counts, "sale_day date, orders bigint")
    assert_same_rows(
        views.aggregate_daily_summary(star, by_day=True, day_orders=day_orders),
        views.aggregate_daily_summary(star),
    )


def test_label_variants_of_stored_rows_are_collected_in_one_pass(
    spark, star, configure
):
    lines = views.summary_lines(star)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    views.merge_summary_rows(lines.mapInArrow(count_rows, lines.schema))
    assert rows_read.value == lines.count()


@pytest.mark.parametrize("spellings", [[], [None, None, "", " ", "Décor", "DECOR "]])
def test_encoded_merge_matches_unencoded_for_null_empty_or_duplicate_labels(
    spark, star, configure, spellings
):
    lines = views.summary_lines(star)
    base_row = lines.first().asDict()
    label_groups = [views.SUMMARY_LABELS, ["sub_category"], ["city", "rep_name"]]
    edge_case_rows = [
        base_row | dict.fromkeys(labels, spelling)
        for labels in label_groups
        for spelling in spellings
    ]
    df = spark.createDataFrame(edge_case_rows, lines.schema.toNullable())
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    encoded = views.merge_summary_rows(df)
    unencoded = views.aggregate_summary_rows(df)
    assert_same_rows(views.finalize_summary(encoded), views.finalize_summary(unencoded))


def test_compaction_check_skips_rows_older_than_pending_deltas(spark, star, warehouse):
    live_summary = LiveSummary(warehouse)
    for batch_id in (0, 2, 3):
        live_summary.add(star, batch_id)
    merged = views.finalize_summary(live_summary.read())
    assert "GreaterThanOrEqual(last_batch,2)" in physical_plan(merged)
    assert_same_rows(
        merged,
        views.daily_sales_summary(
            make_small_star(spark, sale_facts=SMALL_STAR[SALES] * 3)
        ),
    )


def test_day_rollover_rescans_sales_only_for_todays_kpis(
    spark, awkward_data, many_sales, monkeypatch
):
    plans = []
    original_materialize = batch_jobs.materialize

    def materialize_spy(df):
        materialized = original_materialize(df)
        plans.append(physical_plan(df).split("== Initial Plan ==")[0])
        return materialized

    monkeypatch.setattr(batch_jobs, "materialize", materialize_spy)
    result = batch_jobs.views_follow_appends(spark, awkward_data)
    scans = re.findall(r"FileScan parquet \[[^]]*\brevenue#[^]]*\]", "".join(plans))
    # After the append, the summary and the rep view each scan once, and today's KPIs scan once per day.
    assert sorted("rep_id#" in scan for scan in scans) == [False, False, True, True]
    assert_same_rows(
        result, run_sql(awkward_data, load_reference_sql("view_totals_by_stage"))
    )


def test_each_stage_uses_own_sales_snapshot_and_date_with_nulls_and_duplicates(
    spark, tmp_path
):
    next_day_sale = make_sale(4, sale_date="2024-03-02 10:00:00")
    sales = [
        make_sale(1),
        make_sale(1),
        make_sale(2, customer_id=None),
        make_sale(3, rep_id=None, status=None),
        next_day_sale,
    ]
    data_dir = write_extracts(
        tmp_path, SMALL_STAR | {SALES: sales, SALE_FEED: [make_feed_line(1, 1)] * 2}
    )
    result = batch_jobs.views_follow_appends(spark, data_dir, datetime(2024, 3, 1, 18))
    orders = (
        result.groupBy("view_name")
        .pivot("stage", ["before", "appended", "next_day"])
        .sum("total_orders")
    )
    assert to_sorted_tuples(orders) == [
        ("daily_sales_summary", 3, 4, 4),
        ("rep_performance", 4, 5, 5),
        ("today_kpi", 4, 5, 1),
    ]
