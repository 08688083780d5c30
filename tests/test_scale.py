"""Tests for behaviour with skewed keys or dimensions that are too large to broadcast."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, when

from salesmill.operators import (
    dashboard,
    facts,
    feed,
    measures,
    ranking,
    sizing,
    sketches,
    skew,
    validation,
    views,
)
from salesmill.plans import analysis, live_jobs, quality, reporting
from salesmill.plans.common import load_reference_sql
from salesmill.schema import CUSTOMERS, PRODUCTS, REPS, SALE_FEED, SALES
from salesmill.sources import scratch
from salesmill.sources.extracts import Extracts
from salesmill.sources.warehouse import open_star
from tests.comparison import assert_same_rows, physical_plan, run_sql, to_sorted_tuples
from tests.samples import (
    DEFAULT_CUSTOMER,
    DEFAULT_SALE,
    SMALL_STAR,
    make_sale,
    make_small_star,
)


@pytest.fixture
def nothing_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.parametrize(
    "plan",
    [reporting.kpi_cards, reporting.completed_revenue, quality.reconcile_revenue],
)
def test_pre_aggregation_before_joins_matches_reference_sql(
    spark, awkward_data, nothing_broadcast, plan
):
    result = plan(spark, awkward_data)
    assert_same_rows(result, run_sql(awkward_data, load_reference_sql(plan.__name__)))
    assert "HashAggregate(keys=[customer_id" in physical_plan(result)
    assert "Broadcast" not in physical_plan(result)


@pytest.mark.parametrize(
    "plan",
    [
        reporting.sliced_dashboard,
        reporting.daily_sales_summary,
        quality.eligible_sales,
        quality.rejected_bursts,
    ],
)
def test_salted_joins_match_reference_sql(
    spark, awkward_data, nothing_broadcast, monkeypatch, plan
):
    monkeypatch.setattr(skew, "_SAMPLED_SHARE", 1.0)
    result = plan(spark, awkward_data)
    assert_same_rows(result, run_sql(awkward_data, load_reference_sql(plan.__name__)))
    assert "_salt" in physical_plan(result) and "Broadcast" not in physical_plan(result)


@pytest.fixture
def many_customers(spark, typical_data, configure):
    """Return a star where only sales and customers are too large to broadcast; one customer has a third of sales."""
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32})
    configure({"spark.sql.autoBroadcastJoinThreshold": "500k"})
    star = open_star(spark, typical_data)
    valid_keys = {
        "product_id": feed.active_products(star).first()[0],
        "rep_id": feed.active_reps(star).first()[0],
    }
    # Wrap the values in a condition to prevent constant folding.
    values = {
        name: when(col("sale_id") >= 0, value)
        for name, value in (DEFAULT_SALE | valid_keys).items()
    }
    values["customer_id"] = expr("if(sale_id % 3 = 0, 1, sale_id)")
    sale_cols = {
        name: value.cast(SALES.schema[name].dataType) for name, value in values.items()
    }
    sales = spark.range(200_000).toDF("sale_id").withColumns(sale_cols)
    customer_cols = (
        when(col("customer_id") >= 0, value or "").alias(name)
        for name, value in DEFAULT_CUSTOMER.items()
    )
    return star.replace(SALES, sales).replace(
        CUSTOMERS, spark.range(200_000).toDF("customer_id").select("*", *customer_cols)
    )


ROW_WISE_TRANSFORMS = {
    "enriching": lambda star: facts.enrich_sales(star.sales, star),
    "summarising": views.summary_lines,
    "eligibility": lambda star: feed.eligible_sales(star.sales, star),
    "validation": lambda star: validation.validate_parent_keys(
        star.sales, SALES.parents, star
    ),
    "null ids": lambda star: validation.validate_parent_keys(
        star.sales.replace(1, None, "customer_id"), [CUSTOMERS], star
    ),
}


@pytest.mark.parametrize("step", ROW_WISE_TRANSFORMS)
def test_skewed_customer_key_is_salted_without_aqe(many_customers, step):
    assert largest_task_share(ROW_WISE_TRANSFORMS[step](many_customers)) < 0.1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_balances_partitions_when_too_large_to_broadcast(
    many_customers, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    sales = many_customers.sales
    odd_customers = many_customers.customers.where("customer_id % 2 = 1")
    joined = skew.lookup_join(sales, odd_customers, ["customer_id"], "sale_id", how)
    assert largest_task_share(joined) < 0.15
    assert_same_rows(joined, sales.join(odd_customers, "customer_id", how))


def test_join_to_large_customer_dimension_shuffles_sales_once(many_customers):
    page = dashboard.dashboard_page(
        measures.summarize_sales_by(many_customers, dashboard.PAGE_GRAIN), ["East"]
    )
    for result in (page, sketches.estimate_order_value_percentiles(many_customers)):
        secondary_keys = re.findall(
            r"Exchange hashpartitioning\(customer_id#\d+L, (\w+)", physical_plan(result)
        )
        assert secondary_keys == ["_salt", "_salt"]


def test_summary_sorts_groups_once(many_customers):
    assert (
        physical_plan(views.daily_sales_summary(many_customers)).count(
            "Sort [group_hash"
        )
        == 1
    )


@pytest.fixture
def small_partitions(nothing_broadcast, configure):
    """Scale the AQE partition size and skew thresholds down to the test data."""
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
        }
    )


def largest_task_share(df) -> float:
    partition_ids = df.selectExpr("spark_partition_id() AS task", "*").toArrow()["task"]
    return partition_ids.to_pandas().value_counts(normalize=True).max()


def test_skewed_customer_key_is_split_across_join_tasks(
    spark, larger_data, small_partitions
):
    star = open_star(spark, larger_data)
    other_cols = [name for name in SALES.columns if name != "customer_id"]
    sales = star.sales.selectExpr(
        *other_cols, "if(sale_id % 3 = 0, 1, customer_id) AS customer_id"
    )
    hinted_star = star.replace(PRODUCTS, star.products.hint("broadcast"))
    assert largest_task_share(facts.enrich_sales(sales, hinted_star)) < 0.1


@pytest.mark.parametrize("adaptive", [True, False])
def test_joins_to_large_customer_and_rep_dimensions_shuffle_sales_once(
    spark, awkward_data, nothing_broadcast, configure, adaptive
):
    configure({"spark.sql.adaptive.enabled": adaptive})
    star = open_star(spark, awkward_data)
    enriched = facts.enrich_sales(
        star.sales, star.replace(PRODUCTS, star.products.hint("broadcast"))
    )
    # Sales are the left input of every join, so the plan lists their shuffles before any scan.
    plan_prefix, first_scan, *_ = physical_plan(enriched).split("FileScan")
    assert "sale_date#" in first_scan and plan_prefix.count("Exchange") == 1
    assert physical_plan(enriched).count("BroadcastExchange") == 1
    assert_same_rows(
        reporting.enrich_sales(spark, awkward_data),
        run_sql(awkward_data, load_reference_sql("enrich_sales")),
    )


@pytest.mark.parametrize("emptied", [None, SALES.name, CUSTOMERS.name, REPS.name])
def test_single_shuffle_join_handles_null_unmatched_and_duplicate_keys(
    spark, configure, monkeypatch, emptied
):
    unmatched_sales = [
        make_sale(8, **{key: value})
        for key in ("customer_id", "rep_id", "product_id")
        for value in (None, -1)
    ]
    tables = {
        spec.name: [*SMALL_STAR[spec] * 2, (None, *SMALL_STAR[spec][0][1:])]
        for spec in SALES.parents
    }
    tables[REPS.name].append((1, None, "", None, None, None))
    tables[SALES.name] = [
        *SMALL_STAR[SALES] * 2,
        *unmatched_sales,
        make_sale(None, status=None, quantity=None),
    ]
    star = make_small_star(
        spark,
        **{name: [] if name == emptied else rows for name, rows in tables.items()},
    )
    broadcast_result = facts.enrich_sales(star.sales, star).toArrow()
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    # Treat one of the two customers as a hot key.
    monkeypatch.setattr(skew, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(skew, "_DOMINANT_SHARE", 1.0)
    assert_same_rows(facts.enrich_sales(star.sales, star), broadcast_result)


@pytest.mark.parametrize("dominant", [["rep_id"], ["customer_id", "rep_id"]])
def test_single_shuffle_partitions_scale_with_row_count_and_stay_balanced(
    spark, nothing_broadcast, monkeypatch, dominant
):
    monkeypatch.setattr(skew, "_ROWS_PER_PARTITION", 2000)
    ids = spark.range(100_000)
    sales = ids.selectExpr("id AS sale_id", "id AS customer_id", "id % 1000 AS rep_id")
    sales = sales.withColumns(
        {key: expr(f"if(sale_id % 3 = 0, 1, {key})") for key in dominant}
    )
    joined = skew.join_two_dimensions(
        sales, ids.toDF("customer_id"), ids.toDF("rep_id")
    )
    assert largest_task_share(joined) < 0.04
    assert_same_rows(joined.select(sales.columns), sales)


def test_skewed_load_is_split_across_tasks_whether_accepted_or_rejected(
    spark, small_partitions
):
    lines = spark.range(300_000, numPartitions=16).selectExpr(
        "id AS line_id",
        "if(id % 3 < 2, id % 3, id) AS load_id",
        "if(id % 6 IN (1, 2), 'city: null', NULL) AS faults",
    )
    for result in validation.split_valid_and_rejected(lines, "load_id", "line_id"):
        assert largest_task_share(result) < 0.1


def test_splitting_skewed_rep_month_reaches_target_on_same_sale(
    spark, awkward_data, configure, monkeypatch
):
    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", 0)
    configure(
        {
            "spark.sql.shuffle.partitions": 24,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    notifications = live_jobs.stream_target_reached(spark, awkward_data)
    assert_same_rows(
        notifications, run_sql(awkward_data, load_reference_sql("targets_reached"))
    )


def test_small_batch_is_validated_without_shuffling_large_dimension(
    spark, star, awkward_data
):
    large_star = star.replace(
        CUSTOMERS, spark.range(1, 20_000_000, 2).toDF("customer_id")
    )
    batch = Extracts(spark, awkward_data).read(SALE_FEED)
    pruned_star = large_star.for_batch(batch)
    referenced_ids = {
        customer_id
        for (customer_id,) in to_sorted_tuples(
            batch.dropna(subset="customer_id"), "customer_id"
        )
    }
    assert to_sorted_tuples(pruned_star.customers) == sorted(
        (customer_id,) for customer_id in referenced_ids if customer_id % 2
    )
    assert "Exchange hashpartitioning" not in physical_plan(pruned_star.customers)
    unmatched = validation.validate_parent_keys(batch, [CUSTOMERS], pruned_star).dropna(
        subset="faults"
    )
    assert_same_rows(
        unmatched.select(batch.columns), batch.where("customer_id % 2 = 0")
    )


def test_join_to_unwritten_table_is_eliminated(star, warehouse):
    joined = warehouse.stored(CUSTOMERS).read().join(star.sales, "customer_id", "full")
    assert "Join" not in physical_plan(joined)
    assert joined.count() == star.sales.count()


def test_kpi_cards_prune_unused_columns(spark, typical_data):
    plan = physical_plan(reporting.kpi_cards(spark, typical_data))
    assert "ReadSchema: struct<customer_id:bigint>" in plan
    assert "status#" not in plan


def test_slicer_filter_is_pushed_below_customer_join(spark, typical_data):
    plan = physical_plan(reporting.sliced_dashboard(spark, typical_data))
    assert re.search(
        r"Filter .*IN \(north,west\).*\n.*FileScan parquet \[customer_id#\d+L,region#",
        plan,
    )


def test_revenue_share_scans_sales_once(spark, typical_data):
    shares = reporting.revenue_by_region(spark, typical_data)
    shares.collect()
    assert "ReusedExchange [region#" in physical_plan(shares)


@pytest.mark.parametrize(
    "plan", [analysis.top_products_by_region, analysis.restate_region_revenue]
)
def test_only_top_n_rows_per_group_are_shuffled(spark, typical_data, plan):
    assert re.search(
        "WindowGroupLimit .* Partial", physical_plan(plan(spark, typical_data))
    )


def test_only_small_inputs_with_few_files_are_repartitioned(spark, typical_data):
    small_df = open_star(spark, typical_data).sales
    large_df = spark.range(10**12)
    assert (
        sizing.repartition_small_input(small_df, "sale_id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert sizing.repartition_small_input(large_df, "id") is large_df


def test_cluster_session_requires_shared_scratch_directory():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(cluster_session)
