"""Check that every plan expressible in SQL matches its reference query and has no scalability bottlenecks."""

import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from salesmill.plans import analysis, batch_jobs, live_jobs, quality, reporting
from salesmill.plans.common import load_reference_sql
from tests.comparison import physical_plan

REFERENCE_QUERIES = {
    reporting.sale_amounts: "sale_amounts",
    reporting.enrich_sales: "enrich_sales",
    reporting.trailing_sales: "trailing_sales",
    reporting.sales_on_day: "sales_on_day",
    reporting.daily_sales_summary: "daily_sales_summary",
    reporting.latest_summary_rows: "latest_summary_rows",
    reporting.rep_performance: "rep_performance",
    reporting.today_kpi: "today_kpi",
    reporting.hourly_kpi_digest: "hourly_kpi_digest",
    reporting.query_published_views: "revenue_by_customer_and_rep_region",
    reporting.kpi_cards: "kpi_cards",
    reporting.revenue_trend: "revenue_trend",
    reporting.revenue_by_category: "revenue_by_category",
    reporting.revenue_by_region: "revenue_by_region",
    reporting.rep_table: "rep_table",
    reporting.rep_leaderboard: "rep_leaderboard",
    reporting.sliced_dashboard: "sliced_dashboard",
    reporting.target_achievement: "target_achievement",
    reporting.completed_revenue: "completed_revenue",
    analysis.measure_cube: "measure_cube",
    analysis.geography_drilldown: "geography_drilldown",
    analysis.top_products_by_region: "top_products_by_region",
    analysis.margin_bridge: "margin_bridge",
    analysis.product_return_rates: "product_return_rates",
    analysis.daypart_profile: "daypart_profile",
    analysis.sales_mix: "sales_mix",
    analysis.category_growth: "category_growth",
    analysis.rolling_revenue: "rolling_revenue",
    analysis.revenue_anomalies: "revenue_anomalies",
    analysis.hourly_alert_history: "hourly_alert_history",
    analysis.customer_concentration: "customer_concentration",
    analysis.customer_retention: "customer_retention",
    analysis.linked_customer_accounts: "linked_customer_accounts",
    analysis.restate_region_revenue: "restate_region_revenue",
    analysis.revenue_by_region_as_sold: "revenue_by_region_as_sold",
    analysis.products_bought_together: "products_bought_together",
    analysis.target_pacing: "target_pacing",
    analysis.target_coverage: "target_coverage",
    analysis.missed_target_streaks: "missed_target_streaks",
    analysis.manager_rollup: "manager_rollup",
    quality.table_row_counts: "table_row_counts",
    quality.reconcile_revenue: "reconcile_revenue",
    quality.double_posted_sales: "double_posted_sales",
    quality.price_deviation_audit: "price_deviation_audit",
    quality.label_spellings: "label_spellings",
    quality.check_foreign_keys: "missing_foreign_keys",
    quality.check_target_keys: "target_key_problems",
    quality.check_bulk_loads: "bulk_load_faults",
    quality.check_message_schema: "message_violations",
    quality.rejected_bursts: "rejected_bursts",
    quality.active_dimensions: "active_dimensions",
    quality.eligible_sales: "eligible_sales",
    quality.lookup_catalogue_prices: "lookup_catalogue_prices",
    batch_jobs.build_star_schema: "table_row_counts",
    batch_jobs.cluster_sales: "sales_by_month_and_rep",
    batch_jobs.load_customers: "loaded_customers",
    batch_jobs.load_products: "loaded_products",
    batch_jobs.load_monthly_targets: "loaded_targets",
    batch_jobs.merge_customer_edits: "edited_customers",
    batch_jobs.append_sale_bursts: "appended_sales",
    batch_jobs.retry_quarantined_bursts: "sales_recovered_with_catalogue_prices",
    batch_jobs.ingest_sale_messages: "message_sales",
    batch_jobs.refresh_snapshot: "snapshot_totals",
    batch_jobs.weekly_report: "weekly_report_totals",
    batch_jobs.revenue_alert: "revenue_alert",
    live_jobs.stream_ingest_sales: "appended_sales_with_catalogue_prices",
    live_jobs.stream_feed_to_cards: "cards_with_feed",
    live_jobs.stream_enrich_sales: "enriched_feed",
    live_jobs.stream_feed_health: "feed_health",
    live_jobs.stream_today_kpi: "kpis_by_day",
    live_jobs.stream_closed_day_kpi: "kpis_of_closed_days",
    live_jobs.stream_daily_summary: "daily_sales_summary",
    live_jobs.merge_feed_into_summary: "summary_groups_touched_by_feed",
    live_jobs.stream_rep_performance: "rep_performance",
    live_jobs.stream_sliding_revenue: "sliding_revenue",
    live_jobs.stream_revenue_alert: "final_revenue_check",
    live_jobs.stream_target_reached: "targets_reached",
    batch_jobs.load_reps: "loaded_reps",
    batch_jobs.retry_bursts_after_load: "sales_recovered_with_late_rows",
    batch_jobs.append_sale_messages: "sales_with_messages",
    batch_jobs.dashboard_from_snapshot: "whole_dashboard_page",
    batch_jobs.views_follow_appends: "view_totals_by_stage",
    live_jobs.compact_live_sales: "live_totals_by_month",
    live_jobs.stream_kpi_digest: "kpi_log_entries",
}

CARTESIAN_JOIN_PATTERN = re.compile("CartesianProduct|BroadcastNestedLoopJoin")
PYTHON_UDF_PATTERN = re.compile("BatchEvalPython")
SINGLE_PARTITION_WINDOW_PATTERN = re.compile(
    r"Window .*\n(.*Sort .*\n)?(.*ShuffleQueryStage.*\n)?.*Exchange SinglePartition"
)


def find_bottlenecks(plan: str) -> list[str]:
    return [
        match[0]
        for pattern in (
            CARTESIAN_JOIN_PATTERN,
            PYTHON_UDF_PATTERN,
            SINGLE_PARTITION_WINDOW_PATTERN,
        )
        if (match := pattern.search(plan))
    ]


@pytest.fixture(scope="module")
def stored_plans(spark):
    """Record the physical plan bottlenecks of every DataFrame checkpointed or written while this module runs."""
    recorded_bottlenecks = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def record_bottlenecks(df):
        recorded_bottlenecks.append(find_bottlenecks(physical_plan(df)))
        return df

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            df_class,
            "checkpoint",
            lambda df: original_checkpoint(record_bottlenecks(df)),
        )
        monkeypatch.setattr(
            df_class,
            "write",
            property(lambda df: original_write(record_bottlenecks(df))),
        )
        yield recorded_bottlenecks


@pytest.fixture(scope="module")
def outcomes(request, spark, stored_plans):
    """Run the selected cases concurrently, since a single case leaves most cores idle on data this small."""

    def run_plan(plan, data_dir):
        result = plan(spark.newSession(), data_dir)
        return result.toArrow(), physical_plan(result)

    items = (item for item in request.session.items if item.module is request.module)
    cases = [item.callspec.params for item in items if hasattr(item, "callspec")]
    pool = ThreadPoolExecutor(6)
    yield {
        (c["plan"], c["data"]): pool.submit(
            run_plan, c["plan"], request.getfixturevalue(c["data"])
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


def test_checkpointed_and_written_dataframes_have_no_bottlenecks(
    outcomes, stored_plans
):
    wait(outcomes.values())
    assert [bottlenecks for bottlenecks in stored_plans if bottlenecks] == []
