"""Recurring outputs: the dashboard snapshot, the weekly report and the revenue alert."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from salesmill.functions.clock import timestamp_ntz_literal
from salesmill.operators import dashboard, views
from salesmill.operators.facts import star_totals
from salesmill.operators.measures import summarize_sales_by
from salesmill.schema import TARGETS
from salesmill.session import run_concurrently
from salesmill.sources.parquet import ParquetTable
from salesmill.sources.scratch import materialize
from salesmill.sources.warehouse import Warehouse
from salesmill.star import StarSchema

_SNAPSHOT = "snapshot"
_REPORT_VISUALS = {
    "kpi_cards": dashboard.kpi_cards,
    "revenue_trend": dashboard.revenue_trend,
    "revenue_by_category": dashboard.revenue_by_category,
    "revenue_by_region": dashboard.revenue_by_region,
}


def refresh_snapshot(
    star: StarSchema, output: Warehouse, today: date
) -> dict[str, DataFrame]:
    """Replace the dashboard snapshot of the three views and the targets; return the datasets as stored.

    The previous snapshot stays readable until the new one is complete, and is kept if the refresh fails.
    """
    snapshot = output.published(_SNAPSHOT)
    snapshot.replace(views.build_views(star, today) | {TARGETS.name: star.targets})
    return snapshot.read()


def serve_dashboard(output: Warehouse, regions: Sequence[str] = ()) -> DataFrame:
    """Build the full dashboard for ``regions`` (all by default), reading only from the snapshot."""
    datasets = output.published(_SNAPSHOT).read()
    return dashboard.build_full_dashboard(
        datasets["daily_sales_summary"],
        datasets["rep_performance"],
        datasets["today_kpi"],
        regions,
    )


def write_weekly_report(
    star: StarSchema, output: Warehouse, run_at: datetime
) -> dict[str, DataFrame]:
    """Write the five dashboard datasets for the week of ``run_at``; return them as stored.

    The report covers all-time sales, scanned once for the KPI cards and all charts. A rerun
    overwrites only its own ``report_week`` partition, which is keyed by the week's Monday.
    """
    week_start = report_week(run_at)

    def write_dataset(name: str, df: DataFrame) -> DataFrame:
        report_df = df.select(lit(week_start).alias("report_week"), "*")
        table = output.table(f"weekly_report/{name}", report_df.schema, "report_week")
        table.partition(week_start).overwrite(report_df)
        return table.read().filter(col("report_week") == week_start)

    def write_visuals() -> dict[str, DataFrame]:
        summary_df = materialize(
            summarize_sales_by(star.spread(), dashboard.PAGE_GRAIN)
        )
        writes = [
            partial(write_dataset, name, build_visual(summary_df))
            for name, build_visual in _REPORT_VISUALS.items()
        ]
        return dict(zip(_REPORT_VISUALS, run_concurrently(output.spark, writes)))

    reps_df = dashboard.rep_table(views.rep_performance(star))
    visuals, rep_table = run_concurrently(
        output.spark, [write_visuals, partial(write_dataset, "rep_table", reps_df)]
    )
    return visuals | {"rep_table": rep_table}


def report_week(run_at: datetime) -> date:
    """Return the Monday of the week containing ``run_at``."""
    return run_at.date() - timedelta(days=run_at.weekday())


def next_report_time(now: datetime) -> datetime:
    """Return the next scheduled report time: the first Monday 08:00 at or after ``now``."""
    scheduled_at = datetime.combine(report_week(now), time(8))
    return scheduled_at if scheduled_at >= now else scheduled_at + timedelta(weeks=1)


def check_revenue_threshold(
    star: StarSchema,
    output: Warehouse,
    checked_at: datetime,
    threshold: Decimal = dashboard.ALERT_THRESHOLD,
) -> DataFrame:
    """Record an alert if all-time revenue is below ``threshold``, and return the check result.

    The check is stateless: every run that finds revenue below the threshold appends an alert.
    """
    revenue_df = star_totals(star, [], total_revenue="revenue").select(
        timestamp_ntz_literal(checked_at).alias("checked_at"), "*"
    )
    result_df = materialize(dashboard.check_threshold(revenue_df, threshold))
    if result_df.first().is_below:
        revenue_alerts_table(output).append(result_df)
    return result_df


def revenue_alerts_table(output: Warehouse) -> ParquetTable:
    """Return the table of alerts recorded by ``check_revenue_threshold``."""
    schema = (
        "checked_at timestamp_ntz, total_revenue decimal(22,2), threshold decimal(12,2)"
    )
    return output.table("alerts/revenue", schema)
