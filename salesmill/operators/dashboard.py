"""Datasets for each dashboard visual, and the revenue alert rule.

Every ``summary`` parameter takes a summary DataFrame as defined in ``measures``.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit

from salesmill.functions.labels import label_in
from salesmill.functions.money import zero_if_null, percent
from salesmill.operators.grouping import (
    grand_total,
    merge_label_variants,
    subtotals_by_grain,
)
from salesmill.operators.measures import (
    ADDITIVE_MEASURES,
    compute_measures,
    with_ratios,
)
from salesmill.operators.ranking import add_row_numbers
from salesmill.schema import AMOUNT

# Total revenue below this amount raises an alert.
ALERT_THRESHOLD = Decimal("500000.00")

# The grouping columns of each visual on the dashboard page.
VISUALS = {
    "cards": (),
    "trend": ("sale_day", "channel"),
    "category": ("category", "sub_category"),
    "region": ("region",),
}
PAGE_GRAIN = tuple(column for columns in VISUALS.values() for column in columns)
_CARD_METRICS = (
    "total_orders",
    "total_revenue",
    "avg_order_value",
    "profit_margin_pct",
)


def kpi_cards(summary: DataFrame) -> DataFrame:
    """Return all six sales measures in a single row."""
    return compute_measures(summary)


def revenue_trend(summary: DataFrame) -> DataFrame:
    """Aggregate revenue by day and channel. Days without sales are not filled in."""
    return compute_measures(summary, VISUALS["trend"], ["total_revenue"])


def revenue_by_category(summary: DataFrame) -> DataFrame:
    """Aggregate revenue by category and subcategory. A null subcategory forms its own group."""
    return compute_measures(summary, VISUALS["category"], ["total_revenue"])


def revenue_by_region(summary: DataFrame) -> DataFrame:
    """Aggregate revenue by customer region and add each region's share of the total."""
    regions = compute_measures(summary, VISUALS["region"], ["total_revenue"])
    return regions.withColumn(
        "share_pct",
        zero_if_null(percent("total_revenue", grand_total(regions, "total_revenue"))),
    )


def rep_table(performance: DataFrame) -> DataFrame:
    """Select the rep table columns from the performance view. Rows stay monthly because percentages are non-additive."""
    return performance.select(
        "rep_name",
        "sale_month",
        "actual_revenue",
        "revenue_target",
        "target_achieved_pct",
    )


def rep_leaderboard(performance: DataFrame) -> DataFrame:
    """Rank all rows of the rep performance view by target achievement, descending with nulls last."""
    tiebreakers = ["rep_id", "sale_month", "revenue_target", "unit_target"]
    selected = performance.select(
        "rep_id",
        "rep_name",
        "sale_month",
        "actual_revenue",
        "revenue_target",
        "unit_target",
        "target_achieved_pct",
    )
    ranked = add_row_numbers(
        selected, "place", [desc_nulls_last("target_achieved_pct"), *tiebreakers]
    )
    return ranked.select("place", *selected.columns)


def filter_by_region(df: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Filter to ``regions``, comparing normalized labels. An empty selection keeps all rows."""
    return df.filter(label_in("region", regions)) if regions else df


def dashboard_page(summary: DataFrame, regions: Sequence[str] = ()) -> DataFrame:
    """Compute the KPI cards and all three charts for the selected regions in one pass over ``summary``.

    Grouping columns that a ``visual`` does not use are null. The cards row is returned even when
    there are no sales.
    """
    raw_subtotals = subtotals_by_grain(
        filter_by_region(summary, regions), VISUALS, **ADDITIVE_MEASURES
    )
    cards_placeholder = summary.sparkSession.range(1, numPartitions=1).select(
        lit("cards").alias("grain")
    )
    page = merge_label_variants(
        raw_subtotals.unionByName(cards_placeholder, allowMissingColumns=True),
        ["grain", *PAGE_GRAIN],
    )
    return with_ratios(page).select(
        col("grain").alias("visual"), *PAGE_GRAIN, *_CARD_METRICS
    )


def build_full_dashboard(
    summary: DataFrame,
    performance: DataFrame,
    kpis: DataFrame,
    regions: Sequence[str] = (),
) -> DataFrame:
    """Union ``dashboard_page`` with the rep table (filtered by rep region) and today's cards (unfiltered)."""
    target_columns = ["revenue_target", "unit_target"]
    reps = filter_by_region(performance, regions).selectExpr(
        "'reps' AS visual",
        "rep_id",
        "rep_name",
        "sale_month",
        *target_columns,
        "actual_revenue AS total_revenue",
        "target_achieved_pct",
    )
    today_cards = kpis.selectExpr(
        "'today' AS visual",
        "today AS sale_day",
        "orders_today AS total_orders",
        "revenue_today AS total_revenue",
        "CAST(avg_order_value AS DOUBLE) AS avg_order_value",
        "profit_today",
        "returns",
    )
    page = dashboard_page(summary, regions)
    for visual_df in (reps, today_cards):
        page = page.unionByName(visual_df, allowMissingColumns=True)
    rep_columns = ["rep_id", "rep_name", "sale_month", *target_columns]
    return page.select(
        "visual",
        *PAGE_GRAIN,
        *rep_columns,
        *_CARD_METRICS,
        "target_achieved_pct",
        "profit_today",
        "returns",
    )


def check_threshold(df: DataFrame, threshold: Decimal = ALERT_THRESHOLD) -> DataFrame:
    """Add ``threshold`` and flag rows whose ``total_revenue`` is strictly below it. Null revenue is set to 0."""
    column_exprs = {
        "total_revenue": zero_if_null("total_revenue"),
        "threshold": lit(threshold).cast(AMOUNT),
    }
    return df.withColumns(column_exprs).withColumn(
        "is_below", col("total_revenue") < col("threshold")
    )
