"""Dashboard measures at any grain.

A *summary* is any DataFrame with the four additive columns of ``views.SUMMARY_TOTALS``: the daily
summary view, its stored snapshot, or the much smaller result of ``summarize_sales_by``. Ratios are
always ratios of sums, never averages of ratios.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from salesmill.functions.clock import truncate_to_month
from salesmill.functions.labels import STATUSES, has_status, label_in
from salesmill.functions.money import zero_if_null, percent, ratio
from salesmill.operators.facts import star_subtotals
from salesmill.operators.grouping import Amount, subtotals, totals
from salesmill.star import StarSchema

ADDITIVE_MEASURES = {
    name: name
    for name in ("total_revenue", "total_profit", "total_orders", "total_units")
}
MEASURES = (*ADDITIVE_MEASURES, "profit_margin_pct", "avg_order_value")


def sale_amounts() -> dict[str, Amount]:
    """Return the per-sale expression to sum for each additive measure."""
    return {
        "total_revenue": "revenue",
        "total_profit": "profit",
        "total_orders": lit(1),
        "total_units": "quantity",
    }


def summarize_sales_by(star: StarSchema, by: Sequence[str] = ()) -> DataFrame:
    """Build a summary directly from the sales table, grouped only by the ``by`` columns."""
    return star_subtotals(star, by, **sale_amounts())


def compute_measures(
    summary: DataFrame, by: Sequence[str] = (), measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute ``measures`` grouped by ``by``. For empty input with no grouping, totals are null and ratios are 0."""
    return with_ratios(totals(summary, by, **ADDITIVE_MEASURES)).select(*by, *measures)


def with_ratios(df: DataFrame) -> DataFrame:
    """Add profit margin and average order value, each defaulting to 0 when its denominator is 0."""
    return df.withColumns(
        {
            "profit_margin_pct": zero_if_null(percent("total_profit", "total_revenue")),
            "avg_order_value": zero_if_null(ratio("total_revenue", "total_orders")),
        }
    )


def revenue_by_status(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Split total revenue into completed, pending, returned and other. Statuses without sales are null.

    ``total_revenue`` includes every status, whereas ``completed_revenue`` is earned revenue only.
    """
    conditions = {status.lower(): has_status(status) for status in STATUSES} | {
        "other": ~label_in("status", STATUSES)
    }
    amounts = {
        f"{name}_revenue": when(condition, col("total_revenue"))
        for name, condition in conditions.items()
    }
    return totals(summary, by, total_revenue="total_revenue", **amounts)


def total_target_revenue(targets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum all revenue targets, including those without sales. ``by`` may include ``report_month``."""
    with_month = targets.withColumn("report_month", truncate_to_month("target_month"))
    return totals(with_month, by, total_target_revenue="revenue_target")


def target_achievement(
    summary: DataFrame, targets: DataFrame, month: date | None = None
) -> DataFrame:
    """Compare revenue with the sum of all targets, per month and overall (null ``report_month``).

    Revenue and targets are summed separately, so duplicate targets cannot fan out revenue. If
    ``month`` is given, only that month's row is returned.
    """
    sale_month = truncate_to_month(
        "sale_month" if "sale_month" in summary.columns else "sale_day"
    )
    monthly = summary.select(
        sale_month.alias("report_month"), "total_revenue"
    ).unionByName(
        total_target_revenue(targets, ["report_month"]), allowMissingColumns=True
    )
    with_overall = monthly.withColumn(
        "report_month", explode(array("report_month", lit(None)))
    )
    overall_placeholder = summary.sparkSession.range(1, numPartitions=1).drop("id")
    achievement = subtotals(
        with_overall.unionByName(overall_placeholder, allowMissingColumns=True),
        ["report_month"],
        total_revenue="total_revenue",
        total_target_revenue="total_target_revenue",
    ).withColumn(
        "target_achievement_pct",
        zero_if_null(percent("total_revenue", "total_target_revenue")),
    )
    return (
        achievement.filter(col("report_month") == month.replace(day=1))
        if month
        else achievement
    )
