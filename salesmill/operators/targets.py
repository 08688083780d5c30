"""Target attainment reports for sales reps.

Unlike the rep performance view, these treat a rep's monthly target as the sum of all targets
entered for that month, and count each sale once.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, last_day, row_number, when

from salesmill.functions.clock import month_index, truncate_to_month
from salesmill.functions.labels import label_key
from salesmill.functions.money import zero_if_null, percent
from salesmill.operators.graph import upstream_sums
from salesmill.operators.grouping import subtotals
from salesmill.schema import TOTAL
from salesmill.sources.scratch import materialize
from salesmill.star import StarSchema

REP_MONTH_KEY = ["rep_id", "sale_month"]


def aggregate_monthly_targets(targets: DataFrame) -> DataFrame:
    """Sum targets into ``month_target`` and ``unit_target``, one row per ``REP_MONTH_KEY``."""
    with_month = targets.withColumn("sale_month", truncate_to_month("target_month"))
    return subtotals(
        with_month,
        REP_MONTH_KEY,
        month_target="revenue_target",
        unit_target="unit_target",
    )


def positive_monthly_targets(targets: DataFrame) -> DataFrame:
    """Return the monthly revenue targets that are greater than zero."""
    return (
        aggregate_monthly_targets(targets)
        .filter(col("month_target") > 0)
        .select(*REP_MONTH_KEY, "month_target")
    )


def target_pacing(star: StarSchema) -> DataFrame:
    """Compare month-to-date revenue with the prorated target for each rep and day with sales."""
    daily = subtotals(star.sales, ["rep_id", "sale_day"], day_revenue="revenue")
    mtd_window = Window.partitionBy(*REP_MONTH_KEY).orderBy("sale_day")
    prorated = (
        col("month_target").cast("double")
        * dayofmonth("sale_day")
        / dayofmonth(last_day("sale_day"))
    )
    return (
        daily.withColumn("sale_month", truncate_to_month("sale_day"))
        .withColumn("month_to_date", F.sum("day_revenue").over(mtd_window).cast(TOTAL))
        .join(aggregate_monthly_targets(star.targets), REP_MONTH_KEY, "left")
        .select(
            *daily.columns,
            "month_to_date",
            "month_target",
            percent("month_to_date", prorated).alias("pace_pct"),
        )
    )


def target_coverage(star: StarSchema) -> DataFrame:
    """Return revenue and unit target attainment for every rep and month with sales, targets or both."""
    actuals = subtotals(star.sales, REP_MONTH_KEY, revenue="revenue", units="quantity")
    coverage = when(col("month_target").isNull(), "no_target").when(
        col("units").isNull(), "no_sales"
    )
    revenue = zero_if_null("revenue")
    units = zero_if_null("units")
    return actuals.join(
        aggregate_monthly_targets(star.targets), REP_MONTH_KEY, "full"
    ).select(
        "rep_id",
        col("sale_month").alias("report_month"),
        coverage.otherwise("both").alias("coverage"),
        revenue.alias("actual_revenue"),
        units.alias("actual_units"),
        col("month_target").alias("revenue_target"),
        "unit_target",
        percent(revenue, "month_target").alias("revenue_pct"),
        percent(units, "unit_target").alias("unit_pct"),
    )


def missed_target_streaks(star: StarSchema, today: date) -> DataFrame:
    """Return each streak of consecutive completed months in which a rep missed target, with its total shortfall."""
    missed_months = (
        positive_monthly_targets(star.targets)
        .join(
            subtotals(star.sales, REP_MONTH_KEY, revenue="revenue"),
            REP_MONTH_KEY,
            "left",
        )
        .withColumn("gap", col("month_target") - zero_if_null("revenue"))
        .filter((col("gap") > 0) & (col("sale_month") < today.replace(day=1)))
    )
    # Gaps and islands: the month index minus the row number is constant within a streak.
    streak_id = month_index("sale_month") - row_number().over(
        Window.partitionBy("rep_id").orderBy("sale_month")
    )
    return (
        missed_months.withColumn("run", streak_id)
        .groupBy("rep_id", "run")
        .agg(
            F.min("sale_month").alias("first_month"),
            F.max("sale_month").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("gap").cast(TOTAL).alias("shortfall"),
        )
        .drop("run")
    )


def manager_rollup(star: StarSchema) -> DataFrame:
    """Roll up headcount, revenue and targets over each manager's direct and indirect reports.

    Managers are identified only by name, so those with the same name share a team and the hierarchy
    can contain cycles. Each rep has one manager, so direct teams are disjoint: they are aggregated
    first, and a manager's totals cover all direct teams whose reporting chain reaches that manager.
    """
    reps = star.reps.dropna(subset="manager_name").withColumn(
        "manager", label_key("manager_name")
    )
    direct_teams = materialize(
        reps.join(
            subtotals(star.sales, ["rep_id"], revenue="revenue"), "rep_id", "left"
        )
        .join(
            subtotals(star.targets, ["rep_id"], target="revenue_target"),
            "rep_id",
            "left",
        )
        .groupBy("manager")
        .agg(
            F.min("manager_name").alias("manager_name"),
            count("*").alias("direct_reps"),
            *(
                zero_if_null(F.sum(measure)).cast(TOTAL).alias(measure)
                for measure in ("revenue", "target")
            ),
        )
    )
    nodes = direct_teams.select("manager", "direct_reps", "revenue", "target").toDF(
        "node", "team_reps", "team_revenue", "team_target"
    )
    edges = reps.select(label_key("rep_name").alias("node"), "manager").join(
        nodes, "node", "left_semi"
    )
    team_totals = upstream_sums(nodes, edges).withColumnRenamed("node", "manager")
    return (
        direct_teams.select("manager", "manager_name", "direct_reps")
        .join(team_totals, "manager")
        .drop("manager")
    )
