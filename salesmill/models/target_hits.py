"""Predict from mid-month revenue whether a rep will reach the monthly target."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asinh, col, dayofmonth, lit, rint, when

from salesmill.functions.money import zero_if_null, percent
from salesmill.models.logistic import fit_logistic, sigmoid
from salesmill.operators.grouping import subtotals
from salesmill.operators.targets import REP_MONTH_KEY, positive_monthly_targets
from salesmill.sources.scratch import materialize
from salesmill.star import StarSchema


def forecast_target_hits(star: StarSchema, score_from: date, today: date) -> DataFrame:
    """Score the positive targets from the month of ``score_from`` through the current month.

    The model is trained on earlier months, with target attainment by the 15th as its only feature.
    ``reached`` is null for the current month, which is incomplete.
    """
    first_month = score_from.replace(day=1)
    current_month = today.replace(day=1)
    month = col("sale_month")
    revenue_by_15th = when(dayofmonth("sale_day") <= 15, col("revenue"))
    rep_months = materialize(
        positive_monthly_targets(star.targets)
        .filter(month <= current_month)
        .join(
            subtotals(
                star.sales, REP_MONTH_KEY, revenue="revenue", by_15th=revenue_by_15th
            ),
            REP_MONTH_KEY,
            "left",
        )
        .select(
            *REP_MONTH_KEY,
            "month_target",
            zero_if_null("by_15th").alias("revenue_by_15th"),
            when(
                month < current_month, zero_if_null("revenue") >= col("month_target")
            ).alias("reached"),
        )
    )
    attainment_pct = rint(percent("revenue_by_15th", "month_target"))
    # asinh is nearly linear up to the target and logarithmic beyond it, so one bulk order cannot dominate the fit.
    progress = asinh(attainment_pct / 100)
    history = (
        rep_months.filter(month < first_month)
        .dropna(subset="reached")
        .withColumn("progress", progress)
    )
    training_counts = materialize(
        subtotals(history, ["progress"], cases=lit(1), hits=col("reached").cast("int"))
    )
    intercept, (slope,) = fit_logistic(
        training_counts.withColumn("features", array_to_vector(array("progress"))), 1
    )
    scored = rep_months.filter(month >= first_month).withColumn(
        "hit_probability", sigmoid(intercept + slope * progress)
    )
    return scored.withColumnRenamed("sale_month", "target_month")
