"""Minimum-covariance-determinant estimates for many groups at once, with built-in functions only.

This is the concentration method of Rousseeuw and Van Driessen (1999) from two deterministic starts,
followed by the usual reweighting. The identity is added to every scatter matrix (Boudt et al.,
2020), since statistics that are zero for most points would make it singular. Scale each coordinate
so that 1 is a difference too small to matter.

A step is one aggregation over all points. No group is sorted or gathered, however large it is.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, log1p, struct

from salesmill.operators.skew import is_broadcastable, lookup_join
from salesmill.sources.scratch import materialize

_REWEIGHTING_COVERAGE = 0.975
_SHELLS_PER_LOG_UNIT = 64
_LOG_DETERMINANT_TOLERANCE = 0.01


def chi_square_quantile(probability: float, degrees: int) -> float:
    """By the approximation of Wilson and Hilferty."""
    return degrees * _wilson_hilferty_distribution(degrees).inv_cdf(probability) ** 3


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """The squared Mahalanobis distance of ``point`` under the estimate in ``center`` and ``precision``."""
    offset = [f"(point[{i}] - center[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * {offset[i]} * {offset[j]}"
        for i, j in _upper_triangle(dimensions)
    )
    return expr(f"abs({' + '.join(terms)})")


def minimum_covariance_determinant(
    points: DataFrame, dimensions: int, support: float = 0.5, max_steps: int = 30
) -> DataFrame:
    """A robust ``center`` and ``precision``, the inverse scatter row by row, for each ``group`` of ``points``.

    ``points`` has a ``group`` that is not null, a ``point`` array and a ``key`` that spreads the
    rows. The raw estimate rests on the share ``support`` of a group that lies closest together.
    """
    moments = _Moments(dimensions)
    estimates = materialize(_initial_estimates(points, moments))
    small = is_broadcastable(estimates)

    def measured(against: DataFrame) -> DataFrame:
        joined = lookup_join(points, against, ["group"], "key", small=small)
        return joined.withColumn("distance", squared_mahalanobis_distance(dimensions))

    for _ in range(max_steps):
        moving = estimates.filter(~col("settled"))
        if moving.isEmpty():
            break
        moved = _concentration_step(measured(moving), moments, support)
        estimates = materialize(estimates.filter("settled").unionByName(moved))

    tightest = estimates.groupBy("group").agg(
        F.min(struct("log_det", "start", "center", "precision")).alias("best")
    )
    inliers = measured(
        tightest.select("group", "best.center", "best.precision")
    ).filter(col("distance") <= chi_square_quantile(_REWEIGHTING_COVERAGE, dimensions))
    reweighted = moments.estimate(
        inliers.groupBy("group").agg(*moments.sums), _REWEIGHTING_COVERAGE
    )
    return materialize(reweighted.select("group", "center", "precision"))


class _Moments:
    """The count, sums and sums of products of points, and the estimate that follows from them."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        terms = {"n": "1D"} | {f"s{i}": f"point[{i}]" for i in range(dimensions)}
        terms |= {
            f"s{i}_{j}": f"point[{i}] * point[{j}]"
            for i, j in _upper_triangle(dimensions)
        }
        self.sums = [expr(f"sum({term}) AS {name}") for name, term in terms.items()]
        self.weighted_sums = [expr(f"sum(weight * {name}) AS {name}") for name in terms]

    def estimate(self, sums: DataFrame, coverage: float) -> DataFrame:
        """Add ``center``, ``precision`` and ``log_det`` to the sums over the innermost share ``coverage``."""
        p = self.dimensions
        inflation = _consistency_factor(coverage, self.dimensions)
        scatter = ", ".join(
            f"{inflation}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n + {int(i == j)}"
            for i in range(p)
            for j in range(p)
        )
        # Gauss-Jordan elimination in place; the pivots multiply to the determinant.
        pivot = f"m.cells[k * {p + 1}]"
        in_row = f"m.cells[k * {p} + c % {p}]"
        in_column = f"m.cells[c - c % {p} + k]"
        inverted = f"""aggregate(
            sequence(0, {p - 1}),
            named_struct('cells', array({scatter}), 'log_det', 0D),
            (m, k) -> named_struct(
                'cells', transform(m.cells, (cell, c) -> CASE
                    WHEN c = k * {p + 1} THEN 1 / cell
                    WHEN c DIV {p} = k THEN cell / {pivot}
                    WHEN c % {p} = k THEN -cell / {pivot}
                    ELSE cell - {in_row} * {in_column} / {pivot} END),
                'log_det', m.log_det + ln({pivot})))"""
        center = ", ".join(f"s{i} / n" for i in range(p))
        return sums.selectExpr(
            "*",
            f"array({center}) AS center",
            f"inline(array({inverted})) AS (precision, log_det)",
        )


def _initial_estimates(points: DataFrame, moments: _Moments) -> DataFrame:
    """The classical estimate, and a sphere around the medians. Rounding bounds the values that a median holds."""
    p = moments.dimensions
    medians = expr(
        f"array({', '.join(f'median(rint(point[{i}] * 8) / 8)' for i in range(p))}) AS medians"
    )
    classical = moments.estimate(
        points.groupBy("group").agg(medians, *moments.sums), coverage=1
    )
    identity = ", ".join(f"{int(i == j)}D" for i in range(p) for j in range(p))
    starts = f"array((center, precision), (medians AS center, array({identity}) AS precision))"
    return classical.selectExpr(
        "group", f"posexplode({starts}) AS (start, estimate)"
    ).selectExpr(
        "group", "start", "estimate.*", "double('inf') AS log_det", "false AS settled"
    )


def _concentration_step(
    measured: DataFrame, moments: _Moments, support: float
) -> DataFrame:
    """Estimate anew from the closest points. They are summed in thin shells, of which the last counts in part."""
    run = ["group", "start", "earlier_log_det"]
    shell = floor(log1p("distance") * _SHELLS_PER_LOG_UNIT).alias("shell")
    shells = (
        measured.withColumnRenamed("log_det", "earlier_log_det")
        .groupBy(*run, shell)
        .agg(*moments.sums)
    )
    of_run = Window.partitionBy(*run)
    missing = support * F.sum("n").over(of_run) - (
        F.sum("n").over(of_run.orderBy("shell")) - col("n")
    )
    inner = shells.withColumn("weight", least(missing / col("n"), lit(1.0))).filter(
        col("weight") > 0
    )
    estimates = moments.estimate(
        inner.groupBy(*run).agg(*moments.weighted_sums), support
    )
    settled = col("earlier_log_det") - col("log_det") < _LOG_DETERMINANT_TOLERANCE
    return estimates.select(
        "group", "start", "center", "precision", "log_det", settled.alias("settled")
    )


def _consistency_factor(coverage: float, dimensions: int) -> float:
    """By how much the innermost share ``coverage`` of normal points understates their covariance."""
    if coverage >= 1:
        return 1.0
    radius = chi_square_quantile(coverage, dimensions)
    return coverage / _wilson_hilferty_distribution(dimensions + 2).cdf(
        (radius / (dimensions + 2)) ** (1 / 3)
    )


def _wilson_hilferty_distribution(degrees: int) -> NormalDist:
    variance = 2 / (9 * degrees)
    return NormalDist(1 - variance, math.sqrt(variance))


def _upper_triangle(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimensions) for j in range(i, dimensions)]
