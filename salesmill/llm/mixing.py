"""Resample sources to target weights by entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet each source's target word count, the mix uses those that minimize
relative entropy to sampling every document once. The rates are ``min(max_copies, exp(tilt * size))``,
where each source's tilt is the Lagrange multiplier of its constraint in the convex dual. Rates
therefore change most for long documents and as little as possible for the rest.

Per-source state stays in DataFrames, so there is no limit on the number of sources.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from salesmill.llm.documents import row_key, join_on_row_key, unpack_rows, text_or_empty
from salesmill.llm.expressions import WHITESPACE_TOKEN_PATTERN, count_matches
from salesmill.operators.ranking import add_running_sums
from salesmill.operators.skew import is_broadcastable, lookup_join
from salesmill.sources.scratch import materialize

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
_ZERO_RATE_TILT = -1000.0

# Relative error tolerance per source, and the iteration limit, for rounding corrections.
_CLOSE, _MAX_CORRECTIONS = 0.005, 8


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to sample, given the ``weight`` of each ``source`` in ``weights``.

    A document's ``size`` is its word count, split on ASCII whitespace. A budget of ``volume`` times the
    total word count is allocated to sources by weight. Each ``target`` is capped at ``max_copies`` times
    its ``source_size``, and the excess is redistributed to the other sources by weight. Returns ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target``, the tilted sampling ``rate``, and ``copies`` (the
    rate rounded down or up). Each source ends within half a document of its target. The plan is
    deterministic for a given input and ``seed``, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight and documents without words
    get zero copies. Multiple weights for one source are summed. Duplicate rows are all counted and get
    the same number of copies.
    Long texts are not truncated, empty input returns no rows, and other columns are ignored.
    """
    plan = _build_mix_plan(docs, weights, volume, max_copies, seed)
    exploded_plan = plan.withColumn("row", explode(sequence(lit(1), "rows")))
    return exploded_plan.select(
        "key.doc_id", "key.source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` according to ``plan_mix``, numbering each row's copies from 1 in ``copy``."""
    copy_counts = (
        _build_mix_plan(docs, weights, volume, max_copies, seed)
        .filter(col("copies") > 0)
        .select("key", "copies")
    )
    copies = join_on_row_key(docs, copy_counts, "source").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return unpack_rows(copies, copy=col("copy"))


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, volume: float, max_copies: int, seed: int
) -> DataFrame:
    if volume < 0 or max_copies < 1:
        raise ValueError(
            "The volume must not be negative, and max_copies must be at least 1."
        )
    doc_sizes = docs.select(
        row_key("source"),
        count_matches(text_or_empty(), WHITESPACE_TOKEN_PATTERN).alias("size"),
    )
    unique_docs = doc_sizes.groupBy("key", "size").agg(count("*").alias("rows"))
    unique_docs = materialize(
        unique_docs.withColumns(
            {
                "group": _null_safe_source_key("key.source"),
                "words": col("size") * col("rows"),
            }
        )
    )
    # Rates depend only on source and size, so the solver can iterate over a histogram of word counts.
    histogram = materialize(
        unique_docs.groupBy("group", "size").agg(F.sum("words").alias("words"))
    )
    sources = _solve_dual(
        histogram,
        _allocate_source_targets(histogram, weights, volume, max_copies),
        max_copies,
    )
    return _round_sampling_rates(
        unique_docs,
        histogram,
        sources.select("group", "source_size", "target", "tilt"),
        max_copies,
        seed,
    )


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source column in a struct to make a null-safe join key."""
    return struct(col(source_col).cast("string").alias("source"))


def _sampling_rate(max_copies: int) -> Column:
    exponent = col("tilt") * col("size")
    is_capped = exponent >= math.log(max_copies)
    return (
        when(col("size") == 0, 0.0)
        .when(is_capped, float(max_copies))
        .otherwise(exp(exponent))
    )


def _allocate_source_targets(
    histogram: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    source_weights = weights.groupBy(
        _null_safe_source_key("source").alias("group")
    ).agg(F.sum("weight").cast("double").alias("weight"))
    source_sizes = histogram.groupBy("group").agg(F.sum("words").alias("source_size"))
    sources = materialize(
        source_sizes.join(source_weights, "group", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    capacity = col("source_size") * max_copies
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > capacity
        totals = sources.select(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = (
            value or 0 for value in totals.first()
        )
        if (
            not uncapped_weight
            or (next_level := (volume * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return sources.select(
                "group", "source_size", least(weight * level, capacity).alias("target")
            )
        level = next_level


def _solve_dual(histogram: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve the dual by Newton's method, with one aggregation per step for the gradient and diagonal Hessian.

    The ``max_copies`` cap makes the gradient non-smooth, so the solver falls back to bisection when a
    Newton step would leave the interval that brackets the root.
    """
    tilt = col("tilt")
    target = col("target")
    max_tilt = math.log(max_copies)
    is_capped = target >= col("source_size") * max_copies
    sources = targets.withColumns(
        {
            "tilt": when(target == 0, _ZERO_RATE_TILT)
            .when(is_capped, max_tilt)
            .otherwise(0.0),
            "low": least(log(try_divide(target, "source_size")), lit(0.0)),
            "high": lit(max_tilt),
        }
    )
    rate = _sampling_rate(max_copies)
    gradient = col("taken") - target
    curvature = when(rate < max_copies, rate * col("words") * col("size"))
    converged = F.abs(gradient) <= _TOLERANCE * greatest(target, lit(1))
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, "hessian")
    # Rounding to single precision masks differences in summation order, keeping reruns deterministic.
    next_tilt = (
        when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
        .cast("float")
        .cast("double")
    )
    updates = {
        "solved": converged,
        "low": low,
        "high": high,
        "tilt": when(converged, tilt).otherwise(next_tilt),
    }
    for _ in range(_MAX_NEWTON_STEPS):
        totals = histogram.join(sources, "group").groupBy(
            "group", "source_size", "target", "tilt", "low", "high"
        )
        totals = totals.agg(
            F.sum(rate * col("words")).alias("taken"), F.sum(curvature).alias("hessian")
        )
        sources = materialize(totals.withColumns(updates))
        if sources.filter(~col("solved")).isEmpty():
            return sources
    raise RuntimeError(
        f"The mixing rates did not converge in {_MAX_NEWTON_STEPS} steps."
    )


def _round_sampling_rates(
    unique_docs: DataFrame,
    histogram: DataFrame,
    sources: DataFrame,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Round rates to copy counts by Pareto order sampling (Rosén, 1997), stopping at each source's target.

    Documents are ranked by a hash weighted by the fractional part of their rate, then rounded up in
    that order until the target is reached. If a source with few documents is still outside tolerance,
    each correction pass flips the rounding of the one document that most reduces its error.
    """
    rate = col("rate")
    words = col("words")
    can_broadcast = is_broadcastable(sources)
    by_source = histogram.join(sources, "group").groupBy(*sources.columns)
    sources = materialize(
        by_source.agg(F.sum(floor(_sampling_rate(max_copies)) * words).alias("certain"))
    )
    doc_rates = lookup_join(
        unique_docs, sources, ["group"], "key", small=can_broadcast
    ).withColumn("rate", _sampling_rate(max_copies))

    fraction = rate - floor(rate)
    shortfall = col("target") - col("certain")
    uniform = (shiftrightunsigned(xxhash64("key", lit(seed)), 12) + 0.5) / 2**52
    sort_key = when(
        fraction > 0, uniform / (1 - uniform) * (1 - fraction) / fraction
    ).otherwise(math.inf)
    ranked = add_running_sums(
        doc_rates.withColumn("turn", sort_key),
        ["turn", "key"],
        ["group"],
        queued_words=words,
    )
    rounded = materialize(
        ranked.withColumn(
            "up", (fraction > 0) & (col("queued_words") - words / 2 < shortfall)
        )
    )

    round_up, residual = col("up"), col("gap")
    error_if_flipped = F.abs(residual + when(round_up, words).otherwise(-words))
    for _ in range(_MAX_CORRECTIONS):
        totals = rounded.groupBy("group", "target", "certain").agg(
            F.sum(words * round_up.cast("int")).alias("added")
        )
        off_target = totals.withColumn("gap", shortfall - col("added")).filter(
            F.abs(residual) > _CLOSE * col("target")
        )
        candidates = lookup_join(
            rounded.filter(fraction > 0),
            off_target.select("group", "gap"),
            ["group"],
            "key",
            small=can_broadcast,
        )
        best_key = F.min(struct(error_if_flipped, "key"))["key"].alias("turned")
        flips = materialize(
            candidates.filter(error_if_flipped < F.abs(residual))
            .groupBy("group")
            .agg(best_key)
        )
        if flips.isEmpty():
            break
        with_flips = lookup_join(
            rounded, flips, ["group"], "key", "left", can_broadcast
        )
        rounded = materialize(
            with_flips.withColumn(
                "up", round_up != col("key").eqNullSafe(col("turned"))
            ).drop("turned")
        )
    return rounded.withColumn(
        "copies", (floor(rate) + round_up.cast("int")).cast("int")
    )
