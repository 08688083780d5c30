"""Rejecting documents that are short, repetitive, or unlike the others of their language and source.

Everything is computed with built-in functions. The texts are read once and not shuffled; the
estimates work on a few numbers per document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    asin,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from salesmill.llm.documents import row_key, join_on_row_key, text_or_empty
from salesmill.llm.expressions import (
    WHITESPACE_TOKEN_PATTERN,
    count_matches,
    let,
    extract_matches,
)
from salesmill.llm.robust import (
    chi_square_quantile,
    minimum_covariance_determinant,
    squared_mahalanobis_distance,
)
from salesmill.operators.skew import lookup_join
from salesmill.sources.scratch import materialize

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Shares that describe a text, as part and whole, with the spread that ordinary prose shows after the
# arcsine transform even where most documents have none of the part.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.06),
    ("n_non_letters", "word_chars", 0.06),
    ("n_repeat_words", "n_words", 0.15),
    ("n_dup_lines", "n_lines", 0.2),
)
_LOG_WORD_LENGTH_SPREAD = 0.06
_DIMENSIONS = len(_RATIO_FEATURES) + 1
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """The fixed rules, and the settings of the outlier test."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # The chance that a normally distributed vector lies beyond the cut-off distance.
    false_alarm_rate: float = 1e-4
    # Documents that an estimate needs, and the share of them that the raw estimate rests on.
    min_group: int = 50
    support: float = 0.5


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """For every row: ``doc_id``, the ``STATISTICS``, ``base_failed``, ``distance``, ``kept`` and its ``key``.

    A document fails the base rules with too few words, or too many in repeated 3-word windows.
    The others are described by their log mean word length and their shares of symbols, capitals,
    non-letters, repeated words and repeated lines. They are kept unless the Mahalanobis
    ``distance`` of that vector from the robust estimate for their ``lang`` and ``source`` is extreme.

    A group below ``min_group`` is judged against its whole language, and a language below it against
    the whole corpus. Where that is too small as well, only the base rules apply and ``distance``
    is null. A null language or source is a group of its own, a null text fails for having no words,
    and repeated rows all count and get the same verdict.
    Long texts are processed whole, an empty table gives no rows, and other columns are ignored.
    """
    counted = docs.select(
        row_key("lang", "source"), inline(array(_text_statistics(text_or_empty())))
    )
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < rules.min_words) | repetitive
    own = struct(
        *(col("key")[name].cast("string").alias(name) for name in ("lang", "source"))
    )
    rows = materialize(
        counted.withColumns(
            {"base_failed": base_failed, "point": _feature_vector(), "own": own}
        )
    )

    passed = rows.filter(~col("base_failed"))
    pools = _assign_reference_groups(passed, rules.min_group)
    points = lookup_join(passed, pools.select("own", "group"), ["own"], "key").select(
        "key", "group", "point"
    )
    estimates = minimum_covariance_determinant(
        materialize(points), _DIMENSIONS, rules.support
    )
    yardsticks = materialize(
        pools.filter("judges")
        .join(estimates, "group")
        .select("own", "center", "precision")
    )

    distance = when(
        ~col("base_failed"), sqrt(squared_mahalanobis_distance(_DIMENSIONS))
    )
    cutoff = chi_square_quantile(1 - rules.false_alarm_rate, _DIMENSIONS) ** 0.5
    kept = ~col("base_failed") & coalesce(col("distance") <= cutoff, lit(True))
    judged = lookup_join(rows, yardsticks, ["own"], "key", "left").withColumn(
        "distance", F.round(distance, 6)
    )
    return judged.select(
        "key.doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        kept.alias("kept"),
        "distance",
        "key",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, unchanged."""
    kept = evaluate_quality(docs, rules).filter("kept").select("key").distinct()
    return join_on_row_key(docs, kept, "lang", "source").select("doc.*")


def _text_statistics(text: Column) -> Column:
    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches(text, r"[#*$%&|<>]"),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_non_letters": count_matches(text, r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    worded_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
    )
    return let(
        extract_matches(text, WHITESPACE_TOKEN_PATTERN),
        lambda words: let(worded_lines, lambda lines: counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """The number of words in windows that the text has twice or more. Sorting puts equal windows side by side."""
    n_windows = size(words) - (_REPEAT_WINDOW - 1)
    parts = [f"word{i}" for i in range(_REPEAT_WINDOW)]
    shifted = [
        F.slice(words, i + 1, n_windows).alias(part) for i, part in enumerate(parts)
    ]
    windows = sort_array(
        arrays_zip(*shifted, sequence(lit(1), n_windows).alias("start"))
    )

    def repeated_starts(ordered: Column) -> Column:
        def equals(window: Column, place: Column) -> Column:
            same = lit(True)
            for part in reversed(parts):
                same &= window[part] == get(ordered, place)[part]
            return same

        return sort_array(
            F.filter(
                ordered, lambda window, i: equals(window, i - 1) | equals(window, i + 1)
            )["start"]
        )

    def covered(starts: Column) -> Column:
        own = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW)),
        )
        return aggregate(own, lit(0), lambda total, more: total + more)

    return when(n_windows > 1, let(let(windows, repeated_starts), covered)).otherwise(0)


def _feature_vector() -> Column:
    def ratio(part: str, whole: str) -> Column:
        return col(part) / greatest(whole, lit(1))

    word_length = (
        log(greatest(ratio("word_chars", "n_words"), lit(1.0)))
        / _LOG_WORD_LENGTH_SPREAD
    )
    return array(
        word_length,
        *(
            asin(sqrt(ratio(part, whole))) / spread
            for part, whole, spread in _RATIO_FEATURES
        ),
    )


def _assign_reference_groups(passed: DataFrame, min_group: int) -> DataFrame:
    """For each ``own`` language and source, every ``group`` that its documents inform, and the one that ``judges``."""
    levels = transform(
        sequence(lit(0), lit(2)),
        lambda level: struct(
            level.alias("level"),
            when(level < 2, col("own.lang")).alias("lang"),
            when(level < 1, col("own.source")).alias("source"),
        ),
    )
    members = materialize(
        passed.groupBy("own").count().withColumn("group", explode(levels))
    )
    large = (
        members.groupBy("group")
        .agg(F.sum("count").alias("size"))
        .filter(col("size") >= min_group)
    )
    narrowest = col("group.level") == F.min("group.level").over(
        Window.partitionBy("own")
    )
    eligible = members.join(large, "group").select(
        "own", "group", narrowest.alias("judges")
    )
    return materialize(
        eligible.join(eligible.filter("judges").select("group").distinct(), "group")
    )
