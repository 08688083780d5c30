"""Column expressions over texts and arrays, made of built-in functions only."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

# A word between ASCII white space, and a word of digits, lower-case ASCII letters and non-ASCII characters.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
ALNUM_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else, so that no result depends on a locale or a Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of ``pattern``."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression that is used inside an array function's lambda would be computed anew for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, such as a running sum.

    The reach doubles with each pass over the array; appending to an accumulator would be quadratic.
    """

    def widen(so_far: Column, level: Column) -> Column:
        reach = call_function("shiftleft", lit(1), level)
        return transform(
            so_far,
            lambda x, i: when(i >= reach, combine(so_far[i - reach], x)).otherwise(x),
        )

    return let(
        values,
        lambda xs: aggregate(sequence(lit(0), length(F.bin(size(xs))) - 1), xs, widen),
    )


def total_span_length(spans: Column) -> Column:
    """The total length of an array of spans, each with a ``start`` and an exclusive ``end``."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def sorted_contains(ordered: Column, value: Column) -> Column:
    """``array_contains`` by binary search, for a sorted array that is at hand as a column."""

    def search(wanted: Column) -> Column:
        def advance(place: Column, level: Column) -> Column:
            onward = place + call_function("shiftleft", lit(1), level)
            return when(get(ordered, onward) <= wanted, onward).otherwise(place)

        levels = sequence(length(F.bin(size(ordered))) - 1, lit(0))
        return get(ordered, aggregate(levels, lit(0), advance)).eqNullSafe(wanted)

    return let(value, search)
