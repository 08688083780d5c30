"""Label normalization for comparisons that ignore case, accents and trailing spaces.

Leading and inner spaces, punctuation and the vowel signs of other scripts are significant. So are
strokes, as in ł and ø, which Unicode treats as part of the letter. A plain string key is used
instead of a collated column because Spark can hash it, whereas grouping by a collated column
requires a sort.
"""

import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    rtrim,
    translate,
    upper,
    when,
)

# The standard order statuses. Any other string is also a valid status.
COMPLETED, PENDING, RETURNED = STATUSES = ("Completed", "Pending", "Returned")

# Unicode's blocks of combining diacritical marks, and the planes that hold cased or decomposable characters.
_ACCENT_BLOCKS = (
    (0x0300, 0x036F),
    (0x1AB0, 0x1AFF),
    (0x1DC0, 0x1DFF),
    (0x20D0, 0x20FF),
    (0xFE20, 0xFE2F),
)
_CODE_POINTS = range(0x30000)


@cache
def folding_table() -> tuple[str, str]:
    """Return the ``translate`` arguments that strip accents from uppercase text.

    The combining accents come last and have no replacement, so ``translate`` deletes them.
    """
    decomposed = {
        c: unicodedata.normalize("NFD", c)
        for c in map(chr, _CODE_POINTS)
        if unicodedata.decomposition(c)
    }
    decomposed = {c: parts for c, parts in decomposed.items() if parts != c}
    accents = {
        chr(code) for first, last in _ACCENT_BLOCKS for code in range(first, last + 1)
    }
    accents |= {
        mark
        for parts in decomposed.values()
        for mark in parts[1:]
        if _is_diacritic(mark)
    }
    accented_chars = [
        c
        for c, parts in decomposed.items()
        if accents.issuperset(parts[1:]) and c not in accents
    ]
    base_chars = {c: decomposed[c][0] for c in accented_chars if c.upper() == c}
    return "".join([*base_chars, *sorted(accents)]), "".join(base_chars.values())


def _is_diacritic(mark: str) -> bool:
    """Check for a diacritic. Combining classes 0, 9 and 84-132 are vowel signs and viramas, which affect spelling."""
    combining_class = unicodedata.combining(mark)
    return combining_class not in (0, 9) and not 84 <= combining_class <= 132


def label_key(label: Column | str) -> Column:
    """Return a label's normalized comparison key, or null for null input. Uppercasing expands ß and ligatures."""
    return lower(rtrim(translate(upper(lower(label)), *folding_table())))


def label_key_sql(label: str) -> str:
    """Return the Spark SQL equivalent of ``label_key``."""
    from_chars, to_chars = (
        f"CAST(X'{text.encode().hex()}' AS STRING)" for text in folding_table()
    )
    return f"lower(rtrim(translate(upper(lower({label})), {from_chars}, {to_chars})))"


def composite_label_key(*labels: str) -> Column:
    """Combine labels into one key. A ``label_key`` is lowercase, so capitals are safe as delimiter and null marker."""
    return concat_ws("E", *(coalesce(label_key(label), lit("N")) for label in labels))


def label_in(label: Column | str, choices: Iterable[str]) -> Column:
    """Check whether ``label`` matches any of ``choices`` after normalization."""
    return label_key(label).isin([label_key(lit(choice)) for choice in choices])


def has_status(status: str) -> Column:
    """Check whether a sale's status matches ``status``, one of ``STATUSES``, after normalization.

    Nearly all sales use the canonical spellings, which take a fast path that skips normalization.
    """
    status_col = col("status")
    return when(status_col.isin(*STATUSES), status_col == status).otherwise(
        label_in(status_col, [status])
    )
