"""Column expressions that detect email addresses, IP addresses, card numbers, phone numbers and protected phrases.

The patterns use lookbehinds to restrict start positions and possessive quantifiers to avoid backtracking,
so long runs of letters or digits take linear time and cannot overflow the stack.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from salesmill.llm.expressions import let, extract_matches, prefix_scan

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


class IdentifierType(NamedTuple):
    """The regex pattern, validator and canonicalization function for one type of identifier."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return forall(split(address, r"\."), lambda octet: octet.cast("double") <= 255)


def _passes_luhn(number: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(reverse(extract_matches(number, "[0-9]")), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
        lower,
    ),
    IdentifierType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
        lambda address: address,
    ),
    IdentifierType(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
        _passes_luhn,
        _extract_digits,
    ),
    IdentifierType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda number: length(_extract_digits(number)).between(10, 15),
        _extract_digits,
    ),
)

# Every identifier has an at sign, or four digits with only separators between them.
_PREFILTER_PATTERN = r"@|[0-9](?:[ ().-]*+[0-9]){3}"


def may_have_identifiers(text: Column, phrases: Sequence[str] = ()) -> Column:
    """Return a cheap prefilter for ``find_mentions`` that has no false negatives."""
    return text.rlike(
        "|".join(
            [
                _PREFILTER_PATTERN,
                *(id_type.pattern for id_type in _protected_phrase_types(phrases)),
            ]
        )
    )


def find_mentions(text: Column, phrases: Sequence[str] = ()) -> Column:
    """Return each type's leftmost non-overlapping matches that pass validation, ordered by type with ``phrases`` last.

    Each mention has a ``start`` and exclusive ``end`` in code points, its type's ``rank`` and name (``kind``),
    and the canonical ``entity`` it refers to.
    """
    return concat(
        *(
            _find_mentions_of_type(text, id_type, rank)
            for rank, id_type in enumerate(
                [*IDENTIFIER_TYPES, *_protected_phrase_types(phrases)]
            )
        )
    )


def transform_matches(
    text: Column, pattern: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(match, end_offset)`` to every match of ``pattern``."""

    def apply_with_offsets(matches: Column, gaps: Column) -> Column:
        strides = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(
            prefix_scan(strides, operator.add), lambda end, i: func(matches[i], end)
        )

    return let(
        extract_matches(text, pattern),
        lambda matches: let(
            split(text, pattern), lambda gaps: apply_with_offsets(matches, gaps)
        ),
    )


def _protected_phrase_types(phrases: Sequence[str]) -> list[IdentifierType]:
    """Return a list with the ``protected`` identifier type, or an empty list if all phrases are blank.

    Phrases match as whole terms, longest first, ignoring case and differences in whitespace.
    """

    def escape_regex(word: str) -> str:
        return "".join(rf"\x{{{ord(character):X}}}" for character in word)

    normalized_phrases = sorted(
        {" ".join(phrase.split()) for phrase in phrases} - {""},
        key=lambda text: (-len(text), text),
    )
    if not normalized_phrases:
        return []
    alternation = "|".join(
        r"\s++".join(map(escape_regex, normalized.split()))
        for normalized in normalized_phrases
    )
    pattern = f"(?<!{TERM_CHARACTER})(?iU:{alternation})(?!{TERM_CHARACTER})"
    return [
        IdentifierType(
            "protected",
            pattern,
            lambda _: lit(True),
            lambda match: lower(_collapse_whitespace(match)),
        )
    ]


def _collapse_whitespace(value: Column) -> Column:
    return regexp_replace(value, r"(?U)\s+", " ")


def _find_mentions_of_type(text: Column, id_type: IdentifierType, rank: int) -> Column:
    def build_mention(value: Column, end: Column) -> Column:
        fields = {
            "start": end - length(value),
            "rank": lit(rank),
            "end": end,
            "kind": lit(id_type.name),
            "entity": concat(lit(f"{id_type.name}:"), id_type.canonical(value)),
        }
        return when(
            id_type.is_valid(value),
            struct(*(field.alias(name) for name, field in fields.items())),
        )

    return F.filter(
        transform_matches(text, id_type.pattern, build_mention),
        lambda mention: mention.isNotNull(),
    )
