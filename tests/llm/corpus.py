"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# Edge cases for tokenization and line splitting.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "a\x00b \x1c c",
    "ÀB\u00a0cD \u2028 İx \U0001f600 ß\u0085z",
)

# Names of the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "doc",
        "pos",
        "col",
        "count",
        "rank",
        "block",
        "size",
        "line",
        "group",
        "digest",
        "words",
        "original",
    ),
    *(
        "_salt",
        "dropped",
        "rest",
        "spans",
        "n_words",
        "n_hit",
        "n_lines",
        "score",
        "copy",
        "kept",
        "a.b c",
    ),
)

_SYLLABLES = (
    "an",
    "be",
    "ch",
    "do",
    "er",
    "fi",
    "ga",
    "ho",
    "in",
    "ké",
    "lu",
    "mo",
    "ne",
    "or",
    "st",
    "ti",
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, n_lines: int = 4) -> str:
    """Generate ``n_lines`` lines of two or three random sentences each."""

    def generate_sentence() -> str:
        return " ".join(words(rng, rng.randint(8, 14))).capitalize() + "."

    return "\n".join(
        " ".join(generate_sentence() for _ in range(rng.randint(2, 3)))
        for _ in range(n_lines)
    )


def corrupt_text(rng: random.Random, text: str) -> str:
    """Choose one of three corruptions at random and apply it to every word in ``text``."""
    corrupt_word = rng.choice(
        [
            lambda word: word.upper() + "!!",
            lambda word: word + "###",
            lambda word: word + " |",
        ]
    )
    return re.sub(r"\S+", lambda match: corrupt_word(match[0]), text)


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples or from texts, using their index as the ID."""
    tuples = (row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows))
    records = [
        dict(zip(SCHEMA.names, (*row, *("en", "web")[len(row) - 2 :])))
        for row in tuples
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def whitespace_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(tokens: list[str], size: int) -> list[tuple]:
    return list(zip(*(tokens[offset:] for offset in range(size))))
