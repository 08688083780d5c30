"""Dropping the lines that many documents share, such as menus and footers, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

from salesmill.llm.documents import pack_row, row_key, unpack_rows, text_or_empty
from salesmill.llm.expressions import ascii_lower, let
from salesmill.operators.skew import lookup_join
from salesmill.sources.scratch import materialize

_WHITE_SPACE = " \t\n\v\f\r"


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Drop, from every document, the lines that at least ``min_documents`` documents have.

    Lines end at a line feed. They are compared by a 128-bit hash, without the ASCII white space
    around them and with A to Z lower-cased. Those that then have fewer than ``min_length`` code
    points always stay. Returns ``docs`` with the ``text`` that is left, ``n_lines`` before
    dropping, and ``n_dropped``.

    Only hashes and positions are counted and joined, so the texts are shuffled once.

    A null or empty text is one empty line, and null stays null. A text that loses all lines becomes
    empty. Rows that share an id, or whose id is null, count as one document.
    Long texts are processed whole, an empty table gives no rows, and other columns pass through
    unless a result has their name.
    """
    lines = docs.select(row_key(), text_or_empty().alias("text")).select(
        "key", posexplode(split("text", "\n"))
    )
    stripped = btrim("col", lit(_WHITE_SPACE))
    line_hash = unhex(md5(ascii_lower(stripped))).alias("line")
    hashed = materialize(
        lines.filter(length(stripped) >= min_length).select("key", "pos", line_hash)
    )

    documents_per_line = (
        hashed.select("line", "key.doc_id").distinct().groupBy("line").count()
    )
    common = materialize(
        documents_per_line.filter(col("count") >= min_documents).select("line")
    )
    dropped = (
        lookup_join(hashed, common, ["line"], "key")
        .groupBy("key")
        .agg(collect_set("pos").alias("dropped"))
    )

    rows = docs.select(row_key(), pack_row()).join(dropped, "key", "left")
    own_lines = split(text_or_empty("doc.text"), "\n")
    untouched = col("dropped").isNull() | col("doc.text").isNull()
    return unpack_rows(
        rows,
        text=when(untouched, col("doc.text")).otherwise(
            let(own_lines, _reassemble_lines)
        ),
        n_lines=size(own_lines).cast("long"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )


def _reassemble_lines(lines: Column) -> Column:
    kept = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    return array_join(
        transform(sort_array(kept), lambda position: lines[position]), "\n"
    )
