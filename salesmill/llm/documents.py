"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build the join key ``key`` from ``doc_id``, a hash of the text and ``extra_cols``, for joining results back.

    Using a struct makes the join null-safe, and the hash distinguishes different texts with the same id.
    """
    return struct(
        "doc_id", xxhash64(text_or_empty()).alias("content"), *extra_cols
    ).alias("key")


def pack_row() -> Column:
    """Pack the row into the struct column ``doc`` to avoid collisions with an operator's intermediate columns."""
    return struct("*").withField("text", col("text").cast("string")).alias("doc")


def unpack_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand ``doc`` into top-level columns. ``result_cols`` replace columns of the same name or are appended."""
    doc = col("doc")
    for name, column in result_cols.items():
        doc = doc.withField(name, column)
    return df.select(doc.alias("doc")).select("doc.*")


def join_on_row_key(docs: DataFrame, keys_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Inner join on ``row_key``, returning ``key``, the packed ``doc`` and the other columns of ``keys_df``."""
    return docs.select(row_key(*extra_cols), pack_row()).join(keys_df, "key")
