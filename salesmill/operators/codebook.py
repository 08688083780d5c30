"""Dictionary-encode label columns as integers to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    struct,
)

from salesmill.functions.labels import composite_label_key
from salesmill.operators.skew import is_broadcastable
from salesmill.sources.scratch import materialize


@dataclass(frozen=True)
class Codebook:
    """Maps each exact spelling of the ``labels`` columns to a ``code``, and equivalent spellings to a shared ``key``.

    Each label's spellings are ranked within a key, so the minimum rank identifies the spelling that sorts first.
    """

    entries: DataFrame
    key: str
    labels: Sequence[str]

    @classmethod
    def of(
        cls,
        source_df: DataFrame,
        key: str,
        labels: Sequence[str],
        target_df: DataFrame | None = None,
    ) -> Codebook | None:
        """Build a codebook from ``source_df``, or return None if it is too large to broadcast against ``target_df``."""
        spellings = materialize(source_df.select(*labels).distinct())
        if not is_broadcastable(spellings, beside=target_df):
            return None
        # Coalesce to one partition so that the codes are consecutive and fit in an int.
        with_codes = spellings.coalesce(1).withColumn(
            "code", monotonically_increasing_id().cast("int")
        )
        label_window = Window.partitionBy("folded")
        ranks = {
            f"{label}_rank": row_number().over(label_window.orderBy(label))
            for label in labels
        }
        entries = with_codes.withColumn(
            "folded", composite_label_key(*labels)
        ).withColumn(key, F.min("code").over(label_window))
        return cls(materialize(entries.withColumns(ranks).drop("folded")), key, labels)

    @property
    def code(self) -> str:
        return f"{self.key}_code"

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the label columns with the ``code`` column. Every spelling in ``df`` must be in the codebook."""
        spelling = struct(*self.labels).alias("spelling")
        codes = self.entries.select(spelling, col("code").alias(self.code))
        return (
            df.select("*", spelling)
            .join(broadcast(codes), "spelling")
            .drop("spelling", *self.labels)
        )

    def rank(self, encoded_df: DataFrame) -> DataFrame:
        """Add the ``key`` column to ``encoded_df``, plus a rank column named after each label."""
        ranks = (col(f"{label}_rank").alias(label) for label in self.labels)
        lookup = self.entries.select(col("code").alias(self.code), self.key, *ranks)
        return encoded_df.join(broadcast(lookup), self.code)

    def spell(self, ranked_df: DataFrame) -> DataFrame:
        """Decode each label's rank in ``ranked_df`` back to its text."""
        for label in self.labels:
            lookup = self.entries.select(
                self.key, col(f"{label}_rank").alias("rank"), label
            )
            ranked_df = (
                ranked_df.withColumnRenamed(label, "rank")
                .join(broadcast(lookup), [self.key, "rank"])
                .drop("rank")
            )
        return ranked_df
