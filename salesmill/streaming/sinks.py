"""Exactly-once updates to Parquet tables from ``foreachBatch``, which may replay a batch.

Each table is owned by a single job, whose first batch overwrites it completely.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from salesmill.schema import ID
from salesmill.sources.parquet import ParquetTable
from salesmill.sources.scratch import materialize


def write_batch(table: ParquetTable, batch_id: int, rows: DataFrame) -> None:
    """Write ``rows`` to this batch's partition of a table partitioned by ``batch_id``."""
    write = table.overwrite if batch_id == 0 else table.overwrite_partitions
    write(rows.withColumn("batch_id", lit(batch_id).cast(ID)))


class MergeSink:
    """Merges micro-batches into a table, rewriting only the affected partitions.

    Merged partitions are staged in the job's checkpoint directory, tagged with the batch id,
    before being written to the table. A replayed batch rewrites the staged partitions instead
    of merging twice, which also recovers from an interrupted overwrite.
    """

    def __init__(self, table: ParquetTable, checkpoint: str):
        self._table = table
        staging_schema = StructType([*table.schema, StructField("merged_batch", ID)])
        self._saved = ParquetTable(
            table.spark, f"{checkpoint}/merged", staging_schema, "merged_batch"
        )

    def merge(
        self,
        batch_id: int,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``updates`` with ``merge_fn`` applied to their existing rows."""
        if batch_id == 0:
            self._table.overwrite(merge_fn(self._table.empty()))
            return
        if not (self._saved.is_complete() and self._saved.partition(batch_id).exists()):
            merged = merge_fn(self._table.read_partitions(updates))
            self._saved.overwrite(
                merged.withColumn("merged_batch", lit(batch_id).cast(ID)), arranged=True
            )
        self._table.overwrite_partitions(self._saved.read())

    def upsert(
        self, batch_id: int, rows: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Upsert ``rows``, replacing all existing rows that match on ``key_columns``."""
        rows = materialize(rows)
        self.merge(
            batch_id,
            rows,
            lambda existing: existing.join(
                rows, list(key_columns), "left_anti"
            ).unionByName(rows),
        )
