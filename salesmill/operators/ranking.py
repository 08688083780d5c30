"""Distributed row numbers and running sums for data too large to sort in a single task.

Rows are range-partitioned and each partition is processed independently. The totals of the
preceding partitions are then added from an offset table with one row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from salesmill.functions.money import zero_if_null
from salesmill.sources.scratch import materialize

# Up to this many rows, sorting in a single task is faster than range partitioning.
SMALL_GROUP_ROWS = 100_000


def add_row_numbers(
    df: DataFrame, name: str, order_by: Sequence[Column | str], first: int = 1
) -> DataFrame:
    """Add a bigint column ``name`` with consecutive row numbers starting at ``first``."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The lower 33 bits of this id hold the row index within the partition.
    index_in_partition = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    partitioned = _materialize_partitions(
        sorted_df.withColumn(name, index_in_partition), group=()
    )
    with_offsets = _with_partition_offsets(partitioned, _earlier_rows=lit(1))
    return with_offsets.select(
        *df.columns, (F.col(name) + zero_if_null("_earlier_rows") + first).alias(name)
    )


def add_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group: Sequence[str] = (),
    max_group_rows: int | None = None,
    **measures: Column,
) -> DataFrame:
    """Add a running sum of each of ``measures`` within each ``group``.

    A group can span any number of partitions. If the caller passes the largest group's row count
    as ``max_group_rows`` and it fits in a single task, a plain window function is used instead.
    """

    def build_running_sums(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {
            name: zero_if_null(F.sum(measure).over(window))
            for name, measure in measures.items()
        }

    if group and max_group_rows is not None and max_group_rows <= SMALL_GROUP_ROWS:
        return df.withColumns(build_running_sums(*group))
    partitioned = _materialize_partitions(
        df.repartitionByRange(*group, *order_by), group
    )
    with_offsets = _with_partition_offsets(
        partitioned, **{f"_earlier_{name}": col for name, col in measures.items()}
    )
    local_sums = build_running_sums("_slice", *group)
    running_sums = [
        (local_sums[name] + zero_if_null(f"_earlier_{name}")).alias(name)
        for name in measures
    ]
    return with_offsets.select(*df.columns, *running_sums)


def _materialize_partitions(partitioned: DataFrame, group: Sequence[str]) -> DataFrame:
    """Materialize each row's partition id. Range bounds are sampled, so they could change on recomputation."""
    partition_cols = {
        "_slice": spark_partition_id(),
        "_group": struct(*group) if group else lit(0),
    }
    return materialize(partitioned.withColumns(partition_cols))


def _with_partition_offsets(partitioned: DataFrame, **measures: Column) -> DataFrame:
    """Add each measure's sum over the row's group in preceding partitions, or null if there are none."""
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumns({name: F.sum(name).over(preceding_window) for name in measures})
        .dropna(how="all", subset=list(measures))
    )
    # Only a partition's first group can have an offset, so this broadcasts at most one row per partition.
    return partitioned.join(broadcast(offsets), ["_group", "_slice"], "left")
