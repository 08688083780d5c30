"""Join and partitioning optimizations based on input size and key skew."""

from pyspark.sql import DataFrame

_SMALL_BYTES_PER_CORE = 32 * 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``, so joining it needs no shuffle."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, *join_keys: str
) -> DataFrame:
    """Filter ``table`` to the join keys present in ``batch`` when that avoids a shuffle.

    This applies when the keys are small enough to broadcast but the table is not, as in a micro-batch.
    """
    batch_keys = batch.select(*join_keys)
    if fits_broadcast(table) or not fits_broadcast(batch_keys):
        return table
    return table.join(batch_keys, list(join_keys), "left_semi")


def prepare_lookup(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to a large DataFrame on its grouping key.

    Otherwise Spark runs the join in the same stage as the aggregation, where adaptive query
    execution can neither split a skewed key nor switch to a broadcast join. The rebalance
    enables both optimizations.
    """
    return aggregated.hint("rebalance")


def repartition_small_input(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input with few files across all cores before expensive per-row work.

    Other inputs are returned unchanged because their scans are already parallel.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(rows) > num_cores * _SMALL_BYTES_PER_CORE
        or len(rows.inputFiles()) >= num_cores
    ):
        return rows
    return rows.repartition(num_cores, *unique_key)
