"""Joins that handle skewed keys, with or without adaptive query execution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from salesmill.operators.sizing import estimate_size_bytes, fits_broadcast
from salesmill.sources.scratch import is_local

MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32

# To avoid shuffling a large input, a lookup may use this fraction of its size and of process memory, up to a cap.
_LOOKUP_SHARE = 1 / 32
_MAX_LOOKUP_BYTES = 256 * 2**20

# An id with this share of the sampled rows is a hot key. Sampling affects the plan, never the result.
_DOMINANT_SHARE, _SAMPLED_SHARE = 0.005, 0.01
_ROW_ID_COLUMNS = ("sale_id", "burst_id", "line_no", "message_id", "line_id")

# A task hashes only the dimension rows it references, so this partition size keeps its hash table small.
_ROWS_PER_PARTITION = 250_000


def is_broadcastable(lookup: DataFrame, beside: DataFrame | None = None) -> bool:
    """Return whether ``lookup`` can be broadcast. Runs a job, as size estimates for derived tables are unreliable.

    It may exceed ``MAX_BROADCAST_BYTES`` if it is small relative to both memory and the other join side, ``beside``.
    Always returns False when broadcast joins are disabled in the session.
    """
    if lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    max_bytes = (
        MAX_BROADCAST_BYTES
        if beside is None
        else max(MAX_BROADCAST_BYTES, _max_lookup_bytes(beside))
    )
    return (lookup.select(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting ``rows`` by a hash of ``salt_by`` to spread each key across partitions.

    Each ``lookup`` row is replicated only for the salts that occur with its key, which avoids
    inflating rare keys. ``rows`` is scanned twice, once just for its keys.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(_salt_count(rows))))
    replicated = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Broadcast-join a materialized ``lookup`` if it ``is_broadcastable``, otherwise use ``salted_join``.

    Callers that repeatedly join tables of the same size can measure once and pass the result as ``small``.
    """
    if is_broadcastable(lookup) if small is None else small:
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, salt_by, how)


def join_dimension(
    rows: DataFrame, dim: DataFrame, how: str = "inner", like: DataFrame | None = None
) -> DataFrame:
    """Join sales or incoming sale lines to the dimension ``dim`` on its first column, the id.

    Uses a plain join if either side can be broadcast. Otherwise rows with hot or null keys are
    salted across all partitions, and only the dimension rows for hot keys are replicated.
    Hot keys are sampled from ``like`` if provided, which is required for streaming input.
    """
    key = dim.columns[0]
    like = rows if like is None else like
    if fits_broadcast(dim) or fits_broadcast(like):
        return rows.join(dim, key, how)
    (hot_keys,) = (
        like.select(key)
        .sample(_SAMPLED_SHARE, seed=0)
        .dropna()
        .freqItems([key], _DOMINANT_SHARE)
        .first()
    )
    is_hot = col(key).isin(hot_keys)
    num_salts = _salt_count(rows)
    row_salt = pmod(
        F.hash(*(name for name in _ROW_ID_COLUMNS if name in rows.columns)),
        lit(num_salts),
    )
    salted = rows.withColumn(
        "_salt", when(col(key).isNull() | is_hot, row_salt).otherwise(0)
    )
    replicated = dim.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_two_dimensions(
    rows: DataFrame, larger: DataFrame, smaller: DataFrame
) -> DataFrame:
    """Inner-join two dimensions too large to broadcast, like ``join_dimension`` but shuffling ``rows`` only once.

    Rows are co-partitioned with ``larger`` by its key, with hot keys spread across all partitions. Each
    row of ``smaller`` is replicated once to every partition that references it. Finding those partitions
    takes an extra scan of the ids, so ``rows`` must be a deterministic batch DataFrame.
    """
    key = larger.columns[0]
    other_key = smaller.columns[0]
    hot_keys, row_count = _sample_frequent_ids(rows, key)
    # Use at least as many tasks as two separate joins would.
    num_partitions = max(2 * _salt_count(rows), row_count // _ROWS_PER_PARTITION)

    def hash_partition(*columns: Column | str) -> Column:
        return pmod(F.hash(*columns), lit(num_partitions))

    is_hot = col(key).isin(hot_keys)
    key_partition = hash_partition(col(key).cast("long"))
    salted_partition = hash_partition(
        *(name for name in _ROW_ID_COLUMNS if name in rows.columns)
    )
    facts = rows.withColumn(
        "_part", when(is_hot, salted_partition).otherwise(key_partition)
    )
    dim_partitions = when(is_hot, sequence(lit(0), lit(num_partitions - 1))).otherwise(
        array(key_partition)
    )
    large_dim = larger.withColumn("_part", explode(dim_partitions))
    partition_map = facts.groupBy(other_key).agg(collect_set("_part").alias("_parts"))
    small_dim = smaller.join(partition_map, other_key).select(
        *smaller.columns, explode("_parts").alias("_part")
    )
    facts, large_dim, small_dim = (
        df.repartitionById(num_partitions, "_part")
        for df in (facts, large_dim, small_dim)
    )
    joined = facts.join(large_dim, [key, "_part"]).join(
        small_dim.hint("shuffle_hash"), [other_key, "_part"]
    )
    return joined.select(
        key,
        other_key,
        *rows.drop(key, other_key).columns,
        *smaller.columns[1:],
        *larger.columns[1:],
    )


def _sample_frequent_ids(rows: DataFrame, key: str) -> tuple[list[int], int]:
    """Estimate from a sample the most frequent ids (including all hot keys) and the count of rows with an id."""
    sample_counts = (
        rows.select(key).sample(_SAMPLED_SHARE, seed=0).dropna().rollup(key).count()
    )
    top_counts = dict(
        sample_counts.orderBy(desc("count"), key).take(1 + round(1 / _DOMINANT_SHARE))
    )
    sample_size = top_counts.pop(None, 0)
    return list(top_counts), round(sample_size / _SAMPLED_SHARE)


def _max_lookup_bytes(rows: DataFrame) -> float:
    spark = rows.sparkSession
    roles = ["driver"] if is_local(spark) else ["driver", "executor"]
    memory_bytes = [
        spark.sparkContext._jsc.getConf().getSizeAsBytes(f"spark.{role}.memory", "1g")
        for role in roles
    ]
    return min(
        _LOOKUP_SHARE * min(estimate_size_bytes(rows), *memory_bytes), _MAX_LOOKUP_BYTES
    )


def _salt_count(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
