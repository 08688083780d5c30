"""Pack integer ids into blocks of 64 consecutive values, reducing one row per id to one row per block.

Results are exact for any ids. The savings depend on how dense the ids are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    map_from_entries,
    shiftright,
    struct,
)

MAX_PACKED_BYTES = 64 * 2**20

_OFFSET_BITS = 6
_IDS_PER_BLOCK = 2**_OFFSET_BITS
_BLOCK_BYTES = 4 * _IDS_PER_BLOCK + 48


def block_index(key: str) -> Column:
    """Return the block index of the id in column ``key``."""
    return shiftright(key, _OFFSET_BITS)


def count_distinct_in_block(key: str) -> Column:
    """Count distinct non-null ids using a bitmap. All ids in the group must belong to the same block."""
    bitmap = bit_or(
        call_function("shiftleft", lit(1).cast("long"), _offset_in_block(key))
    )
    return coalesce(bit_count(bitmap), lit(0))


def broadcast_join_packed(df: DataFrame, lookup: DataFrame) -> DataFrame | None:
    """Inner join ``df`` to ``lookup``, which has an id column and an int value column, without shuffling ``df``.

    Values are broadcast as one array per block. Returns None if the arrays would exceed
    ``MAX_PACKED_BYTES``, or if ``lookup`` cannot be packed because of duplicate ids or null values.
    """
    key, value = lookup.columns
    blocks = lookup.dropna(subset=key).groupBy(block_index(key).alias("_block"))
    block_checks = blocks.agg(
        (
            (count("*") > count_distinct_in_block(key)) | (count("*") > count(value))
        ).alias("clashes")
    )
    block_count, invalid_block_count = block_checks.select(
        count("*"), count_if("clashes")
    ).first()
    if invalid_block_count or block_count * _BLOCK_BYTES > MAX_PACKED_BYTES:
        return None
    offset_maps = blocks.agg(
        map_from_entries(collect_list(struct(_offset_in_block(key), value))).alias(
            "by_place"
        )
    )
    packed = offset_maps.selectExpr(
        "_block",
        f"array({', '.join(f'by_place[{n}]' for n in range(_IDS_PER_BLOCK))}) AS _values",
    )
    joined = df.withColumn("_block", block_index(key)).join(broadcast(packed), "_block")
    return (
        joined.withColumn(value, get("_values", _offset_in_block(key)))
        .dropna(subset=value)
        .drop("_block", "_values")
    )


def _offset_in_block(key: str) -> Column:
    return col(key).bitwiseAND(_IDS_PER_BLOCK - 1).cast("int")
