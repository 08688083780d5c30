"""Market basket analysis: find products that are bought together.

A shared customer account can put most of the catalogue into one basket every day, so baskets are
not exploded into one row per pair. Instead, co-occurrence counts are computed as the Gram matrix of
the basket-by-product matrix: products are indexed and split into blocks, each task accumulates its
baskets into one block-by-block tile at a time, and Spark sums the tiles' non-zero cells.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, size, sort_array

from salesmill.operators.ranking import add_row_numbers
from salesmill.sources.scratch import materialize

BASKET_KEY_COLUMNS = ["customer_id", "rep_id", "sale_day"]

# Products per block. Limits the size of both the list collected for a basket and a task's tile (64 MB).
BLOCK_SIZE = 4096


def products_bought_together(
    sales: DataFrame, min_baskets: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    A basket is what one customer bought from one rep on one day. Baskets of all sizes are included.
    """
    items = materialize(sales.select(*BASKET_KEY_COLUMNS, "product_id").distinct())
    support = items.groupBy("product_id").agg(F.count("*").alias("baskets"))
    # Prune infrequent products: a pair cannot be in more baskets than either of its products.
    products = materialize(
        add_row_numbers(
            support.filter(col("baskets") >= min_baskets), "index", ["product_id"], 0
        )
    )
    indexed_items = items.join(products, "product_id").select(
        *BASKET_KEY_COLUMNS, "index"
    )
    pairs = _count_shared_baskets(indexed_items, products.count(), block_size).filter(
        col("baskets_both") >= min_baskets
    )
    for side in "ab":
        pairs = pairs.join(
            products.toDF(f"product_{side}", f"baskets_{side}", f"index_{side}"),
            f"index_{side}",
        )
    total_baskets = (
        items.select(*BASKET_KEY_COLUMNS).distinct().select(F.count("*")).scalar()
    )
    lift = col("baskets_both") / col("baskets_a") * total_baskets / col("baskets_b")
    return pairs.select(
        "product_a",
        "product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def _count_shared_baskets(
    indexed_items: DataFrame, product_count: int, block_size: int
) -> DataFrame:
    """Count shared baskets (``baskets_both``) for each co-occurring pair with ``index_a`` < ``index_b``."""
    width = max(1, min(block_size, product_count))
    index_in_block = col("index") % width
    blocks = indexed_items.groupBy(
        *BASKET_KEY_COLUMNS, (col("index") - index_in_block).alias("start")
    ).agg(sort_array(collect_list(index_in_block.cast("int"))).alias("members"))
    row_fields = [col("start").alias("row_start"), col("members").alias("rows")]
    column_fields = [
        col("start").alias("column_start"),
        col("members").alias("columns"),
    ]
    tiles = blocks.filter(size("members") > 1).select(*row_fields, *column_fields)
    if product_count > width:
        block_pairs = blocks.select(*BASKET_KEY_COLUMNS, *row_fields).join(
            blocks.select(*BASKET_KEY_COLUMNS, *column_fields), BASKET_KEY_COLUMNS
        )
        tiles = (
            tiles.unionByName(
                block_pairs.filter(col("row_start") < col("column_start")).drop(
                    *BASKET_KEY_COLUMNS
                )
            )
            .hint("rebalance", "row_start", "column_start")
            .sortWithinPartitions("row_start", "column_start")
        )
    partial_counts = tiles.mapInArrow(
        _make_tile_counter(width), "index_a bigint, index_b bigint, baskets int"
    )
    return partial_counts.groupBy("index_a", "index_b").agg(
        F.sum("baskets").alias("baskets_both")
    )


def _make_tile_counter(
    width: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a self-contained ``mapInArrow`` function, so executors need NumPy and Arrow but not this package."""
    chunk_size = 2**20

    def add_baskets(
        tile: np.ndarray, rows: pa.ListArray, columns: pa.ListArray, diagonal: bool
    ) -> None:
        """Add each basket's outer product to ``tile``. For diagonal tiles, add only the upper triangle."""
        row_indices = rows.flatten().to_numpy()
        column_indices = columns.flatten().to_numpy()
        offsets = np.append(0, np.cumsum(columns.value_lengths().to_numpy()))
        basket_indices = np.repeat(
            np.arange(len(rows)), rows.value_lengths().to_numpy()
        )
        # Each row item pairs with a contiguous range of column items; compute that range's start and length.
        range_starts = (
            np.arange(1, len(row_indices) + 1) if diagonal else offsets[basket_indices]
        )
        range_lengths = offsets[basket_indices + 1] - range_starts
        # Process pairs in chunks so that memory usage does not depend on basket size.
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(range_lengths) // chunk_size)) + 1
        )
        for row, start, count in zip(
            *(
                np.split(values, split_points)
                for values in (row_indices, range_starts, range_lengths)
            )
        ):
            positions = np.arange(count.sum()) + np.repeat(
                start + count - np.cumsum(count), count
            )
            np.add.at(
                tile,
                np.repeat(row * width, count) + column_indices[positions],
                np.int32(1),
            )

    def split_by_tile(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            tile_keys = np.stack(
                [batch["row_start"].to_numpy(), batch["column_start"].to_numpy()],
                axis=1,
            )
            boundaries = [
                0,
                *(np.flatnonzero(np.diff(tile_keys, axis=0).any(axis=1)) + 1),
                len(batch),
            ]
            for start, end in pairwise(boundaries):
                yield tuple(tile_keys[start]), batch[start:end]

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (row_start, column_start), tile_batches in groupby(
            split_by_tile(batches), key=lambda item: item[0]
        ):
            tile = np.zeros(width * width, np.int32)
            for _, batch in tile_batches:
                add_baskets(
                    tile,
                    batch["rows"],
                    batch["columns"],
                    diagonal=row_start == column_start,
                )
            nonzero_cells = np.flatnonzero(tile)
            arrays = [
                row_start + nonzero_cells // width,
                column_start + nonzero_cells % width,
                tile[nonzero_cells],
            ]
            yield from pa.table(arrays, ["index_a", "index_b", "baskets"]).to_batches(
                chunk_size
            )

    return count_pairs
