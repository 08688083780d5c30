"""Compute a corpus-wide value for every n-gram, shuffling only a few bytes per n-gram and avoiding a broadcast.

Documents are hash-partitioned into *blocks*, and the 64-bit hash space is range-partitioned into
*shards*. The number of each grows with the corpus, so that each fits in a task. A block sends each
shard one request row, packed with its distinct hashes for that shard. The shard receives all requests
for its hashes and responds with one byte per entry. A block requests each hash only once, so a
frequent n-gram costs one entry per block.

Requests are sorted by hash, regardless of the row order within a block. A later pass or a retried
task therefore produces the same entries, and responses need not repeat them. All passes of one
query reuse the same shuffle of the documents.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from salesmill.llm.words import lengths_to_offsets, run_start_mask

_BLOCKS_PER_SHARD = 4
_TERABYTE = 2**40


def estimate_block_bytes(text_bytes: int) -> int:
    """Return the block size: 3 MB for up to 1 TB of text, 30 MB at 100 TB. A task needs about 40x that in memory.

    There is one row per (block, shard) pair, so a fixed block size would degrade to one hash per row.
    Scaling with the square root of the corpus size keeps about six or more hashes per row.
    """
    return 3 * math.isqrt(max(text_bytes, _TERABYTE))


class BlockPartitioner:
    """Partitions ``df``, which holds ``text_bytes`` of text in total, evenly by the hash of ``partition_key``.

    ``block_bytes`` does not affect results and defaults to ``estimate_block_bytes(text_bytes)``.
    """

    def __init__(
        self,
        df: DataFrame,
        partition_key: Column,
        text_bytes: int,
        block_bytes: int | None = None,
    ):
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        min_blocks = math.ceil(
            text_bytes / (block_bytes or estimate_block_bytes(text_bytes))
        )
        self._n_shards = max(math.ceil(min_blocks / _BLOCKS_PER_SHARD), 2 * parallelism)
        self._rows = df.withColumn(
            "block",
            pmod(xxhash64(partition_key), lit(max(min_blocks, 2 * parallelism))),
        )

    def ask(
        self,
        request_fn: Callable[..., tuple[np.ndarray, dict[str, np.ndarray]]],
        field_dtypes: dict[str, type],
        response_fn: Callable[..., np.ndarray],
        *prior_response_dfs: DataFrame,
    ) -> DataFrame:
        """Shuffle each block's requests to the shards and return the shards' responses.

        ``request_fn`` receives a block's rows and its results from each of ``prior_response_dfs``. It returns
        sorted hashes, used only for shard routing, and per-hash values for each field in ``field_dtypes``.
        ``response_fn`` receives these fields for a whole shard and returns one byte per entry.
        """
        n_shards = self._n_shards

        def build_requests(rows: pa.Table, *prior_results: np.ndarray) -> pa.Table:
            hashes, values = request_fn(rows, *prior_results)
            shard_ids = ((hashes >> 32) * n_shards >> 32).astype(np.int64)
            offsets = np.append(
                np.flatnonzero(run_start_mask(shard_ids)), len(shard_ids)
            )
            block_ids = np.full(len(offsets) - 1, rows["block"][0].as_py())
            payloads = {
                name: _pack_binary(values[name].astype(dtype), offsets)
                for name, dtype in field_dtypes.items()
            }
            return pa.table(
                {
                    "block": block_ids,
                    "shard": shard_ids[offsets[:-1]],
                    "entries": np.diff(offsets),
                }
                | payloads
            )

        def build_responses(requests: pa.Table) -> pa.Table:
            results = response_fn(
                **{
                    name: _unpack_binary(requests[name], dtype)
                    for name, dtype in field_dtypes.items()
                }
            )
            payloads = _pack_binary(
                results.astype(np.uint8),
                lengths_to_offsets(requests["entries"].to_numpy()),
            )
            return requests.select(["block", "shard"]).append_column(
                "answers", payloads
            )

        request_schema = ", ".join(
            [
                "block long, shard long, entries long",
                *(f"{name} binary" for name in field_dtypes),
            ]
        )
        requests_df = self.apply(build_requests, request_schema, *prior_response_dfs)
        return requests_df.groupBy("shard").applyInArrow(
            build_responses, "block long, shard long, answers binary"
        )

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        *response_dfs: DataFrame,
    ) -> DataFrame:
        """Call ``func`` with each block's rows and its results from each of ``response_dfs``, in request order."""
        blocks = self._rows.groupBy("block")
        if not response_dfs:
            return blocks.applyInArrow(lambda rows: func(rows), schema)
        all_responses_df = response_dfs[0].withColumn("question", lit(0))
        for request_id, response_df in enumerate(response_dfs[1:], 1):
            all_responses_df = all_responses_df.unionByName(
                response_df.withColumn("question", lit(request_id))
            )
        request_ids = range(len(response_dfs))

        def apply_with_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("shard")
            row_request_ids = responses["question"].to_numpy()
            return func(
                rows,
                *(
                    _unpack_binary(
                        responses["answers"].filter(row_request_ids == n), np.uint8
                    )
                    for n in request_ids
                ),
            )

        return blocks.cogroup(all_responses_df.groupBy("block")).applyInArrow(
            apply_with_responses, schema
        )


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _unpack_binary(payloads: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(payloads.to_pylist()), dtype)
