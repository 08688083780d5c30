"""Cross-document substring deduplication with a count-min sketch prefilter.

1. Build a sketch of the word windows in each block of documents. The sketches are merged by
   addition, and the merged sketch never underestimates a count (Cormode and Muthukrishnan, 2005).
2. Group only the windows estimated to occur at least twice by full fingerprint, to find their first document.
3. In each block, remove the words of every window that occurs outside its first document.

A fixed-size sketch would saturate and filter out nothing. This one is sharded by hash, so it grows
with the corpus and is never collected in one place. Each block updates only a few cells and sends
only those.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct
from pyspark.sql.types import StructType

from salesmill.llm.blocks import BlockPartitioner
from salesmill.llm.documents import pack_row, unpack_rows
from salesmill.llm.expressions import total_span_length
from salesmill.llm.words import (
    WHITESPACE_TOKEN_BYTES,
    SPANS_TYPE,
    TokenizedTexts,
    run_start_mask,
    get_texts,
)

# A window's 32-bit cell address selects one of 2**20 buckets and, per sketch row, one of the bucket's 16 counters.
_SKETCH_ROWS = 3
_COUNTER_BITS = 4
_BUCKET_BITS = 20
_MIN_REPEAT_COUNT = 2
_MAX_RANK = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_bytes: int | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are taken from the
    original input and compared by fingerprints of more than 96 bits. Returns ``docs`` with the remaining
    ``text``, ``n_words`` before removal, ``n_removed``, and ``removed_spans`` as word offsets.

    Texts that are null or shorter than a window are unchanged, as are passages repeated only within
    one document or across rows with the same id. Null ids sort last.
    Long texts are not truncated, empty input returns no rows, and other columns pass through
    unless an output column has the same name.
    """
    rank = coalesce(col("doc_id").cast("long"), lit(_MAX_RANK))
    rows = docs.select(pack_row(), rank.alias("rank"))
    text_bytes = rows.select(F.sum(octet_length("doc.text") + 1)).first()[0] or 0
    blocks = BlockPartitioner(rows, struct("rank", "doc.text"), text_bytes, block_bytes)

    estimates = blocks.ask(
        partial(_build_block_sketch, window),
        {"cells": np.uint32, "counts": np.uint8},
        estimate_counts,
    )
    exact_fields = {"cells": np.uint32, "checks": np.uint64, "ranks": np.int64}
    duplicate_flags = blocks.ask(
        partial(_first_candidate_occurrences, window),
        exact_fields,
        _has_earlier_document,
        estimates,
    )
    result_schema = StructType.fromDDL(f"n_words long, spans {SPANS_TYPE}, rest binary")
    deduplicated = blocks.apply(
        partial(_remove_duplicate_spans, window),
        StructType([rows.schema["doc"], *result_schema]),
        estimates,
        duplicate_flags,
    )
    return unpack_rows(
        deduplicated,
        text=coalesce(col("rest").cast("string"), "doc.text"),
        n_words=col("n_words"),
        n_removed=total_span_length(col("spans")),
        removed_spans=col("spans"),
    )


def estimate_counts(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Merge one shard's block sketches and return each entry's count-min estimate, capped at ``_MIN_REPEAT_COUNT``."""
    estimates = np.full(len(cells), _MIN_REPEAT_COUNT, np.uint32)
    bucket_offsets = cells >> (_SKETCH_ROWS * _COUNTER_BITS) << _COUNTER_BITS
    for row in range(_SKETCH_ROWS):
        counter_indices = (
            bucket_offsets | (cells >> (row * _COUNTER_BITS)) % 2**_COUNTER_BITS
        )
        merged = np.zeros(2 ** (_BUCKET_BITS + _COUNTER_BITS), np.uint32)
        np.add.at(merged, counter_indices, counts.astype(np.uint32))
        np.minimum(estimates, merged[counter_indices], out=estimates)
        del merged
    return estimates


def _build_block_sketch(window: int, rows: pa.Table) -> tuple[np.ndarray, dict]:
    """Return the non-zero cells of a block's sketch."""
    words = TokenizedTexts(get_texts(rows), WHITESPACE_TOKEN_BYTES)
    hashes, counts = np.unique(
        words.hashes(words.windows(window), window), return_counts=True
    )
    return hashes, {"cells": hashes, "counts": np.minimum(counts, _MIN_REPEAT_COUNT)}


class _CandidateWindows:
    """A block's windows that the sketch flags as possible duplicates, sorted by fingerprint and then document rank."""

    def __init__(self, window: int, rows: pa.Table, estimates: np.ndarray):
        self.words = TokenizedTexts(get_texts(rows), WHITESPACE_TOKEN_BYTES)
        windows = self.words.windows(window)
        hashes = self.words.hashes(windows, window)
        hash_order = np.argsort(hashes)
        candidate_indices = hash_order[
            estimates[np.cumsum(run_start_mask(hashes[hash_order])) - 1]
            >= _MIN_REPEAT_COUNT
        ]
        hashes = hashes[candidate_indices]
        secondary_hashes = self.words.hashes(windows, window, seed=1)[candidate_indices]
        ranks = rows["rank"].to_numpy()[windows.text[candidate_indices]]
        order = np.lexsort((ranks, secondary_hashes, hashes))
        self.hashes = hashes[order]
        self.checks = secondary_hashes[order]
        self.ranks = ranks[order]
        self.first_words = windows.first[candidate_indices[order]]
        self.leads = run_start_mask(self.hashes, self.checks)


def _first_candidate_occurrences(
    window: int, rows: pa.Table, estimates: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Return each distinct candidate window with its lowest document rank in the block."""
    candidates = _CandidateWindows(window, rows, estimates)
    hashes = candidates.hashes[candidates.leads]
    is_first = candidates.leads
    return hashes, {
        "cells": hashes,
        "checks": candidates.checks[is_first],
        "ranks": candidates.ranks[is_first],
    }


def _has_earlier_document(
    cells: np.ndarray, checks: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    order = np.lexsort((ranks, checks, cells))
    is_first = run_start_mask(cells[order], checks[order])
    ranks = ranks[order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ranks > ranks[is_first][np.cumsum(is_first) - 1]
    return is_duplicate


def _remove_duplicate_spans(
    window: int,
    rows: pa.Table,
    estimates: np.ndarray,
    is_cross_block_duplicate: np.ndarray,
) -> pa.Table:
    candidates = _CandidateWindows(window, rows, estimates)
    group_ids = np.cumsum(candidates.leads) - 1
    is_local_duplicate = (
        candidates.ranks > candidates.ranks[candidates.leads][group_ids]
    )
    starts = candidates.first_words[
        is_local_duplicate | is_cross_block_duplicate[group_ids].astype(bool)
    ]
    spans, remaining_text = candidates.words.without(starts, starts + window)
    return pa.table(
        {
            "doc": rows["doc"],
            "n_words": candidates.words.counts,
            "spans": spans,
            "rest": remaining_text,
        }
    )
