"""Shingle sets for each distinct text, sorted in a global rarest-first order for prefix filtering."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesmill.llm.blocks import BlockPartitioner
from salesmill.llm.words import (
    WHITESPACE_TOKEN_BYTES,
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
)

SIGNATURE_WORDS = 4

# A shingle's sort key is its frequency level (three levels per doubling), followed by its hash.
_LEVELS_PER_OCTAVE, _HASH_BITS = 3, 56
_SCHEMA = "digest binary, size long, shared array<long>, prefix int, typicality double, signature array<long>"


def build_ordered_shingle_sets(
    texts: DataFrame,
    text_bytes: int,
    width: int,
    threshold: Fraction,
    block_bytes: int | None,
) -> DataFrame:
    """Return one row per ``digest`` in ``texts``, with the ``size`` of its set of ``width``-word shingles.

    Two sets that meet the Jaccard ``threshold`` must share a shingle in their prefixes. A set whose
    prefix has only unique shingles cannot match, so its ``shared`` is empty. Every other set has:

    - ``shared``: the ascending sort keys of its shingles that may also occur in other texts;
    - ``prefix``: the number of ``shared`` shingles in its prefix;
    - ``typicality``: the mean frequency level of its shingles, highest at the centre of a near-duplicate cluster;
    - ``signature``: the parity of the number of ``shared`` shingles in each of 256 hash buckets.
    """
    blocks = BlockPartitioner(
        texts.select("digest", "text"), col("digest"), text_bytes, block_bytes
    )
    levels = blocks.ask(
        partial(_count_block_shingles, width),
        {"keys": np.uint32, "counts": np.uint32},
        _frequency_levels,
    )
    return blocks.apply(
        partial(_order_block_shingles, width, threshold), _SCHEMA, levels
    )


class _ShingleSets:
    """Shingle sets of a block's distinct texts. Entry ``i`` pairs text ``text[i]`` with ``hashes[shingle[i]]``."""

    def __init__(self, width: int, rows: pa.Table):
        digests = rows["digest"].combine_chunks().dictionary_encode()
        _, first_indices = np.unique(digests.indices.to_numpy(), return_index=True)
        self.digests = digests.dictionary
        words = TokenizedTexts(
            rows["text"].take(first_indices), WHITESPACE_TOKEN_BYTES, lower=True
        )
        windows = words.windows(width, short_texts=True)
        self.hashes, shingle_ids = np.unique(
            words.hashes(windows, width), return_inverse=True
        )
        entries = np.sort(windows.text.astype(np.int64) << 32 | shingle_ids)
        entries = entries[run_start_mask(entries)]
        self.text = entries >> 32
        self.shingle = entries & (2**32 - 1)


def _count_block_shingles(width: int, rows: pa.Table) -> tuple[np.ndarray, dict]:
    sets = _ShingleSets(width, rows)
    return sets.hashes, {"keys": sets.hashes, "counts": np.bincount(sets.shingle)}


def _frequency_levels(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the log-scaled frequency level of each key, where 0 means the shingle occurs in only one text.

    Collisions between truncated keys can inflate a level, but the order stays consistent across all texts.
    """
    _, shingle_ids = np.unique(keys, return_inverse=True)
    levels = np.ceil(_LEVELS_PER_OCTAVE * np.log2(np.bincount(shingle_ids, counts)))
    return np.minimum(levels, 2 ** (63 - _HASH_BITS) - 1).astype(np.uint8)[shingle_ids]


def _order_block_shingles(
    width: int, threshold: Fraction, rows: pa.Table, levels: np.ndarray
) -> pa.Table:
    sets = _ShingleSets(width, rows)
    n_texts = len(sets.digests)
    entry_levels = levels[sets.shingle]
    set_sizes = np.bincount(sets.text, minlength=n_texts)
    n_shared = np.bincount(sets.text[entry_levels > 0], minlength=n_texts)
    min_overlap = np.maximum(
        -(-set_sizes * threshold.numerator // threshold.denominator), 1
    )
    prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)

    is_candidate = (entry_levels > 0) & (prefix_lengths > 0)[sets.text]
    text_ids = sets.text[is_candidate]
    hashes = sets.hashes[sets.shingle[is_candidate]]
    sort_keys = entry_levels[is_candidate].astype(np.int64) << _HASH_BITS | (
        hashes >> (64 - _HASH_BITS)
    ).astype(np.int64)
    signature = np.zeros(n_texts * SIGNATURE_WORDS, np.int64)
    np.bitwise_xor.at(
        signature,
        text_ids * SIGNATURE_WORDS + (sort_keys >> 6) % SIGNATURE_WORDS,
        1 << (sort_keys & 63),
    )
    return pa.table(
        {
            "digest": sets.digests,
            "size": set_sizes,
            "shared": to_list_array(
                lengths_to_offsets(n_shared * (prefix_lengths > 0)),
                sort_keys[np.lexsort((sort_keys, text_ids))],
            ),
            "prefix": prefix_lengths.astype(np.int32),
            "typicality": np.bincount(sets.text, entry_levels, n_texts)
            / np.maximum(set_sizes, 1),
            "signature": to_list_array(
                np.arange(n_texts + 1) * SIGNATURE_WORDS, signature
            ),
        }
    )
