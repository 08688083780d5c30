"""An FM-index (Ferragina and Manzini, 2000) over one shard's words, with vectorized phrase search."""

import numpy as np

from salesmill.llm.words import lengths_to_offsets, concat_ranges, run_start_mask

_SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a sentinel 0 that occurs nowhere else.

    Uses prefix doubling: the first sort compares as many symbols as fit in an integer, and each
    subsequent sort doubles the prefix length for the suffixes that are still tied.
    """
    size = len(text)
    bits_per_symbol = max(int(text.max()).bit_length(), 1)
    prefix_len = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys <<= bits_per_symbol
        keys[: size - shift] |= text[shift:]
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        suffix_array[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_run_start)
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )

    def descend(self, positions: np.ndarray, is_right: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where a stable partition has placed all zeros before all ones."""
        ones = self.ones_before(positions)
        return np.where(is_right, self.zeros + ones, positions - ones)


class WaveletTree:
    """Answers symbol rank queries on a sequence. The nodes of a level share one bit vector, left children first."""

    def __init__(self, symbols: np.ndarray):
        self._leaf_starts = np.zeros(int(symbols.max()) + 1, np.int64)
        self._levels = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            is_right = symbols & (1 << shift) != 0
            self._levels.append((shift, _RankBitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. All ``symbols`` must occur in the sequence."""
        for shift, bits in self._levels:
            positions = bits.descend(positions, symbols >> shift & 1)
        return positions - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits in self._levels:
            is_right = bits.at(positions)
            symbols = symbols << 1 | is_right
            positions = bits.descend(positions, is_right)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """Stores the Burrows-Wheeler transform of positive symbols in a wavelet tree, sampling every 16th text position."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._first_rows = lengths_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % _SUFFIX_SAMPLE_INTERVAL == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each phrase ``symbols[start:start + length]`` by backward search."""
        last_symbols = symbols[start + length - 1]
        low = self._first_rows[last_symbols]
        high = self._first_rows[last_symbols + 1]
        pending = np.arange(len(start))
        for n_matched in range(1, length.max(initial=0)):
            pending = pending[
                (low[pending] < high[pending]) & (length[pending] > n_matched)
            ]
            symbol = symbols[start[pending] + length[pending] - 1 - n_matched]
            for bound in (low, high):
                bound[pending] = self._first_rows[symbol] + self._preceding.rank(
                    symbol, bound[pending]
                )
        return low, high - low

    def locate(self, first_rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Resolve row ranges to text positions by following the LF mapping back to a sampled suffix."""
        rows = concat_ranges(first_rows, counts)
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for n_steps in range(_SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.ones_before(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            symbol, rank = self._preceding.read(rows[~is_sampled])
            rows = self._first_rows[symbol] + rank
        return positions
