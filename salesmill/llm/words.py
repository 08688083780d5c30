"""The words of a few megabytes of text as NumPy arrays, for use inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_WINDOW_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(members: Iterable[int]) -> bytes:
    """A table for ``Words.is_in`` that marks the given byte values."""
    marked = set(members)
    return bytes(value in marked for value in range(256))


# The bytes of the two kinds of words in ``expressions``. UTF-8 keeps all non-ASCII characters above 127.
WHITESPACE_TOKEN_BYTES = byte_class(set(range(256)) - set(b" \t\n\v\f\r"))
ALNUM_TOKEN_BYTES = byte_class(
    [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Marks the entries that differ from the one before them in any column."""
    marks = np.ones(len(columns[0]), bool)
    marks[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return marks


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_texts(rows: pa.Table | pa.RecordBatch) -> pa.Array | pa.ChunkedArray:
    """The texts of rows that were ``packed``."""
    return pc.struct_field(rows["doc"], "text")


def split_batches(
    batches: Iterable[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches of ``packed`` rows between documents, so that a piece exceeds ``piece_bytes`` by one text at most."""
    for batch in batches:
        lengths = pc.binary_length(get_texts(batch)).fill_null(0).to_numpy() + 1
        firsts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(lengths)[:-1] // piece_bytes)
        )
        for first, end in zip(firsts, [*firsts[1:], len(batch)]):
            yield batch.slice(first, end - first)


@dataclass(frozen=True)
class WordWindows:
    """Runs of consecutive words: the text that each lies in, its first word and its number of words."""

    text: np.ndarray
    first: np.ndarray
    length: np.ndarray


class TokenizedTexts:
    """The words of several texts, numbered through from the first text to the last.

    Word ``i`` is ``vocabulary[symbols[i]]`` and lies at ``data[starts[i]:ends[i]]``. Text ``t``
    has the words from ``bounds[t]`` up to ``bounds[t + 1]``. In ``data`` every text, null or not,
    is followed by a line feed.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, word_bytes: bytes, lower: bool = False
    ):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self.data = b"\n".join([*encoded, b""])
        self.text_offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        folded = self.data.lower() if lower else self.data
        in_word = np.frombuffer(folded.translate(word_bytes), bool)
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        buffers = [
            lengths_to_offsets(self.ends - self.starts),
            np.frombuffer(folded, np.uint8)[in_word],
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )
        coded = words.dictionary_encode()
        self.symbols = coded.indices.to_numpy()
        self.vocabulary = coded.dictionary

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def is_in(self, members: bytes) -> np.ndarray:
        """Marks the bytes of ``data`` that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(members), bool)

    def windows(self, size: int, short_texts: bool = False) -> WordWindows:
        """All runs of ``size`` words. With ``short_texts``, a text of fewer words, but not none, is one window."""
        counts = self.counts
        per_text = np.maximum(counts - size + 1, np.minimum(counts, int(short_texts)))
        text = np.repeat(np.arange(len(counts), dtype=np.int32), per_text)
        return WordWindows(
            text,
            concat_ranges(self.bounds[:-1], per_text),
            np.minimum(counts, size).astype(np.int32)[text],
        )

    def hashes(self, windows: WordWindows, size: int, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of the words of each window. Different seeds give independent hashes."""
        spelled = self.vocabulary.to_numpy(zero_copy_only=False)
        of_symbol = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spelled, repeat(seed)),
            np.uint64,
            len(spelled),
        )
        # Zeros after each text fill up its short window.
        padded = np.insert(of_symbol[self.symbols], np.repeat(self.bounds[1:], size), 0)
        rolled = np.zeros(max(len(padded) - size, 0), np.uint64)
        for shift in range(size):
            rolled += padded[shift : shift + len(rolled)]
            rolled *= _WINDOW_HASH_MULTIPLIER
        return rolled[windows.first + windows.text * np.int64(size)]

    def without(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[pa.ListArray, pa.Array]:
        """Merge ranges of words that touch or overlap within a text, and cut them out.

        Returns each text's spans, in its own word numbers with the end exclusive, and what is left
        of it. That is null for a text without spans. Whatever surrounds a span stays.
        """
        order = np.argsort(first)
        first = first[order]
        reach = np.maximum.accumulate(end[order])
        text = np.searchsorted(self.bounds, first, "right") - 1
        opens = run_start_mask(text)
        opens[1:] |= first[1:] > reach[:-1]
        text = text[opens]
        first = first[opens]
        end = reach[np.roll(opens, -1)]
        offsets = np.searchsorted(text, np.arange(len(self.bounds)))
        left = [None] * len(self.counts)
        for t in np.unique(text):
            own = slice(offsets[t], offsets[t + 1])
            resumes = [self.text_offsets[t], *self.ends[end[own] - 1]]
            stops = [*self.starts[first[own]], self.text_offsets[t + 1] - 1]
            left[t] = b"".join(
                self.data[resume:stop] for resume, stop in zip(resumes, stops)
            )
        spans = pa.StructArray.from_arrays(
            [first - self.bounds[text], end - self.bounds[text]], ["start", "end"]
        )
        return to_list_array(offsets, spans), pa.array(left, pa.binary())
