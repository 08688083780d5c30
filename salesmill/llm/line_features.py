"""Extract language-independent features of each line and its neighbours for the quality classifier."""

import string

import numpy as np
import pyarrow as pa

from salesmill.llm.words import (
    WHITESPACE_TOKEN_BYTES,
    TokenizedTexts,
    byte_class,
    run_start_mask,
)

_PROSE_PUNCTUATION = b".,;:'\"()-"
_UTF8_START_BYTES = byte_class([*range(0x80), *range(0xC0, 0x100)])
_CHARACTER_CLASSES = (
    byte_class(string.ascii_uppercase.encode()),
    byte_class(string.digits.encode()),
    byte_class(_PROSE_PUNCTUATION),
    byte_class(b"!?"),
    byte_class(set(string.punctuation.encode()) - set(_PROSE_PUNCTUATION + b"!?")),
    byte_class(range(0xC0, 0x100)),
)
_SENTENCE_ENDS = byte_class(b".!?\"'")

N_FEATURES = len(_CHARACTER_CLASSES) + 6


class LineBatch:
    """Line features for a batch of texts. Text ``t`` spans lines ``bounds[t]:bounds[t + 1]`` and has at least one.

    ``lengths`` are in code points and include the line terminator. ``features`` has one row per line.
    """

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts, WHITESPACE_TOKEN_BYTES)
        line_offsets = np.append(
            0, np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n")) + 1
        )
        self.bounds = np.searchsorted(line_offsets, words.text_offsets)

        def count_chars(char_class: bytes) -> np.ndarray:
            return np.add.reduceat(
                words.is_in(char_class), line_offsets[:-1], dtype=np.int32
            )

        self.lengths = count_chars(_UTF8_START_BYTES)
        word_bounds = np.searchsorted(words.starts, line_offsets)
        n_words = np.diff(word_bounds)
        line_ids = np.repeat(np.arange(len(n_words)), n_words)

        def mean_by_line(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(line_ids, word_values, len(n_words)) / np.maximum(
                n_words, 1
            )

        ends_sentence = np.zeros(len(n_words))
        ends_sentence[n_words > 0] = words.is_in(_SENTENCE_ENDS)[
            words.ends[word_bounds[1:][n_words > 0] - 1] - 1
        ]
        line_word_keys = line_ids << 32 | words.symbols
        self.features = np.column_stack(
            [
                *(
                    np.sqrt(count_chars(char_class) / self.lengths)
                    for char_class in _CHARACTER_CLASSES
                ),
                n_words == 0,
                np.log1p(n_words) / 4,
                np.log1p(mean_by_line(words.ends - words.starts)) / 2,
                ends_sentence,
                mean_by_line(~run_start_mask(line_word_keys)),
                mean_by_line(~run_start_mask(np.sort(line_word_keys))),
            ]
        )


def add_context_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, first- and last-line indicators, and a bias term."""
    is_first, is_last = np.zeros((2, len(features), 1))
    is_first[bounds[:-1]] = is_last[bounds[1:] - 1] = 1
    prev_features = np.roll(features, 1, axis=0) * (1 - is_first)
    next_features = np.roll(features, -1, axis=0) * (1 - is_last)
    return np.hstack(
        [
            features,
            prev_features,
            next_features,
            is_first,
            is_last,
            np.ones((len(features), 1)),
        ]
    )
