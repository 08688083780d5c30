from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmill.llm.decontamination import decontaminate
from salesmill.llm.fm_index import FMIndex, WaveletTree, build_suffix_array
from salesmill.sources.scratch import scratch_root
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    normalized_tokens,
    collect_by_doc_id,
    make_documents,
    windows,
    words,
)

SYMBOLS = st.lists(st.sampled_from([1, 2, 3, 70_000]), min_size=1, max_size=200)
HYPOTHESIS_SETTINGS = settings(database=None, deadline=None)


@HYPOTHESIS_SETTINGS
@given(SYMBOLS)
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, *symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@HYPOTHESIS_SETTINGS
@given(SYMBOLS)
def test_wavelet_tree_returns_symbols_and_ranks(symbols):
    decoded, ranks = WaveletTree(np.array(symbols)).read(np.arange(len(symbols)))
    assert decoded.tolist() == symbols
    assert ranks.tolist() == [
        symbols[:pos].count(symbol) for pos, symbol in enumerate(symbols)
    ]


@HYPOTHESIS_SETTINGS
@given(SYMBOLS, st.data())
def test_fm_index_locates_all_occurrences(symbols, data):
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=5))
    index = FMIndex(np.array(symbols))
    positions = index.locate(
        *index.search(np.array(pattern), np.array([0]), np.array([len(pattern)]))
    )
    assert sorted(positions) == [
        pos
        for pos, ngram in enumerate(windows(symbols, len(pattern)))
        if list(ngram) == pattern
    ]


def make_benchmark(spark, items: list[tuple]):
    return make_documents(spark, items).selectExpr("doc_id AS item_id", "text")


def find_benchmark_matches(
    text: str | None, items: list[tuple]
) -> tuple[set[int], list[str]]:
    tokens = normalized_tokens(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(len(normalized_tokens(item_text)), 10)
        item_ngrams = set(windows(normalized_tokens(item_text), size))
        for start, ngram in enumerate(windows(tokens, size)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return hit_positions, sorted(str(item_id) for item_id in matched_ids - {None})


@pytest.mark.parametrize(
    "block_bytes", [10**6, 700], ids=["one block", "several blocks"]
)
def test_edge_case_documents_and_items_match_brute_force(spark, rng, block_bytes):
    items = [(i, " ".join(words(rng, rng.randint(2, 25)))) for i in range(12)]
    items += [
        (20, items[0][1]),
        (1, "Àb cd"),
        (None, "only here"),
        (21, None),
        (22, "?!"),
        (23, "one"),
        items[2],
    ]
    texts = [
        ", ".join(
            [
                *words(rng, 5),
                *(rng.choice(items)[1] or "").title().split()[rng.randint(0, 3) :],
                *words(rng, 2),
            ]
        )
        for _ in range(80)
    ]
    item_parts = items[0][1].split(" ", 1)
    texts += [
        *EDGE_CASE_TEXTS,
        *item_parts,
        "only here only here",
        " ".join([*words(rng, 30_000), items[3][1]]),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, items[4][1])]
    result = decontaminate(
        make_documents(spark, rows), make_benchmark(spark, items), 10, 1000, block_bytes
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            [pos for span in row.hit_spans for pos in range(*span)],
            row.item_ids,
        )
        for row in result
    ]
    matches = [
        (doc_id, len(normalized_tokens(text)), *find_benchmark_matches(text, items))
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, n_words, len(positions), sorted(positions), ids)
        for doc_id, n_words, positions, ids in matches
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_large_benchmark_does_not_materialize_corpus(spark, rng, no_broadcasts):
    items = [(i, " ".join(words(rng, 12))) for i in range(12)]
    leaked_text = " ".join(text for _, text in items)
    texts = [
        *(rng.randbytes(5000).hex(" ", 4) for _ in range(200)),
        *[leaked_text] * 100,
    ]
    scratch_dir = Path(urlparse(scratch_root(spark)).path)
    existing_dirs = set(scratch_dir.iterdir())
    result = decontaminate(
        make_documents(spark, texts),
        make_benchmark(spark, items),
        benchmark_block_bytes=len(leaked_text) // 2,
    )
    expected = [
        (doc_id, 144, sorted(str(item_id) for item_id, _ in items))
        for doc_id in range(200, 300)
    ]
    assert (
        to_sorted_tuples(result.filter("n_hit > 0"), "doc_id", "n_hit", "item_ids")
        == expected
    )
    bytes_written = sum(
        file.stat().st_size
        for folder in set(scratch_dir.iterdir()) - existing_dirs
        for file in folder.iterdir()
    )
    assert bytes_written < sum(map(len, texts)) / 20


def test_overlapping_and_adjacent_hits_are_removed_as_one_span(spark):
    docs = make_documents(spark, ["Kéep: A, b; C d e f. Keep!", None])
    result = collect_by_doc_id(
        decontaminate(
            docs, make_benchmark(spark, [(1, "a b c d"), (2, "e f")]), window=3
        )
    )
    assert (result[0]["text"], result[0]["hit_spans"]) == (
        "Kéep: . Keep!",
        [{"start": 1, "end": 7}],
    )
    assert result[1]["text"] is None


def test_empty_benchmark_produces_no_hits(spark):
    (row,) = decontaminate(
        make_documents(spark, ["a b"]), make_benchmark(spark, [])
    ).collect()
    assert (row.text, row.n_words, row.n_hit, row.item_ids) == ("a b", 2, 0, [])
