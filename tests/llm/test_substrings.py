import numpy as np

from salesmill.llm.blocks import estimate_block_bytes
from salesmill.llm.substrings import estimate_counts, remove_repeated_passages
from tests.comparison import physical_plan, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    whitespace_tokens,
    windows,
    words,
)


def reference_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    first_doc_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        for window in windows(whitespace_tokens(text), window_size):
            first_doc_by_window.setdefault(window, doc_id)
    results = []
    for doc_id, text in rows:
        tokens = whitespace_tokens(text)
        duplicate_starts = [
            start
            for start, window in enumerate(windows(tokens, window_size))
            if first_doc_by_window[window] != doc_id
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed_positions),
                [token for i, token in enumerate(tokens) if i not in removed_positions],
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window_size: int, **options: int
) -> None:
    result = remove_repeated_passages(
        make_documents(spark, rows), window_size, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, whitespace_tokens(row.text))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_substring_dedup(rows, window_size), key=repr
    )


def test_dedup_across_blocks_and_shards_matches_brute_force(spark, rng):
    passages = [words(rng, rng.randint(5, 60)) for _ in range(30)]
    texts = [
        " ".join(
            word
            for _ in range(3)
            for word in rng.choice([words(rng, 20), rng.choice(passages), passages[0]])
        )
        for _ in range(300)
    ]
    doc_ids = rng.sample(range(-(2**40), 2**40), len(texts))
    assert_matches_brute_force(spark, list(zip(doc_ids, texts)), 13, block_bytes=2000)


def test_edge_cases_match_brute_force(spark, rng):
    text = " ".join(words(rng, 20))
    long_text = " ".join(words(rng, 200_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]),
        (-1, text),
        (-1, text),
        (None, text),
        (50, long_text),
        (51, f"x {long_text} y"),
    ]
    assert_matches_brute_force(
        spark,
        [*rows, (None, "q r s"), (None, "q r s"), (60, "w " * 99), (61, "w w w")],
        3,
    )


def test_preserves_text_around_removed_passages(spark):
    docs = make_documents(spark, ["a b c d", "Sé\ta  b\nc d\nend\r\na b c", None])
    result = collect_by_doc_id(remove_repeated_passages(docs, window=3))
    assert result[0]["text"] == "a b c d" and result[2]["text"] is None
    assert result[1]["text"] == "Sé\t\nend\r\n"
    assert result[1]["removed_spans"] == [
        {"start": 1, "end": 5},
        {"start": 6, "end": 9},
    ]


def test_sketch_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(1).integers(0, 2**32, 2_000_000, np.uint32)
    estimates = estimate_counts(
        np.concatenate([hashes, hashes[:1000]]), np.ones(len(hashes) + 1000, np.uint8)
    )
    assert (estimates[:1000] == 2).all()
    assert (estimates[1000 : len(hashes)] == 2).mean() < 0.01


def test_shuffle_rows_grow_at_most_linearly_for_large_corpora():
    def rows_per_byte(text_bytes: int) -> float:
        return (text_bytes / estimate_block_bytes(text_bytes)) ** 2 / text_bytes

    assert estimate_block_bytes(0) == estimate_block_bytes(2**40) == 3 * 2**20
    assert estimate_block_bytes(100 * 2**40) == 30 * 2**20
    assert rows_per_byte(100 * 2**40) <= 1.01 * rows_per_byte(2**40)


def test_plan_scans_documents_once_without_broadcast(spark, typical_data):
    result = remove_repeated_passages(
        spark.read.parquet(f"{typical_data}/documents.parquet")
    ).select("n_removed")
    assert to_sorted_tuples(result)
    final_plan = physical_plan(result).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "Broadcast" not in final_plan
