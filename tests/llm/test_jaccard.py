from collections import Counter
from itertools import chain, combinations

import pytest

from salesmill.llm import jaccard
from salesmill.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    whitespace_tokens,
    windows,
    words,
)


def shingles(text: str | None) -> set:
    tokens = whitespace_tokens(ascii_lower(text))
    return set(windows(tokens, min(len(tokens), 5)))


def apply_random_edits(rng, original: list[str], n_edits: int) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"x{rng.randrange(10**6)}"
    return edited


def generate_near_duplicates(rng) -> list[str]:
    """Generate star-shaped clusters, a sliding-window chain, prefixes of one text, and unrelated texts sharing a long passage."""
    texts, passage = [], words(rng, 40)
    for _ in range(8):
        original = words(rng, rng.randint(30, 150))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(12)
        ]
    chain_tokens = words(rng, 400)
    texts += [chain_tokens[start : start + 80] for start in range(0, 320, 7)]
    texts += [passage[:length] for length in range(1, 40)]
    texts += [passage + words(rng, rng.randint(3, 12)) for _ in range(30)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def test_similar_pairs_and_clusters_match_brute_force(spark, rng, no_broadcasts):
    long_doc = words(rng, 100_000)
    texts = [
        *generate_near_duplicates(rng),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        " ".join(long_doc),
        " ".join(apply_random_edits(rng, long_doc, 900)),
    ]
    shingle_sets = [shingles(text) for text in texts]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = list(range(len(texts)))
    while unmerged_pairs := [
        (a, b) for a, b in similar_pairs if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_pairs:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )

    join = JaccardJoin(make_documents(spark, texts), block_bytes=50_000)
    expected = [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert (
        to_sorted_tuples(join.classes(), "doc_id", "n_shingles", "component_id")
        == expected
    )
    canonical_ids = [[text or "" for text in texts].index(text or "") for text in texts]
    assert to_sorted_tuples(join.membership()) == list(enumerate(canonical_ids))
    canonical_pairs = [
        (a, b)
        for a, b in similar_pairs
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert to_sorted_tuples(join.links()) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in canonical_pairs
    ]
    n_links = Counter(chain.from_iterable(similar_pairs))
    assert to_sorted_tuples(join.link_counts()) == [
        (doc_id, n_links[doc_id]) for doc_id in range(len(texts))
    ]


def test_large_cluster_avoids_all_pairs_comparison(spark, rng, monkeypatch):
    original = words(rng, 150)
    pair_counts = []
    real_verified = JaccardJoin._verified

    def spy_verified(join, pairs):
        pair_counts.append(pairs.count())
        return real_verified(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    texts = [" ".join(apply_random_edits(rng, original, i % 3)) for i in range(3000)]
    assert to_sorted_tuples(
        JaccardJoin(make_documents(spark, texts))
        .classes()
        .groupBy("component_id")
        .count()
    ) == [(0, 3000)]
    assert sum(pair_counts) < 3 * len(texts)


def test_texts_sharing_only_a_template_are_not_joined(spark, rng, monkeypatch):
    template = words(rng, 88)
    posting_counts = []
    real_pairs = JaccardJoin._pairs

    def spy_pairs(join, postings, other_postings, pair_filter):
        posting_counts.append(other_postings.count())
        return real_pairs(join, postings, other_postings, pair_filter)

    monkeypatch.setattr(JaccardJoin, "_pairs", spy_pairs)
    texts = [
        " ".join([*template, *(f"{doc_id}.{pos}" for pos in range(16))])
        for doc_id in range(2000)
    ]
    assert JaccardJoin(make_documents(spark, texts)).classes().filter(
        "is_first"
    ).count() == len(texts)
    assert sum(posting_counts) < len(template)


def test_texts_just_below_threshold_are_not_joined_with_large_cluster(
    spark, rng, monkeypatch
):
    original = words(rng, 88)
    join_row_counts = []
    real_salted_join = jaccard.salted_join

    def spy_salted_join(df, lookup_df, on, spread_by):
        joined_df = real_salted_join(df, lookup_df, on, spread_by)
        if "shingle" in on:
            join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(jaccard, "salted_join", spy_salted_join)
    suffixes = [
        [f"{doc_id}.{pos}" for pos in range(8 if doc_id < 500 else 18)]
        for doc_id in range(1000)
    ]
    clusters_df = JaccardJoin(
        make_documents(spark, [" ".join(original + suffix) for suffix in suffixes])
    ).classes()
    assert to_sorted_tuples(clusters_df, "doc_id", "component_id") == [
        (n, 0 if n < 500 else n) for n in range(1000)
    ]
    assert sum(join_row_counts) < 30 * len(suffixes)


def test_keeps_one_row_per_cluster(spark):
    at_threshold = ["a b c d e f g h", "A b c d e f g h i"]
    rows = [
        (5, at_threshold[0]),
        (4, at_threshold[1]),
        (4, at_threshold[1]),
        (None, at_threshold[0]),
        (4, "other"),
    ]
    rows += [(None, "no id"), (None, "no id"), (7, None), (8, None), (9, " ")]
    deduplicated = to_sorted_tuples(
        drop_near_duplicates(make_documents(spark, rows)), "doc_id", "text"
    )
    assert deduplicated == [
        (None, "no id"),
        (4, at_threshold[1]),
        (4, "other"),
        (7, None),
        (8, None),
        (9, " "),
    ]


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(make_documents(spark, []), threshold=0)
