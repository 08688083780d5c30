import pytest
from pyspark.sql.functions import lit

from salesmill.llm import queries
from salesmill.llm.license_templates import NOTICES, LicenseTemplate
from salesmill.llm.licenses import scan_licenses
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    normalized_tokens,
    collect_by_doc_id,
    make_documents,
    windows,
    words,
)

BASE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def expected_base_matches(doc_id: int | None, text: str | None) -> tuple:
    tokens = normalized_tokens(text)
    matches = [
        (pos, BASE_PHRASES[ngram])
        for size in (2, 3)
        for pos, ngram in enumerate(windows(tokens, size))
        if ngram in BASE_PHRASES
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_sample_data_matches_brute_force(spark, larger_data, sample_texts):
    result = collect_by_doc_id(queries.license_scan(spark, larger_data))
    for doc_id, text in sample_texts.items():
        row = result[doc_id]
        assert tuple(row[column] for column in BASE_COLUMNS) == expected_base_matches(
            doc_id, text
        )
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert (row["score"] > 0) == (row["labels"] != "")
    assert any("cc-by-nc" in row["labels"] for row in result.values())


def test_edge_case_rows_match_brute_force(spark, rng, tmp_path, no_broadcasts):
    vocabulary = [
        "MIT",
        "license",
        "License.",
        "apache",
        "general",
        "public",
        "licenses",
        "_",
        "mít",
    ]
    texts = [
        rng.choice([" ", "\n", "-"]).join(rng.choices(vocabulary, k=rng.randint(1, 60)))
        for _ in range(100)
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS, "MIT license " * 30_000])]
    rows += [(-1, "mit license"), (None, "mit license")] * 2
    docs = make_documents(spark, rows).withColumns(
        {name: lit(0) for name in CONFLICTING_COLUMN_NAMES}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = to_sorted_tuples(queries.license_scan(spark, str(tmp_path)), *BASE_COLUMNS)
    assert sorted(actual, key=repr) == sorted(
        (expected_base_matches(*row) for row in rows), key=repr
    )


def test_detects_edited_notices_but_not_fragments(spark, rng):
    notice = normalized_tokens(NOTICES[0].text)
    size, filler = len(notice), words(rng, 30)
    texts = [
        [*filler, *notice, *filler],
        [*notice[:20], "and", "also", *notice[20:45], *notice[46:]],
        [*notice, *notice],
        notice[: size // 2],
        [*notice[size // 2 :], *notice[: size // 2]],
        [
            word
            for pos in range(0, size, 6)
            for word in (*notice[pos + 3 : pos + 6], *notice[pos : pos + 3])
        ],
    ]
    result = collect_by_doc_id(
        scan_licenses(make_documents(spark, [" ".join(text) for text in texts]))
    )
    matches = [
        [
            (m["label"], m["start"], m["end"], m["similarity"])
            for m in result[i]["matches"]
        ]
        for i in range(6)
    ]
    assert matches[0] == [("mit", 30, 30 + size, 1)]
    assert matches[1] == [("mit", 0, size + 1, (size - 2) / (size + 1))]
    assert matches[2] == [("mit", 0, size, 1), ("mit", size, 2 * size, 1)]
    assert matches[3:] == [[], [], []]


def test_similarity_counts_all_matching_words_between_nearby_edits(
    spark, rng, no_broadcasts
):
    notice = normalized_tokens(NOTICES[4].text)
    filler = words(rng, 30)

    # These corruptions of the notice are synthetic.
    def replace_words(positions: range) -> list[str]:
        return [
            "other" if pos in positions else word for pos, word in enumerate(notice)
        ]

    texts = [
        replace_words(range(2, 12, 3)),
        [*filler, *replace_words(range(2, 30, 3)), *filler],
        [*filler, *notice[:2], "other", *notice[2:-2], "other", *notice[-2:], *filler],
        [*notice[:17], *filler[:12], *notice[17:]],
        [*filler, *replace_words(range(2, 24, 2)), *filler],
    ]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    result = collect_by_doc_id(scan_licenses(make_documents(spark, rows * 2)))
    assert [
        [
            (m["label"], m["start"], m["end"], m["similarity"])
            for m in result[i]["matches"]
        ]
        for i in range(5)
    ] == [
        [("isc", 0, 34, 30 / 34)],
        [("isc", 30, 64, 24 / 34)],
        [("isc", 30, 66, 34 / 36)],
        [("isc", 0, 46, 34 / 46)],
        [],
    ]


def test_each_notice_gets_its_own_label(spark):
    result = collect_by_doc_id(
        scan_licenses(
            make_documents(spark, [notice.text for notice in NOTICES]), NOTICES
        )
    )
    assert [
        [match["label"] for match in result[i]["matches"]] for i in sorted(result)
    ] == [[n.label] for n in NOTICES]


def test_accepts_empty_input_and_rejects_empty_template(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="template"):
        scan_licenses(make_documents(spark, []), [LicenseTemplate("none", "...")])
