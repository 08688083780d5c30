import re
from collections import Counter

import numpy as np
import pyarrow as pa

from salesmill.llm import queries
from salesmill.llm.quality_rules import (
    STATISTIC_COLUMNS,
    drop_low_quality,
    evaluate_quality,
)
from salesmill.llm.robust import minimum_covariance_determinant
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_prose,
    whitespace_tokens,
    corrupt_text,
    windows,
    words,
)


def reference_statistics(text: str | None) -> tuple:
    tokens = whitespace_tokens(text)
    lines = [line for line in (text or "").split("\n") if whitespace_tokens(line)]
    trigram_counts = Counter(windows(tokens, 3))
    repeated_positions = {
        start + i
        for start, trigram in enumerate(windows(tokens, 3))
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_rules_match_reference_statistics_and_sample_labels(
    spark, larger_data, sample_texts, sample_labels
):
    result = collect_by_doc_id(queries.quality_rules(spark, larger_data))
    actual_stats = {
        doc_id: tuple(row[name] for name in (*STATISTIC_COLUMNS, "base_failed"))
        for doc_id, row in result.items()
    }
    assert actual_stats == {
        doc_id: reference_statistics(text) for doc_id, text in sample_texts.items()
    }
    assert not any(row["kept"] and row["base_failed"] for row in result.values())
    confusion_matrix = Counter(
        (label, result[i]["kept"])
        for i, label in sample_labels.items()
        if not result[i]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_edge_cases_use_only_base_rules_when_corpus_is_too_small_to_fit(spark, rng):
    half_repeated = " ".join([*words(rng, 25), *["again"] * 25])
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\n \na b c\n \nb c <|>",
        half_repeated,
        generate_prose(rng, 5000),
        "w " * 100_000,
    ]
    rows = [
        *((doc_id, text, None, None) for doc_id, text in enumerate(texts)),
        *[(None, generate_prose(rng), "en", "web")] * 2,
    ]
    result = to_sorted_tuples(
        evaluate_quality(make_documents(spark, rows)),
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "distance",
    )
    expected = [
        (doc_id, *reference_statistics(text), not reference_statistics(text)[-1], None)
        for doc_id, text, *_ in rows
    ]
    assert Counter(result) == Counter(expected)


def test_outliers_are_detected_per_source(spark, rng, no_broadcasts):
    def generate_tabular_text() -> str:
        return generate_prose(rng).replace(" ", " | ")

    inliers = [(generate_prose(rng), "en", None) for _ in range(150)] + [
        (generate_tabular_text(), "en", "tables") for _ in range(60)
    ]
    inliers += [
        (generate_prose(rng), "en", "small"),
        (generate_prose(rng), None, "small"),
        inliers[0],
    ]
    outliers = [(corrupt_text(rng, generate_prose(rng)), "en", None) for _ in range(40)]
    outliers += [
        (generate_prose(rng), "en", "tables"),
        (generate_prose(rng).upper(), "en", "small"),
    ]
    docs = make_documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(inliers + outliers)]
    )
    assert to_sorted_tuples(drop_low_quality(docs), "doc_id") == [
        (doc_id,) for doc_id in range(len(inliers))
    ]


def test_mcd_estimate_is_robust_to_one_third_outliers(spark):
    generator = np.random.default_rng(3)
    center = np.array([50.0, -20.0, 0.0])
    covariance = np.array([[400.0, 240, 0], [240, 225, -30], [0, -30, 100]])
    points = np.vstack(
        [
            generator.multivariate_normal(center, covariance, 6000),
            generator.normal(90, 8, (3000, 3)),
        ]
    )
    table = pa.table(
        {
            "key": np.arange(len(points)),
            "group": np.zeros(len(points), int),
            "point": points.tolist(),
        }
    )
    (estimate,) = minimum_covariance_determinant(
        spark.createDataFrame(table), 3
    ).collect()
    np.testing.assert_allclose(estimate.center, center, atol=1)
    np.testing.assert_allclose(
        np.linalg.inv(np.reshape(estimate.precision, (3, 3))),
        covariance,
        rtol=0.1,
        atol=8,
    )
