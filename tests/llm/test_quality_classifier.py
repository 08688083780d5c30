import zlib
from itertools import product

import numpy as np
import pytest

from salesmill.llm import quality_classifier, queries
from salesmill.llm.crf import LinearChainCRF, SequenceBatch
from salesmill.llm.quality_classifier import score_quality, train_quality_model
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_prose,
    corrupt_text,
)


def labels_table(spark, labels: list[tuple]):
    return spark.createDataFrame(labels, "doc_id long, quality int")


def test_crf_marginals_and_loss_match_brute_force():
    generator = np.random.default_rng(5)
    features = generator.normal(size=(9, 3))
    labels = generator.integers(0, 2, 9)
    bounds = np.array([0, 4, 5, 9])
    parameters = generator.normal(size=7)
    batch = SequenceBatch(bounds)

    def make_model(values: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(values[:3], values[3:].reshape(2, 2))

    def compute_potential(labelling: np.ndarray) -> float:
        transition_score = sum(
            parameters[3 + 2 * labelling[i - 1] + labelling[i]]
            for i in range(9)
            if i not in bounds
        )
        return np.exp(labelling @ features @ parameters[:3] + transition_score)

    labellings = np.array(list(product([0, 1], repeat=9)))
    potentials = np.array([compute_potential(labelling) for labelling in labellings])
    np.testing.assert_allclose(
        make_model(parameters).marginals(features, batch),
        potentials @ labellings / potentials.sum(),
    )
    loss, gradient = make_model(parameters).loss(features, batch, labels)
    assert loss == pytest.approx(-np.log(compute_potential(labels) / potentials.sum()))
    numerical_gradient = [
        (
            make_model(parameters + 1e-6 * direction).loss(features, batch, labels)[0]
            - loss
        )
        / 1e-6
        for direction in np.eye(7)
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-4)


def test_holdout_recall_is_at_least_90_percent_per_class(
    spark, larger_data, sample_texts, sample_labels
):
    result = collect_by_doc_id(queries.quality_classifier(spark, larger_data))
    assert all(
        result[i]["held_out"] == (zlib.crc32(b"%d" % i) % 4 == 2) for i in sample_texts
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in result.values()
    )
    for label in (0, 1):
        held_out = [
            result[i]
            for i, true_label in sample_labels.items()
            if true_label == label and result[i]["held_out"]
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= 0.9


def test_scores_individual_lines_and_edge_case_texts(spark, rng):
    texts = [
        (
            generate_prose(rng)
            if i % 3
            else f"{generate_prose(rng, 1)}\n{corrupt_text(rng, generate_prose(rng))}"
        )
        for i in range(150)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(150)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (4, 1),
        (999, 0),
    ]
    model = train_quality_model(
        make_documents(spark, [*texts, *EDGE_CASE_TEXTS]),
        labels_table(spark, [*labels, (150, 0)]),
    )

    mixed_lines = [
        generate_prose(rng, 1),
        generate_prose(rng, 1),
        corrupt_text(rng, generate_prose(rng, 1)),
        corrupt_text(rng, generate_prose(rng, 1)),
    ]
    rows = [
        *enumerate(
            ["\n".join(mixed_lines), generate_prose(rng, 20_000), *EDGE_CASE_TEXTS]
        ),
        (None, ""),
        (3, ""),
    ]
    scored_df = score_quality(make_documents(spark, rows), model)
    result = collect_by_doc_id(scored_df)
    assert [score > 0.5 for score in result[0]["line_scores"]] == [
        True,
        True,
        False,
        False,
    ]
    lengths = [len(line) + 1 for line in mixed_lines]
    assert result[0]["score"] == pytest.approx(
        np.average(result[0]["line_scores"], weights=lengths)
    )
    assert result[1]["score"] > 0.9
    assert result[2]["score"] == result[3]["score"] == result[None]["score"]
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(rows)


def test_training_sample_respects_document_and_line_limits(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier,
        "_fit",
        lambda features, bounds, is_good: np.diff(bounds).tolist(),
    )
    docs = make_documents(spark, ["a\nb\nc"] * 50 + ["\n" * 100])
    labels = labels_table(spark, [(doc_id, 1) for doc_id in range(51)])
    assert train_quality_model(docs, labels, max_documents=4, max_lines=99) == [3] * 4
    assert train_quality_model(docs, labels, max_lines=20) == [3] * 6


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents(spark, ["a", None])
    assert to_sorted_tuples(
        score_quality(docs, train_quality_model(docs, labels_table(spark, []))), "score"
    ) == [(0.5,), (0.5,)]
