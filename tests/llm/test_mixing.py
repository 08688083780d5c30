import math
from collections import Counter, defaultdict

import pytest

from salesmill.llm import queries
from salesmill.llm.mixing import mix_sources, plan_mix
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, whitespace_tokens


def water_filling(sizes: dict, weights: dict, volume: float, max_copies: int) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weights.get(source, 0)
            for source in sizes
            if source not in capped_targets
        }
        level = (volume * sum(sizes.values()) - sum(capped_targets.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        sources_over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if level * weight > max_copies * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: level * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= {
            source: max_copies * sizes[source] for source in sources_over_cap
        }


def weights_table(spark, weights: dict):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def assert_valid_mixing_plan(plan: list, weights: dict, volume: float) -> dict:
    """Check the targets and the optimality and rounding of the sampling rates; return each source's relative error."""
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    relative_errors = {}
    for source, target in water_filling(sizes, weights, volume, 2).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            target, rel=1e-5
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 1e-200 < row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        abs_error = abs(sum(row.size * row.copies for row in rows) - target)
        assert abs_error <= max(row.size for row in rows) / 2
        relative_errors[source] = abs_error / max(target, 1)
    return relative_errors


def test_sample_mix_meets_targets_within_tolerance(spark, larger_data, sample_texts):
    plan = queries.source_mix(spark, larger_data).collect()
    assert {row.doc_id: row.size for row in plan} == {
        i: len(whitespace_tokens(text)) for i, text in sample_texts.items()
    }
    assert all(row.taken == row.size * row.copies for row in plan)
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate(sorted({row.source for row in plan}))
    }
    assert max(assert_valid_mixing_plan(plan, weights, 1.5).values()) < 0.02


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark, rng, configure):
    sources = ["hot"] * 6 + ["b", "c", None, "unweighted"]
    rows = [
        (i, "w " * rng.randint(1, 300), None, rng.choice(sources)) for i in range(600)
    ]
    rows += [(1000 + i, text, "en", "b") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[0],
        (None, "a b", "en", "c"),
        (2000, "w " * 100_000, "en", "hot"),
        (2001, "", "en", "wordless"),
    ]
    weights = {"hot": 1, "b": 50, "c": 1, None: 1, "wordless": 3, "absent": 9}
    docs = make_documents(spark, rows)
    weights_df = weights_table(spark, weights)
    plan = plan_mix(docs, weights_df, volume=0.3).collect()
    assert len(plan) == len(rows)
    assert_valid_mixing_plan(plan, weights, 0.3)
    assert all(
        row.copies == 0 for row in plan if row.size == 0 or row.source == "unweighted"
    )

    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 3}
    )
    mixed_df = mix_sources(docs.repartition(5), weights_df, volume=0.3)
    expected = [(row.doc_id, copy + 1) for row in plan for copy in range(row.copies)]
    assert Counter(to_sorted_tuples(mixed_df, "doc_id", "copy")) == Counter(expected)


def test_volume_above_capacity_samples_every_document_twice(spark):
    docs = make_documents(spark, [(1, "a b", "en", "x"), (2, "c", "en", "y")])
    plan = plan_mix(docs, weights_table(spark, {"x": 1, "y": 7}), volume=5)
    assert to_sorted_tuples(plan, "doc_id", "target", "copies") == [
        (1, 4.0, 2),
        (2, 2.0, 2),
    ]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = make_documents(
        spark,
        [
            (0, "", "en", source)
            for source in (None, "é", "b", "B", "b", "\uffff", "\U0001f600")
        ],
    )
    weights = dict(to_sorted_tuples(queries.source_weights(docs)))
    assert weights == {"B": 5, "b": 2, "é": 1, "\uffff": 5, "\U0001f600": 2, None: 1}
