"""Contract tests for all operators: empty input, column name collisions and physical plans."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from salesmill.llm.crf import LinearChainCRF
from salesmill.llm.decontamination import decontaminate
from salesmill.llm.jaccard import drop_near_duplicates
from salesmill.llm.licenses import scan_licenses
from salesmill.llm.line_dedup import drop_common_lines
from salesmill.llm.line_features import N_FEATURES
from salesmill.llm.mixing import mix_sources
from salesmill.llm.quality_classifier import score_quality
from salesmill.llm.quality_rules import QualityRules, drop_low_quality
from salesmill.llm.queries import source_weights
from salesmill.llm.sanitisation import sanitise
from salesmill.llm.substrings import remove_repeated_passages
from tests.comparison import physical_plan
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, make_documents, generate_prose

UNTRAINED_MODEL = LinearChainCRF(np.zeros(3 * N_FEATURES + 3), np.zeros((2, 2)))

# Operators that pass their input columns through, each with the columns it adds or overwrites.
OPERATORS = {
    "mixing": (lambda docs: mix_sources(docs, source_weights(docs)), {"copy"}),
    "substrings": (remove_repeated_passages, {"n_words", "n_removed", "removed_spans"}),
    "decontamination": (
        lambda docs: decontaminate(
            docs, docs.sparkSession.sql("SELECT 1 AS item_id, 'zzz' AS text")
        ),
        {"n_words", "n_hit", "hit_spans", "item_ids"},
    ),
    "quality_rules": (drop_low_quality, set()),
    "quality_classifier": (
        lambda docs: score_quality(docs, UNTRAINED_MODEL),
        {"line_scores", "score"},
    ),
    "jaccard": (drop_near_duplicates, set()),
    "sanitisation": (sanitise, {"spans"}),
    "line_dedup": (drop_common_lines, {"n_lines", "n_dropped"}),
}
NATIVE_OPERATORS = {
    "quality_rules": lambda docs: drop_low_quality(docs, QualityRules(min_group=1)),
    "licenses": scan_licenses,
    "sanitisation": sanitise,
    "line_dedup": drop_common_lines,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, added_columns = OPERATORS[name]
    docs = make_documents(spark, [])
    result = operator(docs)
    assert set(result.columns) == {*docs.columns, *added_columns}
    assert result.collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_despite_name_collisions(spark, rng, name):
    operator, added_columns = OPERATORS[name]
    texts = [generate_prose(rng), generate_prose(rng)]
    docs = make_documents(spark, texts).withColumns(
        {column: lit(column) for column in CONFLICTING_COLUMN_NAMES}
    )
    result = operator(docs).toArrow().sort_by("doc_id")
    assert result.column_names[: len(docs.columns)] == docs.columns
    assert len(result.column_names) == len({*docs.columns, *added_columns})
    assert result["text"].to_pylist() == texts
    for column in CONFLICTING_COLUMN_NAMES:
        assert (result[column].to_pylist() == [column, column]) == (
            column not in added_columns
        )


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_plans_have_no_python_udfs_or_cross_joins(spark, rng, monkeypatch, name):
    docs = make_documents(spark, [generate_prose(rng), generate_prose(rng)])
    plans, real_checkpoint = [], type(docs).checkpoint
    monkeypatch.setattr(
        type(docs),
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or real_checkpoint(df),
    )
    plans.append(physical_plan(NATIVE_OPERATORS[name](docs)))
    assert not re.findall("Python|Pandas|Arrow|Cartesian|NestedLoop", "\n".join(plans))
