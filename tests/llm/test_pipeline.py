from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from salesmill.sources.scratch import store
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    corrupt_text,
    words,
)


@pytest.fixture
def question(spark, rng, tmp_path) -> str:
    """Write a single-item benchmark to ``tmp_path`` and return the item's text."""
    text = " ".join(words(rng, 20))
    spark.createDataFrame([(1, text)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return text


def test_each_stage_removes_only_its_injected_defects(spark, rng, tmp_path, question):
    clean_texts = {i: generate_prose(rng, 6) for i in range(90)} | {
        90: generate_prose(rng, 1500),
        None: generate_prose(rng, 6),
    }
    footer = "\nFollow us for more."
    sources = ("a", "b", None)
    rows = [
        (doc_id, text + footer * (i < 20), "en", sources[i % 3])
        for i, (doc_id, text) in enumerate(clean_texts.items())
    ]
    low_quality_rows = [
        (100 + i, text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, corrupt_text(rng, generate_prose(rng))]
        )
    ]
    duplicate_rows = [
        rows[30],
        (200, clean_texts[1]),
        (201, clean_texts[40] + " Edited."),
    ]
    contaminated_row = (300, f"{generate_prose(rng)} {question}")
    docs = make_documents(
        spark, [*rows, *low_quality_rows, *duplicate_rows, contaminated_row]
    ).withColumn("n_chars", length("text").cast("long"))
    docs = docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    id_counts = [
        Counter(doc_id for (doc_id,) in to_sorted_tuples(result, "doc_id"))
        for result in results
    ]
    removed_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:-1])
    ]
    assert removed_ids == [
        [doc_id for doc_id, _ in low_quality_rows],
        [],
        [30, 200, 201],
        [300],
    ]
    assert set(to_sorted_tuples(results[-2], "doc_id", "text", "n_chars")) == {
        (i, text, len(text)) for i, text in clean_texts.items()
    }
    assert set(id_counts[-1]) <= set(clean_texts) and set(id_counts[-1].values()) == {
        1,
        2,
    }
    assert to_sorted_tuples(
        results[-1].select("n_words", "n_lines", "key").distinct()
    ) == [("n_words", "n_lines", "key")]


def test_empty_corpus_returns_empty_mix(spark, tmp_path, question):
    docs = make_documents(spark, [])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == [*docs.columns, "copy"] and mixed_df.isEmpty()
