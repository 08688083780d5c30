"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the session, the output of the previous stage, and the data directory.
See each stage's operator for its edge-case handling. Other columns pass through unchanged, except
``n_chars``, which is recomputed from the text, and ``copy``, which the last stage sets.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from salesmill.llm.decontamination import decontaminate
from salesmill.llm.jaccard import drop_near_duplicates
from salesmill.llm.line_dedup import drop_common_lines
from salesmill.llm.mixing import mix_sources
from salesmill.llm.quality_rules import drop_low_quality
from salesmill.llm.queries import MIX_MAX_COPIES, MIX_VOLUME, read_table, source_weights
from salesmill.operators.sizing import repartition_small_input
from salesmill.session import build_session
from salesmill.sources.scratch import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the base rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. No documents are dropped."""
    cleaned_df = _restore_original_columns(
        drop_common_lines(_nest_original_columns(docs))
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains a benchmark passage, since the surrounding text may leak the answer."""
    scanned_df = decontaminate(
        _nest_original_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_original_columns(scanned_df.filter(col("n_hit") == 0))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source matches its target share of the word count."""
    return mix_sources(docs, source_weights(docs), MIX_VOLUME, MIX_MAX_COPIES)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, repartition_small_input(docs, "doc_id"), sf_dir))
    return docs


def _nest_original_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that an operator's output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("original")
    )


def _restore_original_columns(df: DataFrame) -> DataFrame:
    return df.select(
        col("original").withField("text", col("text")).alias("original")
    ).select("original.*")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
