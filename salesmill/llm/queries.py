"""Run each operator with its production settings on a full table in a data directory and return per-row results."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
)

from salesmill.llm.decontamination import decontaminate
from salesmill.llm.documents import text_or_empty
from salesmill.llm.expressions import WHITESPACE_TOKEN_PATTERN, extract_matches
from salesmill.llm.identifiers import IDENTIFIER_TYPES
from salesmill.llm.jaccard import JaccardJoin
from salesmill.llm.license_templates import BASE_PHRASES
from salesmill.llm.licenses import scan_licenses
from salesmill.llm.line_dedup import drop_common_lines
from salesmill.llm.mixing import plan_mix
from salesmill.llm.quality_classifier import score_quality, train_quality_model
from salesmill.llm.quality_rules import evaluate_quality
from salesmill.llm.sanitisation import sanitise
from salesmill.llm.substrings import remove_repeated_passages
from salesmill.llm.web_archive import archive_pages, restore_pages, sha1_base32
from salesmill.operators.ranking import add_row_numbers
from salesmill.operators.sizing import repartition_small_input
from salesmill.sources.scratch import scratch_path

MIX_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MIX_MAX_COPIES = 2
FOLDS, HELD_OUT_FOLD = 4, 2
GOOD_SCORE = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sql_definition(name: str) -> str:
    """Load the DuckDB SQL that defines a result in terms of the input tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``MIX_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), "place", [asc_nulls_last("source")], first=0
    )
    return sources.select(
        "source",
        lit(list(MIX_WEIGHTS))[col("place") % len(MIX_WEIGHTS)].alias("weight"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (``taken``), along with its source's size and target."""
    docs = _read_documents(spark, data_dir)
    plan = plan_mix(docs, source_weights(docs), MIX_VOLUME, MIX_MAX_COPIES)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return word counts and a hash of the remaining words."""
    remaining_text = concat_ws(
        " ", extract_matches(text_or_empty(), WHITESPACE_TOKEN_PATTERN)
    )
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-word benchmark passages, with a count and hash of the matched item ids."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return decontaminate(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(col("item_ids")).alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier test."""
    return evaluate_quality(_read_documents(spark, data_dir)).drop("key")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the labels of the ``held_out`` fold."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MIT, Apache and GPL mention positions, all matched labels, and highest similarity."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 5-word shingles and a Jaccard similarity of at least 0.8."""
    clusters = JaccardJoin(read_table(spark, data_dir, "documents")).classes()
    return clusters.select("doc_id", "n_shingles", "component_id")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record and payload metadata."""

    def summarize_payload(payload: Column) -> Column:
        size = length(payload).cast("long")
        return struct(
            size.alias("payload_bytes"), sha1_base32(payload).alias("payload_digest")
        )

    archive_dir = scratch_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return restore_pages(spark, archive_dir, summarize_payload).select(
        "page_id", "content.*", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, all redacted spans, and a hash of the sanitised text."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans_by_kind(name: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == name)

    return sanitise(_read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            _array_size(filter_spans_by_kind(kind.name)).alias(f"n_{kind.name}")
            for kind in IDENTIFIER_TYPES
        ),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != "term")), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha2(text_or_empty(), 256).alias("sanitised_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and return line counts and a hash of the remaining text."""
    cleaned = drop_common_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"), "doc_id")


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")
