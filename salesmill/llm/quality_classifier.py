"""Score document quality with a conditional random field (CRF) that labels each line as good or bad."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, size, split, struct, xxhash64
from pyspark.sql.types import StructType

from salesmill.llm.crf import LinearChainCRF, SequenceBatch, fit_crf
from salesmill.llm.documents import pack_row, unpack_rows, text_or_empty
from salesmill.llm.line_features import N_FEATURES, LineBatch, add_context_features
from salesmill.llm.words import (
    split_batches,
    to_list_array,
    lengths_to_offsets,
    get_texts,
)

_CHUNK_BYTES = 2**20
_MAX_TRAINING_SEQUENCE_LENGTH = 1000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 100_000,
) -> LinearChainCRF:
    """Train the model on documents marked good (1) or bad (0) in ``labels`` (``doc_id``, ``quality``).

    Training uses whole documents sampled by a hash of their ids, limited to ``max_documents``
    documents and ``max_lines`` lines in total. Only line features are collected to the driver.

    Null ids, other ``quality`` values and documents with conflicting labels are ignored. If there
    are no labelled documents, the model scores every text as 0.5.
    """
    quality = col("quality").cast("int")
    mean_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("label"))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    line_counts = texts.groupBy("doc_id").agg(
        F.sum(size(split("text", "\n"))).alias("n_lines")
    )
    labelled = line_counts.filter(col("n_lines") <= max_lines).join(
        mean_labels.filter(col("label").isin(0, 1)), "doc_id"
    )
    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    candidates = labelled.orderBy(*sort_keys).limit(max_documents)
    selected = candidates.withColumn(
        "so_far", F.sum("n_lines").over(Window.orderBy(*sort_keys))
    ).filter(f"so_far <= {max_lines}")

    sample = texts.join(broadcast(selected), "doc_id").select(
        struct("text").alias("doc"), "label", "so_far"
    )
    feature_table = sample.mapInArrow(
        _extract_features, "label double, so_far long, features array<double>"
    ).toArrow()
    feature_table = feature_table.sort_by("so_far")
    features = feature_table["features"].combine_chunks()
    bounds = lengths_to_offsets(features.value_lengths().to_numpy() // N_FEATURES)
    return _fit(
        features.flatten().to_numpy().reshape(-1, N_FEATURES),
        bounds,
        feature_table["label"].to_numpy() == 1,
    )


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add ``line_scores`` (each line's marginal probability of being good) and a document ``score`` to ``docs``.

    ``score`` is the mean line score weighted by line length, including the terminator. It depends only
    on the text, so duplicate rows get the same score. Null or empty text is scored as one empty line.
    Long texts are not truncated, empty input returns no rows, and other columns pass through
    unless an output column has the same name.
    """
    rows = docs.select(pack_row())
    score_schema = StructType.fromDDL("line_scores array<double>, score double")
    scored = rows.mapInArrow(
        partial(_score_batches, model), StructType([rows.schema["doc"], *score_schema])
    )
    return unpack_rows(
        scored, line_scores=col("line_scores"), score=F.round("score", 9)
    )


def _fit(
    features: np.ndarray, bounds: np.ndarray, is_good: np.ndarray
) -> LinearChainCRF:
    """Derive line labels from document labels and fit the linear-chain CRF to them.

    Bad documents also contain good lines, such as headings. An initial model, trained on individual lines
    with their document's label, identifies these. They are relabelled as good only if the document still
    has at least one bad line.
    """
    n_lines = np.diff(bounds)
    labels = np.repeat(is_good, n_lines)
    features_with_bias = np.hstack([features, np.ones((len(features), 1))])
    single_lines = SequenceBatch(np.arange(len(features) + 1))
    predicted_good = (
        fit_crf(features_with_bias, single_lines, labels.astype(int)).marginals(
            features_with_bias, single_lines
        )
        > 0.5
    )
    has_bad_line = np.diff(lengths_to_offsets(~predicted_good)[bounds]) > 0
    labels |= predicted_good & np.repeat(has_bad_line, n_lines)
    sequences = SequenceBatch(
        np.union1d(bounds, np.arange(0, bounds[-1], _MAX_TRAINING_SEQUENCE_LENGTH))
    )
    return fit_crf(
        add_context_features(features, bounds), sequences, labels.astype(int)
    )


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _CHUNK_BYTES):
        lines = LineBatch(get_texts(chunk))
        features = to_list_array(lines.bounds * N_FEATURES, lines.features.ravel())
        yield pa.record_batch(
            {"label": chunk["label"], "so_far": chunk["so_far"], "features": features}
        )


def _score_batches(
    model: LinearChainCRF, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _CHUNK_BYTES):
        lines = LineBatch(get_texts(chunk))
        line_scores = model.marginals(
            add_context_features(lines.features, lines.bounds),
            SequenceBatch(lines.bounds),
        )
        doc_starts = lines.bounds[:-1]
        score = np.add.reduceat(
            line_scores * lines.lengths, doc_starts
        ) / np.add.reduceat(lines.lengths, doc_starts)
        yield pa.record_batch(
            {
                "doc": chunk["doc"],
                "line_scores": to_list_array(lines.bounds, line_scores),
                "score": score,
            }
        )
