"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

Each document's hashed word k-grams are joined to the template k-grams. Each hit votes for a
diagonal: its position in the document minus its position in the template. A verbatim copy puts all
its votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one.
Nearby diagonals are merged into bands, and bands with enough votes become candidates for verification.

Exact templates are verified using the words stored with their hits. Candidates for fuzzy templates
are joined back to their documents and verified by word-level edit distance against the original text.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    decode,
    exists,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    lpad,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from salesmill.llm.documents import row_key, text_or_empty
from salesmill.llm.expressions import (
    ALNUM_TOKEN_PATTERN,
    ascii_lower,
    count_matches,
    let,
    extract_matches,
)
from salesmill.llm.license_templates import TEMPLATES, LicenseTemplate
from salesmill.operators.skew import lookup_join
from salesmill.sources.scratch import materialize

# Matches an alphanumeric token in text that has not been lowercased.
_MIXED_CASE_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Verification encodes each word as a single code point below the surrogate range.
_MAX_TEMPLATE_WORDS = 0xD7FF


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the template ``matches``, ordered by position, for each row.

    Words are runs of digits, ASCII letters of either case and non-ASCII characters. Each match has
    ``start`` and exclusive ``end`` word offsets, the ``template`` index, its ``label`` and a
    ``similarity`` of 1 - word edit distance / max(span length, template length). A passage is only
    detected if it shares a k-gram with the template, and its most similar span is reported.
    Diagonals up to ``max_drift`` apart are merged, except for exact templates, where each occurrence
    is a separate match. A template with fewer than ``k`` words is treated as a single k-gram.

    Null or empty text has no words and no matches. Duplicate rows get the same matches.
    Long texts are not truncated, empty input returns no rows, and other columns are ignored.
    """
    lengths = [
        len(re.findall(_MIXED_CASE_TOKEN_PATTERN, template.text))
        for template in templates
    ]
    if not lengths or not 0 < min(lengths) <= max(lengths) <= _MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Give at least one template, each of 1 to {_MAX_TEMPLATE_WORDS} words."
        )
    template_tokens = _tokenize_templates(docs.sparkSession, templates, k, max_drift)
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    kgrams = _document_kgrams(
        texts.select("key", _words(col("text"))),
        sorted({min(length, k) for length in lengths}),
    )
    hits = lookup_join(kgrams, _template_kgrams(template_tokens, k), ["gram"], "key")
    bands = materialize(
        _filter_candidate_bands(
            lookup_join(
                _merge_diagonals(_count_diagonal_votes(hits)),
                template_tokens.drop("drift"),
                ["template"],
                "key",
            )
        )
    )
    is_exact = col("min_similarity") == 1
    passages = lookup_join(
        _extract_passages(bands.filter(~is_exact), texts),
        template_tokens,
        ["template"],
        "key",
    )
    max_span_length = max(
        math.ceil(n / max(t.min_similarity, 1 / n)) for n, t in zip(lengths, templates)
    )
    spans = _find_exact_matches(bands.filter(is_exact)).unionByName(
        _suppress_overlapping_spans(_align_passages(passages), max_span_length)
    )
    match = struct("start", "end", "template", "label", "similarity")
    doc_matches = spans.groupBy("key").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    word_counts = texts.select(
        "key", count_matches(col("text"), _MIXED_CASE_TOKEN_PATTERN).alias("n_words")
    )
    return word_counts.join(doc_matches, "key", "left").select(
        "key.doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _words(text: Column) -> Column:
    return extract_matches(ascii_lower(text), ALNUM_TOKEN_PATTERN).alias("words")


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int, max_drift: int
) -> DataFrame:
    """Return each ``template`` with its ``words``, k-gram ``width`` and maximum ``drift`` between diagonals."""
    labels, texts, similarities = zip(*templates)
    template_array = arrays_zip(
        lit(list(labels)).alias("label"),
        lit(list(texts)).alias("text"),
        lit([float(similarity) for similarity in similarities]).alias("min_similarity"),
    )
    rows = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "row")
    )
    tokenized = rows.select(
        "template", "row.label", "row.min_similarity", _words(col("row.text"))
    )
    allowed_edits = floor(F.size("words") * (1 - col("min_similarity")))
    limits = {
        "width": least(F.size("words"), lit(k)),
        "drift": least(allowed_edits, lit(max_drift)),
    }
    return materialize(tokenized.withColumns(limits))


def _template_kgrams(template_tokens: DataFrame, k: int) -> DataFrame:
    offset = explode(sequence(lit(0), F.size("words") - col("width"))).alias("offset")
    kgram_hash = xxhash64(
        *(when(col("width") > i, col("words")[col("offset") + i]) for i in range(k))
    )
    return template_tokens.select("*", offset).select(
        kgram_hash.alias("gram"), "template", "offset", "width", "drift"
    )


def _document_kgrams(doc_tokens: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the k-gram hash (``gram``) for each ``position`` and width that fits, with its words in ``ahead``."""
    field_names = [f"word{i}" for i in range(max(widths))]
    shifted = (
        F.slice("words", i + 1, F.size("words")).alias(name)
        for i, name in enumerate(field_names)
    )
    windows = doc_tokens.select(
        "key", posexplode(arrays_zip(*shifted)).alias("position", "run")
    )
    lookahead = [col("run")[name] for name in field_names]
    hashes = (
        when(lookahead[width - 1].isNotNull(), xxhash64(*lookahead[:width]))
        for width in widths
    )
    kgrams = windows.select(
        "key", "position", "run", explode(array(*hashes)).alias("gram")
    )
    return kgrams.select("key", "position", "gram", array(*lookahead).alias("ahead"))


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Collect the ``votes`` for each diagonal. Their count is bounded by the template's k-gram count."""
    diagonal = (col("position") - col("offset")).alias("diagonal")
    vote = struct(diagonal, "offset", F.slice("ahead", 1, col("width")).alias("seen"))
    return hits.groupBy("key", "template", "drift", diagonal).agg(
        collect_set(vote).alias("votes")
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge consecutive diagonals at most ``drift`` apart into bands and combine their ``votes``."""
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(window) > col("drift")
    banded = diagonals.withColumn("opens", is_band_start).withColumn(
        "band", count_if("opens").over(window)
    )
    return banded.groupBy("key", "template", "band").agg(
        flatten(collect_list("votes")).alias("votes")
    )


def _filter_candidate_bands(bands: DataFrame) -> DataFrame:
    """Keep bands with enough votes for a match, assuming each edit invalidates up to ``width`` k-grams."""
    size, width = F.size("words"), col("width")
    max_lost_votes = ceil(width * size * (1 - col("min_similarity")))
    return bands.filter(F.size("votes") >= size - width + 1 - max_lost_votes)


def _find_exact_matches(bands: DataFrame) -> DataFrame:
    """Return the spans of complete diagonals, comparing their words to the template to rule out hash collisions."""
    words_match = forall(
        "votes",
        lambda vote: vote["seen"] == F.slice("words", vote["offset"] + 1, col("width")),
    )
    start = col("votes")[0]["diagonal"]
    span = (
        start.alias("start"),
        (start + F.size("words")).alias("end"),
        lit(1.0).alias("similarity"),
    )
    return bands.filter(words_match).select("key", "template", "label", *span)


def _max_edits(similarity: Column) -> Column:
    """Return the maximum edit distance for ``similarity``, clamped to at least 1 / template size (one shared word)."""
    size = F.size("words")
    return ceil(size / greatest(similarity, 1 / size) - size).cast("int")


def _extract_passages(bands: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract a ``passage``, starting at word offset ``first``, that covers any match on each ``diagonal``."""
    max_edits = _max_edits(col("min_similarity"))
    diagonal = col("diagonal")
    start = greatest(diagonal - max_edits, lit(0))
    end = diagonal + F.size("words") + max_edits
    passage_range = struct(
        "template", diagonal, start.alias("first"), (end - start).alias("length")
    )
    diagonals = bands.withColumn("diagonal", explode(array_distinct("votes.diagonal")))
    doc_ranges = materialize(
        diagonals.groupBy("key").agg(collect_list(passage_range).alias("places"))
    )

    def slice_passages(words: Column) -> Column:
        return transform(
            "places",
            lambda r: r.withField(
                "passage", F.slice(words, r["first"] + 1, r["length"])
            ),
        )

    return lookup_join(texts, doc_ranges, ["key"], "key").select(
        "key", inline(let(_words(col("text")), slice_passages))
    )


def _align_passages(passages: DataFrame) -> DataFrame:
    """Return each passage's most similar span if it meets ``min_similarity``, breaking ties by shortest, then earliest.

    The search starts from the full-length template span on the diagonal. Shifting either endpoint by one
    word costs an edit, so closer copies need fewer candidate spans to be evaluated.
    """
    words, size = col("words"), F.size("words")
    anchor = col("diagonal") - col("first")

    def encode_words(tokens: Column) -> Column:
        codes = transform(tokens, lambda word: array_position(words, word))
        return decode(
            unhex(array_join(transform(codes, lambda c: lpad(F.hex(c), 4, "0")), "")),
            "UTF-16BE",
        )

    def score_span(start: Column, end: Column) -> Column:
        start = greatest(start, lit(0))
        end = least(end, F.size("passage"))
        max_length = greatest(end - start, size)
        distance = levenshtein(
            col("written").substr(start + 1, end - start), col("expected")
        )
        return _span_sort_key(
            (max_length - distance) / max_length,
            col("first") + start,
            col("first") + end,
        )

    def find_best_span(max_edits: Column) -> Column:
        def find_best_at_shift(shift: Column) -> Column:
            ends = sequence(
                anchor + size - max_edits + F.abs(shift),
                anchor + size + max_edits - F.abs(shift),
            )
            return array_max(
                transform(ends, lambda end: score_span(anchor + shift, end))
            )

        return array_max(transform(sequence(-max_edits, max_edits), find_best_at_shift))

    n_shared_words = F.size(
        F.filter(words, lambda word: array_contains("passage", word))
    )
    encoded = struct(
        encode_words(col("passage")).alias("written"),
        encode_words(words).alias("expected"),
    )
    best_span = let(
        _max_edits(
            greatest(score_span(anchor, anchor + size)["similarity"], "min_similarity")
        ),
        find_best_span,
    )
    # The inline() generators stop Spark from re-evaluating these expressions at every reference.
    candidates = passages.filter(n_shared_words >= floor(size * col("min_similarity")))
    aligned = candidates.select("*", inline(array(encoded))).select(
        "*", inline(array(best_span))
    )
    span = (
        (-col("earliness")).alias("start"),
        (-col("earliness") - col("brevity")).alias("end"),
        "similarity",
    )
    return aligned.filter(col("similarity") >= col("min_similarity")).select(
        "key", "template", "label", *span
    )


def _span_sort_key(similarity: Column, start: Column, end: Column) -> Column:
    """Build a sort key that is greater for more similar, then shorter, then earlier spans."""
    return struct(
        similarity.alias("similarity"),
        (start - end).alias("brevity"),
        (-start).alias("earliness"),
    )


def _suppress_overlapping_spans(spans: DataFrame, max_span_length: int) -> DataFrame:
    """Deduplicate spans found on multiple diagonals, dropping any more than half covered by a higher-ranked span."""
    start, end = col("start"), col("end")
    sort_key = _span_sort_key(col("similarity"), start, end)
    window = (
        Window.partitionBy("key", "template")
        .orderBy("start")
        .rangeBetween(-max_span_length, max_span_length)
    )

    def is_suppressed_by(other: Column) -> Column:
        overlap = least(end, other["end"]) - greatest(start, other["start"])
        return (other["merit"] > sort_key) & (2 * overlap > end - start)

    nearby_spans = collect_list(struct(start, end, sort_key.alias("merit"))).over(
        window
    )
    return (
        spans.distinct()
        .withColumn("rivals", nearby_spans)
        .filter(~exists("rivals", is_suppressed_by))
        .drop("rivals")
    )
