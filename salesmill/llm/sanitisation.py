"""Redaction of personal identifiers (PII) and terms that disclose them, using only built-in Spark functions.

This follows the C-sanitised model of Sánchez and Batet (2016). An entity mentioned in a fraction ``p``
of all documents has information content ``-log p``. The amount a term discloses is its pointwise
mutual information (PMI) with the entity, estimated from document-level co-occurrence at any distance.
A name that only occurs with one address discloses it fully, while a common word discloses nothing.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    length,
    lit,
    log,
    lower,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from salesmill.llm.documents import pack_row, row_key, unpack_rows, text_or_empty
from salesmill.llm.expressions import let, extract_matches, prefix_scan, sorted_contains
from salesmill.llm.identifiers import (
    IDENTIFIER_TYPES,
    TERM_CHARACTER,
    transform_matches,
    may_have_identifiers,
    find_mentions,
)
from salesmill.operators.skew import salted_join
from salesmill.sources.scratch import materialize

REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = f"{TERM_CHARACTER}+"
# Tie-breaker for spans with the same start: terms sort after all identifiers and protected phrases.
_TERM_RANK = len(IDENTIFIER_TYPES) + 1
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, replacement: string>>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings that control when a term discloses an entity and how the term is generalised."""

    # Maximum fraction of an entity's information content that a term may disclose.
    max_disclosure: float = 0.8
    # Minimum number of distinct texts in which a term must co-occur with an entity.
    # With 1, a single mention is enough to redact the rare terms in that text.
    min_texts: int = 1
    # A term is generalised to a prefix of this length followed by an asterisk.
    stem_length: int = 3
    # Entities to protect besides the identifiers, such as names or diagnoses. A match has the kind ``protected``.
    protected_phrases: tuple[str, ...] = ()


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``docs`` with sanitised ``text`` and the ``spans`` that were replaced in the original.

    Email addresses, IP addresses, card and phone numbers and the policy's ``protected_phrases`` are
    replaced with a placeholder for their kind, such as ``[EMAIL]``. A term that exceeds the disclosure
    threshold for one of them is replaced throughout that document, with its stem if that is safe and
    with ``[REMOVED]`` otherwise. Terms are case-insensitive runs of letters and digits. Documents with
    no mentions or with null text are unchanged.

    Each span has a ``start`` and exclusive ``end`` in code points, a ``kind`` (``term`` for terms) and a
    ``replacement``. Spans are ordered by start and then kind. Identifiers of different kinds may
    overlap; all are listed, but only the first one's replacement appears in the text.

    Duplicate texts and rows count towards all frequencies, but only once towards ``min_texts``.
    Long texts are not truncated, empty input returns no rows, and other columns pass through
    unless an output column has the same name.
    """
    rows = docs.select(row_key(), pack_row())
    text = text_or_empty("doc.text")
    is_candidate = may_have_identifiers(text, policy.protected_phrases)
    candidates = rows.filter(is_candidate)
    entity_docs = materialize(
        _documents_with_mentions(candidates.select("key", text.alias("text")), policy)
    )
    disclosing_forms = _find_disclosing_forms(
        entity_docs, rows.select(text.alias("text")), policy
    )
    forms_to_redact = disclosing_forms.groupBy("key").agg(
        sort_array(collect_set("form")).alias("hidden")
    )
    # Wrap the spans in a generator (explode) so Spark does not recompute them for each reference.
    spans = explode(array(_redaction_spans(text, col("hidden"), policy))).alias("spans")
    with_spans = candidates.join(forms_to_redact, "key", "left").select("doc", spans)
    redacted = unpack_rows(
        with_spans, text=_replace_spans(text, col("spans")), spans=col("spans")
    )
    return redacted.union(
        unpack_rows(rows.filter(~is_candidate), spans=array().cast(_SPANS_TYPE))
    )


def _extract_terms(text: Column) -> Column:
    return transform(extract_matches(text, _TERM_PATTERN), lambda term: lower(term))


def _stem(term: Column, policy: DisclosurePolicy) -> Column:
    return concat(substring(term, 1, policy.stem_length), lit("*"))


def _terms_and_stems(terms: Column, policy: DisclosurePolicy) -> Column:
    """Return the distinct terms and their stems, collectively called *forms*."""

    def append_stems(distinct_terms: Column) -> Column:
        return concat(
            distinct_terms,
            array_distinct(transform(distinct_terms, lambda term: _stem(term, policy))),
        )

    return let(array_distinct(terms), append_stems)


def _documents_with_mentions(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the ``entities``, ``forms`` and row count (``rows``) of each document that mentions an entity.

    Entities are hashed so that complete identifiers are not stored in intermediate results.
    """
    entity_hashes = transform(
        find_mentions(col("text"), policy.protected_phrases),
        lambda mention: xxhash64(mention["entity"]),
    )
    entity_docs = texts.withColumn(
        "entities", explode(array(array_distinct(entity_hashes)))
    ).filter(size("entities") > 0)
    forms = _terms_and_stems(_extract_terms(col("text")), policy).alias("forms")
    return (
        entity_docs.select("key", "entities", forms)
        .groupBy("key", "entities", "forms")
        .agg(count("*").alias("rows"))
    )


def _entity_frequencies(entity_docs: DataFrame) -> DataFrame:
    """Return one row per document and ``entity``, with the entity's document frequency in ``with_entity``.

    Entities that occur in exactly the same documents are disclosed by the same forms, so they are
    deduplicated to one representative. A list of addresses that occur nowhere else is therefore
    joined to its terms once rather than once per address.
    """
    mentions = entity_docs.select("key", "rows", explode("entities").alias("entity"))
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(seed), "key")) for seed in range(2))
    ).alias("documents")
    entity_counts = mentions.groupBy("entity").agg(
        F.sum("rows").alias("with_entity"), fingerprint
    )
    representatives = (
        entity_counts.groupBy("with_entity", "documents")
        .agg(F.min("entity").alias("entity"))
        .drop("documents")
    )
    return salted_join(mentions.drop("rows"), representatives, ["entity"], "key")


def _form_frequencies(
    entity_docs: DataFrame, texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``form`` of each document, with its document frequency across all ``texts`` in ``with_form``."""
    all_forms = texts.select(
        explode(_terms_and_stems(_extract_terms(col("text")), policy)).alias("form")
    )
    form_counts = all_forms.groupBy("form").agg(count("*").alias("with_form"))
    return salted_join(
        entity_docs.select("key", "rows", explode("forms").alias("form")),
        form_counts,
        ["form"],
        "key",
    )


def _find_disclosing_forms(
    entity_docs: DataFrame, texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return (``key``, ``form``) for forms that exceed the disclosure threshold for an entity in the same document.

    A co-occurrence count cannot exceed the entity's own frequency. Pairs that are safe even at this
    upper bound are pruned before counting, which skips common words without changing the result.
    """
    information_content = log(texts.count() / col("with_entity"))

    def exceeds_threshold(cooccurrence_col: str) -> Column:
        mutual_information = information_content + log(
            col(cooccurrence_col) / col("with_form")
        )
        return mutual_information > policy.max_disclosure * information_content

    all_pairs = _form_frequencies(entity_docs, texts, policy).join(
        _entity_frequencies(entity_docs), "key"
    )
    candidates = materialize(all_pairs.filter(exceeds_threshold("with_entity")))
    pair_keys = ["entity", "with_entity", "form", "with_form"]
    counts_per_text = candidates.groupBy(*pair_keys, "key.content").agg(
        F.sum("rows").alias("rows")
    )
    pair_counts = counts_per_text.groupBy(*pair_keys).agg(
        F.sum("rows").alias("together"), count("*").alias("texts")
    )
    disclosing_pairs = pair_counts.filter(
        (col("texts") >= policy.min_texts) & exceeds_threshold("together")
    ).select("entity", "form")
    return salted_join(candidates, disclosing_pairs, ["entity", "form"], "key").select(
        "key", "form"
    )


def _redaction_spans(
    text: Column, forms_to_redact: Column, policy: DisclosurePolicy
) -> Column:
    """Return spans for all identifiers and for terms in ``forms_to_redact`` that are not inside an identifier."""

    def build_span(
        start: Column, rank: Column, end: Column, kind: Column, replacement: Column
    ) -> Column:
        fields = {
            "start": start,
            "rank": rank,
            "end": end,
            "kind": kind,
            "replacement": replacement,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def build_mention_span(mention: Column) -> Column:
        placeholder = concat(lit("["), upper(mention["kind"]), lit("]"))
        return build_span(
            mention["start"],
            mention["rank"],
            mention["end"],
            mention["kind"],
            placeholder,
        )

    def build_term_span(raw_term: Column, end: Column) -> Column:
        term = lower(raw_term)
        is_stem_safe = (length(term) > policy.stem_length) & ~sorted_contains(
            forms_to_redact, _stem(term, policy)
        )
        replacement = when(is_stem_safe, _stem(raw_term, policy)).otherwise(
            REDACTION_PLACEHOLDER
        )
        span = build_span(
            end - length(raw_term), lit(_TERM_RANK), end, lit("term"), replacement
        )
        return when(sorted_contains(forms_to_redact, term), span)

    def drop_nested_terms(spans: Column, max_ends: Column) -> Column:
        filtered_spans = F.filter(
            spans,
            lambda s, i: (s["kind"] != "term")
            | (s["end"] > _previous_max_end(max_ends, i)),
        )
        return transform(filtered_spans, lambda s: s.dropFields("rank"))

    term_spans = when(
        forms_to_redact.isNotNull(),
        F.filter(
            transform_matches(text, _TERM_PATTERN, build_term_span),
            lambda s: s.isNotNull(),
        ),
    )
    mention_spans = transform(
        find_mentions(text, policy.protected_phrases), build_mention_span
    )
    sorted_spans = sort_array(concat(mention_spans, coalesce(term_spans, array())))
    return let(
        sorted_spans,
        lambda spans: let(
            _running_max_end(spans), lambda max_ends: drop_nested_terms(spans, max_ends)
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the spans' end offsets."""
    return prefix_scan(spans["end"], greatest)


def _previous_max_end(max_ends: Column, index: Column) -> Column:
    return coalesce(get(max_ends, index - 1), lit(0))


def _replace_spans(text: Column, spans: Column) -> Column:
    """Apply the replacements in ``spans`` to ``text``.

    Slices a character array because ``substring`` would rescan the text from the start for every span.
    """

    def rebuild_text(characters: Column, max_ends: Column) -> Column:
        def get_text_before(index: Column, stop: Column) -> Column:
            start = _previous_max_end(max_ends, index)
            return concat_ws("", F.slice(characters, start + 1, stop - start))

        def build_segment(span: Column, i: Column) -> Column:
            is_disjoint = span["start"] >= _previous_max_end(max_ends, i)
            return when(
                is_disjoint,
                concat(get_text_before(i, span["start"]), span["replacement"]),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            get_text_before(size(spans), size(characters)),
        )

    redacted = let(
        split(text, ""),
        lambda characters: let(
            _running_max_end(spans), lambda max_ends: rebuild_text(characters, max_ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
