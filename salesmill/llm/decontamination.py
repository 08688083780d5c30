"""Benchmark decontamination: find and remove passages of training documents that overlap a benchmark.

Each partition is split into shards of a few megabytes. An FM-index is built per shard and searched for all
benchmark n-grams. The search needs no shuffle, so duplicates and frequent passages cause no skew.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from salesmill.llm.documents import pack_row, unpack_rows, text_or_empty
from salesmill.llm.expressions import total_span_length
from salesmill.llm.fm_index import FMIndex
from salesmill.llm.words import (
    ALNUM_TOKEN_BYTES,
    SPANS_TYPE,
    WordWindows,
    TokenizedTexts,
    split_batches,
    lengths_to_offsets,
    get_texts,
)
from salesmill.operators.skew import lookup_join
from salesmill.sources.scratch import materialize, store

SHARD_BYTES = 2 * 2**20
BENCHMARK_BLOCK_BYTES = 8 * 2**20

_END_OF_TEXT, _FIRST_WORD = 1, 2
_HIT_COLUMNS = ("spans", "item_ids")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Remove every n-gram of ``window`` words that also occurs in a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. An item shorter
    than ``window`` is a single n-gram; one without words matches nothing. Returns ``docs`` with the cleaned
    ``text``, the original word count ``n_words``, the removed word count ``n_hit``, the merged ``hit_spans``
    as word offsets, and the matched ``item_ids`` as sorted strings.

    The benchmark's size is computed eagerly, and it is broadcast in blocks of about ``benchmark_block_bytes``.
    Each additional block costs another scan of the documents, from which only the hits are stored.

    A null text has no words and stays null. Items that share an id are listed once, and matches of an item
    with a null id are removed but not listed. Duplicate rows get the same result regardless of their ids.
    Long texts are processed in full, empty input returns no rows, and other columns pass through
    unless an output column has the same name.
    """
    result_schema = StructType.fromDDL(
        f"n_words long, spans {SPANS_TYPE}, item_ids array<string>, rest binary"
    )
    empty_hits = (
        array().cast(result_schema[name].dataType).alias(name) for name in _HIT_COLUMNS
    )
    packed_df = docs.select(pack_row(), *empty_hits)
    schema = StructType([packed_df.schema["doc"], *result_schema])

    def search(df: DataFrame, broadcast_items: Broadcast) -> DataFrame:
        return df.mapInArrow(
            partial(_search_shards, broadcast_items, window, shard_bytes), schema
        )

    *earlier_blocks, last_block = _split_benchmark(benchmark, benchmark_block_bytes)
    return unpack_rows(
        search(
            (
                _with_hits(packed_df, earlier_blocks, search)
                if earlier_blocks
                else packed_df
            ),
            _broadcast_as_arrow(last_block),
        ),
        text=coalesce(col("rest").cast("string"), "doc.text"),
        n_words=col("n_words"),
        n_hit=total_span_length(col("spans")),
        hit_spans=col("spans"),
        item_ids=sort_array(array_compact("item_ids")),
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items.select(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    block = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return [items.filter(block == block_id) for block_id in range(n_blocks)]


def _broadcast_as_arrow(block: DataFrame) -> Broadcast:
    return block.sparkSession.sparkContext.broadcast(block.toArrow())


def _with_hits(
    df: DataFrame,
    blocks: list[DataFrame],
    search: Callable[[DataFrame, Broadcast], DataFrame],
) -> DataFrame:
    """Add the spans and item ids matched by ``blocks`` to ``df``. Hits are deduplicated by text hash before joining."""
    digest = unhex(sha2(text_or_empty("doc.text"), 256)).alias("digest")
    hit_dfs = []
    for broadcast_items in map(_broadcast_as_arrow, blocks):
        hit_dfs.append(
            store(
                search(df, broadcast_items)
                .filter(size("spans") > 0)
                .select(digest, *_HIT_COLUMNS)
            )
        )
        broadcast_items.destroy()
    agg_exprs = (
        array_distinct(flatten(collect_set(sort_array(name)))).alias(name)
        for name in _HIT_COLUMNS
    )
    hits_by_digest = materialize(
        reduce(DataFrame.union, hit_dfs).groupBy("digest").agg(*agg_exprs)
    )
    joined = lookup_join(
        df.select("doc", digest), hits_by_digest, ["digest"], "doc.doc_id", "left"
    )
    return joined.select(
        "doc", *(coalesce(name, array()).alias(name) for name in _HIT_COLUMNS)
    )


def _search_shards(
    broadcast_items: Broadcast,
    window: int,
    shard_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search each shard for a block of benchmark items and merge the hits into the existing spans and item ids."""
    item_ids = broadcast_items.value["item_id"].to_pylist()
    item_words = TokenizedTexts(
        broadcast_items.value["text"], ALNUM_TOKEN_BYTES, lower=True
    )
    ngrams = item_words.windows(window, short_texts=True)
    for shard in split_batches(batches, shard_bytes):
        words = TokenizedTexts(get_texts(shard), ALNUM_TOKEN_BYTES, lower=True)
        hits, items_by_text = _find_occurrences(words, item_words, ngrams)
        matched_ids = shard["item_ids"].to_pylist()
        for text_idx, item_indices in items_by_text.items():
            matched_ids[text_idx] = list(
                {
                    *matched_ids[text_idx],
                    *(item_ids[item_idx] for item_idx in item_indices),
                }
            )
        existing_spans = shard["spans"].flatten()
        offsets = np.repeat(
            words.bounds[:-1], shard["spans"].value_lengths().to_numpy()
        )
        spans, cleaned_texts = words.without(
            np.concatenate(
                [hits.first, offsets + existing_spans.field("start").to_numpy()]
            ),
            np.concatenate(
                [
                    hits.first + hits.length,
                    offsets + existing_spans.field("end").to_numpy(),
                ]
            ),
        )
        id_array = pa.array(matched_ids, pa.list_(pa.string()))
        yield pa.record_batch(
            {
                "doc": shard["doc"],
                "n_words": words.counts,
                "spans": spans,
                "item_ids": id_array,
                "rest": cleaned_texts,
            }
        )


def _find_occurrences(
    words: TokenizedTexts, item_words: TokenizedTexts, ngrams: WordWindows
) -> tuple[WordWindows, dict[int, set[int]]]:
    """Index a shard's ``words`` and return the occurrences of ``ngrams`` and the items matched in each text."""
    index = FMIndex(
        np.insert(words.symbols + _FIRST_WORD, words.bounds[1:], _END_OF_TEXT)
    )
    shard_symbols = (
        pc.index_in(item_words.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()[item_words.symbols]
    )
    oov_prefix_sums = lengths_to_offsets(shard_symbols < 0)
    in_vocab = np.flatnonzero(
        oov_prefix_sums[ngrams.first + ngrams.length] == oov_prefix_sums[ngrams.first]
    )
    rows, counts = index.search(
        shard_symbols + _FIRST_WORD, ngrams.first[in_vocab], ngrams.length[in_vocab]
    )

    # Identical n-grams have the same index rows and length, so deduplicate to locate each only once.
    matched = in_vocab[counts > 0]
    results = np.stack([rows, counts, ngrams.length[in_vocab]], axis=1)[counts > 0]
    unique_results, inverse = np.unique(results, axis=0, return_inverse=True)
    rows, counts, lengths = unique_results.T
    positions = index.locate(rows, counts)
    ngram_indices = np.repeat(np.arange(len(unique_results)), counts)
    text_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )

    items_by_ngram = defaultdict(set)
    items_by_text = defaultdict(set)
    for ngram_idx, item_idx in zip(
        inverse.ravel().tolist(), ngrams.text[matched].tolist()
    ):
        items_by_ngram[ngram_idx].add(item_idx)
    for text_idx, ngram_idx in set(zip(text_indices.tolist(), ngram_indices.tolist())):
        items_by_text[text_idx] |= items_by_ngram[ngram_idx]
    return (
        WordWindows(text_indices, positions - text_indices, lengths[ngram_indices]),
        items_by_text,
    )
