"""An exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., ICDE 2017).

The global shingle ordering is range-partitioned into fragments of equal volume, which splits every set
into segments. The overlap of two sets is counted per fragment and then summed per pair.

Candidate pairs come only from lossless filters: a prefix filter (a common shingle among the rarest of both
sets), a positional filter (enough shingles after it) and a signature distance filter. Exact duplicates share
one set. Near duplicates are first linked to the most typical member of their cluster, and sets that are
already connected are not compared again, so finding components is linear in the cluster size.
"""

from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    shiftright,
    size,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

from salesmill.llm.documents import row_key, join_on_row_key, text_or_empty
from salesmill.llm.shingles import SIGNATURE_WORDS, build_ordered_shingle_sets
from salesmill.operators.graph import connected_components
from salesmill.operators.skew import lookup_join, salted_join
from salesmill.sources.scratch import materialize, store


class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace with ASCII letters lowercased, and shingles are compared by hash.
    A text shorter than ``width`` words is one shingle. A null text, or one without words, has an empty set and no
    links, even to its duplicates. Repeated rows count as exact duplicates, and the threshold is inclusive.
    Long texts are processed in full, empty input returns no rows, and other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        n_fragments: int = 8,
        block_bytes: int | None = None,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._fragments = n_fragments
        digest = substring(unhex(sha2(text_or_empty(), 256)), 1, 16)
        texts = docs.select(
            row_key(), digest.alias("digest"), text_or_empty().alias("text")
        )
        self._rows = store(
            texts.select("key", "digest", (octet_length("text") + 1).alias("bytes"))
        )
        self._texts = store(
            self._rows.groupBy("digest").agg(
                F.min("key.doc_id").alias("first_id"),
                count("*").alias("copies"),
                F.max("bytes").alias("bytes"),
            )
        )
        duplicates = self._texts.filter(col("copies") > 1).select("digest", "first_id")
        is_first = col("first_id").isNull() | (col("key.doc_id") == col("first_id"))
        deduplicated = lookup_join(texts, duplicates, ["digest"], "key", "left").filter(
            is_first
        )
        text_bytes = self._texts.select(F.sum("bytes")).first()[0] or 0
        shingle_sets = build_ordered_shingle_sets(
            deduplicated, text_bytes, width, self._threshold, block_bytes
        )
        self._sets = store(
            shingle_sets.withColumn("node", monotonically_increasing_id())
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

        ``is_first`` flags the document with that id, and ``key`` is the row's ``row_key``. Null ids
        sort last, so ``component_id`` is null only if every id in the component is null.
        """
        roots = self._components()
        texts = self._nodes.join(roots, "node", "left")
        sort_key = struct(col("first_id").isNull(), "first_id", "digest")
        leaders = (
            texts.filter(col("root").isNotNull())
            .groupBy("root")
            .agg(F.min(sort_key).alias("leader"))
        )
        node_leaders = salted_join(roots, leaders, ["root"], "node")
        leader = coalesce("leader", sort_key)
        leader_cols = leader["first_id"].alias("leader_id"), (
            leader["digest"] == col("digest")
        ).alias("leads")
        per_text = self._nodes.join(node_leaders, "node", "left").select(
            "digest", "size", *leader_cols
        )
        doc_id = col("key.doc_id")
        is_empty = col("size") == 0
        return salted_join(self._rows, per_text, ["digest"], "key").select(
            doc_id,
            col("size").alias("n_shingles"),
            when(is_empty, doc_id).otherwise(col("leader_id")).alias("component_id"),
            (is_empty | (col("leads") & doc_id.eqNullSafe(col("leader_id")))).alias(
                "is_first"
            ),
            "key",
        )

    def links(self) -> DataFrame:
        """Return all links between distinct texts: ``doc_id``, ``other_id`` (each text's smallest id) and ``jaccard``.

        Unlike ``classes``, both the cost and the output are quadratic in the size of a near-duplicate cluster.
        """
        ids = self._nodes.select("node", "first_id")
        links_with_ids = self._links.join(ids, "node").join(
            _with_other_prefix(ids), "other_node"
        )
        doc_id = col("first_id")
        other_id = col("other_first_id")
        sorted_ids = array_sort(array(doc_id, other_id))
        return links_with_ids.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
        )

    def membership(self) -> DataFrame:
        """Map each row's ``doc_id`` to the ``first_id`` that represents its text in ``links``."""
        return salted_join(
            self._rows, self._texts.select("digest", "first_id"), ["digest"], "key"
        ).select("key.doc_id", "first_id")

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it links to, including duplicates.

        Exact duplicates are counted without generating pairs. Otherwise the cost is the same as for ``links``.
        """
        texts = self._nodes.join(self._texts.select("digest", "copies"), "digest")
        symmetric_links = self._links.select("node", "other_node").union(
            self._links.select("other_node", "node")
        )
        weighted_links = salted_join(
            symmetric_links,
            _with_other_prefix(texts.select("node", "copies")),
            ["other_node"],
            "node",
        )
        neighbor_counts = weighted_links.groupBy("node").agg(
            F.sum("other_copies").alias("partners")
        )
        n_links = when(
            col("size") > 0, col("copies") - 1 + coalesce("partners", lit(0))
        ).otherwise(0)
        per_text = texts.join(neighbor_counts, "node", "left").select(
            "digest", n_links.alias("n_links")
        )
        return salted_join(self._rows, per_text, ["digest"], "key").select(
            "key.doc_id", "n_links"
        )

    @cached_property
    def _links(self) -> DataFrame:
        return materialize(
            self._verified(
                self._pairs_with_smaller(self._postings, self._postings, lit(True))
            )
        )

    @cached_property
    def _nodes(self) -> DataFrame:
        return store(
            self._sets.join(self._texts, "digest").select(
                "digest", "node", "size", "first_id"
            )
        )

    @cached_property
    def _linkable(self) -> DataFrame:
        return self._sets.filter(col("prefix") > 0)

    @cached_property
    def _postings(self) -> DataFrame:
        """Inverted index with a row per prefix ``shingle``; ``left`` counts the set's shingles from that position on."""
        prefixes = self._linkable.select(
            "node",
            "size",
            "typicality",
            "signature",
            size("shared").alias("n_shared"),
            F.slice("shared", 1, col("prefix")).alias("rarest"),
        )
        postings = prefixes.select("*", posexplode("rarest").alias("place", "shingle"))
        return store(
            postings.withColumn("left", col("n_shared") - col("place")).drop(
                "rarest", "place"
            )
        )

    @cached_property
    def _segments(self) -> DataFrame:
        """The segment of each set in each ``fragment``. The choice of pivots affects only load balancing."""
        shingles = self._linkable.select(explode("shared").alias("shingle"))
        quantiles = [i / self._fragments for i in range(1, self._fragments)]
        pivots = (
            sorted(
                {
                    int(pivot)
                    for pivot in shingles.approxQuantile("shingle", quantiles, 0.01)
                }
            )
            if quantiles
            else []
        )
        bounds = [0, *pivots, 2**63]
        segment_exprs = [
            expr(f"filter(shared, s -> s BETWEEN {low}L AND {end - 1}L)")
            for low, end in zip(bounds, bounds[1:])
        ]
        segments = self._linkable.select(
            "node",
            "size",
            posexplode(array(*segment_exprs)).alias("fragment", "segment"),
        )
        return segments.filter(size("segment") > 0)

    def _components(self) -> DataFrame:
        """Return the component ``root`` of every linked ``node``, including the roots themselves."""
        pruned_postings = self._postings.drop("signature")
        hub = F.max(struct("typicality", "node", "size", "left")).alias("hub")
        hubs = (
            pruned_postings.groupBy("shingle")
            .agg(hub, count("*").alias("sets"))
            .filter(col("sets") > 1)
        )
        hub_pairs = self._pairs(
            pruned_postings,
            hubs.select("shingle", "hub.*"),
            col("node") != col("other_node"),
        )
        initial_components = connected_components(
            self._verified(hub_pairs).select("node", "other_node")
        )

        def with_root(postings: DataFrame) -> DataFrame:
            return postings.join(initial_components, "node", "left").withColumn(
                "root", coalesce("root", "node")
            )

        # Any link that is still missing has an endpoint outside the largest component for its shingle.
        component_sizes = with_root(self._postings).groupBy("shingle", "root").count()
        shingle_stats = component_sizes.groupBy("shingle").agg(
            max_by("root", "count").alias("main"), count("*").alias("n")
        )
        multi_component_shingles = materialize(
            shingle_stats.filter(col("n") > 1).drop("n")
        )
        unresolved = materialize(
            with_root(
                salted_join(
                    self._postings, multi_component_shingles, ["shingle"], "node"
                )
            )
        )
        in_largest = unresolved.filter("root = main")
        outside_largest = unresolved.filter("root != main")
        roots_differ = col("root") != col("other_root")
        remaining_pairs = self._pairs_with_smaller(
            unresolved, outside_largest, roots_differ
        )
        remaining_pairs = remaining_pairs.union(
            self._pairs_with_smaller(outside_largest, in_largest, roots_differ)
        ).distinct()
        roots = connected_components(
            initial_components.union(
                self._verified(remaining_pairs).select("node", "other_node")
            )
        )
        return roots.union(roots.select("root", "root").distinct())

    def _pairs_with_smaller(
        self, postings: DataFrame, other_postings: DataFrame, condition: Column
    ) -> DataFrame:
        """Return the candidate ``_pairs`` in which the other set is the smaller one.

        The smaller set must have enough shingles remaining to link to a set of its own size. Texts that
        share a template but are not near duplicates fail this check, so they are pruned before the join.

        Each posting is first joined to the distinct set sizes for its shingle, then only to sets whose size
        passes the positional filter. This avoids joining texts just outside a large cluster to its members.
        """
        n_remaining = col("left").cast("long")
        threshold = self._threshold
        index_postings = other_postings.filter(
            n_remaining * threshold.denominator
            >= (2 * col("size") - n_remaining) * threshold.numerator
        )
        is_larger = expr("size > other_size OR size = other_size AND node > other_node")
        sizes = index_postings.groupBy("shingle", col("size").alias("other_size")).agg(
            F.max("left").alias("most_left")
        )
        is_feasible = (col("size") >= col("other_size")) & self._is_enough(
            least("left", "most_left")
        )
        probe_postings = (
            salted_join(postings, sizes, ["shingle"], "node")
            .filter(is_feasible)
            .drop("most_left")
        )
        return self._pairs(
            materialize(probe_postings), index_postings, condition & is_larger
        )

    def _pairs(
        self, postings: DataFrame, other_postings: DataFrame, condition: Column
    ) -> DataFrame:
        """Return candidate pairs that share a shingle, satisfy ``condition`` and may still reach the threshold.

        If ``postings`` has an ``other_size`` column, it is added to the join key.
        """
        max_overlap = least("left", "other_left")
        if "signature" in postings.columns:
            xor_words = (
                col("signature")[i].bitwiseXOR(col("other_signature")[i])
                for i in range(SIGNATURE_WORDS)
            )
            hamming_distance = sum(map(bit_count, xor_words))
            max_overlap = least(
                max_overlap,
                shiftright(
                    col("n_shared") + col("other_n_shared") - hamming_distance, 1
                ),
            )
        join_keys = [
            name for name in ("shingle", "other_size") if name in postings.columns
        ]
        joined = salted_join(
            postings, _with_other_prefix(other_postings, "shingle"), join_keys, "node"
        )
        return materialize(
            joined.filter(condition & self._is_enough(max_overlap))
            .select("node", "other_node")
            .distinct()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps of each candidate pair and keep the pairs that meet the threshold."""
        left_segments = candidates.join(self._segments, "node")
        segment_pairs = salted_join(
            left_segments,
            _with_other_prefix(self._segments, "fragment"),
            ["other_node", "fragment"],
            "node",
        )
        partial_overlap = size(array_intersect("segment", "other_segment"))
        overlaps = segment_pairs.groupBy(
            "node", "other_node", "size", "other_size"
        ).agg(F.sum(partial_overlap).alias("overlap"))
        jaccard = col("overlap") / (col("size") + col("other_size") - col("overlap"))
        return overlaps.filter(self._is_enough(col("overlap"))).select(
            "node", "other_node", jaccard.alias("jaccard")
        )

    def _is_enough(self, overlap: Column) -> Column:
        union_size = col("size") + col("other_size") - overlap
        return (
            overlap.cast("long") * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``JaccardJoin`` component, deduplicating repeated rows.

    Documents without words are never considered near duplicates and are kept.
    """
    keys_to_keep = (
        JaccardJoin(docs, width, threshold)
        .classes()
        .filter("is_first")
        .select("key")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(to_json(col("doc").dropFields("text")))
    )
    return (
        join_on_row_key(docs, keys_to_keep)
        .withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
        .select("doc.*")
    )


def _with_other_prefix(df: DataFrame, *exclude_cols: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude_cols else f"other_{name}" for name in df.columns)
    )
