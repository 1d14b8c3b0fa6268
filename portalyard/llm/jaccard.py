"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global token orderings.

Under any global token ordering, two sufficiently similar sets share at least one prefix token. Candidate pairs are
generated with tokens in ascending frequency order, pruned by prefix filters under additional independent orderings,
and only then verified against the full sets (Rong et al., 2013). Shingles are compared by their 64-bit hashes.

The following steps reduce the work without introducing false negatives:

1. Documents with identical shingle sets are deduplicated into a single *node*.
2. A node whose prefix consists entirely of shingles unique to it cannot match another node and is pruned.
3. The nodes in each prefix token's posting list are compared with a single pivot from that list. This connects a
   near-duplicate cluster of any size in linear time.
4. Nodes that are still in different connected components are compared with the rest of the posting list. Pairs within
   the same component are never generated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalyard.functions.sql import to_columns, with_column_evaluated_once
from portalyard.llm.batches import (
    arrow_type,
    map_texts,
    slice_batches,
    sanitize_text,
    with_struct_fields,
)
from portalyard.llm.findings import (
    DOCUMENT_KEY,
    MAX_ID,
    document_key,
    split_by_findings,
)
from portalyard.llm.hashing import RaggedArray, to_list_array, mix64, shingle_sets
from portalyard.operators.graph import find_component_roots
from portalyard.operators.joins import join_salted, apply_bloom_filter
from portalyard.operators.ordering import last_per_key
from portalyard.sources.inputs import repartition_small_scan
from portalyard.sources.scratch import materialize, materialize_and_release

SHINGLE_WORDS = 5
THRESHOLD = 0.8
NUM_ORDERINGS = 3

# Step 2 samples just enough of the hash space to prune a node with this fraction of unique shingles.
# Nodes that the sample fails to prune affect only run time, not correctness.
_UNIQUE_SHINGLE_FRACTION = 0.45
# Rows per salt when spreading a hot token's postings or a hot node's pairs across tasks.
_SHARE = 128
# Step 3 is retried with new pivots while the remaining comparisons per posting exceed this limit.
_MAX_COMPARISONS_PER_SET = 256
_PARITY_WORDS = 8
_ORDERING_BATCH_ROWS = 256
_PAIR_KEY = ["node_a", "node_b"]


@dataclass(frozen=True)
class _SimilarityIndex:
    """Parameters and precomputed tables for the similarity join over a corpus."""

    threshold: Fraction
    orders: int
    members: DataFrame  # one row per document: given_id, doc_id, text_hash, n_shingles, digest
    sets: DataFrame  # one row per node: node, digest, document count, first document key, linkable
    nodes: DataFrame  # one row per unpruned node: node, size, shared tokens, parity bitmap, prefix_0, prefix_1, ...

    @property
    def needed(self) -> str:
        """SQL expression for the minimum token overlap that nodes ``a`` and ``b`` need to meet the threshold."""
        numerator = self.threshold.numerator
        denominator = self.threshold.numerator + self.threshold.denominator
        return (
            f"(({numerator} * (a.size + b.size) + {denominator - 1}) div {denominator})"
        )


def jaccard_groups(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    orders: int = NUM_ORDERINGS,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, component_size)`` for each row; other columns are not carried along.

    A document's set is its distinct runs of ``width`` words, with A-Z lower-cased; with fewer words, their whole
    sequence. Two documents link if their intersection is at least ``threshold`` of their union, and a text without
    words links with nothing. ``component_id`` is the least ``doc_id`` that chains of links reach, the own included.
    Rows are documents even if they share an id; a component whose ids are all null has a null id.
    """
    groups_df = _with_component_stats(_build_index(documents, width, threshold, orders))
    component_id_expr = (
        f"if(first.doc_id = {MAX_ID}, given_id, first.doc_id) AS component_id"
    )
    return groups_df.selectExpr(
        "given_id AS doc_id", "n_shingles", component_id_expr, "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    orders: int = NUM_ORDERINGS,
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each :func:`jaccard_groups` cluster, preserving all columns.

    Ties on ID are broken by text hash. Among rows with the same ID and text, an arbitrary one is kept.
    """
    groups_df = _with_component_stats(_build_index(documents, width, threshold, orders))
    keep_expr = "any(first = struct(doc_id, text_hash)) AS stays"
    flags_df = groups_df.groupBy(*DOCUMENT_KEY).agg(
        *to_columns(keep_expr, "count(*) AS n")
    )
    candidates_df, unmatched_df = split_by_findings(
        documents, materialize_and_release(flags_df.filter("n > 1 OR NOT stays"))
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY doc_id, text_hash ORDER BY doc_id) AS rank"
    )
    deduped_df = (
        candidates_df.filter("found IS NULL OR found.stays")
        .selectExpr("*", rank_expr)
        .filter("rank = 1")
    )
    return deduped_df.select("document.*").union(unmatched_df.select("document.*"))


def jaccard_pairs(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    orders: int = NUM_ORDERINGS,
) -> tuple[DataFrame, DataFrame]:
    """Find all matches behind :func:`jaccard_groups`, as edges between classes of documents with identical sets.

    Returns ``(doc_id, class_id)`` for each row with at least one word, and ``(class_a, class_b, similarity)`` for each
    edge. A class is identified by its minimum ``doc_id``. Unlike the output of :func:`jaccard_groups`, the number of
    edges grows quadratically with the size of a near-duplicate cluster.
    """
    index = _build_index(documents, width, threshold, orders)
    classes_df = index.sets.selectExpr(
        "node", "digest", "count", f"nullif(first.doc_id, {MAX_ID}) AS class_id"
    )
    membership_df = join_salted(
        index.members,
        classes_df,
        ["digest"],
        spread_by=DOCUMENT_KEY,
        key_counts=classes_df,
    )
    postings = _prefix_postings(index.nodes.withColumn("label", F.col("node")))
    edges_df = _join_pair_nodes(
        _verify(index, _find_candidate_pairs(index, postings, postings)),
        classes_df.select("node", "class_id"),
    )
    class_pairs_df = edges_df.selectExpr(
        "sort_array(array(a.class_id, b.class_id)) AS ids", "similarity"
    )
    return (
        membership_df.selectExpr("given_id AS doc_id", "class_id"),
        class_pairs_df.selectExpr(
            "ids[0] AS class_a", "ids[1] AS class_b", "similarity"
        ),
    )


def _build_index(
    documents: DataFrame, width: int, threshold: float, orders: int
) -> _SimilarityIndex:
    if not 0 < threshold <= 1 or width < 1 or orders < 2:
        raise ValueError(
            "The threshold must be above 0 and at most 1, with at least one word and two orders."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    key_cols = [F.col("doc_id").alias("given_id"), *document_key(ordered=True)]
    texts = repartition_small_scan(
        documents.select(*key_cols, sanitize_text().alias("text"))
    )
    members = materialize(_summarize_shingle_sets(texts, width))
    sets = _distinct_sets(
        members, _count_unique_shingles(texts, width, exact_threshold), exact_threshold
    )
    shingles_df = _representative_shingles(
        texts, materialize(sets.filter("linkable").select("first.*", "node")), width
    )
    return _SimilarityIndex(
        exact_threshold,
        orders,
        members,
        sets,
        _order_tokens(shingles_df, exact_threshold, orders),
    )


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _digest_to_set_id(digest: bytes) -> int:
    return int.from_bytes(digest[:8], signed=True)


def _summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace each text with its shingle count, set ``digest`` and a set ID (``holder``) truncated from the digest."""
    schema = "n_shingles bigint, digest binary, holder bigint"
    result_type = arrow_type(schema)

    def summarize_batch(batch: pa.Array) -> pa.Array:
        summaries = [
            (len(shingles), _digest(shingles))
            for shingles in shingle_sets(batch, width)
        ]
        return pa.array(
            [(size, digest, _digest_to_set_id(digest)) for size, digest in summaries],
            result_type,
        )

    return with_struct_fields(texts, map_texts(summarize_batch, schema)).drop("text")


def _count_unique_shingles(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``(holder, n_own)``, where ``n_own`` is a lower bound on the number of shingles unique to that set."""
    hash_cutoff = np.uint64(
        min(2**64 - 1, int((1 - threshold) / _UNIQUE_SHINGLE_FRACTION * 2**64))
    )

    def sample_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            samples = {
                _digest_to_set_id(_digest(s)): s[s < hash_cutoff]
                for s in shingle_sets(batch["text"], width)
            }
            set_ids = np.repeat(
                np.array(list(samples), np.int64),
                [len(sample) for sample in samples.values()],
            )
            yield pa.record_batch(
                {
                    "token": np.concatenate(list(samples.values())).view(np.int64),
                    "holder": set_ids,
                }
            )

    postings = texts.select("text").mapInArrow(
        sample_postings, "token bigint, holder bigint"
    )
    unique_df = (
        postings.groupBy("token")
        .agg(*to_columns("min(holder) AS holder", "max(holder) AS last"))
        .filter("holder = last")
    )
    return materialize_and_release(
        unique_df.groupBy("holder").agg(F.count("*").alias("n_own"))
    )


def _distinct_sets(
    members: DataFrame, own: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build the index's ``sets`` table, using the unique shingle counts in ``own`` to flag nodes that may match."""
    grouped = members.filter("n_shingles > 0").groupBy("digest", "holder", "n_shingles")
    agg_cols = to_columns(
        "min(struct(doc_id, text_hash)) AS first", "count(*) AS count"
    )
    sets_df = grouped.agg(*agg_cols).join(own, "holder", "left")
    can_match = f"{threshold.denominator} * (n_shingles - coalesce(n_own, 0)) >= {threshold.numerator} * n_shingles"
    node_id_expr = "monotonically_increasing_id() AS node"
    return materialize(
        sets_df.selectExpr(
            node_id_expr, "digest", "count", "first", f"{can_match} AS linkable"
        )
    )


def _representative_shingles(
    texts: DataFrame, representatives: DataFrame, width: int
) -> DataFrame:
    """Return ``(node, tokens)`` per representative. A Bloom filter drops nearly all other texts before the shuffle."""
    joined_df = apply_bloom_filter(texts, representatives, "text_hash").join(
        representatives, DOCUMENT_KEY
    )
    deduped_df = joined_df.select(*DOCUMENT_KEY, "node", "text").dropDuplicates(
        DOCUMENT_KEY
    )
    tokens = map_texts(
        lambda batch: to_list_array(shingle_sets(batch, width)), "array<bigint>"
    )
    return materialize_and_release(deduped_df.select("node", tokens.alias("tokens")))


def _order_tokens(sets: DataFrame, threshold: Fraction, orders: int) -> DataFrame:
    """Build the index's ``nodes`` table. Tokens unique to a node sort first in every ordering and are only counted."""
    tokens_df = sets.selectExpr(
        "node", "size(tokens) AS size", "explode(tokens) AS token"
    )
    counts_df = materialize_and_release(
        tokens_df.groupBy("token").count().filter("count > 1")
    )
    joined_df = join_salted(
        tokens_df, counts_df, ["token"], spread_by=["node"], key_counts=counts_df
    )
    shared_df = joined_df.groupBy("node", "size").agg(
        F.collect_list(F.struct("token", "count")).alias("shared")
    )
    array_cols = ["shared", "parity", *(f"prefix_{order}" for order in range(orders))]

    def build_node_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets = batch["shared"].offsets.to_numpy()
        shared, frequencies = (
            RaggedArray(arr.to_numpy(), offsets).split()
            for arr in batch["shared"].values.flatten()
        )
        rows = [
            (
                tokens,
                _parity_bitmap(tokens),
                *_prefixes(tokens, token_counts, size, threshold, orders),
            )
            for tokens, token_counts, size in zip(
                shared, frequencies, batch["size"].to_pylist()
            )
        ]
        columns = [
            batch["node"],
            batch["size"].cast(pa.int64()),
            *(to_list_array(list(col)) for col in zip(*rows)),
        ]
        return pa.record_batch(columns, ["node", "size", *array_cols])

    def order_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ORDERING_BATCH_ROWS):
                yield build_node_batch(batch[start : start + _ORDERING_BATCH_ROWS])

    can_match = (
        f"{threshold.denominator}L * size(shared) >= {threshold.numerator}L * size"
    )
    schema = ", ".join(
        [
            "node bigint",
            "size bigint",
            *(f"{name} array<bigint>" for name in array_cols),
        ]
    )
    return materialize_and_release(
        shared_df.filter(can_match).mapInArrow(order_tokens, schema)
    )


def _prefixes(
    shared: np.ndarray,
    frequencies: np.ndarray,
    size: int,
    threshold: Fraction,
    orders: int,
) -> list[np.ndarray]:
    """Return a node's shared prefix tokens for each ordering: first by frequency, then by independent hashes."""
    prefix_len = (
        len(shared) + (-size * threshold.numerator // threshold.denominator) + 1
    )
    hash_orderings = (
        np.sort(mix64(shared.view(np.uint64) + np.uint64(order)))
        for order in range(1, orders)
    )
    return [
        shared[np.lexsort((shared, frequencies))[:prefix_len]],
        *(tokens[:prefix_len] for tokens in hash_orderings),
    ]


def _parity_bitmap(shared: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each token toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    n_bits = 64 * _PARITY_WORDS
    return np.packbits(np.bincount(shared % n_bits, minlength=n_bits) & 1).view(
        np.int64
    )


def _prefix_postings(nodes: DataFrame) -> DataFrame:
    """Explode labeled ``nodes`` to one row per ``prefix_0`` token. ``rest`` counts that token and all later ones."""
    exploded_df = nodes.selectExpr(
        "node",
        "label",
        "size",
        "size(shared) AS n_shared",
        "parity",
        "posexplode(prefix_0)",
    )
    return exploded_df.selectExpr(
        "col AS token",
        "node",
        "label",
        "size",
        "n_shared",
        "n_shared - pos AS rest",
        "parity",
    )


def _find_candidate_pairs(
    index: _SimilarityIndex, postings: DataFrame, probes: DataFrame
) -> DataFrame:
    """Join ``postings`` to ``probes`` on token and return the distinct candidate pairs with different labels.

    Candidates must pass a positional filter (enough tokens remain from the first shared token onward) and a bitmap
    filter (the Hamming distance between their parity bitmaps is small enough).
    """
    left_df = postings.selectExpr("token", "struct(*) AS a")
    right_df = probes.selectExpr("token", "struct(*) AS b")
    joined_df = join_salted(
        left_df, right_df, ["token"], spread_by=["a.node"], rows_per_salt=_SHARE
    )
    hamming_distance = " + ".join(
        f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    candidates_df = joined_df.filter(
        f"a.label != b.label AND least(a.rest, b.rest) >= {index.needed}"
        f" AND a.n_shared + b.n_shared - ({hamming_distance}) >= 2 * {index.needed}"
    )
    pairs = candidates_df.selectExpr(
        "least(a.node, b.node) AS node_a", "greatest(a.node, b.node) AS node_b"
    )
    return materialize_and_release(pairs.distinct())


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join ``nodes`` to both sides of the materialized ``pairs``, as struct columns ``a`` and ``b``."""
    joined_df = pairs
    for side in "ab":
        key = f"node_{side}"
        side_df = nodes.selectExpr(f"node AS {key}", f"struct(*) AS {side}")
        counts = pairs.groupBy(key).count()
        joined_df = join_salted(
            joined_df,
            side_df,
            [key],
            spread_by=_PAIR_KEY,
            rows_per_salt=_SHARE,
            key_counts=counts,
        )
    return joined_df


def _verify(index: _SimilarityIndex, pairs: DataFrame) -> DataFrame:
    """Return ``(node_a, node_b, similarity)`` for pairs that pass the other prefix filters and meet the threshold."""

    def build_prefix_filter(prefix_col: str) -> str:
        left, right = (
            f"slice({side}.{prefix_col}, 1, int({side}.n_shared - {index.needed} + 1))"
            for side in "ab"
        )
        return f"size(array_intersect({left}, {right})) > 0"

    prefix_cols = [f"prefix_{order}" for order in range(1, index.orders)]
    prefixes_df = _join_pair_nodes(
        pairs,
        index.nodes.selectExpr(
            "node", "size", "size(shared) AS n_shared", *prefix_cols
        ),
    )
    candidates_df = materialize_and_release(
        prefixes_df.filter(" AND ".join(map(build_prefix_filter, prefix_cols))).select(
            *_PAIR_KEY
        )
    )

    full_sets_df = _join_pair_nodes(
        candidates_df, index.nodes.select("node", "size", "shared")
    )
    overlap_df = with_column_evaluated_once(
        full_sets_df, "common", "size(array_intersect(a.shared, b.shared))"
    )
    similarity = "common / (a.size + b.size - common) AS similarity"
    return materialize_and_release(
        overlap_df.filter(f"common >= {index.needed}").selectExpr(
            *_PAIR_KEY, similarity
        )
    )


def _find_components(index: _SimilarityIndex) -> DataFrame:
    """Return ``(node, component)`` for every node that is connected to a node with a smaller ID."""
    postings = _prefix_postings(index.nodes.withColumn("label", F.col("node")))
    components, comparison_history = (
        index.nodes.selectExpr("node", "node AS component").limit(0),
        [],
    )

    def merge_components(probes: DataFrame) -> DataFrame:
        edges_df = _verify(
            index, _find_candidate_pairs(index, postings, probes)
        ).select(*_PAIR_KEY)
        return (
            components
            if edges_df.isEmpty()
            else find_component_roots(components.union(edges_df))
        )

    for attempt in count():
        # The first pivot has the lowest fraction of unique tokens, making it central to its near-duplicate cluster.
        pivot_score = f"xxhash64(node, {attempt})" if attempt else "n_shared / size"
        components = merge_components(
            last_per_key(postings, ["token"], [pivot_score, "node"])
        )
        labeled_df = index.nodes.join(components, "node", "left").withColumn(
            "label", F.coalesce("component", "node")
        )
        postings = _prefix_postings(labeled_df)
        unresolved = _cross_component_tokens(postings)
        if unresolved.isEmpty():
            return components
        postings = materialize_and_release(
            join_salted(
                postings,
                unresolved,
                ["token"],
                spread_by=["node"],
                rows_per_salt=_SHARE,
                key_counts=unresolved,
            )
        )
        n_postings, n_pairs = unresolved.selectExpr(
            "sum(count)", "sum(double(count) * (count - n_main))"
        ).first()
        comparison_history.append(n_pairs)
        if (
            n_pairs <= _MAX_COMPARISONS_PER_SET * n_postings
            or attempt > 1
            and n_pairs > comparison_history[-3] / 2
        ):
            break
    return merge_components(postings.filter("label != main"))


def _cross_component_tokens(postings: DataFrame) -> DataFrame:
    """Return tokens that span multiple components, with their posting ``count`` and most frequent label (``main``)."""
    label_counts_df = postings.groupBy("token", "label").count()
    agg_cols = to_columns(
        "sum(count) AS count", "max(count) AS n_main", "max_by(label, count) AS main"
    )
    return materialize_and_release(
        label_counts_df.groupBy("token").agg(*agg_cols).filter("n_main < count")
    )


def _with_component_stats(index: _SimilarityIndex) -> DataFrame:
    """Return the index's ``members`` with ``component_size`` and the component's minimum document key (``first``)."""
    sets = index.sets.join(_find_components(index), "node", "left").withColumn(
        "label", F.coalesce("component", "node")
    )
    agg_cols = to_columns(
        "min(first) AS first", "sum(count) AS component_size", "count(*) AS count"
    )
    components = materialize(
        sets.groupBy("label").agg(*agg_cols).filter("component_size > 1")
    )
    stats_df = join_salted(
        sets.select("label", "digest"),
        components,
        ["label"],
        spread_by=["digest"],
        key_counts=components,
    )
    members = join_salted(
        index.members,
        stats_df,
        ["digest"],
        "left",
        spread_by=DOCUMENT_KEY,
        rows_per_salt=_SHARE,
        key_counts=index.sets,
    )
    singleton_defaults = {"first": F.struct(*DOCUMENT_KEY), "component_size": F.lit(1)}
    return members.withColumns(
        {name: F.coalesce(name, value) for name, value in singleton_defaults.items()}
    )
