"""Approximate nearest neighbour search by Euclidean distance, using balanced posting lists (based on Chen et al., 2021).

Centroids are fitted on a bounded sample so that their posting lists are roughly equal in size, and are linked into a
graph that every task holds in memory. Each distinct vector is assigned to its nearest centroid and, if it lies near a
cluster boundary, replicated to centroids that are almost as near. A query traverses the graph and probes its nearest
few lists, plus any others within a pruning ratio of the distance to the nearest one. That ratio is calibrated to the
smallest value at which the measured recall reaches its target.

Input tables have an integer ``vec_id`` and an ``embedding``, which is a numeric array. Other columns are ignored.

* A row is skipped if its id or vector is null, if the vector is empty, all zeros or has a null or non-finite
  component, or if its dimension is not the most common one among the indexed rows.
* Duplicate rows count once. Rows with the same id but different vectors are separate queries and candidates.
* Identical vectors are indexed once and their other ids are stored separately, so any fraction of the rows may share
  one vector. Lists are joined to their queries in blocks of bounded size, however large or heavily queried a list is.
* If either side has no valid rows, the result is empty.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from portalyard.llm.hashing import counts_to_offsets
from portalyard.llm.neighbours.clustering import fit_balanced_centroids
from portalyard.llm.neighbours.graph import BEAM_WIDTH, CentroidGraph
from portalyard.llm.neighbours.scanning import CANDIDATE_SCHEMA, Vectors, scan
from portalyard.llm.sharding import array_literal
from portalyard.operators.joins import join_lookup
from portalyard.operators.ordering import top_per_key
from portalyard.sources.inputs import repartition_small_scan
from portalyard.sources.scratch import materialize, materialize_and_release

SAMPLE_BYTES = 32 << 20
CALIBRATION_QUERIES = 256
BLOCK_VECTORS = 2048

# Sampled vectors per centroid: the minimum required, and the number beyond which more do not help.
_LEAST_PER_LIST, _AMPLE_PER_LIST = 8, 64
_ROUTING_BATCH_SIZE = 256
_VECTOR_KEY = ["vec_id", "vec_hash"]
_PRUNING_RATIOS = [*(1 + 2.0 ** np.arange(-8, 4, 1 / 16)).tolist(), math.inf]


@dataclass(frozen=True)
class VectorIndex:
    """An index built by :func:`build_index`. Its tables are in shared scratch storage; :mod:`.saved` persists them.

    ``postings`` holds the ``points`` in each ``block`` of each ``list``, and ``copies`` the ids of duplicate vectors.
    ``sizes`` counts the vectors in each list, and ``home_sizes`` those for which it is the primary (nearest) list.
    ``recall`` is the recall measured at the pruning ``ratio``. ``boundary_ratio`` and ``replicas`` control replication.
    """

    graph: CentroidGraph
    postings: DataFrame
    copies: DataFrame
    sizes: np.ndarray
    home_sizes: np.ndarray
    block_vectors: int
    ratio: float
    recall: float
    boundary_ratio: float
    replicas: int


def build_index(
    df: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    n_lists: int | None = None,
    boundary_ratio: float = 1.02,
    replicas: int = 3,
    sample_bytes: int = SAMPLE_BYTES,
    block_vectors: int = BLOCK_VECTORS,
) -> VectorIndex:
    """Build an index of all valid rows, calibrated to reach the target ``recall`` for the ``k`` nearest neighbours.

    ``n_lists`` defaults to the square root of the number of distinct vectors, and is capped at the number of centroids
    that a sample of ``sample_bytes`` can support. Each vector is assigned to its nearest list and to others within
    ``boundary_ratio`` times that distance, up to ``replicas`` lists in total. Recall is measured against a brute-force
    scan of all rows, using :data:`CALIBRATION_QUERIES` of them as queries.
    """
    modal_dimension = (
        _filter_valid_vectors(df)
        .groupBy(F.size("embedding").alias("n"))
        .count()
        .orderBy(F.desc("count"), "n")
        .first()
    )
    dimension = modal_dimension.n if modal_dimension else 1
    points_df, duplicates_df = _deduplicate_vectors(
        _filter_valid_vectors(df, dimension)
    )

    n_lists = n_lists or math.isqrt(points_df.count())
    sample = _sample_points(
        points_df,
        max(1, min(sample_bytes // (8 * dimension), _AMPLE_PER_LIST * n_lists)),
        seed=1,
    )
    n_lists = max(1, min(n_lists, len(sample) // _LEAST_PER_LIST))
    graph = CentroidGraph(
        fit_balanced_centroids(Vectors.of(sample).matrix, n_lists)
        if modal_dimension
        else np.zeros((1, 1))
    )

    assigned_df = materialize(
        repartition_small_scan(points_df).withColumn(
            "lists", _nearest_lists(graph, boundary_ratio, at_most=replicas)
        )
    )
    sizes, home_sizes = (
        _count_by_list(assigned_df, lists_expr, n_lists)
        for lists_expr in ("lists", "slice(lists, 1, 1)")
    )
    postings_df = materialize_and_release(
        _group_into_blocks(assigned_df, sizes, block_vectors).toDF(
            "list", "block", "points"
        )
    )
    calibration = _calibrate_pruning_ratio(graph, assigned_df, k, recall)
    return VectorIndex(
        graph,
        postings_df,
        duplicates_df,
        sizes,
        home_sizes,
        block_vectors,
        *calibration,
        boundary_ratio,
        replicas,
    )


def upsert_vectors(
    index: VectorIndex, updates_df: DataFrame
) -> tuple[VectorIndex, np.ndarray]:
    """Replace all vectors of the ids in ``updates_df``. Return the updated index and a mask of the rebuilt lists.

    An id with no valid vector (only null, for example) is deleted. Vectors with a different dimension or a higher
    precision than the index are rejected. Ids are read from all lists, but vectors only from lists that gain or lose
    one. The centroids and pruning ratio do not change, so call :func:`recalibrate_index` after many updates, and
    rebuild the index once the list ``sizes`` become heavily skewed.
    """
    n_lists = len(index.sizes)
    incoming_df = _conform_to_index(index, updates_df)
    update_ids_df = materialize(
        updates_df.selectExpr("bigint(vec_id) AS vec_id").dropna().distinct()
    )
    keys_df = index.postings.selectExpr(
        "list", "inline(arrays_zip(points.vec_id, points.vec_hash))"
    ).toDF("list", *_VECTOR_KEY)
    replaced_df = _filter_by_keys(
        keys_df.select(*_VECTOR_KEY).union(index.copies.select("copy_id", "vec_hash")),
        update_ids_df,
        "semi",
    )
    affected_hashes_df = materialize(
        replaced_df.select("vec_hash").union(incoming_df.select("vec_hash")).distinct()
    )

    # Remove every vector that gains or loses an id, along with all its ids, then reinsert it with the remaining ones.
    n_removed = _count_by_list(
        _filter_by_keys(keys_df, affected_hashes_df, "semi"), "array(list)", n_lists
    )
    lists_col = _nearest_lists(
        index.graph, index.boundary_ratio, at_most=index.replicas
    )
    removed_df = (
        _filter_by_keys(_explode_postings(index, n_removed), affected_hashes_df, "semi")
        .drop("lists")
        .distinct()
    )
    removed_df = materialize(removed_df.withColumn("lists", lists_col))
    removed_duplicates_df = join_lookup(
        index.copies, removed_df, _VECTOR_KEY, spread_by=["copy_id"]
    ).withColumn("vec_id", F.col("copy_id"))
    retained_df = _filter_by_keys(
        removed_df.select(*incoming_df.columns).union(
            removed_duplicates_df.select(*incoming_df.columns)
        ),
        update_ids_df,
        "anti",
    )
    points_df, duplicates_df = _deduplicate_vectors(
        materialize(retained_df.union(incoming_df))
    )
    inserted_df = materialize(
        repartition_small_scan(points_df).withColumn("lists", lists_col)
    )

    n_inserted = _count_by_list(inserted_df, "lists", n_lists)
    n_primary_removed, n_primary_inserted = (
        _count_by_list(df, "slice(lists, 1, 1)", n_lists)
        for df in (removed_df, inserted_df)
    )
    sizes = index.sizes - n_removed + n_inserted
    is_rebuilt = n_removed + n_inserted > 0
    members_df = _filter_by_keys(
        _explode_postings(index, is_rebuilt), affected_hashes_df, "anti"
    ).unionByName(inserted_df)
    rebuilt_df = materialize_and_release(
        _group_into_blocks(members_df, sizes, index.block_vectors).toDF(
            "list", "block", "points"
        )
    )
    updated_index = replace(
        index,
        postings=filter_postings(index.postings, ~is_rebuilt).unionByName(rebuilt_df),
        copies=materialize(
            _filter_by_keys(index.copies, affected_hashes_df, "anti").unionByName(
                duplicates_df
            )
        ),
        sizes=sizes,
        home_sizes=index.home_sizes - n_primary_removed + n_primary_inserted,
    )
    return updated_index, is_rebuilt


def recalibrate_index(
    index: VectorIndex, k: int = 10, recall: float = 0.98
) -> VectorIndex:
    """Return the index with its pruning ratio and measured recall recomputed from its current vectors."""
    by_point = index.postings.selectExpr("list", "inline(points)").groupBy(
        *_VECTOR_KEY, "embedding"
    )
    assigned_df = materialize_and_release(
        by_point.agg(F.collect_list("list").alias("lists"))
    )
    ratio, measured_recall = _calibrate_pruning_ratio(
        index.graph, assigned_df, k, recall
    )
    return replace(index, ratio=ratio, recall=measured_recall)


def filter_postings(postings_df: DataFrame, list_mask: np.ndarray) -> DataFrame:
    """Keep the lists with a non-zero entry in ``list_mask``, using a predicate that is pushed down to the scan."""
    return postings_df.filter(
        f"list IN ({', '.join(map(str, np.flatnonzero(list_mask))) or 'NULL'})"
    )


def nearest_neighbours(
    index: VectorIndex, queries_df: DataFrame, k: int = 10, ratio: float | None = None
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` nearest rows found, excluding its own id.

    ``score`` is the exact distance in double precision, ranks start at 1, and ties go to the smaller id. A query gets
    fewer rows only if the index has no more. ``ratio`` overrides the index's pruning ratio; infinity makes the search
    exact. The filter on probed lists is pushed down to the scan, so a saved index only opens the files of those lists.
    """
    n_lists, dimension = index.graph.centroids.shape
    lists_col = _nearest_lists(
        index.graph, index.ratio if ratio is None else ratio, at_least=BEAM_WIDTH
    )
    pruned_df = repartition_small_scan(
        _filter_valid_vectors(queries_df, dimension)
    ).withColumn("lists", lists_col)
    home_sizes = array_literal(index.home_sizes, "bigint")
    n_reachable = F.aggregate(
        "lists",
        F.lit(0).cast("bigint"),
        lambda acc, list_id: acc + F.get(home_sizes, list_id),
    )
    lists_with_fallback = F.when(n_reachable > k, F.col("lists")).otherwise(
        F.sequence(F.lit(0), F.lit(n_lists - 1))
    )
    routed_df = materialize(pruned_df.withColumn("lists", lists_with_fallback))

    query_counts = _count_by_list(routed_df, "lists", n_lists)
    query_groups_df = _group_into_blocks(
        routed_df, query_counts, index.block_vectors
    ).toDF("list", "group", "queries")
    # Force a sort-merge join: Spark sizes the groups from the queries alone, and would broadcast every list's replicas.
    tiles_df = _replicate_to_blocks(
        filter_postings(index.postings, query_counts),
        "group",
        query_counts,
        index.block_vectors,
    ).join(
        _replicate_to_blocks(
            query_groups_df, "block", index.sizes, index.block_vectors
        ).hint("merge"),
        ["list", "block", "group"],
    )

    def scan_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair for batch in batches for pair in zip(batch["queries"], batch["points"])
        )
        return scan(
            (
                (Vectors.of(queries.values), Vectors.of(points.values))
                for queries, points in pairs
            ),
            k,
        )

    candidates_df = materialize_and_release(
        tiles_df.select("queries", "points").mapInArrow(scan_tiles, CANDIDATE_SCHEMA)
    )
    return _top_k_candidates(
        _expand_duplicates(candidates_df, index.copies, k), k
    ).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, dimension: int | None = None) -> DataFrame:
    """Return valid rows as ``(vec_id, vec_hash, embedding)``. Single precision is kept to halve storage and shuffle."""
    input_type = df.select("embedding").schema[0].dataType
    element_type = (
        "float"
        if isinstance(input_type, ArrayType) and input_type.elementType == FloatType()
        else "double"
    )
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS array<{element_type}>) AS embedding",
    )
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    valid_df = typed_df.filter(f"vec_id IS NOT NULL AND {is_valid}")
    filtered_df = (
        valid_df
        if dimension is None
        else valid_df.filter(F.size("embedding") == dimension)
    )
    return filtered_df.selectExpr(
        "vec_id", "xxhash64(embedding) AS vec_hash", "embedding"
    )


def _conform_to_index(index: VectorIndex, df: DataFrame) -> DataFrame:
    """Return the valid rows cast to the index's precision. Raise on a higher precision or a different dimension."""
    dimension = index.graph.centroids.shape[1]
    valid_df = _filter_valid_vectors(df)
    index_type, input_type = (
        dict(side_df.dtypes)["embedding"]
        for side_df in (index.postings.selectExpr("inline(points)"), valid_df)
    )
    if (index_type, input_type) == (
        "array<float>",
        "array<double>",
    ) and not valid_df.isEmpty():
        raise ValueError(
            "The index has single precision, so cast the vectors to array<float>."
        )
    if mismatched_row := valid_df.filter(F.size("embedding") != dimension).first():
        raise ValueError(
            f"Vector {mismatched_row.vec_id} has {len(mismatched_row.embedding)} components, and the index {dimension}."
        )
    return _filter_valid_vectors(
        valid_df.withColumn("embedding", F.col("embedding").cast(index_type))
    )


def _explode_postings(index: VectorIndex, list_mask: np.ndarray) -> DataFrame:
    return filter_postings(index.postings, list_mask).selectExpr(
        "inline(points)", "array(list) AS lists"
    )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join against materialized keys, tolerating the skew caused by a vector with many ids."""
    spread_by = [name for name in (*_VECTOR_KEY, "copy_id") if name in df.columns]
    return join_lookup(df, keys_df, keys_df.columns, how, spread_by=spread_by).select(
        *df.columns
    )


def _deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct vector with its smallest id, and ``(vec_id, vec_hash, copy_id)`` for its other ids."""
    min_key_cols = (F.min(name).alias(name) for name in _VECTOR_KEY)
    grouped_df = df.groupBy("embedding").agg(
        *min_key_cols, F.max("vec_id").alias("last")
    )
    points_df = materialize_and_release(grouped_df)
    multi_id_df = points_df.filter("vec_id < last").drop("last")
    members_df = df.withColumnRenamed("vec_id", "copy_id")
    duplicates_df = join_lookup(
        members_df,
        multi_id_df,
        ["vec_hash", "embedding"],
        spread_by=["copy_id"],
        prefilter=True,
    )
    return points_df.drop("last"), materialize(
        duplicates_df.filter("copy_id > vec_id")
        .select(*_VECTOR_KEY, "copy_id")
        .distinct()
    )


def _sample_points(points_df: DataFrame, n: int, seed: int) -> pa.StructArray:
    """Sample up to ``n`` points by hash. Rows are filtered before the sort, so few more than ``n`` leave the tasks."""
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "vec_hash"), 1 << 52)
    fraction = (n + 6 * math.sqrt(n)) / max(1, points_df.count())
    sample_df = (
        points_df.select(*_VECTOR_KEY, "embedding")
        .filter(sample_key < fraction * (1 << 52))
        .orderBy(sample_key, *_VECTOR_KEY)
        .limit(n)
    )
    return sample_df.select(F.struct("*")).toArrow()[0].combine_chunks()


def _nearest_lists(
    graph: CentroidGraph, ratio: float, at_least: int = 1, at_most: float = math.inf
) -> Column:
    """Return the lists within ``ratio`` times each ``embedding``'s distance to its nearest list, nearest first."""

    def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in (
                batch.slice(start, _ROUTING_BATCH_SIZE)
                for start in range(0, len(batch), _ROUTING_BATCH_SIZE)
            ):
                matches = graph.near(
                    chunk.flatten().to_numpy().reshape(len(chunk), -1).astype(float),
                    ratio,
                    at_least,
                )
                vector_indices, list_ids, _ = matches.take(matches.ranks() < at_most)
                yield pa.ListArray.from_arrays(
                    counts_to_offsets(np.bincount(vector_indices)).astype(np.int32),
                    list_ids.astype(np.int32),
                )

    return F.arrow_udf(route, "array<int>")("embedding")


def _count_by_list(df: DataFrame, lists_expr: str, n_lists: int) -> np.ndarray:
    counts = dict(
        df.selectExpr(f"explode({lists_expr}) AS list")
        .groupBy("list")
        .count()
        .collect()
    )
    return np.array([counts.get(list_id, 0) for list_id in range(n_lists)])


def _n_blocks(counts: np.ndarray, block_vectors: int) -> Column:
    return F.get(array_literal(-(-counts // block_vectors), "int"), F.col("list"))


def _group_into_blocks(
    df: DataFrame, counts: np.ndarray, block_vectors: int
) -> DataFrame:
    """Explode ``lists`` and hash each list's vectors into blocks of up to roughly ``block_vectors``."""
    exploded_df = df.select(F.explode("lists").alias("list"), *_VECTOR_KEY, "embedding")
    block_id = F.pmod(F.xxhash64(*_VECTOR_KEY), _n_blocks(counts, block_vectors)).cast(
        "int"
    )
    return exploded_df.groupBy("list", block_id).agg(
        F.collect_list(F.struct(*_VECTOR_KEY, "embedding"))
    )


def _replicate_to_blocks(
    df: DataFrame, block_column: str, counts: np.ndarray, block_vectors: int
) -> DataFrame:
    """Replicate each row once per block of its list on the other side of the join, numbered in ``block_column``."""
    n_blocks = _n_blocks(counts, block_vectors)
    return df.filter(n_blocks > 0).withColumn(
        block_column, F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )


def _expand_duplicates(
    candidates_df: DataFrame, duplicates_df: DataFrame, k: int
) -> DataFrame:
    """Add a row for each duplicate id of a candidate. Ties go to smaller ids, so only the first ``k`` are needed."""
    top_duplicates_df = (
        top_per_key(duplicates_df, _VECTOR_KEY, "copy_id", k)
        .groupBy(*_VECTOR_KEY)
        .agg(F.collect_list("copy_id").alias("others"))
    )
    joined_df = join_lookup(
        candidates_df,
        materialize(top_duplicates_df),
        _VECTOR_KEY,
        "left",
        spread_by=["query_id"],
    )
    all_ids = F.expr("explode(array_append(coalesce(others, array()), vec_id))")
    return joined_df.withColumn("vec_id", all_ids).drop("others")


def _top_k_candidates(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct candidates per query. Spark also applies the limit per task before the shuffle."""
    rank_expr = "dense_rank() OVER (PARTITION BY query_id, query_hash ORDER BY score, vec_id, vec_hash) AS rank"
    return (
        candidates_df.filter("vec_id != query_id")
        .selectExpr("*", rank_expr)
        .filter(f"rank <= {k:d}")
        .distinct()
    )


def _calibrate_pruning_ratio(
    graph: CentroidGraph, assigned_df: DataFrame, k: int, recall: float
) -> tuple[float, float]:
    """Return the smallest pruning ratio at which sampled queries reach ``recall``, and the recall measured at it."""
    sample = _sample_points(assigned_df, CALIBRATION_QUERIES, seed=2)
    if len(sample) <= k:
        return math.inf, 1.0
    queries = Vectors.of(sample)

    def scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return scan(
            ((queries, Vectors.of(batch.to_struct_array())) for batch in batches), k
        )

    exact_neighbours_df = F.broadcast(
        _top_k_candidates(
            assigned_df.drop("lists").mapInArrow(scan_all, CANDIDATE_SCHEMA), k
        )
    )
    ground_truth = (
        assigned_df.join(exact_neighbours_df, _VECTOR_KEY)
        .select("query_hash", "lists")
        .collect()
    )

    def recall_at(ratio: float) -> float:
        query_indices, list_ids, _ = graph.near(
            queries.matrix, ratio, at_least=BEAM_WIDTH
        )
        is_probed = np.zeros((len(sample), len(graph.centroids)), bool)
        is_probed[query_indices, list_ids] = True
        probed_by_query = dict(zip(queries.hashes.tolist(), is_probed))
        return float(
            np.mean(
                [
                    probed_by_query[query_hash][neighbour_lists].any()
                    for query_hash, neighbour_lists in ground_truth
                ]
                or 1
            )
        )

    ratio = _PRUNING_RATIOS[
        bisect_left(_PRUNING_RATIOS, recall, hi=len(_PRUNING_RATIOS) - 1, key=recall_at)
    ]
    return ratio, recall_at(ratio)
