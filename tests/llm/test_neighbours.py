"""Tests for approximate nearest neighbour search."""

import math

import numpy as np
import pytest

from portalyard.llm import queries
from portalyard.llm.neighbours import build_index, nearest_neighbours, upsert_vectors
from portalyard.llm.neighbours.clustering import fit_balanced_centroids
from portalyard.llm.neighbours.graph import BEAM_WIDTH, CentroidGraph
from portalyard.llm.neighbours.saved import open_index, save_index, update_index
from tests.comparing import assert_rows, rows_of
from tests.explaining import written_plans
from tests.llm import brute_force


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def make_skewed_vectors(n):
    """Generate vectors in 30 clusters, with a third of them in one cluster that is 1,000 times tighter."""
    rng = np.random.default_rng(0)
    clusters = np.where(np.arange(n) % 3, rng.integers(1, 30, n), 0)
    return (
        rng.normal(size=(30, 12))[clusters]
        + rng.normal(size=(n, 12)) * np.where(clusters, 0.2, 2e-4)[:, None]
    )


def compute_recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    vectors = make_skewed_vectors(6000)
    graph = CentroidGraph(fit_balanced_centroids(vectors, 200))
    nearest = np.linalg.norm(vectors[:, None] - graph.centroids, axis=2).argmin(axis=1)
    assert np.bincount(nearest).max() < 3 * len(vectors) / 200
    candidates = graph.near(vectors, 1.0)
    assert (candidates.targets[candidates.ranks() == 0] == nearest).mean() > 0.97
    assert len(graph.near(vectors[:1], math.inf).targets) == 200


def test_search_has_high_recall_with_few_probes_and_is_exact_with_full_scan(spark):
    vectors = make_skewed_vectors(3000)
    rows = list(enumerate(vectors.tolist()))
    index = build_index(embeddings(spark, rows), sample_bytes=100_000)
    query_df = embeddings(spark, rows[::20])
    assert (
        index.home_sizes.sum() == len(rows) < index.sizes.sum() and index.recall >= 0.98
    )
    assert len(index.graph.near(vectors, index.ratio).targets) < 0.25 * len(rows) * len(
        index.sizes
    )
    expected = list(brute_force.nearest_neighbours(rows, rows[::20], 10))
    assert compute_recall(rows_of(nearest_neighbours(index, query_df)), expected) > 0.95
    assert_rows(nearest_neighbours(index, query_df, ratio=math.inf), expected)


def test_handles_ties_duplicates_and_invalid_rows_with_small_blocks(spark, as_if_huge):
    grid = np.random.default_rng(1).integers(1, 7, (400, 3)).astype(float).tolist()
    valid = [
        *((i, [2.0, 2.0, 2.0] if i % 3 == 0 else vec) for i, vec in enumerate(grid)),
        (1, [50.0, 0.0, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, -math.inf, 1.0],
        [1.0, 1.0],
    ]
    rows = [*valid, *valid[:9], (None, grid[1]), *enumerate(invalid, 500)]
    df = embeddings(spark, rows).selectExpr(
        "*", "1 AS list", "2 AS vec_hash", "3 AS score", "4 AS rank"
    )
    index = build_index(df, block_vectors=8)
    query_df = df.filter("NOT vec_id <=> 1")
    expected = list(
        brute_force.nearest_neighbours(valid, [row for row in valid if row[0] != 1], 40)
    )
    assert_rows(
        nearest_neighbours(index, query_df, k=4, ratio=math.inf),
        [row for row in expected if row[1] <= 4],
    )
    assert nearest_neighbours(index, query_df, k=40, ratio=1).count() == len(expected)


@pytest.mark.parametrize("n_rows", [0, 1, 4])
def test_returns_all_neighbours_when_fewer_than_k_rows(spark, n_rows):
    rows = [(i, [1.0 + i * i, 1.0]) for i in range(n_rows)]
    result_df = nearest_neighbours(
        build_index(embeddings(spark, rows)), embeddings(spark, rows)
    )
    assert_rows(result_df, brute_force.nearest_neighbours(rows, rows, 10))


def test_reopened_index_gives_same_results_and_reads_only_probed_partitions(
    spark, tmp_path
):
    vectors = make_skewed_vectors(3000)
    rows = [*enumerate(vectors.tolist()), (5000, vectors[1].tolist())]
    index = build_index(embeddings(spark, rows))
    save_index(index, str(tmp_path))
    expected = rows_of(nearest_neighbours(index, embeddings(spark, rows[1:3])))
    assert expected[0] == (1, 1, 5000, 0.0)

    # Deliberately corrupt the unprobed partitions so that reading any of them fails the test.
    probed = {
        f"list={list_id}"
        for list_id in index.graph.near(vectors[1:3], index.ratio, BEAM_WIDTH).targets
    }
    unprobed_files = [
        file
        for file in tmp_path.glob("_tables/*/list=*/*.parquet")
        if file.parent.name not in probed
    ]
    assert len(unprobed_files) > len(index.sizes) / 2
    for file in unprobed_files:
        file.write_bytes(b"no Parquet")
    new_session = spark.newSession()
    reopened = open_index(new_session, str(tmp_path))
    assert (reopened.ratio, reopened.recall) == (index.ratio, index.recall)
    assert_rows(
        nearest_neighbours(reopened, embeddings(new_session, rows[1:3])), expected
    )


def test_saved_index_can_be_empty_and_is_replaced_atomically(
    spark, tmp_path, stop_at_commit
):
    rows = [(i, [1.0 + i * i, 1.0]) for i in range(4)]
    location = str(tmp_path)
    with pytest.raises(ValueError, match="no vector index"):
        open_index(spark, location)
    save_index(build_index(embeddings(spark, [])), location)
    index = build_index(embeddings(spark, rows))
    with stop_at_commit(2):
        save_index(index, location)
    assert nearest_neighbours(
        open_index(spark, location), embeddings(spark, rows)
    ).isEmpty()
    result_df = nearest_neighbours(
        open_index(spark, save_index(index, location).root), embeddings(spark, rows)
    )
    assert_rows(result_df, brute_force.nearest_neighbours(rows, rows, 10))


def test_upsert_applies_inserts_updates_and_deletes_with_duplicates(spark, as_if_huge):
    grid = np.random.default_rng(2).integers(1, 9, (200, 3)).astype(float).tolist()
    rows = {i: [2.0, 2.0, 2.0] if i % 3 == 0 else vec for i, vec in enumerate(grid)}
    changes = {
        0: None,
        3: grid[4],
        5: [math.nan] * 3,
        -1: grid[7],
        8: grid[8],
        10: [2.0] * 3,
        999: None,
    }
    changes |= {300 + i: [4.0, 4.0, 4.0 + i / 64] for i in range(40)}
    index = build_index(embeddings(spark, list(rows.items())), block_vectors=8)
    changes_df = embeddings(
        spark, [*changes.items(), *changes.items(), (None, grid[1])]
    )
    updated, _ = upsert_vectors(
        index,
        changes_df.selectExpr(
            "vec_id", "CAST(embedding AS array<float>)", "1 AS lists"
        ),
    )

    final_rows = [
        (i, vec)
        for i, vec in (rows | changes).items()
        if vec and not math.isnan(vec[0])
    ]
    assert updated.home_sizes.sum() == len({tuple(vec) for _, vec in final_rows})
    list_sizes_df = (
        updated.postings.selectExpr("list", "inline(points)").groupBy("list").count()
    )
    assert_rows(
        list_sizes_df, [row for row in enumerate(updated.sizes.tolist()) if row[1]]
    )
    result_df = nearest_neighbours(
        updated, embeddings(spark, final_rows), k=4, ratio=math.inf
    )
    assert_rows(result_df, brute_force.nearest_neighbours(final_rows, final_rows, 4))


def test_update_rewrites_only_affected_partitions_and_restores_recall_after_drift(
    spark, tmp_path, stop_at_commit
):
    rows = dict(enumerate(make_skewed_vectors(1500).tolist()))
    location = str(tmp_path)
    save_index(build_index(embeddings(spark, list(rows.items()))), location)
    (base_dir,) = tmp_path.glob("_tables/*")
    store = update_index(location, embeddings(spark, [(1, None)]))
    (new_dir,) = set(tmp_path.glob("_tables/*")) - {base_dir}
    assert 1 <= len(list(new_dir.glob("list=*"))) <= 3 and not any(
        "_tables" in path for path in store.unused_folders()
    )
    with stop_at_commit(3):
        update_index(location, embeddings(spark, [(i, None) for i in rows]))

    drifted_rows = dict(
        enumerate(np.random.default_rng(3).normal(size=(700, 12)).tolist(), 2000)
    )
    update_index(location, embeddings(spark, list(drifted_rows.items())), recall=0.98)
    new_session = spark.newSession()
    final_rows = [row for row in (rows | drifted_rows).items() if row[0] != 1]
    index = open_index(new_session, location)
    assert_rows(
        index.postings.selectExpr("explode(points.vec_id)").distinct(),
        [row[:1] for row in final_rows],
    )
    actual = rows_of(
        nearest_neighbours(index, embeddings(new_session, final_rows[::20]))
    )
    assert (
        compute_recall(
            actual,
            list(brute_force.nearest_neighbours(final_rows, final_rows[::20], 10)),
        )
        > 0.95
    )


def test_upsert_rejects_mismatched_precision_or_dimension(spark):
    def float32_embeddings(rows):
        return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")

    index = build_index(float32_embeddings([(1, [1.0, 2.0])]))
    with pytest.raises(ValueError, match="single precision"):
        upsert_vectors(index, embeddings(spark, [(1, [0.1, 0.2])]))
    with pytest.raises(ValueError, match="Vector 1 has 3 components"):
        upsert_vectors(index, float32_embeddings([(1, [1.0, 2.0, 3.0])]))
    assert not upsert_vectors(index, float32_embeddings([]))[1].any()


def test_nearest_embeddings_report_has_exact_scores_and_meets_recall_target(
    spark, large_corpus
):
    rows = large_corpus.rows("embeddings", "vec_id", "embedding")
    expected = list(
        brute_force.nearest_neighbours(
            rows, [row for row in rows if row[0] % 100 == 0], 10
        )
    )
    actual = rows_of(queries.nearest_embeddings(spark, large_corpus.folder))
    vectors = dict(rows)
    assert [row[:2] for row in actual] == sorted(
        row[:2] for row in expected
    ) and compute_recall(actual, expected) >= 0.9
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert all(
        math.isclose(score, math.dist(vectors[a], vectors[b]), rel_tol=1e-14)
        for a, _, b, score in actual
    )


def test_search_does_not_broadcast_posting_lists_or_queries(spark):
    df = embeddings(spark, list(enumerate(make_skewed_vectors(200).tolist())))
    index = build_index(df)
    with written_plans() as plans:
        nearest_neighbours(index, df)
    assert ["Broadcast" in plan for plan in plans if "scan_tiles" in plan] == [False]
