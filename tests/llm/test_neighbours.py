import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradehouse.llm import queries
from gradehouse.llm.neighbours import build_index, compute_recall, search_index
from gradehouse.llm.vantage_tree import VantagePointTree
from tests.llm.rows import table, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids, k: int = 5) -> list[tuple]:
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids])
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    expected = []
    for query_id in sorted(query_ids):
        query_idx = np.searchsorted(ids, query_id)
        cosines = (matrix * matrix[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [i for i in np.lexsort((ids, -cosines)) if i != query_idx][:k]
        expected += [
            (query_id, rank, ids[i], cosines[i])
            for rank, i in enumerate(top_k, start=1)
        ]
    return expected


def assert_neighbours_equal(actual_df, expected):
    rows = sorted(map(tuple, actual_df.collect()))
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert [row[3] for row in rows] == pytest.approx(
        [row[3] for row in expected], abs=1e-12
    )


@pytest.fixture(scope="module")
def cloud(spark):
    """Return vectors, index and queries. Low intrinsic dimension makes tree pruning effective."""
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate((rng.normal(size=(6000, 5)) @ rng.normal(size=(5, 12))).tolist())
    )
    df = table(spark, list(vectors.items()), SCHEMA)
    return vectors, build_index(df, tile_values=5000), df.filter("vec_id % 50 = 0")


def test_factor_one_is_exact_regardless_of_query_block_size(cloud):
    vectors, index, queries_df = cloud
    result_df = search_index(index, queries_df, factor=1, tile_values=100)
    assert_neighbours_equal(
        result_df, brute_force_neighbours(vectors, range(0, 6000, 50))
    )


def test_larger_factor_lowers_recall_within_approximation_bound(cloud):
    vectors, index, queries_df = cloud
    exact_df, approx_df, coarse_df = (
        search_index(index, queries_df, factor=f).cache() for f in (1, 2, 30)
    )
    assert compute_recall(coarse_df, exact_df) < compute_recall(approx_df, exact_df)
    assert compute_recall(approx_df, exact_df) >= 0.9

    ground_truth = {
        row[:2]: row[3] for row in brute_force_neighbours(vectors, range(0, 6000, 50))
    }
    for row in approx_df.collect():
        assert (
            math.sqrt(1 - row.score)
            <= 2 * math.sqrt(1 - ground_truth[row.query_id, row.rank]) + 1e-6
        )


def test_query_routing_prunes_cells(cloud):
    vectors, index, _ = cloud
    kth_neighbours = [
        row
        for row in brute_force_neighbours(vectors, range(0, 6000, 50))
        if row[1] == 5
    ]
    query_vecs = np.array([vectors[row[0]] for row in kth_neighbours])
    unit_vecs = query_vecs / np.linalg.norm(query_vecs, axis=1)[:, None]
    thresholds = np.array([row[3] for row in kth_neighbours])
    tree = VantagePointTree(*index.cells.value[12])
    visited_nodes = tree.descend(unit_vecs, thresholds)
    leaf_visits = [
        len(active) for low, _, active, _ in visited_nodes if low not in tree.splits
    ]
    assert sum(leaf_visits) < len(leaf_visits) * len(kth_neighbours) / 2


def test_duplicate_vectors_are_split_across_shards(spark):
    df = table(
        spark, [(n, [1.0, 0.0 if n % 3 == 0 else n / 100]) for n in range(3000)], SCHEMA
    )
    slots_df = build_index(df, tile_values=400).slots
    sizes = [
        row[-1]
        for row in slots_df.groupBy("cell", "shard").agg(F.sum(F.size("ids"))).collect()
    ]
    assert sum(sizes) == 3000 and max(sizes) < 300


def test_duplicates_and_ties_are_ranked_by_ascending_id(spark):
    basis = np.eye(40).tolist()
    vectors = {
        vec_id: basis[0] if vec_id % 3 == 0 else basis[vec_id % 40]
        for vec_id in range(150)
    }
    df = table(spark, list(vectors.items()), SCHEMA)
    assert_neighbours_equal(
        search_index(build_index(df), df), brute_force_neighbours(vectors, vectors)
    )


def test_query_far_from_duplicate_cluster_returns_all_neighbours(spark):
    outliers = {1000: [0.0, 1.0], 1001: [-1.0, 0.0], 1002: [-1.0, 2.0]}
    vectors = dict.fromkeys(range(1000), [1.0, 0.0]) | outliers
    df = table(spark, list(vectors.items()), SCHEMA)
    result_df = search_index(build_index(df), df.filter("vec_id >= 1000"))
    assert_neighbours_equal(result_df, brute_force_neighbours(vectors, outliers))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [0.0, 1e-300]),
    ]
    unmatched_rows = [
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    df = with_clashing_columns(table(spark, valid_rows + unmatched_rows, SCHEMA))
    expected = brute_force_neighbours(
        {1: [1.0, 0.0], 2: [1.0, 1.0], 3: [0.0, 1.0]}, [1, 3]
    )
    assert_neighbours_equal(
        search_index(build_index(df), df.filter("NOT vec_id <=> 2")), expected
    )


def test_empty_table(spark):
    df = table(spark, [], SCHEMA)
    assert search_index(build_index(df), df).collect() == []


def test_job_meets_recall_target(spark, sample_dir):
    rows = queries.read_corpus_table(spark, sample_dir, "embeddings").collect()
    vectors = {row.vec_id: row.embedding for row in rows}
    ground_truth = {
        (row[0], row[2])
        for row in brute_force_neighbours(vectors, [n for n in vectors if n % 50 == 0])
    }
    result_df = queries.nearest_neighbours(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert len(
        {(row.query_id, row.vec_id) for row in result_df.collect()} & ground_truth
    ) >= 0.9 * len(ground_truth)
