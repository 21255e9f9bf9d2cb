import math

import numpy as np
import pyarrow as pa
import pytest

from wickline.llm import neighbours, queries


def create_vectors_df(spark, rows):
    ids, embeddings = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(
        pa.table(columns | {"task": columns["vec_id"], "score": columns["vec_id"]})
    )


def compute_recall(results, ids, points, k=5):
    """Return recall@k, asserting that every score equals the exact cosine similarity."""
    unit_vectors = dict(
        zip(ids, points / np.linalg.norm(points, axis=1, keepdims=True))
    )
    assert [row.score for row in results] == pytest.approx(
        [unit_vectors[r.query_id] @ unit_vectors[r.vec_id] for r in results], abs=1e-12
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in {row.query_id for row in results}
        for vec_id in sorted(
            set(ids) - {query_id},
            key=lambda vec_id: -(unit_vectors[query_id] @ unit_vectors[vec_id]),
        )[:k]
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_chi_square_quantiles_match_reference_values():
    assert neighbours.chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert neighbours.chi_square_quantile(0.99, 16) == pytest.approx(32.0, abs=1e-3)


def test_early_termination_skips_most_vectors_in_clustered_data():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(200, 64)), 50, axis=0) + 0.1 * rng.normal(
        size=(10_000, 64)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = neighbours.ProjectedIndex(
        np.arange(10_000), points, rng.normal(size=(64, 16))
    )
    neighbour_ids, _, n_verified = index.search(
        points[0], 0, 5, neighbours.chi_square_quantile(0.99, 16)
    )
    assert (
        neighbour_ids.tolist() == np.argsort(-(points @ points[0]))[1:6].tolist()
        and n_verified < 500
    )


@pytest.mark.parametrize("sample_rows", [3000, 40])
def test_recall_over_many_shards_and_blocks(spark, sample_rows):
    points = np.random.default_rng(1).normal(size=(3000, 32))
    vectors_df = create_vectors_df(spark, list(enumerate(points.tolist())))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    results = neighbours.nearest_neighbours(
        vectors_df, queries_df, shard_rows=1000, block_rows=60, sample_rows=sample_rows
    ).collect()
    assert (
        len(results) == 150 * 5 and compute_recall(results, range(3000), points) >= 0.9
    )


def test_range_query_cells_cover_all_points_within_radius():
    points = np.random.default_rng(2).normal(size=(4000, 4))
    partitioner = neighbours.KdTreePartitioner(points[:1000], depth=6)
    cell_ids = partitioner.homes(points)
    for centre in points[:50]:
        candidate_cells = set(partitioner.within(centre, 0.3))
        assert (
            set(cell_ids[((points - centre) ** 2).sum(axis=1) <= 0.3])
            <= candidate_cells
        )
        assert len(candidate_cells) < 48
    assert (
        set(partitioner.within(points[0], np.inf))
        == set(cell_ids)
        == set(range(64, 128))
    )


def test_query_cost_scales_sublinearly_on_clustered_data(spark):
    query_costs = []
    for n_rows in (2000, 20_000):
        rng = np.random.default_rng(3)
        centres = np.repeat(rng.normal(size=(n_rows // 50, 32)), 50, axis=0)
        points = centres + 0.05 * rng.normal(size=centres.shape)
        vectors_df = create_vectors_df(spark, list(enumerate(points.tolist())))
        queries_df = vectors_df.filter(f"vec_id % {n_rows // 40} = 0")
        results = neighbours.nearest_neighbours(
            vectors_df, queries_df, shard_rows=700
        ).collect()
        assert (
            len(results) == 40 * 5
            and compute_recall(results, range(n_rows), points) >= 0.9
        )
        query_costs.append(
            np.mean([(row.n_shards, row.n_verified) for row in results], axis=0)
        )
    shard_growth, verified_growth = query_costs[1] / query_costs[0]
    assert shard_growth < 3 and verified_growth < 1.5


def test_search_expands_beyond_cell_with_too_few_candidates(spark):
    points = np.random.default_rng(4).normal(size=(100, 8))
    vectors_df = create_vectors_df(spark, list(enumerate(points.tolist())))
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), k=200, shard_rows=20
    )
    assert sorted(row.vec_id for row in result_df.collect()) == list(range(1, 100))


def test_ties_between_duplicate_vectors_break_by_smallest_id(spark):
    vectors_df = create_vectors_df(
        spark, [(n, [0.1, 0.7, 0.3]) for n in range(900)] + [(900, [1.0, 0.0, 0.0])]
    )
    results = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 2"), shard_rows=400
    ).collect()
    assert sorted((row.rank, row.vec_id) for row in results) == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (2, [0.0, 1.0]),
        (3, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*rows, rows[0], *enumerate(invalid_embeddings, 10)]
    )
    results = sorted(
        neighbours.nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id = 1 OR vec_id > 9")
        ).collect()
    )
    assert [(*row[:3], round(row.score, 4)) for row in results] == [
        (1, 1, 2, 0.7071),
        (1, 2, 3, -1.0),
    ]


def test_empty_tables(spark):
    vectors_df = create_vectors_df(spark, [(1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    assert neighbours.nearest_neighbours(vectors_df, empty_df).collect() == []
    assert neighbours.nearest_neighbours(empty_df, vectors_df).collect() == []


def test_embedding_neighbours_query_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ids, points = zip(
        *queries.read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    results = queries.embedding_neighbours(spark, data_dir).collect()
    assert {row.query_id for row in results} == {n for n in ids if n % 50 == 0}
    assert compute_recall(results, ids, np.array(points)) >= 0.9
