"""Tests for work distribution and per-task memory use in tiled time series comparisons."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wickline.operators import tiles


def make_two_batch_table(values: np.ndarray) -> pa.Table:
    """Build a task's input of gap-free time series as record batches sliced from one buffer."""
    n_series, n_days = values.shape
    offsets = np.arange(n_series + 1, dtype=np.int32) * n_days
    days = np.tile(np.arange(n_days, dtype=np.int32), n_series)
    constant_columns = {"low": 0, "high": 1, "first": 0, "last": n_days - 1}
    table = pa.table(
        {
            **{
                name: np.full(n_series, value)
                for name, value in constant_columns.items()
            },
            "block": np.arange(n_series) % 2,
            "inst_id": [str(n) for n in range(n_series)],
            "day": pa.ListArray.from_arrays(offsets, days),
            "value": pa.ListArray.from_arrays(offsets, values.ravel()),
        }
    )
    return pa.Table.from_batches(table.to_batches(max_chunksize=1500))


def test_task_does_not_copy_blocks_or_materialize_full_pairwise_matrix():
    values = np.random.default_rng(3).normal(size=(4 * tiles.TILE_SIZE, 200))
    values[-1] = 2 * values[600]
    table = make_two_batch_table(values)
    pairs = []
    copied_bytes = 0
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for left, right in tiles._iter_tile_pairs(table, tiles.TILE_SIZE, 60):
            left_idx, right_idx, n_days, _ = tiles.find_correlated_pairs(
                left, right, 60, 0.8
            )
            pairs += zip(left.ids[left_idx], right.ids[right_idx], n_days)
            copied_bytes = max(
                copied_bytes, pa.total_allocated_bytes() - baseline_bytes
            )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert pairs == [("600", str(len(values) - 1), 200)]
    assert copied_bytes < table.nbytes / 10 and peak_bytes < 40e6


def test_tile_self_comparison_returns_each_pair_once():
    values = np.random.default_rng(4).normal(size=(300, 70))
    tile = tiles.Tile(np.arange(300), np.arange(70), values, np.ones_like(values))
    left_idx, right_idx, _, correlations = tiles.find_correlated_pairs(
        tile, tile, 60, -np.inf
    )
    assert np.array_equal((left_idx, right_idx), np.triu_indices(300, 1))
    assert np.allclose(correlations, np.corrcoef(values)[left_idx, right_idx])


def test_input_that_fits_one_block_is_still_distributed(spark):
    histories_df = spark.range(40).select(
        F.col("id").cast("string").alias("inst_id"),
        F.lit([1, 2]).alias("day"),
        F.lit([1.0, 2.0]).alias("value"),
    )

    def count_pairs(left: tiles.Tile, right: tiles.Tile) -> dict[str, np.ndarray]:
        pairs = tiles.find_correlated_pairs(left, right, 2, 0.5)[0]
        return {"n_pairs": np.array([len(pairs)])}

    result = tiles.compare_all_pairs(
        histories_df, [], count_pairs, "n_pairs long", 2, tile_size=40
    ).collect()
    assert len(result) > 1 and sum(row.n_pairs for row in result) == 40 * 39 // 2
