"""Test pair searches against brute-force results on synthetic universes spanning multiple tiles."""

import numpy as np
import pytest

from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows, run_sql
from tests.samples import make_candles_from_returns, history
from wickline.models.cointegration import find_cointegrated_pairs
from wickline.operators import comovement
from wickline.queries import market
from wickline.sources.datasets import load


def test_clusters_are_transitive_across_tiles(spark, tmp_path):
    rng = np.random.default_rng(1)
    factors = rng.normal(0, 0.02, (4, 150))
    # Each series in the chain is highly correlated with its neighbours only.
    angles = np.arange(12) * 0.25
    chain = [
        np.cos(angle) * factors[0] + np.sin(angle) * factors[1] for angle in angles
    ]
    correlated = [factors[2] + rng.normal(0, 0.002, 150) for _ in range(15)]
    independent = [rng.normal(0, 0.02, 150) for _ in range(8)]
    inst_ids = rng.permutation(100)
    rows = [
        row
        for inst_id, returns in zip(inst_ids, chain + correlated + independent)
        for row in make_candles_from_returns(f"I{inst_id}", returns)
    ]
    rows += history("FLAT", [2.0] * 150) + history(
        "STEADY", [2.0**power for power in range(150)]
    )
    rows += make_candles_from_returns("SHORT", factors[2][:59]) + history(
        "SINGLE", [1.0]
    )
    data_dir = samples.write_tables(
        tmp_path, daily_candles=[row for row in rows if rng.random() > 0.01]
    )

    clusters_df = comovement.correlation_clusters(
        load(spark, data_dir, "daily_candles"), tile_size=6
    )
    assert_matches_sql(clusters_df, market.CORRELATION_CLUSTERS_SQL, data_dir)
    assert {row.cluster_size for row in clusters_df.collect()} == {1, 12, 15}


def test_finds_all_near_duplicates_in_small_universe(spark, spoiled_dir):
    pairs_df = market.approx_twin_instruments(spark, spoiled_dir)
    assert_matches_sql(pairs_df, market.ALL_TWIN_INSTRUMENTS_SQL, spoiled_dir)


def test_near_duplicate_hashing_has_high_recall_despite_gaps_and_outliers(
    spark, tmp_path
):
    rng, rows = np.random.default_rng(2), []
    common_factor = rng.normal(0, 0.01, 90)
    for pair in range(150):
        returns = common_factor + rng.normal(0, 0.02, 90)
        candles_a, candles_b = (
            make_candles_from_returns(
                f"{prefix}{pair}", returns + rng.normal(0, 0.0035, 90)
            )
            for prefix in "AB"
        )
        if pair < 50:
            # Series A ends early, and series B has a 10x outlier close after that.
            candles_a, candles_b[85]["close"] = (
                candles_a[:80],
                candles_b[85]["close"] * 10,
            )
        rows += candles_a + candles_b
    for index in range(40):
        rows += make_candles_from_returns(
            f"C{index}", 3 * common_factor + rng.normal(0, 0.002, 90)
        )
    data_dir = samples.write_tables(tmp_path, daily_candles=rows)

    expected = {
        row[:3]: row
        for row in to_sorted_rows(run_sql(market.ALL_TWIN_INSTRUMENTS_SQL, data_dir))
    }
    actual = to_sorted_rows(
        comovement.find_near_duplicate_instruments(
            load(spark, data_dir, "daily_candles"), tile_size=24
        )
    )
    assert_same_rows(actual, [expected[row[:3]] for row in actual])
    assert len({row[:3] for row in actual}) == len(actual)
    for group in "AC":
        n_actual, n_expected = (
            sum(row[1][0] == group for row in pairs) for pairs in (actual, expected)
        )
        assert n_actual >= 0.95 * n_expected > 100


def test_cointegration_is_reported_only_for_period_where_it_holds(spark):
    rng = np.random.default_rng(4)
    walk, drift = np.cumsum(rng.normal(0, 0.03, (2, 720)), axis=1)
    spread = np.concatenate([rng.normal(0, 0.01, 360), drift[:360]])
    candles_a = history("A", np.exp(walk + spread).tolist())
    candles_b = history("B", np.exp(walk).tolist())
    pairs_df = find_cointegrated_pairs(samples.candles(spark, candles_a, candles_b))
    assert to_sorted_rows(pairs_df.select("period_end", "inst_a", "inst_b")) == [
        (samples.day(359), "A", "B")
    ]


@pytest.mark.parametrize("tile_size", [8, 1024])
def test_finds_cointegrated_pairs_and_excludes_independent_random_walks(
    spark, tile_size
):
    rng, rows = np.random.default_rng(3), []
    for pair in range(12):
        walk = np.cumsum(rng.normal(0, 0.03, 365))
        spread = np.zeros(365)
        for step in range(1, 365):
            spread[step] = 0.5 ** (1 / 2) * spread[step - 1] + rng.normal(0, 0.01)
        closes = np.exp(1.5 * walk + 0.7 + spread)
        closes[100] *= 10
        rows += history(f"A{pair}", closes.tolist()) + history(
            f"B{pair}", np.exp(walk).tolist()
        )
    rows += history("FLAT", [1.0] * 365) + history("NULL", [None] * 365)

    candles_df = samples.candles(spark, rows, rows[:9])
    pairs = find_cointegrated_pairs(candles_df, tile_size=tile_size).collect()
    assert len(pairs) >= 9
    for pair in pairs:
        assert pair.period_end == samples.day(364)
        assert (pair.inst_a, pair.inst_b) == (
            f"A{pair.inst_a[1:]}",
            f"B{pair.inst_a[1:]}",
        )
        assert (
            pair.hedge_ratio == pytest.approx(1.5, abs=0.1)
            and 1.2 < pair.half_life_days < 3
        )


def test_finds_inverse_and_partially_overlapping_pairs(spark):
    rng = np.random.default_rng(5)
    walk_ab, walk_cd = np.cumsum(rng.normal(0, 0.03, (2, 360)), axis=1)
    noise = rng.normal(0, 0.01, (2, 360))
    rows = history("A", np.exp(noise[0] - walk_ab).tolist()) + history(
        "B", np.exp(walk_ab).tolist()
    )
    rows += history("C", np.exp(noise[1] + walk_cd)[150:].tolist(), first=150)
    rows += history("D", np.exp(walk_cd).tolist())
    pairs = find_cointegrated_pairs(samples.candles(spark, rows)).collect()
    actual = sorted(
        (pair.inst_a, pair.inst_b, round(pair.hedge_ratio)) for pair in pairs
    )
    assert actual == [("A", "B", -1), ("C", "D", 1)]
