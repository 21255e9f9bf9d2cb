"""Test Granger F-statistics against two OLS fits, and p-values against numerical integration."""

import math

import numpy as np
import pytest

from tests import samples
from wickline.models.spillover import (
    f_survival_function,
    granger_test,
    volatility_spillover,
)


def naive_granger_statistic(target: np.ndarray, predictor: np.ndarray) -> float:
    def compute_rss(*regressors: np.ndarray) -> float:
        steps = range(5, len(target))
        design = np.array(
            [
                [1, *(x for series in regressors for x in series[t - 5 : t])]
                for t in steps
            ]
        )
        return np.linalg.lstsq(design, target[5:])[1][0]

    restricted_rss = compute_rss(target)
    unrestricted_rss = compute_rss(target, predictor)
    return (
        (restricted_rss - unrestricted_rss)
        / 5
        / (unrestricted_rss / (len(target) - 16))
    )


@pytest.mark.parametrize("freedom", [49, 50, 800])
@pytest.mark.parametrize("statistic", [0.0, 0.3, 1.0, 2.4, 40.0])
def test_f_survival_function_matches_numerical_integration(statistic, freedom):
    a = freedom / 2
    b = 2.5
    upper = freedom / (freedom + 5 * statistic)
    x = (np.arange(1_000_000) + 0.5) / 1_000_000 * upper
    scale = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b))
    integral = scale * upper * (x ** (a - 1) * (1 - x) ** (b - 1)).mean()
    assert f_survival_function(statistic, 5, freedom) == pytest.approx(
        integral, rel=1e-6, abs=0
    )


def test_granger_returns_nan_for_perfect_or_rank_deficient_fits():
    noise = np.random.default_rng(0).random(101)
    pairs = [(noise[:-1], noise[1:]), (noise, 2 * noise), (noise, np.arange(101.0) % 2)]
    for pair in [*pairs, (noise, np.ones(101))]:
        assert np.isnan(granger_test(*pair, 5)).all()


def test_simulated_spillover_is_detected_only_in_causal_direction(spark):
    rng = np.random.default_rng(1)
    log_levels = rng.normal(3, 0.3, 300)
    abs_returns = 0.01 * log_levels[:-1] + rng.uniform(0, 0.005, 299)
    closes = np.exp(np.cumsum([0, *(abs_returns * rng.choice([-1, 1], 299))])).tolist()
    # The index is observed every other day, so closes on the days in between must be ignored.
    signal_rows = [
        samples.make_candle("LED", 2 * n, close) for n, close in enumerate(closes)
    ]
    other_rows = [samples.make_candle("LED", 2 * n + 1, 77.0) for n in range(300)]
    other_rows += samples.history("FLAT", [1.0] * 131) + samples.history(
        "SHORT", closes[:130]
    )
    observations = samples.observations(
        spark, zip(range(0, 600, 2), np.exp(log_levels).tolist()), "X"
    )
    candles = samples.candles(spark, signal_rows * 2, other_rows)
    result = volatility_spillover(candles, observations, "X").collect()
    rows = {row[:2]: row for row in result}
    assert {key: row.n_days for key, row in rows.items()} == {
        (name, direction): n_days
        for name, n_days in (("LED", 294), ("FLAT", 60))
        for direction in ("from_index", "to_index")
    }
    assert rows["LED", "from_index"].f_stat == pytest.approx(
        naive_granger_statistic(abs_returns, log_levels[1:])
    )
    assert rows["LED", "to_index"].f_stat == pytest.approx(
        naive_granger_statistic(log_levels[1:], abs_returns)
    )
    assert (
        rows["LED", "from_index"].p_value < 1e-20
        and rows["LED", "to_index"].p_value > 0.01
    )
    assert (
        rows["FLAT", "from_index"][3:] == rows["FLAT", "to_index"][3:] == (None, None)
    )
