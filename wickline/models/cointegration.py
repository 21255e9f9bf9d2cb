"""Pairwise cointegration tests on log prices (Engle and Granger, 1987)."""

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.returns import instrument_window, daily_closes, histories
from wickline.operators.tiles import Tile, compare_all_pairs, find_correlated_pairs
from wickline.support.scratch import materialize

# Critical values of the unit-root t statistic: about 0.1% in sample, to allow for multiple
# testing, and 5% out of sample, where the spread's mean and weights are already fixed.
FITTED_CRITICAL_VALUE = -4.6
HELD_OUT_CRITICAL_VALUE = -1.94

_STATISTICS = (
    "hedge_ratio",
    "intercept",
    "spread_std",
    "half_life_days",
    "t_stat",
    "held_out_t_stat",
    "last_z",
)

# Indices of the regression terms in a pair's cross-product matrix, summed over daily steps.
_ONE, _LEVEL_A, _LEVEL_B, _CHANGE_A, _CHANGE_B = range(5)
_SWAPPED_TERM_ORDER = [_ONE, _LEVEL_B, _LEVEL_A, _CHANGE_B, _CHANGE_A]

# Each pair needs 50 sums, so these tiles are smaller than those used for correlations.
_TILE_SIZE = 256

# A spread standard deviation this small is rounding error from exactly proportional prices.
_MIN_SPREAD = 1e-6


def find_cointegrated_pairs(
    candles: DataFrame,
    fit_days: int = 270,
    held_out_days: int = 90,
    min_days: int = 100,
    tile_size: int = _TILE_SIZE,
) -> DataFrame:
    """Return the instrument pairs with a mean-reverting spread in each period.

    Cointegration changes over time, so the history is split into periods of
    ``fit_days + held_out_days``, the latest ending on the table's last date. The spread is
    ``ln(close of inst_a) - hedge_ratio * ln(close of inst_b) - intercept``, fitted on ``n_days``
    of a period's first ``fit_days``. To limit false positives from multiple testing, a pair is
    returned only if the same spread rejects a unit root on both the fitted and the held-out days.
    ``last_z`` is the z-score of the spread's last value.

    Every pair with at least ``min_days`` of overlap is tested, whether positively or negatively
    correlated. No index can prune candidates, so the cost is quadratic in the universe size.
    """
    period_days = fit_days + held_out_days
    days_left = F.pmod(
        F.datediff(candles.agg(F.max("dt")).scalar(), "dt"), F.lit(period_days)
    )
    # Rebase dates to the start of their period so that all periods share matrix columns.
    closes = (
        _drop_price_spikes(daily_closes(candles).withColumn("value", F.log("close")))
        .withColumn("days_left", days_left)
        .select(
            "inst_id",
            F.date_add("dt", "days_left").alias("period_end"),
            F.date_from_unix_date(period_days - 1 - F.col("days_left")).alias("dt"),
            "value",
        )
    )
    price_paths = histories(closes, "value", by=["period_end"]).filter(
        F.array_size("day") > min_days
    )

    def evaluate_pairs(left: Tile, right: Tile) -> dict[str, np.ndarray]:
        a, b, _, _ = find_correlated_pairs(left, right, min_days, -np.inf)
        swap = (left.ids[a] > right.ids[b]).astype(bool)
        is_held_out = left.days[1:] >= fit_days
        fit_sums, held_out_sums = (
            _compute_cross_products(left, right, a, b, swap, mask)
            for mask in (~is_held_out, is_held_out)
        )
        results = {
            "inst_a": np.where(swap, right.ids[b], left.ids[a]),
            "inst_b": np.where(swap, left.ids[a], right.ids[b]),
            "n_days": fit_sums[:, _ONE, _ONE].astype(np.int64),
            **_engle_granger(fit_sums, held_out_sums),
        }
        keep = (
            (results["n_days"] >= min_days)
            & (results["spread_std"] > _MIN_SPREAD)
            & (results["t_stat"] <= FITTED_CRITICAL_VALUE)
            & (results["held_out_t_stat"] <= HELD_OUT_CRITICAL_VALUE)
        )
        results = {name: values[keep] for name, values in results.items()}
        last_left, last_right = _last_common_values(left, right, a[keep], b[keep])
        last_a = np.where(swap[keep], last_right, last_left)
        last_b = np.where(swap[keep], last_left, last_right)
        last_spread = last_a - results["hedge_ratio"] * last_b - results["intercept"]
        return results | {"last_z": last_spread / results["spread_std"]}

    stat_fields = ", ".join(f"{name} double" for name in _STATISTICS)
    schema = f"inst_a string, inst_b string, n_days long, {stat_fields}"
    price_paths = materialize(price_paths, "price-paths")
    return compare_all_pairs(
        price_paths, ["period_end"], evaluate_pairs, schema, min_days, tile_size
    )


def _drop_price_spikes(closes: DataFrame) -> DataFrame:
    """Drop closes over twice or under half both neighbours, as these mimic mean reversion."""
    diff_prev = F.col("value") - F.lag("value").over(instrument_window())
    diff_next = F.col("value") - F.lead("value").over(instrument_window())
    is_spike = (diff_prev * diff_next > 0) & (
        F.least(F.abs(diff_prev), F.abs(diff_next)) > math.log(2)
    )
    return closes.withColumn("is_spike", is_spike).filter(
        ~F.col("is_spike").eqNullSafe(True)
    )


def _compute_cross_products(
    left: Tile,
    right: Tile,
    a: np.ndarray,
    b: np.ndarray,
    swap: np.ndarray,
    mask: np.ndarray,
) -> np.ndarray:
    """Return each pair's 5x5 cross-product matrix over its shared daily steps within ``mask``.

    These sums are sufficient statistics for every regression here. Each takes one matrix product.
    """

    def build_terms(
        tile: Tile, level: int, change: int
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        valid = (
            tile.present[:, 1:] * tile.present[:, :-1] * (np.diff(tile.days) == 1)
        )[:, mask]
        return valid, {
            level: tile.values[:, :-1][:, mask],
            change: np.diff(tile.values)[:, mask],
        }

    sides = build_terms(left, _LEVEL_A, _CHANGE_A), build_terms(
        right, _LEVEL_B, _CHANGE_B
    )
    sums = np.empty((len(a), 5, 5))
    for i, j in itertools.combinations_with_replacement(range(5), 2):
        lhs, rhs = (
            valid * terms.get(i, 1.0) * terms.get(j, 1.0) for valid, terms in sides
        )
        sums[:, i, j] = sums[:, j, i] = (lhs @ rhs.T)[a, b]
    sums[swap] = sums[swap][:, _SWAPPED_TERM_ORDER][:, :, _SWAPPED_TERM_ORDER]
    return sums


def _engle_granger(
    fit_sums: np.ndarray, held_out_sums: np.ndarray
) -> dict[str, np.ndarray]:
    """Regress log price A on log price B, then test the residuals for a unit root."""
    with np.errstate(divide="ignore", invalid="ignore"):
        means = fit_sums / fit_sums[:, :1, :1]
        mean_a = means[:, _ONE, _LEVEL_A]
        mean_b = means[:, _ONE, _LEVEL_B]
        covariance = means[:, _LEVEL_A, _LEVEL_B] - mean_a * mean_b
        hedge_ratio = covariance / (means[:, _LEVEL_B, _LEVEL_B] - mean_b**2)
        intercept = mean_a - hedge_ratio * mean_b

        level, change = np.zeros((2, len(fit_sums), 5))
        level[:, _ONE], level[:, _LEVEL_A], level[:, _LEVEL_B] = (
            -intercept,
            1.0,
            -hedge_ratio,
        )
        change[:, _CHANGE_A], change[:, _CHANGE_B] = 1.0, -hedge_ratio
        slope, t_stat = _dickey_fuller(fit_sums, level, change)
        return {
            "hedge_ratio": hedge_ratio,
            "intercept": intercept,
            "spread_std": np.sqrt(_bilinear_form(means, level, level)),
            # Half-life is undefined if the spread overshoots its mean within a day, so report 0.
            "half_life_days": np.where(slope > -1, -math.log(2) / np.log1p(slope), 0.0),
            "t_stat": t_stat,
            "held_out_t_stat": _dickey_fuller(held_out_sums, level, change)[1],
        }


def _dickey_fuller(
    sums: np.ndarray, level: np.ndarray, change: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Regress the spread's next change on its level and return the slope and its t statistic."""
    sum_xx = _bilinear_form(sums, level, level)
    sum_xy = _bilinear_form(sums, level, change)
    slope = sum_xy / sum_xx
    residual_var = (_bilinear_form(sums, change, change) - slope * sum_xy) / (
        sums[:, _ONE, _ONE] - 1
    )
    return slope, slope / np.sqrt(residual_var / sum_xx)


def _bilinear_form(sums: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Compute ``u @ sums @ v`` for each pair, where ``u`` and ``v`` are term coefficients."""
    return np.einsum("pi,pij,pj->p", u, sums, v)


def _last_common_values(
    left: Tile, right: Tile, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    common = (left.present > 0)[a] & (right.present > 0)[b]
    last_idx = len(left.days) - 1 - common[:, ::-1].argmax(axis=1)
    return left.values[a, last_idx], right.values[b, last_idx]
