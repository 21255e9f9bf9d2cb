"""Granger causality tests between an instrument's absolute returns and a macro series.

Each history is a single array with at most one entry per day, and instruments are distributed
across the cluster.
"""

import math

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline import defaults
from wickline.functions.numeric import ZERO_TOLERANCE, is_positive
from wickline.operators.features import join_deduplicated_macro
from wickline.operators.returns import daily_closes, histories
from wickline.support.skew import spread


def volatility_spillover(
    candles: DataFrame,
    observations: DataFrame,
    series: str = defaults.VOLATILITY_INDEX,
    lags: int = 5,
    min_days: int = 60,
) -> DataFrame:
    """Test Granger causality from ``series`` to each instrument (``from_index``) and in reverse.

    Uses absolute log returns and the log of the series on their common dates. Each is regressed on
    its own ``lags`` past values (restricted model), then also on the other's (unrestricted model).
    The F statistic and p-value are null if the unrestricted model fits exactly or is singular.
    """

    @F.pandas_udf("f_stat double, p_value double")
    def granger_udf(
        directions: pd.Series, closes: pd.Series, values: pd.Series
    ) -> pd.DataFrame:
        def run_test(
            direction: str, close: np.ndarray, value: np.ndarray
        ) -> tuple[float, float]:
            pair = np.abs(np.log(close[1:] / close[:-1])), np.log(value[1:])
            return granger_test(
                *(pair if direction == "from_index" else pair[::-1]), lags
            )

        return pd.DataFrame(
            map(run_test, directions, closes, values), columns=["f_stat", "p_value"]
        )

    daily = join_deduplicated_macro(
        daily_closes(candles), observations.where(is_positive("value")), series
    )
    daily = spread(daily.where(F.col("macro_value").isNotNull()), "inst_id")
    return (
        histories(daily, "close", "macro_value")
        .withColumn("n_days", (F.size("day") - 1 - lags).cast("long"))
        .where(F.col("n_days") >= max(min_days, 2 * lags + 2))
        .withColumn("direction", F.explode(F.lit(["from_index", "to_index"])))
        .withColumn("test", granger_udf("direction", "close", "macro_value"))
        .select("inst_id", "direction", "n_days", "test.*")
    )


def granger_test(
    target: np.ndarray, predictor: np.ndarray, lags: int
) -> tuple[float, float]:
    """Return the F statistic and p-value for the lags of ``predictor``, or NaN if undefined.

    A single QR decomposition covers both models, which avoids catastrophic cancellation when
    comparing their residual sums of squares.
    """
    target_windows, predictor_windows = (
        sliding_window_view(values, lags + 1) for values in (target, predictor)
    )
    matrix = np.column_stack(
        [target_windows[:, :-1], predictor_windows[:, :-1], target_windows[:, -1]]
    )
    matrix = matrix - matrix.mean(axis=0)
    if (
        not np.isfinite(matrix).all()
        or np.abs(matrix).max(axis=0).min() <= ZERO_TOLERANCE
    ):
        return math.nan, math.nan
    r_factor = np.linalg.qr(matrix, mode="r")
    rss = r_factor.diagonal() ** 2
    residual_ratios = rss[:-1] / (matrix[:, :-1] ** 2).sum(axis=0)
    if min(residual_ratios.min(), rss[-1]) <= ZERO_TOLERANCE:
        return math.nan, math.nan
    residual_dof = len(matrix) - 2 * lags - 1
    statistic = (r_factor[lags:-1, -1] ** 2).sum() / lags / (rss[-1] / residual_dof)
    return statistic, f_survival_function(statistic, lags, residual_dof)


def f_survival_function(
    statistic: float, numerator_dof: int, denominator_dof: int
) -> float:
    """Return ``P(F > statistic)`` for an F distribution with the given degrees of freedom."""
    total = denominator_dof + numerator_dof * statistic
    x = denominator_dof / total
    complement = numerator_dof * statistic / total
    a, b = denominator_dof / 2, numerator_dof / 2
    # The series converges quickly only below the mean, so use the symmetry relation above it.
    if x < (a + 1) / (a + b + 2):
        return _incomplete_beta(x, a, b)
    return 1 - _incomplete_beta(complement, b, a)


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularized incomplete beta function by its positive hypergeometric series."""
    if x <= 0:
        return 0.0
    total, term, step = 0.0, 1.0, 0
    while term > 1e-17 * total:
        total = total + term
        term = term * x * (a + b + step) / (a + 1 + step)
        step = step + 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) * total / a
