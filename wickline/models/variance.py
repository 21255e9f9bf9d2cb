"""Conditional variance models, computed recursively over each instrument's full history.

Each history is a single array with at most one entry per day, and instruments are distributed
across the cluster.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.returns import daily_returns, histories

# The GARCH parameter grid is in thousandths: all multiples of 20, then steps of 2 near the best.
_COARSE_STEP = 20
_FINE_STEP = 2
_MAX_PERSISTENCE = 999


def ewma_volatility(candles: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute EWMA volatility and standardise each return by the previous volatility estimate."""

    @F.pandas_udf("array<double>")
    def ewma_udf(return_histories: pd.Series) -> pd.Series:
        def compute_volatility(returns: np.ndarray) -> np.ndarray:
            return np.sqrt(
                pd.Series(returns**2)
                .ewm(alpha=1 - decay, adjust=False)
                .mean()
                .to_numpy()
            )

        return return_histories.map(compute_volatility)

    return (
        histories(daily_returns(candles), "log_ret")
        .withColumn("ewma_vol", ewma_udf("log_ret"))
        .withColumn(
            "before", F.slice(F.array_prepend("ewma_vol", 0.0), 1, F.array_size("day"))
        )
        .select(
            "inst_id", F.inline(F.arrays_zip("day", "log_ret", "ewma_vol", "before"))
        )
        .select(
            "inst_id",
            F.date_from_unix_date("day").alias("dt"),
            "log_ret",
            "ewma_vol",
            F.try_divide("log_ret", "before").alias("surprise"),
        )
    )


def garch_volatility(candles: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit GARCH(1,1) per instrument, fixing the long-run variance at the mean squared return."""
    columns = ["alpha", "beta", "loglik", "next_vol"]

    @F.pandas_udf(", ".join(f"{name} double" for name in columns))
    def garch_udf(return_histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(fit_garch, return_histories)), columns=columns)

    instruments = (
        histories(daily_returns(candles), "log_ret")
        .select(
            "inst_id",
            F.array_size("log_ret").cast("long").alias("n_returns"),
            "log_ret",
        )
        .where(
            (F.col("n_returns") >= min_returns)
            & F.exists("log_ret", lambda value: value != 0)
        )
    )
    return instruments.withColumn("fit", garch_udf("log_ret")).select(
        "inst_id", "n_returns", "fit.*"
    )


def fit_garch(returns: np.ndarray) -> tuple[float, float, float, float]:
    """Return ``alpha``, ``beta``, the Gaussian log-likelihood and the one-step volatility forecast.

    The likelihood often has several local maxima, so the whole grid is searched before refining.
    """
    squared_returns = returns**2
    coarse_grid = np.arange(0, _MAX_PERSISTENCE, _COARSE_STEP)
    _, alpha, beta, _ = _grid_search_garch(squared_returns, coarse_grid, coarse_grid)
    offsets = np.arange(-_COARSE_STEP, _COARSE_STEP + 1, _FINE_STEP)
    loglik, alpha, beta, next_variance = _grid_search_garch(
        squared_returns, alpha + offsets, beta + offsets
    )
    return alpha / 1000, beta / 1000, loglik, float(np.sqrt(next_variance))


def _grid_search_garch(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple:
    """Return ``(loglik, alpha, beta, next_variance)`` for the maximum-likelihood grid point.

    The variance is ``long_run_variance + alpha * excess``, where ``excess`` depends only on beta.
    """
    long_run_variance = squared_returns.mean()
    alphas = alphas[alphas >= 0]
    betas = betas[(betas >= 0) & (betas <= _MAX_PERSISTENCE)]
    decays = betas / 1000
    excess = np.zeros((len(squared_returns) + 1, len(betas)))
    for step, squared_return in enumerate(squared_returns):
        excess[step + 1] = decays * excess[step] + (squared_return - long_run_variance)
    best_fit = (-np.inf,)
    for beta, excess_path in zip(betas, np.ascontiguousarray(excess.T)):
        valid_alphas = alphas[alphas + beta <= _MAX_PERSISTENCE]
        if len(valid_alphas):
            variances = long_run_variance + np.outer(valid_alphas / 1000, excess_path)
            in_sample = variances[:, :-1]
            logliks = -0.5 * (np.log(in_sample) + squared_returns / in_sample).sum(
                axis=1
            )
            best_idx = logliks.argmax()
            if logliks[best_idx] > best_fit[0]:
                best_fit = (
                    float(logliks[best_idx]),
                    int(valid_alphas[best_idx]),
                    int(beta),
                    variances[best_idx, -1],
                )
    return best_fit
