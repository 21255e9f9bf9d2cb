"""Quarterly risk parity portfolios, in which all instruments have equal risk contributions.

Let ``u`` be an instrument's demeaned returns, indexed by day of the quarter and normalised to unit
length, and ``y`` its weight times its volatility. With correlation shrinkage ``s``, equal risk
contributions require ``y * (s * y + (1 - s) * u . f) = 1``, where ``f``, the sum of all ``y * u``,
is the portfolio return vector. Given ``f``, this quadratic is solved independently per instrument.

The unknown therefore has one entry per day regardless of the number of instruments, and no
covariance matrix is built. It minimises a strictly convex objective and is found with Newton's
method, where each iteration only needs a sum over the instruments.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline import defaults
from wickline.operators.returns import daily_returns
from wickline.operators.selection import filter_quote_currency
from wickline.support.scratch import materialize

QUARTER_DAYS = 92
MAX_PASSES = 200
_SETTLED_STEP = 1e-7
_ROUNDING = 1e-12


def compute_risk_parity_weights(
    candles: DataFrame,
    currency: str = defaults.SETTLEMENT_CURRENCY,
    min_returns: int = 60,
    min_vol: float = 0.001,
    shrinkage: float = 0.1,
) -> DataFrame:
    """Return ``n_returns``, ``vol``, ``weight`` and ``portfolio_vol`` per quarter and instrument.

    Each quarter includes instruments quoted in ``currency`` with at least ``min_returns`` returns
    and volatility above ``min_vol``, which excludes cash-like instruments. Off-diagonal covariances
    are reduced by the fraction ``shrinkage``. Weights are positive and sum to one. Values are not
    annualised. Raises ``RuntimeError`` if the solver does not converge.
    """
    if not 0 < shrinkage < 1 or min_vol < 0:
        raise ValueError(
            "shrinkage must be within (0, 1), and min_vol cannot be negative"
        )
    constituents = _select_constituents(
        daily_returns(filter_quote_currency(candles, currency)), min_returns, min_vol
    )
    constituents = materialize(constituents, "portfolio-members")
    # Both broadcast tables have only one row per quarter.
    portfolio_returns = candles.sparkSession.createDataFrame(
        [
            (quarter, vector.tolist())
            for quarter, vector in _solve_portfolio_returns(
                constituents, shrinkage
            ).items()
        ],
        "quarter date, run array<double>",
    )
    products = F.zip_with(
        "days", "unit", lambda day, unit_return: unit_return * F.get("run", day)
    )
    linear_coef = (1 - shrinkage) * F.aggregate(
        products, F.lit(0.0), lambda acc, x: acc + x
    )
    scaled_weight = 2 / (F.col("pull") + F.sqrt(F.col("pull") ** 2 + 4 * shrinkage))
    holdings = (
        constituents.join(F.broadcast(portfolio_returns), "quarter")
        .withColumn("pull", linear_coef)
        .select(
            "quarter",
            "inst_id",
            "n_returns",
            "vol",
            (scaled_weight / F.col("vol")).alias("holding"),
        )
    )
    # Before normalisation, each holding contributes exactly one to the portfolio variance.
    totals = holdings.groupBy("quarter").agg(
        F.sum("holding").alias("total"),
        (F.sqrt(F.count("*")) / F.sum("holding")).alias("portfolio_vol"),
    )
    weight = (F.col("holding") / F.col("total")).alias("weight")
    return holdings.join(F.broadcast(totals), "quarter").select(
        "quarter", "inst_id", "n_returns", "vol", weight, "portfolio_vol"
    )


def _select_constituents(
    returns: DataFrame, min_returns: int, min_vol: float
) -> DataFrame:
    """Return eligible instruments per quarter with normalised returns (``unit``) and ``days``."""
    quarter = F.trunc("dt", "quarter")
    grouped = returns.groupBy(quarter.alias("quarter"), "inst_id").agg(
        F.count("*").alias("n_returns"),
        F.avg("log_ret").alias("mean"),
        F.stddev_pop("log_ret").alias("vol"),
        F.collect_list(
            F.struct(F.datediff("dt", quarter).alias("day"), "log_ret")
        ).alias("steps"),
    )
    norm = F.col("vol") * F.sqrt("n_returns")
    is_eligible = (
        (F.col("n_returns") >= min_returns) & (F.col("vol") > min_vol) & ~F.isnan("vol")
    )
    return grouped.filter(is_eligible).select(
        "quarter",
        "inst_id",
        "n_returns",
        "vol",
        F.col("steps.day").alias("days"),
        F.transform("steps.log_ret", lambda r: (r - F.col("mean")) / norm).alias(
            "unit"
        ),
    )


@dataclass
class _NewtonSolver:
    """Backtracking Newton solver for one quarter. Halves the step if the objective increases."""

    run: np.ndarray = field(default_factory=lambda: np.zeros(QUARTER_DAYS))
    step: np.ndarray = field(default_factory=lambda: np.zeros(QUARTER_DAYS))
    objective: float = np.inf
    is_settled: bool = False

    @property
    def trial(self) -> np.ndarray:
        return self.run + self.step

    def advance(self, sums: np.ndarray, shrinkage: float) -> None:
        """Run one iteration using the summed ``_compute_newton_terms`` at the trial point."""
        trial = self.trial
        (objective_sum,), implied_returns, curvature = np.split(
            sums, [1, 1 + QUARTER_DAYS]
        )
        objective = (1 - shrinkage) * trial @ trial / 2 + objective_sum
        if objective > self.objective + _ROUNDING * (abs(objective) + 1):
            self.step = self.step / 2
            return
        hessian = np.eye(QUARTER_DAYS) + (1 - shrinkage) * curvature.reshape(
            QUARTER_DAYS, -1
        )
        self.run, self.objective = trial, objective
        self.step = np.linalg.solve(hessian, implied_returns - trial)
        self.is_settled = np.abs(self.step).max() <= _SETTLED_STEP


def _solve_portfolio_returns(
    constituents: DataFrame, shrinkage: float
) -> dict[date, np.ndarray]:
    """Solve for each quarter's ``f``, updating all unconverged quarters in each pass."""
    solvers = {
        quarter: _NewtonSolver()
        for (quarter,) in constituents.select("quarter").distinct().collect()
    }
    for _ in range(MAX_PASSES):
        trials = {
            quarter: solver.trial
            for quarter, solver in solvers.items()
            if not solver.is_settled
        }
        if not trials:
            return {quarter: solver.trial for quarter, solver in solvers.items()}
        for quarter, sums in _aggregate_newton_terms(
            constituents, trials, shrinkage
        ).collect():
            solvers[quarter].advance(sums.toArray(), shrinkage)
    raise RuntimeError(f"the risk parity weights did not settle in {MAX_PASSES} passes")


def _aggregate_newton_terms(
    constituents: DataFrame, runs: dict[date, np.ndarray], shrinkage: float
) -> DataFrame:
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            unit_returns = np.zeros((batch.num_rows, QUARTER_DAYS))
            row_indices = np.repeat(
                np.arange(batch.num_rows), batch["days"].value_lengths()
            )
            unit_returns[row_indices, batch["days"].flatten().to_numpy()] = (
                batch["unit"].flatten().to_numpy()
            )
            quarters = batch["quarter"].to_numpy(zero_copy_only=False)
            for quarter in np.unique(quarters).tolist():
                terms = _compute_newton_terms(
                    unit_returns[quarters == np.datetime64(quarter)],
                    runs[quarter],
                    shrinkage,
                )
                sums[quarter] = sums.get(quarter, 0) + terms
        if sums:
            yield pa.record_batch({"quarter": list(sums), "sums": list(sums.values())})

    unconverged = constituents.filter(F.col("quarter").isin(list(runs))).select(
        "quarter", "days", "unit"
    )
    partial_sums = unconverged.mapInArrow(
        aggregate_partition, "quarter date, sums array<double>"
    )
    return partial_sums.groupBy("quarter").agg(Summarizer.sum(array_to_vector("sums")))


def _compute_newton_terms(
    unit_returns: np.ndarray, run: np.ndarray, shrinkage: float
) -> np.ndarray:
    """Return these instruments' contributions to the objective, implied returns and Hessian."""
    linear_coef = (1 - shrinkage) * unit_returns @ run
    sqrt_discriminant = np.sqrt(linear_coef**2 + 4 * shrinkage)
    scaled_weights = 2 / (linear_coef + sqrt_discriminant)
    objective = np.sum(np.log(scaled_weights) + shrinkage * scaled_weights**2 / 2)
    curvature = unit_returns.T * (scaled_weights / sqrt_discriminant) @ unit_returns
    return np.concatenate(
        [[objective], scaled_weights @ unit_returns, curvature.ravel()]
    )
