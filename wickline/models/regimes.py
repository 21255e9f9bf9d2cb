"""Calm and turbulent regime detection with one hidden Markov model shared by all instruments.

Returns, divided by the instrument's median absolute return, follow a Student t distribution whose
scale depends on the hidden state. Transition probabilities depend on that day's volatility index
band. Each Baum-Welch pass runs over the histories on the executors and aggregates a few dozen
expected counts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline import defaults
from wickline.operators.exposures import MACRO_REGIMES, classify_macro_regime
from wickline.operators.macro import forward_fill_series
from wickline.operators.returns import daily_returns, histories
from wickline.support.scratch import materialize

N_BANDS = len(MACRO_REGIMES)

_DEGREES_OF_FREEDOM = 5.0
_HISTORY_BATCH_SIZE = 512


class ConvergenceError(RuntimeError):
    """Raised when the fit does not converge within the maximum number of passes."""


class RegimeModel(NamedTuple):
    """Per-state return ``scales`` and daily state exit probabilities ``switch[band, state]``."""

    scales: np.ndarray
    switch: np.ndarray


def regime_histories(
    candles: DataFrame, observations: DataFrame, series: str = defaults.VOLATILITY_INDEX
) -> DataFrame:
    """Build per-instrument arrays of ``day``, ``log_ret``, the scaled return ``z`` and ``band``."""
    band = (
        F.array_position(F.lit(MACRO_REGIMES), classify_macro_regime(F.col("level")))
        - 1
    )
    nonzero_abs_return = F.nullif(F.abs("log_ret"), F.lit(0.0))
    z = F.col("log_ret") / F.median(nonzero_abs_return).over(
        Window.partitionBy("inst_id")
    )
    returns = (
        daily_returns(candles)
        .join(
            forward_fill_series(candles, observations, {"level": series}), "dt", "left"
        )
        .withColumns({"band": band, "z": F.coalesce(z, F.lit(0.0))})
    )
    return materialize(histories(returns, "log_ret", "z", "band"), "regime-histories")


def fit_regimes(
    histories: DataFrame, max_passes: int = 300, tolerance: float = 2e-5
) -> RegimeModel:
    """Fit the model until the log-likelihood per return improves by less than ``tolerance``.

    Plain EM converges slowly, so this uses adaptive overrelaxation (Salakhutdinov and Roweis,
    2003): increase the step size while the likelihood improves, and otherwise fall back to the
    plain EM update. Raises ``ConvergenceError`` if not converged after ``max_passes``.
    """
    model = best_model = RegimeModel(np.array([0.9, 2.0]), np.full((N_BANDS, 2), 0.03))
    best_loglik, step_size = -np.inf, 1.0
    for _ in range(max_passes):
        loglik, updated_model = _baum_welch_pass(histories, model)
        if loglik < best_loglik and step_size > 1:
            model, step_size = best_model, 1.0
            continue
        gain = loglik - best_loglik
        best_loglik = loglik
        best_model = updated_model
        if gain < tolerance:
            break
        step_size *= 1.5
        model = _overrelax_step(model, updated_model, step_size)
    else:
        raise ConvergenceError(
            f"the regime model had not settled after {max_passes} passes"
        )
    order = np.argsort(best_model.scales)
    return RegimeModel(best_model.scales[order], best_model.switch[:, order])


def predict_state_probabilities(histories: DataFrame, model: RegimeModel) -> DataFrame:
    """Return smoothed state probabilities for each instrument and day, given the full history.

    ``p_turbulent_so_far`` is the filtered probability. Like a live signal, it uses only returns up
    to that day, each scaled by the expanding median absolute return.
    """

    @F.arrow_udf("so_far array<double>, overall array<double>")
    def predict_turbulence(log_ret: pa.Array, z: pa.Array, band: pa.Array) -> pa.Array:
        filtered, smoothed = [], []
        for start in range(0, len(z), _HISTORY_BATCH_SIZE):
            chunk = slice(start, start + _HISTORY_BATCH_SIZE)
            posteriors = _forward_backward(model, z[chunk], band[chunk])
            online = _forward_backward(
                model, _scale_by_expanding_median(log_ret[chunk]), band[chunk]
            )
            filtered.append(online.filtered[..., 1].T[online.present.T])
            smoothed.append(posteriors.smoothed[..., 1].T[posteriors.present.T])
        offsets = np.concatenate([[0], np.cumsum(z.value_lengths().to_numpy())]).astype(
            np.int32
        )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, np.concatenate(parts))
            for parts in (filtered, smoothed)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["so_far", "overall"])

    p_turbulent = F.col("overall")
    return (
        histories.withColumn("beliefs", predict_turbulence("log_ret", "z", "band"))
        .select("inst_id", "day", "log_ret", "beliefs.*")
        .select(
            "inst_id", F.inline(F.arrays_zip("day", "log_ret", "so_far", "overall"))
        )
        .select(
            "inst_id",
            F.date_from_unix_date("day").alias("dt"),
            "log_ret",
            (1 - p_turbulent).alias("p_calm"),
            p_turbulent.alias("p_turbulent"),
            F.col("so_far").alias("p_turbulent_so_far"),
            F.when(p_turbulent > 0.5, "turbulent").otherwise("calm").alias("state"),
        )
    )


def _scale_by_expanding_median(returns: pa.Array) -> pa.Array:
    """Divide each return by its history's inclusive expanding median of nonzero magnitudes."""
    lengths = returns.value_lengths().to_numpy()
    values = returns.flatten().to_numpy()
    magnitudes = pd.Series(np.abs(values)).where(values != 0)
    medians = (
        magnitudes.groupby(np.repeat(np.arange(len(lengths)), lengths))
        .expanding()
        .median()
    )
    offsets = np.append(0, lengths.cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.nan_to_num(values / medians.to_numpy()))


class _StatePosteriors(NamedTuple):
    """Forward-backward output indexed by step, instrument and state. ``present`` masks padding."""

    z: np.ndarray
    band: np.ndarray
    present: np.ndarray
    filtered: np.ndarray
    smoothed: np.ndarray
    leaves: np.ndarray
    loglik: float


def _forward_backward(
    model: RegimeModel, z_lists: pa.Array, band_lists: pa.Array
) -> _StatePosteriors:
    lengths = z_lists.value_lengths().to_numpy()
    present = np.arange(lengths.max())[:, None] < lengths
    z = np.zeros(present.shape)
    band = np.zeros(present.shape, dtype=int)
    z.T[present.T] = z_lists.flatten().to_numpy()
    band.T[present.T] = band_lists.flatten().to_numpy()

    squared = (z[..., None] / model.scales) ** 2
    density = (1 + squared / _DEGREES_OF_FREEDOM) ** (
        -(_DEGREES_OF_FREEDOM + 1) / 2
    ) / model.scales
    # A zero return is more often a halt than a quiet day, so treat it as missing, like padding.
    density[z == 0] = 1.0
    switch = model.switch[band]

    filtered, predicted = np.empty((2, *density.shape))
    state_probs = np.full(density.shape[1:], 0.5)
    for step in range(len(z)):
        outflow = state_probs * switch[step]
        predicted[step] = state_probs - outflow + outflow[:, ::-1]
        state_probs = predicted[step] * density[step]
        state_probs = filtered[step] = state_probs / state_probs.sum(
            axis=1, keepdims=True
        )

    smoothed = filtered.copy()
    exits = np.zeros_like(filtered)
    for step in range(len(z) - 1, 0, -1):
        ratio = smoothed[step] / predicted[step]
        exits[step] = filtered[step - 1] * switch[step] * ratio[:, ::-1]
        smoothed[step - 1] = (
            filtered[step - 1] * (1 - switch[step]) * ratio + exits[step]
        )
    loglik = np.log((predicted * density).sum(axis=2)).sum()
    return _StatePosteriors(
        z, band, present, filtered, smoothed.clip(0, 1), exits, loglik
    )


def _expected_counts(model: RegimeModel, posteriors: _StatePosteriors) -> np.ndarray:
    """Stack per-state sums: return counts, weighted squares, days per band, then exits per band."""
    z = posteriors.z[..., None]
    weight = posteriors.smoothed * (z != 0)
    robust_squares = (
        (_DEGREES_OF_FREEDOM + 1)
        * z**2
        / (_DEGREES_OF_FREEDOM + (z / model.scales) ** 2)
    )
    band_masks = [
        posteriors.present[1:] & (posteriors.band[1:] == band)
        for band in range(N_BANDS)
    ]
    return np.array(
        [
            weight.sum(axis=(0, 1)),
            (weight * robust_squares).sum(axis=(0, 1)),
            *(posteriors.smoothed[:-1][mask].sum(axis=0) for mask in band_masks),
            *(posteriors.leaves[1:][mask].sum(axis=0) for mask in band_masks),
        ]
    )


def _baum_welch_pass(
    histories: DataFrame, model: RegimeModel
) -> tuple[float, RegimeModel]:
    """Run one EM pass and return the mean log-likelihood of ``model`` and the updated model."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + 2 * (2 + 2 * N_BANDS))
        for batch in batches:
            for start in range(0, len(batch), _HISTORY_BATCH_SIZE):
                chunk = batch.slice(start, _HISTORY_BATCH_SIZE)
                posteriors = _forward_backward(model, chunk["z"], chunk["band"])
                sums += np.append(
                    posteriors.loglik, _expected_counts(model, posteriors)
                )
        yield pa.record_batch({"place": np.arange(len(sums)), "total": sums})

    partials = histories.select("z", "band").mapInArrow(
        aggregate_partition, "place long, total double"
    )
    totals = dict(partials.groupBy("place").sum("total").collect())
    sums = np.array([totals.get(i, 0.0) for i in range(1 + 2 * (2 + 2 * N_BANDS))])
    counts = sums[1:].reshape(-1, 2)
    n_returns = counts[0]
    sum_squares = counts[1]
    n_days = counts[2 : 2 + N_BANDS]
    n_exits = counts[2 + N_BANDS :]
    # Pseudocounts of one return and ten days keep estimates defined for unseen states and bands.
    scales = np.sqrt((sum_squares + model.scales**2) / (n_returns + 1))
    return sums[0] / max(n_returns.sum(), 1), RegimeModel(
        scales, (n_exits + 0.3) / (n_days + 10)
    )


def _overrelax_step(
    old: RegimeModel, new: RegimeModel, step_size: float
) -> RegimeModel:
    """Scale the update from ``old`` to ``new`` by ``step_size`` in log space."""
    scales, switch = (
        before * (after / before) ** step_size for before, after in zip(old, new)
    )
    return RegimeModel(scales, switch.clip(1e-6, 0.5))
