"""Point-in-time nowcasts of monthly and quarterly series just before each release.

Each series has its own ridge regression for the change since its last known value. The features
are changes in high-frequency indicators, the breadth of all daily and weekly series, and the
market, measured between matching points of the two periods. Each nowcast is refitted on earlier
releases with no look-ahead, so the output is also a walk-forward backtest against the naive
``last_known`` baseline.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline import defaults
from wickline.functions.dates import EPOCH, date_literal
from wickline.functions.numeric import clamp
from wickline.operators.macro import summarise_revisions, get_latest_known_values
from wickline.operators.returns import daily_returns
from wickline.operators.selection import of_series
from wickline.support.scratch import materialize
from wickline.support.skew import spread

INDICATORS = tuple(
    defaults.HEADLINE_SERIES[name] for name in ("volatility_index", "rate", "jobless")
)

# Indicator sampling points, as fractions of the period length.
_PERIOD_FRACTIONS = (0.0, 0.5, 1.0)
# Prior variances of the drift and the combined indicator effect, relative to the noise variance.
_DRIFT_VARIANCE_RATIOS = np.array([0.0, 0.0, 0.1, 1.0, 10.0])[:, None]
_INDICATOR_VARIANCE_RATIOS = np.array([0.0, 0.0, 0.1, 0.3, 1.0, 3.0, 10.0, 30.0])
_MARKET, _BREADTH = "market", "breadth"
_HIGH_FREQUENCY_MAX_DAYS = 10
# Larger daily log returns are treated as bad ticks and clipped.
_MAX_ABS_RETURN = 0.5

_RESULT_SCHEMA = (
    "series_id string, period date, months int, as_of date, last_known double, nowcast double, "
    "first_release double, n_train int"
)


def nowcast(
    vintages: DataFrame, candles: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Nowcast every past release and the next period of each monthly and quarterly series.

    ``as_of`` is the release date or, for the next period, the day after the latest publication.
    Each estimate uses only data published before that date. With fewer training releases
    (``n_train``), it stays closer to ``last_known``.
    """
    releases = materialize(summarise_revisions(vintages), "releases")
    # date.max is a sentinel for "not yet released", as it is for an open-ended real-time period.
    published = releases.where(F.col("released_on") < date_literal(date.max))
    date_range = published.agg(
        F.min("released_on"), F.date_add(F.max("released_on"), 1)
    ).first()
    first_day, today = (date_literal(day or EPOCH) for day in date_range)

    targets = materialize(_build_target_periods(releases, today), "targets")
    target_vintages = vintages.join(targets, "series_id", "left_semi")
    baselines = get_latest_known_values(target_vintages, first_day, today).select(
        "series_id",
        F.col("dt").alias("as_of"),
        F.col("macro_dt").alias("base_period"),
        F.col("macro_value").alias("last_known"),
    )
    is_unreleased = F.col("base_period") < F.col("period")
    examples = materialize(
        targets.join(baselines, ["series_id", "as_of"]).where(is_unreleased), "cases"
    )

    derived_vintages = _build_market_vintages(candles).union(
        _build_breadth_vintages(published)
    )
    indicator_vintages = of_series(vintages, indicators).unionByName(
        derived_vintages, allowMissingColumns=True
    )
    levels = (
        F.max(F.when(F.col("series_id") == series, F.col("macro_value")))
        for series in (*indicators, _MARKET, _BREADTH)
    )
    daily_levels = (
        get_latest_known_values(indicator_vintages, first_day, today)
        .groupBy("dt")
        .agg(F.array(*levels))
    )
    features = _with_indicator_changes(
        examples, materialize(daily_levels.toDF("day", "levels"), "readings")
    )
    n_features = len(_PERIOD_FRACTIONS) * (len(indicators) + 2)

    def backtest(series_pdf: pd.DataFrame) -> pd.DataFrame:
        return _backtest(series_pdf, n_features)

    return (
        spread(features, "series_id")
        .groupBy("series_id")
        .applyInPandas(backtest, _RESULT_SCHEMA)
    )


def _build_target_periods(releases: DataFrame, today: Column) -> DataFrame:
    """Return the existing periods of each monthly or quarterly series, plus its next period."""
    series_window = Window.partitionBy("series_id")
    ordered_window = series_window.orderBy("dt")
    low_frequency = (
        releases.withColumn(
            "apart", F.months_between("dt", F.lag("dt").over(ordered_window))
        )
        .withColumn("is_last", F.lead("dt").over(ordered_window).isNull())
        .withColumn("months", F.mode("apart", deterministic=True).over(series_window))
        .where(F.col("months").isin(1, 3))
        .withColumn("months", F.col("months").cast("int"))
    )
    released = F.struct(
        F.col("dt").alias("period"),
        F.col("released_on").alias("as_of"),
        F.col("first_value").alias("first_release"),
    )
    upcoming = F.struct(
        F.add_months("dt", "months").alias("period"),
        today.alias("as_of"),
        F.lit(None).cast("double").alias("first_release"),
    )
    # Emit both in one pass. Spark 4.1 treats a union of two branches shuffled by series as a single
    # shuffle, and a join on it fails once adaptive query execution has changed either branch.
    periods = F.when(F.col("is_last"), F.array(released, upcoming)).otherwise(
        F.array(released)
    )
    return low_frequency.select("series_id", "months", F.inline(periods))


def _build_market_vintages(candles: DataFrame) -> DataFrame:
    """Build a daily series of the cumulative mean return across all instruments."""
    mean_return = F.avg(clamp("log_ret", -_MAX_ABS_RETURN, _MAX_ABS_RETURN))
    return _to_cumulative_series(
        daily_returns(candles).groupBy("dt").agg(mean_return.alias("move")), _MARKET
    )


def _build_breadth_vintages(releases: DataFrame) -> DataFrame:
    """Accumulate advances minus declines as a fraction of each day's high-frequency releases."""
    release_window = Window.partitionBy("series_id").orderBy("released_on", "dt")
    changes = releases.select(
        F.col("released_on").alias("day"),
        F.datediff("dt", F.lag("dt").over(release_window)).alias("apart"),
        F.signum(
            F.col("first_value") - F.lag("first_value").over(release_window)
        ).alias("direction"),
    ).where(F.col("apart").between(1, _HIGH_FREQUENCY_MAX_DAYS))
    daily_breadth = changes.groupBy(F.col("day").alias("dt")).agg(
        F.avg("direction").alias("move")
    )
    return _to_cumulative_series(daily_breadth, _BREADTH)


def _to_cumulative_series(daily_changes: DataFrame, series_id: str) -> DataFrame:
    # The input has one row per date, so the unpartitioned window stays small.
    return daily_changes.select(
        F.lit(series_id).alias("series_id"),
        "dt",
        F.sum("move").over(Window.orderBy("dt")).alias("value"),
        F.col("dt").cast("string").alias("realtime_start"),
    )


def _with_indicator_changes(examples: DataFrame, daily_levels: DataFrame) -> DataFrame:
    """Add ``moves``, the indicator changes since the base period at each sampling point.

    ``daily_levels`` has one row per day, so it is small enough to broadcast.
    """
    columns, changes = examples.columns, []
    for point, fraction in enumerate(_PERIOD_FRACTIONS):
        for period in ("period", "base_period"):
            max_offset = F.datediff(F.add_months(period, "months"), period) - 1
            day = F.least(
                F.date_add(period, F.floor(max_offset * fraction).cast("int") + 1),
                "as_of",
            )
            lookup = F.broadcast(daily_levels.toDF("day", f"{period}_{point}"))
            examples = examples.withColumn("day", day).join(lookup, "day", "left")
        changes.append(
            F.zip_with(f"period_{point}", f"base_period_{point}", lambda a, b: a - b)
        )
    return examples.select(*columns, F.concat(*changes).alias("moves"))


def _backtest(examples: pd.DataFrame, n_features: int) -> pd.DataFrame:
    """Run a walk-forward backtest over one series' releases, filling missing features with 0."""
    examples = examples.sort_values(["as_of", "period"], ignore_index=True)
    feature_rows = [
        np.zeros(n_features) if row is None else row for row in examples["moves"]
    ]
    features = np.nan_to_num(
        np.array(feature_rows, dtype=float), posinf=0.0, neginf=0.0
    )
    changes = (examples["first_release"] - examples["last_known"]).to_numpy(dtype=float)
    as_of = examples["as_of"].to_numpy()
    estimates = np.zeros(len(examples))
    n_train = np.zeros(len(examples), dtype=np.int32)
    for i in range(len(examples)):
        train_mask = (as_of < as_of[i]) & np.isfinite(changes)
        n_train[i] = train_mask.sum()
        if n_train[i]:
            estimates[i] = _ridge_estimate(
                features[train_mask], changes[train_mask], features[i]
            )
    result = examples.assign(
        nowcast=examples["last_known"] + estimates, n_train=n_train
    )
    return result.drop(columns=["moves", "base_period"])


def _ridge_estimate(x: np.ndarray, y: np.ndarray, x_new: np.ndarray) -> float:
    """Average ridge predictions at ``x_new`` over a penalty grid, weighted by marginal likelihood.

    The grid includes models with no drift or no indicator effect, so a few noisy releases have
    little influence on the estimate and no minimum sample size is needed.
    """
    n_samples = len(y)
    centre = x.mean(axis=0)
    scale = x.std(axis=0)
    if not (y_scale := np.abs(y).max()):
        return 0.0
    y = y / y_scale
    scale[scale < 1e-12 * np.abs(centre) + 1e-300] = np.inf
    scale *= np.sqrt(x.shape[1])
    u, s, vt = np.linalg.svd((x - centre) / scale, full_matrices=False)
    y_proj = u.T @ (y - y.mean())
    # Clip the features, since a newly available indicator can be far outside the training range.
    limit = 4 / np.sqrt(x.shape[1])
    x_proj = vt @ ((x_new - centre) / scale).clip(-limit, limit)

    drift_snr = n_samples * _DRIFT_VARIANCE_RATIOS
    indicator_snr = _INDICATOR_VARIANCE_RATIOS[:, None] * s**2
    drift_shrinkage = drift_snr / (1 + drift_snr)
    shrinkage = indicator_snr / (1 + indicator_snr)
    penalised_rss = (
        y @ y - drift_shrinkage * n_samples * y.mean() ** 2 - shrinkage @ y_proj**2
    )
    deviance = (
        np.log1p(drift_snr)
        + np.log1p(indicator_snr).sum(axis=1)
        + n_samples * np.log(penalised_rss)
    )
    effects = (_INDICATOR_VARIANCE_RATIOS[:, None] * s / (1 + indicator_snr)) @ (
        y_proj * x_proj
    )
    estimates = drift_shrinkage * y.mean() + effects
    return y_scale * np.average(
        estimates, weights=np.exp((deviance.min() - deviance) / 2)
    )
