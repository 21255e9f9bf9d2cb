"""Queries that fit and apply models of market data and macro series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import defaults
from wickline.models import (
    cointegration,
    forecasts,
    market_factor,
    nowcast,
    regimes,
    segments,
    spillover,
)
from wickline.models.linear import LinearScore
from wickline.sources.datasets import load
from wickline.support.scratch import materialize, new_scratch_path

HOLDOUT_START_DATE = date(2025, 1, 1)


def volatility_forecast(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train and save a model of the next ten returns' volatility, then score the holdout period."""
    examples = _build_forecast_examples(spark, data_dir)
    model_path = new_scratch_path(spark, "volatility-model")
    forecasts.train_volatility(examples, holdout_start).save(spark, model_path)
    holdout = examples.filter(
        (F.col("dt") >= holdout_start) & F.col("actual").isNotNull()
    )
    scored = forecasts.forecast_volatility(holdout, LinearScore.load(spark, model_path))
    return scored.select("inst_id", "dt", "baseline", "actual", "forecast")


def large_move_classifier(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train and save a classifier for next-bar 5% moves, then predict holdout probabilities."""
    examples = _build_forecast_examples(spark, data_dir)
    model_path = new_scratch_path(spark, "large-move-model")
    forecasts.train_large_moves(examples, holdout_start).save(spark, model_path)
    holdout = examples.filter(
        (F.col("dt") >= holdout_start) & F.col("label").isNotNull()
    )
    scored = forecasts.score_large_moves(holdout, LinearScore.load(spark, model_path))
    return scored.select("inst_id", "dt", "label", "probability")


def instrument_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instruments into five segments by risk and turnover."""
    return segments.segment_instruments(load(spark, data_dir, "daily_candles"))


def market_principal_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's loading on the first principal component of returns."""
    return market_factor.compute_market_factor_loadings(
        load(spark, data_dir, "daily_candles")
    )


def cointegrated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with a mean-reverting price spread and report their hedge ratio and half-life."""
    return cointegration.find_cointegrated_pairs(load(spark, data_dir, "daily_candles"))


def hidden_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regime model and return calm and turbulent state probabilities per instrument-day."""
    candles = load(spark, data_dir, "daily_candles")
    observations = load(spark, data_dir, "macro_observations")
    histories = regimes.regime_histories(candles, observations)
    return regimes.predict_state_probabilities(
        histories, regimes.fit_regimes(histories)
    )


def macro_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast monthly and quarterly macro values before their release using point-in-time data."""
    return nowcast.nowcast(
        load(spark, data_dir, "macro_vintages"), load(spark, data_dir, "daily_candles")
    )


def volatility_spillover(
    spark: SparkSession, data_dir: str, series_id: str = defaults.VOLATILITY_INDEX
) -> DataFrame:
    """Test whether a macro series predicts each instrument's return magnitude, and vice versa."""
    inputs = (
        load(spark, data_dir, name) for name in ("daily_candles", "macro_observations")
    )
    return spillover.volatility_spillover(*inputs, series_id)


def _build_forecast_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    candles = load(spark, data_dir, "daily_candles")
    observations = load(spark, data_dir, "macro_observations")
    return materialize(forecasts.examples(candles, observations), "examples")
