"""Test fitted models against reference implementations, synthetic ground truth and holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_same_rows, run_sql
from tests.samples import day, make_candles_from_returns, history
from wickline import schemas
from wickline.models import forecasts, nowcast, regimes, segments, variance
from wickline.queries import models
from wickline.queries import shared_sql as sql
from wickline.sources.datasets import load


def read_returns_matrix(data_dir: str) -> pd.DataFrame:
    """Read log returns, pivoted to one row per date and one column per instrument."""
    returns = run_sql(
        f"WITH {sql.RETURNS} SELECT inst_id, dt, log_ret FROM returns", data_dir
    )
    return (
        returns.to_pandas()
        .pivot(index="dt", columns="inst_id", values="log_ret")
        .sort_index()
    )


def garch_loglik(returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray):
    long_run_var = np.mean(returns**2)
    conditional_var, loglik = long_run_var, 0.0
    for ret in returns:
        loglik = loglik - 0.5 * (np.log(conditional_var) + ret**2 / conditional_var)
        conditional_var = (
            long_run_var * (1 - alpha - beta) + alpha * ret**2 + beta * conditional_var
        )
    return loglik, np.sqrt(conditional_var)


def test_garch_likelihood_is_at_least_grid_search_maximum(spark, spoiled_dir):
    returns = read_returns_matrix(spoiled_dir)
    fits = variance.garch_volatility(
        load(spark, spoiled_dir, "daily_candles")
    ).collect()
    assert {fit.inst_id for fit in fits} == set(returns.columns[returns.count() >= 100])
    alphas, betas = (
        np.array([(a, b) for a in range(50) for b in range(50 - a)]).T * 0.02
    )
    for fit in fits:
        inst_returns = returns[fit.inst_id].dropna().to_numpy()
        assert fit.n_returns == len(inst_returns)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert (fit.loglik, fit.next_vol) == pytest.approx(
            garch_loglik(inst_returns, fit.alpha, fit.beta), rel=1e-9
        )
        assert fit.loglik >= garch_loglik(inst_returns, alphas, betas)[0].max() - 1e-8


def test_constant_prices_yield_no_garch_fit_and_null_surprise(spark):
    candles = samples.candles(spark, history("FLAT", [1.0] * 120))
    assert variance.garch_volatility(candles).count() == 0
    ewma_df = variance.ewma_volatility(candles).select("ewma_vol", "surprise")
    assert ewma_df.distinct().collect() == [(0.0, None)]


def test_principal_component_matches_numpy_svd(spark, spoiled_dir):
    returns = read_returns_matrix(spoiled_dir)
    eligible = returns.loc[:, (returns.count() >= 60) & (returns.nunique() > 1)]
    z = ((eligible - eligible.mean()) / eligible.std(ddof=0)).fillna(0).to_numpy()
    _, singular_values, vt = np.linalg.svd(z, full_matrices=False)
    loadings = vt[0] * np.sign(vt[0].sum())
    variance_ratio = singular_values[0] ** 2 / (z**2).sum()
    expected = [
        (name, int(eligible[name].count()), float(w), float(variance_ratio))
        for name, w in zip(eligible, loadings)
    ]
    assert_same_rows(
        models.market_principal_component(spark, spoiled_dir), expected, tolerance=1e-8
    )


def test_segmentation_converges_to_compact_clusters(spark, spoiled_dir):
    result = (
        models.instrument_segments(spark, spoiled_dir).toPandas().set_index("inst_id")
    )
    returns = read_returns_matrix(spoiled_dir)
    expected = returns.loc[:, returns.count() >= 30].abs().mean()
    assert result["mean_abs_ret"].to_dict() == pytest.approx(expected.to_dict())
    features = np.log(result[["mean_abs_ret", "mean_turnover"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result["segment"]).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result["segment"]).all()
    assert distances.min(axis=1).sum() <= 0.55 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("sizes", [[0.01], [0.01, 0.01], [0.01, 0.05, 0.05]])
def test_fewer_distinct_instruments_than_segments(spark, sizes):
    rows = [
        make_candles_from_returns(f"I{i}", [size, -size] * 20)
        for i, size in enumerate(sizes)
    ]
    result = segments.segment_instruments(samples.candles(spark, *rows)).collect()
    assert len(result) == len(sizes) and len({row.segment for row in result}) == len(
        set(sizes)
    )


def test_volatility_forecasts_outperform_baseline_on_holdout(spark, spoiled_dir):
    result = models.volatility_forecast(spark, spoiled_dir)
    expected_sql = f"""
        WITH {sql.RETURNS}
        SELECT inst_id, dt, sqrt(avg(log_ret * log_ret) OVER (by_day ROWS 19 PRECEDING)),
            sqrt(avg(log_ret * log_ret) OVER (by_day ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING))
        FROM returns WINDOW by_day AS (PARTITION BY inst_id ORDER BY dt)
        QUALIFY place >= 20 AND lead(dt, 10) OVER by_day IS NOT NULL AND dt >= DATE '2025-01-01'"""
    assert_same_rows(result.drop("forecast"), run_sql(expected_sql, spoiled_dir))
    predictions = result.toPandas()
    assert (
        np.isfinite(predictions["forecast"]).all()
        and (predictions["forecast"] >= 0).all()
    )
    mae = (
        predictions[["forecast", "baseline"]]
        .sub(predictions["actual"], axis=0)
        .abs()
        .mean()
    )
    assert mae["forecast"] < mae["baseline"]


def test_large_move_classifier_auc_and_brier_score_on_holdout(spark, spoiled_dir):
    result = models.large_move_classifier(spark, spoiled_dir)
    labels_sql = f"""
        WITH {sql.RETURNS}
        SELECT inst_id, dt, (abs(lead(log_ret) OVER by_day) > 0.05)::INT AS label,
            lead(dt) OVER by_day AS known_on
        FROM returns WINDOW by_day AS (PARTITION BY inst_id ORDER BY dt)
        QUALIFY place >= 20 AND label IS NOT NULL"""
    holdout_labels = run_sql(
        f"SELECT inst_id, dt, label FROM ({labels_sql}) WHERE dt >= DATE '2025-01-01'",
        spoiled_dir,
    )
    assert_same_rows(result.drop("probability"), holdout_labels)
    base_rate_sql = (
        f"SELECT avg(label) FROM ({labels_sql}) WHERE known_on < DATE '2025-01-01'"
    )
    base_rate = run_sql(base_rate_sql, spoiled_dir)[0][0].as_py()
    predictions = result.toPandas()
    is_large = predictions["label"] == 1
    auc = (
        predictions["probability"].rank()[is_large].mean() - (is_large.sum() + 1) / 2
    ) / (~is_large).sum()
    assert auc >= 0.6
    brier_score = ((predictions["probability"] - predictions["label"]) ** 2).mean()
    assert brier_score < ((base_rate - predictions["label"]) ** 2).mean()


def test_forecasts_have_no_lookahead_bias(spark, small_dir):
    cutoff = date(2025, 1, 20)
    holdout_start = models.HOLDOUT_START_DATE
    candles = load(spark, small_dir, "daily_candles")
    observations = load(spark, small_dir, "macro_observations")
    results = []
    for end_date in (cutoff, date(2030, 1, 1)):
        examples = forecasts.examples(
            *(df.where(F.col("dt") <= end_date) for df in (candles, observations))
        )
        scored = forecasts.forecast_volatility(
            examples, forecasts.train_volatility(examples, holdout_start)
        )
        results.append(
            scored.where(F.col("dt").between(holdout_start, cutoff)).select(
                "inst_id", "dt", "forecast"
            )
        )
    assert_same_rows(*results, rel=1e-7)


def test_models_handle_insufficient_history(spark):
    examples = forecasts.examples(
        samples.candles(spark, history("FLAT", [1.0] * 40)),
        samples.observations(spark, []),
    )
    scored = forecasts.forecast_volatility(
        examples, forecasts.train_volatility(examples, day(99))
    )
    classifier = forecasts.train_large_moves(examples, day(99))
    rows = forecasts.score_large_moves(scored, classifier).collect()
    assert len(rows) == 20 and all(
        0 <= row.forecast < 1e-5 and 0 < row.probability < 0.1 for row in rows
    )


def test_regime_model_recovers_simulated_regimes(spark):
    rng, rows, true_states = np.random.default_rng(4), [], {}
    is_stressed = np.arange(400) // 50 % 4 == 3
    for i in range(20):
        states = [False]
        for stressed in is_stressed[1:]:
            transition_prob = 0.04 if states[-1] else (0.15 if stressed else 0.01)
            states.append(states[-1] != (rng.random() < transition_prob))
        returns = rng.normal(0, 0.002 * (i + 1), 400) * np.where(states, 4, 1)
        rows += make_candles_from_returns(f"I{i}", returns[1 : 400 - 10 * i])
        true_states |= {
            (f"I{i}", day(offset)): state for offset, state in enumerate(states)
        }
    stress_index = samples.observations(
        spark,
        [(offset, 30.0 if flag else 12.0) for offset, flag in enumerate(is_stressed)],
    )
    edge_cases = history("FLAT", [1.0] * 30) + history("BRIEF", [1.0, None, 2.0])

    histories = regimes.regime_histories(
        samples.candles(spark, rows, edge_cases, rows[:5]), stress_index
    )
    model = regimes.fit_regimes(histories)
    assert model.scales[1] / model.scales[0] == pytest.approx(4, rel=0.15)
    assert model.switch[2, 0] > 5 * model.switch[0, 0]
    result = regimes.predict_state_probabilities(histories, model).collect()
    assert len(result) == len(rows) - 20 + 30
    assert all(
        0 <= row.p_turbulent <= 1 and 0 <= row.p_turbulent_so_far <= 1 for row in result
    )
    is_correct = [
        (row.state == "turbulent") == true_states[row.inst_id, row.dt]
        for row in result
        if row.inst_id[0] == "I"
    ]
    assert np.mean(is_correct) > 0.92


def test_filtered_regime_probability_has_no_lookahead_bias(spark):
    returns = np.random.default_rng(6).normal(0, 0.01, 200) * np.repeat([1, 5], 100)
    model = regimes.RegimeModel(
        np.array([1.0, 3.0]), np.full((regimes.N_BANDS, 2), 0.05)
    )
    signals = []
    for n_days in (100, 200):
        candles = samples.candles(
            spark, make_candles_from_returns("A", returns[:n_days])
        )
        histories = regimes.regime_histories(candles, samples.observations(spark, []))
        result = regimes.predict_state_probabilities(histories, model).where(
            F.col("dt") <= day(100)
        )
        signals.append(result.select("dt", "p_turbulent_so_far"))
    assert_same_rows(*signals)
    with pytest.raises(regimes.ConvergenceError):
        regimes.fit_regimes(histories, max_passes=2)


def test_models_fit_small_training_sets(spark):
    returns = np.random.default_rng(7).normal(0, 0.02, 70) * np.repeat([1, 4], 35)
    examples = forecasts.examples(
        samples.candles(spark, make_candles_from_returns("A", returns)),
        samples.observations(spark, []),
    )
    for train in (forecasts.train_volatility, forecasts.train_large_moves):
        model = train(examples, day(99))
        scores = dict(examples.select("dt", model.column()).collect())
        assert model.weights["size_5"] != 0 and scores[day(50)] > scores[day(20)]


@pytest.fixture
def vintages() -> list[dict]:
    """Build vintages of a daily indicator and a revised monthly series tracking it at mid-month."""
    rng = np.random.default_rng(5)
    days = pd.date_range("2018-01-01", "2023-12-31")
    indicator = pd.Series(np.cumsum(rng.normal(0, 1, len(days))), days)

    def make_vintage(
        series_id: str, obs_date: pd.Timestamp, lag_days: int, value: float | None
    ) -> dict:
        release_date = str((obs_date + pd.Timedelta(days=lag_days)).date())
        return {
            "series_id": series_id,
            "dt": obs_date.date(),
            "value": value,
            "realtime_start": release_date,
        }

    rows = [
        make_vintage("FAST", obs_date, 1, value)
        for obs_date, value in indicator.items()
    ]
    for month in pd.date_range("2018-01-01", "2023-11-01", freq="MS"):
        value = 100 + 2 * indicator[month + pd.Timedelta(days=14)] + rng.normal(0, 0.5)
        rows += [
            make_vintage("SLOW", month, 40, value),
            make_vintage("SLOW", month, 100, value + 0.1),
        ]
    unpublished = make_vintage("NEVER", days[0], 0, 1.0) | {
        "realtime_start": "9999-12-31"
    }
    edge_cases = [
        make_vintage("SLOW", days[0], 500, None),
        make_vintage("LONE", days[0], 5, 1.0),
        unpublished,
    ]
    return rows + rows[:3] + edge_cases


def test_nowcasts_outperform_naive_baseline_without_lookahead_bias(spark, vintages):
    candles = samples.candles(
        spark, make_candles_from_returns("A", [0.01, -0.02] * 50, first=-300)
    )

    def run_nowcast(as_of_date: str) -> pd.DataFrame:
        published_rows = (
            row for row in vintages if row["realtime_start"] <= as_of_date
        )
        result = nowcast.nowcast(
            samples.create_df(spark, published_rows, schemas.OBSERVATIONS),
            candles,
            ["FAST"],
        )
        return result.toPandas().set_index("period").sort_index()

    backtest = run_nowcast("9999-12-31")
    assert set(backtest["series_id"]) == {"SLOW"} and np.isnan(
        backtest["first_release"].iloc[-1]
    )
    eval_set = backtest[backtest["n_train"] >= 24].dropna()
    mae, naive_mae = (
        (eval_set[name] - eval_set["first_release"]).abs().mean()
        for name in ("nowcast", "last_known")
    )
    assert mae < 0.4 * naive_mae

    # The next period's nowcast, run the day before its release, must match the backtest.
    pre_release = run_nowcast("2022-07-10")
    assert pre_release.index[-1] == date(2022, 6, 1)
    assert pre_release["nowcast"].to_dict() == pytest.approx(
        backtest["nowcast"][: len(pre_release)].to_dict()
    )


@pytest.mark.parametrize("merges_partitions", [True, False])
def test_nowcasts_are_unchanged_with_auto_broadcast_disabled(
    spark, vintages, configure, merges_partitions
):
    candles = samples.candles(
        spark, make_candles_from_returns("A", [0.01, -0.02] * 50, first=-300)
    )
    vintages_df = samples.create_df(spark, vintages, schemas.OBSERVATIONS)
    expected = nowcast.nowcast(vintages_df, candles, ["FAST"]).collect()
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": merges_partitions,
        }
    )
    assert len(expected) == 71
    assert_same_rows(
        nowcast.nowcast(vintages_df, candles, ["FAST"]), list(map(tuple, expected))
    )
