"""Test the backtest against hand-computed results, and risk parity for equal risk contributions."""

from datetime import date
from math import log

import numpy as np
import pandas as pd
import pytest

from tests import samples
from tests.compare import assert_same_rows
from tests.samples import make_candle, day, make_candles_from_returns
from tests.test_models import read_returns_matrix
from wickline.models import risk_parity
from wickline.operators.backtest import walk_forward
from wickline.queries import portfolios
from wickline.sources.datasets import load

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


def run_backtest(
    spark, tmp_path, closes: dict[int, float], vix_levels: dict[int, float], **options
):
    data_dir = samples.write_tables(
        tmp_path,
        daily_candles=[
            make_candle("A", offset, close) for offset, close in closes.items()
        ]
        * 2,
        macro_observations=[
            {"series_id": "VIXCLS", "dt": day(offset), "value": value}
            for offset, value in vix_levels.items()
        ],
    )
    tables = (
        load(spark, data_dir, name) for name in ("daily_candles", "macro_observations")
    )
    return walk_forward(*tables, **options)


def test_backtest_selects_best_lookback_monthly_and_applies_transaction_costs(
    spark, tmp_path
):
    closes = {0: 4.0, 1: 8.0, 2: 2.0, 3: 4.0, 31: 1.0, 32: 8.0, 33: 16.0}
    result = run_backtest(spark, tmp_path, closes, {}, lookbacks=(2, 1), cost=0.5)
    assert_same_rows(
        result,
        [
            ("A", JAN, 1, 3, -log(4) - 1.5, -log(4) - 1.5),
            ("A", FEB, 2, 2, -log(2) - 1.0, -log(8) - 2.5),
        ],
    )


def test_position_closes_day_after_vix_reaches_threshold(spark, tmp_path):
    closes = {offset: 2.0**offset for offset in range(6)}
    result = run_backtest(
        spark, tmp_path, closes, {2: 25.0, 3: float("nan")}, lookbacks=[1], cost=0.0
    )
    assert_same_rows(result, [("A", JAN, 1, 2, log(4), log(4))])


def assert_equal_risks(portfolio: pd.DataFrame, data_dir: str) -> None:
    all_returns = read_returns_matrix(data_dir).filter(regex="-USDT$")
    n_holdings = 0
    for quarter, returns in all_returns.groupby(
        pd.to_datetime(all_returns.index).to_period("Q")
    ):
        returns = returns.loc[
            :, (returns.count() >= 60) & (returns.std(ddof=0) > 0.001)
        ]
        holdings = portfolio[
            portfolio["quarter"] == quarter.start_time.date()
        ].set_index("inst_id")
        assert sorted(holdings.index) == sorted(returns.columns)
        if holdings.empty:
            continue
        holdings, n_holdings = holdings.loc[returns.columns], n_holdings + len(holdings)
        scaled = (
            ((returns - returns.mean()) / np.sqrt(returns.count())).fillna(0).to_numpy()
        )
        covariance = 0.9 * scaled.T @ scaled + 0.1 * np.diag(returns.var(ddof=0))
        weights = holdings["weight"].to_numpy()
        risk_contributions = weights * (covariance @ weights)
        assert weights.min() > 0 and weights.sum() == pytest.approx(1, rel=1e-12)
        assert risk_contributions / risk_contributions.mean() == pytest.approx(
            1, rel=1e-9
        )
        assert holdings["portfolio_vol"].to_numpy() == pytest.approx(
            np.sqrt(risk_contributions.sum()), rel=1e-9
        )
        assert holdings["vol"].to_numpy() == pytest.approx(
            returns.std(ddof=0).to_numpy(), rel=1e-9
        )
        assert holdings["n_returns"].tolist() == returns.count().tolist()
    assert n_holdings == len(portfolio) > 0


def test_risk_contributions_are_equal_on_dirty_data(spark, spoiled_dir):
    assert_equal_risks(
        portfolios.risk_parity_portfolio(spark, spoiled_dir).toPandas(), spoiled_dir
    )


def test_risk_contributions_are_equal_with_correlated_instruments_and_one_hedge(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    market = rng.normal(0, 0.03, 80)
    returns = {f"T{n}-USDT": market + rng.normal(0, 0.003, 80) for n in range(300)}
    returns |= {
        "HEDGE-USDT": -market,
        "CASH-USDT": market / 100,
        "NEW-USDT": market[:59],
    }
    rows = [
        row
        for name, series in returns.items()
        for row in make_candles_from_returns(name, series.tolist())
    ]
    data_dir = samples.write_tables(tmp_path, daily_candles=rows)
    result = portfolios.risk_parity_portfolio(spark, data_dir).toPandas()
    assert len(result) == 301
    assert_equal_risks(result, data_dir)


def test_risk_parity_raises_when_weights_do_not_converge(spark, small_dir, monkeypatch):
    monkeypatch.setattr(risk_parity, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        portfolios.risk_parity_portfolio(spark, small_dir)
