"""Test built-in queries against their reference SQL on dirty, skewed and empty tables."""

import sys

import pytest

from tests.compare import assert_matches_sql
from wickline import queries
from wickline.support.skew import BROADCAST_ROWS_SETTING, GROUP_ROWS_SETTING

QUERIES = queries.available()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Skew-prone queries: they sort or join an unbounded number of rows per key.
SPLITTING = (
    "market_macro_features",
    "intraday_features",
    "candle_gaps",
    "latest_bars",
    "realized_volatility",
    "trade_count_bars",
    "daily_trade_flow",
    "off_market_trades",
    "trade_arrival_delays",
    "trade_price_impact",
)


@pytest.mark.parametrize("name", SPLITTING)
def test_splitting_hot_keys_preserves_results(spark, configure, spoiled_dir, name):
    configure(
        {GROUP_ROWS_SETTING: 80 if "trade_" in name else 400, BROADCAST_ROWS_SETTING: 5}
    )
    assert_matches_sql(QUERIES[name](spark, spoiled_dir), STATEMENTS[name], spoiled_dir)


@pytest.mark.parametrize("name", ["momentum_quintiles", "observation_history"])
def test_splitting_small_groups_preserves_results(spark, configure, tiny_dir, name):
    configure({GROUP_ROWS_SETTING: 2})
    assert_matches_sql(QUERIES[name](spark, tiny_dir), STATEMENTS[name], tiny_dir)


@pytest.mark.parametrize(
    "name",
    [
        "decode_candles",
        "audit_observation_payloads",
        "market_macro_features",
        "macro_monthly_changes",
    ],
)
def test_results_do_not_depend_on_ansi_mode_or_adaptive_execution(
    spark, configure, spoiled_dir, name
):
    configure({"spark.sql.ansi.enabled": False, "spark.sql.adaptive.enabled": False})
    assert_matches_sql(QUERIES[name](spark, spoiled_dir), STATEMENTS[name], spoiled_dir)
