"""Test gold features against hand-checked values and verify their physical plans."""

import math

import numpy as np
import pytest
from pyspark.sql import Window

from tests import samples
from tests.compare import assert_same_rows, get_physical_plan, to_sorted_rows
from tests.samples import day, history
from wickline import queries
from wickline.operators.features import market_macro_features
from wickline.operators.moments import with_rolling_covariances
from wickline.operators.quality import quality_report
from wickline.support.skew import BROADCAST_ROWS_SETTING, GROUP_ROWS_SETTING


def compute_feature_values(spark, closes, column: str, **options) -> list:
    candles_df = samples.candles(spark, history("A", closes))
    empty_macro_df = samples.observations(spark, [])
    rows = (
        market_macro_features(candles_df, empty_macro_df, **options)
        .orderBy("dt")
        .collect()
    )
    return [row[column] for row in rows]


def test_features_and_quality_report_with_macro_gaps(spark):
    candles_df = samples.candles(
        spark, history("A", [100, 110, 99, 99, 108.9]), history("B", [1, 2])
    )
    macro_df = samples.observations(spark, [(-1, 20.0), (0, 14.0), (4, 13.0)]).union(
        samples.observations(spark, [(1, 5.0)], series="OTHER")
    )
    gold_df = market_macro_features(candles_df, macro_df, instruments=["A"])
    expected = [
        (day(0), "A", 100.0, None, None, 14.0),
        (day(1), "A", 110.0, 0.095310, 0.0, None),
        (day(2), "A", 99.0, -0.105361, 0.100335, None),
        (day(3), "A", 99.0, 0.0, 0.081958, None),
        (day(4), "A", 108.9, 0.095310, 0.082843, 13.0),
    ]
    assert_same_rows(gold_df, expected, tolerance=1e-6)
    assert to_sorted_rows(quality_report(gold_df)) == [(5, day(0), day(4), 3)]
    assert to_sorted_rows(quality_report(gold_df.limit(0))) == [(0, None, None, None)]


def test_zero_null_and_negative_closes(spark):
    closes = [100, 0, 50, 100, None, 80, -40, -80]
    ln_2 = pytest.approx(math.log(2))
    assert compute_feature_values(spark, closes, "log_ret") == [
        None,
        None,
        None,
        ln_2,
        None,
        None,
        None,
        ln_2,
    ]
    assert compute_feature_values(spark, closes, "roll_vol") == [None] * 3 + [0.0] * 5


def test_nan_propagates_only_to_windows_containing_it(spark):
    volatility = compute_feature_values(
        spark, [1, 2, math.nan, 2, 4, 8], "roll_vol", rows=2
    )
    assert [math.isnan(value) for value in volatility[1:]] == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_rolling_volatility_uses_twenty_row_window(spark):
    volatility = compute_feature_values(spark, [100] + [200] * 22, "roll_vol")
    assert volatility[:3] == [None, 0.0, pytest.approx(0.346574, abs=1e-6)]
    assert volatility[19:] == pytest.approx([0.154778, 0.151068, 0.0, 0.0], abs=1e-6)


def test_log_returns_are_scale_invariant(spark):
    closes = np.random.default_rng(1).lognormal(size=30)
    returns = compute_feature_values(spark, closes.tolist(), "log_ret")[1:]
    assert compute_feature_values(spark, (closes * 1e-7).tolist(), "log_ret")[
        1:
    ] == pytest.approx(returns)
    assert sum(returns) == pytest.approx(math.log(closes[-1] / closes[0]))


def test_skewed_many_to_many_join_preserves_all_rows(spark, configure):
    duplicates = [samples.make_candle("A", 2, 4.0)] * 60
    candles_df = samples.candles(
        spark, history("A", [1, 2, 4, 3, 5, 6]), duplicates, history("B", [7, 8, 9])
    )
    macro_df = samples.observations(spark, [(2, 15.0)] * 7 + [(2, 16.0), (3, None)])
    baseline = to_sorted_rows(market_macro_features(candles_df, macro_df, rows=4))
    assert len(baseline) == 62 * 8 + 7
    configure({GROUP_ROWS_SETTING: 5, BROADCAST_ROWS_SETTING: 2})
    assert_same_rows(market_macro_features(candles_df, macro_df, rows=4), baseline)


@pytest.mark.parametrize("length", [1, 7, 24, 29, 60])
def test_pooled_moments_match_numpy_after_extreme_outlier(spark, length):
    closes = np.random.default_rng(2).normal(3.0, 1e-3, 200)
    closes[5], closes[90:155] = 1e9, 0.1
    candles_df = samples.candles(spark, history("A", closes.tolist()))
    window = Window.partitionBy("inst_id").orderBy("dt")
    result_df = with_rolling_covariances(
        candles_df, window, length, {"variance": ("close", "close")}
    )
    variances = [row.variance for row in result_df.orderBy("dt").collect()]
    expected = np.lib.stride_tricks.sliding_window_view(closes, length).var(axis=1)
    assert variances[: length - 1] == [None] * (length - 1)
    assert variances[length - 1 :] == pytest.approx(expected, rel=1e-9, abs=1e-30)
    assert variances[154] == 0.0


def test_gold_plan_uses_one_shuffle_one_sort_and_broadcast_join(spark, small_dir):
    plan = get_physical_plan(
        queries.available()["market_macro_features"](spark, small_dir)
    )
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)
    assert "BroadcastHashJoin" in plan and "EqualTo(series_id,VIXCLS)" in plan
    assert "ReadSchema: struct<ts:bigint,close:double,inst_id:string,dt:date>" in plan
    assert "Python" not in plan


def test_response_body_is_parsed_and_validated_once(spark, small_dir):
    plan = get_physical_plan(queries.available()["decode_candles"](spark, small_dir))
    assert (plan.count("from_json("), plan.count("RLIKE")) == (1, 1)
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["latest_bars", "daily_top_movers", "preview_candle_batch"]
)
def test_rank_limits_apply_before_shuffle(spark, small_dir, name):
    plan = get_physical_plan(queries.available()[name](spark, small_dir))
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial")
        for line in plan.splitlines()
    )
