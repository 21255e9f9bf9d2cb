"""Test query edge cases on small synthetic tables against hand-computed results."""

from datetime import date, datetime, timezone
from math import exp, log, sqrt

import pytest

from tests import samples
from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import (
    bar,
    make_candle,
    make_candle_response,
    day,
    make_candles_from_returns,
    history,
    midnight_epoch_ms,
    make_trade,
)
from wickline import queries
from wickline.defaults import BENCHMARK as BTC
from wickline.functions.dates import DAY_MS, HOUR_MS

QUERIES = queries.available()
T0 = midnight_epoch_ms(0)
FIVE_MINUTES = 300_000
LN2 = log(2)
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables):
        return QUERIES[name](spark, samples.write_tables(tmp_path, **tables))

    return run_query


def series(series_id: str, values: dict, **extra_fields) -> list[dict]:
    """Build observation rows from values keyed by date or day offset."""
    points = (
        (day(key) if isinstance(key, int) else key, value)
        for key, value in values.items()
    )
    return [
        {"series_id": series_id, "dt": dt, "value": value, **extra_fields}
        for dt, value in points
    ]


def test_101st_trade_starts_new_bar_within_same_millisecond(run):
    trades = [make_trade(n, "A", min(n, 100), float(n)) for n in range(1, 102)]
    result = run(
        "trade_count_bars", trades=[*trades, trades[0], make_trade(0, "A", 0, 0.0)]
    )
    assert_same_rows(
        result,
        [
            ("A", 1, T0 + 1, T0 + 100, 1.0, 100.0, 1.0, 100.0, 100.0, 100),
            ("A", 2, T0 + 100, T0 + 100, 101.0, 101.0, 101.0, 101.0, 1.0, 1),
        ],
    )


def test_off_market_detection_starts_at_22nd_trade(run):
    prices = [2.0] * 20 + [9.0, 9.0, 3.0, 1.25]
    result = run(
        "off_market_trades",
        trades=[make_trade(n, "A", n, p) for n, p in enumerate(prices)],
    )
    assert_same_rows(
        result, [(21, "A", T0 + 21, 9.0, 2.0), (23, "A", T0 + 23, 1.25, 2.0)]
    )


def test_arrival_delay_boundaries(run):
    delays = [-1, *[0] * 17, 600_000, 600_001, DAY_MS]
    trades = [make_trade(n, "A", 5, None, delay) for n, delay in enumerate(delays)]
    result = run("trade_arrival_delays", trades=trades + trades[:2])
    assert_same_rows(result, [("A", day(0), 21, 2, 1, 2, 1, 600_001, DAY_MS)])


def test_latest_bars_keeps_300_most_recent(run):
    result = run("latest_bars", daily_candles=history("A", [None] * 301) * 2)
    assert_same_rows(
        result.select("recency", "dt"), [(n, day(301 - n)) for n in range(1, 301)]
    )


def test_gaps_are_reported_only_between_existing_candles(run):
    daily = [
        make_candle("A", 0, None, 16 * HOUR_MS),
        make_candle("A", 3, 1.0),
        make_candle("A", 4, 1.0),
    ]
    intraday = [
        make_candle("A", 0, 1.0, DAY_MS - 2 * FIVE_MINUTES),
        make_candle("A", 1, 1.0),
    ]
    before_midnight = midnight_epoch_ms(1) - FIVE_MINUTES
    assert_same_rows(
        run("candle_gaps", daily_candles=daily, intraday_candles=intraday),
        [
            ("1D", "A", midnight_epoch_ms(1), midnight_epoch_ms(2), 2),
            ("5m", "A", before_midnight, before_midnight, 1),
        ],
    )


def test_calendar_is_forward_filled_only_between_valid_closes(run):
    rows = [
        *history("A", [0.0, 2.0, None]),
        make_candle("A", 3, 5.0, volume=None),
        make_candle("A", 4, -1.0),
    ]
    assert_same_rows(
        run("fill_daily_calendar", daily_candles=rows),
        [
            ("A", day(1), 2.0, 1.0, day(1), False),
            ("A", day(2), 2.0, 0.0, day(1), True),
            ("A", day(3), 5.0, None, day(3), False),
        ],
    )


def test_flat_price_run_requires_three_bars_and_spans_gaps(run):
    rows = history("A", [1.0, 1.0, 2.0, None]) * 2
    rows += [
        make_candle("A", 6, 2.0, volume=0.0),
        make_candle("A", 7, 2.0, volume=None),
    ]
    assert_same_rows(
        run("flat_price_runs", daily_candles=rows), [("A", day(2), day(7), 3, 2.0, 1)]
    )


def test_series_is_stale_after_three_typical_intervals_plus_one_week(run):
    rows = series("TIED", {0: 1.0, 1: 1.0, 4: 1.0}) + series("EDGE", {4: 1.0, 5: 1.0})
    rows += series("ONE", {2: 1.0, 15: None})
    assert_same_rows(
        run("series_freshness", macro_observations=rows),
        [
            ("TIED", 3, day(4), 1, 3, 11, True),
            ("EDGE", 2, day(5), 1, 1, 10, False),
            ("ONE", 1, day(2), None, None, 13, None),
        ],
    )


def test_outlier_detection_requires_30_returns(run):
    returns = [-0.01] * 15 + [0.01] * 14 + [0.5]
    result = run(
        "return_outliers",
        daily_candles=make_candles_from_returns("A", returns)
        + make_candles_from_returns("B", returns[1:]),
    )
    assert_same_rows(result, [("A", day(30), 100 * exp(0.49), 0.5, 0.5 / 0.014826)])


def test_candle_validation_reports_first_failed_rule(run):
    rows = [
        make_candle("A", 0, -1.0, open=None),
        make_candle("A", 1, 1.0, low=0.0, high=0.5),
        make_candle("A", 2, 1.0, high=0.5, volume=-1.0),
        make_candle("A", 3, 1.0, vol_ccy=None, confirm=0),
        make_candle("A", 4, 1.0, confirm=0),
        *[make_candle("A", 5, 1.0, confirm=0)] * 2,
    ]
    errors = [
        "missing_price",
        "nonpositive_price",
        "bad_range",
        "bad_volume",
        "never_confirmed",
    ]
    expected = [("A", day(n), 1, error) for n, error in enumerate(errors)] + [
        ("A", day(5), 2, "ok")
    ]
    assert_same_rows(run("screen_daily_candles", daily_candles=rows), expected)


def test_quality_metrics_count_days_not_rows(run):
    rows = [make_candle("A", 0, None, confirm=0)] * 2 + [
        make_candle("A", 3, 1.0),
        make_candle("B", 5, 1.0),
    ]
    vix = series("VIXCLS", {0: None, 3: 14.0}) * 2
    assert_same_rows(
        run("quality_by_instrument", daily_candles=rows, macro_observations=vix),
        [
            ("A", 3, 2, day(0), day(3), 2, 1, 1, 1, 2),
            ("B", 1, 1, day(5), day(5), 0, 0, 0, 1, 0),
        ],
    )


def test_duplicate_counts_use_null_and_nan_safe_equality(run):
    result = run(
        "partition_counts",
        daily_candles=[make_candle("A", 0, float("nan"))] * 3,
        intraday_candles=[
            make_candle("A", 0, 1.0),
            make_candle("A", 0, 1.0, FIVE_MINUTES),
        ],
        macro_observations=series("S", {0: None}) * 2,
    )
    assert_same_rows(
        result,
        [
            ("daily_candles", "A", day(0), 3, 2),
            ("intraday_candles", "A", day(0), 2, 0),
            ("macro_observations", "S", day(0), 2, 1),
        ],
    )


def test_monthly_change_is_null_after_missing_month(run):
    values = {0: 1.0, 30: 4.0, FEB: -2.0, date(2025, 1, 9): 5.0, date(2025, 2, 1): 6.0}
    assert_same_rows(
        run("macro_monthly_changes", macro_observations=series("S", values) * 2),
        [
            ("S", JAN, 2, 2.5, 4.0, None, None),
            ("S", FEB, 1, -2.0, -2.0, -6.0, None),
            ("S", date(2025, 1, 1), 1, 5.0, 5.0, None, 0.25),
            ("S", date(2025, 2, 1), 1, 6.0, 6.0, 1.0, None),
        ],
    )


def test_revision_size_is_last_finite_vintage_minus_first(run):
    rows = series("S", {0: 5.0, 1: 7.0}, realtime_start="2024-01-05")
    rows += series("S", {0: 9.0, 1: 1.0}, realtime_start="2024-01-06")
    rows += series("S", {0: 2.0, 1: 7.0}, realtime_start="2024-01-07")
    rows += series("S", {0: None}, realtime_start="2024-01-08")
    rows += series("S", {0: 99.0}, realtime_start="2024-02-30")
    assert_same_rows(
        run("macro_revision_sizes", macro_vintages=rows), [("S", 2, 1, 1.5, 3.0, 3.5)]
    )


def test_rolling_correlation_requires_60_pairs(run):
    vix = series("VIXCLS", {n: 10.0 * 2 ** (n % 2) for n in range(61)})
    result = run(
        "rolling_macro_correlation",
        daily_candles=make_candles_from_returns("A", [-0.1, 0.1] * 31),
        macro_observations=vix,
    )
    assert result.count() == 60
    assert_same_rows(result.dropna(), [("A", day(60), 0.1, -LN2, -1.0)])


def test_macro_regime_is_lagged_by_one_day(run):
    result = run(
        "returns_by_macro_regime",
        daily_candles=make_candles_from_returns("A", [0.1, -0.2, 0.3, 0.4, -0.4]),
        macro_observations=series("VIXCLS", {1: 14.99, 2: 15.0, 3: 25.0, 4: None}),
    )
    assert_same_rows(
        result,
        [
            ("A", "unknown", 1, 0.1, 0.0, 0.1, 0),
            ("A", "calm", 1, -0.2, 0.0, -0.2, 1),
            ("A", "normal", 1, 0.3, 0.0, 0.3, 0),
            ("A", "stressed", 2, 0.0, 0.4, -0.4, 1),
        ],
    )


def test_return_is_counted_in_each_overlapping_shock_window(run):
    result = run(
        "macro_shock_study",
        daily_candles=make_candles_from_returns("A", [0.1, 0.3], first=19),
        macro_observations=series(
            "VIXCLS", {9: 10.0, 10: 20.0, 11: 40.0, 12: 41.0, 26: 80.0}
        ),
    )
    assert_same_rows(
        result, [("A", -5, 1, 0.3, 0.3), ("A", 9, 1, 0.1, 0.4), ("A", 10, 2, 0.2, 0.6)]
    )


def test_lead_correlation_requires_six_pairs(run):
    month_offsets = [(date(2024, month, 1) - JAN).days for month in range(1, 9)]
    levels = [0.0, 1.0, 3.0, 2.0, 6.0, 5.0, 5.5]
    candles = [
        make_candle(BTC, offset, exp(level))
        for offset, level in zip(month_offsets[1:], levels)
    ]
    result = run(
        "macro_lead_screen",
        daily_candles=candles,
        macro_observations=series("S", dict(zip(month_offsets, levels))),
    )
    assert_same_rows(result, [("S", 1, 6, 1.0)])


def test_true_range_uses_close_of_previous_valid_candle(run):
    rows = [
        make_candle("A", 0, 2.0, open=1.0, low=1.0),
        make_candle("A", 1, 3.0, high=2.0),
        make_candle("A", 5, 8.0),
    ]
    variance = LN2**2 * (1.5 - 2 * LN2)
    assert_same_rows(
        run("range_volatility", daily_candles=rows),
        [
            ("A", day(0), sqrt(LN2 / 4), sqrt(variance), 1.0),
            ("A", day(5), sqrt(LN2 / 8), sqrt(variance / 2), 3.5),
        ],
    )


def test_realized_volatility_spans_midnight_but_not_gaps(run):
    closes = {0: 2.0, 1: 0.5, 3: 100.0}
    rows = [
        make_candle("A", 1, close, slot * FIVE_MINUTES)
        for slot, close in closes.items()
    ]
    result = run(
        "realized_volatility",
        intraday_candles=[make_candle("A", 0, 1.0, DAY_MS - FIVE_MINUTES), *rows],
    )
    assert_same_rows(result, [("A", day(1), 2, sqrt(5) * LN2, 2 * LN2, 2 * LN2)])


def test_value_at_risk_starts_at_101st_return_and_ties_do_not_breach(run):
    closes = [2.0**power for power in (20, 16, 14, 13, 12, *[11] * 96, 10, 8)]
    assert_same_rows(
        run("historical_value_at_risk", daily_candles=history("A", closes)),
        [
            ("A", day(101), -LN2, LN2, 9 * LN2 / 5, False),
            ("A", day(102), -2 * LN2, LN2, 6 * LN2 / 5, True),
        ],
    )


def test_backtest_counts_days_with_value_at_risk_and_breaches(run):
    rows = make_candles_from_returns(
        "A", [0.01] * 95 + [-0.01] * 5 + [0.02] * 19 + [-0.5]
    )
    assert_same_rows(
        run("value_at_risk_backtest", daily_candles=rows).select(
            "n_days", "n_breaches"
        ),
        [(20, 1)],
    )


def test_rolling_beta_requires_60_pairs(run):
    rows = make_candles_from_returns(
        BTC, [0.01, -0.01] * 30
    ) + make_candles_from_returns("A", [0.03, -0.03] * 31)
    result = run("rolling_benchmark_beta", daily_candles=rows)
    assert_same_rows(result, [("A", day(60), 3.0, 0.02), (BTC, day(60), 1.0, 0.0)])


def test_monthly_performance_includes_return_across_gap(run):
    rows = [
        make_candle("A", 30, 1.0, vol_ccy_quote=None),
        *history("A", [8.0, 4.0], first=60),
    ]
    assert_same_rows(
        run("monthly_performance", daily_candles=rows),
        [
            ("A", JAN, 1, 1.0, None, None, None, None, None),
            ("A", MAR, 2, 4.0, 2 * LN2, 2 * LN2, 3 * LN2, -LN2, 2.0),
        ],
    )


def test_top_movers_keeps_ten_and_breaks_ties_by_ascending_id(run):
    rows = [row for inst_id in "aBCDEFGHIJK" for row in history(inst_id, [1.0, 2.0])]
    rows += history("FLAT", [1.0, 1.0]) + history("LOSS", [2.0, 1.0])
    rows += [make_candle("GAP", -1, 1.0), make_candle("GAP", 1, 9.0)]
    gainers = [
        (day(1), "up", rank, inst_id, 2.0, LN2)
        for rank, inst_id in enumerate("BCDEFGHIJK", 1)
    ]
    assert_same_rows(
        run("daily_top_movers", daily_candles=rows),
        [*gainers, (day(1), "down", 1, "LOSS", 1.0, -LN2)],
    )


def test_three_instruments_map_to_first_second_and_fourth_quintiles(run):
    closes = {
        "A": (1.0, 2.0, 2.0),
        "B": (1.0, 2.0, 8.0),
        "C": (2.0, 1.0, 2.0),
        "D": (1.0, None, 2.0),
    }
    rows = [
        make_candle(inst_id, offset, close)
        for inst_id in closes
        for offset, close in zip((0, 31, 60), closes[inst_id])
    ]
    assert_same_rows(
        run("momentum_quintiles", daily_candles=rows),
        [(MAR, 1, 1, -LN2, LN2), (MAR, 2, 1, LN2, 0.0), (MAR, 4, 1, LN2, 2 * LN2)],
    )


def test_market_index_is_weighted_by_previous_day_turnover(run):
    rows = [
        make_candle("A-USDT", 0, 1.0, vol_ccy_quote=3.0),
        *history("A-USDT", [2.0, 3.0], first=1),
    ]
    rows += history("B-USDT", [2.0, 1.0]) + history("C-usdt", [1.0, 9.0])
    assert_same_rows(
        run("market_index", daily_candles=rows),
        [(day(1), 2, 1, 1, 0.625, 162.5), (day(2), 1, 1, 0, 0.5, 243.75)],
    )


def test_weekend_starts_at_midnight_utc(run):
    rows = [
        make_candle("A", 4, 2.0, 23 * HOUR_MS, open=1.0, volume=3.0),
        make_candle("A", 4, 1.0),
    ]
    rows += [
        make_candle("A", 5, 1.0, volume=0.0),
        make_candle("A", 5, 1.0, FIVE_MINUTES, volume=-1.0),
    ]
    assert_same_rows(
        run("intraday_seasonality", intraday_candles=rows),
        [
            ("A", False, 23, 1, 3.0, LN2, 0.75),
            ("A", False, 0, 1, 1.0, 0.0, 0.25),
            ("A", True, 0, 1, 0.0, 0.0, None),
        ],
    )


def test_liquid_pair_correlation_requires_30_overlapping_days(run):
    rows = make_candles_from_returns(
        "A-USDT", [0.1, -0.1] * 15
    ) + make_candles_from_returns("B-USDT", [-0.2, 0.2] * 15)
    rows += history("C-USDT", [1.0] * 31) + history("D-USDT", [1.0, 2.0] * 15)
    assert_same_rows(
        run("liquid_correlation_matrix", daily_candles=rows),
        [
            ("A-USDT", "B-USDT", 30, -0.02, -1.0),
            ("A-USDT", "C-USDT", 30, 0.0, None),
            ("B-USDT", "C-USDT", 30, 0.0, None),
        ],
    )


def test_request_is_failing_when_latest_response_is_invalid(run):
    responses = [make_candle_response(1, "A", []), make_candle_response(2, "A", "")]
    responses += [make_candle_response(3, "B", ""), make_candle_response(4, "B", [])]
    result = run("failing_requests", candle_payloads=responses)
    last_valid_at = datetime(2024, 6, 1, 1, tzinfo=timezone.utc)
    assert_same_rows(
        result.select("feed_key", "verdict", "last_sound_at", "n_faulty"),
        [("A", "json", last_valid_at, 1)],
    )


def test_batch_preview_reports_first_matching_action(run):
    existing = [
        make_candle("A", 0, 1.0),
        make_candle("A", 1, 1.0, confirm=0),
        make_candle("A", 2, 1.0, volume=None),
    ]
    responses = [
        make_candle_response(
            2, "A", [bar(0, 5), *(bar(offset, 1) for offset in range(4))], hour=1
        ),
        make_candle_response(1, "A", [bar(0, 7)], hour=1),
    ]
    assert_same_rows(
        run("preview_candle_batch", daily_candles=existing, candle_payloads=responses),
        [
            ("A", day(0), "same", 1.0, 1.0, 2),
            ("A", day(1), "update_open", 1.0, 1.0, 2),
            ("A", day(2), "restate", 1.0, 1.0, 2),
            ("A", day(3), "insert", None, 1.0, 2),
        ],
    )


def test_revisions_include_only_confirmed_bars_with_changed_values(run):
    responses = [
        make_candle_response(
            1, "A", [bar(0, "1.50"), bar(1, 1), bar(2, 1, confirm="0")], hour=9
        ),
        make_candle_response(2, "A", [bar(0, "1.5"), bar(1, 2), bar(1, 3), bar(2, 2)]),
    ]
    result = run("candle_revisions", candle_payloads=responses)
    assert_same_rows(result, [("A", "1D", midnight_epoch_ms(1), 3, 2, 2.0, 1.0, 2, 1)])


def test_macro_values_are_forward_filled_without_age_limit(run):
    observations = series("VIXCLS", {1: 14.0, 2: None}) + series(
        "OUTPUTQ", {-900: 7.0, 9: 8.0}
    )
    result = run(
        "features_with_carried_macro",
        daily_candles=history("A", [None, 1.0, 2.0]),
        macro_observations=observations,
    )
    assert_same_rows(
        result,
        [
            ("A", day(0), None, None, None, None, None, None, 7.0),
            ("A", day(1), 1.0, 14.0, 0, None, None, None, 7.0),
            ("A", day(2), 2.0, 14.0, 1, None, None, None, 7.0),
        ],
    )


def test_daily_close_uses_last_valid_trade(run):
    trades = [
        make_trade(2, "A", 5, 1.0, delay=DAY_MS),
        make_trade(1, "A", 5, 7.0),
        make_trade(3, "A", 6, None),
    ]
    trades += [make_trade(4, "A", DAY_MS, 2.0), make_trade(5, "A", 3 * DAY_MS, 1.0)] * 2
    result = run(
        "gold_from_trades",
        trades=trades,
        macro_observations=series("VIXCLS", {1: 14.0}) * 2,
    )
    assert_same_rows(
        result,
        [
            (day(0), "A", 1.0, None, None, None, 2),
            (day(1), "A", 2.0, LN2, 0.0, 14.0, 1),
            (day(3), "A", 1.0, -LN2, LN2, None, 1),
        ],
    )


def test_indicators_are_seeded_with_first_input(run):
    result = run("technical_indicators", daily_candles=history("A", [1.0] * 19 + [2.0]))
    macd = 2 / 13 - 2 / 27
    band_offset = 2 * sqrt(0.0475)
    assert_same_rows(
        result.filter(result.dt >= day(18)),
        [
            ("A", day(18), 1.0, 0.0, 0.0, None, None, None),
            (
                "A",
                day(19),
                2.0,
                macd,
                macd / 5,
                100.0,
                1.05 - band_offset,
                1.05 + band_offset,
            ),
        ],
    )


def test_change_log_contains_only_inserted_and_updated_days(run):
    existing = (
        history("A", [1.0, 2.0])
        + [make_candle("B", 0, float("nan"))] * 2
        + history("C", [3.0]) * 2
    )
    responses = [make_candle_response(1, "A", [bar(0, 1), bar(1, 4), bar(2, 4)])]
    responses += [make_candle_response(2, "C", [bar(0, 3)])]
    result = run("gold_change_log", daily_candles=existing, candle_payloads=responses)
    assert_same_rows(
        result.select("change", "dt", "inst_id", "close"),
        [
            ("update", day(1), "A", 4.0),
            ("insert", day(2), "A", 4.0),
            ("update", day(0), "C", 3.0),
        ],
    )


def test_indicators_match_reference_loop_on_rising_and_falling_closes(run):
    closes = [100 + 7 * (offset * offset % 11) - offset for offset in range(60)]
    fast = closes[0]
    slow = closes[0]
    signal = 0.0
    avg_gain = None
    avg_loss = None
    expected = []
    for offset, (prev_close, close) in enumerate(zip(closes, closes[1:]), 1):
        fast = fast + 2 / 13 * (close - fast)
        slow = slow + 2 / 27 * (close - slow)
        signal += 2 / 10 * (fast - slow - signal)
        gain = max(close - prev_close, 0)
        loss = max(prev_close - close, 0)
        avg_gain = gain if avg_gain is None else (13 * avg_gain + gain) / 14
        avg_loss = loss if avg_loss is None else (13 * avg_loss + loss) / 14
        expected.append(
            (day(offset), fast - slow, signal, 100 * avg_gain / (avg_gain + avg_loss))
        )
    result = run("technical_indicators", daily_candles=history("A", closes))
    result = result.filter(result.dt > day(0)).select(
        "dt", "macd", "macd_signal", "rsi"
    )
    assert_same_rows(result, expected)


def test_position_exits_at_first_barrier_hit(run):
    warmup = [0.01, -0.01] * 10
    forward_returns = {
        "TARGET": [0.015, 0.006, -0.1],
        "STOP": [-0.03, 0.1],
        "TIME": [0.0005] * 21,
        "OPEN": [0.0] * 19,
    }
    candles = [
        row
        for inst_id, returns in forward_returns.items()
        for row in make_candles_from_returns(inst_id, warmup + returns)
    ]
    result = run(
        "stop_and_target_outcomes", daily_candles=candles + history("FLAT", [1.0] * 30)
    )
    assert_same_rows(
        result.filter(result.dt <= day(20)),
        [
            ("TARGET", day(20), 0.01, "target", day(22), 2, 0.021),
            ("STOP", day(20), 0.01, "stop", day(21), 1, -0.03),
            ("TIME", day(20), 0.01, "timeout", day(40), 20, 0.01),
            ("OPEN", day(20), 0.01, "open", None, None, None),
        ],
    )


def test_price_impact_uses_last_subsequent_trade_within_horizon(run):
    start, bps = DAY_MS - 1, 10_000 * LN2
    trades = [make_trade(1, "A", start, 1.0, qty=3.0)] * 2 + [
        make_trade(2, "A", start, 2.0, side="sell")
    ]
    trades += [
        make_trade(n, "A", start + 60_000, price, side=None)
        for n, price in ((9, 4.0), (8, 7.0))
    ]
    trades += [
        make_trade(5, "A", start + 300_001, 8.0),
        make_trade(6, "A", start + 300_002, 0.0),
    ]
    assert_same_rows(
        run("trade_price_impact", trades=trades),
        [
            ("A", day(0), 60, 2, 2, 1.25 * bps, 0.5 * bps),
            ("A", day(0), 300, 2, 2, 1.25 * bps, 0.5 * bps),
            ("A", day(0), 3600, 2, 2, 1.75 * bps, 0.5 * bps),
            *(("A", day(1), horizon, 1, 0, None, None) for horizon in (60, 300, 3600)),
        ],
    )


def test_bars_break_timestamp_ties_by_any_int64_id_without_sorting(run):
    trade_specs = [
        (2**63 - 1, 0, 2.0),
        (-(2**63), 0, 1.0),
        (-(2**63) + 1, 1, 3.0),
        (-5, 1, 4.0),
    ]
    result = run(
        "build_bars",
        trades=[make_trade(n, "A", ms, price) for n, ms, price in trade_specs],
    )
    assert "Sort" not in get_physical_plan(result)
    assert_same_rows(result.select("open", "close"), [(1.0, 4.0)])


def test_gold_by_name_keeps_last_duplicate_bar_after_backfill(run):
    march_offset = (date(2025, 3, 1) - day(0)).days
    response = make_candle_response(
        1, "A", [bar(march_offset, 9), bar(march_offset, 4), bar(march_offset + 1, 4)]
    )
    result = run(
        "gold_by_name",
        daily_candles=history("A", [1.0, 2.0, 2.0], first=march_offset - 2) * 2,
        macro_observations=series("VIXCLS", {march_offset: 14.0}) * 2,
        candle_payloads=[response],
    )
    assert_same_rows(
        result,
        [
            (day(march_offset - 2), "A", 1.0, None, None, None),
            (day(march_offset - 1), "A", 2.0, LN2, 0.0, None),
            (day(march_offset), "A", 4.0, LN2, 0.0, 14.0),
            (day(march_offset + 1), "A", 4.0, 0.0, LN2 * sqrt(2) / 3, None),
        ],
    )


def test_silver_slice_filters_by_id_and_inclusive_date_range(run):
    start, end = (
        (bound - day(0)).days for bound in (date(2024, 10, 15), date(2025, 2, 14))
    )
    result = run(
        "read_silver_slice",
        daily_candles=history(BTC, [1.0, None], start - 1) * 2
        + history(BTC.lower(), [3.0], start),
        macro_observations=series("VIXCLS", {end: 14.0, end + 1: 15.0}),
    )
    assert_same_rows(
        result,
        [("candles", BTC, day(start), None)] * 2
        + [("observations", "VIXCLS", day(end), 14.0)],
    )
