"""Test operators on handcrafted edge cases that are rare or absent in the sample tables."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.samples import (
    make_candle,
    day,
    make_candles_from_returns,
    history,
    midnight_epoch_ms,
    make_trade,
)
from wickline import defaults, schemas
from wickline.functions.dates import DAY_MS, HOUR_MS, MINUTE_MS, width_ms
from wickline.operators import (
    bars,
    conversion,
    exposures,
    macro,
    quality,
    risk,
    trade_flow,
)
from wickline.queries import macro as macro_queries


def trades(spark, *rows):
    return samples.create_df(spark, rows, schemas.TRADES)


@pytest.mark.parametrize("bar", ["", "0m", "5", "1M", "1.5H"])
def test_invalid_bar_width_raises(bar):
    with pytest.raises(ValueError, match="bar width"):
        width_ms(bar)


def test_bars_use_half_open_intervals_and_break_ties_by_trade_id(spark):
    trades_df = trades(
        spark,
        make_trade(2, "A", 0, 2.0),
        make_trade(1, "A", 0, 1.0),
        make_trade(1, "A", 0, 1.0),
        make_trade(9, "A", MINUTE_MS - 1, 3.0),
        make_trade(3, "A", MINUTE_MS, 4.0),
        make_trade(4, "A", 5, math.nan),
    )
    result = bars.bars_from_trades(trades_df, ["1m"]).select(
        "ts", "open", "close", "n_trades", "confirm"
    )
    assert to_sorted_rows(result) == [
        (midnight_epoch_ms(0), 1.0, 3.0, 3, 1),
        (midnight_epoch_ms(0) + MINUTE_MS, 4.0, 4.0, 1, 0),
    ]


def test_rolled_up_bars_equal_bars_built_from_trades(spark):
    rng = random.Random(1)
    rows = (
        make_trade(n, "A", rng.randrange(2 * DAY_MS), rng.uniform(1, 2))
        for n in range(300)
    )
    trades_df = trades(spark, *rows)
    columns = ["ts", *schemas.PRICE_COLUMNS, "volume", "vol_ccy_quote"]
    hourly = bars.bars_from_trades(trades_df, ["1H"]).withColumn(
        "vol_ccy", F.col("volume")
    )
    daily = bars.roll_up(hourly, ["1D"], source_width="1H")
    assert_same_rows(
        daily.select(columns), bars.bars_from_trades(trades_df, ["1D"]).select(columns)
    )
    with pytest.raises(ValueError, match="whole 1H bars"):
        bars.roll_up(hourly, ["90m"], source_width="1H")


def test_twap_weights_price_until_next_trade_or_midnight(spark):
    trades_df = trades(
        spark,
        make_trade(1, "A", 12 * HOUR_MS, 100.0, side=None),
        make_trade(2, "A", 12 * HOUR_MS, 2.0, side="sell"),
        make_trade(3, "A", 21 * HOUR_MS, 6.0, qty=2.0),
    )
    assert to_sorted_rows(trade_flow.daily_trade_flow(trades_df)) == [
        ("A", day(0), 3, 28.5, 3.0, 2.0, 1.0, 1.0)
    ]


def test_daily_reconciliation_reports_each_status(spark):
    def make_12h_candles(inst_id: str, **overrides) -> list[dict]:
        return [
            make_candle(inst_id, 0, 1.0),
            make_candle(inst_id, 0, 1.0, 12 * HOUR_MS, **overrides),
        ] * 2

    rows_by_status = {
        "no_daily": make_12h_candles("no_daily"),
        "incomplete": [make_candle("incomplete", 0, 1.0)],
        "unusable": make_12h_candles("unusable", low=math.nan),
        "price_mismatch": make_12h_candles("price_mismatch", high=2.0),
        "volume_mismatch": make_12h_candles("volume_mismatch", volume=1.001),
        "match": make_12h_candles("match", volume=1.000001),
    }
    daily = [
        make_candle(name, 0, 1.0, volume=2.0)
        for name in rows_by_status
        if name != "no_daily"
    ]
    intraday = samples.candles(spark, *rows_by_status.values())
    result = quality.reconcile_daily_candles(
        samples.candles(spark, daily, daily), intraday, bar="12H"
    )
    assert dict(result.select("inst_id", "status").collect()) == {
        name: name for name in rows_by_status
    }


def test_drawdown_ends_when_price_recovers_to_peak(spark):
    candles = samples.candles(spark, history("A", [10, 8, None, 8, 10, 10, 5]))
    expected = [
        ("A", day(0), day(1), day(4), 0.2, 2),
        ("A", day(5), day(6), None, 0.5, 1),
    ]
    assert_same_rows(risk.drawdown_episodes(candles), expected)


def test_volatility_peak_uses_calendar_day_window_despite_gaps(spark):
    rng = random.Random(4)
    rows = [
        make_candle("A", n, rng.uniform(1, 2)) for n in range(120) if rng.random() < 0.6
    ]
    result = risk.volatility_horizons(
        samples.candles(spark, rows), (2, 3, 4), peak_days=7
    ).collect()
    assert len(result) == len(rows) - 1
    for row in result:
        window_vols = [
            other.vol_3 for other in result if 0 <= (row.dt - other.dt).days < 7
        ]
        assert row.vol_3_peak == max(
            (vol for vol in window_vols if vol is not None), default=None
        )


def test_conversion_uses_shortest_path_and_handles_cycles(spark):
    closes = {f"C{n + 1}-C{n}": 2.0 for n in range(6)} | {"C0-USDT": 3.0, "C0-C6": 9.0}
    closes |= {
        "X-C1": 5.0,
        "X-C5": 7.0,
        "T-X": 1.0,
        "T-C2": 4.0,
        "P-Q": 1.0,
        "Q-P": 1.0,
    }
    closes |= {
        "USDT-C0": 1.0,
        "Y-USDT-SWAP": 1.0,
        "-USDT": 1.0,
        "Z-USDT": None,
        "S-S": 1.0,
    }
    rows = [make_candle(inst_id, 0, close) for inst_id, close in closes.items()]
    rates = conversion.conversion_rates(
        samples.candles(spark, rows, [make_candle("C1-C0", 1, 2.0)])
    )
    chain = [
        (f"C{n}", n + 1, f"C{n}-C{n - 1}" if n else "C0-USDT", 3.0 * 2**n)
        for n in range(7)
    ]
    assert_same_rows(
        rates.drop("dt"), [*chain, ("X", 3, "X-C1", 30.0), ("T", 4, "T-C2", 48.0)]
    )


def test_withdrawn_observation_falls_back_to_earlier_date(spark):
    vintages = [(0, 10, 1.0), (1, 12, 2.0), (1, 14, None), (0, 15, 1.5), (1, 16, 2.5)]
    rows = (
        {
            "series_id": "S",
            "dt": day(obs_day),
            "realtime_start": str(day(release_day)),
            "value": value,
        }
        for obs_day, release_day, value in vintages
    )
    candles = samples.candles(spark, history("A", [1.0] * 8, first=10))
    result = macro.closes_point_in_time(
        candles, samples.create_df(spark, rows, schemas.OBSERVATIONS), ["S"]
    )
    values = [row.macro_value for row in result.orderBy("dt").collect()]
    assert values == [None, 1.0, 1.0, 2.0, 2.0, 1.0, 1.5, 2.5]


def test_point_in_time_features_match_sql_with_random_releases_and_withdrawals(
    spark, tmp_path
):
    rng = random.Random(2)
    vintages = [
        {
            "series_id": series_id,
            "dt": day(obs_day),
            "realtime_start": str(day(release_day)),
            "value": rng.choice([None, math.nan, rng.random(), rng.random()]),
        }
        for series_id in ("PRICESM", "JOBLESSW")
        for obs_day in range(15)
        for release_day in rng.sample(range(-5, 70), 3)
    ]
    data_dir = samples.write_tables(
        tmp_path, macro_vintages=vintages, daily_candles=history("A", [1.0] * 60)
    )
    result = macro_queries.features_point_in_time(spark, data_dir)
    assert_matches_sql(result, macro_queries.FEATURES_POINT_IN_TIME_SQL, data_dir)


def test_snapshot_selects_latest_overlapping_vintage(spark):
    vintages = [
        (0, "2024-01-02", None, 1.0),
        (0, "2024-01-05", "soon", 2.0),
        (0, "2024-03-01", "9999-12-31", 2.0),
        (1, "2024-01-02", "2024-02-01", 3.0),
        (1, "2024-02-02", "9999-12-31", None),
        (2, "2024-01-03", None, 4.0),
        (2, "2024-02-01", None, None),
        (3, "2024-01-04", "2024-01-31", 5.0),
    ]
    rows = (
        {
            "series_id": "S",
            "dt": day(n),
            "realtime_start": start,
            "realtime_end": end,
            "value": value,
        }
        for n, start, end, value in vintages
    )
    result = macro.snapshot_as_of(
        samples.create_df(spark, rows, schemas.OBSERVATIONS), date(2024, 2, 1)
    )
    assert to_sorted_rows(result.select("dt", "value", "revised_later")) == [
        (day(0), 2.0, False),
        (day(1), 3.0, True),
    ]


def test_exposures_are_recovered_or_null_for_collinear_factors(spark):
    rng = random.Random(3)
    market_returns, index_changes = (
        [rng.gauss(0, 0.02) for _ in range(40)] for _ in range(2)
    )
    inst_returns = [
        0.001 + 2 * a - 0.5 * b for a, b in zip(market_returns, index_changes)
    ]
    candles = samples.candles(
        spark,
        make_candles_from_returns(defaults.BENCHMARK, market_returns),
        make_candles_from_returns("A", inst_returns),
        history("FLAT", [1.0] * 41),
    )

    def compute_exposures(changes: list[float]):
        levels = [
            (n, row["close"])
            for n, row in enumerate(make_candles_from_returns("index", changes))
        ]
        return exposures.factor_exposures(candles, samples.observations(spark, levels))

    expected = [("A", 40, 0.001, 2.0, -0.5, 1.0), ("FLAT", 40, 0.0, 0.0, 0.0, None)]
    assert_same_rows(compute_exposures(index_changes), expected)
    for degenerate_changes in ([3 * ret for ret in market_returns], [0.0] * 40):
        assert to_sorted_rows(compute_exposures(degenerate_changes)) == [
            (name, 40, *[None] * 4) for name in ("A", "FLAT")
        ]
