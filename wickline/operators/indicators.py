"""Trend, momentum and band indicators used to generate trading signals."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.returns import daily_closes, trailing_window
from wickline.support.skew import spread

BOLLINGER_WINDOW_ROWS = 20

_MACD_RSI_SCHEMA = (
    "inst_id string, dt date, close double, macd double, macd_signal double, rsi double"
)


def technical_indicators(candles: DataFrame) -> DataFrame:
    """Compute MACD (12, 26, 9), Wilder's RSI (14) and Bollinger bands (20, 2) on daily closes.

    Exponential moving averages are seeded with their first input and run over an instrument's
    full history, which is bounded at one row per date.
    """
    window = trailing_window(BOLLINGER_WINDOW_ROWS)
    sma = F.when(
        F.count("*").over(window) == BOLLINGER_WINDOW_ROWS, F.avg("close").over(window)
    )
    band_offset = 2 * F.stddev_pop("close").over(window)
    grouped_closes = spread(daily_closes(candles), "inst_id").groupBy("inst_id")
    return grouped_closes.applyInPandas(
        _compute_macd_rsi, _MACD_RSI_SCHEMA
    ).withColumns({"band_low": sma - band_offset, "band_high": sma + band_offset})


def _compute_macd_rsi(closes: pd.DataFrame) -> pd.DataFrame:
    def ema(values: pd.Series, alpha: float) -> pd.Series:
        return values.ewm(alpha=alpha, adjust=False).mean()

    closes = closes.sort_values("dt")
    macd = ema(closes["close"], 2 / 13) - ema(closes["close"], 2 / 27)
    change = closes["close"].diff()
    avg_gain, avg_loss = (
        ema(delta.clip(lower=0), 1 / 14) for delta in (change, -change)
    )
    rsi = 100 * avg_gain / (avg_gain + avg_loss)
    return closes.assign(macd=macd, macd_signal=ema(macd, 2 / 10), rsi=rsi)
