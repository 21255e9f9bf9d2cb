"""Default identifiers and window sizes for jobs. Callers can override them."""

from datetime import date

BENCHMARK = "BTC-USDT"
SETTLEMENT_CURRENCY = "USDT"
VOLATILITY_INDEX = "VIXCLS"
DAILY_BAR = "1D"
INTRADAY_BAR = "5m"
VOLATILITY_ROWS = 20
LATEST_BARS = 300
OBSERVATION_START = date(2020, 1, 1)

# Public column names of the gold table that pairs the benchmark with the volatility index.
PAIR_COLUMNS = {
    "close": "btc_close_usdt",
    "log_ret": "btc_log_ret",
    "roll_vol": "btc_roll20d_logret_vol",
    "macro_value": "vix_close",
}

# Headline macro series IDs, keyed by their output column name when joined to closing prices.
HEADLINE_SERIES = {
    "volatility_index": VOLATILITY_INDEX,
    "rate": "YLD10",
    "jobless": "JOBLESSW",
    "prices": "PRICESM",
    "output": "OUTPUTQ",
}
