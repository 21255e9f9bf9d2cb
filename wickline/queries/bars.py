"""Queries for OHLCV bars and trade-level metrics."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import bars, price_impact, trade_flow
from wickline.plans import incremental
from wickline.plans.store import create_scratch_store
from wickline.queries import shared_sql as sql
from wickline.sources.datasets import apply_to_daily_and_intraday, load


def bars_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into five-minute, hourly and daily bars."""
    return bars.bars_from_trades(load(spark, data_dir, "trades"), ["5m", "1H", "1D"])


BARS_FROM_TRADES_SQL = f"""
WITH {sql.VALID_TRADES},
built AS (
    SELECT bar, width, inst_id, floor(ts / width)::BIGINT * width AS start, {sql.OHLC_AGGREGATES},
        sum(qty) AS volume, sum(price * qty) AS vol_ccy_quote, count(*) AS n_trades
    FROM (
        SELECT *, unnest(['5m', '1H', '1D']) AS bar, unnest([300000, 3600000, 86400000]) AS width
        FROM valid_trades
    ) GROUP BY ALL
)
SELECT bar, inst_id, start AS ts, {sql.utc_date("start")} AS dt, open, high, low, close, volume,
    vol_ccy_quote, n_trades, (start + width <= (SELECT max(ts) FROM trades))::INT AS confirm
FROM built"""


def build_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into bars of the default width (one day)."""
    return bars.bars_from_trades(load(spark, data_dir, "trades"))


BUILD_BARS_SQL = f"{BARS_FROM_TRADES_SQL} WHERE bar = '1D'"


def roll_up_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up five-minute candles into hourly and four-hour candles."""
    return bars.roll_up(load(spark, data_dir, "intraday_candles"), ["1H", "4H"])


ROLL_UP_BARS_SQL = f"""
WITH usable AS (
    SELECT *, unnest(['1H', '4H']) AS bar, unnest([3600000, 14400000]) AS width
    FROM {sql.select_distinct("intraday_candles")}
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
),
rolled AS (
    SELECT bar, width, inst_id, floor(ts / width)::BIGINT * width AS start,
        arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
        sum(volume) FILTER (isfinite(volume)) AS volume,
        sum(vol_ccy) FILTER (isfinite(vol_ccy)) AS vol_ccy,
        sum(vol_ccy_quote) FILTER (isfinite(vol_ccy_quote)) AS vol_ccy_quote,
        min(confirm) AS least_confirm, count(*) AS n_bars
    FROM usable GROUP BY ALL
)
SELECT bar, start AS ts, open, high, low, close, volume, vol_ccy, vol_ccy_quote,
    (least_confirm = 1 AND start + width <= (SELECT max(ts) + 300000 FROM intraday_candles))::INT
        AS confirm,
    inst_id, {sql.utc_date("start")} AS dt, n_bars
FROM rolled"""


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 300 daily and 300 five-minute bars for each instrument."""
    return apply_to_daily_and_intraday(
        spark, data_dir, lambda candles, bar: bars.latest_bars(candles)
    )


LATEST_BARS_SQL = f"""
SELECT bar, (row_number() OVER (PARTITION BY bar, inst_id ORDER BY ts DESC))::INT AS recency,
    {sql.CANDLE_COLUMNS}
FROM (SELECT '1D' AS bar, * FROM daily_candles UNION SELECT '5m', * FROM intraday_candles)
QUALIFY recency <= 300"""


def trade_count_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tick bars of 100 trades each, sampling by trading activity rather than time."""
    return bars.trade_count_bars(load(spark, data_dir, "trades"))


TRADE_COUNT_BARS_SQL = f"""
WITH {sql.VALID_TRADES}
SELECT inst_id, bar_no, min(ts) AS first_ts, max(ts) AS last_ts, {sql.OHLC_AGGREGATES},
    sum(qty) AS volume, count(*) AS n_trades
FROM (
    SELECT *, (row_number() OVER (PARTITION BY inst_id ORDER BY ts, trade_id) + 99) // 100 AS bar_no
    FROM valid_trades
) GROUP BY inst_id, bar_no"""


def daily_trade_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily VWAP, TWAP and volume by side for each instrument."""
    return trade_flow.daily_trade_flow(load(spark, data_dir, "trades"))


DAILY_TRADE_FLOW_SQL = f"""
WITH {sql.VALID_TRADES}
SELECT inst_id, dt, count(*) AS n_trades, sum(price * qty) / sum(qty) AS vwap,
    sum(price * stood) / sum(stood) AS twap,
    sum(if(side = 'buy', qty, 0)) AS buy_qty, sum(if(side = 'sell', qty, 0)) AS sell_qty,
    sum(if(side IN ('buy', 'sell'), 0, qty)) AS other_qty
FROM (
    SELECT *, coalesce(lead(ts) OVER (PARTITION BY inst_id, dt ORDER BY ts, trade_id),
        (dt - DATE '1970-01-01' + 1) * 86400000) - ts AS stood
    FROM valid_trades
) GROUP BY inst_id, dt"""


def off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers from the prior 21 trades' median price that would distort bar highs or lows."""
    return trade_flow.off_market_trades(load(spark, data_dir, "trades"))


OFF_MARKET_TRADES_SQL = f"""
WITH {sql.VALID_TRADES}
SELECT trade_id, inst_id, ts, price, median(price) OVER before AS ref_price FROM valid_trades
WINDOW before AS (
    PARTITION BY inst_id ORDER BY ts, trade_id ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER before = 21 AND (price > 1.5 * ref_price OR price * 1.5 < ref_price)"""


def trade_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trade arrival latency and duplicates, to decide when a bar can be finalized."""
    return trade_flow.arrival_delays(load(spark, data_dir, "trades"))


TRADE_ARRIVAL_DELAYS_SQL = f"""
WITH arrivals AS (
    SELECT inst_id, {sql.utc_date("ts")} AS dt, trade_id, received_ts - ts AS delay,
        {sql.utc_date("received_ts")} AS received_on, count(*) AS copies
    FROM trades GROUP BY ALL
)
SELECT inst_id, dt, count(*) AS n_trades, sum(copies - 1)::BIGINT AS n_repeats,
    count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay > 600000) AS n_late,
    count(*) FILTER (received_on > dt) AS n_next_day,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_ms,
    max(delay) AS max_delay_ms
FROM arrivals GROUP BY inst_id, dt"""


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles per instrument, for setting block-trade thresholds."""
    return trade_flow.trade_size_quantiles(load(spark, data_dir, "trades"))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trades and instruments per day and trailing week from stored sketches."""
    path = create_scratch_store(spark, "coverage").path("coverage")
    sketches = incremental.add_coverage_sketches(
        load(spark, data_dir, "trades"), path, "export"
    )
    return trade_flow.daily_coverage(sketches.read(spark))


def trade_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trade price impact per instrument at 1-, 5- and 60-minute horizons."""
    return price_impact.daily_price_impact(load(spark, data_dir, "trades"))


TRADE_PRICE_IMPACT_SQL = f"""
WITH {sql.VALID_TRADES},
ticks AS (SELECT inst_id, ts, arg_max(price, trade_id) AS price FROM valid_trades GROUP BY ALL),
signed AS (
    SELECT *, ts + 1000 * horizon_s AS horizon_ts
    FROM valid_trades, (VALUES (60), (300), (3600)) horizons(horizon_s)
    WHERE side IN ('buy', 'sell')
),
impacts AS (
    SELECT s.inst_id, dt, horizon_s, qty,
        if(t.ts > s.ts, if(side = 'buy', 1, -1) * 10000 * ln(t.price / s.price), NULL) AS impact
    FROM signed s ASOF JOIN ticks t ON s.inst_id = t.inst_id AND s.horizon_ts >= t.ts
)
SELECT inst_id, dt, horizon_s, count(*) AS n_trades, count(impact) AS n_matched,
    sum(impact * qty) / sum(qty) FILTER (impact IS NOT NULL) AS mean_bps,
    median(impact) AS median_bps
FROM impacts GROUP BY ALL"""
