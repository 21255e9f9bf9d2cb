"""Queries for market-wide and cross-sectional analytics."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import comovement, conversion, cross_section
from wickline.operators.indicators import technical_indicators as with_indicators
from wickline.queries import shared_sql as sql
from wickline.sources.datasets import load


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return, volatility, best and worst day and turnover per instrument and month."""
    return cross_section.monthly_performance(load(spark, data_dir, "daily_candles"))


MONTHLY_PERFORMANCE_SQL = f"""
WITH {sql.RETURNS}
SELECT inst_id, date_trunc('month', dt)::DATE AS month, count(*) AS n_bars,
    arg_max(close, dt) AS last_close, sum(log_ret) AS log_ret, stddev_pop(log_ret) AS vol,
    max(log_ret) AS best_ret, min(log_ret) AS worst_ret,
    sum(vol_ccy_quote) FILTER (isfinite(vol_ccy_quote)) AS turnover
FROM closes GROUP BY ALL"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return cross_section.top_movers(load(spark, data_dir, "daily_candles"))


DAILY_TOP_MOVERS_SQL = f"""
WITH {sql.RETURNS}
SELECT dt, if(log_ret > 0, 'up', 'down') AS direction,
    (row_number() OVER (PARTITION BY dt, log_ret > 0 ORDER BY abs(log_ret) DESC, inst_id))::INT
        AS place,
    inst_id, close, log_ret
FROM closes WHERE prev_dt = dt - 1 AND log_ret <> 0 QUALIFY place <= 10"""


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure momentum as the mean monthly return for each quintile of prior-month returns."""
    return cross_section.momentum_quintiles(load(spark, data_dir, "daily_candles"))


MOMENTUM_QUINTILES_SQL = f"""
WITH {sql.MONTHLY_RETURNS}
SELECT month, quintile, count(*) AS n_instruments, avg(prior_ret) AS mean_prior_ret,
    avg(log_ret) AS mean_ret
FROM (
    SELECT a.month, a.log_ret, b.log_ret AS prior_ret,
        (5 * (row_number() OVER (PARTITION BY a.month ORDER BY b.log_ret, a.inst_id) - 1)
            // count(*) OVER (PARTITION BY a.month) + 1)::INT AS quintile
    FROM monthly_returns a JOIN monthly_returns b
        ON a.inst_id = b.inst_id AND a.month = b.month + INTERVAL 1 MONTH
) GROUP BY ALL"""


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily turnover-weighted index and market breadth for USDT-quoted instruments."""
    return cross_section.market_index(load(spark, data_dir, "daily_candles"))


MARKET_INDEX_SQL = f"""
WITH {sql.RETURNS}
SELECT *, 100 * product(1 + index_ret) OVER (ORDER BY dt) AS index_level
FROM (
    SELECT a.dt, count(*) AS n_members, count(*) FILTER (a.close > b.close) AS n_up,
        count(*) FILTER (a.close < b.close) AS n_down,
        sum(b.vol_ccy_quote * (a.close / b.close - 1)) / sum(b.vol_ccy_quote) AS index_ret
    FROM closes a JOIN closes b ON a.inst_id = b.inst_id AND a.dt = b.dt + 1
    WHERE suffix(a.inst_id, '-USDT') AND isfinite(b.vol_ccy_quote) AND b.vol_ccy_quote > 0
    GROUP BY a.dt
)"""


def intraday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each instrument's volume and price moves by UTC hour for weekdays and weekends."""
    return cross_section.intraday_seasonality(load(spark, data_dir, "intraday_candles"))


INTRADAY_SEASONALITY_SQL = f"""
SELECT inst_id, isodow(dt) >= 6 AS is_weekend, hour(epoch_ms(ts))::INT AS hour_utc,
    count(*) AS n_bars, avg(volume) AS mean_volume, avg(abs(ln(close / open))) AS mean_abs_move,
    sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY inst_id, is_weekend), 0)
        AS volume_share
FROM {sql.select_distinct("intraday_candles")}
WHERE isfinite(open) AND open > 0 AND isfinite(close) AND close > 0
    AND isfinite(volume) AND volume >= 0
GROUP BY inst_id, is_weekend, hour_utc"""


def liquid_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return covariances and correlations of the 50 most traded USDT-quoted instruments."""
    return cross_section.liquid_correlations(load(spark, data_dir, "daily_candles"))


_CORRELATION_EXPR = """
    CASE WHEN min(a.log_ret) < max(a.log_ret) AND min(b.log_ret) < max(b.log_ret)
        THEN corr(a.log_ret, b.log_ret) END AS correlation"""

LIQUID_CORRELATION_MATRIX_SQL = f"""
WITH {sql.RETURNS},
chosen AS (
    SELECT inst_id FROM closes WHERE suffix(inst_id, '-USDT') GROUP BY inst_id
    ORDER BY sum(if(isfinite(vol_ccy_quote) AND vol_ccy_quote > 0, vol_ccy_quote, 0)) DESC, inst_id
    LIMIT 50
),
liquid AS (SELECT * FROM returns SEMI JOIN chosen USING (inst_id))
SELECT a.inst_id AS inst_a, b.inst_id AS inst_b, count(*) AS n_days,
    covar_pop(a.log_ret, b.log_ret) AS covariance, {_CORRELATION_EXPR}
FROM liquid a JOIN liquid b ON a.dt = b.dt AND a.inst_id < b.inst_id
GROUP BY ALL HAVING n_days >= 30"""


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instruments into connected components of the return correlation graph."""
    return comovement.correlation_clusters(load(spark, data_dir, "daily_candles"))


CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.RETURNS},
links AS (
    SELECT a.inst_id, b.inst_id AS other, {_CORRELATION_EXPR}
    FROM returns a JOIN returns b ON a.dt = b.dt AND a.inst_id <> b.inst_id
    GROUP BY ALL HAVING count(*) >= 60 AND correlation >= 0.8
),
reach AS (
    SELECT DISTINCT inst_id, inst_id AS other FROM returns
    UNION SELECT reach.inst_id, links.other FROM reach JOIN links ON reach.other = links.inst_id
)
SELECT inst_id, min(other) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) FROM links WHERE links.inst_id = reach.inst_id) AS n_links
FROM reach GROUP BY inst_id"""


def approx_twin_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instrument pairs with near-identical returns per quarter. May miss a few pairs."""
    return comovement.find_near_duplicate_instruments(
        load(spark, data_dir, "daily_candles")
    )


# Exact all-pairs result. The approximate query matches it if a quarter's instruments fit one tile.
ALL_TWIN_INSTRUMENTS_SQL = f"""
WITH {sql.RETURNS}
SELECT date_trunc('quarter', a.dt)::DATE AS quarter, a.inst_id AS inst_a, b.inst_id AS inst_b,
    count(*) AS n_days, {_CORRELATION_EXPR}
FROM returns a JOIN returns b ON a.dt = b.dt AND a.inst_id < b.inst_id
GROUP BY ALL HAVING n_days >= 75 AND correlation >= 0.95"""


def usdt_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily USDT rate, using cross rates when there is no direct market."""
    return conversion.conversion_rates(load(spark, data_dir, "daily_candles"))


USDT_CONVERSION_RATES_SQL = f"""
WITH RECURSIVE {sql.RETURNS},
markets AS (
    SELECT dt, inst_id, close,
        split_part(inst_id, '-', 1) AS base, split_part(inst_id, '-', 2) AS quote
    FROM closes WHERE regexp_full_match(inst_id, '[^-]+-[^-]+') AND base <> 'USDT'
),
walks AS (
    SELECT dt, base AS currency, [inst_id] AS route, close AS rate FROM markets WHERE quote = 'USDT'
    UNION ALL
    SELECT m.dt, m.base, list_prepend(m.inst_id, route), m.close * rate
    FROM walks w JOIN markets m ON m.dt = w.dt AND m.quote = w.currency
    WHERE NOT list_contains(route, m.inst_id)
)
SELECT dt, currency, len(route)::INT AS hops, route[1] AS via_inst_id, rate FROM walks
QUALIFY row_number() OVER (PARTITION BY dt, currency ORDER BY len(route), route) = 1"""


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily return quantiles across all instruments, by month and overall."""
    return cross_section.return_quantiles(load(spark, data_dir, "daily_candles"))


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD, relative strength index (RSI) and Bollinger bands for each daily close."""
    return with_indicators(load(spark, data_dir, "daily_candles"))
