"""Per-instrument volatility and downside risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from wickline.models import variance
from wickline.operators import exposures, risk
from wickline.queries import shared_sql as sql
from wickline.sources.datasets import load


def volatility_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility over 5, 20 and 60 returns, and the trailing-year peak of ``vol_20``."""
    return risk.volatility_horizons(load(spark, data_dir, "daily_candles"))


VOLATILITY_HORIZONS_SQL = f"""
WITH {sql.RETURNS}
SELECT *, max(vol_20) OVER (PARTITION BY inst_id ORDER BY dt RANGE INTERVAL 364 DAYS PRECEDING)
    AS vol_20_peak
FROM (
    SELECT inst_id, dt,
        if(place >= 5, stddev_pop(log_ret) OVER (by_day ROWS 4 PRECEDING), NULL) AS vol_5,
        if(place >= 20, stddev_pop(log_ret) OVER (by_day ROWS 19 PRECEDING), NULL) AS vol_20,
        if(place >= 60, stddev_pop(log_ret) OVER (by_day ROWS 59 PRECEDING), NULL) AS vol_60
    FROM returns WINDOW by_day AS (PARTITION BY inst_id ORDER BY dt)
)"""


def range_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling volatility from daily OHLC prices to capture moves that closes miss."""
    return risk.range_volatility(load(spark, data_dir, "daily_candles"))


RANGE_VOLATILITY_SQL = f"""
WITH bars AS (
    SELECT *, ln(high / low) AS u, ln(close / open) AS c,
        coalesce(lag(close) OVER (PARTITION BY inst_id ORDER BY dt), close) AS p
    FROM {sql.select_distinct("daily_candles")}
    WHERE isfinite(high) AND low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
)
SELECT inst_id, dt, sqrt(avg(u * u / (4 * ln(2))) OVER recent) AS parkinson_vol,
    sqrt(avg(u * u / 2 - (2 * ln(2) - 1) * c * c) OVER recent) AS garman_klass_vol,
    avg(greatest(high, p) - least(low, p)) OVER recent AS mean_true_range
FROM bars WINDOW recent AS (PARTITION BY inst_id ORDER BY dt ROWS 19 PRECEDING)"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility from five-minute returns."""
    return risk.realized_volatility(load(spark, data_dir, "intraday_candles"))


REALIZED_VOLATILITY_SQL = """
WITH bars AS (SELECT DISTINCT * FROM intraday_candles WHERE isfinite(close) AND close > 0)
SELECT inst_id, dt, count(*) AS n_returns, sqrt(sum(r * r)) AS realized_vol,
    sqrt(sum(if(r < 0, r * r, 0))) AS downside_vol, max(abs(r)) AS max_abs_ret
FROM (
    SELECT a.inst_id, a.dt, ln(a.close / b.close) AS r
    FROM bars a JOIN bars b ON a.inst_id = b.inst_id AND a.ts = b.ts + 300000
) GROUP BY ALL"""


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's drawdowns from a peak close, with depth and recovery date."""
    return risk.drawdown_episodes(load(spark, data_dir, "daily_candles"))


DRAWDOWN_EPISODES_SQL = f"""
WITH {sql.RETURNS},
marked AS (
    SELECT *, close >= max(close) OVER (PARTITION BY inst_id ORDER BY dt) AS is_peak FROM closes
),
peaks AS (
    SELECT inst_id, dt AS peak_dt, close AS peak,
        lead(dt) OVER (PARTITION BY inst_id ORDER BY dt) AS recovery_dt
    FROM marked WHERE is_peak
)
SELECT m.inst_id, peak_dt, first(dt ORDER BY close, dt) AS trough_dt, recovery_dt,
    1 - min(close) / peak AS depth, count(*) AS n_bars
FROM (FROM marked WHERE NOT is_peak) m ASOF JOIN peaks p ON m.inst_id = p.inst_id AND dt > peak_dt
GROUP BY m.inst_id, peak_dt, recovery_dt, peak"""


def historical_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily historical VaR from each instrument's prior 100 returns and flag breaches."""
    return risk.value_at_risk(load(spark, data_dir, "daily_candles"))


HISTORICAL_VALUE_AT_RISK_SQL = f"""
WITH {sql.RETURNS}
SELECT inst_id, dt, log_ret, -worst[5] AS var_95, -list_avg(worst[1:5]) AS shortfall_95,
    log_ret < worst[5] AS is_breach
FROM (
    SELECT *, list_sort(list(log_ret) OVER (
        PARTITION BY inst_id ORDER BY dt ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING
    )) AS worst
    FROM returns
) WHERE place > 100"""


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each instrument's VaR breach rate against the expected 5% (Kupiec test)."""
    return risk.backtest_value_at_risk(historical_value_at_risk(spark, data_dir))


VALUE_AT_RISK_BACKTEST_SQL = f"""
SELECT inst_id, n_days, n_breaches, mean_excess_loss, 2 * (
        n_breaches * ln(greatest(rate, 1e-300) / 0.05)
        + (n_days - n_breaches) * ln(greatest(1 - rate, 1e-300) / 0.95)
    ) AS kupiec_lr, kupiec_lr > 3.841 AS is_rejected
FROM (
    SELECT inst_id, count(*) AS n_days, count(*) FILTER (is_breach) AS n_breaches,
        avg(is_breach::INT) AS rate, avg(-log_ret - var_95) FILTER (is_breach) AS mean_excess_loss
    FROM ({HISTORICAL_VALUE_AT_RISK_SQL}) GROUP BY inst_id
)"""


def rolling_benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's rolling beta to the benchmark over their last 60 common dates."""
    return exposures.rolling_beta(load(spark, data_dir, "daily_candles"))


ROLLING_BENCHMARK_BETA_SQL = f"""
WITH {sql.RETURNS}
SELECT r.inst_id, dt,
    covar_pop(r.log_ret, b.log_ret) OVER recent / nullif(var_pop(b.log_ret) OVER recent, 0) AS beta,
    stddev_pop(r.log_ret - b.log_ret) OVER recent AS tracking_error
FROM returns r JOIN (FROM returns WHERE inst_id = 'BTC-USDT') b USING (dt)
WINDOW recent AS (PARTITION BY r.inst_id ORDER BY dt ROWS 59 PRECEDING)
QUALIFY count(*) OVER recent = 60"""


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility, which reacts faster than a fixed window."""
    return variance.ewma_volatility(load(spark, data_dir, "daily_candles"))


# Unrolls the EWMA recursion into a running sum. Valid for histories of up to 11,000 returns.
EWMA_VOLATILITY_SQL = f"""
WITH {sql.RETURNS}
SELECT *, log_ret / nullif(lag(ewma_vol) OVER (PARTITION BY inst_id ORDER BY dt), 0) AS surprise
FROM (
    SELECT inst_id, dt, log_ret, sqrt(pow(0.94, place) * sum(
        if(place = 1, 1, 0.06) * log_ret * log_ret / pow(0.94, place)
    ) OVER (PARTITION BY inst_id ORDER BY dt)) AS ewma_vol
    FROM returns
)"""


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per instrument and forecast next-day volatility."""
    return variance.garch_volatility(load(spark, data_dir, "daily_candles"))
