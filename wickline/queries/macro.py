"""Queries for macro series, their vintages and their relationship to market returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline import defaults
from wickline.operators import exposures, macro, selection
from wickline.queries import shared_sql as sql
from wickline.sources.datasets import load


def observations_since(
    spark: SparkSession,
    data_dir: str,
    start_date: date = defaults.OBSERVATION_START,
    series_ids: list[str] | None = None,
) -> DataFrame:
    """Return macro observations on or after ``start_date``, optionally filtered by series."""
    return selection.since(
        load(spark, data_dir, "macro_observations"), start_date, series_ids
    )


OBSERVATIONS_SINCE_SQL = f"""
SELECT {sql.OBSERVATION_COLUMNS} FROM macro_observations WHERE dt >= DATE '2020-01-01'"""


def features_with_carried_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily closes to five macro series, forward-filled over weekends and between releases."""
    forward_filled = macro.closes_with_filled_macro(
        *_load_candles_and_observations(spark, data_dir)
    )
    return forward_filled.withColumnRenamed(
        "volatility_index_age_days", "volatility_age_days"
    ).select(
        "inst_id",
        "dt",
        "close",
        "volatility_index",
        "volatility_age_days",
        "rate",
        "jobless",
        "prices",
        "output",
    )


FEATURES_WITH_CARRIED_MACRO_SQL = """
WITH known AS (SELECT DISTINCT series_id, dt, value FROM macro_observations WHERE isfinite(value))
SELECT inst_id, c.dt, close, v.value AS volatility_index, (c.dt - v.dt)::INT AS volatility_age_days,
    r.value AS rate, j.value AS jobless, p.value AS prices, o.value AS output
FROM (SELECT DISTINCT inst_id, dt, close FROM daily_candles) c
ASOF LEFT JOIN (FROM known WHERE series_id = 'VIXCLS') v ON c.dt >= v.dt
ASOF LEFT JOIN (FROM known WHERE series_id = 'YLD10') r ON c.dt >= r.dt
ASOF LEFT JOIN (FROM known WHERE series_id = 'JOBLESSW') j ON c.dt >= j.dt
ASOF LEFT JOIN (FROM known WHERE series_id = 'PRICESM') p ON c.dt >= p.dt
ASOF LEFT JOIN (FROM known WHERE series_id = 'OUTPUTQ') o ON c.dt >= o.dt"""


def features_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily closes to three macro series as of the previous day, ignoring later revisions."""
    series_ids = [
        defaults.HEADLINE_SERIES[name] for name in ("prices", "output", "jobless")
    ]
    candles = load(spark, data_dir, "daily_candles")
    vintages = load(spark, data_dir, "macro_vintages")
    return macro.closes_point_in_time(candles, vintages, series_ids)


FEATURES_POINT_IN_TIME_SQL = f"""
WITH {sql.MACRO_VERSIONS},
asked AS (
    SELECT DISTINCT inst_id, dt, unnest(['PRICESM', 'OUTPUTQ', 'JOBLESSW']) AS series_id, close
    FROM daily_candles
),
known AS (
    SELECT a.dt, a.series_id, v.dt AS macro_dt, value AS macro_value, published_on
    FROM (SELECT DISTINCT dt, series_id FROM asked) a
    JOIN versions v ON v.series_id = a.series_id AND published_on < a.dt
    QUALIFY row_number() OVER (PARTITION BY a.dt, a.series_id, v.dt ORDER BY published_on DESC) = 1
),
latest AS (
    SELECT * FROM known WHERE isfinite(macro_value)
    QUALIFY row_number() OVER (PARTITION BY dt, series_id ORDER BY macro_dt DESC) = 1
)
SELECT * FROM asked LEFT JOIN latest USING (dt, series_id)"""


def macro_snapshot(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2024, 12, 15)
) -> DataFrame:
    """Return all macro series as of a given date, for reproducing a historical gold table."""
    return macro.snapshot_as_of(load(spark, data_dir, "macro_vintages"), as_of_date)


MACRO_SNAPSHOT_SQL = f"""
WITH {sql.MACRO_VERSIONS},
winners AS (
    SELECT * FROM versions
    WHERE published_on <= DATE '2024-12-15'
        AND coalesce({sql.try_parse_date("realtime_end")} >= DATE '2024-12-15', true)
    QUALIFY row_number() OVER (PARTITION BY series_id, dt ORDER BY published_on DESC) = 1
)
SELECT series_id, dt, value, published_on, EXISTS (
    SELECT 1 FROM versions v
    WHERE v.series_id = w.series_id AND v.dt = w.dt AND v.published_on > DATE '2024-12-15'
        AND v.value IS DISTINCT FROM w.value
) AS revised_later
FROM winners w WHERE isfinite(value)"""


def macro_revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize publication lag and revision size since initial release for each macro series."""
    return macro.revision_sizes(load(spark, data_dir, "macro_vintages"))


MACRO_REVISION_SIZES_SQL = f"""
WITH {sql.MACRO_VERSIONS}
SELECT series_id, count(*) AS n_dates, count(*) FILTER (size <> 0) AS n_revised,
    avg(size) AS mean_abs_revision, max(size) AS max_abs_revision, avg(lag_days) AS mean_lag_days
FROM (
    SELECT series_id, min(published_on) - dt AS lag_days,
        abs(arg_max(value, published_on) - arg_min(value, published_on)) AS size
    FROM versions WHERE isfinite(value) GROUP BY series_id, dt
) GROUP BY series_id"""


def macro_monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month change and year-over-year growth for each macro series."""
    return macro.monthly_changes(load(spark, data_dir, "macro_observations"))


MACRO_MONTHLY_CHANGES_SQL = f"""
WITH {sql.MONTHLY_LEVELS}
SELECT a.*, a.last_value - b.last_value AS change_1m,
    CASE WHEN c.last_value > 0 THEN a.last_value / c.last_value - 1 END AS growth_12m
FROM levels a
LEFT JOIN levels b ON a.series_id = b.series_id AND a.month = b.month + INTERVAL 1 MONTH
LEFT JOIN levels c ON a.series_id = c.series_id AND a.month = c.month + INTERVAL 12 MONTH"""


def rolling_macro_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each instrument's returns with VIX changes over the trailing 60 common dates."""
    return exposures.rolling_macro_correlation(
        *_load_candles_and_observations(spark, data_dir)
    )


ROLLING_MACRO_CORRELATION_SQL = f"""
WITH {sql.RETURNS}, {sql.MACRO_CHANGES}
SELECT inst_id, dt, log_ret, macro_change, CASE
    WHEN count(*) OVER recent = 60 AND min(log_ret) OVER recent < max(log_ret) OVER recent
        AND min(macro_change) OVER recent < max(macro_change) OVER recent
    THEN corr(log_ret, macro_change) OVER recent END AS correlation
FROM returns JOIN changes USING (dt)
WINDOW recent AS (PARTITION BY inst_id ORDER BY dt ROWS 59 PRECEDING)"""


def returns_by_macro_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each instrument's returns by volatility regime (calm, normal or stressed)."""
    return exposures.returns_by_regime(*_load_candles_and_observations(spark, data_dir))


RETURNS_BY_MACRO_REGIME_SQL = f"""
WITH {sql.RETURNS}
SELECT inst_id, CASE WHEN value IS NULL THEN 'unknown' WHEN value >= 25 THEN 'stressed'
        WHEN value >= 15 THEN 'normal' ELSE 'calm' END AS regime,
    count(*) AS n_returns, avg(log_ret) AS mean_ret, stddev_pop(log_ret) AS vol,
    min(log_ret) AS worst_ret, count(*) FILTER (log_ret < 0) AS n_down
FROM returns r ASOF LEFT JOIN (
    SELECT DISTINCT dt, value FROM macro_observations WHERE series_id = 'VIXCLS' AND isfinite(value)
) v ON r.dt > v.dt
GROUP BY ALL"""


def macro_shock_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an event study of each instrument's mean returns around volatility index spikes."""
    return exposures.shock_event_study(*_load_candles_and_observations(spark, data_dir))


MACRO_SHOCK_STUDY_SQL = f"""
WITH {sql.RETURNS}, {sql.MACRO_CHANGES}
SELECT *, sum(mean_ret) OVER (PARTITION BY inst_id ORDER BY offset_days) AS cum_ret
FROM (
    SELECT inst_id, (r.dt - s.dt)::INT AS offset_days, count(*) AS n_events,
        avg(log_ret) AS mean_ret
    FROM returns r JOIN changes s ON r.dt BETWEEN s.dt - 5 AND s.dt + 10
    WHERE macro_change > 0.15 GROUP BY ALL
)"""


def macro_lead_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each macro series' monthly changes with benchmark returns 0 to 3 months later."""
    return exposures.screen_leading_indicators(
        *_load_candles_and_observations(spark, data_dir)
    )


MACRO_LEAD_SCREEN_SQL = f"""
WITH {sql.MONTHLY_LEVELS}, {sql.MONTHLY_RETURNS},
changes AS (
    SELECT a.series_id, a.month, a.last_value - b.last_value AS change
    FROM levels a JOIN levels b
        ON a.series_id = b.series_id AND a.month = b.month + INTERVAL 1 MONTH
)
SELECT series_id, datediff('month', c.month, r.month)::INT AS lead_months, count(*) AS n_pairs,
    CASE WHEN max(change) - min(change) >= 1e-9 AND max(log_ret) - min(log_ret) >= 1e-9
        THEN corr(change, log_ret) END AS correlation
FROM changes c JOIN monthly_returns r ON r.month BETWEEN c.month AND c.month + INTERVAL 3 MONTH
WHERE inst_id = 'BTC-USDT' GROUP BY ALL HAVING n_pairs >= 6"""


def macro_factor_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each instrument's returns on benchmark returns and volatility index changes."""
    return exposures.factor_exposures(*_load_candles_and_observations(spark, data_dir))


# Estimate each slope after residualizing its regressor on the other (Frisch-Waugh-Lovell).
MACRO_FACTOR_EXPOSURES_SQL = f"""
WITH {sql.RETURNS}, {sql.MACRO_CHANGES},
days AS (
    SELECT r.inst_id, r.log_ret AS y, b.log_ret AS market, macro_change AS macro,
        market - macro * regr_slope(market, macro) OVER own AS market_alone,
        macro - market * regr_slope(macro, market) OVER own AS macro_alone
    FROM returns r JOIN (FROM returns WHERE inst_id = 'BTC-USDT') b USING (dt)
    JOIN changes USING (dt)
    WHERE r.inst_id <> 'BTC-USDT'
    WINDOW own AS (PARTITION BY r.inst_id) QUALIFY count(*) OVER own >= 30
),
slopes AS (
    SELECT inst_id, regr_slope(y, market_alone) AS beta_market,
        regr_slope(y, macro_alone) AS beta_macro
    FROM days GROUP BY inst_id
)
SELECT inst_id, count(*) AS n_days, avg(y - beta_market * market - beta_macro * macro) AS alpha,
    beta_market, beta_macro,
    1 - var_pop(y - beta_market * market - beta_macro * macro) / nullif(var_pop(y), 0) AS r2
FROM days JOIN slopes USING (inst_id) GROUP BY inst_id, beta_market, beta_macro"""


def _load_candles_and_observations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "daily_candles"), load(
        spark, data_dir, "macro_observations"
    )
