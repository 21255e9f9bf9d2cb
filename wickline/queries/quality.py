"""Data quality checks for the raw tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators import quality, refetch
from wickline.plans import layers
from wickline.queries import shared_sql as sql
from wickline.sources.datasets import apply_to_daily_and_intraday, load
from wickline.support.scratch import new_scratch_path


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and duplicates per key and date in the three raw tables."""
    key_columns = {
        "daily_candles": "inst_id",
        "intraday_candles": "inst_id",
        "macro_observations": "series_id",
    }
    counts = (
        quality.partition_counts(load(spark, data_dir, table), key).select(
            F.lit(table).alias("feed"),
            F.col(key).alias("feed_key"),
            "dt",
            "n_rows",
            "n_repeats",
        )
        for table, key in key_columns.items()
    )
    return reduce(DataFrame.unionByName, counts)


PARTITION_COUNTS_SQL = """
SELECT 'daily_candles' AS feed, inst_id AS feed_key, dt, count(*) AS n_rows,
    count(*) - count(DISTINCT t) AS n_repeats
FROM daily_candles t GROUP BY ALL
UNION ALL
SELECT 'intraday_candles', inst_id, dt, count(*), count(*) - count(DISTINCT t)
FROM intraday_candles t GROUP BY ALL
UNION ALL
SELECT 'macro_observations', series_id, dt, count(*), count(*) - count(DISTINCT t)
FROM macro_observations t GROUP BY ALL"""


def quality_by_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, duplicates, bad closes, unconfirmed bars and macro gaps per instrument."""
    candles = load(spark, data_dir, "daily_candles")
    return quality.instrument_quality(
        candles, load(spark, data_dir, "macro_observations")
    )


QUALITY_BY_INSTRUMENT_SQL = """
SELECT inst_id, count(*) AS n_rows, count(DISTINCT dt) AS n_days, min(dt) AS min_dt,
    max(dt) AS max_dt, max(dt) - min(dt) + 1 - count(DISTINCT dt) AS n_gap_days,
    count(DISTINCT dt) FILTER ((isfinite(close) AND close > 0) IS NOT TRUE) AS n_bad_close,
    count(DISTINCT dt) FILTER (confirm = 0) AS n_unconfirmed,
    count(DISTINCT dt) FILTER (dt NOT IN (
        SELECT dt FROM macro_observations WHERE series_id = 'VIXCLS' AND value IS NOT NULL
    )) AS n_missing_macro,
    ((SELECT max(dt) FROM daily_candles) - max(dt))::INT AS days_behind
FROM daily_candles GROUP BY inst_id"""


def screen_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate daily candles and read the results back from the clean and quarantine tables."""
    candles = load(spark, data_dir, "daily_candles")
    path = new_scratch_path(spark, "screening")
    clean, quarantine = (
        table.read(spark) for table in layers.write_clean_and_quarantine(candles, path)
    )
    return clean.unionByName(quarantine).select("inst_id", "dt", "n_copies", "verdict")


SCREEN_DAILY_CANDLES_SQL = """
SELECT inst_id, dt, n_copies, CASE
    WHEN (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)) IS NOT TRUE
        THEN 'missing_price'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
    WHEN high < open OR high < low OR high < close OR low > open OR low > close THEN 'bad_range'
    WHEN (isfinite(volume) AND isfinite(vol_ccy) AND isfinite(vol_ccy_quote)
        AND least(volume, vol_ccy, vol_ccy_quote) >= 0) IS NOT TRUE THEN 'bad_volume'
    WHEN confirm = 0 AND dt < max(dt) OVER (PARTITION BY inst_id) THEN 'never_confirmed'
    ELSE 'ok' END AS verdict
FROM (SELECT *, count(*) AS n_copies FROM daily_candles GROUP BY ALL)"""


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in the daily and five-minute bars as time ranges to backfill."""
    return apply_to_daily_and_intraday(spark, data_dir, quality.candle_gaps)


CANDLE_GAPS_SQL = """
WITH slots AS (
    SELECT '1D' AS bar, 86400000 AS width, inst_id, floor(ts / 86400000)::BIGINT AS slot
    FROM daily_candles
    UNION SELECT '5m', 300000, inst_id, floor(ts / 300000)::BIGINT FROM intraday_candles
)
SELECT bar, inst_id, (slot + 1) * width AS from_ts, (next_slot - 1) * width AS to_ts,
    next_slot - slot - 1 AS n_missing
FROM (SELECT *, lead(slot) OVER (PARTITION BY bar, inst_id ORDER BY slot) AS next_slot FROM slots)
WHERE n_missing > 0"""


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build refetch requests of up to 300 bars for all missing, invalid or unconfirmed candles."""
    return apply_to_daily_and_intraday(spark, data_dir, refetch.candle_requests)


REFETCH_REQUESTS_SQL = """
WITH slots AS (
    SELECT bar, width, inst_id, floor(ts / width)::BIGINT AS slot, (
        confirm = 1 AND isfinite(open + high + low + close + volume + vol_ccy + vol_ccy_quote)
        AND low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
        AND least(volume, vol_ccy, vol_ccy_quote) >= 0
    ) AS is_settled
    FROM (
        SELECT '1D' AS bar, 86400000 AS width, * FROM daily_candles
        UNION ALL SELECT '5m', 300000, * FROM intraday_candles
    )
),
wanted AS (
    SELECT bar, width, inst_id, unnest(generate_series(min(slot), max(slot))) AS slot
    FROM slots GROUP BY bar, width, inst_id
    EXCEPT SELECT bar, width, inst_id, slot FROM slots WHERE is_settled
),
runs AS (
    SELECT *, slot - row_number() OVER (PARTITION BY bar, inst_id ORDER BY slot) AS run FROM wanted
)
SELECT bar, inst_id, min(slot * width) AS from_ts, max((slot + 1) * width - 1) AS to_ts,
    count(*) AS n_bars
FROM (SELECT *, (slot - min(slot) OVER (PARTITION BY bar, inst_id, run)) // 300 AS page FROM runs)
GROUP BY bar, inst_id, run, page"""


def fill_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily calendar per instrument, forward-filling missing or bad closes."""
    return quality.fill_calendar(load(spark, data_dir, "daily_candles"))


FILL_DAILY_CALENDAR_SQL = f"""
WITH {sql.RETURNS},
calendar AS (
    SELECT inst_id, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
    FROM closes GROUP BY inst_id
)
SELECT d.inst_id, d.dt, close, if(c.dt < d.dt, 0, volume) AS volume, c.dt AS source_dt,
    c.dt < d.dt AS is_filled
FROM calendar d ASOF JOIN closes c ON d.inst_id = c.inst_id AND d.dt >= c.dt"""


def flat_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more identical closes, which understate volatility."""
    return quality.flat_price_runs(load(spark, data_dir, "daily_candles"))


FLAT_PRICE_RUNS_SQL = f"""
WITH {sql.RETURNS}
SELECT inst_id, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS n_bars, close,
    count(*) FILTER (volume = 0) AS n_idle
FROM (
    SELECT *, row_number() OVER (PARTITION BY inst_id ORDER BY dt)
        - row_number() OVER (PARTITION BY inst_id, close ORDER BY dt) AS run
    FROM closes
) GROUP BY inst_id, close, run HAVING n_bars >= 3"""


def reconcile_daily_with_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's aggregated five-minute candles against its daily candle."""
    daily = load(spark, data_dir, "daily_candles")
    return quality.reconcile_daily_candles(
        daily, load(spark, data_dir, "intraday_candles")
    )


RECONCILE_DAILY_WITH_INTRADAY_SQL = f"""
WITH rolled AS (
    SELECT inst_id, dt, count(*) AS n_bars, arg_min(open, ts) AS open, max(high) AS high,
        min(low) AS low, arg_max(close, ts) AS close, sum(volume) AS volume,
        bool_and(isfinite(open + high + low + close + volume) IS TRUE) AS usable
    FROM {sql.select_distinct("intraday_candles")} GROUP BY ALL
)
SELECT inst_id, dt, n_bars, CASE
    WHEN d.ts IS NULL THEN 'no_daily'
    WHEN n_bars < 288 THEN 'incomplete'
    WHEN NOT usable OR isfinite(d.open + d.high + d.low + d.close + d.volume) IS NOT TRUE
        THEN 'unusable'
    WHEN r.open <> d.open OR r.high <> d.high OR r.low <> d.low OR r.close <> d.close
        THEN 'price_mismatch'
    WHEN abs(r.volume - d.volume) > 1e-6 * abs(d.volume) THEN 'volume_mismatch'
    ELSE 'match' END AS status
FROM rolled r LEFT JOIN {sql.select_distinct("daily_candles")} d USING (inst_id, dt)"""


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag macro series that are stale relative to their usual update frequency."""
    return quality.series_freshness(load(spark, data_dir, "macro_observations"))


SERIES_FRESHNESS_SQL = """
WITH gaps AS (
    SELECT *, (dt - lag(dt) OVER (PARTITION BY series_id ORDER BY dt))::INT AS gap
    FROM (SELECT DISTINCT series_id, dt FROM macro_observations WHERE isfinite(value))
)
SELECT series_id, count(*) AS n_dates, max(dt) AS last_dt,
    first(gap ORDER BY times DESC, gap) AS usual_gap, max(gap) AS longest_gap,
    (max(table_dt) - max(dt))::INT AS age_days, age_days > 3 * usual_gap + 7 AS is_stale
FROM (
    SELECT *, count(gap) OVER (PARTITION BY series_id, gap) AS times,
        (SELECT max(dt) FROM macro_observations) AS table_dt
    FROM gaps
) GROUP BY series_id"""


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each instrument's daily returns that suggest an incorrect close."""
    return quality.return_outliers(load(spark, data_dir, "daily_candles"))


RETURN_OUTLIERS_SQL = f"""
WITH {sql.RETURNS},
centred AS (
    SELECT *, log_ret - median(log_ret) OVER (PARTITION BY inst_id) AS distance FROM returns
)
SELECT inst_id, dt, close, log_ret,
    distance / nullif(1.4826 * median(abs(distance)) OVER whole, 0) AS score
FROM centred WINDOW whole AS (PARTITION BY inst_id)
QUALIFY count(*) OVER whole >= 30 AND abs(score) > 6"""
