"""Individual decoding and gold build steps, each applied to a full table.

Each query exposes an intermediate result, to help trace an unexpected row to its cause.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import defaults, schemas
from wickline.functions import dates, numeric, parsing
from wickline.operators import features, quality, selection
from wickline.queries import shared_sql as sql
from wickline.sources import candle_feed, observation_feed, responses
from wickline.sources.candle_feed import CANDLE_FEED
from wickline.sources.datasets import load, read_parquet
from wickline.sources.observation_feed import OBSERVATION_FEED
from wickline.support import files


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status, response code and bar count of each candle payload."""
    return candle_feed.parse_payloads(load(spark, data_dir, "candle_payloads")).select(
        "payload_id",
        F.col("document").isNotNull().alias("is_parsed"),
        F.col("document.code").try_cast("string").alias("code"),
        F.coalesce(F.array_size("document.data"), F.lit(0)).alias("n_bars"),
    )


PARSE_PAYLOAD_SQL = f"""
WITH {sql.FETCHED_CANDLES}
SELECT payload_id, NOT malformed AS is_parsed, if(malformed, NULL, doc ->> 'code') AS code,
    if(malformed, 0, len(items))::INT AS n_bars
FROM candle_lists"""


def check_payload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each candle payload for a successful HTTP status and the API success code."""
    return candle_feed.parse_payloads(load(spark, data_dir, "candle_payloads")).select(
        "payload_id",
        (~responses.request_failed()).alias("is_answered"),
        candle_feed.reports_success().alias("reports_success"),
    )


CHECK_PAYLOAD_STATUS_SQL = f"""
WITH {sql.FETCHED_CANDLES}
SELECT payload_id, coalesce(http_status < 400, false) AS is_answered,
    NOT malformed AND (doc -> 'code')::VARCHAR IS NOT DISTINCT FROM '"0"' AS reports_success
FROM candle_lists"""


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid candle responses into one row per bar, with comma-separated raw values."""
    raw_values = F.array_join("record", ",").alias("listed")
    return _candle_records(spark, data_dir).select("payload_id", "pos", raw_values)


EXPLODE_RECORDS_SQL = f"""
WITH {sql.FETCHED_CANDLES}
SELECT payload_id, pos, array_to_string(b, ',') AS listed FROM candle_records"""


def element_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched bar's ``confirm``, defaulting to 1 if the ninth element is missing."""
    confirm = candle_feed.bar_columns(F.col("record"))["confirm"]
    return _candle_records(spark, data_dir).select(
        "payload_id",
        "pos",
        F.array_size("record").alias("n_values"),
        confirm.alias("confirm"),
    )


ELEMENT_OR_DEFAULT_SQL = f"""
WITH {sql.FETCHED_CANDLES}
SELECT payload_id, pos, len(b)::INT AS n_values, coalesce(b[9], '1')::INT AS confirm
FROM candle_records"""


def cast_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each fetched bar's string values to integers and doubles."""
    numeric_columns = candle_feed.bar_columns(F.col("record"))
    return (
        _candle_records(spark, data_dir)
        .withColumns(numeric_columns)
        .select("payload_id", "pos", *numeric_columns)
    )


CAST_NUMBERS_SQL = f"""
WITH {sql.FETCHED_CANDLES}
SELECT payload_id, pos, ts, open, high, low, close, volume, vol_ccy, vol_ccy_quote, confirm
FROM fetched_candles"""


def project_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the fetched bars to the raw candle schema."""
    decoded = CANDLE_FEED.decode(load(spark, data_dir, "candle_payloads"))
    return schemas.conform_to_schema(decoded, schemas.CANDLES)


PROJECT_CANDLES_SQL = (
    f"WITH {sql.FETCHED_CANDLES} SELECT {sql.CANDLE_COLUMNS} FROM fetched_candles"
)


def project_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project records from valid macro responses to the raw schema, keeping missing values."""
    inspected = observation_feed.inspect(load(spark, data_dir, "observation_payloads"))
    return schemas.conform_to_schema(
        observation_feed.entries(inspected), schemas.OBSERVATIONS
    )


PROJECT_OBSERVATIONS_SQL = f"""
WITH {sql.FETCHED_OBSERVATIONS} SELECT {sql.OBSERVATION_COLUMNS} FROM fetched_entries"""


def drop_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetched macro records with a non-null value, including those with a null date."""
    decoded = OBSERVATION_FEED.decode(load(spark, data_dir, "observation_payloads"))
    return schemas.conform_to_schema(decoded, schemas.OBSERVATIONS)


DROP_MISSING_VALUES_SQL = f"{PROJECT_OBSERVATIONS_SQL} WHERE value IS NOT NULL"


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetched macro values that have the non-null keys required for storage."""
    return selection.with_keys(
        drop_missing_values(spark, data_dir), ["series_id", "dt"]
    )


DROP_NULL_KEYS_SQL = f"{DROP_MISSING_VALUES_SQL} AND dt IS NOT NULL"


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily candles with the schema's column order and types, without cleaning them."""
    return read_parquet(
        spark, files.join(data_dir, "daily_candles.parquet"), schemas.CANDLES
    )


CONFORM_COLUMNS_SQL = f"SELECT {sql.CANDLE_COLUMNS} FROM daily_candles"


def epoch_to_utc_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each trade's UTC date, regardless of the session time zone."""
    return load(spark, data_dir, "trades").select(
        "trade_id", "ts", dates.utc_date("ts").alias("dt")
    )


EPOCH_TO_UTC_DATE_SQL = f"SELECT trade_id, ts, {sql.utc_date('ts')} AS dt FROM trades"


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each macro vintage's real-time start and end dates, returning null if invalid."""
    return load(spark, data_dir, "macro_vintages").select(
        "series_id",
        "dt",
        parsing.parse_date("realtime_start").alias("current_from"),
        parsing.parse_date("realtime_end").alias("current_to"),
    )


PARSE_DATE_SQL = f"""
SELECT series_id, dt, {sql.try_parse_date("realtime_start")} AS current_from,
    {sql.try_parse_date("realtime_end")} AS current_to
FROM macro_vintages"""


def safe_log_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily candle's open-to-close log return, or null where it is undefined."""
    log_return = numeric.log_ratio("close", "open").alias("log_move")
    return load(spark, data_dir, "daily_candles").select("inst_id", "dt", log_return)


SAFE_LOG_RATIO_SQL = """
SELECT inst_id, dt, CASE WHEN open <> 0 AND close / open > 0 THEN ln(close / open) END AS log_move
FROM daily_candles"""


def filter_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter daily candles to the benchmark instrument."""
    return selection.filter_instruments(
        load(spark, data_dir, "daily_candles"), [defaults.BENCHMARK]
    )


FILTER_INSTRUMENT_SQL = f"{CONFORM_COLUMNS_SQL} WHERE inst_id = 'BTC-USDT'"


def filter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter macro observations to the volatility index."""
    return selection.of_series(
        load(spark, data_dir, "macro_observations"), [defaults.VOLATILITY_INDEX]
    )


FILTER_SERIES_SQL = f"""
SELECT {sql.OBSERVATION_COLUMNS} FROM macro_observations WHERE series_id = 'VIXCLS'"""


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close with the previous row's close for the same instrument."""
    candles = load(spark, data_dir, "daily_candles")
    return features.apply_bar_window(candles, 1, features.add_previous_close).drop("ts")


PREVIOUS_CLOSE_SQL = (
    f"WITH {sql.gold()} SELECT dt, inst_id, close, prev_close FROM placed"
)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close with its log return from the previous row."""
    candles = load(spark, data_dir, "daily_candles")
    return features.apply_bar_window(candles, 1, features.add_log_return).drop("ts")


LOG_RETURNS_SQL = f"WITH {sql.gold()} SELECT dt, inst_id, close, log_ret FROM changed"


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log returns and their rolling 20-row population standard deviation."""
    candles = load(spark, data_dir, "daily_candles")
    window_size = defaults.VOLATILITY_ROWS
    transform = features.return_and_volatility_step(window_size)
    return features.apply_bar_window(candles, window_size, transform).drop(
        "ts", "close"
    )


ROLLING_VOLATILITY_SQL = (
    f"WITH {sql.gold()} SELECT dt, inst_id, log_ret, roll_vol FROM measured"
)


def join_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily closes to the volatility index on exact date."""
    closes = load(spark, data_dir, "daily_candles").select("dt", "inst_id", "close")
    observations = load(spark, data_dir, "macro_observations")
    return features.join_macro(closes, observations, defaults.VOLATILITY_INDEX)


JOIN_MACRO_SQL = f"WITH {sql.gold()} SELECT dt, inst_id, close, macro_value FROM gold"


def name_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark's gold features with public column names, without writing them."""
    pair_features = features.market_macro_features(
        load(spark, data_dir, "daily_candles"),
        load(spark, data_dir, "macro_observations"),
        instruments=[defaults.BENCHMARK],
    )
    return pair_features.withColumnsRenamed(defaults.PAIR_COLUMNS)


NAME_FEATURES_SQL = f"""
WITH {sql.gold()}
SELECT dt, inst_id, close AS btc_close_usdt, log_ret AS btc_log_ret,
    roll_vol AS btc_roll20d_logret_vol, macro_value AS vix_close
FROM gold WHERE inst_id = 'BTC-USDT'"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold quality report from closes and macro values, without writing gold."""
    return quality.quality_report(join_macro(spark, data_dir))


QUALITY_REPORT_SQL = f"WITH {sql.gold()} SELECT {sql.QUALITY_COLUMNS} FROM gold"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected row count of the gold table."""
    return quality_report(spark, data_dir).select("n_rows")


ROW_COUNT_SQL = f"SELECT n_rows FROM ({QUALITY_REPORT_SQL})"


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected date range of the gold table."""
    return quality_report(spark, data_dir).select("min_dt", "max_dt")


DATE_RANGE_SQL = f"SELECT min_dt, max_dt FROM ({QUALITY_REPORT_SQL})"


def missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected number of gold rows with a null macro value."""
    return quality_report(spark, data_dir).select("n_missing")


MISSING_COUNT_SQL = f"SELECT n_missing FROM ({QUALITY_REPORT_SQL})"


def _candle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.explode_records(
        candle_feed.inspect(load(spark, data_dir, "candle_payloads"))
    )
