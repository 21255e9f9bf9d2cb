"""Queries that compute, publish, refresh and update the gold feature tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import defaults, schemas
from wickline.functions.dates import DAY_MS
from wickline.operators import features, quality
from wickline.plans import change_log, incremental, layers
from wickline.plans.refresh import refresh
from wickline.plans.sql_scripts import run_scripts
from wickline.plans.store import Store, create_scratch_store
from wickline.queries import shared_sql as sql
from wickline.queries.stores import load_history, load_payloads, create_seeded_store
from wickline.sources.datasets import load
from wickline.sources.generations import PublishedTable

_LANDED_CTES = f"{sql.landed_candles('daily_candles', '1D')}, {sql.LANDED_OBSERVATIONS}"
_REFRESHED_GOLD_CTES = (
    f"{_LANDED_CTES}, {sql.gold('landed_candles', 'landed_observations')}"
)


def market_macro_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close with its log return, 20-row volatility and same-day VIX value."""
    return features.market_macro_features(*load_history(spark, data_dir))


MARKET_MACRO_FEATURES_SQL = f"WITH {sql.gold()} SELECT {sql.GOLD_COLUMNS} FROM gold"


def publish_gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold table for all instruments and read it back."""
    return _published(spark, data_dir).read_by_name(spark)


PUBLISH_GOLD_FEATURES_SQL = MARKET_MACRO_FEATURES_SQL


def publish_gold_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold table for the benchmark and volatility index with public column names."""
    gold = create_scratch_store(spark, "gold-pair").pair()
    layers.publish_gold(
        *load_history(spark, data_dir),
        gold,
        instruments=[defaults.BENCHMARK],
        series=defaults.VOLATILITY_INDEX,
    )
    return gold.read_by_name(spark)


PUBLISH_GOLD_PAIR_SQL = f"""
WITH {sql.gold()}
SELECT dt, inst_id, close AS btc_close_usdt, log_ret AS btc_log_ret,
    roll_vol AS btc_roll20d_logret_vol, macro_value AS vix_close
FROM gold WHERE inst_id = 'BTC-USDT'"""


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gold table's row count, date range and missing macro values in one row."""
    return quality.quality_report(_published(spark, data_dir).read(spark))


GOLD_QUALITY_REPORT_SQL = f"WITH {sql.gold()} SELECT {sql.QUALITY_COLUMNS} FROM gold"


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the raw, silver and gold layers from saved responses and return the gold table."""
    store = _store_with_history(spark, data_dir)
    refresh(store, *load_payloads(spark, data_dir))
    return store.gold().read(spark)


DAILY_REFRESH_SQL = f"WITH {_REFRESHED_GOLD_CTES} SELECT {sql.GOLD_COLUMNS} FROM gold"


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold table from earlier responses, then apply the last day's incrementally."""
    store = _store_with_history(spark, data_dir)
    feed_payloads = load_payloads(spark, data_dir)
    fetch_day = F.floor(F.unix_millis("fetched_at") / DAY_MS)
    last_fetch_day = max(
        df.agg(F.max(fetch_day)).first()[0] or 0 for df in feed_payloads
    )
    for batch_filter in (fetch_day < last_fetch_day, fetch_day == last_fetch_day):
        refresh(
            store, *(df.filter(batch_filter) for df in feed_payloads), incremental=True
        )
    return store.gold().read_by_name(spark)


INCREMENTAL_REFRESH_SQL = DAILY_REFRESH_SQL


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and return its data quality report."""
    return refresh(
        _store_with_history(spark, data_dir), *load_payloads(spark, data_dir)
    )


REFRESH_REPORT_SQL = (
    f"WITH {_REFRESHED_GOLD_CTES} SELECT {sql.QUALITY_COLUMNS} FROM gold"
)


def first_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of saved responses into an empty store and return the gold table."""
    store = create_scratch_store(spark, "first-refresh")
    refresh(store, *load_payloads(spark, data_dir))
    return store.gold().read(spark)


FIRST_REFRESH_SQL = f"""
WITH {_LANDED_CTES}, {sql.gold("new_candles", "new_observations")}
SELECT {sql.GOLD_COLUMNS} FROM gold"""


def run_sql_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and the benchmark gold table with the SQL scripts and return their report."""
    return run_scripts(_store_with_history(spark, data_dir))


RUN_SQL_FILE_SQL = f"""
WITH {sql.gold()}
SELECT n_rows AS gold_rows, min_dt, max_dt, n_missing AS rows_missing_vix
FROM (SELECT {sql.QUALITY_COLUMNS} FROM gold WHERE inst_id = 'BTC-USDT')"""


def incremental_gold_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite and return only the gold rows affected by the fetched daily candles."""
    store = create_seeded_store(
        *(df.distinct() for df in load_history(spark, data_dir)), gold=True
    )
    updated_rows = incremental.update_gold(
        store, load(spark, data_dir, "candle_payloads")
    )
    return store.gold().read(spark).join(updated_rows, ["dt", "inst_id"], "left_semi")


INCREMENTAL_GOLD_UPDATE_SQL = f"""
WITH {sql.UPDATED_CANDLES},
{sql.gold("updated", sql.select_distinct("macro_observations"))}
SELECT {sql.GOLD_COLUMNS} FROM gold
QUALIFY bool_or(is_new) OVER (PARTITION BY inst_id ORDER BY dt ROWS 20 PRECEDING)"""


def gold_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gold table by its catalog name after a full build, an update and a backfill."""
    store = create_seeded_store(
        *(df.distinct() for df in load_history(spark, data_dir)), gold=True
    )
    incremental.update_gold(store, load(spark, data_dir, "candle_payloads"))
    incremental.backfill_store(store, date(2025, 3, 1), date(2025, 4, 10))
    return store.gold().read_by_name(spark)


GOLD_BY_NAME_SQL = INCREMENTAL_GOLD_UPDATE_SQL.rpartition("QUALIFY")[0]


def gold_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and return the change log of inserted and updated gold rows."""
    store = create_seeded_store(*load_history(spark, data_dir), gold=True)
    log_table = change_log.refresh_with_log(
        store, *load_payloads(spark, data_dir), run_id="daily"
    )
    return log_table.read(spark).select("change", *schemas.FEATURES.names)


GOLD_CHANGE_LOG_SQL = f"""
WITH {_LANDED_CTES},
old AS (WITH {sql.gold()} FROM gold),
new AS (WITH {sql.gold("landed_candles", "landed_observations")} FROM gold),
{sql.GOLD_CHANGES} FROM gold_changes"""


def intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold features for five-minute bars without resetting windows at midnight or gaps."""
    candles = load(spark, data_dir, "intraday_candles")
    return features.bar_features(candles, load(spark, data_dir, "macro_observations"))


INTRADAY_FEATURES_SQL = f"""
WITH {sql.gold(sql.select_distinct("intraday_candles"), sql.select_distinct("macro_observations"))}
SELECT ts, {sql.GOLD_COLUMNS} FROM gold"""


def gold_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold features using daily closes derived from trades."""
    inputs = (load(spark, data_dir, name) for name in ("trades", "macro_observations"))
    gold = create_scratch_store(spark, "trade-gold").flat_gold(
        "trade_features", layers.TRADE_FEATURES_SCHEMA
    )
    layers.publish_gold_from_trades(*inputs, gold)
    return gold.read_by_name(spark)


GOLD_FROM_TRADES_SQL = f"""
WITH {sql.VALID_TRADES},
days AS (
    SELECT inst_id, dt, min(ts) AS ts, {sql.OHLC_AGGREGATES}, count(*) AS n_trades
    FROM valid_trades GROUP BY inst_id, dt
),
{sql.gold("days", sql.select_distinct("macro_observations"))}
SELECT {sql.GOLD_COLUMNS}, n_trades FROM gold"""


def _published(spark: SparkSession, data_dir: str) -> PublishedTable:
    gold = create_scratch_store(spark, "gold").flat_gold("published")
    layers.publish_gold(*load_history(spark, data_dir), gold)
    return gold


def _store_with_history(spark: SparkSession, data_dir: str) -> Store:
    return create_seeded_store(*load_history(spark, data_dir))
