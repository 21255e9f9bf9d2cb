"""Queries that run each streaming job until it has processed all files of an exported table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas
from wickline.plans.store import Store, create_scratch_store
from wickline.queries import shared_sql as sql
from wickline.sources.datasets import load, load_stream
from wickline.streaming import feeds, gold, trades


def stream_ingest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest candle responses as a stream and return the candles for all bar widths."""
    store = create_scratch_store(spark, "stream-candles")
    feeds.land_candles(
        store, load_stream(spark, data_dir, "candle_payloads")
    ).awaitTermination()
    return (
        feeds.candles_table(store)
        .read(spark)
        .select("bar", *schemas.CANDLES.names, "payload_id")
    )


STREAM_INGEST_CANDLES_SQL = f"""
WITH {sql.FETCHED_CANDLES}
SELECT bar, {sql.CANDLE_COLUMNS}, payload_id FROM fetched_candles
QUALIFY rank() OVER (PARTITION BY bar, inst_id, dt {sql.ORDER_BY_LATEST_RESPONSE}) = 1"""


def stream_ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest macro responses as a stream and return the latest value per series and date."""
    store = create_scratch_store(spark, "stream-observations")
    payloads = load_stream(spark, data_dir, "observation_payloads")
    feeds.land_observations(store, payloads).awaitTermination()
    return (
        feeds.observations_table(store)
        .read(spark)
        .select(*schemas.OBSERVATIONS.names, "payload_id")
    )


STREAM_INGEST_OBSERVATIONS_SQL = f"""
WITH {sql.FETCHED_OBSERVATIONS}
SELECT {sql.OBSERVATION_COLUMNS}, payload_id FROM usable_observations
QUALIFY row_number() OVER (PARTITION BY series_id, dt {sql.ORDER_BY_LATEST_ROW}) = 1"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running response and error counts per feed and hour to detect a failing source."""
    store = create_scratch_store(spark, "stream-health")
    payload_streams = (
        load_stream(spark, data_dir, name)
        for name in ("candle_payloads", "observation_payloads")
    )
    feeds.watch_feeds(store, *payload_streams).awaitTermination()
    return feeds.health_table(store).read(spark)


STREAM_FEED_HEALTH_SQL = f"""
WITH {sql.FETCHED_CANDLES}, {sql.FETCHED_OBSERVATIONS}
SELECT feed, epoch_us(fetched_at) // 3600000000 * 3600000 AS hour_ts, count(*) AS n_responses,
    count(*) FILTER (verdict = 'http') AS n_http_errors,
    count(*) FILTER (verdict NOT IN ('http', 'ok', 'empty')) AS n_bad_bodies,
    sum(if(verdict = 'ok', len(items), 0))::BIGINT AS n_records
FROM (
    SELECT 'candles' AS feed, fetched_at, verdict, items FROM candle_verdicts
    UNION ALL SELECT 'observations', fetched_at, verdict, items FROM observation_verdicts
) GROUP BY ALL"""


def stream_gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the gold features from a stream of daily candles, including late arrivals."""
    store = create_scratch_store(spark, "stream-gold")
    store.raw_observations().overwrite(
        load(spark, data_dir, "macro_observations").distinct()
    )
    gold.maintain_gold(
        store, load_stream(spark, data_dir, "daily_candles")
    ).awaitTermination()
    return store.gold().read(spark)


STREAM_GOLD_FEATURES_SQL = f"""
WITH {sql.gold(sql.select_distinct("daily_candles"), sql.select_distinct("macro_observations"))}
SELECT {sql.GOLD_COLUMNS} FROM gold"""


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one-minute bars, dropping duplicates and trades that arrive too late."""
    store = _create_backfill_store(spark, "stream-bars")
    trades.build_minute_bars(
        store, load_stream(spark, data_dir, "trades")
    ).awaitTermination()
    return trades.minute_bars_table(store).read(spark)


STREAM_MINUTE_BARS_SQL = f"""
WITH {sql.VALID_TRADES}
SELECT inst_id, start AS ts, open, high, low, close, volume, n_trades
FROM (
    SELECT inst_id, floor(ts / 60000)::BIGINT * 60000 AS start, {sql.OHLC_AGGREGATES},
        sum(qty) AS volume, count(*) AS n_trades
    FROM valid_trades WHERE received_ts - ts <= 600000 GROUP BY ALL
)"""


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each instrument's last price and the open, high and low of its latest trading day."""
    store = create_scratch_store(spark, "stream-prices")
    trades.maintain_price_board(
        store, load_stream(spark, data_dir, "trades")
    ).awaitTermination()
    return trades.price_board_table(store).read(spark)


STREAM_LATEST_PRICES_SQL = f"""
WITH {sql.VALID_TRADES}
SELECT inst_id, trade_id, ts, price,
    first(price) OVER (PARTITION BY inst_id, dt ORDER BY ts, trade_id) AS day_open,
    max(price) OVER (PARTITION BY inst_id, dt) AS day_high,
    min(price) OVER (PARTITION BY inst_id, dt) AS day_low
FROM valid_trades
QUALIFY row_number() OVER (PARTITION BY inst_id ORDER BY ts DESC, trade_id DESC) = 1"""


def stream_trading_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize trades per instrument. Gaps between sessions indicate inactivity or outages."""
    store = _create_backfill_store(spark, "stream-spells")
    trades.track_spells(
        store, load_stream(spark, data_dir, "trades")
    ).awaitTermination()
    return trades.spells_table(store).read(spark).select(*trades.TRADING_SESSIONS.names)


STREAM_TRADING_SPELLS_SQL = """
WITH marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY inst_id ORDER BY ts) > 3600000, true)
        AS starts
    FROM (SELECT DISTINCT trade_id, inst_id, ts FROM trades)
)
SELECT inst_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_trades
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY inst_id ORDER BY ts) AS spell FROM marked)
GROUP BY inst_id, spell"""


def _create_backfill_store(spark: SparkSession, label: str) -> Store:
    """Create a store with daily partitions, since an export delivers weeks of trades at once."""
    return replace(create_scratch_store(spark, label), live_layout="day")
