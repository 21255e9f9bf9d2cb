"""Queries that decode, audit and ingest saved responses from the candle and observation feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import defaults, schemas
from wickline.operators import refetch, revisions
from wickline.plans import incremental, ingest
from wickline.plans.store import feed_table, create_scratch_store, with_lineage_fields
from wickline.queries import shared_sql as sql
from wickline.sources import candle_feed, observation_feed
from wickline.sources.candle_feed import CANDLE_FEED
from wickline.sources.datasets import load
from wickline.sources.observation_feed import OBSERVATION_FEED


def decode_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid candle responses into typed rows, keeping every fetched version of each bar."""
    decoded = CANDLE_FEED.decode(load(spark, data_dir, "candle_payloads"))
    return decoded.select("payload_id", "pos", "bar", *schemas.CANDLES.names)


DECODE_CANDLES_SQL = f"""
WITH {sql.FETCHED_CANDLES}
SELECT payload_id, pos, bar, {sql.CANDLE_COLUMNS} FROM fetched_candles"""


def decode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode numeric observations from valid macro responses, leaving missing dates null."""
    decoded = OBSERVATION_FEED.decode(load(spark, data_dir, "observation_payloads"))
    return decoded.select("payload_id", "pos", *schemas.OBSERVATIONS.names)


DECODE_OBSERVATIONS_SQL = f"""
WITH {sql.FETCHED_OBSERVATIONS}
SELECT payload_id, pos, {sql.OBSERVATION_COLUMNS} FROM fetched_entries WHERE value IS NOT NULL"""


def audit_candle_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candle response's validation status and quarantine failures for refetching."""
    quarantine = create_scratch_store(spark, "candle-audit").quarantine(CANDLE_FEED)
    payloads = load(spark, data_dir, "candle_payloads")
    return ingest.audit_responses(CANDLE_FEED, payloads, quarantine, candle_feed.audit)


AUDIT_CANDLE_PAYLOADS_SQL = f"""
WITH {sql.FETCHED_CANDLES}
SELECT payload_id, inst_id, bar, verdict,
    CASE WHEN verdict IN ('ok', 'empty') THEN len(bars) END AS n_candles
FROM candle_verdicts"""


def audit_observation_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each macro response, count its unusable values and quarantine invalid responses."""
    quarantine = create_scratch_store(spark, "observation-audit").quarantine(
        OBSERVATION_FEED
    )
    payloads = load(spark, data_dir, "observation_payloads")
    return ingest.audit_responses(
        OBSERVATION_FEED, payloads, quarantine, observation_feed.audit
    )


AUDIT_OBSERVATION_PAYLOADS_SQL = f"""
WITH {sql.FETCHED_OBSERVATIONS}
SELECT payload_id, v.series_id, verdict,
    if(sound, count(value) FILTER (dt IS NOT NULL), NULL) AS n_usable,
    if(sound, count(pos) FILTER (value IS NULL), NULL) AS n_missing,
    if(sound, count(value) FILTER (dt IS NULL), NULL) AS n_undated
FROM (SELECT *, verdict IN ('ok', 'empty') AS sound FROM observation_verdicts) v
LEFT JOIN fetched_entries USING (payload_id)
GROUP BY payload_id, v.series_id, verdict, sound"""


def failing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments and series whose data is stale because their latest response is invalid."""
    candle_failures, observation_failures = (
        refetch.failing_requests(
            feed.inspect(load(spark, data_dir, table)), request_keys
        )
        .withColumnRenamed(feed.key, "feed_key")
        .select(F.lit(feed.name).alias("feed"), "*")
        for feed, table, request_keys in (
            (CANDLE_FEED, "candle_payloads", ["inst_id", "bar"]),
            (OBSERVATION_FEED, "observation_payloads", ["series_id"]),
        )
    )
    return candle_failures.unionByName(observation_failures, allowMissingColumns=True)


FAILING_REQUESTS_SQL = f"""
WITH {sql.FETCHED_CANDLES}, {sql.FETCHED_OBSERVATIONS},
judged AS (
    SELECT 'candles' AS feed, inst_id AS feed_key, bar, verdict, fetched_at, payload_id
    FROM candle_verdicts
    UNION ALL
    SELECT 'observations', series_id, NULL, verdict, fetched_at, payload_id
    FROM observation_verdicts
)
SELECT feed, feed_key, bar, verdict, fetched_at AS failed_at,
    max(fetched_at) FILTER (verdict IN ('ok', 'empty')) OVER request AS last_sound_at,
    count(*) FILTER (verdict NOT IN ('ok', 'empty')) OVER request AS n_faulty
FROM judged WINDOW request AS (PARTITION BY feed, feed_key, bar)
QUALIFY row_number() OVER (request {sql.ORDER_BY_LATEST_RESPONSE}) = 1 AND verdict NOT IN ('ok', 'empty')"""


def ingest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest saved responses into the raw daily candle table, overwriting the days they cover."""
    store = create_scratch_store(spark, "ingest-candles")
    store.raw_candles().overwrite(load(spark, data_dir, "daily_candles"))
    return ingest.ingest_candles(store, load(spark, data_dir, "candle_payloads")).read(
        spark
    )


INGEST_CANDLES_SQL = (
    f"WITH {sql.landed_candles('daily_candles', '1D')} FROM landed_candles"
)


def ingest_intraday_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw five-minute candles, overwriting fetched days (one file per instrument-day)."""
    store = create_scratch_store(spark, "ingest-intraday")
    bar = defaults.INTRADAY_BAR
    store.raw_candles(bar).overwrite(load(spark, data_dir, "intraday_candles"))
    return ingest.ingest_candles(
        store, load(spark, data_dir, "candle_payloads"), bar
    ).read(spark)


INGEST_INTRADAY_CANDLES_SQL = (
    f"WITH {sql.landed_candles('intraday_candles', '5m')} FROM landed_candles"
)


def ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest saved responses into the raw observation table, overwriting the days they cover."""
    store = create_scratch_store(spark, "ingest-observations")
    store.raw_observations().overwrite(load(spark, data_dir, "macro_observations"))
    payloads = load(spark, data_dir, "observation_payloads")
    return ingest.ingest_observations(store, payloads).read(spark)


INGEST_OBSERVATIONS_SQL = f"WITH {sql.LANDED_OBSERVATIONS} FROM landed_observations"


def merge_intraday_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched bars into the five-minute candle table by instrument and timestamp."""
    store = create_scratch_store(spark, "merge-intraday")
    table = feed_table(
        CANDLE_FEED, store.path("merged"), "day", with_lineage_fields(schemas.CANDLES)
    )
    table.overwrite(
        ingest.with_null_lineage(load(spark, data_dir, "intraday_candles").distinct())
    )
    payloads = load(spark, data_dir, "candle_payloads")
    ingest.merge_candles(
        payloads, defaults.INTRADAY_BAR, table, store.quarantine(CANDLE_FEED)
    )
    return table.read(spark).select(*schemas.CANDLES.names, "payload_id")


MERGE_INTRADAY_CANDLES_SQL = f"""
WITH {sql.FETCHED_CANDLES},
winners AS (
    SELECT {sql.CANDLE_COLUMNS}, payload_id FROM fetched_candles WHERE bar = '5m'
    QUALIFY row_number() OVER (PARTITION BY inst_id, ts {sql.ORDER_BY_LATEST_ROW}) = 1
)
SELECT * FROM winners
UNION ALL
SELECT DISTINCT {sql.CANDLE_COLUMNS}, NULL
FROM intraday_candles ANTI JOIN winners USING (inst_id, ts)"""


def preview_candle_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts and updates from the fetched daily candles without writing anything."""
    payloads = candle_feed.filter_by_bar_width(
        load(spark, data_dir, "candle_payloads"), defaults.DAILY_BAR
    )
    return revisions.preview_batch(
        CANDLE_FEED.decode(payloads), load(spark, data_dir, "daily_candles")
    )


PREVIEW_CANDLE_BATCH_SQL = f"""
WITH {sql.FETCHED_CANDLES},
incoming AS (
    SELECT * FROM fetched_candles WHERE bar = '1D'
    QUALIFY row_number() OVER (PARTITION BY inst_id, dt {sql.ORDER_BY_LATEST_ROW}) = 1
)
SELECT inst_id, dt, CASE
    WHEN s.ts IS NULL THEN 'insert'
    WHEN s.ts = i.ts AND s.open = i.open AND s.high = i.high AND s.low = i.low AND s.close = i.close
        AND s.volume = i.volume AND s.vol_ccy = i.vol_ccy AND s.vol_ccy_quote = i.vol_ccy_quote
        AND s.confirm = i.confirm THEN 'same'
    WHEN s.confirm = 0 THEN 'update_open' ELSE 'restate' END AS action,
    s.close AS old_close, i.close AS new_close, payload_id
FROM incoming i LEFT JOIN {sql.select_distinct("daily_candles")} s USING (inst_id, dt)"""


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that the exchange revised after confirming them."""
    return revisions.candle_revisions(
        CANDLE_FEED.decode(load(spark, data_dir, "candle_payloads"))
    )


CANDLE_REVISIONS_SQL = f"""
WITH {sql.FETCHED_CANDLES}
SELECT inst_id, bar, ts,
    count(DISTINCT (open, high, low, close, volume, vol_ccy, vol_ccy_quote)) AS n_versions,
    count(DISTINCT payload_id) AS n_responses,
    last(close {sql.ORDER_BY_LATEST_ROW}) AS first_close, first(close {sql.ORDER_BY_LATEST_ROW}) AS last_close,
    last(payload_id {sql.ORDER_BY_LATEST_ROW}) AS first_payload_id,
    first(payload_id {sql.ORDER_BY_LATEST_ROW}) AS last_payload_id
FROM fetched_candles WHERE confirm = 1 GROUP BY inst_id, bar, ts HAVING n_versions > 1"""


def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of macro observations, with each version's validity period."""
    store = create_scratch_store(spark, "observation-history")
    payloads = load(spark, data_dir, "observation_payloads")
    quarantine = store.quarantine(OBSERVATION_FEED)
    history_table = incremental.load_observation_history(
        payloads, store.path("history"), quarantine
    )
    return history_table.read(spark)


OBSERVATION_HISTORY_SQL = f"""
WITH {sql.FETCHED_OBSERVATIONS},
sightings AS (
    SELECT * FROM fetched_entries WHERE dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, dt, payload_id ORDER BY pos DESC) = 1
),
starts AS (
    SELECT * FROM sightings
    WINDOW fetches AS (PARTITION BY series_id, dt ORDER BY fetched_at, payload_id)
    QUALIFY row_number() OVER fetches = 1 OR value IS DISTINCT FROM lag(value) OVER fetches
)
SELECT series_id, dt, (row_number() OVER fetches)::INT AS version, value, payload_id,
    fetched_at AS valid_from, lead(fetched_at) OVER fetches AS valid_to
FROM starts WINDOW fetches AS (PARTITION BY series_id, dt ORDER BY fetched_at, payload_id)"""
