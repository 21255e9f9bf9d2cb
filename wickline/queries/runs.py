"""Queries across a store's pipeline runs: run ledger, rollback and change tracking."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import defaults, schemas
from wickline.functions.numeric import finite_or_null
from wickline.plans import change_log, incremental, ingest, layers, ledger
from wickline.plans.refresh import refresh
from wickline.plans.rollback import roll_back
from wickline.plans.store import Store
from wickline.queries import shared_sql as sql
from wickline.queries.stores import load_history, load_payloads, create_seeded_store
from wickline.sources.candle_feed import CANDLE_FEED
from wickline.sources.observation_feed import OBSERVATION_FEED
from wickline.support.parallel import meanwhile
from wickline.support.scratch import materialize

_LANDED_CTES = f"{sql.landed_candles('daily_candles', '1D')}, {sql.LANDED_OBSERVATIONS}"


def daily_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline once per fetch date and return the stored run ledger."""
    store = create_seeded_store(*load_history(spark, data_dir), **ledger.STORE_SETTINGS)
    ledger.catch_up(store, *load_payloads(spark, data_dir), incremental=True)
    return ledger.ledger_table(store).read(spark)


DAILY_RUN_LEDGER_SQL = f"""
WITH {sql.FETCHED_CANDLES}, {sql.FETCHED_OBSERVATIONS},
runs AS (
    SELECT fetched_at::DATE AS run_dt, count(*) AS n_responses,
        count(*) FILTER (verdict NOT IN ('ok', 'empty')) AS n_rejected
    FROM (
        SELECT fetched_at, verdict FROM candle_verdicts WHERE bar = '1D'
        UNION ALL SELECT fetched_at, verdict FROM observation_verdicts
    ) GROUP BY ALL
),
landed AS (
    SELECT 'candle' AS feed, inst_id AS id, dt, fetched_at::DATE AS since, close AS value
    FROM fetched_candles WHERE bar = '1D'
    QUALIFY rank() OVER (PARTITION BY since, id, dt {sql.ORDER_BY_LATEST_RESPONSE}) = 1
    UNION ALL SELECT 'macro', series_id, dt, fetched_at::DATE AS since, value
    FROM usable_observations
    QUALIFY rank() OVER (PARTITION BY since, series_id, dt {sql.ORDER_BY_LATEST_RESPONSE}) = 1
    UNION ALL SELECT 'candle', inst_id, dt, DATE '0001-01-01', close FROM daily_candles
    UNION ALL SELECT 'macro', series_id, dt, DATE '0001-01-01', value FROM macro_observations
),
days AS MATERIALIZED (
    SELECT feed, id, dt, since, count(*) AS n, count(*) - count(value) AS n_null,
        lag(since) OVER in_turn IS NULL AS is_new,
        lead(since, 1, DATE '9999-12-31') OVER in_turn AS replaced_on
    FROM landed GROUP BY feed, id, dt, since
    WINDOW in_turn AS (PARTITION BY feed, id, dt ORDER BY since)
),
intake AS (
    SELECT run_dt, n_responses, n_rejected,
        count(*) FILTER (feed = 'candle' AND is_new) AS candle_days_added,
        count(*) FILTER (feed = 'candle' AND NOT is_new) AS candle_days_replaced,
        count(*) FILTER (feed = 'macro' AND is_new) AS macro_days_added,
        count(*) FILTER (feed = 'macro' AND NOT is_new) AS macro_days_replaced
    FROM runs LEFT JOIN days ON since = run_dt GROUP BY ALL
),
stored AS (SELECT * FROM runs JOIN days ON since <= run_dt AND run_dt < replaced_on),
reports AS (
    SELECT run_dt, sum(c.n * coalesce(v.n, 1))::BIGINT AS n_rows, min(dt) AS min_dt,
        max(dt) AS max_dt, sum(c.n * coalesce(v.n_null, 1))::BIGINT AS n_missing
    FROM (FROM stored WHERE feed = 'candle') c
    LEFT JOIN (FROM stored WHERE feed = 'macro' AND id = 'VIXCLS') v USING (run_dt, dt)
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(n_rows, 0) AS n_rows) FROM intake LEFT JOIN reports USING (run_dt)"""


def roll_back_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the silver and gold catalog tables per key after a run and after its rollback."""
    store = create_seeded_store(*load_history(spark, data_dir))
    layers.publish_layers(store)
    refresh(store, *load_payloads(spark, data_dir), run_id="daily")
    published_summary = materialize(
        _summarize_catalog_tables(store, "published"), "published"
    )
    roll_back(store, "daily")
    return published_summary.union(_summarize_catalog_tables(store, "restored"))


def _catalog_rows_sql(state: str, candles: str, observations: str) -> str:
    return f"""
    SELECT '{state}' AS state, 'silver_candles' AS layer, inst_id AS feed_key, dt, close AS value
    FROM {candles}
    UNION ALL SELECT '{state}', 'silver_observations', series_id, dt, value FROM {observations}
    UNION ALL SELECT '{state}', 'gold', inst_id, dt, value
    FROM {candles} LEFT JOIN (FROM {observations} WHERE series_id = 'VIXCLS') USING (dt)"""


ROLL_BACK_RUN_SQL = f"""
WITH {_LANDED_CTES}
SELECT state, layer, feed_key, count(*) AS n_rows, max(dt) AS max_dt,
    coalesce(sum(abs(value)) FILTER (isfinite(value)), 0) AS abs_total
FROM (
    {_catalog_rows_sql("published", "landed_candles", "landed_observations")}
    UNION ALL {_catalog_rows_sql("restored", "daily_candles", "macro_observations")}
) GROUP BY ALL"""


def landing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds and report each fetched key and date as added, changed or unchanged."""
    store = create_seeded_store(*load_history(spark, data_dir))
    candle_payloads, observation_payloads = load_payloads(spark, data_dir)
    with meanwhile(
        spark, lambda: ingest.ingest_observations(store, observation_payloads)
    ):
        ingest.ingest_candles(store, candle_payloads)
    candle_report, observation_report = (
        store.landing_report(feed, *bar).read(spark).select(F.lit(feed.name), "*")
        for feed, *bar in ((CANDLE_FEED, defaults.DAILY_BAR), (OBSERVATION_FEED,))
    )
    return candle_report.union(observation_report).toDF(
        "feed", "feed_key", "dt", "n_rows", "outcome"
    )


def _outcomes_sql(
    feed: str, key: str, columns: str, existing: str, incoming: str
) -> str:
    def collect_daily_rows(table: str) -> str:
        return f"(SELECT {key}, dt, list(r ORDER BY r) AS held FROM {table} r GROUP BY ALL)"

    return f"""
    SELECT '{feed}' AS feed, {key} AS feed_key, dt, len(new.held) AS n_rows, CASE
        WHEN old.held IS NULL THEN 'added'
        WHEN old.held IS DISTINCT FROM new.held THEN 'changed' ELSE 'unchanged' END AS outcome
    FROM {collect_daily_rows(incoming)} new
    LEFT JOIN {collect_daily_rows(f"(SELECT {columns} FROM {existing})")} old USING ({key}, dt)"""


_CANDLE_OUTCOMES_SQL = _outcomes_sql(
    "candles", "inst_id", sql.CANDLE_COLUMNS, "daily_candles", "new_candles"
)
_OBSERVATION_OUTCOMES_SQL = _outcomes_sql(
    "observations",
    "series_id",
    sql.OBSERVATION_COLUMNS,
    "macro_observations",
    "new_observations",
)
LANDING_OUTCOMES_SQL = (
    f"WITH {_LANDED_CTES} {_CANDLE_OUTCOMES_SQL} UNION ALL {_OBSERVATION_OUTCOMES_SQL}"
)


def gold_update_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows changed by an incremental update, reading only rewritten partitions."""
    store = create_seeded_store(
        *(df.distinct() for df in load_history(spark, data_dir)), gold=True
    )
    base_version = store.gold().current(spark).number
    incremental.update_gold(store, load_payloads(spark, data_dir)[0])
    return change_log.changes_between(store, base_version).select(
        "change", *schemas.FEATURES.names
    )


GOLD_UPDATE_CHANGES_SQL = f"""
WITH {sql.UPDATED_CANDLES},
old AS (WITH {sql.gold(sql.select_distinct("daily_candles"), sql.select_distinct("macro_observations"))} FROM gold),
new AS (WITH {sql.gold("updated", sql.select_distinct("macro_observations"))} FROM gold),
{sql.GOLD_CHANGES} FROM gold_changes"""


def _summarize_catalog_tables(store: Store, state: str) -> DataFrame:
    """Compute the row count, latest date and sum of absolute values per catalog table and key."""
    layer_specs = {
        "silver_candles": (store.silver_candles(), "inst_id", "close"),
        "silver_observations": (store.silver_observations(), "series_id", "value"),
        "gold": (store.gold(), "inst_id", "macro_value"),
    }
    summaries = (
        table.read_by_name(store.spark)
        .groupBy(F.col(key).alias("feed_key"))
        .agg(
            F.count("*").alias("n_rows"),
            F.max("dt").alias("max_dt"),
            F.coalesce(F.sum(F.abs(finite_or_null(value_column))), F.lit(0.0)).alias(
                "abs_total"
            ),
        )
        .select(F.lit(state).alias("state"), F.lit(layer).alias("layer"), "*")
        for layer, (table, key, value_column) in layer_specs.items()
    )
    return reduce(DataFrame.union, summaries)
