"""Queries that write, register, copy and compact the raw tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import defaults, schemas
from wickline.operators import quality
from wickline.plans import compaction, ingest, layers
from wickline.plans.store import feed_table, create_scratch_store
from wickline.queries import shared_sql as sql
from wickline.sources import catalog
from wickline.sources.candle_feed import CANDLE_FEED
from wickline.sources.datasets import load
from wickline.sources.observation_feed import OBSERVATION_FEED
from wickline.sources.tables import Table
from wickline.support import files
from wickline.support.scratch import materialize


def rebuild_silver_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver candles from raw data partitioned by ID and read them via the catalog."""
    store = create_scratch_store(spark, "silver-candles")
    raw_table = replace(store, daily_layout="key").raw_candles()
    raw_table.overwrite(load(spark, data_dir, "daily_candles"))
    layers.rebuild_silver(spark, raw_table, store.silver_candles())
    return store.silver_candles().read_by_name(spark)


REBUILD_SILVER_CANDLES_SQL = f"SELECT {sql.CANDLE_COLUMNS} FROM daily_candles"


def rebuild_silver_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver observations from raw data partitioned by ID and read them via the catalog."""
    store = create_scratch_store(spark, "silver-observations")
    raw_table = replace(store, observation_layout="key").raw_observations()
    raw_table.overwrite(load(spark, data_dir, "macro_observations"))
    layers.rebuild_silver(spark, raw_table, store.silver_observations())
    return store.silver_observations().read_by_name(spark)


REBUILD_SILVER_OBSERVATIONS_SQL = (
    f"SELECT {sql.OBSERVATION_COLUMNS} FROM macro_observations"
)


def register_raw_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per instrument in an external table before and after ingesting the latest day."""
    store = create_scratch_store(spark, "register-candles")
    candles = load(spark, data_dir, "intraday_candles")
    raw_table = store.raw_candles(defaults.INTRADAY_BAR)
    table_name = store.name("raw_candles")
    is_latest = F.col("dt") == candles.agg(F.max("dt")).first()[0]

    ingest.overwrite_key_days(candles.filter(~is_latest), raw_table, "inst_id")
    catalog.register(spark, table_name, raw_table)
    counts = (
        catalog.read_catalog_table(spark, table_name, raw_table)
        .groupBy("inst_id")
        .agg(F.count("*").alias("n_before"))
    )
    counts_before = materialize(counts, "rows-before")

    ingest.overwrite_key_days(candles.filter(is_latest), raw_table, "inst_id")
    catalog.show_landed(
        spark, table_name, raw_table, raw_table.homes_of(candles.filter(is_latest))
    )
    return (
        catalog.read_catalog_table(spark, table_name, raw_table)
        .groupBy("inst_id")
        .agg(F.count("*").alias("n_after"), F.count_distinct("dt").alias("n_days"))
        .join(counts_before, "inst_id", "left")
        .fillna({"n_before": 0})
        .select("inst_id", "n_before", "n_after", "n_days")
    )


REGISTER_RAW_CANDLES_SQL = """
SELECT inst_id, count(*) FILTER (dt < (SELECT max(dt) FROM intraday_candles)) AS n_before,
    count(*) AS n_after, count(DISTINCT dt) AS n_days
FROM intraday_candles GROUP BY inst_id"""


def register_raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each series through an external table partitioned by series ID."""
    store = replace(
        create_scratch_store(spark, "register-observations"), observation_layout="key"
    )
    raw_table = store.raw_observations()
    table_name = store.name("raw_observations")
    raw_table.overwrite(load(spark, data_dir, "macro_observations"))
    catalog.register(spark, table_name, raw_table)
    return (
        catalog.read_catalog_table(spark, table_name, raw_table)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_values"),
            F.min("dt").alias("min_dt"),
            F.max("dt").alias("max_dt"),
        )
    )


REGISTER_RAW_OBSERVATIONS_SQL = """
SELECT series_id, count(*) AS n_rows, count(value) AS n_values, min(dt) AS min_dt, max(dt) AS max_dt
FROM macro_observations GROUP BY series_id"""


def compact_raw_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily files of five-minute candles into a few large files and read them back."""
    store = create_scratch_store(spark, "compaction")
    bar = defaults.INTRADAY_BAR
    store.raw_candles(bar).overwrite(load(spark, data_dir, "intraday_candles"))
    compaction.compact_candles(store, bar)
    return store.raw_candles(bar).read(spark)


COMPACT_RAW_CANDLES_SQL = f"SELECT {sql.CANDLE_COLUMNS} FROM intraday_candles"


def scan_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read five-minute candles partitioned by instrument, taking IDs from the partition paths."""
    table = feed_table(
        CANDLE_FEED, create_scratch_store(spark, "scan").path("candles"), "key"
    )
    table.overwrite(load(spark, data_dir, "intraday_candles"))
    return table.read(spark)


SCAN_PARTITIONED_SQL = COMPACT_RAW_CANDLES_SQL


def scan_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the daily candles in SQL through a temporary view over their files."""
    table = Table(files.join(data_dir, "daily_candles.parquet"), schemas.CANDLES)
    catalog.create_temp_view(spark, "wickline_daily_candles", table)
    return spark.sql("SELECT * FROM wickline_daily_candles")


SCAN_VIEW_SQL = REBUILD_SILVER_CANDLES_SQL


def external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the macro observations through an external table over their existing files."""
    table = Table(
        files.join(data_dir, "macro_observations.parquet"), schemas.OBSERVATIONS
    )
    table_name = create_scratch_store(spark, "external").name("observations")
    catalog.register(spark, table_name, table)
    return catalog.read_catalog_table(spark, table_name, table)


EXTERNAL_TABLE_SQL = REBUILD_SILVER_OBSERVATIONS_SQL


def recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per year partition of an external table after partition discovery."""
    store = create_scratch_store(spark, "recovery")
    raw_table = store.raw_observations()
    table_name = store.name("raw_observations")
    catalog.register_external_table(spark, table_name, raw_table)
    ingest.overwrite_key_days(
        load(spark, data_dir, "macro_observations"), raw_table, OBSERVATION_FEED.key
    )
    catalog.discover_partitions(spark, table_name)
    return spark.table(table_name).groupBy("year").agg(F.count("*").alias("n_rows"))


RECOVER_PARTITIONS_SQL = """
SELECT strftime(dt, '%Y') AS year, count(*) AS n_rows FROM macro_observations GROUP BY ALL"""


def land_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest five-minute candles and count the rows and files per instrument-day partition."""
    raw_table = create_scratch_store(spark, "landing").raw_candles(
        defaults.INTRADAY_BAR
    )
    ingest.overwrite_key_days(
        load(spark, data_dir, "intraday_candles"), raw_table, "inst_id"
    )
    return (
        raw_table.read(spark)
        .withColumn("file", F.input_file_name())
        .groupBy("inst_id", "dt")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("file").alias("n_files"))
    )


LAND_PARTITIONED_SQL = """
SELECT inst_id, dt, count(*) AS n_rows, 1::BIGINT AS n_files FROM intraday_candles GROUP BY ALL"""


def replace_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite fetched instrument-days in daily partitions and count rows per instrument-day."""
    store = replace(create_scratch_store(spark, "replacement"), intraday_layout="day")
    bar = defaults.INTRADAY_BAR
    store.raw_candles(bar).overwrite(load(spark, data_dir, "intraday_candles"))
    raw_table = ingest.ingest_candles(
        store, load(spark, data_dir, "candle_payloads"), bar
    )
    return quality.count_rows_per_day(raw_table.read(spark), "inst_id")


REPLACE_PARTITIONS_SQL = f"""
WITH {sql.landed_candles("intraday_candles", "5m")}
SELECT inst_id, dt, count(*) AS n_rows FROM landed_candles GROUP BY ALL"""


def read_silver_slice(
    spark: SparkSession,
    data_dir: str,
    instrument: str = defaults.BENCHMARK,
    series: str = defaults.VOLATILITY_INDEX,
    start: date = date(2024, 10, 15),
    end: date = date(2025, 2, 14),
) -> DataFrame:
    """Read one instrument and one series from silver over a date range, with partition pruning."""
    store = create_scratch_store(spark, "silver-slice")
    candles_table = store.silver_candles()
    observations_table = store.silver_observations()
    candles_table.overwrite(load(spark, data_dir, "daily_candles"))
    observations_table.overwrite(load(spark, data_dir, "macro_observations"))
    candles = candles_table.select(spark, start, end, inst_id=[instrument])
    observations = observations_table.select(spark, start, end, series_id=[series])
    return (
        candles.select(F.lit("candles"), "inst_id", "dt", "close")
        .union(observations.select(F.lit("observations"), "series_id", "dt", "value"))
        .toDF("feed", "feed_key", "dt", "value")
    )


READ_SILVER_SLICE_SQL = """
FROM (
    SELECT 'candles' AS feed, inst_id AS feed_key, dt, close AS value
    FROM daily_candles WHERE inst_id = 'BTC-USDT'
    UNION ALL SELECT 'observations', series_id, dt, value
    FROM macro_observations WHERE series_id = 'VIXCLS'
) WHERE dt BETWEEN DATE '2024-10-15' AND DATE '2025-02-14'"""
