"""Full rebuilds of the silver and gold layers."""

from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import defaults, schemas
from wickline.functions.dates import DAY_MS, utc_date
from wickline.operators.bars import build_time_bars
from wickline.operators.features import daily_features, market_macro_features
from wickline.operators.quality import validate_candles
from wickline.plans.store import Store
from wickline.sources.candle_feed import CANDLE_FEED
from wickline.sources.generations import PublishedTable
from wickline.sources.layouts import PartitionLevel, BucketSizing, bucket_count
from wickline.sources.observation_feed import OBSERVATION_FEED
from wickline.sources.responses import Feed
from wickline.sources.tables import Table
from wickline.support import files
from wickline.support.parallel import meanwhile

TRADE_FEATURES_SCHEMA = schemas.extend_schema(schemas.FEATURES, n_trades=schemas.LONG)
VALIDATED_CANDLES_SCHEMA = schemas.extend_schema(
    schemas.CANDLES, n_copies=schemas.LONG, verdict=schemas.STRING
)


def import_history(
    store: Store, daily_candles: DataFrame, observations: DataFrame
) -> None:
    """Overwrite the raw tables with exported history, as a baseline for later ingestion."""

    def overwrite_raw(feed: Feed, raw: Table, df: DataFrame) -> None:
        raw.sized_for(df, store.sizing_of(feed)).overwrite(df)

    macro_args = OBSERVATION_FEED, store.raw_observations(), observations
    with meanwhile(store.spark, lambda: overwrite_raw(*macro_args)):
        overwrite_raw(CANDLE_FEED, store.raw_candles(), daily_candles)


def rebuild_silver(
    spark: SparkSession, raw: Table, silver: PublishedTable, run_id: str = ""
) -> None:
    """Publish a full copy of raw as silver, replacing earlier builds. No cleaning is applied."""
    raw.finish_interrupted(spark)
    silver.overwrite(raw.read(spark), run_id)


def publish_layers(
    store: Store, series: str = defaults.VOLATILITY_INDEX, **options: Any
) -> None:
    """Publish both silver tables and then gold from existing raw data, without ingesting."""
    spark = store.spark
    candles_table = store.silver_candles()
    macro_table = store.silver_observations()
    with meanwhile(
        spark, lambda: rebuild_silver(spark, store.raw_observations(), macro_table)
    ):
        rebuild_silver(spark, store.raw_candles(), candles_table)
    rebuild_gold_from_silver(store, series, **options)


def rebuild_gold_from_silver(
    store: Store, series: str = defaults.VOLATILITY_INDEX, **options: Any
) -> None:
    """Rebuild the main gold table, reusing silver's bucket count since both have the same IDs."""
    spark = store.spark
    silver = store.silver_candles().current(store.spark)
    inputs = silver.read(spark), store.silver_observations().select(
        spark, series_id=[series]
    )
    rebuild_gold(
        store, *inputs, n_buckets=bucket_count(silver.levels), series=series, **options
    )


def rebuild_gold(
    store: Store,
    candles: DataFrame,
    observations: DataFrame,
    n_buckets: int = 0,
    **options: Any,
) -> None:
    """Rebuild the main gold table, sizing buckets by ID count unless ``n_buckets`` is given."""
    sizing = (
        BucketSizing(least=n_buckets, most=n_buckets) if n_buckets else store.sizing
    )
    publish_gold(candles, observations, replace(store.gold(), sizing=sizing), **options)


def publish_gold(
    candles: DataFrame,
    observations: DataFrame,
    gold: PublishedTable,
    *,
    series: str = defaults.VOLATILITY_INDEX,
    instruments: Sequence[str] | None = None,
    rows: int = defaults.VOLATILITY_ROWS,
    run_id: str = "",
) -> None:
    """Compute features from ``candles`` and publish them to ``gold``, using its column names."""
    features = market_macro_features(
        candles, observations, series=series, instruments=instruments, rows=rows
    )
    gold.overwrite(features.toDF(*gold.schema.names), run_id, ids=candles)


def publish_gold_from_trades(
    trades: DataFrame,
    observations: DataFrame,
    gold: PublishedTable,
    *,
    series: str = defaults.VOLATILITY_INDEX,
    rows: int = defaults.VOLATILITY_ROWS,
) -> None:
    """Publish features based on each day's last valid trade, with ``TRADE_FEATURES_SCHEMA``."""
    daily_bars = build_time_bars(trades, DAY_MS).select(
        "inst_id", utc_date("ts").alias("dt"), "close", "n_trades"
    )
    gold.overwrite(daily_features(daily_bars, observations, series=series, rows=rows))


def write_clean_and_quarantine(candles: DataFrame, path: str) -> tuple[Table, Table]:
    """Write each daily candle once, to either the clean or the quarantine table under ``path``.

    The two tables are partitions of a single write, so a candle cannot end up in both.
    """
    is_clean = F.col("verdict") == "ok"
    outcome_level = PartitionLevel(
        "outcome", lambda: F.when(is_clean, "clean").otherwise("faulty")
    )
    Table(path, VALIDATED_CANDLES_SCHEMA, (outcome_level,)).overwrite(
        validate_candles(candles), shuffle=False
    )
    clean_path, quarantine_path = (
        files.join(path, f"outcome={name}") for name in ("clean", "faulty")
    )
    return Table(clean_path, VALIDATED_CANDLES_SCHEMA), Table(
        quarantine_path, VALIDATED_CANDLES_SCHEMA
    )
