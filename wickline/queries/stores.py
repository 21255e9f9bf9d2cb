"""Helpers that seed query stores in the shared scratch directory from exported tables."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wickline.plans import layers
from wickline.plans.store import Store, create_scratch_store
from wickline.sources.datasets import load
from wickline.support.parallel import meanwhile


def load_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the historical daily candles and macro observations that predate the API responses."""
    return load(spark, data_dir, "daily_candles"), load(
        spark, data_dir, "macro_observations"
    )


def load_payloads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the saved API responses for the candle and observation feeds."""
    return load(spark, data_dir, "candle_payloads"), load(
        spark, data_dir, "observation_payloads"
    )


def create_seeded_store(
    candles: DataFrame, observations: DataFrame, *, gold: bool = False, **settings: Any
) -> Store:
    """Create a scratch store and seed its raw tables. If ``gold`` is set, also build gold."""
    store = create_scratch_store(candles.sparkSession, "store", **settings)
    with meanwhile(
        store.spark, lambda: layers.import_history(store, candles, observations)
    ):
        if gold:
            layers.rebuild_gold(store, candles, observations)
    return store
