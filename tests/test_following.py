"""Test that incremental runs match full rebuilds and write only data that changed upstream."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests import samples
from tests.compare import assert_same_rows, to_sorted_rows
from tests.samples import (
    bar,
    make_candle,
    make_candle_response,
    day,
    history,
    make_observation_response,
)
from tests.test_runs import responses
from wickline.operators.features import market_macro_features
from wickline.plans import layers
from wickline.plans.store import Store
from wickline.queries.runs import daily_run_ledger


def seed_raw_tables(store):
    """Seed the raw layer with 100 days of candles for 16 instruments and one macro observation."""
    histories = (
        history(f"I{n}", [1.0 + offset % 3 for offset in range(100)]) for n in range(16)
    )
    candles_df = samples.candles(store.spark, *histories)
    layers.import_history(
        store, candles_df, samples.observations(store.spark, [(0, 14.0)])
    )
    return store


def assert_matches_full_rebuild(store, **options):
    spark = store.spark
    candles_df = store.raw_candles().read(spark)
    macro_df = store.raw_observations().read(spark)
    assert_same_rows(store.silver_candles().read_by_name(spark), candles_df)
    assert_same_rows(store.silver_observations().read_by_name(spark), macro_df)
    expected_df = market_macro_features(candles_df, macro_df, **options)
    assert_same_rows(store.gold().read_by_name(spark), expected_df)


def test_ledger_query_builds_silver_candles_and_gold_only_once(spark, store, tmp_path):
    seed_raw_tables(store)
    candle_responses = [make_candle_response(1, "I3", [bar(100, 4)], hour=1)]
    candle_responses.append(make_candle_response(2, "I3", [bar(25, 9)], hour=25))
    macro_responses = [make_observation_response(1, "VIXCLS", [(100, "15")], hour=25)]
    tables = {
        "daily_candles": store.raw_candles().read(spark),
        "macro_observations": store.raw_observations().read(spark),
    }
    tables["candle_payloads"], tables["observation_payloads"] = responses(
        spark, candle_responses, macro_responses
    )
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    ledger_df = daily_run_ledger(spark, str(tmp_path))
    assert [row[1:] for row in to_sorted_rows(ledger_df)] == [
        (1, 0, 1, 0, 0, 0, 1601, day(0), day(100), 1585),
        (2, 0, 0, 1, 1, 0, 1601, day(0), day(100), 1584),
    ]
    root = Path(urlparse(ledger_df.inputFiles()[0]).path).parents[3]
    output_store = Store(spark, str(root), f"{store.database}_left")
    silver, gold = (
        table.history(spark, 2)
        for table in (output_store.silver_candles(), output_store.gold())
    )
    assert silver[0].build == silver[1].build and gold[0].build == gold[1].build
    assert [name.split("/")[0] for name in silver[0].updates] == ["month=2024-01"]
    output_store.point_names()
    assert_matches_full_rebuild(output_store)
