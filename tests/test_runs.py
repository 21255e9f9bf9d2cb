"""Test a store across runs: files affected by ingestion, the ledger, the change log and rollback."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests import samples
from tests.compare import to_sorted_rows
from tests.samples import (
    bar,
    make_candle_response,
    day,
    history,
    make_observation_response,
)
from wickline import schemas
from wickline.plans import incremental, ingest, layers, ledger
from wickline.sources import catalog
from wickline.sources.candle_feed import CANDLE_FEED
from wickline.sources.tables import Table


def responses(spark, candles=(), observations=()):
    return (
        samples.create_df(spark, candles, schemas.CANDLE_PAYLOADS),
        samples.create_df(spark, observations, schemas.OBSERVATION_PAYLOADS),
    )


def bars(spark, inst_id: str, closes: dict):
    """Build payloads for both feeds, with one candle response from closes keyed by day offset."""
    return responses(
        spark,
        [make_candle_response(1, inst_id, [bar(*pair) for pair in closes.items()])],
    )


def list_data_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


def read_catalog_rows(store) -> list[list[tuple]]:
    tables = store.silver_candles(), store.silver_observations(), store.gold()
    return [to_sorted_rows(table.read_by_name(store.spark)) for table in tables]


def stop(*_, **__):
    raise KeyboardInterrupt


@pytest.fixture
def stocked(spark, store):
    """Return a store with raw tables seeded with 20 instruments over 40 days and one macro value."""
    histories = (
        history(f"I{n}", [1.0 + offset % 3 for offset in range(40)]) for n in range(20)
    )
    store = replace(store, ids_per_bucket=2)
    observations = samples.observations(spark, [(0, 14.0)])
    layers.import_history(store, samples.candles(spark, *histories), observations)
    return store


def test_inserts_only_append_files_and_update_rewrites_one_bucket(
    spark, stocked, monkeypatch
):
    raw_table = stocked.raw_candles()
    table_name = stocked.name("raw_candles_1D")
    catalog.register(spark, table_name, raw_table)
    monkeypatch.setattr(catalog, "discover_partitions", stop)
    files_before = list_data_files(raw_table.path)
    ingest.ingest_candles(stocked, bars(spark, "I3", {39: 1.0, 40: 5.0, 70: 6.0})[0])
    files_after = list_data_files(raw_table.path)
    assert (
        len(files_before) > 10
        and files_before < files_after
        and len(files_after - files_before) == 2
    )
    assert spark.table(table_name).count() == 802

    ingest.ingest_candles(stocked, bars(spark, "I3", {0: 9.0, 40: 5.0, 41: 7.0})[0])
    (rewritten_file,) = files_after - list_data_files(raw_table.path)
    assert "month=2024-01/bucket_of_" in str(rewritten_file)
    report = stocked.landing_report(CANDLE_FEED, "1D").read(spark)
    assert to_sorted_rows(report.select("dt", "outcome")) == [
        (day(0), "changed"),
        (day(40), "unchanged"),
        (day(41), "added"),
    ]
    closes = dict(
        spark.table(table_name).filter("inst_id = 'I3'").select("dt", "close").collect()
    )
    assert (spark.table(table_name).count(), closes[day(0)], closes[day(41)]) == (
        803,
        9.0,
        7.0,
    )


def test_gold_update_registers_new_raw_partition_in_catalog(
    spark, stocked, monkeypatch
):
    layers.publish_layers(stocked)
    silver, gold = (
        table.current(spark) for table in (stocked.silver_candles(), stocked.gold())
    )
    assert silver.level_names[-1] == gold.level_names[-1]
    table_name = stocked.name("raw_candles_1D")
    catalog.register(spark, table_name, stocked.raw_candles())
    assert spark.table(table_name).count() == 800
    monkeypatch.setattr(catalog, "discover_partitions", stop)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(catalog, "show_landed", stop)
        incremental.update_gold(stocked, bars(spark, "I3", {0: 9.0, 70: 6.0})[0])
    incremental.update_gold(stocked, bars(spark, "I3", {0: 9.0, 70: 6.0})[0])
    closes = dict(
        spark.table(table_name).filter("inst_id = 'I3'").select("dt", "close").collect()
    )
    assert (len(closes), closes[day(0)], closes[day(70)]) == (41, 9.0, 6.0)


def test_ledger_recovers_from_interruption_and_rerun_is_idempotent(
    spark, stocked, monkeypatch
):
    payloads = responses(
        spark,
        [
            make_candle_response(
                1, "I0", [bar(39, 1.0), bar(38, 7), bar(40, 2)], hour=23
            ),
            make_candle_response(2, "I0", "", hour=23),
            make_candle_response(3, "I0", [bar(40, 3), bar(40, 3)], hour=24),
            make_candle_response(4, "I0", [bar(50, 3)], hour=72, bar="5m"),
        ],
        [
            make_observation_response(
                1, "VIXCLS", [(0, "14"), (40, "15"), (41, ".")], hour=47
            )
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(catalog, "show_landed", stop)
        ledger.catch_up(stocked, *payloads)
    assert stocked.raw_candles().read(spark).count() == 801
    ledger.catch_up(stocked, *payloads)
    assert to_sorted_rows(ledger.ledger_table(stocked).read(spark)) == [
        (date(2024, 6, 1), 2, 1, 1, 2, 0, 0, 801, day(0), day(40), 781),
        (date(2024, 6, 2), 2, 0, 0, 1, 1, 1, 802, day(0), day(40), 780),
    ]
    mtimes = {file: file.stat().st_mtime_ns for file in Path(stocked.root).rglob("*")}
    ledger.run_day(stocked, date(2024, 6, 1), *payloads)
    assert {
        file: file.stat().st_mtime_ns for file in Path(stocked.root).rglob("*")
    } == mtimes
