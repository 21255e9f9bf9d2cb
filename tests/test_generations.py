"""Tests for published tables: atomic swaps, partition updates, bucketing and retention."""

import shutil
from dataclasses import replace
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests import samples
from tests.compare import get_physical_plan, to_sorted_rows
from tests.samples import make_candle, day
from wickline import schemas
from wickline.sources import catalog
from wickline.sources.tables import Table
from wickline.support import files


class SimulatedCrash(BaseException):
    """Raised to simulate a process crash."""


def create_three_year_candles(spark, close: float):
    return samples.candles(
        spark,
        [make_candle(inst_id, n, close) for inst_id in "AB" for n in (0, 400, 800)],
    )


def read_catalog_rows(spark, table) -> list[tuple]:
    return to_sorted_rows(spark.table(table.name).select(*table.schema.names))


def capture_sql_statements(monkeypatch) -> list[str]:
    statements, original_sql = [], SparkSession.sql
    monkeypatch.setattr(
        SparkSession,
        "sql",
        lambda *args: statements.append(args[1]) or original_sql(*args),
    )
    return statements


@pytest.mark.parametrize("kind", ["flat", "partitioned", "update"])
def test_publish_is_atomic_on_crash_at_any_step(spark, store, monkeypatch, kind):
    table = (
        store.flat_gold("t", schemas.CANDLES)
        if kind == "flat"
        else store.silver_candles()
    )
    old_df = create_three_year_candles(spark, 1.0)
    new_df = create_three_year_candles(spark, 2.0)
    versions = [to_sorted_rows(old_df), to_sorted_rows(new_df)]
    table.overwrite(old_df)
    initial_generation = table.current(spark)
    observed = []

    def inject_crash(func, step_counter, crash_step: int):
        def wrapper(*args):
            if next(step_counter) >= crash_step:
                raise SimulatedCrash
            return func(*args)

        return wrapper

    for crash_step in count():
        step_counter, is_done = count(), False
        with monkeypatch.context() as patch:
            for target, name in (
                (Table, "create"),
                (files, "move"),
                (SparkSession, "sql"),
            ):
                patch.setattr(
                    target,
                    name,
                    inject_crash(getattr(target, name), step_counter, crash_step),
                )
            try:
                (
                    table.replace(new_df, ["inst_id", "dt"])
                    if kind == "update"
                    else table.overwrite(new_df)
                )
                is_done = True
            except SimulatedCrash:
                pass
        observed.append(versions.index(read_catalog_rows(spark, table)))
        table.point_name(spark)
        assert (
            read_catalog_rows(spark, table)
            == to_sorted_rows(table.read(spark))
            in versions
        )
        if is_done:
            break
        table.bring_back(spark, initial_generation)
    assert (
        len(observed) > 6
        and observed == sorted(observed)
        and (observed[0], observed[-1]) == (0, 1)
    )


def test_existing_readers_keep_their_snapshot_after_overwrite(spark, store):
    table = store.silver_candles()
    table.overwrite(create_three_year_candles(spark, 1.0))
    snapshot_dfs = [spark.table(table.name), table.read(spark)]
    table.overwrite(create_three_year_candles(spark, 2.0))
    assert [df.agg(F.sum("close")).first()[0] for df in snapshot_dfs] == [6.0, 6.0]
    table.overwrite(create_three_year_candles(spark, 3.0))
    assert (
        len(spark.sql(f"SHOW TABLES IN {store.database} LIKE 'silver*'").collect()) == 3
    )


def test_update_writes_and_registers_only_affected_partitions(
    spark, store, monkeypatch
):
    table = store.silver_candles()
    table.overwrite(create_three_year_candles(spark, 1.0))
    files_before = set(Path(table.path).rglob("*.parquet"))
    statements = capture_sql_statements(monkeypatch)
    table.replace(
        samples.candles(spark, [make_candle("A", 400, 5.0)]), ["inst_id", "dt"]
    )
    files_after = set(Path(table.path).rglob("*.parquet"))
    assert files_before < files_after and len(files_after - files_before) == 1
    assert " ".join(statements).count("PARTITION (") == 1 and "MSCK" not in " ".join(
        statements
    )

    table.replace_between(
        samples.candles(spark, [make_candle("C", 1200, 7.0)]), day(700), day(1300)
    )
    expected = [
        make_candle("A", 0, 1.0),
        make_candle("A", 400, 5.0),
        make_candle("C", 1200, 7.0),
    ]
    expected = to_sorted_rows(
        samples.candles(spark, expected, [make_candle("B", n, 1.0) for n in (0, 400)])
    )
    assert (
        read_catalog_rows(spark, table) == to_sorted_rows(table.read(spark)) == expected
    )
    assert to_sorted_rows(
        table.select(spark, day(1), day(500), inst_id=["A"]).select("close")
    ) == [(5.0,)]
    assert to_sorted_rows(table.generation(spark, 1).read(spark)) == to_sorted_rows(
        create_three_year_candles(spark, 1.0)
    )


def test_single_series_scan_size_does_not_scale_with_series_count(spark, store):
    table = store.silver_observations()
    scan_sizes = []
    for n_series in (2500, 25_000):
        table.overwrite(
            spark.range(20 * n_series).selectExpr(
                "rand(0) AS value",
                "NULL AS realtime_start",
                "NULL AS realtime_end",
                "string(id div 20) AS series_id",
                "date_add('2024-01-01', int(id % 20)) AS dt",
            )
        )
        reconfigured_store = replace(store, ids_per_bucket=3)
        series_df = reconfigured_store.silver_observations().select(
            spark, series_id=["7"]
        )
        assert series_df.count() == 20
        scan_sizes.append(
            sum(
                Path(urlparse(uri).path).stat().st_size
                for uri in series_df.inputFiles()
            )
        )
    assert scan_sizes[1] < 1.5 * scan_sizes[0]


def test_sql_id_filter_on_catalog_table_prunes_buckets(spark, store):
    table = store.silver_candles()
    table.overwrite(create_three_year_candles(spark, 1.0))
    filtered_df = spark.sql(f"SELECT close FROM {table.name} WHERE inst_id = 'A'")
    assert (
        filtered_df.count() == 3
        and "InMemoryFileIndex(3 paths)" in get_physical_plan(filtered_df)
    )


def test_update_preserves_rows_with_null_keys(spark, store):
    table = store.silver_candles()
    table.overwrite(
        create_three_year_candles(spark, 1.0).union(
            samples.candles(spark, [{"close": 9.0}])
        )
    )
    table.replace(create_three_year_candles(spark, 2.0), ["inst_id", "dt"])
    assert spark.table(table.name).agg(F.sum("close")).first()[0] == 21.0
    assert table.read(spark).count() == 7


def test_unused_directories_are_deletable_and_restoring_expired_generation_fails(
    spark, store
):
    table = store.silver_candles()
    for close in (1.0, 2.0):
        table.overwrite(create_three_year_candles(spark, close))
    table.replace(samples.candles(spark, [make_candle("A", 0, 5.0)]), ["inst_id", "dt"])
    assert table.unused_folders(spark, keep=3) == []
    (expired_dir,) = table.unused_folders(spark, keep=1)
    shutil.rmtree(urlparse(expired_dir).path)
    assert spark.table(table.name).agg(F.sum("close")).first()[0] == 15.0
    with pytest.raises(FileNotFoundError, match="generation 1"):
        table.bring_back(spark, table.generation(spark, 1))


def test_concurrent_write_conflict_preserves_first_commit(spark, store):
    table = store.flat_gold("t", schemas.CANDLES)
    with pytest.raises(RuntimeError, match="another job"), table.building(
        spark, 0
    ) as path:
        create_three_year_candles(spark, 1.0).write.parquet(path)
        table.overwrite(create_three_year_candles(spark, 2.0))
    assert read_catalog_rows(spark, table) == to_sorted_rows(
        create_three_year_candles(spark, 2.0)
    )


def test_reregistering_in_new_catalog_replaces_external_tables(spark, store):
    table = store.silver_candles()
    table.overwrite(create_three_year_candles(spark, 1.0))
    new_store = replace(store, database=f"{store.database}_moved")
    catalog.register(
        spark,
        new_store.name("silver_candles"),
        Table(store.path("old"), schemas.CANDLES),
    )
    new_store.point_names()
    assert read_catalog_rows(spark, new_store.silver_candles()) == to_sorted_rows(
        create_three_year_candles(spark, 1.0)
    )
