"""Tests for table partition layouts, overwrites, catalog registration and crash recovery."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_same_rows, get_physical_plan, to_sorted_rows
from tests.samples import EDGE_CASE_IDS, make_candle, day, history
from wickline.plans import layers
from wickline.plans.ingest import overwrite_key_days
from wickline.plans.store import feed_table
from wickline.sources import catalog
from wickline.sources.candle_feed import CANDLE_FEED
from wickline.sources.layouts import LAYOUTS
from wickline.sources.tables import Table
from wickline.support import files
from wickline.support.scratch import Workspace
from wickline.support.skew import BROADCAST_ROWS_SETTING, GROUP_ROWS_SETTING


def make_candle_table(path: Path, layout: str = "month") -> Table:
    return feed_table(CANDLE_FEED, str(path), layout)


def closes(spark, table: Table) -> list[tuple]:
    return to_sorted_rows(table.read(spark).select("inst_id", "dt", "close"))


def list_data_files(path: Path) -> set[Path]:
    return {file for file in path.rglob("*.parquet") if "_pending" not in file.parts}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_ingest_overwrites_only_days_in_batch(spark, tmp_path, layout):
    table = make_candle_table(tmp_path / "raw", layout)
    assert closes(spark, table) == []
    overwrite_key_days(
        samples.candles(
            spark, *(history(inst_id, [1, 2], first=30) for inst_id in EDGE_CASE_IDS)
        ),
        table,
        "inst_id",
    )
    revised_ids = EDGE_CASE_IDS[1:]
    batch_df = samples.candles(
        spark, *(history(inst_id, [3, 4], first=31) for inst_id in revised_ids)
    )
    expected = [("007", day(30), 1.0), ("007", day(31), 2.0)] + [
        (inst_id, day(offset), close)
        for inst_id in revised_ids
        for offset, close in ((30, 1.0), (31, 3.0), (32, 4.0))
    ]
    for input_df in (batch_df, batch_df, batch_df.limit(0)):
        overwrite_key_days(input_df, table, "inst_id")
        assert closes(spark, table) == to_sorted_rows(expected)


@pytest.mark.parametrize("failing", ["append", "rewrite", "_publish"])
def test_retry_completes_upsert_after_any_write_failure(
    spark, tmp_path, monkeypatch, failing
):
    def fail_write(*_):
        raise OSError("stopped")

    table = make_candle_table(tmp_path)
    overwrite_key_days(samples.candles(spark, history("A", [1, 2])), table, "inst_id")
    batch_df = samples.candles(
        spark, history("A", [3, 4], first=1), history("A", [5], first=40)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, failing, fail_write)
        overwrite_key_days(batch_df, table, "inst_id")
    overwrite_key_days(batch_df, table, "inst_id")
    expected = {0: 1.0, 1: 3.0, 2: 4.0, 40: 5.0}
    assert closes(spark, table) == to_sorted_rows(
        [("A", day(n), close) for n, close in expected.items()]
    )
    # The new day in the updated month is part of the rewrite, so that partition still has one file.
    assert sorted(file.parent.name for file in list_data_files(tmp_path)) == [
        "month=2024-01",
        "month=2024-02",
    ]


def test_compare_pushes_down_batch_date_range(spark, configure, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    table = make_candle_table(tmp_path)
    table.overwrite(samples.candles(spark, history("A", [1] * 20)))
    diff_df = table.compare(
        samples.candles(spark, history("A", [1, 1], 19)), ["inst_id", "dt"]
    )
    for predicate in (
        f"GreaterThanOrEqual(dt,{day(19)})",
        f"LessThanOrEqual(dt,{day(20)})",
    ):
        assert predicate in get_physical_plan(diff_df)
    assert table.tally(diff_df) == ({("2024-01",): 1}, {}, {("2024-01",): 1})


def test_key_day_partition_has_one_file_without_partition_columns(spark, tmp_path):
    rows = [make_candle("A", 0, 1.0, ms) for ms in range(50)] + [
        make_candle("A", 1, 2.0),
        make_candle("A", 0, 1.0, dt=None),
    ]
    overwrite_key_days(
        samples.candles(spark, rows).repartition(5),
        make_candle_table(tmp_path, "key_day"),
        "inst_id",
    )
    data_files = sorted(list_data_files(tmp_path))
    assert [str(file.parent.relative_to(tmp_path)) for file in data_files] == [
        "inst_id=A/dt=2024-01-01",
        "inst_id=A/dt=2024-01-02",
    ]
    assert not {"inst_id", "dt"} & set(pq.read_schema(data_files[0]).names)


def test_oversized_partition_is_fully_written_to_one_file(spark, configure, tmp_path):
    configure({GROUP_ROWS_SETTING: 10})
    df = samples.candles(spark, [make_candle("A", 0, 1.0)] * 50, history("B", [1, 2]))
    table = make_candle_table(tmp_path, "key_day")
    overwrite_key_days(df, table, "inst_id")
    assert_same_rows(table.read(spark), df)
    assert len(list_data_files(tmp_path)) == 3


def test_key_and_date_filters_prune_partitions(spark, tmp_path):
    rows = [
        make_candle(f"I{n}", offset, 1.0) for n in range(30) for offset in (0, 40, 400)
    ]
    table = make_candle_table(tmp_path, "month_bucket")
    table.overwrite(samples.candles(spark, rows))
    result = table.select(spark, day(35), day(45), inst_id=["I7"])
    assert to_sorted_rows(result.select("inst_id", "dt")) == [("I7", day(40))]
    assert (
        len(result.inputFiles())
        == 1
        < len(table.select(spark, day(35), day(45)).inputFiles())
    )
    assert table.select(spark, inst_id=[]).count() == 0


@pytest.mark.parametrize("layout", ["key", "key_day", "year_bucket"])
def test_select_handles_ids_with_special_characters(spark, tmp_path, layout):
    inst_ids = [*EDGE_CASE_IDS, "a,b", "{x}", "[*]?", "back\\slash"]
    table = make_candle_table(tmp_path, layout)
    table.overwrite(
        samples.candles(
            spark, *(history(inst_id, [1]) for inst_id in [*inst_ids, "OTHER"])
        )
    )
    result = table.select(spark, inst_id=[*inst_ids, "UNKNOWN"])
    assert sorted(row.inst_id for row in result.collect()) == sorted(inst_ids)


def test_jvm_calls_do_not_grow_with_partition_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda cmd, **kwargs: calls.append(cmd) or send(cmd, **kwargs),
    )

    def count_calls(n_ids: int) -> int:
        for partition in (
            f"inst_id={n}/dt={day(offset)}" for n in range(n_ids) for offset in (0, 1)
        ):
            (tmp_path / str(n_ids) / partition).mkdir(parents=True)
        table = make_candle_table(tmp_path / str(n_ids), "key_day")
        calls.clear()
        table.read(spark, partitions := table.folders_between(spark, day(1), day(9)))
        assert len(partitions) == n_ids
        return sum(cmd.startswith("c\n") for cmd in calls)

    assert count_calls(2) >= count_calls(90)


@pytest.mark.parametrize("layout", ["month", None])
def test_failed_overwrite_preserves_existing_data(spark, tmp_path, layout):
    table = (
        make_candle_table(tmp_path / "t", layout)
        if layout
        else Table(f"{tmp_path}/t", CANDLE_FEED.row_schema)
    )
    old_df, new_df = (
        samples.candles(spark, history(inst_id, [1, 2])) for inst_id in "AB"
    )
    table.overwrite(old_df)
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(
            new_df.withColumn("close", F.raise_error(F.lit("disk full")).cast("double"))
        )
    assert_same_rows(table.read(spark), old_df)
    table.overwrite(new_df)
    assert_same_rows(table.read(spark), new_df)
    assert not list((tmp_path / "_t.next").iterdir())


@pytest.mark.parametrize("n_moves", [0, 1])
def test_read_after_interrupted_table_swap_returns_all_new_rows(
    spark, tmp_path, monkeypatch, n_moves
):
    table = make_candle_table(tmp_path / "t")
    original_move = files.move
    completed_moves = []
    table.overwrite(samples.candles(spark, history("OLD", [1, 2], first=30)))
    new_rows = history("NEW", [3, 4], first=30)

    def fail_after_n_moves(*args):
        if len(completed_moves) == n_moves:
            raise OSError("stopped")
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", fail_after_n_moves)
        table.overwrite(samples.candles(spark, new_rows))
    assert_same_rows(table.read(spark), samples.candles(spark, new_rows))
    overwrite_key_days(samples.candles(spark, history("B", [5])), table, "inst_id")
    assert_same_rows(
        table.read(spark), samples.candles(spark, new_rows, history("B", [5]))
    )


def test_unaffected_partitions_are_not_rewritten(spark, tmp_path):
    table = make_candle_table(tmp_path)
    table.overwrite(samples.candles(spark, history("A", [1, 2], first=30)))
    january_files = {
        file for file in list_data_files(tmp_path) if "2024-01" in str(file)
    }
    overwrite_key_days(
        samples.candles(spark, [make_candle("A", 31, 5.0)]), table, "inst_id"
    )
    assert january_files and january_files < list_data_files(tmp_path)
    assert not list((tmp_path / "_pending").iterdir())


def test_replacing_date_range_can_empty_partition(spark, tmp_path):
    table = make_candle_table(tmp_path)
    table.overwrite(
        samples.candles(
            spark, [make_candle("A", offset, 1.0) for offset in (0, 20, 40, 70)]
        )
    )
    table.replace_between(
        samples.candles(spark, [make_candle("A", 25, 2.0), make_candle("A", 70, 9.0)]),
        day(10),
        day(65),
    )
    assert closes(spark, table) == [
        ("A", day(0), 1.0),
        ("A", day(25), 2.0),
        ("A", day(70), 1.0),
    ]


def test_interrupted_partition_swap_loses_no_rows(spark, tmp_path, monkeypatch):
    table = make_candle_table(tmp_path)
    table.overwrite(samples.candles(spark, history("A", [1, 2]), history("B", [3])))

    def fail_after_delete(self, spark, staging):
        shutil.rmtree(tmp_path / "month=2024-01")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_publish", fail_after_delete)
        overwrite_key_days(
            samples.candles(spark, [make_candle("A", 1, 7.0)]), table, "inst_id"
        )
    for close in (8.0, 9.0):
        overwrite_key_days(
            samples.candles(spark, [make_candle("B", 0, close)]), table, "inst_id"
        )
        assert closes(spark, table) == [
            ("A", day(0), 1.0),
            ("A", day(1), 7.0),
            ("B", day(0), close),
        ]


def test_append_ignores_temporary_files_from_killed_job(spark, tmp_path):
    df = samples.candles(spark, history("A", [1, 2]))
    table = make_candle_table(tmp_path)
    make_candle_table(
        tmp_path / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    ).overwrite(df)
    for _ in range(2):
        table.add_missing(df, ["inst_id", "dt"])
        assert_same_rows(table.read(spark), df)


@pytest.mark.parametrize(
    ("stored", "assumed"), [("key_day", "month"), ("key", "key_day")]
)
def test_ingest_rejects_mismatched_partition_layout(spark, tmp_path, stored, assumed):
    df = samples.candles(spark, history("A", [1]))
    make_candle_table(tmp_path, stored).overwrite(df)
    with pytest.raises(ValueError, match="is laid out by"):
        overwrite_key_days(df, make_candle_table(tmp_path, assumed), "inst_id")


@pytest.mark.parametrize("other", ["raw", "trades.parquet"])
def test_overwrite_rejects_directory_with_unrelated_content(spark, tmp_path, other):
    for name in (*(f"month={n}" for n in range(150)), other):
        (tmp_path / name).mkdir()
    with pytest.raises(ValueError, match="not a Parquet table"):
        make_candle_table(tmp_path).overwrite(samples.candles(spark))
    assert (tmp_path / other).exists()


def test_reads_files_with_int64_confirm_column(spark, tmp_path):
    pdf = samples.create_arrow_table(
        [make_candle("007", 0, 1.0)], CANDLE_FEED.row_schema
    ).to_pandas()
    partition_dir = tmp_path / "inst_id=007" / "dt=2024-01-01"
    partition_dir.mkdir(parents=True)
    pdf.drop(columns=["inst_id", "dt"]).astype({"confirm": "int64"}).to_parquet(
        partition_dir / "part-0.parquet"
    )
    assert_same_rows(
        make_candle_table(tmp_path, "key_day").read(spark),
        samples.candles(spark, [make_candle("007", 0, 1.0)]),
    )


def test_external_table_exposes_partitions_only_after_discovery(spark, store, tmp_path):
    table = make_candle_table(tmp_path / "it's raw", "key_day")
    name = store.name("raw")
    initial_df = samples.candles(
        spark, *(history(inst_id, [1]) for inst_id in EDGE_CASE_IDS)
    )
    overwrite_key_days(initial_df, table, "inst_id")
    catalog.register_external_table(spark, name, table)
    assert spark.table(name).count() == 0
    catalog.register(spark, name, table)
    overwrite_key_days(
        samples.candles(spark, [make_candle("007", 1, 2.0)]), table, "inst_id"
    )
    assert_same_rows(catalog.read_catalog_table(spark, name, table), initial_df)
    catalog.register(spark, name, table)
    assert spark.table(name).count() == len(EDGE_CASE_IDS) + 1
    spark.sql(f"DROP TABLE {name}")
    assert table.read(spark).count() == len(EDGE_CASE_IDS) + 1


def test_rebuild_silver_removes_stale_data(spark, configure, store, tmp_path):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    raw = make_candle_table(tmp_path / "raw", "key")
    silver = store.silver_candles()
    for rows in (history("OLD", [1], first=100), history("007", [1, None]) * 2, []):
        raw.overwrite(samples.candles(spark, rows))
        raw_files = list_data_files(tmp_path / "raw")
        layers.rebuild_silver(spark, raw, silver)
        assert_same_rows(silver.read_by_name(spark), samples.candles(spark, rows))
        assert_same_rows(silver.read(spark), samples.candles(spark, rows))
        assert list_data_files(tmp_path / "raw") == raw_files


@pytest.mark.parametrize("layout", ["month", "year_bucket", "key_day"])
def test_ingesting_new_day_preserves_existing_files(spark, tmp_path, layout):
    table = make_candle_table(tmp_path / "raw", layout)
    table.overwrite(samples.candles(spark, history("A", [1, 2])))
    existing_files = list_data_files(tmp_path)
    overwrite_key_days(
        samples.candles(spark, [make_candle("A", 2, 3.0)]), table, "inst_id"
    )
    assert existing_files < list_data_files(tmp_path) and len(closes(spark, table)) == 3


def test_overlapping_workspaces_restore_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    first, second = (Workspace(spark, "test").__enter__() for _ in range(2))
    first.__exit__()
    assert spark.conf.get(config_key) == "true"
    second.__exit__()
    assert spark.conf.get(config_key) == original_value


def test_compare_avoids_table_shuffle_when_batch_exceeds_broadcast_limit(
    spark, configure, tmp_path
):
    configure({BROADCAST_ROWS_SETTING: 10, "spark.sql.autoBroadcastJoinThreshold": -1})
    table = make_candle_table(tmp_path, "year_bucket")
    epoch_offset = -19_723
    offsets = range(epoch_offset - 70, epoch_offset + 70)
    existing_rows = [
        make_candle(inst_id, offset, 1.0) for inst_id in "AB" for offset in offsets
    ]
    table.overwrite(samples.candles(spark, existing_rows))
    batch_df = samples.candles(
        spark, [make_candle("A", offset, 2.0) for offset in offsets[::3]]
    )
    assert "SortMergeJoin" not in get_physical_plan(
        table.compare(batch_df, ["inst_id", "dt"])
    )
    overwrite_key_days(batch_df, table, "inst_id")
    assert closes(spark, table) == to_sorted_rows(
        [
            (
                inst_id,
                day(offset),
                2.0 if inst_id == "A" and offset in offsets[::3] else 1.0,
            )
            for inst_id in "AB"
            for offset in offsets
        ]
    )


def test_listing_tasks_do_not_grow_with_partition_count(spark, tmp_path):
    sc = spark.sparkContext
    table = make_candle_table(tmp_path, "key")
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_value = spark.conf.get(config_key)
    tracker = sc.statusTracker()
    for n in range(40 + sc.defaultParallelism):
        (tmp_path / f"inst_id={n}").mkdir()
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        table.read(spark, table.folders(spark))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = tracker.getJobIdsForGroup(str(tmp_path))
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism
    assert spark.conf.get(config_key) == original_value
