"""End-to-end CLI tests on a small store."""

import shutil

import pytest

from tests.compare import assert_same_rows
from wickline.cli import main
from wickline.operators.features import market_macro_features
from wickline.sources.datasets import load
from wickline.streaming.trades import price_board_table


def test_updates_after_refresh_match_full_rebuild(spark, store, tiny_dir, tmp_path):
    def run_cli(command: str, *args: str) -> None:
        main(
            [command, "--root", store.root, "--database", store.database, *args], spark
        )

    def assert_gold_is_current() -> None:
        raw_dfs = store.raw_candles().read(spark), store.raw_observations().read(spark)
        assert_same_rows(
            spark.table(store.name("features")).drop("month"),
            market_macro_features(*raw_dfs),
        )

    empty_dir = str(tmp_path / "nothing")
    stream_dir = str(tmp_path / "arrivals")
    load(spark, tiny_dir, "candle_payloads").limit(0).write.parquet(empty_dir)
    late_df = load(spark, tiny_dir, "daily_candles").filter("dt = '2025-02-03'")
    late_df.withColumn("close", 2 * late_df.close).write.parquet(stream_dir)

    run_cli(
        "import",
        f"{tiny_dir}/daily_candles.parquet",
        f"{tiny_dir}/macro_observations.parquet",
    )
    run_cli("refresh", empty_dir, f"{tiny_dir}/observation_payloads.parquet")
    n_before = store.gold().read(spark).count()
    run_cli("update-gold", f"{tiny_dir}/candle_payloads.parquet")
    assert store.gold().read(spark).count() > n_before
    assert_gold_is_current()
    run_cli("stream", "gold", stream_dir)
    assert_gold_is_current()
    run_cli("backfill", "2025-01-01", "2025-04-30")
    assert_gold_is_current()


def test_query_writes_to_output_path(spark, tiny_dir, tmp_path):
    main(["query", "date_range", tiny_dir, "--output", str(tmp_path / "range")], spark)
    assert spark.read.parquet(str(tmp_path / "range")).columns == ["min_dt", "max_dt"]


def test_stream_processes_available_data_and_stops(spark, store, tiny_dir, tmp_path):
    shutil.copy(f"{tiny_dir}/trades.parquet", tmp_path)
    main(["stream", "price-board", str(tmp_path), "--root", store.root], spark)
    assert price_board_table(store).read(spark).count() > 0


def test_stream_requires_one_directory_per_input(spark, store):
    with pytest.raises(SystemExit, match="reads 2 folder"):
        main(["stream", "feed-health", "only-one", "--root", store.root], spark)
