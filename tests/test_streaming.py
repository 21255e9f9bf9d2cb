"""Test each stream's final state against reference SQL after out-of-order input and restarts."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.samples import make_trade
from wickline import schemas
from wickline.functions.dates import DAY_MS, HOUR_MS
from wickline.queries import streams
from wickline.sources.candle_feed import CANDLE_FEED
from wickline.sources.datasets import SCHEMAS, load, stream_parquet
from wickline.streaming import batches, feeds, gold, trades


@pytest.fixture
def feed_in_parts(spark, tmp_path, monkeypatch):
    """Stream each table as three files of shuffled rows, restarting the query after each file.

    The second micro-batch fails once after its writes but before the commit, so Spark replays it.
    """
    original_start = batches.start
    failed_batch_ids = []

    def start_with_failure(store, name, stream, apply, *args, **options):
        def apply_then_fail(batch_df, batch_id):
            apply(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise OSError("stopped before the commit")

        return original_start(store, name, stream, apply_then_fail, *args, **options)

    monkeypatch.setattr(batches, "start", start_with_failure)

    def run_job(job, data_dir: str, *table_names: str) -> None:
        for part in range(3):
            input_streams = []
            for name in table_names:
                rows = pq.read_table(f"{data_dir}/{name}.parquet")
                indices = random.Random(5).sample(range(len(rows)), len(rows))
                input_dir = tmp_path / "arrivals" / name
                input_dir.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    rows.take(pa.array(indices[part::3], pa.int64())),
                    input_dir / f"{part}.parquet",
                )
                input_streams.append(
                    stream_parquet(spark, str(input_dir), SCHEMAS[name])
                )
            if part == 1:
                with pytest.raises(
                    StreamingQueryException, match="stopped before the commit"
                ):
                    job(*input_streams).awaitTermination()
            else:
                job(*input_streams).awaitTermination()

    return run_job


def assert_final_state(spark, table, expected_sql: str, data_dir: str) -> None:
    expected = run_sql(expected_sql, data_dir)
    assert len(expected)
    assert_same_rows(table.read(spark).select(*expected.column_names), expected)


def test_candles(spark, store, small_dir, feed_in_parts):
    feed_in_parts(
        lambda payloads: feeds.land_candles(store, payloads),
        small_dir,
        "candle_payloads",
    )
    assert_final_state(
        spark, feeds.candles_table(store), streams.STREAM_INGEST_CANDLES_SQL, small_dir
    )
    invalid_df = CANDLE_FEED.inspect(load(spark, small_dir, "candle_payloads")).filter(
        "verdict NOT IN ('ok', 'empty')"
    )
    quarantine = store.quarantine(CANDLE_FEED)
    assert_same_rows(
        quarantine.read(spark), invalid_df.select(*quarantine.schema.names)
    )


def test_observations(spark, store, small_dir, feed_in_parts):
    feed_in_parts(
        lambda payloads: feeds.land_observations(store, payloads),
        small_dir,
        "observation_payloads",
    )
    assert_final_state(
        spark,
        feeds.observations_table(store),
        streams.STREAM_INGEST_OBSERVATIONS_SQL,
        small_dir,
    )


def test_feed_health(spark, store, small_dir, feed_in_parts):
    feed_in_parts(
        lambda *payload_streams: feeds.watch_feeds(store, *payload_streams),
        small_dir,
        "candle_payloads",
        "observation_payloads",
    )
    assert_final_state(
        spark, feeds.health_table(store), streams.STREAM_FEED_HEALTH_SQL, small_dir
    )


def test_gold(spark, store, tiny_dir, feed_in_parts):
    store.raw_observations().overwrite(
        load(spark, tiny_dir, "macro_observations").distinct()
    )
    feed_in_parts(
        lambda candles: gold.maintain_gold(store, candles), tiny_dir, "daily_candles"
    )
    assert_final_state(spark, store.gold(), streams.STREAM_GOLD_FEATURES_SQL, tiny_dir)


@pytest.fixture
def trades_dir(tmp_path) -> str:
    """Write three days of trades, each duplicated, with ties, late arrivals and invalid prices."""
    rng = random.Random(2)
    trade_rows = [
        make_trade(
            trade_id,
            rng.choice(["A", "A", "B", "007"]),
            rng.randrange(3 * 48) * HOUR_MS // 2 + rng.choice([0, 0, 59_999, 60_000]),
            price=rng.choice([1.0, 2.0, 3.0, 4.0, 5.0, None, 0.0]),
            delay=rng.choice([-5, 0, 600_000, 600_001]),
        )
        for trade_id in range(300)
    ]
    return samples.write_tables(tmp_path, trades=trade_rows * 2)


def test_minute_bars(spark, store, trades_dir, feed_in_parts):
    feed_in_parts(
        lambda stream: trades.build_minute_bars(store, stream), trades_dir, "trades"
    )
    assert_final_state(
        spark,
        trades.minute_bars_table(store),
        streams.STREAM_MINUTE_BARS_SQL,
        trades_dir,
    )
    late_trades_sql = (
        "SELECT DISTINCT * FROM trades WHERE price > 0 AND received_ts - ts > 600000"
    )
    assert_final_state(
        spark, trades.late_trades_table(store), late_trades_sql, trades_dir
    )


def test_price_board(spark, store, trades_dir, feed_in_parts):
    feed_in_parts(
        lambda stream: trades.maintain_price_board(store, stream), trades_dir, "trades"
    )
    assert_final_state(
        spark,
        trades.price_board_table(store),
        streams.STREAM_LATEST_PRICES_SQL,
        trades_dir,
    )


def test_trading_sessions(spark, store, trades_dir, feed_in_parts):
    feed_in_parts(
        lambda stream: trades.track_spells(store, stream), trades_dir, "trades"
    )
    assert_final_state(
        spark, trades.spells_table(store), streams.STREAM_TRADING_SPELLS_SQL, trades_dir
    )


def test_reads_exported_table_from_multi_file_directory(spark, tiny_dir, tmp_path):
    load(spark, tiny_dir, "trades").repartition(3).write.parquet(
        str(tmp_path / "trades.parquet")
    )
    latest_prices_df = streams.stream_latest_prices(spark, str(tmp_path))
    assert_same_rows(
        latest_prices_df, run_sql(streams.STREAM_LATEST_PRICES_SQL, tiny_dir)
    )


def test_late_trade_merges_sessions_across_midnight(spark, store, tmp_path):
    offsets_by_batch = [[DAY_MS - HOUR_MS, DAY_MS + HOUR_MS], [DAY_MS]]
    for part, offsets in enumerate(offsets_by_batch):
        rows = samples.create_arrow_table(
            (make_trade(ms, "A", ms) for ms in offsets), schemas.TRADES
        )
        pq.write_table(rows, Path(tmp_path, f"{part}.parquet"))
        stream = stream_parquet(spark, str(tmp_path), schemas.TRADES)
        trades.track_spells(store, stream).awaitTermination()
        counts = to_sorted_rows(
            trades.spells_table(store).read(spark).select("n_trades")
        )
        assert counts == ([(1,), (1,)] if part == 0 else [(3,)])


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (trades.build_minute_bars, trades.minute_bars_table),
        (trades.track_spells, trades.spells_table),
    ],
)
def test_late_trade_rewrites_only_one_partition(spark, store, tmp_path, job, table):
    hours = [day * 24 + hour for day in range(3) for hour in (1, 5)]
    history = [
        make_trade(n * 100 + hour, f"I{n}", hour * HOUR_MS)
        for n in range(12)
        for hour in hours
    ]
    file_snapshots = []
    for part, rows in enumerate([history, [make_trade(9999, "I3", 49 * HOUR_MS + 5)]]):
        pq.write_table(
            samples.create_arrow_table(rows, schemas.TRADES),
            tmp_path / f"{part}.parquet",
        )
        job(
            store, stream_parquet(spark, str(tmp_path), schemas.TRADES)
        ).awaitTermination()
        file_snapshots.append(set(Path(table(store).path).rglob("*.parquet")))
    assert (
        len(file_snapshots[0]) > 10 and len(file_snapshots[0] - file_snapshots[1]) == 1
    )
    assert (
        table(store).read(spark).groupBy().sum("n_trades").first()[0]
        == len(history) + 1
    )


def test_price_board_rejects_changed_bucket_count(spark, store, tmp_path):
    def run_batch(part: int, n_buckets: int) -> None:
        rows = samples.create_arrow_table([make_trade(part, "A", part)], schemas.TRADES)
        pq.write_table(rows, tmp_path / f"{part}.parquet")
        stream = stream_parquet(spark, str(tmp_path), schemas.TRADES)
        trades.maintain_price_board(
            replace(store, n_buckets=n_buckets), stream
        ).awaitTermination()

    run_batch(0, 64)
    with pytest.raises(StreamingQueryException, match="bucket_of_64"):
        run_batch(1, 8)
