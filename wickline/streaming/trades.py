"""Minute bars, a price board and trading sessions computed from a live trade feed.

Duplicate trades can arrive arbitrarily late, so processed trades are kept in partitioned tables
rather than in the state store. A duplicate has the same ``ts`` and instrument as its original, so
each batch reads only the affected partitions and filters them to matching rows before any shuffle.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wickline import schemas
from wickline.functions.dates import (
    DAY_MS,
    EPOCH,
    HOUR_MS,
    MINUTE_MS,
    bucket_start,
    utc_date,
)
from wickline.operators.bars import TRADE_ORDER, build_time_bars
from wickline.operators.selection import valid_trades
from wickline.operators.trade_flow import LATE_THRESHOLD_MS, arrival_delay
from wickline.plans.store import Store
from wickline.sources.layouts import (
    partition_by_hash,
    partition_by_hour,
    partition_by_period,
)
from wickline.sources.tables import Table
from wickline.streaming import batches
from wickline.support.parallel import meanwhile
from wickline.support.skew import broadcast_if_small

MINUTE_BARS = schemas.build_schema(
    inst_id=schemas.STRING,
    ts=schemas.LONG,
    **dict.fromkeys((*schemas.PRICE_COLUMNS, "volume"), schemas.DOUBLE),
    n_trades=schemas.LONG,
)
PRICE_BOARD = schemas.build_schema(
    inst_id=schemas.STRING,
    trade_id=schemas.LONG,
    ts=schemas.LONG,
    **dict.fromkeys(("price", "day_open", "day_high", "day_low"), schemas.DOUBLE),
)
TRADING_SESSIONS = schemas.build_schema(
    inst_id=schemas.STRING,
    first_ts=schemas.LONG,
    last_ts=schemas.LONG,
    n_trades=schemas.LONG,
)

_COUNTED_TRADES = schemas.build_schema(
    trade_id=schemas.LONG,
    inst_id=schemas.STRING,
    ts=schemas.LONG,
    price=schemas.DOUBLE,
    qty=schemas.DOUBLE,
)
_SEEN_TRADES = schemas.build_schema(
    trade_id=schemas.LONG,
    inst_id=schemas.STRING,
    ts=schemas.LONG,
    batch_id=schemas.LONG,
)


def minute_bars_table(store: Store) -> Table:
    """Return the table of one-minute bars."""
    return _live_table(store, "minute_bars", MINUTE_BARS)


def late_trades_table(store: Store) -> Table:
    """Return the deduplicated table of trades that arrived too late for their bar."""
    return _live_table(store, "late_trades", schemas.TRADES)


def price_board_table(store: Store) -> Table:
    """Return the table of each instrument's last price and latest daily open, high and low."""
    levels = (partition_by_hash("inst_id", store.n_buckets),)
    return Table(store.path("live", "price_board"), PRICE_BOARD, levels, ("inst_id",))


def spells_table(store: Store) -> Table:
    """Return the sessions table, partitioned by end date and tagged with the writing batch's ID."""
    table = _live_table(
        store,
        "spells",
        schemas.extend_schema(TRADING_SESSIONS, batch_id=schemas.LONG),
        "last_ts",
    )
    return replace(
        table, levels=tuple(level for level in table.levels if level.name != "hour")
    )


def build_minute_bars(
    store: Store,
    trades: DataFrame,
    every: str | None = None,
    late_after_ms: int = LATE_THRESHOLD_MS,
) -> StreamingQuery:
    """Start a query that recomputes the minute bars affected by each micro-batch."""
    counted_table = _live_table(store, "counted_trades", _COUNTED_TRADES)
    bars_table = minute_bars_table(store)
    late_table = late_trades_table(store)
    minute_start = bucket_start("ts", MINUTE_MS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        is_late = arrival_delay() > late_after_ms
        on_time_df = batch_df.filter(~is_late).select(*_COUNTED_TRADES.names)
        bar_keys_df = on_time_df.select("inst_id", minute_start.alias("ts"))
        existing_df = _read_trades_in_batch_windows(
            counted_table, on_time_df, MINUTE_MS
        )
        bars_df = build_time_bars(existing_df.unionByName(on_time_df), MINUTE_MS)
        late_df = batch_df.filter(is_late).distinct()
        # Replaying the append is safe because bar aggregation deduplicates trades.
        with (
            meanwhile(spark, lambda: counted_table.append(on_time_df)),
            meanwhile(spark, lambda: late_table.add_missing(late_df, ["trade_id"])),
        ):
            bars_table.replace(bars_df, ["inst_id", "ts"], bar_keys_df)

    return batches.start(
        store, "minute_bars", valid_trades(trades), process_batch, every
    )


def latest_prices(trades: DataFrame) -> DataFrame:
    """Compute the price board from a batch or stream of trades.

    Every aggregate is a min or max ordered by day first, so duplicates and arrival order do not
    affect the result, and the state is one row per instrument.
    """
    day = F.floor(F.col("ts") / DAY_MS)
    price = F.col("price")
    latest_trade = F.max(F.struct(*TRADE_ORDER, price))
    return (
        valid_trades(trades)
        .groupBy("inst_id")
        .agg(
            *(latest_trade[name].alias(name) for name in ("trade_id", "ts", "price")),
            F.min(F.struct(-day, *TRADE_ORDER, price))["price"].alias("day_open"),
            F.max(F.struct(day, price))["price"].alias("day_high"),
            F.min(F.struct(-day, price))["price"].alias("day_low"),
        )
    )


def maintain_price_board(
    store: Store, trades: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the latest prices into the price board.

    Each bucket's changes are written by a single task, so a large instrument universe needs a
    store with more buckets.
    """
    prices_df = latest_prices(trades)
    table = price_board_table(store)
    return batches.start_upserts(
        store, "price_board", prices_df, table, ["inst_id"], every
    )


def merge_trading_sessions(sessions_df: DataFrame, gap_ms: int) -> DataFrame:
    """Merge each instrument's sessions that overlap or are at most ``gap_ms`` apart."""
    window = Window.partitionBy("inst_id").orderBy("first_ts", "last_ts")
    prev_max_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (F.col("first_ts") - prev_max_end > gap_ms)
    return (
        sessions_df.withColumn("start", F.when(is_new_session, F.col("first_ts")))
        .withColumn("start", F.max("start").over(window))
        .groupBy("inst_id", F.col("start").alias("first_ts"))
        .agg(F.max("last_ts").alias("last_ts"), F.sum("n_trades").alias("n_trades"))
    )


def track_spells(
    store: Store, trades: DataFrame, every: str | None = None, gap_ms: int = HOUR_MS
) -> StreamingQuery:
    """Start a query that sessionizes trades. Inactivity longer than ``gap_ms`` ends a session.

    New trades are pre-aggregated into tumbling windows of ``gap_ms``, since trades in one window
    always share a session. This leaves a few rows per instrument and day to merge with existing
    sessions. Only sessions in the same hash bucket that end no more than ``gap_ms`` before that
    bucket's earliest trade in the batch can be affected.
    """
    seen_table = _live_table(store, "seen_trades", _SEEN_TRADES)
    sessions_table = spells_table(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        bucket_cols = [
            level.text() for level in sessions_table.levels if level.n_buckets
        ]
        min_ts_by_bucket = {
            tuple(row[:-1]): row[-1]
            for row in batch_df.groupBy(*bucket_cols).min("ts").collect()
        }
        if not any(ts is not None for ts in min_ts_by_bucket.values()):
            return
        seen_df = _read_trades_in_batch_windows(seen_table, batch_df, 1).filter(
            F.col("batch_id") < batch_id
        )
        partial_sessions_df = (
            batch_df.distinct()
            .join(seen_df.select("trade_id").distinct(), "trade_id", "left_anti")
            .groupBy("inst_id", bucket_start("ts", gap_ms))
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count("*").alias("n_trades"),
            )
            .select(*TRADING_SESSIONS.names)
        )

        def merge_sessions(existing_df: DataFrame) -> DataFrame:
            merged_df = merge_trading_sessions(
                existing_df.drop("batch_id").unionByName(partial_sessions_df), gap_ms
            )
            return merged_df.withColumn("batch_id", F.lit(batch_id))

        min_date_by_bucket = {
            bucket: (EPOCH + timedelta(days=(ts - gap_ms) // DAY_MS)).isoformat()
            for bucket, ts in min_ts_by_bucket.items()
            if ts is not None
        }

        def is_candidate_partition(values: tuple[str, ...]) -> bool:
            if len(values) < len(sessions_table.levels):
                return values[0] >= min(min_date_by_bucket.values())
            return values[0] >= min_date_by_bucket.get(values[1:], date.max.isoformat())

        sessions_table.finish_interrupted(spark)
        partitions = sessions_table.folders(spark, is_candidate_partition)
        with meanwhile(
            spark,
            lambda: seen_table.append(batch_df.withColumn("batch_id", F.lit(batch_id))),
        ):
            # Trade counts are additive, so skip a replayed batch that was already applied.
            if (
                sessions_table.read(spark, partitions)
                .filter(F.col("batch_id") == batch_id)
                .isEmpty()
            ):
                sessions_table.rewrite(spark, partitions, merge_sessions)

    return batches.start(
        store,
        "spells",
        trades.select("trade_id", "inst_id", "ts"),
        process_batch,
        every,
    )


def _live_table(
    store: Store, name: str, schema: StructType, ts_col: str = "ts"
) -> Table:
    day = partition_by_period("day", lambda: utc_date(ts_col))
    bucket = partition_by_hash("inst_id", store.n_buckets)
    layouts = {
        "hour_bucket": (day, partition_by_hour(ts_col), bucket),
        "day_bucket": (day, bucket),
        "day": (day,),
    }
    return Table(
        store.path("live", name), schema, layouts[store.live_layout], (ts_col,)
    )


def _read_trades_in_batch_windows(
    table: Table, batch_df: DataFrame, window_ms: int
) -> DataFrame:
    """Read stored trades that share an instrument and ``window_ms`` window with ``batch_df``."""
    partitions = table.folders_touched_by(batch_df)
    existing_df = table.read(batch_df.sparkSession, partitions)
    if not partitions:
        return existing_df
    window_start = bucket_start("ts", window_ms).alias("slot")
    windows_df = batch_df.select("inst_id", window_start).distinct()
    min_start, max_start, n_windows = windows_df.agg(
        F.min("slot"), F.max("slot"), F.count("*")
    ).first()
    in_range_df = existing_df.filter(
        F.col("ts").between(min_start, max_start + window_ms - 1)
    ).select("*", window_start)
    return in_range_df.join(
        broadcast_if_small(windows_df, n_windows), ["inst_id", "slot"], "left_semi"
    ).drop("slot")
