"""Compaction of small raw candle files into fewer, larger files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.plans.store import LIVE_SUFFIX, Store
from wickline.sources.candle_feed import CANDLE_FEED
from wickline.sources.tables import Table
from wickline.support import files

log = logging.getLogger(__name__)


class CompactionMismatchError(RuntimeError):
    """The compacted table does not match its source and was not activated."""


def compute_fingerprint(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum of all rows, including duplicates."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = F.xxhash64(*df.columns, *(F.col(name).isNull() for name in df.columns))
    return tuple(df.agg(F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))).first())


def compact_candles(store: Store, bar: str, layout: str = "month") -> Table:
    """Rewrite one bar size's raw candles into coarser partitions, then verify and activate the copy.

    The copy is written to a new directory and activated by creating a single marker file. Until
    then readers and writers use the old table, which is left in place for its owner to delete.
    """
    spark = store.spark
    source = store.raw_candles(bar)
    source.finish_interrupted(spark)
    generations_dir = store.compacted_candles(bar)
    generation_ids = [
        int(name.partition("-")[0])
        for name in files.list_child_names(spark, generations_dir)
        if name[0].isdigit()
    ]
    path = files.join(
        generations_dir, f"{max(generation_ids, default=0) + 1:06d}-{layout}"
    )
    candles = source.read(spark)
    compacted = store.table_of(CANDLE_FEED, path, layout).sized_for(
        candles, store.sizing
    )

    compacted.overwrite(candles)
    # Re-list the source files so that data ingested during compaction prevents activation.
    source_df = source.read(spark)
    compacted_df = compacted.read(spark)
    if compute_fingerprint(source_df) != compute_fingerprint(compacted_df):
        raise CompactionMismatchError(f"{compacted.path} differs from {source.path}")
    files.touch(spark, path + LIVE_SUFFIX)
    log.info("%s replaces %s", compacted.path, source.path)
    return compacted
