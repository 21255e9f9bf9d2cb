"""Partition discovery tuning that avoids launching one Spark task per directory."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Per session: the number of active contexts and the setting to restore when the last one exits.
_blocks: dict[SparkSession, tuple[int, str]] = {}
_blocks_lock = threading.Lock()


@contextmanager
def listing_by_core(spark: SparkSession) -> Iterator[None]:
    """Limit partition discovery to one task per core for readers created within the block.

    By default each directory gets a task, whose startup costs far more than listing a few files.
    """
    with _blocks_lock:
        ref_count, original_value = _blocks.get(spark) or (
            0,
            spark.conf.get(_LISTING_PARALLELISM_SETTING),
        )
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING,
            min(int(original_value), spark.sparkContext.defaultParallelism),
        )
        _blocks[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _blocks_lock:
            ref_count, original_value = _blocks.pop(spark)
            if ref_count > 1:
                _blocks[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_LISTING_PARALLELISM_SETTING, original_value)
