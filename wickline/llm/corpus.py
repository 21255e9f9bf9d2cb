"""Corpus utilities for unique row keys, sampling and size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.support.scratch import materialize
from wickline.support.skew import broadcast_if_small

SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to a few slices, unless it is already configured.

    Each batch is held off-heap, twice by the executor and once by the Python worker, and neither
    releases that memory. The setting is never restored, which avoids races between concurrent jobs.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def add_row_keys(docs: DataFrame) -> DataFrame:
    """Return a unique ``key``, ``doc_id``, non-null ``text`` and the original ``row`` as a struct.

    Keys follow ``doc_id`` order, nulls last. If all IDs are unique and non-null, they are used as
    the keys; otherwise the rows are sorted, assigned surrogate keys and materialized.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        F.struct("*").alias("row"),
    )
    id_counts = rows.groupBy("doc_id").count()
    if id_counts.filter(F.col("doc_id").isNull() | (F.col("count") > 1)).isEmpty():
        return rows.withColumn("key", F.col("doc_id"))
    # The last sort column is a tiebreaker so range partitioning can split large duplicate groups.
    sorted_rows = materialize(
        rows.withColumn("key", F.monotonically_increasing_id()), "rows"
    ).orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"), "key")
    return materialize(
        sorted_rows.withColumn("key", F.monotonically_increasing_id()), "rows"
    )


def exclude_keys(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``add_row_keys`` output to ``excluded`` on ``key`` and restore the input schema."""
    return rows.join(
        broadcast_if_small(excluded.select("key")), "key", "left_anti"
    ).select("row.*")


def bounded_sample(rows: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Return a deterministic training sample of distinct texts within the row and byte limits.

    Texts are deduplicated and sampled in hash order, skipping any that would exceed the byte limit.
    Other columns take their maximum value across duplicates.
    """
    hashed = rows.withColumn("_draw", F.xxhash64("text"))
    sizes = hashed.groupBy("_draw").agg(F.max(F.octet_length("text")).alias("size"))
    sampled_hashes = []
    for text_hash, size in sizes.orderBy("_draw").limit(max_rows).collect():
        if size <= max_bytes:
            max_bytes -= size
            sampled_hashes.append(text_hash)
    sample_keys = rows.sparkSession.createDataFrame(
        pa.table({"_draw": pa.array(sampled_hashes, pa.int64())})
    )
    sample = hashed.join(F.broadcast(sample_keys), "_draw", "left_semi")
    agg_exprs = [F.max(name).alias(name) for name in rows.columns if name != "text"]
    return (
        sample.groupBy("text")
        .agg(F.count("*").alias("_copies"), *agg_exprs)
        .drop("_copies")
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``size`` bytes of text to limit task memory."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = flatten(batch["text"])
            cumulative_bytes = offsets[1:] + 32 * np.arange(batch.num_rows)
            boundaries = np.flatnonzero(np.diff(cumulative_bytes // size)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``n`` strings and their ``n + 1`` boundary offsets."""
    _, offsets, data = strings.buffers()
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[strings.offset : strings.offset + len(strings) + 1].astype(
        np.int64
    )
    data = np.frombuffer(data or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty sequence of NumPy arrays to an Arrow ListArray, one list per array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def cache_per_worker(
    spark: SparkSession, build: Callable[[Any], Any], source: Any
) -> Callable[[], Any]:
    """Return a getter that lazily computes and caches ``build(source)`` in each Python worker.

    ``source`` is broadcast, so it must be a fixed-size object such as a model or vocabulary.
    """
    broadcast_cache = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Any:
        if "built" not in broadcast_cache.value:
            broadcast_cache.value["built"] = build(broadcast_cache.value.pop("source"))
        return broadcast_cache.value["built"]

    return get_or_build
