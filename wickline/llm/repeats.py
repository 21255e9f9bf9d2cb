"""Exact substring deduplication across a corpus using suffix arrays.

A single suffix array over the whole corpus would have to be built on one machine. Instead, the
corpus is partitioned so that identical substrings land in the same shard. The *anchor* of a
substring is its minimizer: the smallest hash among its fixed-length n-grams. Identical substrings
therefore share an anchor. Consecutive substrings with the same anchor form a *passage*, and
passages are sharded by anchor.

The first stage shuffles only digests and discards passages whose anchor occurs once, since they
cannot contain a repeat. The rest are sent to shards, where induced sorting builds the suffix and
longest common prefix (LCP) arrays that alone determine what is removed. When a passage has many
copies, two are sorted and the rest reuse their result. Adjacent anchors in a text are co-located so
that their overlapping passages are sorted once. A skewed anchor with too many passages for one task
is split using longer anchors.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm import corpus, words
from wickline.llm.induced_sort import MEMORY_ROWS, SpillableArray, sorted_suffixes
from wickline.support.scratch import Workspace
from wickline.support.skew import broadcast_if_small, salted_join

SHARD_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 17
_REGION_BYTES = 4096
_MOST_STRINGS = 512
# Adjacent passages overlap about threefold, and a shard stores overlapping bytes only once.
_PASSAGES_PER_BYTE = 3
_CROWDED = -1
_SEPARATOR = 1
_SPANS = "key long, start long, end long"


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = SHARD_BYTES,
    memory: int = MEMORY_ROWS,
) -> DataFrame:
    """Remove repeats and return ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``length`` bytes that also
    occurs at another position, in the same document or another. All occurrences are removed, so a
    duplicate row loses all its text. Null texts and those shorter than ``length`` have no spans.
    Spans are maximal, sorted and half-open. ``shard_bytes`` is the target shard size, and
    ``memory`` is the number of suffixes held in memory before spilling to disk. Neither affects the
    result.
    """

    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(b"".join, _split_around_spans(texts, spans)), pa.binary())

    return _add_repeat_spans(
        corpus.add_row_keys(docs), length, shard_bytes, memory
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        remove_spans(F.col("text").cast("binary"), "spans").alias("kept"),
    )


def strip_repeats(
    docs: DataFrame, length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the documents with the spans found by ``remove_repeats`` removed from ``text``.

    A multi-byte character split by a span boundary is removed entirely. Documents whose text is
    fully covered by spans are dropped, and those without spans are unchanged.
    """

    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        decoded = (
            (p.decode(errors="ignore") for p in parts)
            for parts in _split_around_spans(texts, spans)
        )
        return pa.array(map("".join, decoded), pa.string())

    with_spans = _add_repeat_spans(
        corpus.add_row_keys(docs), length, shard_bytes, MEMORY_ROWS
    )
    is_unchanged = F.size("spans") == 0
    text = F.when(is_unchanged, F.col("row.text")).otherwise(
        remove_spans(F.col("text").cast("binary"), "spans")
    )
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    retained = with_spans.filter(is_unchanged | (n_removed < F.octet_length("text")))
    return retained.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


class _SearchConfig(NamedTuple):
    length: int
    anchor_bytes: int
    shard_bytes: int
    memory: int


def _add_repeat_spans(
    rows: DataFrame, length: int, shard_bytes: int, memory: int
) -> DataFrame:
    """Add a ``spans`` column of repeated byte ranges to the output of ``corpus.add_row_keys``."""
    if length < 8:
        raise ValueError("length must be 8 bytes or more")
    texts = rows.select("key", F.col("text").cast("binary").alias("text"))
    config = _SearchConfig(length, max(length // 3, 8), shard_bytes, memory)
    with Workspace(rows.sparkSession, "repeats") as workspace:
        spans = workspace.keep(_merged(_find_repeat_spans(workspace, texts, config)))
    spans = broadcast_if_small(spans, spans.agg(F.sum(F.size("spans"))).first()[0] or 0)
    return rows.join(spans, "key", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield the segments of each text that lie outside its spans."""
    for text, text_spans in zip(texts, spans.to_pylist()):
        data = text.as_py()
        bounds = [
            0,
            *(bound for span in text_spans for bound in span.values()),
            len(data),
        ]
        yield [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per document."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    runs = flagged.withColumn("run", F.count_if("opens").over(window)).groupBy(
        "key", "run"
    )
    runs = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return runs.groupBy("key").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def _find_repeat_spans(
    workspace: Workspace, texts: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Return ``(key, start, end)`` spans that cover all repeated substrings in ``texts``."""
    with Workspace(texts.sparkSession, "passages") as staging:
        passages = staging.save(_passages(texts, config))
        anchors = passages.groupBy("anchor").agg(F.sum("n_anchors").alias("count"))
        anchors = staging.save(anchors.filter("count > 1"))
        candidates = workspace.save(
            salted_join(passages, anchors, ["anchor"], sizes=anchors).drop("count")
        )

    # Use the first and last copies as representatives. If they share a document, all copies do.
    is_same_doc = F.min("key") == F.max("key")
    variants = candidates.groupBy("anchor", "digest").agg(
        F.count("*").alias("count"),
        F.min("key").alias("key"),
        F.when(is_same_doc, F.min("start"))
        .otherwise(F.min_by("start", "key"))
        .alias("start"),
        F.max("key").alias("last_key"),
        F.when(is_same_doc, F.max("start"))
        .otherwise(F.max_by("start", "key"))
        .alias("last_start"),
        F.first(F.col("end") - F.col("start")).alias("size"),
    )
    variants = workspace.save(variants)
    anchor_stats = variants.groupBy("anchor").agg(
        F.count("*").alias("count"),
        F.sum(F.col("size") * F.least("count", F.lit(2))).alias("n_bytes"),
        F.xxhash64(
            F.min("key"), F.floor(F.min_by("start", "key") / _REGION_BYTES)
        ).alias("region"),
    )
    anchor_stats = workspace.save(anchor_stats)
    total_bytes, max_bytes = anchor_stats.agg(
        F.sum("n_bytes"), F.max("n_bytes")
    ).first()
    if not total_bytes:
        return candidates.select("key", "start", "end").limit(0)

    # A region has dozens of anchors, so only small anchor groups can be co-located by region.
    n_shards = math.ceil(total_bytes / _PASSAGES_PER_BYTE / config.shard_bytes)
    region_key = F.when(F.col("n_bytes") <= config.shard_bytes // 64, F.col("region"))
    shard = F.pmod(F.coalesce(region_key, "anchor"), F.lit(n_shards)).cast("int")
    has_skew = max_bytes > config.shard_bytes and config.anchor_bytes < config.length
    if has_skew:
        shard = F.when(F.col("n_bytes") > config.shard_bytes, _CROWDED).otherwise(shard)
    shards = anchor_stats.select("anchor", shard.alias("shard"))
    sharded = salted_join(
        variants.drop("digest"), shards, ["anchor"], sizes=anchor_stats
    )
    last_copy = F.struct(
        F.col("last_key").alias("key"), F.col("last_start").alias("start")
    )
    representatives = F.inline(
        F.array_distinct(F.array(F.struct("key", "start"), last_copy))
    )
    shard_texts = workspace.save(
        _add_passage_text(
            texts, workspace.save(sharded.select("shard", "size", representatives))
        )
    )

    is_skewed = F.col("shard") == _CROWDED
    spans = _sorted_repeats(shard_texts.filter(~is_skewed), n_shards, config)
    if has_skew:
        spans = spans.union(
            _find_skewed_repeats(workspace, shard_texts.filter(is_skewed), config)
        )
    spans = workspace.save(spans)
    repeated = workspace.save(
        _filter_covered_variants(variants.filter("count > 2"), spans)
    )
    copies = salted_join(candidates, repeated, ["anchor", "digest"], sizes=repeated)
    return spans.union(copies.select("key", "start", "end"))


def _filter_covered_variants(variants: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the variants whose first copy is covered by the spans found by suffix sorting."""

    def get_region(offset_col: str) -> Column:
        return F.floor(F.col(offset_col) / _REGION_BYTES)

    regions = F.explode(F.sequence(get_region("span.start"), get_region("span.end")))
    merged_spans = _merged(spans).select("key", F.explode("spans").alias("span"))
    joined = variants.withColumn("region", get_region("start")).join(
        merged_spans.withColumn("region", regions), ["key", "region"]
    )
    covered = joined.filter("span.start <= start AND start + size <= span.end")
    return covered.select("anchor", "digest", "count")


def _find_skewed_repeats(
    workspace: Workspace, passages: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Find repeats in passages whose anchor group exceeds the shard size, such as boilerplate.

    The passages are resharded with full-length anchors to distribute them evenly, then sorted.
    """
    with_ids = workspace.save(
        passages.withColumn("number", F.monotonically_increasing_id())
    )
    texts = with_ids.select(F.col("number").alias("key"), "text")
    relative_spans = _find_repeat_spans(
        workspace, texts, config._replace(anchor_bytes=config.length)
    )
    doc_offsets = with_ids.select("number", "key", F.col("start").alias("origin"))
    return (
        relative_spans.withColumnRenamed("key", "number")
        .join(doc_offsets, "number")
        .select(
            "key",
            *(
                (F.col("origin") + F.col(bound)).alias(bound)
                for bound in ("start", "end")
            ),
        )
    )


def _passages(texts: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return the ``anchor``, ``digest`` and location of each passage, without its text.

    ``n_anchors`` exceeds 1 if the anchor recurs within the passage, which may then contain an
    internal repeat.
    """

    def iter_chunk_groups(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[list[tuple[int, int, bytes]]]:
        """Yield groups of ``(key, offset, bytes)`` chunks sized to fit the CPU cache."""
        group, size = [], 0
        for batch in corpus.slice_batches(batches):
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                for offset in range(0, len(text) - config.length + 1, _CHUNK_BYTES):
                    group.append(
                        (
                            key,
                            offset,
                            text[offset : offset + _CHUNK_BYTES + config.length - 1],
                        )
                    )
                    size += len(group[-1][2])
                    if size >= _CHUNK_BYTES:
                        yield group
                        group, size = [], 0
        if group:
            yield group

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in iter_chunk_groups(batches):
            keys, doc_offsets, chunks = zip(*group)
            data, offsets = b"".join(chunks), np.cumsum([0, *map(len, chunks)])
            anchors, anchor_starts = _compute_minimizers(
                np.frombuffer(data, np.uint8), config
            )
            chunk_idx, starts, ends = _split_into_passages(
                anchors, offsets, config.length
            )
            n_extra_anchors = anchor_starts.searchsorted(
                ends - config.length
            ) - anchor_starts.searchsorted(starts)
            digests = [
                xxhash.xxh3_64_intdigest(data[a:b])
                for a, b in zip(starts.tolist(), ends.tolist())
            ]
            shift = (np.array(doc_offsets) - offsets[:-1])[chunk_idx]
            yield pa.record_batch(
                {
                    "anchor": words.splitmix64_finalize(anchors[starts]).view(np.int64),
                    "digest": np.array(digests, np.uint64).view(np.int64),
                    "n_anchors": 1 + n_extra_anchors,
                    "key": np.array(keys, np.int64)[chunk_idx],
                    "start": starts + shift,
                    "end": ends + shift,
                }
            )

    return texts.mapInArrow(
        extract_passages, f"anchor long, digest long, n_anchors long, {_SPANS}"
    )


def _compute_minimizers(
    data: np.ndarray, config: _SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each substring's anchor and the offsets of substrings that start with their anchor.

    Both the hashes and the sliding minima are computed by repeatedly doubling the window width.
    """
    hashes = words.splitmix64_finalize(words.sliding_uint64_windows(data))
    width = 8
    while width < config.anchor_bytes:
        step = min(width, config.anchor_bytes - width)
        multiplier = np.uint64(xxhash.xxh3_64_intdigest(bytes(width)) | 1)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        width = width + step
    minima = hashes
    width = 1
    n_candidates = config.length - config.anchor_bytes + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    n_substrings = len(data) - config.length + 1
    return minima[:n_substrings], np.flatnonzero(
        minima[:n_substrings] == hashes[:n_substrings]
    )


def _split_into_passages(
    anchors: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return each passage's chunk index, start and end. Long runs of one anchor are split."""
    chunk_starts = offsets[:-1]
    chunk_stops = offsets[1:] - length + 1
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    bounds = np.unique(np.concatenate([chunk_starts, anchor_changes, chunk_stops]))
    counts = -(-np.diff(bounds) // _MOST_STRINGS)
    starts = (
        np.repeat(bounds[:-1], counts) + words.concat_ranges(counts) * _MOST_STRINGS
    )
    ends = np.append(starts[1:], bounds[-1]) + length - 1
    chunk_idx = chunk_starts.searchsorted(starts, "right") - 1
    in_bounds = starts < chunk_stops[chunk_idx]
    return chunk_idx[in_bounds], starts[in_bounds], ends[in_bounds]


def _add_passage_text(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Fetch the ``text`` of each passage, merging passages that overlap within a shard.

    Merging ensures that no shard holds the same document position twice. Each document is read
    once for all of its passages.
    """

    def extract_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.slice_batches(batches):
            data, offsets = corpus.flatten(batch["text"])
            doc_idx = np.repeat(
                np.arange(batch.num_rows), batch["wanted"].value_lengths()
            )
            shard, start, size = (
                field.to_numpy() for field in batch["wanted"].flatten().flatten()
            )
            data_starts = offsets[doc_idx] + start
            run_starts = np.ones(len(doc_idx), bool)
            run_starts[1:] = (
                (np.diff(doc_idx) != 0)
                | (np.diff(shard) != 0)
                | (np.diff(start) >= size[:-1])
            )
            run_starts = np.flatnonzero(run_starts)
            bounds = zip(
                data_starts[run_starts].tolist(),
                np.maximum.reduceat(data_starts + size, run_starts).tolist(),
            )
            yield pa.record_batch(
                {
                    "shard": shard[run_starts],
                    "key": batch["key"].take(doc_idx[run_starts]),
                    "start": start[run_starts],
                    "text": [data[lo:hi].tobytes() for lo, hi in bounds],
                }
            )

    ranges = F.sort_array(F.collect_list(F.struct("shard", "start", "size")))
    ranges_by_doc = passages.groupBy("key").agg(ranges.alias("wanted"))
    matched_docs = texts.join(
        broadcast_if_small(passages.select("key").distinct()), "key", "left_semi"
    )
    return matched_docs.join(ranges_by_doc, "key").mapInArrow(
        extract_text, "shard int, key long, start long, text binary"
    )


def _sorted_repeats(
    passages: DataFrame, n_shards: int, config: _SearchConfig
) -> DataFrame:
    """Find the repeated spans within each shard of passages by suffix sorting."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = SpillableArray(np.uint16, 8 * config.memory)
        locations = SpillableArray(np.int64, config.memory, (3,))
        for batch in corpus.slice_batches(batches):
            data, offsets = corpus.flatten(batch["text"])
            shard_offsets = text.size + offsets[:-1] + np.arange(batch.num_rows)
            locations.append(
                np.column_stack([shard_offsets, batch["key"], batch["start"]])
            )
            text.append(np.insert(data.astype(np.uint16) + 2, offsets[1:], _SEPARATOR))
        text.append(np.zeros(1))
        yield from _find_shard_repeats(
            text.finish(), locations.finish(), config.length, config.memory
        )

    return (
        passages.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, _SPANS)
    )


def _find_shard_repeats(
    text: np.ndarray, locations: np.ndarray, length: int, memory: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans covering the ``length``-symbol prefixes shared by adjacent suffix array entries.

    Each row of ``locations`` holds a passage's offset in ``text``, its document key and its offset
    in that document.
    """
    is_repeat = SpillableArray(np.bool_, 8 * memory)
    for i in range(0, len(text), memory):
        is_repeat.append(np.zeros(min(memory, len(text) - i), bool))
    is_repeat = is_repeat.finish()
    prev_position = len(text) - 1
    for positions, lcp in sorted_suffixes(text, length, memory):
        matches = np.flatnonzero(lcp >= length)
        is_repeat[positions[matches]] = is_repeat[
            np.append(prev_position, positions)[matches]
        ] = True
        prev_position = positions[-1]

    batch_size = memory // length + 1
    for i in range(0, len(locations), batch_size):
        shard_offsets, keys, doc_offsets = locations[i : i + batch_size].T
        stop = (
            locations[i + batch_size, 0]
            if i + batch_size < len(locations)
            else len(text) - 1
        )
        starts = np.flatnonzero(is_repeat[shard_offsets[0] : stop]) + shard_offsets[0]
        passage_idx = shard_offsets.searchsorted(starts, "right") - 1
        in_bounds = starts + length < np.append(shard_offsets[1:], stop)[passage_idx]
        starts = starts[in_bounds]
        passage_idx = passage_idx[in_bounds]
        is_run_start = np.diff(starts, prepend=-2) > 1
        is_run_end = np.diff(starts, append=stop + 1) > 1
        shift = (doc_offsets - shard_offsets)[passage_idx[is_run_start]]
        yield pa.record_batch(
            {
                "key": keys[passage_idx[is_run_start]],
                "start": starts[is_run_start] + shift,
                "end": starts[is_run_end] + length + shift,
            }
        )
