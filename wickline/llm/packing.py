"""Pack documents into training sequences using hierarchical best-fit bin packing.

Groups of pieces (document chunks) are packed in parallel with best-fit decreasing. Nearly full bins
are final. The rest become the items of the next level, where bins from different groups are
shuffled together and packed again, until no two of them can be merged.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm import corpus, tokens, words
from wickline.support.scratch import Workspace, materialize

GROUP_ITEMS = 100_000


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Split documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text yields
    only that id. A document longer than ``capacity`` is split into pieces of that length, of which
    only the first may be shorter. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    get_encoder = tokens.encoder(docs.sparkSession, tokenizer_path, end_id)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.slice_batches(batches):
            ids, bounds = get_encoder().encode(batch["text"])
            counts = -(-np.diff(bounds) // capacity)
            doc_idx = np.repeat(np.arange(len(counts)), counts)
            piece_idx = words.concat_ranges(counts)
            offsets = np.append(
                0, bounds[doc_idx + 1] - (counts[doc_idx] - 1 - piece_idx) * capacity
            )
            buffers = [
                None,
                pa.py_buffer(4 * offsets.astype(np.int32)),
                pa.py_buffer(ids.astype("<u4")),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": offsets[:-1] - bounds[doc_idx],
                    "length": np.diff(offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers),
                }
            )

    return tokens.with_valid_text(corpus.select_texts(docs)).mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    full_share: float = 0.995,
    group_items: int = GROUP_ITEMS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Each row needs a ``length`` from 1 to ``capacity``; any other value fails the job. Duplicate
    rows are packed separately, and existing ``sequence_id`` and ``offset`` columns are replaced. A
    bin is final once its fill ratio reaches ``full_share``. A task packs about ``group_items``
    items at a time. Ties between pieces go to the one read first, and ties between bins to the one
    filled last, so the assignments, unlike the pieces, depend on how the input is partitioned.
    """
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    rows = materialize(
        rows.withColumn("item", F.monotonically_increasing_id()), "pieces"
    )
    length = F.col("row.length").cast("long")
    size = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(F.lit(f"a piece's length must be from 1 to {capacity}"))
    )
    with Workspace(pieces.sparkSession, "packing") as workspace:
        items = rows.select("item", size.alias("size"))
        assignments = _pack_recursively(
            workspace, items, rows.count(), capacity, full_share * capacity, group_items
        )
        assignments = workspace.keep(assignments)
    return rows.join(assignments, "item").select(
        "row.*", F.col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Pack items in the given order, returning each item's bin and offset and each bin's fill.

    A bin's id is the index of its first item.
    """
    bins, offsets, fills = [], [], [0] * len(sizes)
    free_sizes: list[int] = []
    bins_by_free_size = defaultdict(list)
    for item, size in enumerate(sizes):
        bin_id = item
        if (i := bisect_left(free_sizes, size)) < len(free_sizes):
            bin_id = bins_by_free_size[free_sizes[i]].pop()
            if not bins_by_free_size[free_sizes[i]]:
                del free_sizes[i]
        bins.append(bin_id)
        offsets.append(fills[bin_id])
        fills[bin_id] += size
        if free_size := capacity - fills[bin_id]:
            if not bins_by_free_size[free_size]:
                insort(free_sizes, free_size)
            bins_by_free_size[free_size].append(bin_id)
    return bins, offsets, fills


def _pack_recursively(
    workspace: Workspace,
    items: DataFrame,
    n_items: int,
    capacity: int,
    fill_threshold: float,
    group_items: int,
    level: int = 0,
) -> DataFrame:
    """Return the final ``bin`` and ``offset`` of each ``item``, repacking underfull bins."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        bins, offsets, fills = best_fit(group["size"].to_pylist(), capacity)
        ids = group["item"]
        return pa.table(
            {"item": ids, "bin": ids.take(bins), "offset": offsets, "fill": fills}
        )

    n_groups = max(math.ceil(n_items / group_items), 1)
    group_id = F.pmod(F.xxhash64("item", F.lit(level)), F.lit(n_groups))
    groups = (
        items.withColumn("group", group_id)
        .repartition(n_groups, "group")
        .groupBy("group")
    )
    assignments = workspace.save(
        groups.applyInArrow(pack_group, "item long, bin long, offset long, fill long")
    )

    underfull = assignments.filter(
        (F.col("fill") > 0) & (F.col("fill") < fill_threshold)
    )
    smallest = [] if n_groups == 1 else underfull.select("fill").orderBy("fill").take(2)
    if len(smallest) < 2 or smallest[0].fill + smallest[1].fill > capacity:
        return assignments.drop("fill")
    # A bin that cannot fit the smallest other bin is final, so every level has bins to merge.
    mergeable = underfull.filter(F.col("fill") + smallest[0].fill <= capacity)
    residual = mergeable.select("item", F.col("fill").alias("size"))
    repacked = _pack_recursively(
        workspace,
        residual,
        residual.count(),
        capacity,
        fill_threshold,
        group_items,
        level + 1,
    )
    repacked = repacked.toDF("bin", "outer", "shift")
    return assignments.join(repacked, "bin", "left").select(
        "item",
        F.coalesce("outer", "bin").alias("bin"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
