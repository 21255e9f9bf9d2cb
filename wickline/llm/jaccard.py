"""Exact Jaccard similarity self-join on word n-grams (shingles), using vertical partitioning.

Shingles are ordered globally, rarest first, and pivots split that order into fragments of equal
total frequency. Each document's shingle set therefore has one segment per fragment. Overlaps are
counted per fragment, by tasks that never see a full set, and then summed per pair. See Rong et al.,
"Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (ICDE 2017).

Only candidate pairs that can still reach the threshold are verified. Their prefixes must share a
shingle that also lies in the shorter index prefix of one of them, and they must pass length,
positional and bitmap filters. The filters produce no false negatives, and pages that share only a
template are never compared. Pairs that are already connected are skipped, so a cluster of
near-duplicates costs one comparison per member.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import corpus, words
from wickline.operators.components import connected_components
from wickline.support.scratch import Workspace
from wickline.support.skew import (
    broadcast_if_small,
    max_group_rows,
    salted_join,
    shuffle_partitions,
    spread,
)

_CELL_BITS = 22
_REST_BITS = 63 - _CELL_BITS
_SECTIONS = 64
_PIVOT_STEP = 1024
_BITMAP_LONGS = 8
_PROBE_GROWTH = 256


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, n_fragments: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set holds its
    distinct shingles of ``width`` words, or its whole word sequence if that is shorter. Two
    documents are connected if their Jaccard similarity is at least ``threshold``, and
    ``component_id`` is the smallest id in the connected component. Null or blank text has an empty
    set and forms a singleton component. Shingles are compared by 63-bit hashes.
    """
    members = _assign_components(
        corpus.add_row_keys(docs), width, threshold, n_fragments
    )
    roots = members.filter("key = root").select(
        "root", F.col("doc_id").alias("component_id")
    )
    return salted_join(members, roots, ["root"]).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, n_fragments: int = 8
) -> DataFrame:
    """Keep only the row with the smallest id in each component of ``jaccard_components``."""
    rows = corpus.add_row_keys(docs)
    return corpus.exclude_keys(
        rows,
        _assign_components(rows, width, threshold, n_fragments).filter("key != root"),
    )


@dataclass(frozen=True)
class _ShingleOrder:
    """The global shingle order and the pivots that partition it into fragments."""

    width: int
    cell_ranks: Broadcast
    pivots: np.ndarray

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as ascending sort keys in the global order."""
        ranks, shingle_sets = self.cell_ranks.value, []
        for hashes in _hash_text_shingles(texts, self.width):
            hashes = (hashes >> np.uint64(1)).view(np.int64)
            rank = ranks[hashes >> _REST_BITS].astype(np.int64)
            sort_keys = np.sort(rank << _REST_BITS | hashes & (1 << _REST_BITS) - 1)
            shingle_sets.append(
                np.delete(sort_keys, np.flatnonzero(sort_keys[1:] == sort_keys[:-1]))
            )
        return shingle_sets


def _assign_components(
    rows: DataFrame, width: int, threshold: float, n_fragments: int
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, set ``size`` and ``root`` (its component's min key)."""
    if not 0 < threshold <= 1 or width < 1 or n_fragments < 1:
        raise ValueError(
            "width and fragments must be positive, and threshold within (0, 1]"
        )
    least = Fraction(threshold).limit_denominator(10_000)
    with Workspace(rows.sparkSession, "jaccard") as workspace:
        order = _build_frequency_order(rows, width, n_fragments)
        signatures = workspace.save(_build_set_signatures(rows, order, least))

        # Deduplicate identical shingle sets into a single graph node.
        non_empty = signatures.filter("size > 0")
        by_digest = non_empty.groupBy("digest")
        nodes = workspace.save(
            by_digest.agg(F.min("key").alias("node"), F.count("*").alias("count"))
        )
        canonical_keys = nodes.select(F.col("node").alias("key"))
        duplicate_keys = workspace.save(
            non_empty.select("key").join(canonical_keys, "key", "left_anti")
        )
        deduplicated = non_empty.join(
            broadcast_if_small(duplicate_keys), "key", "left_anti"
        )
        components = _find_similar_components(
            workspace, rows, deduplicated, order, least
        )

        roots = nodes.join(components, "node", "left").select(
            "digest", F.coalesce("root", "node").alias("root")
        )
        members = salted_join(
            non_empty.select("digest", "key", "doc_id", "size"),
            roots,
            ["digest"],
            sizes=nodes,
        )
        empty = signatures.filter("size = 0").select(
            "key", "doc_id", "size", F.col("key").alias("root")
        )
        return workspace.keep(members.drop("digest").unionByName(empty))


def _hash_text_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    data, offsets = corpus.flatten(texts)
    word_spans = words.find_words(words.NON_WHITESPACE[data], offsets)
    hashes = words.hash_spans(
        words.ASCII_LOWER[data], word_spans.starts, word_spans.ends
    )
    return words.hash_shingles(hashes, word_spans.first, width)


def _build_frequency_order(
    rows: DataFrame, width: int, n_fragments: int
) -> _ShingleOrder:
    """Count shingles in a fixed number of hash buckets and rank the buckets by frequency.

    Any order yields the same matches. This one keeps boilerplate out of the prefixes, and its size
    does not grow with the corpus.
    """

    def to_batches(sections: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for section, counts in sections.items():
            yield pa.record_batch({"section": [section], "counts": [counts.tobytes()]})

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(1 << _CELL_BITS, np.float32)
        for batch in corpus.slice_batches(batches):
            hashes = np.concatenate(_hash_text_shingles(batch["text"], width))
            np.add.at(
                histogram,
                (hashes >> np.uint64(_REST_BITS + 1)).view(np.int64),
                np.float32(1),
            )
        if histogram.any():
            yield from to_batches(dict(enumerate(histogram.reshape(_SECTIONS, -1))))

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for section, counts in zip(batch["section"].to_pylist(), batch["counts"]):
                sums[section] = sums.get(section, 0) + np.frombuffer(
                    counts.as_buffer(), np.float32
                )
        yield from to_batches(sums)

    schema = "section long, counts binary"
    partial_counts = rows.select("text").mapInArrow(count_shingles, schema)
    if (
        n_branches := shuffle_partitions(rows.sparkSession) // _SECTIONS
    ) > _SECTIONS // 8:
        salted_counts = partial_counts.withColumn(
            "branch", F.spark_partition_id() % n_branches
        )
        partial_counts = spread(salted_counts, "section", "branch").mapInArrow(
            merge_counts, schema
        )
    histogram = np.zeros((_SECTIONS, (1 << _CELL_BITS) // _SECTIONS), np.float32)
    for section, counts in (
        partial_counts.repartition("section").mapInArrow(merge_counts, schema).collect()
    ):
        histogram[section] = np.frombuffer(counts, np.float32)

    histogram, ranks = histogram.ravel(), np.empty(histogram.size, np.int32)
    ranks[np.argsort(histogram, kind="stable")] = np.arange(
        histogram.size, dtype=np.int32
    )
    histogram.sort()
    cumulative = (
        histogram.reshape(-1, _PIVOT_STEP).sum(axis=1, dtype=np.float64).cumsum()
    )
    pivots = _PIVOT_STEP * cumulative.searchsorted(
        cumulative[-1] * np.arange(1, n_fragments) / n_fragments
    )
    return _ShingleOrder(
        width, rows.sparkSession.sparkContext.broadcast(ranks), pivots << _REST_BITS
    )


def _build_set_signatures(
    rows: DataFrame, order: _ShingleOrder, least: Fraction
) -> DataFrame:
    """Compute the size, digest, prefix and two bitmaps of each shingle set.

    Each bit is the parity of the set's shingle count in one hash bucket, so the Hamming distance
    between bitmaps is a lower bound on the size of the sets' symmetric difference. ``bitmap`` is
    small enough to shuffle with every prefix shingle. ``fine_bitmap`` has at least one bit per
    shingle, so it stays selective for large sets.
    """

    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        min_overlap = -(-len(shingles) * least.numerator // least.denominator)
        return shingles[: len(shingles) - min_overlap + 1]

    def build_bitmap(shingles: np.ndarray, n_bits: int) -> np.ndarray:
        return np.packbits(
            np.bincount(shingles & n_bits - 1, minlength=n_bits) & 1
        ).view(np.int64)

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in corpus.slice_batches(batches):
            shingle_sets = order.sets(batch["text"])
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "doc_id": batch["doc_id"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "bitmap": corpus.to_list_array(
                        [build_bitmap(s, 64 * _BITMAP_LONGS) for s in shingle_sets]
                    ),
                    "fine_bitmap": [
                        build_bitmap(s, 64 << (len(s) // 64).bit_length()).tobytes()
                        for s in shingle_sets
                    ],
                    "prefix": corpus.to_list_array(
                        [get_prefix(shingles) for shingles in shingle_sets]
                    ),
                }
            )

    return rows.select("key", "doc_id", "text").mapInArrow(
        compute_signatures,
        "key long, doc_id long, size long, digest binary, bitmap array<long>, fine_bitmap binary, "
        "prefix array<long>",
    )


def _find_similar_components(
    workspace: Workspace,
    rows: DataFrame,
    signatures: DataFrame,
    order: _ShingleOrder,
    least: Fraction,
) -> DataFrame:
    """Cluster the distinct ``signatures`` and return ``(node, root)`` for each non-root node.

    Each prefix shingle has a posting list of the sets that contain it. In each pass, some sets in
    a list act as probes: they are compared with all of the list's sets in other components, then
    removed from it. The first pass probes with only the list's head, and later passes with a
    growing sample of the sets outside the head's component. A list becomes inactive once all its
    sets are in one component, so no pair that could merge two components is missed.

    A posting is *early* (in the index prefix) if it could be the first overlap with a set at least
    as large. Every matching pair has one, so a list without early postings is also inactive. If a
    list has few early postings, only those are used as probes.
    """
    postings = signatures.select(
        "key", "size", F.posexplode("prefix").alias("place", "gram")
    )
    in_index_prefix = _meets_threshold(
        F.col("size") - F.col("place"), 2 * F.col("size"), least
    )
    postings = postings.withColumns(
        {"is_early": in_index_prefix, "component": F.col("key")}
    ).drop("size")
    set_metadata = signatures.select("key", "size", "bitmap")
    components = signatures.select(
        F.col("key").alias("node"), F.col("key").alias("root")
    ).limit(0)
    n_probes = 1
    while not (
        active_lists := workspace.save(_get_active_posting_lists(postings))
    ).isEmpty():
        if n_probes == 1:
            is_probe = F.col("component") == F.col("head")
        else:
            is_sampled = F.pmod(F.xxhash64("key"), F.col("count")) < n_probes
            is_probe = is_sampled & (F.col("component") != F.col("head"))
        is_probe = F.when(F.col("n_early") <= n_probes, F.col("is_early")).otherwise(
            is_probe
        )
        active_postings = salted_join(
            postings, active_lists, ["gram"], sizes=active_lists
        )
        postings = workspace.save(
            active_postings.withColumn("probes", is_probe).drop(
                "head", "count", "n_early"
            )
        )

        pairs = workspace.save(
            _candidates(postings.join(set_metadata, "key"), active_lists, least)
        )
        if not pairs.isEmpty():
            pairs = workspace.save(_filter_by_bitmap(pairs, signatures, least))
        if not pairs.isEmpty():
            overlaps = _compute_overlaps(workspace, rows, pairs, order)
            matches = overlaps.filter(
                _meets_threshold(F.col("overlap"), F.col("sizes"), least)
            )
            edges = matches.select(
                F.greatest("component", "probe_component").alias("node"),
                F.least("component", "probe_component").alias("root"),
            )
            components = connected_components(workspace.save(components.union(edges)))

        labels = components.withColumnRenamed("node", "key")
        postings = postings.filter(~F.col("probes")).join(labels, "key", "left")
        postings = postings.select(
            "key",
            "place",
            "gram",
            "is_early",
            F.coalesce("root", "key").alias("component"),
        )
        n_probes *= _PROBE_GROWTH
    return components


def _get_active_posting_lists(postings: DataFrame) -> DataFrame:
    """Return the length, early posting count and head component of each active posting list.

    The head is the set with the fewest rarer shingles, which makes it the most representative
    member of a near-duplicate cluster.
    """
    precedence = F.shiftleft(F.col("place").cast("long"), 32) + F.hash("key")
    list_stats = postings.groupBy("gram").agg(
        F.count("*").alias("count"),
        F.count_if("is_early").alias("n_early"),
        F.min_by("component", precedence).alias("head"),
        (F.min("component") != F.max("component")).alias("is_open"),
    )
    return list_stats.filter("is_open AND n_early > 0").drop("is_open")


def _meets_threshold(overlap: Column, sizes: Column, least: Fraction) -> Column:
    """Check for Jaccard similarity >= ``least``, given two sets' overlap and summed sizes."""
    return overlap * least.denominator >= (sizes - overlap) * least.numerator


def _candidates(
    postings: DataFrame, active_lists: DataFrame, least: Fraction
) -> DataFrame:
    """Pair each probe with the other sets in its posting list, pruning by overlap upper bounds."""
    probe_cols = ["key", "component", "size", "place", "bitmap"]
    probes = postings.filter("probes").select(
        "gram", *(F.col(c).alias(f"probe_{c}") for c in probe_cols)
    )
    joined = salted_join(
        postings,
        probes,
        ["gram"],
        sizes=active_lists,
        limit=_get_skew_threshold(postings),
    )

    sizes = F.col("size") + F.col("probe_size")
    position_bound = F.least(
        F.col("size") - F.col("place"), F.col("probe_size") - F.col("probe_place")
    )
    hamming = sum(
        F.bit_count(F.col("bitmap")[i].bitwiseXOR(F.col("probe_bitmap")[i]))
        for i in range(_BITMAP_LONGS)
    )
    return (
        joined.filter(F.col("component") != F.col("probe_component"))
        .filter(~F.col("probes") | (F.col("key") < F.col("probe_key")))
        .filter(
            _meets_threshold(position_bound, sizes, least)
            & _meets_threshold((sizes - hamming) / 2, sizes, least)
        )
        .select(
            "key", "probe_key", "component", "probe_component", sizes.alias("sizes")
        )
        .distinct()
    )


def _filter_by_bitmap(
    pairs: DataFrame, signatures: DataFrame, least: Fraction
) -> DataFrame:
    """Keep the pairs whose overlap upper bound from ``fine_bitmap`` meets the threshold."""

    def hamming_distance(*bitmaps: bytes) -> int:
        """Count differing bits. A longer bitmap XOR-folds exactly onto a shorter one's buckets."""
        size, parity = min(map(len, bitmaps)), 0
        for bitmap in bitmaps:
            for offset in range(0, len(bitmap), size):
                parity ^= int.from_bytes(bitmap[offset : offset + size], "little")
        return parity.bit_count()

    @F.arrow_udf("long")
    def hamming_distance_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(hamming_distance, left.to_pylist(), right.to_pylist()), pa.int64()
        )

    bitmaps = signatures.select("key", "fine_bitmap")
    joined = pairs
    for key_col in ("key", "probe_key"):
        sizes = pairs.groupBy(key_col).count()
        joined = salted_join(
            joined,
            bitmaps.toDF(key_col, f"{key_col}_bits"),
            [key_col],
            sizes=sizes,
            limit=_get_skew_threshold(pairs),
        )
    max_overlap = (
        F.col("sizes") - hamming_distance_udf("key_bits", "probe_key_bits")
    ) / 2
    filtered = joined.withColumn("most", max_overlap).filter(
        _meets_threshold(F.col("most"), F.col("sizes"), least)
    )
    return filtered.select(*pairs.columns)


def _get_skew_threshold(rows: DataFrame) -> int:
    """Return the max rows per key in a task, for rows that carry a set or join many probes."""
    return max(max_group_rows(rows.sparkSession) // _PROBE_GROWTH, 1)


def _compute_overlaps(
    workspace: Workspace, rows: DataFrame, pairs: DataFrame, order: _ShingleOrder
) -> DataFrame:
    """Add an ``overlap`` column to ``pairs`` by summing the per-fragment intersection sizes."""

    def split_into_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_fragments = len(order.pivots) + 1
        for batch in corpus.slice_batches(batches):
            shingle_sets = order.sets(batch["text"])
            parts = [
                p
                for s in shingle_sets
                for p in np.split(s, s.searchsorted(order.pivots))
            ]
            yield pa.record_batch(
                {
                    "key": np.repeat(batch["key"].to_numpy(), n_fragments),
                    "fragment": np.tile(np.arange(n_fragments), len(shingle_sets)),
                    "segment": corpus.to_list_array(parts),
                }
            )

    def get_segments(key_col: str) -> DataFrame:
        keys = degrees[key_col].select(F.col(key_col).alias("key"))
        return segments.join(broadcast_if_small(keys), "key", "left_semi")

    degrees = {
        key_col: workspace.save(pairs.groupBy(key_col).count())
        for key_col in ("key", "probe_key")
    }
    candidate_keys = degrees["key"].union(degrees["probe_key"]).select("key")
    candidate_docs = rows.join(broadcast_if_small(candidate_keys), "key", "left_semi")
    segments = candidate_docs.select("key", "text").mapInArrow(
        split_into_segments, "key long, fragment long, segment array<long>"
    )
    segments = workspace.save(segments.filter(F.size("segment") > 0))

    limit = _get_skew_threshold(pairs)
    with_segments = salted_join(
        pairs, get_segments("key"), ["key"], sizes=degrees["key"], limit=limit
    )
    probe_segments = get_segments("probe_key").toDF(
        "probe_key", "fragment", "probe_segment"
    )
    joined = salted_join(
        with_segments,
        probe_segments,
        ["probe_key", "fragment"],
        sizes=degrees["probe_key"],
        limit=limit,
    )
    fragment_overlap = F.size(F.array_intersect("segment", "probe_segment"))
    return joined.groupBy(*pairs.columns).agg(F.sum(fragment_overlap).alias("overlap"))
