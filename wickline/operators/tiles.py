"""Pairwise comparison of instrument histories without materializing a row per pair.

Instruments are hash-partitioned into blocks, each holding a few tiles of bounded size. A task
receives two blocks, correlates their tiles with a few matrix products and emits only the matches.
Approximate searches first select candidates with random-hyperplane locality-sensitive hashing
(LSH; Charikar, 2002), which puts similar histories in the same bucket. Oversized buckets are split
into blocks rather than truncated.

A task holds one copy of its two input blocks, plus the matrices for one pair of tiles. Adding
instruments therefore increases the number of tasks but not the memory per task.

Histories are rows of ``inst_id`` and the arrays ``day`` and ``value``.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.support.scratch import materialize
from wickline.support.skew import broadcast_if_small, spread

TILE_SIZE = 1024
TILES_PER_BLOCK = 4

# Number of left-tile instruments per batch when computing the sums for a pair of tiles.
_STRIP_ROWS = 128
# Minimum block size, as a fraction of a tile, when splitting ungrouped histories to use idle cores.
_MIN_BLOCK_FRACTION = 0.25
# A variance below this fraction of the mean squared value is rounding error on a constant series.
_ZERO_VARIANCE_TOLERANCE = 1e-12
# Values are hashed both raw and clipped to this many median absolute deviations.
_CLIP_DEVIATIONS = 8.0
_MISS_RATE = 0.005
_SEED = 7


class Tile(NamedTuple):
    """Histories as matrices with a row per id and a column per day. Missing values are zero."""

    ids: np.ndarray
    days: np.ndarray
    values: np.ndarray
    present: np.ndarray

    def take(self, rows: slice) -> "Tile":
        """Return a tile with a slice of the instruments and the same days."""
        return Tile(self.ids[rows], self.days, self.values[rows], self.present[rows])


TileComparator = Callable[[Tile, Tile], dict[str, np.ndarray]]


def compare_all_pairs(
    histories: DataFrame,
    group_cols: Sequence[str],
    compare: TileComparator,
    result_schema: str,
    min_days: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Call ``compare`` once for each pair of tiles in a group, including self-pairs.

    Tiles hold histories with similar start dates. Pairs whose date ranges overlap by fewer than
    ``min_days`` are skipped. The result contains ``group_cols`` and the ``result_schema`` fields.
    ``histories`` is evaluated twice.
    """
    group_keys = [*group_cols, "everything"]
    histories = histories.withColumn("everything", F.lit(True))
    n_blocks = F.ceil(F.count("*") / (tile_size * TILES_PER_BLOCK))
    if not group_cols:
        n_cores = histories.sparkSession.sparkContext.defaultParallelism
        target_blocks = math.ceil(math.sqrt(2 * n_cores))
        max_blocks = F.floor(F.count("*") / (tile_size * _MIN_BLOCK_FRACTION))
        n_blocks = F.greatest(n_blocks, F.least(max_blocks, F.lit(target_blocks)))
    large_groups = (
        histories.groupBy(*group_keys)
        .agg(n_blocks.alias("n_blocks"))
        .filter(F.col("n_blocks") > 1)
    )
    large_groups = broadcast_if_small(materialize(large_groups, "crowded-groups"))
    with_block_counts = histories.join(large_groups, group_keys, "left").fillna(
        {"n_blocks": 1}
    )
    replicated = (
        with_block_counts.withColumn(
            "block", F.pmod(F.xxhash64("inst_id"), F.col("n_blocks"))
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(
            *group_cols,
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
            "block",
            F.array_min("day").alias("first"),
            F.array_max("day").alias("last"),
            "inst_id",
            "day",
            "value",
        )
    )

    def compare_blocks(table: pa.Table) -> pa.Table:
        results = []
        for left, right in _iter_tile_pairs(table, tile_size, min_days):
            matches = compare(left, right)
            # Free these matrices before the next pair is allocated.
            del left, right
            n_matches = len(next(iter(matches.values())))
            columns = {
                name: pa.repeat(table[name][0], n_matches) for name in group_cols
            }
            for name, values in matches.items():
                columns[name] = pa.array(
                    values, pa.string() if values.dtype == object else None
                )
            results.append(pa.table(columns))
        return pa.concat_tables(results) if results else pa.table({})

    keys = [*group_cols, "low", "high"]
    group_fields = [
        f"{name} {replicated.schema[name].dataType.simpleString()}"
        for name in group_cols
    ]
    block_pairs = spread(replicated, *keys).groupBy(*keys)
    return block_pairs.applyInArrow(
        compare_blocks, ", ".join([*group_fields, result_schema])
    )


def compare_similar_pairs(
    histories: DataFrame,
    group_cols: Sequence[str],
    min_similarity: float,
    compare: TileComparator,
    result_schema: str,
    min_days: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Run ``compare_all_pairs`` on the candidate pairs selected by LSH.

    At any input size, a pair whose centred histories have a cosine similarity of about
    ``min_similarity`` or more is compared with 99.5% probability, possibly more than once.
    """
    histories = materialize(histories, "histories")
    max_group_size = (
        histories.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
    )
    n_bits = math.ceil(max_group_size / tile_size).bit_length() + 1
    collision_prob = (1 - math.acos(min_similarity) / math.pi) ** n_bits
    n_tables = math.ceil(math.log(_MISS_RATE) / math.log(1 - collision_prob))

    @F.arrow_udf("array<long>")
    def assign_buckets(days: pa.Array, values: pa.Array) -> pa.Array:
        return _hash_buckets(days, values, n_tables, n_bits)

    hashed = materialize(
        histories.withColumn("buckets", assign_buckets("day", "value")), "hashed"
    )
    bucketed = hashed.withColumn("bucket", F.explode(F.array_distinct("buckets"))).drop(
        "buckets"
    )
    matches = compare_all_pairs(
        bucketed, [*group_cols, "bucket"], compare, result_schema, min_days, tile_size
    )
    return matches.drop("bucket")


def find_correlated_pairs(
    left: Tile, right: Tile, min_days: int, min_correlation: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, shared day counts and Pearson correlations for qualifying pairs.

    Each correlation is computed over the days present in both histories.
    """
    right_squared, matches = right.values**2, []
    for start in range(0, max(len(left.ids), 1), _STRIP_ROWS):
        batch = left.take(slice(start, start + _STRIP_ROWS))
        n_days = batch.present @ right.present.T
        divisor = np.maximum(n_days, 1)
        sum_left = batch.values @ right.present.T
        sum_right = batch.present @ right.values.T
        sum_sq_left = batch.values**2 @ right.present.T
        sum_sq_right = batch.present @ right_squared.T
        sq_dev_left = sum_sq_left - sum_left**2 / divisor
        sq_dev_right = sum_sq_right - sum_right**2 / divisor
        is_valid = (
            (n_days >= min_days)
            & (sq_dev_left > _ZERO_VARIANCE_TOLERANCE * sum_sq_left)
            & (sq_dev_right > _ZERO_VARIANCE_TOLERANCE * sum_sq_right)
        )
        if left is right:
            is_valid = np.triu(is_valid, start + 1)
        comoment = batch.values @ right.values.T - sum_left * sum_right / divisor
        correlations = comoment / np.sqrt(
            np.where(is_valid, sq_dev_left * sq_dev_right, 1.0)
        )
        i, j = np.nonzero(is_valid & (correlations >= min_correlation))
        matches.append(
            (
                start + i,
                j,
                n_days[i, j].astype(np.int64),
                np.minimum(correlations[i, j], 1),
            )
        )
    return tuple(map(np.concatenate, zip(*matches)))


def _iter_tile_pairs(
    table: pa.Table, tile_size: int, min_days: int
) -> Iterator[tuple[Tile, Tile]]:
    """Yield tile pairs, across two blocks or within one, that overlap by at least ``min_days``.

    Tiles are stored as row indices until they are compared, to avoid copying the histories.
    """
    ids, first_day, last_day, block_ids = (
        table[name].to_numpy() for name in ("inst_id", "first", "last", "block")
    )
    days, values = (_to_numpy_views(table[name].chunks) for name in ("day", "value"))

    def to_tiles(left: np.ndarray, right: np.ndarray) -> tuple[Tile, Tile]:
        indices = left if left is right else np.concatenate([left, right])
        matrices = _to_matrix(
            [days[row] for row in indices], [values[row] for row in indices]
        )
        combined = Tile(ids[indices], *matrices)
        if left is right:
            return combined, combined
        return combined.take(slice(len(left))), combined.take(slice(len(left), None))

    sorted_indices = np.lexsort((last_day, first_day))
    blocks = []
    for block_id in {table["low"][0].as_py(), table["high"][0].as_py()}:
        block = sorted_indices[block_ids[sorted_indices] == block_id]
        blocks.append(
            [block[i : i + tile_size] for i in range(0, len(block), tile_size)]
        )
    pairs = (
        product(*blocks)
        if len(blocks) == 2
        else combinations_with_replacement(blocks[0], 2)
    )
    for pair in pairs:
        overlap = (
            min(last_day[tile].max() for tile in pair)
            - max(first_day[tile[0]] for tile in pair)
            + 1
        )
        if overlap >= min_days:
            yield to_tiles(*pair)


def _to_numpy_views(chunks: Sequence[pa.Array]) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each list in an Arrow list column."""
    views = []
    for chunk in chunks:
        flat, offsets = chunk.values.to_numpy(), chunk.offsets.to_pylist()
        views += [flat[start:end] for start, end in pairwise(offsets)]
    return views


def _to_matrix(
    days: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct days, plus a value matrix and a presence mask with a column per day."""
    batches = (days[i : i + _STRIP_ROWS] for i in range(0, len(days), _STRIP_ROWS))
    all_days = reduce(
        np.union1d, (np.concatenate(batch) for batch in batches), days[0][:0]
    )
    matrix, present = np.zeros((2, len(days), len(all_days)))
    for row, (row_days, row_values) in enumerate(zip(days, values)):
        columns = all_days.searchsorted(row_days)
        matrix[row, columns], present[row, columns] = row_values, 1.0
    return all_days, matrix, present


def _hash_buckets(
    days: pa.Array, values: pa.Array, n_tables: int, n_bits: int
) -> pa.Array:
    """Return two LSH buckets per hash table: one for the raw history, one with outliers clipped.

    A single outlier dominates a pair's correlation if both histories include that day, but must
    not affect the match if either lacks it.
    """
    all_days, matrix, present = _to_matrix(
        _to_numpy_views([days]), _to_numpy_views([values])
    )
    # Seed the coordinates by day so that all tasks use the same hyperplanes.
    hyperplanes = np.stack(
        [
            np.random.default_rng([_SEED, int(day) % 2**32]).standard_normal(
                n_tables * n_bits
            )
            for day in all_days
        ]
    )
    masked = np.where(present > 0, matrix, np.nan)
    median = np.nanmedian(masked, axis=1, keepdims=True)
    limit = _CLIP_DEVIATIONS * np.nanmedian(
        np.abs(masked - median), axis=1, keepdims=True
    )
    clipped = np.where(
        limit > 0, np.clip(masked, median - limit, median + limit), masked
    )
    buckets = []
    for variant in (masked, clipped):
        centred = np.nan_to_num(variant - np.nanmean(variant, axis=1, keepdims=True))
        bits = (centred @ hyperplanes > 0).reshape(len(matrix), n_tables, n_bits)
        buckets.append(
            bits @ (1 << np.arange(n_bits)) + (np.arange(n_tables) << n_bits)
        )
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * 2 * n_tables
    return pa.ListArray.from_arrays(offsets, np.hstack(buckets).ravel())
