"""Approximate nearest neighbours by stable projections, a kd-tree and a chi-square stopping test.

Unit vectors are projected onto a few Gaussian directions and indexed by a kd-tree. Each query
fetches candidates from the projected space in batches and verifies them on the full vectors. A
projected squared distance is the true one times a chi-square variable, so the search stops once any
vector nearer than the current k-th would already have been seen, at the given confidence. See Sun
et al., "SRS: Solving c-Approximate Nearest Neighbor Queries ... with a Tiny Index" (VLDB 2014).

The top of the tree partitions the table into cells. A query searches its own cell first, then uses
the resulting radius to prune the other cells. Most cells are pruned on clustered vectors, and
almost none on uniform ones. A cell with too many rows is hash-partitioned into shards, and one with
too many queries processes them in blocks, so a task's memory does not grow with the table.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wickline.llm.words import concat_ranges
from wickline.support.scratch import Workspace

SHARD_ROWS = 20_000
BLOCK_ROWS = 10_000
SAMPLE_ROWS = 1 << 17
_SAMPLES_PER_CELL = 16
_ADJACENT_CELLS = 3
_LEAF_ROWS = 64
_INITIAL_BATCH_SIZE = 32
_ROUNDING_TOLERANCE = 1e-12
_SHARD_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
        "n_verified": pa.int64(),
    }
)


class _SearchConfig(NamedTuple):
    k: int
    stretch: float
    n_projections: int
    shard_rows: int
    block_rows: int
    seed: int

    def directions(self, dim: int) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (dim, self.n_projections)
        )

    def project(self, embeddings: pa.Array) -> np.ndarray:
        projected = np.empty((len(embeddings), self.n_projections))
        for dim, (indices, unit_vectors) in _unit_vectors_by_dimension(
            embeddings
        ).items():
            projected[indices] = unit_vectors @ self.directions(dim)
        return projected


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    confidence: float = 0.97,
    n_projections: int = 16,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns, and a query never matches its own id.
    Each true neighbour is found with probability at least ``confidence``, and scores are exact.
    Ties go to the smaller id, and duplicate ids count once, with their best score. ``n_shards``
    and ``n_verified`` count the shards searched and the vectors compared for the query. Cell
    boundaries are fitted on a sample of at most ``sample_rows`` vectors.

    A row is ignored if its id is null, or its vector is null, zero or has a null or non-finite
    component. Vectors of different dimensions are not compared. A query with fewer than ``k``
    candidates returns all of them.
    """
    if k < 1 or n_projections < 2 or n_projections % 2 or not 0 < confidence < 1:
        raise ValueError(
            "k must be positive, n_projections even, and confidence within (0, 1)"
        )
    radius_scale = chi_square_quantile(confidence, n_projections)
    config = _SearchConfig(k, radius_scale, n_projections, shard_rows, block_rows, seed)

    with Workspace(vectors.sparkSession, "neighbours") as workspace:
        deduplicated = workspace.save(
            _deduplicate_vectors(_filter_valid_vectors(vectors), k)
        )
        partitioner = _fit_partitioner(deduplicated, config, sample_rows)
        results = _search_cells(
            workspace,
            deduplicated,
            _filter_valid_vectors(queries).distinct(),
            partitioner,
            config,
        )
        search_stats = results.groupBy("query_id").agg(
            F.count("*").alias("n_shards"), F.sum("n_verified").alias("n_verified")
        )
        return workspace.keep(_select_top_k(results, k).join(search_stats, "query_id"))


class KdTreePartitioner:
    """The top ``depth`` levels of the kd-tree, built by median splits on sampled projections.

    The root is node 1, and node n has the children 2n and 2n + 1. The leaf nodes are the cells.
    """

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self.depth, n_cells = depth, 1 << depth
        self._axes = np.zeros(n_cells, int)
        self._cuts = np.zeros(n_cells)
        self._highs = np.full((2 * n_cells, sample.shape[1]), np.inf)
        self._lows = -self._highs
        node_points = {1: sample}
        for node in range(1, n_cells):
            points = node_points.pop(node)
            left = 2 * node
            right = 2 * node + 1
            axis = self._axes[node] = points.var(axis=0).argmax()
            node_points[left], node_points[right] = np.array_split(
                points[points[:, axis].argsort()], 2
            )
            self._cuts[node] = (
                node_points[left][-1, axis] + node_points[right][0, axis]
            ) / 2
            for bounds in (self._lows, self._highs):
                bounds[[left, right]] = bounds[node]
            self._highs[left, axis] = self._lows[right, axis] = self._cuts[node]

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        nodes = np.ones(len(points), np.int32)
        indices = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[indices, self._axes[nodes]] >= self._cuts[nodes]
            )
        return nodes

    def within(self, centre: np.ndarray, radius_sq: float) -> np.ndarray:
        """Return the cells within squared distance ``radius_sq`` of ``centre``, nearest first."""
        nodes = np.ones(1, np.int32)
        for _ in range(self.depth):
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            nodes = nodes[
                _box_distances(self._lows[nodes], self._highs[nodes], centre)
                <= radius_sq
            ]
        return nodes[
            _box_distances(self._lows[nodes], self._highs[nodes], centre).argsort()
        ]


class ProjectedIndex:
    """A kd-tree over projected unit vectors, stored as its leaves and their bounding boxes."""

    def __init__(
        self, ids: np.ndarray, rows: np.ndarray, directions: np.ndarray
    ) -> None:
        projected = rows @ directions
        leaves = list(_split_into_leaves(projected, np.arange(len(rows))))
        order = np.concatenate(leaves)
        self._ids = ids[order]
        self._rows = rows[order]
        self._projected = projected[order]
        self._directions = directions
        self._sizes = np.array([*map(len, leaves)])
        self._firsts = self._sizes.cumsum() - self._sizes
        self._lows = np.minimum.reduceat(self._projected, self._firsts)
        self._highs = np.maximum.reduceat(self._projected, self._firsts)

    def search(
        self,
        query: np.ndarray,
        query_id: int,
        k: int,
        radius_scale: float,
        min_score: float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k ids and cosines of at least ``min_score``, and the number verified."""
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        n_verified = 0
        radius_sq = _squared_search_radius(min_score, radius_scale)
        for rows, distances in self._outwards(query @ self._directions, radius_sq):
            if distances.min() > radius_sq:
                break
            rows = rows[(distances <= radius_sq) & (self._ids[rows] != query_id)]
            cosines = np.einsum("ij,j->i", self._rows.take(rows, axis=0), query)
            n_verified += len(rows)
            meets_min_score = cosines >= min_score
            ids = np.append(ids, self._ids[rows[meets_min_score]])
            scores = np.append(scores, cosines[meets_min_score])
            order = np.lexsort((ids, -scores))
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
            ids, scores = ids[order], scores[order]
            if len(ids) == k:
                min_score = scores[-1]
                radius_sq = _squared_search_radius(scores[-1], radius_scale)
        return ids, scores, n_verified

    def _outwards(
        self, centre: np.ndarray, radius_sq: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of row indices and projected squared distances, nearest batch first.

        Leaves within ``radius_sq`` are scanned in order of bounding-box distance, and a row is
        yielded once no unvisited leaf can contain a nearer one.
        """
        lower_bounds = _box_distances(self._lows, self._highs, centre)
        unvisited = np.argsort(lower_bounds)[
            : np.count_nonzero(lower_bounds <= radius_sq)
        ]
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        batch_size = _INITIAL_BATCH_SIZE
        while len(unvisited) or len(rows):
            leaves, unvisited = np.split(unvisited, [4 * batch_size // _LEAF_ROWS])
            sizes = self._sizes[leaves]
            new_rows = np.repeat(self._firsts[leaves], sizes) + concat_ranges(sizes)
            deltas = self._projected.take(new_rows, axis=0) - centre
            rows = np.append(rows, new_rows)
            distances = np.append(distances, np.einsum("ij,ij->i", deltas, deltas))
            limit = lower_bounds[unvisited[0]] if len(unvisited) else np.inf
            if len(rows) > batch_size:
                limit = min(limit, np.partition(distances, batch_size)[batch_size])
            if (in_batch := distances <= limit).any():
                yield rows[in_batch], distances[in_batch]
                rows = rows[~in_batch]
                distances = distances[~in_batch]
            batch_size *= 4


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the inverse chi-square CDF by bisection, for an even number of degrees of freedom."""

    def cdf(value: float) -> float:
        terms = (
            n * math.log(value / 2) - math.lgamma(n + 1) - value / 2
            for n in range(degrees // 2)
        )
        return 1 - sum(map(math.exp, terms))

    low, high = 0.0, 100.0 + 10 * degrees
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid = rows.where(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return valid.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def _deduplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector, since ties go to the smaller id."""
    id_rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    # Spark also applies this limit on the map side, so large groups of duplicates are not shuffled.
    return (
        rows.withColumn("place", id_rank)
        .where(F.col("place") <= k + 1)
        .drop("place")
        .distinct()
    )


def _fit_partitioner(
    rows: DataFrame, config: _SearchConfig, sample_rows: int
) -> KdTreePartitioner:
    """Fit a partitioner targeting one shard per cell, with the cell count capped by sample size."""

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return pa.array(list(config.project(embeddings)), pa.list_(pa.float64()))

    if (n_rows := rows.count()) <= config.shard_rows:
        return KdTreePartitioner(np.empty((0, config.n_projections)), 0)
    sample_hash = F.xxhash64("vec_id", "embedding")
    sampled = rows.where(F.pmod(sample_hash, F.lit(n_rows)) < sample_rows)
    sampled = sampled.select(
        sample_hash.alias("draw"), project("embedding").alias("point")
    )
    points = (
        sampled.orderBy("draw").limit(sample_rows).toArrow()["point"].combine_chunks()
    )
    sample = points.flatten().to_numpy().reshape(-1, config.n_projections)
    n_cells = min(
        math.ceil(n_rows / config.shard_rows), len(sample) // _SAMPLES_PER_CELL
    )
    return KdTreePartitioner(sample, max(n_cells - 1, 0).bit_length())


def _search_cells(
    workspace: Workspace,
    rows: DataFrame,
    queries: DataFrame,
    partitioner: KdTreePartitioner,
    config: _SearchConfig,
) -> DataFrame:
    """Search each query's own cell, then the other cells within the resulting radius.

    A query near a cell boundary may get a loose initial radius, so the few nearest cells are
    searched to tighten it before the remaining candidate cells.
    """

    @F.arrow_udf("int")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(partitioner.homes(config.project(embeddings)))

    @F.arrow_udf("array<int>")
    def find_candidate_cells(embeddings: pa.Array, min_scores: pa.Array) -> pa.Array:
        radii_sq = _squared_search_radius(min_scores.to_numpy(), config.stretch)
        candidate_cells = map(partitioner.within, config.project(embeddings), radii_sq)
        return pa.array(candidate_cells, pa.list_(pa.int32()))

    rows = workspace.save(rows.withColumn("cell", assign_cell("embedding")))
    initial_state = {
        "cells": F.array(assign_cell("embedding")),
        "seen": F.array().cast("array<int>"),
    }
    pending = workspace.save(
        queries.withColumns(initial_state).withColumn("floor", F.lit(-math.inf))
    )
    results = workspace.save(_search_shards(rows, pending, config))
    for max_cells in (
        (_ADJACENT_CELLS, 1 << partitioner.depth) if partitioner.depth else ()
    ):
        kth_best = _select_top_k(results, config.k).where(F.col("rank") == config.k)
        min_scores = kth_best.select(
            F.col("query_id").alias("vec_id"), F.col("score").alias("floor")
        )
        pending = (
            pending.drop("floor")
            .join(min_scores, "vec_id", "left")
            .fillna({"floor": -math.inf})
        )
        pending = pending.withColumn("seen", F.concat("seen", "cells"))
        next_cells = F.slice(
            F.array_except(find_candidate_cells("embedding", "floor"), "seen"),
            1,
            max_cells,
        )
        pending = workspace.save(pending.withColumn("cells", next_cells)).where(
            F.size("cells") > 0
        )
        if pending.isEmpty():
            break
        results = results.union(workspace.save(_search_shards(rows, pending, config)))
    return results


def _search_shards(
    rows: DataFrame, queries: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Return one ``_SHARD_RESULT_SCHEMA`` row for each query and each shard of its ``cells``."""
    probes = queries.select(
        "vec_id", "embedding", "floor", F.explode("cells").alias("cell")
    )

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = query_block["vec_id"].to_numpy()
        min_scores = query_block["floor"].to_numpy()
        ids, results = shard["vec_id"].to_numpy(), []
        queries_by_dim, vectors_by_dim = (
            _unit_vectors_by_dimension(t["embedding"].combine_chunks())
            for t in (query_block, shard)
        )
        for dim in queries_by_dim.keys() & vectors_by_dim.keys():
            row_indices, vectors = vectors_by_dim[dim]
            index = ProjectedIndex(ids[row_indices], vectors, config.directions(dim))
            for i, query in zip(*queries_by_dim[dim]):
                nearest = index.search(
                    query, query_ids[i], config.k, config.stretch, min_scores[i]
                )
                results.append(
                    dict(zip(_SHARD_RESULT_SCHEMA.names, (query_ids[i], *nearest)))
                )
        return pa.Table.from_pylist(results, _SHARD_RESULT_SCHEMA)

    def count_buckets(df: DataFrame, bucket_size: int, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / bucket_size).alias(output_col)
        )

    # Safe to collect: there is one row per cell, and the sample size bounds the cell count.
    shard_counts = count_buckets(rows, config.shard_rows, "n_shards")
    grid = shard_counts.join(
        count_buckets(probes, config.block_rows, "n_blocks"), "cell"
    ).toArrow()
    n_tasks = grid["n_shards"].to_numpy() * grid["n_blocks"].to_numpy()
    grid = grid.append_column("first", pa.array(n_tasks.cumsum() - n_tasks))
    grid = F.broadcast(rows.sparkSession.createDataFrame(grid))

    def group_by_task(df: DataFrame, bucket_col: str, replica_col: str) -> GroupedData:
        """Hash each row into one ``bucket_col`` and replicate it across every ``replica_col``."""
        routed = df.join(grid, "cell").select(
            "*",
            F.pmod(F.xxhash64("embedding", "vec_id"), f"n_{bucket_col}s").alias(
                bucket_col
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_col}s") - 1)).alias(
                replica_col
            ),
        )
        task_id = F.expr("int(first + block * n_shards + shard)").alias("task")
        routed = routed.select(*df.columns, task_id)
        return routed.repartitionById(max(int(n_tasks.sum()), 1), "task").groupBy(
            "task"
        )

    cogrouped = group_by_task(probes, "block", "shard").cogroup(
        group_by_task(rows, "shard", "block")
    )
    return cogrouped.applyInArrow(search_shard, from_arrow_schema(_SHARD_RESULT_SCHEMA))


def _select_top_k(shard_results: DataFrame, k: int) -> DataFrame:
    """Merge the per-shard results into the top ``k`` ids for each query."""
    pairs = shard_results.select("query_id", F.inline(F.arrays_zip("vec_id", "score")))
    best = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _squared_search_radius(
    cosine: np.ndarray | float, radius_scale: float
) -> np.ndarray | float:
    """Return the projected squared distance past which the stopping test rejects higher cosines."""
    return radius_scale * (2 - 2 * cosine + _ROUNDING_TOLERANCE)


def _box_distances(
    lows: np.ndarray, highs: np.ndarray, centre: np.ndarray
) -> np.ndarray:
    deltas = np.maximum(np.maximum(lows - centre, centre - highs), 0)
    return np.einsum("ij,ij->i", deltas, deltas)


def _unit_vectors_by_dimension(
    embeddings: pa.Array,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group embeddings by dimension, returning their row indices and L2-normalised vectors."""
    dims = embeddings.value_lengths().to_numpy()
    by_dim = {}
    for dim in np.unique(dims).tolist():
        indices = np.flatnonzero(dims == dim)
        vectors = (
            embeddings.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        by_dim[dim] = indices, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return by_dim


def _split_into_leaves(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively split rows at the median of the highest-variance axis until they fit a leaf."""
    if len(rows) <= _LEAF_ROWS:
        yield rows
        return
    split_axis = points[rows].var(axis=0).argmax()
    middle = len(rows) // 2
    for half in np.split(
        rows[np.argpartition(points[rows, split_axis], middle)], [middle]
    ):
        yield from _split_into_leaves(points, half)
