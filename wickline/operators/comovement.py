"""Clustering and near-duplicate detection of instruments by return correlation."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.components import connected_components
from wickline.operators.returns import daily_returns, histories
from wickline.operators.tiles import (
    TILE_SIZE,
    Tile,
    compare_similar_pairs,
    compare_all_pairs,
    find_correlated_pairs,
)
from wickline.support.scratch import materialize
from wickline.support.skew import salted_join

_DAYS_PER_QUARTER = 92


def correlation_clusters(
    candles: DataFrame,
    min_correlation: float = 0.8,
    min_days: int = 60,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cluster instruments into connected components of the thresholded return correlation graph.

    Each pair is correlated over its own common dates, so no index can prune pairs exactly and all
    tile pairs that overlap in time are multiplied. Each task reduces its edges to one row per
    instrument, which keeps the output small even if the graph is dense.
    """
    returns = daily_returns(candles).withColumnRenamed("log_ret", "value")
    instruments = materialize(histories(returns, "value"), "histories")
    eligible = instruments.filter(F.array_size("day") >= min_days)

    def find_local_clusters(left: Tile, right: Tile) -> dict[str, np.ndarray]:
        src, dst, _, _ = find_correlated_pairs(left, right, min_days, min_correlation)
        ids, node_indices = np.unique(
            np.concatenate([left.ids, right.ids]), return_inverse=True
        )
        src = node_indices[src]
        dst = node_indices[len(left.ids) + dst]
        degrees = np.bincount(np.concatenate([src, dst]), minlength=len(ids))
        roots = _label_connected_components(len(ids), src, dst)
        has_edges = degrees > 0
        return {
            "node": ids[has_edges],
            "root": ids[roots[has_edges]],
            "n_links": degrees[has_edges],
        }

    schema = "node string, root string, n_links long"
    local_clusters = compare_all_pairs(
        eligible, [], find_local_clusters, schema, min_days, tile_size
    )
    local_clusters = materialize(local_clusters, "links")
    roots = connected_components(
        local_clusters.filter(F.col("root") != F.col("node")).select("node", "root")
    )
    members = (
        instruments.select(F.col("inst_id").alias("node"))
        .unionByName(local_clusters.drop("root"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy(F.col("node").alias("inst_id"))
        .agg(
            F.max("root").alias("root"),
            F.coalesce(F.sum("n_links"), F.lit(0)).alias("n_links"),
        )
        .withColumn("cluster_id", F.coalesce("root", "inst_id"))
    )
    counts = roots.groupBy(F.col("root").alias("cluster_id")).count()
    sizes = counts.select("cluster_id", (F.col("count") + 1).alias("cluster_size"))
    return (
        salted_join(members, sizes, ["cluster_id"], "left", sizes=counts)
        .fillna({"cluster_size": 1})
        .select("inst_id", "cluster_id", "cluster_size", "n_links")
    )


def find_near_duplicate_instruments(
    candles: DataFrame,
    min_correlation: float = 0.95,
    min_days: int = 75,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find instrument pairs with nearly identical returns in a calendar quarter.

    Every returned pair is verified exactly, but about one in 200 matching pairs may be missed.
    """
    quarter = F.trunc("dt", "quarter")
    # Use day offsets from the start of the quarter so all quarters share 92 matrix columns.
    returns = daily_returns(candles).select(
        "inst_id",
        quarter.alias("quarter"),
        F.date_from_unix_date(F.datediff("dt", quarter)).alias("dt"),
        F.col("log_ret").alias("value"),
    )
    quarterly_histories = histories(returns, "value", by=["quarter"]).filter(
        (F.array_size("day") >= min_days)
        & (F.array_min("value") < F.array_max("value"))
    )

    def find_near_duplicates(left: Tile, right: Tile) -> dict[str, np.ndarray]:
        a, b, n_days, correlations = find_correlated_pairs(
            left, right, min_days, min_correlation
        )
        return {
            "one": left.ids[a],
            "other": right.ids[b],
            "n_days": n_days,
            "correlation": correlations,
        }

    # Non-overlapping days reduce a pair's cosine similarity by up to this factor.
    min_similarity = min_correlation * math.sqrt(min(min_days / _DAYS_PER_QUARTER, 1.0))
    schema = "one string, other string, n_days long, correlation double"
    return (
        compare_similar_pairs(
            quarterly_histories,
            ["quarter"],
            min_similarity,
            find_near_duplicates,
            schema,
            min_days,
            tile_size,
        )
        .groupBy(
            "quarter",
            F.least("one", "other").alias("inst_a"),
            F.greatest("one", "other").alias("inst_b"),
        )
        .agg(F.max("n_days").alias("n_days"), F.max("correlation").alias("correlation"))
    )


def _label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each 0-based node with its component's smallest id, given edges ``src[i], dst[i]``."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
