"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with path length, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.support.scratch import Workspace
from wickline.support.skew import max_group_rows, salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its component. Roots have no output row.

    Input and output edges are ``(node, root)`` with ``root < node``. Joins on high-degree nodes are
    salted to distribute their edges across tasks.
    """
    with Workspace(edges.sparkSession, "components") as workspace:
        while True:
            n_unconverged, max_degree = _get_convergence_stats(edges)
            if not n_unconverged:
                return workspace.keep(edges.distinct())
            is_skewed = max_degree > max_group_rows(edges.sparkSession)
            edges = workspace.save(
                _small_star(_large_star(edges, is_skewed), is_skewed).distinct()
            )


def _get_convergence_stats(edges: DataFrame) -> tuple[int, int | None]:
    """Return the number of nodes not yet in a single star, and the maximum node degree."""
    endpoints = F.array(
        F.struct(F.col("node").alias("id"), F.col("root").alias("root")),
        F.struct(F.col("root").alias("id"), F.col("root").alias("root")),
    )
    nodes = (
        edges.select(F.inline(endpoints))
        .groupBy("id")
        .agg(
            (F.min("root") != F.max("root")).alias("unsettled"),
            F.count("*").alias("n_edges"),
        )
    )
    return tuple(nodes.agg(F.count_if("unsettled"), F.max("n_edges")).first())


def _large_star(edges: DataFrame, is_skewed: bool) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return _join_on_endpoint(edges, min_neighbours, "root", is_skewed).select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame, is_skewed: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    relinked_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _join_on_endpoint(edges, min_neighbours, "node", is_skewed).select(
        relinked_node.alias("node"), F.col("smallest").alias("root")
    )


def _join_on_endpoint(
    edges: DataFrame, lookup: DataFrame, join_key: str, is_skewed: bool
) -> DataFrame:
    return (
        salted_join(edges, lookup, [join_key], "left")
        if is_skewed
        else edges.join(lookup, join_key, "left")
    )
