"""Connected components of a graph with integer node IDs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, when

from fridaycast.llm.tables import salted_join, saved


def spanning_links(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's (2, n) edge array to one edge per non-root node, pointing to its component's minimum node."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    is_non_root = nodes[roots] != nodes
    return nodes[is_non_root], nodes[roots][is_non_root]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges from a ``node`` to a smaller ``root``.

    The minimum nodes themselves have no output row. This alternates the large-star and small-star steps of
    Kiveris et al. (2014) until convergence, which takes few iterations even for long chains.
    """
    edges = saved(edges.select("node", "root").distinct(), "links")
    while True:
        edges = saved(_small_star(_large_star(edges.select("node", "root"))), "links")
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its root."""
    neighbours_df = edges.select(explode(array("node", "root")), "root").toDF(
        "root", "neighbour"
    )
    min_df = neighbours_df.groupBy("root").agg(
        F.min("neighbour").alias("least"), count("*").alias("n_rows")
    )
    joined_df = salted_join(edges, min_df, ["root"], ["node"])
    return joined_df.select(
        "node", col("least").alias("root"), (col("least") != col("root")).alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum root, and connect its other roots to that minimum."""
    min_df = edges.groupBy("node").agg(
        F.min("root").alias("least"), count("*").alias("n_rows")
    )
    is_non_min_root = col("root") != col("least")
    relinked_df = salted_join(edges, min_df, ["node"], ["root"]).select(
        when(is_non_min_root, col("root")).otherwise(col("node")).alias("node"),
        col("least").alias("root"),
        (is_non_min_root | col("moved")).alias("moved"),
    )
    return relinked_df.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
