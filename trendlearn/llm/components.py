"""Connected components using distributed star contraction, or union-find within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlearn.runtime import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs_df`` is an edge list with two integer columns. Large-star and small-star steps
    alternate (Kiveris et al., 2014), so even a long chain converges in a logarithmic number of
    steps. Adjacency lists are never materialised: each node's minimum neighbour is aggregated and
    joined back, so adaptive query execution can split partitions skewed by high-degree nodes.
    """
    node_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges_df = checkpoint(edges_df.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(_large_star(edges_df)))
    return edges_df.unionByName(
        edges_df.select(F.col("root").alias("node"), "root").distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that points to a smaller node has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    is_violation = (F.max("points") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(is_violation.alias("tangled"))
        .where("tangled")
        .count()
        == 0
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined_df = edges_df.join(checkpoint(min_neighbour_df), "root", "left")
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = checkpoint(
        edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    )
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(min_neighbour_df, "node")
    return joined_df.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find each node's root by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair and return the smallest node in each node's component."""
    roots = roots.copy()
    while len(left):
        left, right = roots[left], roots[right]
        needs_merge = left != right
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        roots = find_roots(roots)
    return roots
