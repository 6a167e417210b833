"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a per-node min aggregation and a join, so no task has to collect a node's neighbours.
The number of steps is logarithmic, even for a long chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.sources.storage import Materializer


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    roles = edges.select("node", F.lit(1).alias("roots"), F.lit(0).alias("is_root"))
    roles = roles.union(edges.select("root", F.lit(0), F.lit(1)))
    return (
        roles.groupBy("node")
        .agg((F.sum("roots") + F.max("is_root")).alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )


def find_component_roots(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return (node, root) for each non-root node in the (one, other) edges. A root is its component's smallest node."""

    def get_min_roots(edges: DataFrame) -> DataFrame:
        return materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))

    node = F.col("node")
    root = F.col("root")
    min_root = F.col("lowest")
    edges = input_edges.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    edges = materialize(edges.filter(node != root).distinct())
    while not _is_star_forest(edges):
        large_star = edges.join(
            get_min_roots(edges).withColumnRenamed("node", "root"), "root", "left"
        )
        edges = materialize(
            large_star.select(node, F.coalesce(min_root, root).alias("root"))
        )
        small_star = edges.join(get_min_roots(edges), "node")
        relinked_node = F.when(root == min_root, node).otherwise(root)
        edges = materialize(
            small_star.select(
                relinked_node.alias("node"), min_root.alias("root")
            ).distinct()
        )
    return edges
