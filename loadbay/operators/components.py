"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter,
and no step collects all of a node's neighbours in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import join_dimension
from loadbay.scratch import truncate_lineage


def connected_components(input_edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots have no row."""
    edges = input_edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = truncate_lineage(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = truncate_lineage(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return join_dimension(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), "node", "inner"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    new_edges = _with_min_neighbour(edges).select(
        node.alias("node"), F.col("least").alias("root")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = edges_by_node.agg(
        F.min("root").alias("least"), F.count("*").alias("degree")
    )
    return degrees.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()
