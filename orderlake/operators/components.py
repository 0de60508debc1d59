"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows,
and a path of n nodes takes about log n iterations, compared with n for label propagation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from orderlake.operators.joins import skew_join
from orderlake.sources.scratch import stage


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("lower", "node")).toDF("node", "neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower")).toDF("lower", "least")
    return skew_join(edges, min_neighbours, "lower").select(
        "node", coalesce("least", "lower").alias("lower")
    )


def _small_star(edges: DataFrame, probe: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("least"))
    source_node = when(col("lower") == col("least"), col("node")).otherwise(
        col("lower")
    )
    with_min = skew_join(edges, min_neighbours, "node", "inner", probe=probe)
    return with_min.select(source_node, "least").toDF("node", "lower").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node in a two-column edge list to its `root`, the minimum node in its connected component.

    Root nodes do not get a row of their own.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("lower"),
    )
    edges = stage(edges.filter("lower < node").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges), probe=edges))
    return edges.toDF("node", "root")
