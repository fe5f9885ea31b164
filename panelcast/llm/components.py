"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from panelcast.llm.frames import stored
from panelcast.llm.salting import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the lowest node id in its connected component.

    Root nodes have no output row. Adjacency lists are never collected: each step is a pre-aggregated minimum and a
    salted join, and the number of iterations is logarithmic in the component size.
    """
    edges = edges.toDF("node", "root")
    edges = stored(
        _select_edges(edges, greatest("node", "root"), least("node", "root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = stored(_small_star(stored(_large_star(edges))).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = stored(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    )
    return _select_edges(
        salted_join(edges, min_neighbours, "root", "node", "left"),
        "node",
        coalesce("lowest", "root"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node_stats = stored(
        edges.groupBy("node").agg(
            F.min("root").alias("lowest"), count("*").alias("degree")
        )
    )
    min_edges = node_stats.drop("degree")
    degrees = node_stats.drop("lowest")
    return _select_edges(
        salted_join(edges, min_edges, "node", "root", sizes=degrees), "root", "lowest"
    ).union(min_edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS end, 1 AS down), struct(root AS end, 0 AS down)))"
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("down").alias("down"), count("*").alias("degree")
    )
    return degrees.filter("down > 0 AND degree > 1").count() == 0


def _select_edges(df: DataFrame, *endpoints: Column | str) -> DataFrame:
    return df.select(*endpoints).toDF("node", "root").filter("node != root")
