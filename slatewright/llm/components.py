"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewright.operators.skew import join_lookup
from slatewright.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Self-loops, duplicate edges and edges with a null endpoint are ignored. Each step is
    a per-node minimum and a join, so no task collects a node's neighbours and the edge count never grows.
    """
    endpoints = [
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("root"),
    ]
    directed_edges = edges.select(*endpoints).filter("node != root").distinct()
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's smallest neighbour, if it has a smaller one."""
    min_by_root = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, min_by_root, ["root"], "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's smallest root."""
    joined = join_lookup(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("n")
    )
    return degrees.filter("points = 1 AND n > 1").isEmpty()
