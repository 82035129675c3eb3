"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The steps never increase the number of edges
and roughly halve the length of a chain, so even long chains converge in few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import Lookup, join_lookups
from starloom.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in a two-column edge list.

    The root is the smallest node in the component.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    current_edges = materialize(directed_edges.where("node != root").distinct())
    while not _is_forest_of_stars(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = join_lookups(
        edges, Lookup(_smallest_neighbours(edges), {"node": "root"}, ["smallest"])
    )
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = join_lookups(
        edges, Lookup(_smallest_neighbours(edges), ["node"], ["smallest"])
    )
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edges."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points_up", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points_up").alias("points_up"), F.count("*").alias("links")
    )
    return degrees.where("points_up = 1 AND links > 1").isEmpty()
