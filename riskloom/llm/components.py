"""Distributed connected components, implemented with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode

from riskloom.operators.skew import lookup_small_table
from riskloom.session import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `input_edges` has `node` and `other` columns. Large-star and small-star steps alternate until
    the graph is a star forest (Kiveris et al., 2014), which takes a logarithmic number of
    iterations even for a long chain. Neighbors are only ever aggregated to their minimum, so
    there is no limit on node degree.
    """
    edges = _orient_edges(input_edges)
    while not _is_star_forest(edges):
        reversed_edges = edges.select(
            col("other").alias("node"), col("node").alias("other")
        )
        min_neighbors = _min_neighbors(edges.union(reversed_edges))
        edges = _orient_edges(_link_to_min_neighbor(reversed_edges, min_neighbors))
        min_neighbors = _min_neighbors(edges)
        edges = _orient_edges(
            _link_to_min_neighbor(edges, min_neighbors).union(min_neighbors)
        )
    return edges.withColumnRenamed("other", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return checkpoint(
        edges.filter(col("node") != col("other")).select(*endpoints).distinct()
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(least("node", F.min("other")).alias("lowest"))


def _link_to_min_neighbor(edges: DataFrame, min_neighbors: DataFrame) -> DataFrame:
    """Connect each edge's `other` endpoint to the minimum neighbor of its `node`."""
    return (
        lookup_small_table(edges, min_neighbors, ["node"])
        .select("other", "lowest")
        .toDF("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("other", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.filter((col("is_upper") == 1) & (col("n") > 1)).count() == 0
