"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from churnmill.llm.scratch import Scratch
from churnmill.operators.keyed import lookup_join


def connected_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``edge_list`` has two id columns. The number of iterations is logarithmic in the component size.
    Neighbours are aggregated or joined but never collected into a list, so high-degree nodes are safe.
    """
    id_cols = edge_list.columns
    edges = scratch.table(
        _normalize_edges(
            edge_list.select(
                greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
            )
        )
    )
    while not _has_converged(edges):
        edges = scratch.table(_small_star(scratch.table(_large_star(edges))))
    return edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "root").filter(col("node") != col("root")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return _normalize_edges(
        lookup_join(edges, min_neighbours, ["root"]).select(
            "node", coalesce("lowest", "root")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return _normalize_edges(
        lookup_join(edges, min_neighbours, ["node"], "inner")
        .select("root", "lowest")
        .union(min_neighbours)
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node has at most one root and that no root points to another node."""
    endpoints = edges.select("node", lit(1).alias("up")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("up"), count("*").alias("edges")
    )
    return degrees.filter((col("up") > 0) & (col("edges") > 1)).count() == 0
