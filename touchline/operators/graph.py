"""Connected components by alternating star contraction (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    posexplode,
    when,
)

from touchline.operators.joins import lookup_join
from touchline.sources.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots are omitted.

    The number of iterations is logarithmic in the length of the longest path. A node's neighbours
    are only aggregated to their minimum, never collected into a list.
    """
    current_edges = materialize(_links(edges, src_col, dst_col))
    while not _has_converged(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")


def _links(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    return edges.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF("node", "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges), col("low") == col("node"), "left"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _get_min_neighbours(edges), col("high") == col("node"))
    member = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(member.alias("high"), col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        expr("max(points_down) = 1 AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
