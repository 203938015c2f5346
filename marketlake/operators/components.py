"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains need
only a polylogarithmic number of iterations, the edge count never grows, and the neighbours of a
high-degree node are aggregated rather than collected in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from marketlake.folders import materialize, create_scratch_folder
from marketlake.operators.relational import skew_aware_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``.

    A component is identified by its minimum node. The minimum nodes themselves, and nodes that
    only have self-loops, are omitted from the result.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    folder = create_scratch_folder(edges.sparkSession)
    edges = materialize(
        oriented_edges.filter(col("high") != col("low")).distinct(), folder
    )
    while not _is_star_forest(edges):
        previous_folder = folder
        folder = create_scratch_folder(edges.sparkSession)
        edges = materialize(_small_star(_large_star(edges)), folder)
        previous_folder.discard()
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    return skew_aware_join(edges, parents, ["low"]).select(
        "high", coalesce("parent", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    low, parent = col("low"), col("parent")
    child = when(low == parent, col("high")).otherwise(low)
    return (
        skew_aware_join(edges, parents, ["high"])
        .select(child, parent)
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""

    def to_endpoint(col_name: str) -> Column:
        return struct(
            col(col_name).alias("node"), lit(col_name == "high").alias("is_child")
        )

    nodes = edges.select(
        inline(array(to_endpoint("high"), to_endpoint("low")))
    ).groupBy("node")
    is_non_leaf_child = bool_or("is_child") & (count("*") > 1)
    return (
        nodes.agg(is_non_leaf_child.alias("is_tangled")).filter("is_tangled").isEmpty()
    )
