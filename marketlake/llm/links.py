"""Shared helpers for similarity joins: bounded-size pairwise comparison and duplicate clustering.

A group of candidate items is split into blocks, and each task compares one pair of blocks, called
a *tile*. Instead of emitting its matching pairs, a tile emits one row per linked item, with its link
count and the minimum id of its connected component within the tile. This preserves connectivity.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from marketlake.folders import materialize
from marketlake.operators.components import connected_components
from marketlake.session import default_within


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which each step's shuffle files are deleted once its output is written."""
    return default_within(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def replicate_to_tiles(
    df: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Replicate each row to every tile that pairs its ``block`` with one of ``partner_blocks``.

    A tile is keyed by ``low_block`` and ``high_block``.
    """
    return (
        df.withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("partner")
    )


def search_tiles(
    tiles: DataFrame,
    group_col: str,
    find_pairs: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Run ``find_pairs`` on each tile and reduce the pairs to a ``root`` and ``n_links`` per node.

    Each input row is a ``node`` that represents ``copies`` exact duplicates.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        return _summarize(tile, *find_pairs(tile))

    by_tile = tiles.groupBy(group_col, "low_block", "high_block")
    return materialize(
        by_tile.applyInArrow(search_tile, "node long, root long, n_links long")
    )


def split_tile_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's low and high blocks, which may be the same block."""
    block = tile["block"].to_numpy()
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    return np.flatnonzero(block == low), np.flatnonzero(block == high)


def with_duplicate_clusters(
    items: DataFrame, nodes: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to items that have an ``id`` and a ``fingerprint``.

    ``nodes`` has one row per fingerprint eligible for matching, with its minimum id as ``node`` and
    its number of ``copies``, which are all linked to each other. Items with any other fingerprint
    or a null id remain singletons.
    """
    items = items.withColumn("fingerprint", when(isnotnull("id"), col("fingerprint")))
    components = connected_components(tile_links.select("node", "root"))
    node_stats = (
        tile_links.select("node", "n_links")
        .unionByName(components, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"), F.min("component").alias("component"))
    )
    n_links = coalesce("n_links", lit(0))
    clusters = materialize(
        nodes.join(node_stats, "node", "left")
        .select(
            "fingerprint",
            (n_links + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component_id"),
        )
        .filter(col("n_links") > 0)
    )
    return items.join(clusters, "fingerprint", "left").withColumns(
        {"n_links": n_links, "component_id": coalesce("component_id", "id")}
    )


def _summarize(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = np.arange(len(nodes))
    while (needs_union := roots[left] != roots[right]).any():
        left = roots[left[needs_union]]
        right = roots[right[needs_union]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    min_ids = nodes.copy()
    np.minimum.at(min_ids, roots, nodes)
    linked = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": nodes[linked],
            "root": min_ids[roots[linked]],
            "n_links": link_counts[linked],
        }
    )
