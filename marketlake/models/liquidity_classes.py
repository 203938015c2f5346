"""Cluster markets into liquidity classes using k-means on order book features."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    ln,
    log1p,
    stddev_pop,
)

from marketlake.folders import materialize

PROFILE_FEATURES = ("log_spread", "log_depth", "mean_levels")

_SEEDS = range(10)


def build_liquidity_profiles(snapshots: DataFrame, min_snapshots: int = 5) -> DataFrame:
    """Compute the liquidity features for each market with at least ``min_snapshots`` snapshots."""
    depth = greatest(col("depth_bid_5pct") + col("depth_ask_5pct"), lit(0.0))
    return (
        snapshots.groupBy("condition_id")
        .agg(
            count("*").alias("snapshot_count"),
            avg(ln("spread_bps")).alias("log_spread"),
            avg(log1p(depth)).alias("log_depth"),
            avg(col("bid_levels") + col("ask_levels")).alias("mean_levels"),
        )
        .filter(col("snapshot_count") >= min_snapshots)
    )


def cluster_market_liquidity(snapshots: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Return the market profiles with a ``liquidity_class``, numbered from 1 by ascending spread.

    ``num_clusters`` is capped at the number of distinct profiles.
    """
    profiles = materialize(build_liquidity_profiles(snapshots))
    num_clusters = (
        profiles.select(*PROFILE_FEATURES).distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return profiles.withColumn("liquidity_class", lit(1))

    features_df = profiles.withColumn(
        "features", array_to_vector(array(*_standardize_features(profiles)))
    )
    model = _fit_kmeans_with_retries(features_df, num_clusters)
    centroids = model.clusterCenters()
    clusters_by_spread = sorted(
        range(num_clusters), key=lambda cluster: tuple(centroids[cluster])
    )
    liquidity_class = array_position(lit(clusters_by_spread), col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        *profiles.columns, liquidity_class.alias("liquidity_class")
    )


def _standardize_features(profiles: DataFrame) -> list[Column]:
    stats = profiles.agg(
        *[array(avg(name), stddev_pop(name)) for name in PROFILE_FEATURES]
    ).first()
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(PROFILE_FEATURES, stats, strict=True)
    ]


def _fit_kmeans_with_retries(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a poor initialization leaves a cluster empty."""
    for seed in _SEEDS:
        model = KMeans(k=num_clusters, seed=seed, initSteps=2 + seed, maxIter=200).fit(
            features_df
        )
        if min(model.summary.clusterSizes) > 0:
            return model
    raise RuntimeError(
        f"k-means did not fill {num_clusters} classes from any of {len(_SEEDS)} starts"
    )
