"""Approximate queries with stated error bounds, for metrics too costly to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import estimates
from marketlake.queries.dataset import Dataset
from marketlake.streaming.feed_health import (
    get_heavy_hitter_markets,
    stream_heavy_markets,
)


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles per month and overall."""
    return estimates.approx_trade_size_quantiles(
        Dataset(spark, data_dir).history_trades()
    )


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transactions and traded markets per day and over the trailing 30 days."""
    return estimates.approx_distinct_activity(Dataset(spark, data_dir).history_trades())


def approx_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event delivery lag per live feed and day."""
    dataset = Dataset(spark, data_dir)
    return estimates.approx_feed_lag(
        dataset.table("live_trades"), dataset.table("live_books")
    )


def approx_heavy_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade feed to find heavy hitters: markets with at least 1% of its events."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store()
    stream_heavy_markets(store, dataset.feed("live_trades")).catch_up()
    return get_heavy_hitter_markets(store)
