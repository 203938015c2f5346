"""Liquidity queries over the live order books."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import liquidity
from marketlake.queries.dataset import Dataset


def book_depth_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's depth and imbalance within 1, 2, 5 and 10 percent of its mid price."""
    return liquidity.book_depth_bands(Dataset(spark, data_dir).accepted_books())


def book_fill_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average fill price to buy or sell 100 and 5,000 tokens against each book."""
    return liquidity.book_fill_cost(Dataset(spark, data_dir).accepted_books())


def book_level_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liquidity added and removed per price level between a token's consecutive books."""
    return liquidity.book_level_flow(Dataset(spark, data_dir).accepted_books())


def book_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely book updates follow the 30-second cadence, per token and day."""
    return liquidity.book_cadence(Dataset(spark, data_dir).snapshots())


def time_weighted_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly time-weighted spread, depth and imbalance per token."""
    return liquidity.time_weighted_liquidity(Dataset(spark, data_dir).snapshots())


def yes_no_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether YES and NO prices sum to one dollar, per market and 30-second window."""
    dataset = Dataset(spark, data_dir)
    return liquidity.yes_no_parity(dataset.snapshots(), dataset.latest_tokens())


def smoothed_mid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each market's YES mid price with a one-minute half-life."""
    return liquidity.smoothed_mid_price(Dataset(spark, data_dir).snapshots())
