"""Queries on prices and volume over the full trade history."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import prices, volume
from marketlake.queries.dataset import Dataset


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly OHLC bars of the YES price, with order flow and cumulative net trade sign."""
    return prices.price_bars(Dataset(spark, data_dir).history_trades())


def daily_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's forward-filled daily close, price change and seven-day volatility."""
    return prices.daily_price_series(Dataset(spark, data_dir).history_trades())


def price_before_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resolved market's price as of an hour, a day and a week before resolution."""
    data = Dataset(spark, data_dir)
    return prices.price_before_resolution(
        data.history_trades(), data.table("market_versions")
    )


def fit_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress one-minute YES price changes on net order flow for each market."""
    return prices.fit_price_impact(Dataset(spark, data_dir).history_trades())


def category_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume by current category and month, with subtotals and a grand total."""
    data = Dataset(spark, data_dir)
    return volume.category_volume_rollup(
        data.history_trades(), data.table("market_versions")
    )


def volume_by_category_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly volume by category as of the trade time and by current category."""
    data = Dataset(spark, data_dir)
    return volume.volume_by_category_as_of(
        data.history_trades(), data.table("market_versions")
    )


def top_markets_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten markets by dollar volume."""
    data = Dataset(spark, data_dir)
    return volume.top_markets_daily(
        data.history_trades(), data.table("market_versions")
    )


def transaction_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taker orders that swept multiple price levels."""
    return volume.transaction_sweeps(Dataset(spark, data_dir).history_trades())
