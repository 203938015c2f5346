"""Queries on the market listing and the polled market versions."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import market_history
from marketlake.operators import markets
from marketlake.queries.dataset import LISTING_TIME, Dataset
from marketlake.sources import scrapes


def scan_market_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the market ID and category columns from the category lookup table."""
    return scrapes.scan_market_meta(spark, Dataset(spark, data_dir).path("market_meta"))


def filter_complete_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing rows that have a condition ID and both token IDs."""
    return markets.filter_complete_markets(
        Dataset(spark, data_dir).table("raw_markets")
    )


def join_market_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each listing row to its category, defaulting to ``unknown``."""
    data = Dataset(spark, data_dir)
    return markets.join_market_category(
        data.table("raw_markets"), data.table("market_meta")
    )


def shape_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert complete listing rows to market versions without enforcing table constraints."""
    complete_df = markets.filter_complete_markets(join_market_category(spark, data_dir))
    return markets.to_market_versions(complete_df, LISTING_TIME)


def markets_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each market."""
    return markets.markets_latest(Dataset(spark, data_dir).table("market_versions"))


def market_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's current YES and NO token IDs."""
    return markets.market_token_index(Dataset(spark, data_dir).latest_tokens())


def market_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each market's tokens, question, category and status."""
    return market_history.market_change_history(
        Dataset(spark, data_dir).table("market_versions")
    )


def link_market_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into connected components linked by shared condition IDs or tokens."""
    return market_history.link_market_listings(
        Dataset(spark, data_dir).table("raw_markets")
    )
