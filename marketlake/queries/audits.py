"""Data quality queries that reconcile the sources with each other."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import audits
from marketlake.queries.dataset import Dataset


def compare_canonical_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bulk and lenient parsing for each raw token label and direction in the history."""
    return audits.compare_canonical_paths(Dataset(spark, data_dir).table("raw_trades"))


def reconcile_live_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each live transaction has the same canonical trades in the history."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_live_history(
        dataset.live_trades(), dataset.history_trades()
    )


def find_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade feed gaps longer than two minutes during which markets were trading."""
    dataset = Dataset(spark, data_dir)
    return audits.find_feed_outages(
        dataset.table("live_trades"), dataset.history_trades()
    )


def repeated_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicate rows inflate each market's monthly trade totals."""
    return audits.audit_duplicate_fills(Dataset(spark, data_dir).history_trades())


def reconcile_market_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each listed market's reported volume and lifetime with its scraped trades."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_market_volume(
        dataset.table("raw_markets"), dataset.table("raw_trades")
    )


def trace_foreign_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live events whose token does not match their market, and the token's actual market."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_mismatched_tokens(
        dataset.table("live_trades"),
        dataset.table("live_books"),
        dataset.latest_tokens(),
    )


def market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources contain each market."""
    dataset = Dataset(spark, data_dir)
    return audits.market_coverage(
        listing=dataset.table("raw_markets"),
        versions=dataset.table("market_versions"),
        history=dataset.table("raw_trades"),
        trade_events=dataset.table("live_trades"),
        book_events=dataset.table("live_books"),
    )
