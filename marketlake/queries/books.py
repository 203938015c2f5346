"""Queries for each step of transforming a raw order book or scraped line into a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlake.folders import materialize
from marketlake.functions import books as measures
from marketlake.operators import book_lines, books
from marketlake.operators.rejects import REJECT_REASON_COLUMN
from marketlake.queries.dataset import Dataset


def book_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return best quotes, mid, spread, depth, imbalance and level counts per accepted live book."""
    return Dataset(spark, data_dir).snapshots()


def parse_book_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scraped line into a raw order book, or report its parse error."""
    return book_lines.parse_book_json(Dataset(spark, data_dir).table("book_lines"))


def classify_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scraped line's validation result and whether its file failed."""
    dataset = Dataset(spark, data_dir)
    validated = book_lines.validate_lines(
        dataset.table("book_lines"), dataset.latest_tokens()
    )
    line_results = materialize(validated.select("line_id", "file_name", "verdict"))
    return book_lines.flag_failed_files(line_results).select(
        *line_results.columns, "file_failed"
    )


def filter_book_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key columns of live books that have a market, a token and a timestamp."""
    books_with_keys = books.filter_book_keys(
        Dataset(spark, data_dir).table("live_books")
    )
    return books_with_keys.select("event_id", "market", "asset_id", "ts_ms")


def parse_book_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each live book's levels into numbers and report any validation error."""
    parsed = books.parse_book_levels(Dataset(spark, data_dir).table("live_books"))
    return parsed.select("event_id", "bids", "asks", "level_fault")


def filter_uncrossed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live books with valid levels and a positive spread."""
    return _select_valid_books(
        spark, data_dir, "market", "asset_id", "best_bid", "best_ask"
    )


def join_books_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live book with its YES/NO outcome and its first failed validation check."""
    dataset = Dataset(spark, data_dir)
    validated = books.join_books_markets(
        dataset.table("live_books"), dataset.latest_tokens()
    )
    return validated.select(
        "event_id", "condition_id", "asset_id", "is_yes", REJECT_REASON_COLUMN
    )


def best_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest bid and lowest ask of each valid live book."""
    return _select_valid_books(spark, data_dir, "best_bid", "best_ask")


def mid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mid price of each valid live book."""
    return _select_valid_books(spark, data_dir, "mid_price")


def spread_bps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spread of each valid live book, in basis points of its mid price."""
    return _select_valid_books(spark, data_dir, "spread_bps")


def book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid and ask dollar depth within 5% of the mid price for each valid live book."""
    return _select_valid_books(spark, data_dir, "depth_bid_5pct", "depth_ask_5pct")


def book_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid side's share of the depth for each valid live book."""
    return _select_valid_books(spark, data_dir, "imbalance")


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bid and ask levels in each valid live book."""
    return _select_valid_books(spark, data_dir, "bid_levels", "ask_levels")


def book_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live book's raw and parsed timestamp; the latter is null if parsing fails."""
    timestamp = measures.parse_book_timestamp(col("ts_ms")).alias("timestamp")
    return (
        Dataset(spark, data_dir)
        .table("live_books")
        .select("event_id", "ts_ms", timestamp)
    )


def _select_valid_books(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    books_with_metrics = books.add_book_metrics(
        Dataset(spark, data_dir).table("live_books")
    )
    return books.filter_uncrossed_books(books_with_metrics).select("event_id", *columns)
