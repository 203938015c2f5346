"""Transform raw order books into snapshots with liquidity metrics.

A raw book has ``market``, ``asset_id``, ``ts_ms``, ``bids`` and ``asks``, with all values as
strings. Unlike trades, NO-token books are only flagged: their prices are not converted to YES
prices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get

from marketlake.functions.books import (
    best_quotes,
    book_depth,
    book_imbalance,
    parse_book_timestamp,
    has_levels,
    is_uncrossed,
    level_counts,
    levels_are_finite,
    mid_price,
    parse_levels,
    spread_bps,
)
from marketlake.functions.times import time_bucket_start
from marketlake.functions.values import holds, is_non_empty
from marketlake.operators.markets import with_tokens
from marketlake.operators.rejects import (
    REJECT_REASON_COLUMN,
    filter_accepted,
    first_failed_check,
)
from marketlake.operators.relational import (
    with_columns_evaluated_once,
    get_max_row_per_key,
)
from marketlake.schemas import SNAPSHOT

SAMPLE_SECONDS = 30
SAMPLE_KEY = ("window_start", "condition_id", "asset_id")

# Order books by timestamp, breaking ties by delivery order.
BOOK_ORDER = ("timestamp", "event_id")


def _has_keys() -> Column:
    return (
        is_non_empty(col("market"))
        & is_non_empty(col("asset_id"))
        & is_non_empty(col("ts_ms"))
    )


def filter_book_keys(books: DataFrame) -> DataFrame:
    """Keep raw books with a non-empty ``market``, ``asset_id`` and ``ts_ms``."""
    return books.filter(_has_keys())


def parse_book_levels(books: DataFrame) -> DataFrame:
    """Parse bid and ask levels as numbers, and add the best quotes and ``level_fault``.

    ``level_fault`` is ``empty_book`` if either side has no levels, ``bad_level`` if any value is
    not a finite decimal, ``bad_quotes`` if the book is locked, crossed or has a zero best bid,
    and null otherwise.
    """
    bids, asks = col("bids"), col("asks")
    best_bid, best_ask = best_quotes(bids, asks)
    level_error = first_failed_check(
        empty_book=has_levels(bids) & has_levels(asks),
        bad_level=levels_are_finite(bids) & levels_are_finite(asks),
        bad_quotes=is_uncrossed(col("best_bid"), col("best_ask")),
    )
    return (
        with_columns_evaluated_once(
            books, bids=parse_levels(bids), asks=parse_levels(asks)
        )
        .withColumns({"best_bid": best_bid, "best_ask": best_ask})
        .withColumn("level_fault", level_error)
    )


def filter_uncrossed_books(parsed_books: DataFrame) -> DataFrame:
    """Keep parsed books with valid levels on both sides and a positive spread."""
    return parsed_books.filter(col("level_fault").isNull()).drop("level_fault")


def add_book_metrics(books: DataFrame) -> DataFrame:
    """Add all snapshot columns that do not depend on the market's tokens to raw books.

    Metrics are computed before the token lookup so that, if the join needs a shuffle, it moves
    a few numbers per book instead of the level arrays.
    """
    bids, asks = col("bids"), col("asks")
    bid, ask = col("best_bid"), col("best_ask")
    depth_bid, depth_ask = book_depth(bids, asks, col("mid_price"))
    bid_levels, ask_levels = level_counts(bids, asks)
    return (
        parse_book_levels(books)
        .withColumns(
            {
                "condition_id": col("market"),
                "mid_price": mid_price(bid, ask),
                "spread_bps": spread_bps(bid, ask),
                "bid_levels": bid_levels,
                "ask_levels": ask_levels,
                "timestamp": parse_book_timestamp(col("ts_ms")),
            }
        )
        .withColumns({"depth_bid_5pct": depth_bid, "depth_ask_5pct": depth_ask})
        .withColumn(
            "imbalance", book_imbalance(col("depth_bid_5pct"), col("depth_ask_5pct"))
        )
    )


def validate_books(enriched_books: DataFrame) -> DataFrame:
    """Add ``is_yes`` and ``reject_reason`` to books enriched with metrics and ``asset_ids``.

    A book whose token does not belong to the market is not rejected; its ``is_yes`` is false.
    """
    reason = coalesce(
        first_failed_check(
            missing_key=_has_keys(), unknown_market=col("asset_ids").isNotNull()
        ),
        col("level_fault"),
        first_failed_check(bad_timestamp=col("timestamp").isNotNull()),
    )
    is_yes = holds(col("asset_id") == get("asset_ids", 0))
    return enriched_books.withColumns(
        {"is_yes": is_yes, REJECT_REASON_COLUMN: reason}
    ).drop("asset_ids")


def join_books_markets(books: DataFrame, latest_markets: DataFrame) -> DataFrame:
    """Add metrics to raw books and validate them against the latest markets, keeping all rows."""
    return validate_books(with_tokens(add_book_metrics(books), latest_markets)).drop(
        "level_fault"
    )


def build_book_snapshots(events: DataFrame, latest_markets: DataFrame) -> DataFrame:
    """Build one snapshot, including its ``event_id``, for each valid book from the live feed."""
    return filter_accepted(join_books_markets(events, latest_markets)).select(
        "event_id", *SNAPSHOT
    )


def sample_books(
    snapshots: DataFrame, window_seconds: int = SAMPLE_SECONDS
) -> DataFrame:
    """Return the latest snapshot per token in each tumbling window of ``window_seconds``."""
    windowed = snapshots.select(
        time_bucket_start(col("timestamp"), window_seconds).alias("window_start"), "*"
    )
    return get_max_row_per_key(windowed, SAMPLE_KEY, BOOK_ORDER)
