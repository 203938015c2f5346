"""Streaming views for real-time consumers: minute bars and current market state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from marketlake.functions.times import MINUTE
from marketlake.operators.bars import BAR_AGGREGATION, BAR_COLUMNS, to_partial_bars
from marketlake.operators.books import BOOK_ORDER, build_book_snapshots
from marketlake.operators.markets import with_tokens
from marketlake.operators.relational import union_all
from marketlake.operators.summaries import AggregationSpec
from marketlake.operators.trades import live_trades
from marketlake.storage.store import Store
from marketlake.streaming.jobs import MicroBatch, StreamJob
from marketlake.streaming.tokens import KnownTokens
from marketlake.streaming.upserts import UpsertSpec, UpsertTable

MINUTE_BARS = UpsertSpec(
    name="minute_bars",
    columns={
        "condition_id": "string",
        "bar_start": "timestamp",
        "opening": "struct<timestamp: timestamp, tiebreak: bigint, price: double>",
        "closing": "struct<timestamp: timestamp, tiebreak: bigint, price: double>",
        "high_price": "double",
        "low_price": "double",
        "trade_count": "bigint",
        "net_sign": "bigint",
        "buy_dollars": "double",
        "sell_dollars": "double",
        "weighted_prices": "double",
        "weights": "double",
    },
    summary=BAR_AGGREGATION,
    month_of="bar_start",
    query=f"SELECT {', '.join(BAR_COLUMNS)}, yyyymm FROM merged",
)

MARKET_STATE = UpsertSpec(
    name="market_state",
    columns={
        "condition_id": "string",
        "trade": """struct<
            timestamp: timestamp, event_id: bigint, canonical_price: double, trade_sign: tinyint
        >""",
        "trade_count": "bigint",
        "dollar_volume": "double",
        "quote": """struct<
            timestamp: timestamp, event_id: bigint,
            best_bid: double, best_ask: double, mid_price: double, imbalance: double
        >""",
    },
    summary=AggregationSpec(
        key=("condition_id",),
        folds={
            "trade": "max",
            "trade_count": "sum",
            "dollar_volume": "sum",
            "quote": "max",
        },
    ),
    query="""
        SELECT condition_id,
               trade.canonical_price AS last_price,
               trade.trade_sign AS last_sign,
               trade.timestamp AS last_trade_at,
               coalesce(trade_count, 0) AS trade_count,
               coalesce(dollar_volume, 0) AS dollar_volume,
               quote.best_bid, quote.best_ask, quote.mid_price, quote.imbalance,
               quote.timestamp AS quote_at
        FROM merged
    """,
)


def union_feeds(trades: DataFrame, books: DataFrame) -> DataFrame:
    """Union the trade and book feeds so that they share micro-batches and a checkpoint."""
    return union_all(
        [
            trades.withColumn("is_trade", lit(True)),
            books.withColumn("is_trade", lit(False)),
        ]
    )


def split_trades_and_snapshots(
    events: DataFrame, latest_tokens: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch of :func:`union_feeds` into valid trades and book snapshots."""
    return (
        live_trades(with_tokens(events.filter("is_trade"), latest_tokens)),
        build_book_snapshots(events.filter(~col("is_trade")), latest_tokens),
    )


def to_minute_bar_parts(trades: DataFrame) -> DataFrame:
    """Convert live trades to partial aggregates for ``minute_bars``."""
    return to_partial_bars(trades, MINUTE, tiebreak="event_id")


def to_market_state_parts(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Convert live trades and book snapshots to partial aggregates for ``market_state``."""
    trade_parts = trades.select(
        "condition_id",
        struct("timestamp", "event_id", "canonical_price", "trade_sign").alias("trade"),
        lit(1).alias("trade_count"),
        "dollar_volume",
    )
    quote_parts = snapshots.filter("is_yes").select(
        "condition_id",
        struct(*BOOK_ORDER, "best_bid", "best_ask", "mid_price", "imbalance").alias(
            "quote"
        ),
    )
    return union_all([trade_parts, quote_parts])


def stream_minute_bars(store: Store, events: DataFrame) -> StreamJob:
    """Build the job that maintains the ``minute_bars`` view.

    Late trades update their bar, with no limit on lateness.
    """
    token_cache = KnownTokens(store)

    def compute_changes(batch: MicroBatch) -> DataFrame:
        latest_tokens = token_cache.versions_for(batch.rows)
        return to_minute_bar_parts(live_trades(with_tokens(batch.rows, latest_tokens)))

    return UpsertTable(store, MINUTE_BARS).job(
        events, compute_changes, token_cache.forget
    )


def stream_market_state(store: Store, trades: DataFrame, books: DataFrame) -> StreamJob:
    """Build the job that maintains the ``market_state`` view.

    The view holds each market's latest trade, running totals and latest YES quote. Ordering is by
    event time, so a late-arriving event never overwrites newer state.
    """
    token_cache = KnownTokens(store)

    def compute_changes(batch: MicroBatch) -> DataFrame:
        latest_tokens = token_cache.versions_for(batch.rows)
        return to_market_state_parts(
            *split_trades_and_snapshots(batch.rows, latest_tokens)
        )

    events = union_feeds(trades, books)
    return UpsertTable(store, MARKET_STATE).job(
        events, compute_changes, token_cache.forget
    )
