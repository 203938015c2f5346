"""Streaming as-of join of each live trade to the prevailing quote for its token.

A stream-stream join needs a watermark and would drop books that arrive behind it, so both sides
are persisted in tables instead. Each batch joins its own trades and rejoins the stored trades that
its books could affect. When two matches are merged, the one with the more recent quote is kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake.functions.times import MINUTE, add_seconds, time_bucket_index
from marketlake.operators.books import BOOK_ORDER
from marketlake.operators.relational import (
    cached,
    explode_literals,
    skew_aware_join,
    union_all,
)
from marketlake.operators.series import asof_join
from marketlake.operators.summaries import AggregationSpec
from marketlake.schemas import TableSpec
from marketlake.storage.store import Store
from marketlake.storage.table import Table
from marketlake.streaming.jobs import BATCH_ID, MicroBatch, StreamJob
from marketlake.streaming.market_views import union_feeds, split_trades_and_snapshots
from marketlake.streaming.tokens import KnownTokens
from marketlake.streaming.upserts import UpsertSpec, UpsertTable, compact_batches

# How long a quote remains valid, in seconds.
QUOTE_TTL = MINUTE

_TOKEN_KEY = ("condition_id", "asset_id")
_TRADE_COLUMNS = {
    "timestamp": "timestamp",
    "event_id": "bigint",
    "condition_id": "string",
    "asset_id": "string",
    "price": "double",
}

QUOTE_LOG = TableSpec(
    name="quote_log",
    columns={
        "condition_id": "string",
        "asset_id": "string",
        "timestamp": "timestamp",
        "event_id": "bigint",
        "best_bid": "double",
        "best_ask": "double",
    },
    sort_by=("timestamp",),
    month_of="timestamp",
    bookkeeping={BATCH_ID: "bigint"},
)

TRADE_QUOTES = UpsertSpec(
    name="trade_quotes",
    columns={
        **_TRADE_COLUMNS,
        "quote": """struct<
            timestamp: timestamp, event_id: bigint, best_bid: double, best_ask: double
        >""",
    },
    summary=AggregationSpec(key=tuple(_TRADE_COLUMNS), folds={"quote": "max"}),
    month_of="timestamp",
    keyed_by_event=True,
    query="""
        SELECT event_id, condition_id, asset_id, timestamp, price,
               quote.event_id AS book_event_id, quote.best_bid, quote.best_ask,
               unix_millis(timestamp) - unix_millis(quote.timestamp) AS quote_age_ms,
               price < quote.best_bid OR price > quote.best_ask AS outside_quotes,
               yyyymm
        FROM merged
    """,
)


def to_trade_quote_parts(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join live trades to ``quotes``, returning partial aggregates for ``trade_quotes``."""
    join_inputs = trades.select(*_TRADE_COLUMNS), quotes.select(*QUOTE_LOG.columns)
    joined_df = asof_join(
        *join_inputs,
        _TOKEN_KEY,
        "timestamp",
        BOOK_ORDER,
        QUOTE_TTL,
        shared_moments=False,
    )
    return joined_df.withColumnRenamed("match", "quote")


def stream_trade_quotes(store: Store, trades: DataFrame, books: DataFrame) -> StreamJob:
    """Build the job that maintains the ``trade_quotes`` view.

    The view pairs every trade with the latest book that is at most one minute old.
    """
    trade_quotes = UpsertTable(store, TRADE_QUOTES)
    quote_log = store.side_table(QUOTE_LOG)
    token_cache = KnownTokens(store)

    def write_batch(batch: MicroBatch) -> None:
        valid_trades, snapshots = split_trades_and_snapshots(
            batch.rows, token_cache.versions_for(batch.rows)
        )
        with (
            cached(valid_trades.select(*_TRADE_COLUMNS)) as new_trades,
            cached(snapshots.select(*QUOTE_LOG.columns)) as new_quotes,
        ):
            trade_dfs, quote_dfs = [new_trades], [new_quotes]
            if batch.id > 0:
                trade_dfs.append(
                    _read_within_quote_ttl(trade_quotes.parts, new_quotes, +1).select(
                        *_TRADE_COLUMNS
                    )
                )
                quote_dfs.append(
                    _read_within_quote_ttl(quote_log, new_trades, -1).select(
                        *QUOTE_LOG.columns
                    )
                )
            trade_quotes.upsert(
                batch, to_trade_quote_parts(union_all(trade_dfs), union_all(quote_dfs))
            )
            batch.append(quote_log, new_quotes, ["event_id"])

    def compact_tables(after_batch_id: int) -> None:
        trade_quotes.compact(after_batch_id)
        compact_batches(quote_log, after_batch_id)

    events = union_feeds(trades, books)
    tables = [trade_quotes.parts, quote_log]
    return StreamJob(
        store,
        TRADE_QUOTES.name,
        events,
        tables,
        write_batch,
        compact_tables,
        token_cache.forget,
    )


def _read_within_quote_ttl(
    table: Table, events: DataFrame, direction: int
) -> DataFrame:
    """Read rows for the events' tokens within ``QUOTE_TTL`` after (+1) or before (-1) an event.

    Rows are matched by time bucket, so the result may include some just outside that range.
    """
    event_time = col("timestamp")
    bounds_df = events.select(
        *_TOKEN_KEY,
        "timestamp",
        explode_literals([0, direction * QUOTE_TTL]).alias("shift"),
    )
    bounds_df = bounds_df.withColumn("timestamp", add_seconds(event_time, col("shift")))
    time_bucket = time_bucket_index(event_time, QUOTE_TTL).alias("_slot")
    stored_df = table.read_around(bounds_df).select("*", time_bucket)
    return skew_aware_join(
        stored_df,
        bounds_df.select(*_TOKEN_KEY, time_bucket).distinct(),
        [*_TOKEN_KEY, "_slot"],
        "left_semi",
    )
