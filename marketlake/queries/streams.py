"""Queries that replay the logged feeds through a streaming job and read its output table."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics.market_history import market_origins
from marketlake.plans import mending, repairs
from marketlake.queries.dataset import RUN_TIME, Dataset
from marketlake.schemas import MONTH_COLUMN, SNAPSHOT, TRADE
from marketlake.session import run_concurrently
from marketlake.storage.store import Store
from marketlake.streaming import feed_health, ingest, market_views, trade_quotes
from marketlake.streaming.upserts import UpsertSpec, UpsertTable


def stream_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trade feed and return the trades table."""
    data = Dataset(spark, data_dir)
    store = data.store_with_markets()
    ingest.stream_trades(store, data.feed("live_trades")).catch_up()
    return store.trades.read().select("event_id", *TRADE)


def readmit_quarantined_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess trades quarantined on arrival and return those a later market version validates."""
    data = Dataset(spark, data_dir)
    store = data.store_with_markets()
    ingest.stream_trades(
        store, data.feed("live_trades"), tokens_on_arrival=True
    ).catch_up()
    return repairs.readmit_quarantined_trades(store)


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and backfill a store, repair its tables and views, and return per-market totals."""
    data = Dataset(spark, data_dir)
    store = data.store()
    history_trades = data.history_trades()
    version_feed, *event_feeds = map(
        data.feed, ("market_versions", "live_trades", "live_books")
    )
    ingest.LiveIngestor(store, version_feed, *event_feeds).catch_up()
    run_concurrently(
        spark,
        market_views.stream_minute_bars(store, event_feeds[0]).catch_up,
        market_views.stream_market_state(store, *event_feeds).catch_up,
        trade_quotes.stream_trade_quotes(store, *event_feeds).catch_up,
        lambda: repairs.backfill_trade_gaps(store, history_trades, RUN_TIME),
    )
    mending.repair_store(store, history_trades, RUN_TIME)
    return mending.market_totals(store)


def stream_sample_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the order book feed to 30-second windows and return the stored snapshots."""
    data = Dataset(spark, data_dir)
    store = data.store_with_markets()
    ingest.stream_sample_books(store, data.feed("live_books")).catch_up()
    return ingest.read_live_samples(store).select("window_start", "event_id", *SNAPSHOT)


def stream_market_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the metadata feed to the imported listing and return each market's latest version."""
    data = Dataset(spark, data_dir)
    store = data.store(markets=data.listed_markets())
    ingest.stream_market_updates(store, data.feed("market_versions")).catch_up()
    return market_origins(store.markets.read()).drop(
        "resolution_time", "created_at", "neg_risk"
    )


def stream_market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds and return each market's latest trade, totals and latest YES quote."""
    data = Dataset(spark, data_dir)
    store = data.store_with_markets()
    feeds = data.feed("live_trades"), data.feed("live_books")
    market_views.stream_market_state(store, *feeds).catch_up()
    return _view(store, market_views.MARKET_STATE)


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade feed into one-minute OHLC bars of the YES price."""
    data = Dataset(spark, data_dir)
    store = data.store_with_markets()
    market_views.stream_minute_bars(store, data.feed("live_trades")).catch_up()
    return _view(store, market_views.MINUTE_BARS).drop("net_sign")


def stream_trade_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each live trade to the prevailing quote for its token."""
    data = Dataset(spark, data_dir)
    store = data.store_with_markets()
    feeds = data.feed("live_trades"), data.feed("live_books")
    trade_quotes.stream_trade_quotes(store, *feeds).catch_up()
    return _view(store, trade_quotes.TRADE_QUOTES)


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages in the trade feed."""
    data = Dataset(spark, data_dir)
    store = data.store()
    feed_health.stream_drop_replays(store, data.feed("live_trades")).catch_up()
    return _view(store, feed_health.UNIQUE_TRADE_EVENTS)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each market's live messages, splitting on gaps longer than two minutes."""
    data = Dataset(spark, data_dir)
    store = data.store()
    feeds = data.feed("live_trades"), data.feed("live_books")
    feed_health.stream_feed_sessions(store, *feeds).catch_up()
    return _view(store, feed_health.FEED_SESSIONS)


def _view(store: Store, spec: UpsertSpec) -> DataFrame:
    return UpsertTable(store, spec).read().drop(MONTH_COLUMN)
