"""Queries that populate a scratch store, run a maintenance job on it and return the result."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics.volume import volume_by_tier
from marketlake.folders import materialize
from marketlake.operators.rejects import with_ingested_at
from marketlake.operators.relational import union_all
from marketlake.plans import retention
from marketlake.plans.orderbooks import import_book_lines
from marketlake.queries.dataset import RUN_TIME, Dataset
from marketlake.schemas import MARKET_VERSIONS, MONTH_COLUMN, SNAPSHOT, TRADE
from marketlake.storage.store import Store
from marketlake.storage.table import ALL_TIERS
from marketlake.storage.tiers import ARCHIVE

ARCHIVE_RUNS = (datetime(2025, 1, 15, tzinfo=UTC), RUN_TIME)
RANGE_START = datetime(2024, 2, 15, tzinfo=UTC)
RANGE_END = datetime(2025, 2, 27, tzinfo=UTC)


def compact_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the markets table to the latest version of each market and return it."""
    store = Dataset(spark, data_dir).store_with_markets()
    retention.compact_markets(store)
    return store.markets.read().select(*MARKET_VERSIONS)


def split_hot_cold(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Move facts at least three days old to the cold tier, then summarize by tier and month."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store(
        trades=dataset.history_trades(), snapshots=dataset.snapshots()
    )
    retention.split_hot_cold(store, as_of)
    return retention.summarize_tiers(store)


def expire_trades(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Delete trades at least one year old and return the remaining rows."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store(trades=dataset.history_trades())
    retention.expire_trades(store, as_of)
    return store.trades.read().select(*TRADE)


def expire_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Delete snapshots at least six months old and return the remaining rows."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store(snapshots=dataset.snapshots())
    retention.expire_snapshots(store, as_of)
    return store.snapshots.read().select("event_id", *SNAPSHOT)


def archive_trades(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = ARCHIVE_RUNS
) -> DataFrame:
    """Run the archive job as of each of the given times and return the archived trades."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store(trades=dataset.history_trades())
    for as_of in run_times:
        retention.archive_trades(store, as_of)
    return store.trades.read(places=[ARCHIVE]).select(*TRADE, MONTH_COLUMN)


def run_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run the scheduled retention job and report the outcome for each table's rows."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store(
        markets=dataset.table("market_versions"),
        trades=dataset.history_trades(),
        snapshots=dataset.snapshots(),
    )
    return retention.run_retention(store, as_of)


def read_trades_across_tiers(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Apply tiering, read a time range across all tiers and aggregate by market and tier."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store(trades=dataset.history_trades())
    retention.age_rows(store.trades, RUN_TIME, retention.TRADE_RETENTION_RULES)
    return volume_by_tier(store.trades.read(start, end, ALL_TIERS))


def serve_whole_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Summarize both fact tables from a new SQL reader at four stages of the store lifecycle."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store()
    summaries = [_query_from_new_catalog(store, "created")]

    store.markets.append(dataset.table("market_versions"), shuffle=False)
    store.trades.append(dataset.history_trades())
    import_book_lines(store, dataset.table("book_lines"), RUN_TIME)
    summaries.append(_query_from_new_catalog(store, "loaded"))

    retention.apply_retention(store, as_of)
    summaries.append(_query_from_new_catalog(store, "aged"))

    store.trades.append(
        with_ingested_at(dataset.live_trades(), RUN_TIME), shuffle=False
    )
    store.snapshots.append(
        with_ingested_at(dataset.snapshots(), RUN_TIME), shuffle=False
    )
    return union_all([*summaries, _query_from_new_catalog(store, "appended")])


def _query_from_new_catalog(store: Store, stage: str) -> DataFrame:
    """Under another database name, the catalog knows nothing of the store but its folder."""
    database = f"{store.database.name}_{stage}"
    reader = Store(store.spark, store.root.path, database).open()
    queries = [f"""
        SELECT '{stage}' AS stage, '{name}' AS table_name, count(*) AS row_count,
               count(DISTINCT condition_id) AS market_count,
               min(timestamp) AS first_at, max(timestamp) AS last_at
        FROM {database}.{name}
        """ for name in ("trades", "orderbook_snapshots")]
    return materialize(reader.spark.sql(" UNION ALL ".join(queries)))
