"""Queries that write, repair or audit the tables of a scratch store and read the result back."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.folders import frozen
from marketlake.operators.markets import with_tokens_asof_arrival
from marketlake.operators.rejects import with_ingested_at
from marketlake.operators.relational import union_all
from marketlake.operators.trades import live_trades
from marketlake.plans import history, orderbooks, repairs
from marketlake.queries.dataset import RUN_TIME, Dataset
from marketlake.schemas import MARKET_VERSIONS, MONTH_COLUMN, SNAPSHOT, TRADE


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, load the market versions, rerun creation and list its tables and views."""
    return Dataset(spark, data_dir).store_with_markets().create().describe()


def sink_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the polled market versions to the markets table and read them back."""
    data = Dataset(spark, data_dir)
    markets_table = data.store().markets
    markets_table.append(data.table("market_versions"))
    return markets_table.read().select(*MARKET_VERSIONS)


def sink_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical trades and read them back with their month partition column."""
    data = Dataset(spark, data_dir)
    trades_table = data.store().trades
    trades_table.append(data.history_trades())
    return trades_table.read().select(*TRADE, MONTH_COLUMN)


def sink_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live snapshots and read them back with their month partition column."""
    data = Dataset(spark, data_dir)
    snapshots_table = data.store().snapshots
    with frozen(with_ingested_at(data.snapshots(), RUN_TIME)) as snapshots_df:
        snapshots_table.append(snapshots_df)
    return snapshots_table.read().select("event_id", *SNAPSHOT, MONTH_COLUMN)


def reload_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table of historical trades with the live trades and read it back."""
    data = Dataset(spark, data_dir)
    trades_table = data.store(trades=data.history_trades()).trades
    trades_table.reload(with_ingested_at(data.live_trades(), RUN_TIME))
    return trades_table.read().select("event_id", *TRADE)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table after loading the listing, trade history and live books."""
    data = Dataset(spark, data_dir)
    store = data.store(
        markets=data.listed_markets(),
        trades=data.history_trades(),
        snapshots=data.snapshots(),
    )
    return store.table_row_counts()


def import_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the extracted order book scrape and return the stored snapshots."""
    data = Dataset(spark, data_dir)
    store = data.store_with_markets()
    orderbooks.import_book_lines(store, data.table("book_lines"), RUN_TIME)
    return store.snapshots.read().select("line_id", *SNAPSHOT)


def quarantine_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the historical trades the load rejects and return them with reject reasons."""
    data = Dataset(spark, data_dir)
    store = data.store()
    history.quarantine_trades(
        store, data.table("raw_trades"), data.table("raw_markets")
    )
    quarantine_table = store.side_table(history.HISTORY_QUARANTINE)
    return quarantine_table.read().select(*quarantine_table.spec.columns)


def check_trade_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades that violate the price, sign or volume invariants, per source and market."""
    data = Dataset(spark, data_dir)
    trades_df = union_all([data.history_trades(), data.live_trades()])
    return repairs.check_trade_invariants(data.store(), trades_df)


def backfill_trade_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill historical fills missing from a table of live trades and return the added rows."""
    data = Dataset(spark, data_dir)
    store = data.store(trades=data.live_trades())
    return repairs.backfill_trade_gaps(store, data.history_trades(), RUN_TIME)


def repair_flipped_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and return live trades whose YES/NO token mapping was swapped after they arrived."""
    data = Dataset(spark, data_dir)
    versions_df = data.table("market_versions")
    trades_df = live_trades(
        with_tokens_asof_arrival(data.table("live_trades"), versions_df)
    )
    return repairs.repair_flipped_trades(
        data.store(markets=versions_df, trades=trades_df)
    )
