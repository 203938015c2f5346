"""Access to a directory of raw Parquet tables and the canonical datasets derived from them."""

import posixpath
import re
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.folders import frozen
from marketlake.operators.books import build_book_snapshots, join_books_markets
from marketlake.operators.markets import (
    get_latest_attributes,
    validate_listing,
    with_tokens,
)
from marketlake.operators.rejects import filter_accepted, with_ingested_at
from marketlake.operators.trades import history_trades, live_trades
from marketlake.session import configure, run_concurrently
from marketlake.sources.feeds import read_feed
from marketlake.storage.store import Store
from marketlake.storage.table import Table

# Default timestamps for the queries, fixed so that results are reproducible.
LISTING_TIME = datetime(2025, 1, 1, tzinfo=UTC)
RUN_TIME = datetime(2025, 2, 28, 12, tzinfo=UTC)

TABLES = {
    "raw_markets": schemas.RAW_MARKETS,
    "market_meta": schemas.MARKET_META,
    "market_versions": schemas.MARKET_VERSIONS,
    "raw_trades": schemas.RAW_TRADES,
    "live_trades": schemas.LIVE_TRADES,
    "live_books": schemas.LIVE_BOOKS,
    "book_lines": schemas.BOOK_LINES,
    "market_epochs": schemas.MARKET_EPOCHS,
}


class Dataset:
    """Reader for the tables at ``<data_dir>/<name>.parquet``, each a file or a directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self._data_dir = str(data_dir)

    def path(self, name: str) -> str:
        return posixpath.join(self._data_dir, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
            self.path(name)
        )

    def feed(self, name: str) -> DataFrame:
        """Read a logged feed as a stream. The file source accepts a single file only via a glob."""
        escaped_dir = re.sub(r"[][*?{}\\]", r"\\\g<0>", self._data_dir)
        return read_feed(
            self.spark, posixpath.join(escaped_dir, f"{{{name}.parquet}}"), TABLES[name]
        )

    def latest_tokens(self) -> DataFrame:
        """Return the ``asset_ids`` of each market's latest version."""
        return get_latest_attributes(self.table("market_versions"), "asset_ids")

    def listed_markets(self, now: datetime = LISTING_TIME) -> DataFrame:
        """Return the market versions that the listing load would write."""
        return filter_accepted(
            validate_listing(self.table("raw_markets"), self.table("market_meta"), now)
        )

    def history_trades(self, now: datetime = RUN_TIME) -> DataFrame:
        """Return the trades that the historical load would write."""
        return history_trades(self.table("raw_trades"), self.table("raw_markets"), now)

    def live_trades(self) -> DataFrame:
        """Return the trades that trade feed ingestion would write."""
        return live_trades(with_tokens(self.table("live_trades"), self.latest_tokens()))

    def accepted_books(self) -> DataFrame:
        """Return the accepted books from the book feed, with their metrics and price levels."""
        return filter_accepted(
            join_books_markets(self.table("live_books"), self.latest_tokens())
        )

    def snapshots(self) -> DataFrame:
        """Return one snapshot per accepted book in the book feed."""
        return build_book_snapshots(self.table("live_books"), self.latest_tokens())

    def store(
        self,
        *,
        markets: DataFrame | None = None,
        trades: DataFrame | None = None,
        snapshots: DataFrame | None = None,
        shuffle: bool = True,
    ) -> Store:
        """Create a scratch store populated with the given DataFrames, for a job to run against.

        Rows are sorted in key ranges of bounded size. With ``shuffle=False``, each input partition
        is sorted by a single task and written to its own files.
        """

        def load_table(table: Table, df: DataFrame) -> None:
            if shuffle:
                # Computing range boundaries takes extra passes; materialize to avoid recomputation.
                with frozen(df) as materialized_df:
                    table.append(materialized_df)
            else:
                table.append(df, shuffle=False)

        store = Store.scratch(self.spark)
        load_jobs = [
            partial(load_table, table, with_ingested_at(df, RUN_TIME))
            for table, df in zip(
                store.main_tables, (markets, trades, snapshots), strict=True
            )
            if df is not None
        ]
        run_concurrently(self.spark, *load_jobs)
        return store

    def store_with_markets(self) -> Store:
        """Create a scratch store populated with all polled market versions."""
        return self.store(markets=self.table("market_versions"))
