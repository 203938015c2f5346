"""File-based feed sources for streaming tests."""

from marketlake.queries.dataset import TABLES
from marketlake.sources.feeds import read_feed
from tests.rows import make_df

TRADES = "live_trades"
BOOKS = "live_books"
VERSIONS = "market_versions"


class FeedFolders:
    """Feed directories that a test can append events to and read as streams."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        for feed_name in (TRADES, BOOKS, VERSIONS):
            (folder / feed_name).mkdir(parents=True)

    def deliver(self, feed_name, events):
        events = (
            make_df(TABLES[feed_name], events) if isinstance(events, list) else events
        )
        events.coalesce(1).write.parquet(str(self.folder / feed_name), mode="append")

    def streams(self, *feed_names):
        return [
            read_feed(
                self.spark, str(self.folder / feed_name), TABLES[feed_name], max_files=1
            )
            for feed_name in feed_names
        ]
