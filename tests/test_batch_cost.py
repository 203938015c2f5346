"""Test that the bytes read per micro-batch do not grow with the amount of stored history."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    rand,
    sequence,
    timestamp_seconds,
    xxhash64,
)

from marketlake.functions.times import DAY, HOUR
from marketlake.streaming import ingest
from tests.feeds import BOOKS, TRADES
from tests.rows import (
    NOON,
    book_event,
    snapshot,
    snapshots,
    trade,
    trade_event,
    trades,
    market_version,
    versions,
)

HISTORY_ROWS, BATCH_EVENTS = 40_000, 50
FEEDS = {
    TRADES: (ingest.stream_trades, trade_event, "trades", lambda: trades(trade())),
    BOOKS: (
        ingest.stream_sample_books,
        book_event,
        "snapshots",
        lambda: snapshots(snapshot()),
    ),
}
XFAIL_READS_FOOTERS = pytest.mark.xfail(
    reason="opens the footer of each file of its month, 8 KB apiece"
)


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    counters = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    before = counters.getLong("bytesRead")
    action()
    return counters.getLong("bytesRead") - before


def make_last_week_rows(template_df: DataFrame, num_copies: int) -> DataFrame:
    """Replicate a row with random timestamps in the seven days before yesterday (same month)."""
    seconds = NOON.timestamp() - DAY * (1 + 7 * rand(num_copies))
    replicated_df = template_df.withColumn(
        "event_id", explode(sequence(lit(-num_copies), lit(-1)))
    )
    return replicated_df.withColumn("timestamp", timestamp_seconds(seconds))


@pytest.mark.parametrize(
    "feed", [TRADES, pytest.param(BOOKS, marks=XFAIL_READS_FOOTERS)]
)
def test_batch_bytes_read_stay_stable_with_10x_history(
    spark, store, logs, settings, record_property, feed
):
    # Vectored reads bypass Hadoop's counters.
    settings({"parquet.hadoop.vectored.io.enabled": "false"})
    make_job, make_event, table_name, make_template_df = FEEDS[feed]
    table = getattr(store, table_name)
    store.markets.append(versions(market_version()))

    def run_batch(batch_id: int) -> int:
        """Return the bytes read by one batch. Each covers a separate hour to equalize the work."""
        event_ids = range(batch_id * BATCH_EVENTS, (batch_id + 1) * BATCH_EVENTS)
        logs.deliver(
            feed,
            [
                make_event(event_id, event_id * HOUR / BATCH_EVENTS)
                for event_id in event_ids
            ],
        )
        job = make_job(store, *logs.streams(feed))
        return measure_bytes_read(spark, lambda: job.catch_up(tidy=False))

    table.append(make_last_week_rows(make_template_df(), HISTORY_ROWS))
    small_history_bytes = run_batch(0)
    table.append(make_last_week_rows(make_template_df(), 9 * HISTORY_ROWS))
    large_history_bytes = run_batch(1)
    timestamp_scan_bytes = measure_bytes_read(
        spark, table.read().agg(F.max(xxhash64("timestamp"))).first
    )
    record_property(
        "bytes_read", (small_history_bytes, large_history_bytes, timestamp_scan_bytes)
    )

    assert table.count() == 10 * HISTORY_ROWS + 2 * BATCH_EVENTS
    assert 0 < large_history_bytes < small_history_bytes + timestamp_scan_bytes / 50
