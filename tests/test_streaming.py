"""Test streaming jobs with out-of-order events, multiple batches, restarts and partial writes."""

import time
from collections import Counter

import pytest
import zstandard
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod, xxhash64

from marketlake import schemas
from marketlake.operators.markets import with_tokens_asof_arrival
from marketlake.plans import repairs, retention
from marketlake.plans.orderbooks import BOOK_FILE_LEDGER
from marketlake.queries import markets_sql, streams_sql
from marketlake.queries.dataset import Dataset
from marketlake.streaming import feed_health, ingest, market_views, trade_quotes
from marketlake.streaming.book_files import stream_book_files
from marketlake.streaming.tokens import KnownTokens, TokenHistory
from marketlake.streaming.upserts import UpsertTable
from tests.compare import assert_matches_sql
from tests.feeds import BOOKS, TRADES, VERSIONS
from tests.rows import (
    at,
    book_event,
    book_line,
    list_data_files,
    make_df,
    trade_event,
    values,
    market_version,
    versions,
)
from tests.stops import Stopped, stop_at_write


def wait_for(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.fixture
def replay_badly(spark, data_dir, store, logs):
    """Replay full feeds through a job in three out-of-order batches, failing the second midway."""
    dataset = Dataset(spark, data_dir)

    def deliver_batch(feed_names, bucket):
        for feed_name in feed_names:
            feed_df = dataset.table(feed_name)
            logs.deliver(
                feed_name,
                feed_df.filter(pmod(xxhash64(feed_df.columns[0]), lit(3)) == bucket),
            )

    def replay(make_job, *feed_names):
        if VERSIONS not in feed_names:
            store.markets.append(dataset.table(VERSIONS))
        deliver_batch(feed_names, 0)
        make_job(store, *logs.streams(*feed_names)).catch_up()
        deliver_batch(feed_names, 1)
        with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_write(
            1, 10
        ):
            make_job(store, *logs.streams(*feed_names)).catch_up()
        deliver_batch(feed_names, 2)
        make_job(store, *logs.streams(*feed_names)).catch_up()

    return replay


def test_trade_events_are_stored_or_quarantined_exactly_once(
    store, replay_badly, data_dir
):
    replay_badly(ingest.stream_trades, TRADES)
    stored_df = store.trades.read().select("event_id", *schemas.TRADE)
    assert_matches_sql(stored_df, streams_sql.STREAM_TRADES, data_dir)
    rejects_df = store.side_table(ingest.TRADE_QUARANTINE).read()
    processed_ids_df = stored_df.select("event_id").union(rejects_df.select("event_id"))
    assert_matches_sql(processed_ids_df, "SELECT event_id FROM live_trades", data_dir)


def test_one_book_sample_is_stored_per_window(store, replay_badly, data_dir):
    replay_badly(ingest.stream_sample_books, BOOKS)
    stored_df = store.snapshots.read().select(
        "window_start", "event_id", *schemas.SNAPSHOT
    )
    assert_matches_sql(stored_df, streams_sql.STREAM_SAMPLE_BOOKS, data_dir)


def test_market_versions_are_stored_exactly_once(store, replay_badly, data_dir):
    replay_badly(ingest.stream_market_updates, VERSIONS)
    stored_df = store.markets.read().select(*schemas.MARKET_VERSIONS)
    assert_matches_sql(stored_df, "SELECT * FROM market_versions", data_dir)
    latest_df = store.spark.table(f"{store.database.name}.markets_latest")
    assert_matches_sql(latest_df, markets_sql.MARKETS_LATEST, data_dir)


@pytest.mark.parametrize(
    ("make_job", "feeds", "spec"),
    [
        (market_views.stream_minute_bars, [TRADES], market_views.MINUTE_BARS),
        (market_views.stream_market_state, [TRADES, BOOKS], market_views.MARKET_STATE),
        (trade_quotes.stream_trade_quotes, [TRADES, BOOKS], trade_quotes.TRADE_QUOTES),
        (feed_health.stream_drop_replays, [TRADES], feed_health.UNIQUE_TRADE_EVENTS),
        (feed_health.stream_feed_sessions, [TRADES, BOOKS], feed_health.FEED_SESSIONS),
    ],
    ids=["bars", "state", "quotes", "replays", "sessions"],
)
def test_streaming_upserts_match_batch_result(
    store, replay_badly, data_dir, make_job, feeds, spec
):
    replay_badly(make_job, *feeds)
    table = UpsertTable(store, spec)
    expected_sql = getattr(streams_sql, make_job.__name__.upper())
    assert_matches_sql(table.read().drop("yyyymm", "net_sign"), expected_sql, data_dir)
    partials_df = table.parts.read()
    assert (
        partials_df.count() == partials_df.select(*spec.summary.key).distinct().count()
    )


def test_heavy_hitter_estimates_stay_within_error_bound_with_few_counters(
    spark, store, replay_badly, data_dir
):
    num_counters, min_share = 12, 0.12
    replay_badly(
        lambda *args: feed_health.stream_heavy_markets(*args, num_counters), TRADES
    )
    events_df = Dataset(spark, data_dir).table(TRADES).dropna(subset=["condition_id"])
    exact_counts = Counter(values(events_df, "condition_id"))
    total = exact_counts.total()
    assert (
        len(exact_counts)
        > num_counters
        == store.side_table(feed_health.HEAVY_HITTER_COUNTERS).count()
    )

    estimates = {
        row[0]: row
        for row in feed_health.get_heavy_hitter_markets(
            store, min_share, num_counters
        ).collect()
    }
    heavy_hitters = {
        market for market, count in exact_counts.items() if count >= min_share * total
    }
    assert heavy_hitters and heavy_hitters <= estimates.keys()
    for market, estimate, total_events in estimates.values():
        assert total_events == total
        assert 0 <= exact_counts[market] - estimate <= total / num_counters


def test_quarantined_trade_is_reprocessed_exactly_once_after_market_arrives(
    store, logs
):
    logs.deliver(TRADES, [trade_event(1), trade_event(2), trade_event(3, side="hold")])
    ingest.stream_trades(store, *logs.streams(TRADES)).catch_up()
    store.markets.append(versions(market_version()))
    with pytest.raises(Stopped), stop_at_write(1, 1):
        repairs.readmit_quarantined_trades(store)
    repairs.readmit_quarantined_trades(store)
    assert values(store.trades.read(), "event_id") == [1, 2]
    assert values(store.side_table(ingest.TRADE_QUARANTINE).read(), "event_id") == [3]
    assert repairs.readmit_quarantined_trades(store).count() == 0


def test_late_book_replaces_sample_in_cold_tier(store, logs):
    store.markets.append(versions(market_version()))
    logs.deliver(BOOKS, [book_event(1, 10)])
    ingest.stream_sample_books(store, *logs.streams(BOOKS)).catch_up()
    retention.split_hot_cold(store, at(4 * 86400))
    logs.deliver(BOOKS, [book_event(2, 20), book_event(3, 25, bids=[])])
    logs.deliver(BOOKS, [book_event(4, 15)])
    ingest.stream_sample_books(store, *logs.streams(BOOKS)).catch_up()
    assert values(store.snapshots.read(), "event_id") == [2]
    rejects_df = store.side_table(ingest.BOOK_QUARANTINE).read()
    assert values(rejects_df, "event_id", "reject_reason") == [(3, "empty_book")]


def test_late_book_replaces_sample_for_sql_readers_without_rewrite(spark, store, logs):
    store.markets.append(versions(market_version()))
    job = ingest.stream_sample_books(store, *logs.streams(BOOKS))
    root_path = store.root.path
    logs.deliver(BOOKS, [book_event(i, 30 * i) for i in range(200)])
    job.catch_up()
    files_before = list_data_files(root_path)

    logs.deliver(BOOKS, [book_event(900, 1), book_event(-1, 30)])
    job.catch_up()
    assert files_before < list_data_files(root_path)
    assert values(spark.table(store.snapshots.name), "event_id") == [
        *range(1, 200),
        900,
    ]

    logs.deliver(BOOKS, [book_event(900 + i, 30 * i + 1) for i in range(1, 20)])
    job.catch_up()
    expected = [*range(20, 200), *range(900, 920)]
    assert values(spark.table(store.snapshots.name), "event_id") == expected
    assert (
        values(spark.read.parquet(f"{root_path}/hot/orderbook_snapshots"), "event_id")
        == expected
    )
    assert store.snapshots.withdrawn.count() == 0


@pytest.mark.parametrize("kind", [KnownTokens, TokenHistory])
def test_token_cache_reads_only_new_versions(store, kind):
    store.markets.append(versions(*[market_version(i) for i in range(50)]))
    token_cache = kind(store)
    assert token_cache.versions().count() == 1
    for file in list_data_files(store.root.path):
        # Corrupt the file so the test fails if the cache reads it again.
        file.write_bytes(b"not parquet")
    store.markets.append(
        versions(
            market_version(50, updated_at=at(0)),
            market_version(51, condition_id="snow"),
        )
    )
    assert values(token_cache.versions(), "condition_id") == ["rain", "snow"]


def test_late_version_after_compaction_applies_only_to_its_validity_interval(store):
    def get_yes_tokens() -> list:
        events_df = make_df(
            schemas.LIVE_TRADES,
            [trade_event(offset, offset) for offset in (-5, 5, 15, 25)],
        )
        enriched_df = with_tokens_asof_arrival(events_df, token_cache.versions())
        return [
            asset_ids and asset_ids[0]
            for _, asset_ids in values(enriched_df, "event_id", "asset_ids")
        ]

    store.markets.append(
        versions(
            *[market_version(offset, updated_at=at(offset)) for offset in (0, 20, 30)]
        )
    )
    retention.compact_markets(store)
    token_cache = TokenHistory(store)
    assert get_yes_tokens() == [None, "rain-yes", "rain-yes", "rain-yes"]
    swapped_version = market_version(
        40, updated_at=at(10), asset_ids=["rain-no", "rain-yes"]
    )
    store.markets.append(versions(swapped_version))
    assert get_yes_tokens() == [None, "rain-yes", "rain-no", "rain-yes"]


def test_retention_between_batches_rejects_no_events_and_recovers_from_failure(
    store, logs
):
    def make_ingestor() -> ingest.LiveIngestor:
        feeds = logs.streams(VERSIONS, TRADES, BOOKS)
        return ingest.LiveIngestor(store, *feeds, lambda: at(4 * 86400), upkeep_every=1)

    logs.deliver(VERSIONS, [market_version(1), market_version(2, updated_at=at(86400))])
    logs.deliver(TRADES, [trade_event(1), trade_event(2, ts=at(-400 * 86400))])
    logs.deliver(BOOKS, [book_event(1, 5)])
    make_ingestor().catch_up()
    logs.deliver(TRADES, [trade_event(3), trade_event(4, 2 * 86400)])
    logs.deliver(TRADES, [trade_event(5)])
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_write(3, 1):
        make_ingestor().catch_up()
    logs.deliver(BOOKS, [book_event(2, 6)])
    make_ingestor().catch_up()

    summary_df = retention.summarize_tiers_by_market(store)
    assert values(summary_df, "table_name", "place", "row_count", "newest") == [
        ("markets", "kept", 1, at(86400)),
        ("orderbook_snapshots", "cold", 1, at(6)),
        ("trades", "archive", 1, at(-400 * 86400)),
        ("trades", "cold", 3, at(0)),
        ("trades", "hot", 1, at(2 * 86400)),
    ]


def test_late_book_joins_to_trade_in_next_month(store, logs):
    store.markets.append(versions(market_version()))
    month_end = 21.5 * 86400
    job = trade_quotes.stream_trade_quotes(store, *logs.streams(TRADES, BOOKS))
    logs.deliver(
        TRADES, [trade_event(1, month_end + 50), trade_event(2, month_end + 50.001)]
    )
    job.catch_up()
    logs.deliver(BOOKS, [book_event(7, month_end - 10)])
    job.catch_up()
    logs.deliver(TRADES, [trade_event(3, month_end, raw_price=0.5)])
    job.catch_up()
    trade_quotes_df = UpsertTable(store, trade_quotes.TRADE_QUOTES).read()
    assert values(
        trade_quotes_df, "event_id", "book_event_id", "quote_age_ms", "outside_quotes"
    ) == [
        (1, 7, 60_000, True),
        (2, None, None, None),
        (3, 7, 10_000, False),
    ]


def test_out_of_order_event_merges_two_sessions(store, logs):
    job = feed_health.stream_feed_sessions(store, *logs.streams(TRADES, BOOKS))
    sessions_table = UpsertTable(store, feed_health.FEED_SESSIONS)
    logs.deliver(
        TRADES, [trade_event(1, 0), trade_event(2, 240), trade_event(3, 360.000001)]
    )
    job.catch_up()
    assert sessions_table.read().count() == 3
    logs.deliver(BOOKS, [book_event(1, 120), book_event(2, 300, market="")])
    job.catch_up()
    assert values(
        sessions_table.read(), "session_start", "trade_events", "book_events"
    ) == [
        (at(0), 2, 1),
        (at(360.000001), 1, 0),
    ]


def test_session_spans_day_and_month_boundaries(store, logs):
    job = feed_health.stream_feed_sessions(store, *logs.streams(TRADES, BOOKS))
    month_end = int(21.5 * 86400)
    offsets = range(month_end - 86400 - 60, month_end + 200, 120)
    for batch_offsets in (offsets[::2], [*offsets[1::2], month_end + 300.5]):
        logs.deliver(TRADES, [trade_event(1, offset) for offset in batch_offsets])
    job.catch_up()
    sessions_df = UpsertTable(store, feed_health.FEED_SESSIONS).read()
    assert values(
        sessions_df, "session_start", "session_end", "trade_events", "yyyymm"
    ) == [
        (at(offsets[0]), at(offsets[-1]), len(offsets), 202501),
        (at(month_end + 300.5), at(month_end + 300.5), 1, 202502),
    ]


def test_running_job_compacts_between_batches_without_changing_results(store, logs):
    store.markets.append(versions(market_version()))
    for i in range(4):
        logs.deliver(TRADES, [trade_event(i, 50 - i, raw_price=(i + 1) / 8)])
    job = market_views.stream_minute_bars(store, *logs.streams(TRADES))
    query = job.start(every="0 seconds", tidy_every=2)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    bars_table = UpsertTable(store, market_views.MINUTE_BARS)
    assert bars_table.parts.count() == 2
    assert values(bars_table.read(), "open_price", "close_price", "trade_count") == [
        (0.5, 0.125, 4)
    ]


def test_late_trade_updates_bar_without_rewriting_partition(store, logs):
    store.markets.append(versions(market_version()))
    job = market_views.stream_minute_bars(store, *logs.streams(TRADES))
    bars_table = UpsertTable(store, market_views.MINUTE_BARS)
    for first_id in (0, 10):
        logs.deliver(
            TRADES, [trade_event(n, n * 60) for n in range(first_id, first_id + 10)]
        )
    job.catch_up()
    compacted_files = list_data_files(store.root.path)

    logs.deliver(TRADES, [trade_event(99, 1)])
    job.catch_up()
    assert compacted_files < list_data_files(store.root.path)
    assert values(bars_table.read(), "trade_count") == [1] * 19 + [2]


def test_book_files_are_loaded_exactly_once_and_recorded_in_ledger(store, tmp_path):
    store.markets.append(versions(market_version()))
    folder = tmp_path / "scrape"
    folder.mkdir()
    compressed_books = zstandard.compress(f"{book_line()}\n".encode() * 3)
    (folder / "1.jsonl.zst").write_bytes(compressed_books)
    (folder / "2.jsonl.zst").write_bytes(compressed_books[:-2])
    for ignored_path in ("3.jsonl.zst.tmp", "retry/3.jsonl.zst", "day=1/3.jsonl.zst"):
        (folder / ignored_path).parent.mkdir(exist_ok=True)
        (folder / ignored_path).write_bytes(compressed_books)
    stream_book_files(store, str(folder)).catch_up()

    (folder / "4 é%.jsonl.zst").write_bytes(compressed_books)
    (folder / "5.jsonl.zst").touch()
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_write(1, 2):
        stream_book_files(store, str(folder)).catch_up()
    stream_book_files(store, str(folder)).catch_up()

    assert store.snapshots.count() == 6
    assert values(store.side_table(BOOK_FILE_LEDGER).read(), "file_name", "failed") == [
        ("1.jsonl.zst", False),
        ("2.jsonl.zst", True),
        ("4 é%.jsonl.zst", False),
        ("5.jsonl.zst", False),
    ]


def test_hidden_file_is_loaded_when_no_other_files_arrive(store, tmp_path, monkeypatch):
    monkeypatch.setattr("marketlake.streaming.book_files.SWEEP_SECONDS", 0.5)
    store.markets.append(versions(market_version()))
    (folder := tmp_path / "scrape").mkdir()
    (folder / "_1.jsonl.zst").write_bytes(
        zstandard.compress(f"{book_line()}\n".encode() * 3)
    )
    with pytest.raises(Stopped), stop_at_write(1, 2):
        stream_book_files(store, str(folder)).catch_up()
    watcher = stream_book_files(store, str(folder))
    watcher.catch_up()
    assert store.snapshots.count() == 3

    query = watcher.start(every="1 second")
    try:
        (tmp_path / "whole").write_bytes(zstandard.compress(book_line().encode()))
        (tmp_path / "whole").rename(folder / ".2.jsonl.zst")
        wait_for(lambda: store.side_table(BOOK_FILE_LEDGER).count() == 2)
    finally:
        query.stop()
    with watcher.lock:
        assert store.snapshots.count() == 4


def test_running_ingestor_picks_up_new_markets_and_resumes_after_stop(store, logs):
    logs.deliver(VERSIONS, [market_version()])
    logs.deliver(TRADES, [trade_event(1, 0), trade_event(2, 0, condition_id="snow")])
    logs.deliver(BOOKS, [book_event(1, 5)])
    ingestor = ingest.LiveIngestor(store, *logs.streams(VERSIONS, TRADES, BOOKS))
    queries = ingestor.start(every="200 milliseconds")
    try:
        logs.deliver(
            VERSIONS, [market_version(2, condition_id="snow", updated_at=at(10))]
        )
        wait_for(lambda: store.markets.count() == 2)
        logs.deliver(TRADES, [trade_event(3, 20, condition_id="snow", side="SELL")])
        logs.deliver(BOOKS, [book_event(2, 6)])
        wait_for(lambda: store.trades.count() == 2)
        wait_for(lambda: values(store.snapshots.read(), "event_id") == [2])
    finally:
        ingestor.stop()
    assert not any(query.isActive for query in queries)

    logs.deliver(TRADES, [trade_event(4, 30)])
    ingestor.catch_up()
    assert sorted(ingest.ingestion_summary(store).collect()) == [
        ("rain", 1, 2, 2, 1, 0, 0),
        ("snow", 1, 1, -1, 0, 1, 0),
    ]
