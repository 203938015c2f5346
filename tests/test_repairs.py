from itertools import count

from marketlake import Store
from marketlake.plans import mending, repairs, retention
from marketlake.streaming import ingest, market_views, trade_quotes
from tests.feeds import BOOKS, TRADES, VERSIONS
from tests.rows import (
    at,
    book_event,
    list_data_files,
    make_df,
    trade,
    trade_event,
    trades,
    utc,
    values,
    market_version,
    versions,
)
from tests.stops import Stopped, stop_at_write

LIVE_TRADES = [
    trade(at(0.5), event_id=1),
    trade(at(100), event_id=2, transaction_hash="resent"),
    trade(at(100), event_id=3, transaction_hash="resent"),
]
HISTORICAL_TRADES = [
    trade(at(0), dollar_volume=2.0),
    trade(at(0), dollar_volume=1.0),
    trade(at(3)),
    trade(at(50), size=7.0),
    trade(at(50), size=7.0),
    trade(at(100), transaction_hash="resent"),
    trade(at(-1), transaction_hash="too early"),
    trade(at(100.001), transaction_hash="too late"),
    trade(at(50), condition_id="never live"),
]
MISSING_FILLS = [(at(0), 1.0), (at(0), 2.0), (at(50), 10.0), (at(50), 10.0)]


def test_backfill_appends_missing_fills_idempotently(store):
    store.trades.append(trades(*LIVE_TRADES))
    appended_df = repairs.backfill_trade_gaps(store, trades(*HISTORICAL_TRADES))
    assert values(appended_df, "timestamp", "dollar_volume") == MISSING_FILLS
    retention.archive_trades(store, utc("2030-01-01"))
    assert repairs.backfill_trade_gaps(store, trades(*HISTORICAL_TRADES)).count() == 0


def test_backfill_after_partial_write_appends_only_remaining_fills(store):
    store.trades.append(
        trades(*LIVE_TRADES, HISTORICAL_TRADES[1], HISTORICAL_TRADES[3])
    )
    repairs.backfill_trade_gaps(store, trades(*HISTORICAL_TRADES))
    backfilled_df = store.trades.read().filter("event_id IS NULL")
    assert values(backfilled_df, "timestamp", "dollar_volume") == MISSING_FILLS


def test_repair_corrects_only_flipped_live_trades_across_tiers(store):
    store.markets.append(versions(market_version(asset_ids=["rain-no", "rain-yes"])))
    store.trades.append(
        trades(
            trade(utc("2024-06-01"), event_id=1),
            trade(event_id=2),
            trade(event_id=3, asset_id="replaced"),
            trade(event_id=4, asset_id="rain-no"),
            trade(),
        )
    )
    retention.split_hot_cold(store, at(0))

    repaired_df = repairs.repair_flipped_trades(store)
    assert values(repaired_df, "event_id", "old_canonical_price") == [
        (1, 0.125),
        (2, 0.125),
    ]
    columns = "event_id", "place", "is_yes", "canonical_price", "trade_sign"
    assert values(store.trades.read(), *columns) == [
        (None, "hot", True, 0.125, 1),
        (1, "cold", False, 0.875, -1),
        (2, "hot", False, 0.875, -1),
        (3, "hot", True, 0.125, 1),
        (4, "hot", True, 0.125, 1),
    ]
    assert repairs.repair_flipped_trades(store).count() == 0


def test_invariant_check_records_each_invalid_trade_once_with_failed_rules(store):
    store.trades.append(
        trades(trade(), trade(event_id=1, canonical_price=0.0, dollar_volume=-1.0))
    )
    for _ in range(2):
        counts_df = repairs.check_trade_invariants(store)
    actual = values(counts_df, "source", "bad_price", "bad_trades")
    assert actual == [("history", 0, 0), ("live", 1, 1)]
    violations_df = store.side_table(repairs.TRADE_VIOLATIONS).read()
    assert values(violations_df, "broken_rules") == [["bad_price", "bad_volume"]]


THREE_FILLS = [
    trade(at(second), transaction_hash=str(second)) for second in (0, 50, 100)
]


def quarantine_middle_fill(store: Store) -> Store:
    store.markets.append(versions(market_version()))
    store.trades.append(
        trades(THREE_FILLS[0] | {"event_id": 1}, THREE_FILLS[2] | {"event_id": 3})
    )
    rejected_event = trade_event(
        2, 50, transaction_hash="50", reject_reason="unknown_market"
    )
    quarantine = store.side_table(ingest.TRADE_QUARANTINE)
    quarantine.append(make_df(quarantine.spec.columns, [rejected_event]))
    return store


def test_backfill_after_readmission_adds_nothing(store):
    repairs.readmit_quarantined_trades(quarantine_middle_fill(store))
    repairs.backfill_trade_gaps(store, trades(*THREE_FILLS))
    assert values(store.trades.read(), "event_id") == [1, 2, 3]


def test_readmission_replaces_one_backfilled_duplicate_after_failure_at_any_step(spark):
    for step in count(1):
        store = quarantine_middle_fill(Store.scratch(spark))
        later_duplicate = THREE_FILLS[1] | {"timestamp": at(60)}
        repairs.backfill_trade_gaps(store, trades(*THREE_FILLS, later_duplicate))
        try:
            with stop_at_write(step, rows_written=1):
                repairs.readmit_quarantined_trades(store)
            break
        except Stopped:
            repairs.readmit_quarantined_trades(store)
        finally:
            stored = values(store.trades.read(), "event_id", "timestamp")
            assert stored == [(None, at(50)), (1, at(0)), (2, at(50)), (3, at(100))]
    assert step > 2


def test_recompute_backfill_deletes_only_backfilled_rows_superseded_by_live_feed(store):
    imported = trade(at(70), transaction_hash="imported")
    store.trades.append(trades(*LIVE_TRADES, imported))
    repairs.backfill_trade_gaps(
        store, trades(THREE_FILLS[1], trade(at(9), transaction_hash="old"))
    )
    store.trades.append(
        trades(THREE_FILLS[1] | {"event_id": 4}, imported | {"event_id": 5})
    )
    appended_df = repairs.recompute_backfill(store, trades(*THREE_FILLS[:2], imported))
    assert values(appended_df, "transaction_hash") == ["0"]
    historical_df = store.trades.read().filter("event_id IS NULL")
    assert values(historical_df, "transaction_hash") == ["0", "imported", "old"]


def test_repair_store_corrects_trades_books_and_downstream_views(spark, store, logs):
    def read_view(name: str):
        return spark.table(f"{store.database.name}.{name}")

    snow_asset = {"asset_id": "snow-yes"}
    logs.deliver(VERSIONS, [market_version(asset_ids=["rain-no", "rain-yes"])])
    logs.deliver(
        TRADES,
        [trade_event(1, 10), trade_event(2, 10, condition_id="snow", **snow_asset)],
    )
    snow_books = [
        book_event(second, second, market="snow", **snow_asset) for second in (5, 20)
    ]
    logs.deliver(BOOKS, [book_event(1, 5), *snow_books])
    ingest.LiveIngestor(store, *logs.streams(VERSIONS, TRADES, BOOKS)).catch_up()
    market_views.stream_minute_bars(store, *logs.streams(TRADES)).catch_up()
    for build_stream in (
        market_views.stream_market_state,
        trade_quotes.stream_trade_quotes,
    ):
        build_stream(store, *logs.streams(TRADES, BOOKS)).catch_up()
    assert values(read_view("minute_bars"), "condition_id", "close_price") == [
        ("rain", 0.875)
    ]

    snow_market = market_version(
        3, condition_id="snow", asset_ids=["snow-yes", "snow-no"]
    )
    store.markets.append(versions(market_version(2), snow_market))
    assert mending.repair_store(store) == mending.RepairResult(1, 1, 0, 1, 2)
    assert values(read_view("orderbook_snapshots"), "event_id", "is_yes") == [
        (1, True),
        (20, True),
    ]
    expected = [("rain", 0.125, 1), ("snow", 0.125, 1)]
    assert (
        values(read_view("trades"), "condition_id", "canonical_price", "trade_sign")
        == expected
    )
    assert (
        values(read_view("minute_bars"), "condition_id", "close_price", "trade_count")
        == expected
    )
    assert (
        values(read_view("market_state"), "condition_id", "last_price", "trade_count")
        == expected
    )
    assert values(read_view("market_state"), "quote_at") == [at(5), at(20)]
    assert values(read_view("trade_quotes"), "event_id", "book_event_id") == [
        (1, 1),
        (2, 5),
    ]

    files_before = list_data_files(store.root.path)
    assert mending.repair_store(store) == mending.RepairResult(0, 0, 0, 0, 0)
    assert list_data_files(store.root.path) == files_before
