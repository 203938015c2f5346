"""Test the analytics reports against hand-computed results, covering ties, boundaries and nulls."""

import random
from datetime import date

import pytest

from marketlake import schemas
from marketlake.analytics import audits, epochs, liquidity, prices, volume
from marketlake.operators.books import join_books_markets
from marketlake.operators.rejects import filter_accepted
from tests.rows import (
    at,
    book_event,
    make_df,
    raw_trade,
    levels,
    raw_market,
    snapshot,
    snapshots,
    trade,
    trade_event,
    trades,
    utc,
    values,
    market_version,
    versions,
)

pytestmark = pytest.mark.usefixtures("spark")

HOUR, DAY = 3600, 86400
MIDNIGHT = 12 * HOUR


def collect_tuples(df) -> list[tuple]:
    return values(df, *df.columns)


def make_priced_trade(seconds: float, price: float, **overrides) -> dict:
    return trade(at(seconds), price=price, canonical_price=price) | overrides


def make_enriched_books(*books: dict):
    return filter_accepted(
        join_books_markets(
            make_df(schemas.LIVE_BOOKS, list(books)), versions(market_version())
        )
    )


def test_price_bars_break_ties_by_price_and_weight_only_positive_sizes():
    zero_size_sell = {"trade_sign": -1, "size": 0.0}
    fills = [
        make_priced_trade(0, 0.5, size=1.0),
        make_priced_trade(0, 0.25, size=3.0),
        make_priced_trade(3599.999, 0.75, **zero_size_sell),
    ]
    assert collect_tuples(
        prices.price_bars(
            trades(*fills, make_priced_trade(HOUR, 0.5, **zero_size_sell))
        )
    ) == [
        ("rain", at(0), 0.25, 0.75, 0.25, 0.75, 0.3125, 3, 20.0, 10.0, 1),
        ("rain", at(HOUR), 0.5, 0.5, 0.5, 0.5, None, 1, 0.0, 10.0, 0),
    ]


def test_daily_series_forward_fills_close_and_uses_seven_day_volatility_window():
    fills = [
        make_priced_trade(0, 0.25),
        make_priced_trade(0, 0.5),
        make_priced_trade(MIDNIGHT, 0.125),
        make_priced_trade(8 * DAY, 0.625),
    ]
    series = [
        row[1:] for row in collect_tuples(prices.daily_price_series(trades(*fills)))
    ]
    assert series == [
        (date(2025, 1, 10), 2, 0.5, 0, None, None),
        (date(2025, 1, 11), 1, 0.125, 0, -0.375, 0.375),
        *[
            (date(2025, 1, 11 + stale_days), 0, 0.125, stale_days, 0.0, 0.375)
            for stale_days in range(1, 7)
        ],
        (date(2025, 1, 18), 1, 0.625, 0, 0.5, 0.5),
    ]


def test_price_before_resolution_uses_trades_at_or_before_cutoff():
    fills = [
        make_priced_trade(-DAY, 0.25),
        make_priced_trade(-DAY, 0.5),
        make_priced_trade(0.001 - HOUR, 0.75),
        make_priced_trade(0.001, 0.1),
    ]
    snow = {"condition_id": "snow"}
    withdrawn_resolution = [
        market_version(2, resolution_time=at(0), **snow),
        market_version(3, **snow),
    ]
    markets = versions(market_version(resolution_time=at(0)), *withdrawn_resolution)
    result = prices.price_before_resolution(trades(*fills), markets)
    result = result.drop("category", "resolution_time")
    assert collect_tuples(result) == [
        ("rain", 1, 0.5, at(-DAY), 0.75, 0.25),
        ("rain", 24, 0.5, at(-DAY), 0.75, 0.25),
        ("rain", 168, None, None, 0.75, None),
    ]


def test_price_impact_uses_only_consecutive_minutes_including_across_midnight():
    closes = [0.5, 0.75, 0.75, 0.75, 0.5]
    signs = [1, 1, 1, -1, -1]
    fills = [
        make_priced_trade(MIDNIGHT + 60 * (minute - 2), close, trade_sign=sign)
        for minute, (close, sign) in enumerate(zip(closes, signs))
    ]
    fills += [
        make_priced_trade(60 * minute, 0.5, condition_id="flat") for minute in range(9)
    ]
    fills.append(make_priced_trade(MIDNIGHT + 600, 0.1))
    assert collect_tuples(prices.fit_price_impact(trades(*fills), 4)) == [
        ("rain", 4, 0.125, 0.0, 0.125)
    ]
    assert collect_tuples(prices.fit_price_impact(trades(*fills), 5)) == []


def test_exactly_linear_price_impact_has_zero_rmse():
    rng, fills = random.Random(2), []
    for market in range(200):
        low = rng.uniform(0.01, 0.1)
        high = rng.uniform(0.9, 0.99)
        for minute in range(rng.randrange(11, 30)):
            price, sign = (high, 1) if minute % 2 else (low, -1)
            fills.append(
                make_priced_trade(
                    60 * minute, price, condition_id=str(market), trade_sign=sign
                )
            )
    errors = values(prices.fit_price_impact(trades(*fills)), "rmse")
    assert len(errors) == 200 and max(errors) < 1e-12


def test_rollup_counts_each_trade_and_market_once_per_grain():
    fills = [
        trade(),
        trade(utc("2025-02-01"), trade_sign=-1),
        trade(condition_id="unlisted"),
    ]
    markets = versions(market_version(1, category="old"), market_version(2))
    assert collect_tuples(volume.category_volume_rollup(trades(*fills), markets)) == [
        ("category", "unknown", None, 1, 1, 10.0, 10.0),
        ("category", "weather", None, 2, 1, 20.0, 10.0),
        ("category_month", "unknown", 202501, 1, 1, 10.0, 10.0),
        ("category_month", "weather", 202501, 1, 1, 10.0, 10.0),
        ("category_month", "weather", 202502, 1, 1, 10.0, 0.0),
        ("month", None, 202501, 2, 2, 20.0, 20.0),
        ("month", None, 202502, 1, 1, 10.0, 0.0),
        ("total", None, None, 3, 2, 30.0, 20.0),
    ]


def test_as_of_category_uses_last_written_version_at_or_before_trade():
    changes = [
        (1, 0, "first"),
        (2, 60, "overwritten"),
        (3, 60, "second"),
        (4, 9 * DAY, "last"),
    ]
    markets = versions(
        *[market_version(n, updated_at=at(time), category=c) for n, time, c in changes]
    )
    fills = trades(*[trade(at(time)) for time in (-0.001, 0, 59.999, 60, 3 * DAY)])
    assert collect_tuples(volume.volume_by_category_as_of(fills, markets)) == [
        (202501, "first", "last", 2, 1, 20.0),
        (202501, "second", "last", 2, 1, 20.0),
        (202501, "unknown", "last", 1, 1, 10.0),
    ]


def test_top_markets_tie_at_six_decimals_and_share_is_null_for_zero_volume():
    volume_by_market = {"snow": 2.0000001, "rain": 2.0, "hail": 0.9999999}
    fills = [
        trade(condition_id=market, dollar_volume=amount)
        for market, amount in volume_by_market.items()
    ]
    fills.append(trade(at(MIDNIGHT), dollar_volume=0.0))
    assert collect_tuples(
        volume.top_markets_daily(trades(*fills), versions(market_version()), top=2)
    ) == [
        (date(2025, 1, 10), 1, "rain", "Will it rain?", 2.0, 1, pytest.approx(0.4)),
        (date(2025, 1, 10), 2, "snow", None, 2.0000001, 1, pytest.approx(0.4)),
        (date(2025, 1, 11), 1, "rain", "Will it rain?", 0.0, 1, None),
    ]


def test_sweep_requires_two_distinct_prices_for_same_token_and_side():
    fills = [make_priced_trade(1, 0.25, size=1.0)] * 2 + [
        make_priced_trade(0, 0.5, size=2.0),
        make_priced_trade(2, 0.75, size=-1.0),
    ]
    fills += [make_priced_trade(0, 0.1, side="SELL")] * 2 + [
        make_priced_trade(0, 0.2, asset_id="rain-no")
    ]
    assert collect_tuples(volume.transaction_sweeps(trades(*fills))) == [
        ("rain", "tx", "rain-yes", "BUY", 4, 3, 0.25, 0.75, 3.0, 40.0, at(0), 0.375)
    ]


def test_depth_bands_include_boundaries_and_every_listed_level():
    bids = levels(("0.45", "20"), ("0.484375", "64"), ("0.484375", "0"), ("0.449", "9"))
    book = book_event(bids=bids, asks=levels(("0.55", "-20"), ("0.515625", "64")))
    assert [
        row[1:2] + row[5:]
        for row in collect_tuples(liquidity.book_depth_bands(make_enriched_books(book)))
    ] == [
        (1, 0.0, 0.0, 0, 0, 0.5),
        (2, 0.0, 0.0, 0, 0, 0.5),
        (5, 31.0, 33.0, 2, 1, 31 / 64),
        (10, 40.0, 22.0, 3, 2, 40 / 62),
    ]


def test_level_flow_nets_equal_prices_and_skips_superseded_books():
    first = book_event(
        1, 0, bids=levels(("0.4", "5"), ("0.40", "5"), ("0.3", "7"), ("0.2", "-4"))
    )
    bids = levels(("0.2", "1"), ("0.4", "12"))
    asks = levels(("0.6", "100"))
    second = book_event(3, DAY, bids=bids, asks=asks)
    books = make_enriched_books(
        first, book_event(2, DAY), second, book_event(4, 5, asset_id="rain-no")
    )
    assert collect_tuples(liquidity.book_level_flow(books)) == [
        (3, "rain", "rain-yes", at(DAY), 1, DAY * 1000, 3.0, 7.0, 100.0, 100.0)
    ]


def test_book_cadence_counts_each_gap_once_on_its_end_date():
    times = [MIDNIGHT - 10, MIDNIGHT + 20, MIDNIGHT + 20, MIDNIGHT + 50.001]
    cadence = liquidity.book_cadence(snapshots(*[snapshot(at(time)) for time in times]))
    assert [row[2:] for row in collect_tuples(cadence)] == [
        (date(2025, 1, 10), 1, 0, 0, None, None),
        (date(2025, 1, 11), 2, 2, 1, 30_001, 30_000.5),
    ]


def test_parity_compares_latest_yes_and_no_snapshots_per_window():
    def make_no_token_snapshot(time: float, **overrides) -> dict:
        return snapshot(at(time), asset_id="rain-no", **overrides)

    books = [snapshot(at(time)) for time in (0, 30, 60, 90)] + [
        snapshot(at(91), asset_id="other")
    ]
    books += [
        make_no_token_snapshot(29.999, best_ask=0.1),
        make_no_token_snapshot(29.999, event_id=2, best_ask=0.49),
    ]
    books += [
        make_no_token_snapshot(30, best_ask=0.48),
        make_no_token_snapshot(61, best_bid=0.52),
    ]
    parity = liquidity.yes_no_parity(snapshots(*books), versions(market_version()))
    assert values(parity, "window_start", "parity", "apart_ms") == [
        (at(0), "fair", 29_999),
        (at(30), "cheap", 0),
        (at(60), "dear", 1000),
    ]


def test_markout_uses_yes_snapshot_after_trade_and_within_horizon():
    books = [
        snapshot(at(30), mid_price=0.9),
        snapshot(at(30), event_id=2, mid_price=0.25),
    ]
    books += [snapshot(at(31), is_yes=False), snapshot(at(300.001), mid_price=0.625)]
    fills = trades(trade(event_id=1), trade(at(30), event_id=2, trade_sign=-1))
    markouts = epochs.trade_markouts(fills, snapshots(*books))
    assert values(
        markouts, "event_id", "horizon_s", "later_mid", "markout", "markout_dollars"
    ) == [
        (1, 30, 0.25, 0.125, 10.0),
        (1, 300, 0.25, 0.125, 10.0),
        (2, 30, None, None, None),
        (2, 300, 0.625, -0.5, -40.0),
    ]


def test_epoch_features_use_future_data_only_for_target():
    epoch_rows = [
        (1, "rain", at(60)),
        (2, "rain", at(70)),
        (3, "rain", at(120)),
        (4, "snow", at(60)),
    ]
    features = epochs.epoch_features(
        make_df(schemas.MARKET_EPOCHS, epoch_rows),
        snapshots(
            snapshot(),
            snapshot(at(120), mid_price=0.75),
            snapshot(at(65), is_yes=False),
        ),
        trades(
            trade(at(-0.001)), trade(at(0)), trade(at(0)), trade(at(60), trade_sign=-1)
        ),
        versions(market_version(updated_at=at(120))),
    )
    columns = "epoch_id", "mid_price", "trade_count", "net_sign", "category", "next_mid"
    assert values(features, *columns) == [
        (1, 0.5, 2, 2, "unknown", 0.75),
        (3, 0.75, 1, -1, "weather", None),
    ]


def test_bulk_path_treats_nonstandard_labels_as_no_token_sell():
    label_variants = [
        ("token1", "BUY"),
        (" Token1", "buy\t"),
        ("TOKEN2", "sell"),
        (None, "BUY"),
    ]
    rows = [
        raw_trade(nonusdc_side=label, taker_direction=side)
        for label, side in label_variants
    ]
    rows.append(raw_trade(price=1.0))
    comparison = audits.compare_canonical_paths(make_df(schemas.RAW_TRADES, rows))
    assert collect_tuples(comparison) == [
        (None, "BUY", 1, False, -1, 0.875, None, None, False),
        (" Token1", "buy\t", 1, False, 1, 0.875, True, 1, False),
        ("TOKEN2", "sell", 1, False, 1, 0.875, False, 1, True),
        ("token1", "BUY", 2, True, 1, 0.125, True, 1, True),
    ]


def test_transaction_reconciliation_compares_fills_ignoring_time_and_dollar_volume():
    live = [
        trade(transaction_hash=tx_hash) for tx_hash in ("a", "b", "b", "c", "c", "d")
    ]
    history = [
        trade(at(9), transaction_hash=tx_hash, dollar_volume=1.0) for tx_hash in "abce"
    ]
    history.append(trade(transaction_hash="c", size=1.0))
    result = audits.reconcile_live_history(trades(*live), trades(*history))
    assert [row[1:] for row in collect_tuples(result)] == [
        ("a", 1, 1, 10.0, 1.0, "agree"),
        ("b", 2, 1, 20.0, 1.0, "counts_differ"),
        ("c", 2, 2, 20.0, 11.0, "values_differ"),
        ("d", 1, 0, 10.0, 0.0, "live_only"),
    ]


def test_outage_requires_long_feed_gap_with_trades_strictly_inside():
    event_times = [0, 120.999, 241, 241, 9 * DAY, 10 * DAY]
    events = [trade_event(1, time, side="invalid") for time in event_times] + [
        trade_event(ts=None)
    ]
    history = [
        trade(at(time))
        for time in (-500, 60, 120.5, 121, 240.9, 241.5, 5 * DAY, 11 * DAY)
    ]
    history.append(trade(at(200), condition_id="never live"))
    outages = audits.find_feed_outages(
        make_df(schemas.LIVE_TRADES, events), trades(*history)
    )
    assert collect_tuples(outages) == [
        (at(120), at(241), 2, 1, 1, 20.0),
        (at(241), at(9 * DAY), 1, 1, 1, 10.0),
    ]


def test_only_identical_fills_count_as_duplicates():
    fills = (
        [trade()] * 3 + [trade(size=1.0, dollar_volume=-1.0)] * 2 + [trade(at(0.001))]
    )
    result = audits.audit_duplicate_fills(trades(*fills, trade(utc("2025-02-01"))))
    assert collect_tuples(result) == [(202501, "rain", 6, 3, 3, 3, 19.0)]


def test_market_volume_reconciliation_avoids_join_fan_out():
    markets = [
        raw_market(created_at=at(0), closed_time=at(5)),
        raw_market(volume=40.0, created_at=None),
    ]
    amounts = {-0.001: 10.0, 0: 10.015625, 5: 9.9921875, 5.001: None}
    fills = [
        raw_trade(ts=at(time), usd_amount=amount) for time, amount in amounts.items()
    ]
    result = audits.reconcile_market_volume(
        make_df(schemas.RAW_MARKETS, [*markets, raw_market(id=2, volume=0.0)]),
        make_df(
            schemas.RAW_TRADES, [*fills, raw_trade(price=1.0), raw_trade(market_id=3)]
        ),
    )
    assert collect_tuples(result) == [
        (1, 40.0, 4, 30.0078125, 30.0078125 / 40, 1, 1, 1),
        (2, 0.0, 0, 0.0, None, 0, 0, 0),
    ]


def test_mismatched_token_maps_to_owner_with_min_condition_id():
    tokens_by_market = {
        "rain": ["y", "n", "third"],
        "snow": ["s", "s"],
        "hail": ["h", "s"],
        "fog": ["third"],
    }
    markets = versions(
        *[
            market_version(condition_id=key, asset_ids=asset_ids)
            for key, asset_ids in tokens_by_market.items()
        ]
    )
    tokens = ["y", "s", "s", "", None]
    fills = [trade_event(1, time, asset_id=token) for time, token in enumerate(tokens)]
    books = [book_event(asset_id="third"), book_event(market="fog")]
    feeds = make_df(schemas.LIVE_TRADES, fills), make_df(schemas.LIVE_BOOKS, books)
    assert collect_tuples(audits.audit_mismatched_tokens(*feeds, markets)) == [
        ("books", "rain", "third", 1, at(0), at(0), 0, None),
        ("trades", "rain", "s", 2, at(1), at(2), 2, "hail"),
    ]


def test_coverage_counts_each_row_once_per_exact_key():
    markets = [
        raw_market(),
        raw_market(),
        raw_market(id=2),
        raw_market(id=2, condition_id=""),
    ]
    result = audits.market_coverage(
        make_df(schemas.RAW_MARKETS, markets),
        versions(
            market_version(1),
            market_version(2, asset_ids=["one"]),
            market_version(3, condition_id="snow"),
        ),
        make_df(
            schemas.RAW_TRADES,
            [raw_trade(market_id=market_id) for market_id in (1, 2, 3, None)],
        ),
        make_df(
            schemas.LIVE_TRADES,
            [trade_event(condition_id=key) for key in ("RAIN", None)],
        ),
        make_df(schemas.LIVE_BOOKS, [book_event(bids=[])]),
    )
    assert collect_tuples(result) == [
        ("RAIN", 0, 0, 0, 1, 0, False),
        ("rain", 3, 2, 2, 0, 1, False),
        ("snow", 0, 1, 0, 0, 0, True),
    ]
