import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from marketlake import schemas
from marketlake.functions.trades import canonical_price, normalize_side, trade_sign
from marketlake.operators.rejects import REJECT_REASON_COLUMN, conform_to_schema
from marketlake.operators.trades import (
    canonicalize_events,
    canonicalize_history,
    flag_invariants,
    get_history_rejects,
    history_trades,
    join_trades_markets,
)
from tests.compare import assert_same_rows
from tests.rows import (
    NOON,
    at,
    collect_dicts,
    make_df,
    raw_trade,
    raw_market,
    trade,
    trade_event,
    trades,
)


def events(*rows):
    schema = schemas.LIVE_TRADES | {"asset_ids": "array<string>"}
    return make_df(
        schema, [{"asset_ids": ["rain-yes", "rain-no"]} | row for row in rows]
    )


def join_with_markets(*rows):
    return join_trades_markets(
        make_df(schemas.RAW_TRADES, list(rows)),
        make_df(schemas.RAW_MARKETS, [raw_market()]),
    )


def test_canonical_price_complements_only_no_token_prices(spark):
    df = make_df(
        "price double, is_yes boolean", [(0.125, True), (0.125, False), (1.5, False)]
    )
    df = df.union(make_df("price double, is_yes boolean", [(0.2, None), (None, True)]))
    result = df.select(canonical_price(col("price"), col("is_yes"))).collect()
    assert [row[0] for row in result] == [0.125, 0.875, -0.5, None, None]


def test_trade_sign_reflects_yes_exposure(spark):
    cases = {
        (True, "BUY"): 1,
        (False, "SELL"): 1,
        (True, "SELL"): -1,
        (False, "BUY"): -1,
        (None, "BUY"): None,
        (True, None): None,
    }
    df = make_df("is_yes boolean, side string", list(cases))
    result = df.select(trade_sign(col("is_yes"), col("side"))).collect()
    assert [row[0] for row in result] == list(cases.values())


def test_normalize_side_ignores_case_and_surrounding_whitespace(spark):
    cases = {
        "BUY": "BUY",
        "bUy": "BUY",
        "\tsell\n": "SELL",
        "SELL\xa0": "SELL",
        "  buy ": "BUY",
    }
    cases |= dict.fromkeys(["", " ", "B UY", "buyer", "ask", "-1", None])
    df = make_df("side string", [(side,) for side in cases])
    assert dict(df.select("side", normalize_side(col("side"))).collect()) == cases


def test_live_no_token_trade_preserves_raw_notional(spark):
    event = trade_event(asset_id="rain-no", side=" buy", ts=at(0.123999))
    assert collect_dicts(canonicalize_events(events(event))) == [
        {
            "event_id": 1,
            "condition_id": "rain",
            "asset_id": "rain-no",
            "is_yes": False,
            "price": 0.125,
            "canonical_price": 0.875,
            "size": 80.0,
            "dollar_volume": 10.0,
            "side": "BUY",
            "trade_sign": -1,
            "timestamp": at(0.123),
            "transaction_hash": "tx",
            REJECT_REASON_COLUMN: None,
        }
    ]


def test_live_trade_is_flagged_with_first_matching_reject_reason(spark):
    events_df = events(
        trade_event(1, asset_ids=None, side="?"),
        trade_event(2, asset_ids=["rain-yes"]),
        trade_event(3, asset_id="snow-yes", side="?"),
        trade_event(4, asset_id="third", asset_ids=["rain-yes", "rain-no", "third"]),
        trade_event(5, side=None, size=None),
        trade_event(6, ts=None),
    )
    result = collect_dicts(canonicalize_events(events_df, on_error="flag"), "event_id")
    expected_reasons = (
        ["unknown_market"] * 2 + ["foreign_token"] * 2 + ["bad_side", "missing_value"]
    )
    assert [row[REJECT_REASON_COLUMN] for row in result] == expected_reasons
    assert {(row["is_yes"], row["side"], row["dollar_volume"]) for row in result} == {
        (None,) * 3
    }


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"asset_id": "snow"}, "foreign_token: 'snow'"),
        ({"side": "hold"}, "bad_side: 'hold'"),
    ],
)
def test_strict_canonicalize_events_reports_invalid_value_even_on_count(
    spark, changes, message
):
    with pytest.raises(PySparkException, match=message):
        canonicalize_events(events(trade_event(**changes))).count()


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"nonusdc_side": "cash"}, "bad_label: 'cash'"),
        ({"taker_direction": "x"}, "bad_side: 'x'"),
    ],
)
def test_strict_canonicalize_history_reports_invalid_value(spark, changes, message):
    with pytest.raises(PySparkException, match=message):
        canonicalize_history(join_with_markets(raw_trade(**changes))).count()


def test_strict_canonicalize_history_ignores_unknown_markets(spark):
    assert (
        canonicalize_history(
            join_with_markets(raw_trade(market_id=9, nonusdc_side="?"))
        ).count()
        == 0
    )


def test_unknown_error_policy_raises(spark):
    with pytest.raises(ValueError, match="ignore"):
        canonicalize_events(events(), on_error="ignore")


def test_canonicalize_history_resolves_token_and_uses_scraped_amount(spark):
    (row,) = collect_dicts(
        canonicalize_history(join_with_markets(raw_trade(nonusdc_side=" Token2\t")))
    )
    assert (row["asset_id"], row["canonical_price"], row["trade_sign"]) == (
        "rain-no",
        0.875,
        -1,
    )
    assert row["dollar_volume"] == 10.01


def test_bulk_history_and_live_canonicalization_match_on_valid_trades(spark):
    rng = random.Random(7)
    raw_trades, live_events = [], []
    for event_id in range(200):
        is_yes = rng.random() < 0.5
        side = rng.choice(["BUY", "SELL"])
        price = rng.randint(1, 999) / 1000
        label, token = ("token1", "rain-yes") if is_yes else ("token2", "rain-no")
        amounts = {"price": price, "usd_amount": price * 80}
        raw_trades.append(
            raw_trade(nonusdc_side=label, taker_direction=side, **amounts)
        )
        live_events.append(
            trade_event(event_id, asset_id=token, side=side, raw_price=price)
        )

    bulk_df = history_trades(
        make_df(schemas.RAW_TRADES, raw_trades),
        make_df(schemas.RAW_MARKETS, [raw_market()]),
    ).select(*schemas.TRADE)
    assert bulk_df.count() == 200
    assert_same_rows(
        canonicalize_history(join_with_markets(*raw_trades)).select(*schemas.TRADE),
        bulk_df,
    )
    assert_same_rows(
        canonicalize_events(events(*live_events)).select(*schemas.TRADE), bulk_df
    )


def test_every_history_row_is_loaded_or_quarantined_but_never_both(spark):
    cases = {
        "loaded": {},
        "loaded without the other token": {"market_id": 2},
        "bad_label": {"nonusdc_side": "Token1", "price": 2.0},
        "bad_side": {"taker_direction": "buy"},
        "bad_price": {"price": math.nan},
        "unknown_market": {"market_id": None},
        "incomplete_market": {"market_id": 2, "nonusdc_side": "token2", "ts": None},
        "missing_value": {"usd_amount": None},
    }
    raw_trades_df = make_df(
        schemas.RAW_TRADES,
        [
            raw_trade(transaction_hash=outcome, **overrides)
            for outcome, overrides in cases.items()
        ],
    )
    markets_df = make_df(
        schemas.RAW_MARKETS,
        [
            raw_market(),
            raw_market(),
            raw_market(condition_id=None),
            raw_market(id=2, token2=""),
        ],
    )
    loaded = collect_dicts(
        history_trades(raw_trades_df, markets_df), "transaction_hash"
    )
    assert [row["transaction_hash"] for row in loaded] == ["loaded", *list(cases)[:2]]
    rejects = collect_dicts(
        get_history_rejects(raw_trades_df, markets_df), REJECT_REASON_COLUMN
    )
    assert [row["transaction_hash"] for row in rejects] == sorted(list(cases)[2:])
    assert all(row[REJECT_REASON_COLUMN] == row["transaction_hash"] for row in rejects)


def test_conform_to_schema_sets_ingested_at_and_checks_constraints(spark):
    trades_df = trades(
        trade(event_id=1), trade(event_id=2, side="buy"), trade(event_id=3, size=None)
    )
    result = collect_dicts(
        conform_to_schema(trades_df.drop("ingested_at"), schemas.TRADES, at(5.0009))
    )
    assert [row[REJECT_REASON_COLUMN] for row in result] == [
        None,
        "bad_side",
        "missing_value",
    ]
    assert {(row["timestamp"], row["ingested_at"]) for row in result} == {(NOON, at(5))}


def test_nan_values_violate_invariants(spark):
    trades_df = trades(
        trade(),
        trade(canonical_price=math.nan, dollar_volume=math.nan),
        trade(canonical_price=1.0, trade_sign=0, dollar_volume=0.0),
    )
    flags = (
        flag_invariants(trades_df)
        .select("bad_price", "bad_sign", "bad_volume")
        .collect()
    )
    assert flags == [(False, False, False), (True, False, True), (True, True, True)]
