"""Test the shuffle cost of repair steps and the correctness of their optimizations."""

import pytest

from marketlake.operators.relational import key_digest
from marketlake.operators.series import asof_join
from marketlake.streaming.tokens import KnownTokens
from marketlake.streaming.trade_quotes import TRADE_QUOTES, to_trade_quote_parts
from marketlake.streaming.upserts import UpsertTable
from tests.rows import (
    at,
    make_df,
    snapshot,
    snapshots,
    trade,
    trades,
    values,
    market_version,
    versions,
)
from tests.test_plans import get_final_plan
from tests.test_series import EVENT_SCHEMA, PROBE_SCHEMA, make_skewed_events


def test_trade_quote_join_uses_single_shuffle(spark):
    parts_df = to_trade_quote_parts(trades(trade(event_id=1)), snapshots(snapshot()))
    assert get_final_plan(parts_df).count("Exchange") == 1


@pytest.mark.parametrize("tolerance", [0, 60, 3600])
def test_asof_join_strategies_return_same_rows(spark, tolerance):
    events_df = make_df(
        EVENT_SCHEMA,
        make_skewed_events(1, 60) + [(None, at(0), -1), ("busy", None, -2)],
    )
    probes_df = make_df(
        PROBE_SCHEMA,
        make_skewed_events(2, 300) + [(None, at(0), 300), ("busy", None, 301)],
    )
    join_args = probes_df, events_df, ["key"], "at", ["time", "id"], tolerance
    direct_df = asof_join(*join_args, shared_moments=False)
    assert direct_df.orderBy("probe").collect() == (
        asof_join(*join_args).select(direct_df.columns).orderBy("probe").collect()
    )


def test_token_lookups_return_only_markets_referenced_by_events(store, settings):
    store.markets.append(
        versions(market_version(), market_version(2, condition_id="idle"))
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": 10})
    books_df = make_df("market string", [("rain",), (None,)])
    assert values(KnownTokens(store).versions_for(books_df), "condition_id") == ["rain"]
    assert values(store.tokens_for(trades(trade(), trade())), "condition_id") == [
        "rain"
    ]


def test_key_digest_distinguishes_null_positions(spark):
    keys_df = make_df("a double, b double", [(1.0, None), (1.0, None), (None, 1.0)])
    assert keys_df.select(key_digest(["a", "b"])).distinct().count() == 2


def test_restate_inserts_trade_without_matching_quote(store):
    view = UpsertTable(store, TRADE_QUOTES)
    view.restate(
        to_trade_quote_parts(trades(trade(event_id=1), trade(event_id=1)), snapshots())
    )
    assert values(view.read(), "event_id", "book_event_id") == [(1, None)]
