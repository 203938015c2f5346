"""Test joins against a markets table that cannot be broadcast.

Fact rows stay on the streamed side of the join, so no task buffers the rows of a skewed market.
"""

import pytest
from pyspark.sql.functions import col, when

from marketlake.operators.markets import with_tokens
from marketlake.operators.trades import join_trades_markets
from marketlake.schemas import LIVE_TRADES, RAW_MARKETS, RAW_TRADES
from tests.rows import (
    make_df,
    raw_trade,
    raw_market,
    trade_event,
    values,
    market_version,
    versions,
)
from tests.test_plans import get_final_plan, largest_task_share

TOKENS = ["rain-yes", "rain-no"]


@pytest.fixture(
    autouse=True, params=[1, -1], ids=["too large", "broadcasts turned off"]
)
def no_broadcast(request, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": request.param})
    monkeypatch.setattr("marketlake.operators.relational.BROADCAST_BYTES", 1)


def assert_hash_join_builds_on_markets(joined_df):
    plan = get_final_plan(joined_df)
    assert "Sort" not in plan
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan


def test_token_lookup_uses_hash_join_without_sort():
    keys = enumerate(["rain", "rain", "unknown", None])
    events = make_df(
        LIVE_TRADES, [trade_event(event_id, condition_id=key) for event_id, key in keys]
    )
    joined_df = with_tokens(
        events, versions(market_version(), market_version(2, condition_id=None))
    )
    assert_hash_join_builds_on_markets(joined_df)
    actual = values(joined_df, "event_id", "asset_ids")
    assert actual == [(0, TOKENS), (1, TOKENS), (2, None), (3, None)]


def test_history_join_with_duplicate_market_ids_uses_hash_join_without_sort():
    history = make_df(RAW_TRADES, [raw_trade(market_id=key) for key in (1, 1, 2, None)])
    markets = make_df(
        RAW_MARKETS,
        [raw_market(), raw_market(condition_id="snow"), raw_market(id=None)],
    )
    joined_df = join_trades_markets(history, markets)
    assert_hash_join_builds_on_markets(joined_df)
    assert (
        values(joined_df, "market_id", "condition_id")
        == [(1, "rain")] * 2 + [(1, "snow")] * 2
    )


def test_skewed_market_is_split_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 2 == 0, "rain").otherwise(col("id").cast("string"))
    events = spark.range(40_000, numPartitions=8).withColumn("condition_id", skewed_key)
    joined_df = with_tokens(events, versions(market_version()))
    assert_hash_join_builds_on_markets(joined_df)
    assert largest_task_share(joined_df) < 0.25


def test_falls_back_to_sort_merge_join_when_markets_exceed_hash_join_limit(monkeypatch):
    monkeypatch.setattr("marketlake.operators.relational._HASHED_BYTES", 1)
    joined_df = with_tokens(
        make_df(LIVE_TRADES, [trade_event()]), versions(market_version())
    )
    assert "SortMergeJoin" in get_final_plan(joined_df)
    assert values(joined_df, "asset_ids") == [TOKENS]
