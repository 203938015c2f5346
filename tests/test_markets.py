import random

from marketlake import schemas
from marketlake.analytics.market_history import (
    link_market_listings,
    market_change_history,
    market_origins,
)
from marketlake.operators.components import connected_components
from marketlake.operators.markets import (
    validate_listing,
    market_token_index,
    markets_latest,
    with_tokens_asof_arrival,
)
from marketlake.operators.rejects import REJECT_REASON_COLUMN
from marketlake.plans.retention import compact_markets
from tests.compare import assert_same_rows
from tests.rows import (
    NOON,
    at,
    collect_dicts,
    make_df,
    raw_market,
    trade_event,
    values,
    market_version,
    versions,
)


def test_validate_listing_builds_versions_with_defaults(spark):
    rows = [
        raw_market(volume=None, neg_risk=None, closed_time=at(1.0005)),
        raw_market(id=2, condition_id="twice"),
        raw_market(id=3, condition_id="unasked", question=""),
        raw_market(id=4, token2=""),
        raw_market(id=5, condition_id=None),
    ]
    meta_df = make_df(schemas.MARKET_META, [(2, " Sports"), (2, None), (9, "politics")])
    validated_df = validate_listing(make_df(schemas.RAW_MARKETS, rows), meta_df, NOON)
    assert values(validated_df, "condition_id", "category", REJECT_REASON_COLUMN) == [
        ("rain", "unknown", None),
        ("twice", " Sports", None),
        ("twice", "unknown", None),
        ("unasked", "unknown", "missing_value"),
    ]
    assert collect_dicts(validated_df, "condition_id")[0] == {
        "condition_id": "rain",
        "asset_ids": ["rain-yes", "rain-no"],
        "question": "Will it rain?",
        "category": "unknown",
        "resolution_time": at(1),
        "created_at": at(-86400),
        "volume": 0.0,
        "neg_risk": False,
        "active": False,
        "end_date_iso": "",
        "updated_at": NOON,
        REJECT_REASON_COLUMN: None,
    }


def test_markets_latest_function_and_view_return_entire_latest_row(store):
    versions_df = versions(
        market_version(9, updated_at=at(1), volume=99.0, resolution_time=NOON),
        market_version(2, updated_at=at(2), volume=5.0),
        market_version(3, updated_at=at(2), volume=1.0),
        market_version(None, updated_at=at(2), volume=7.0),
    )
    assert values(markets_latest(versions_df), "volume", "resolution_time") == [
        (1.0, None)
    ]
    store.markets.append(versions_df)
    assert_same_rows(store.markets_latest(), markets_latest(versions_df))


def test_token_index_uses_first_two_tokens_of_latest_version(spark):
    versions_df = versions(
        market_version(1, asset_ids=["a", "b", "c"]),
        market_version(2, condition_id="shrunk"),
        market_version(3, condition_id="shrunk", asset_ids=["a"]),
    )
    assert market_token_index(markets_latest(versions_df)).collect() == [
        ("rain", "a", "b")
    ]


def test_events_are_joined_to_tokens_as_of_arrival_time(spark):
    versions_df = versions(
        market_version(1, updated_at=at(10), asset_ids=["b", "a"]),
        market_version(2, updated_at=at(20), asset_ids=["a", "b"]),
        market_version(3, updated_at=at(20), asset_ids=["a"]),
        market_version(4, updated_at=at(9000), asset_ids=["a", "b", "c"]),
        market_version(5, condition_id="steady", updated_at=at(10)),
        market_version(6, condition_id="steady", updated_at=at(50)),
        market_version(7, condition_id="late", updated_at=at(10), asset_ids=[]),
        market_version(8, condition_id="late", updated_at=at(50)),
    )
    cases = [
        ("rain", 9, None),
        ("rain", 10, ["b", "a"]),
        ("rain", 8999, None),
        ("rain", 9000, ["a", "b"]),
        ("steady", 9, None),
        ("steady", 10, ["rain-yes", "rain-no"]),
        ("late", 20, None),
        ("other", 20, None),
        (None, 20, None),
    ]
    events = [
        trade_event(n, time, condition_id=key) for n, (key, time, _) in enumerate(cases)
    ]
    actual = collect_dicts(
        with_tokens_asof_arrival(make_df(schemas.LIVE_TRADES, events), versions_df),
        "event_id",
    )
    assert [row["asset_ids"] for row in actual] == [tokens for _, _, tokens in cases]


def test_change_history_starts_new_period_only_when_tracked_columns_change(spark):
    versions_df = versions(
        market_version(1, updated_at=at(0)),
        market_version(2, updated_at=at(10), volume=2.0),
        market_version(3, updated_at=at(7200), category="lost"),
        market_version(4, updated_at=at(7200), category="science"),
        market_version(5, updated_at=at(99000)),
    )
    columns = "period_no", "category", "valid_from", "valid_to", "version_count"
    assert values(market_change_history(versions_df), *columns) == [
        (1, "weather", at(0), at(7200), 2),
        (2, "science", at(7200), at(99000), 1),
        (3, "weather", at(99000), None, 1),
    ]


def test_category_corrected_only_when_all_imported_categories_are_unknown(spark):
    versions_df = versions(
        market_version(None, category="unknown"),
        market_version(1),
        market_version(None, condition_id="mixed", category="unknown"),
        market_version(None, condition_id="mixed"),
        market_version(2, condition_id="mixed"),
        market_version(None, condition_id="stale", category="unknown", updated_at=NOON),
        market_version(3, condition_id="stale"),
    )
    assert values(
        market_origins(versions_df), "condition_id", "origin", "category_corrected"
    ) == [
        ("mixed", "feed", False),
        ("rain", "feed", True),
        ("stale", "import", False),
    ]


def test_listings_are_linked_by_condition_id_or_either_token_column(spark):
    rows = [
        raw_market(id=4, condition_id="k1", token1="a", token2="b"),
        raw_market(id=2, condition_id="k2", token1="b", token2=""),
        raw_market(id=3, condition_id="k2", token1="c", token2=None),
        raw_market(id=3, condition_id="k2", token1="c", token2=None),
        raw_market(id=1, condition_id="", token1="k1", token2=""),
    ]
    linked_df = link_market_listings(make_df(schemas.RAW_MARKETS, rows))
    assert sorted(linked_df.collect()) == [
        (1, 1, 1, 0),
        (2, 2, 3, 2),
        (3, 2, 3, 2),
        (4, 2, 3, 2),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(500), 500)
    edges = (
        list(zip(chain, chain[1:]))
        + [(999, node) for node in range(600, 900)]
        + [(7000, 7000)]
    )
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]

    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])

    actual = connected_components(make_df("a bigint, b bigint", edges)).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_imported_versions_consistently_break_ties_by_volume_before_dates(store):
    high_volume = market_version(
        None, volume=900.0, created_at=at(0), resolution_time=at(5)
    )
    later_dates = market_version(
        None, volume=5.0, created_at=at(1), resolution_time=at(6)
    )
    store.markets.append(versions(high_volume, later_dates))
    stored_df = store.markets.read()
    for latest_df in (
        market_origins(stored_df),
        markets_latest(stored_df),
        store.markets_latest(),
    ):
        assert values(latest_df, "volume") == [900.0]
    compact_markets(store)
    assert values(store.markets.read(), "volume") == [900.0]
