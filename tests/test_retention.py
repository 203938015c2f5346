from itertools import count

import pytest

from marketlake import Store, StoreError
from marketlake.analytics.audits import get_market_row_offsets
from marketlake.plans import retention
from marketlake.schemas import TIER_COLUMN
from marketlake.storage.table import ALL_TIERS
from marketlake.storage.tiers import ARCHIVE, HOT
from tests.rows import (
    at,
    list_data_files,
    collect_dicts,
    snapshot,
    snapshots,
    trade,
    trades,
    utc,
    values,
    market_version,
    versions,
)
from tests.stops import Stopped, stop_at_write

AS_OF = utc("2025-02-28 12:00")

EXPECTED_LOCATIONS = [
    (utc("2024-01-05"), "archive"),
    (utc("2024-01-20"), "archive"),
    (utc("2024-01-20"), "archive"),
    (utc("2024-01-20"), "archive"),
    (utc("2024-02-28 12:00:00.999"), "archive"),
    (utc("2024-02-28 12:00:01"), "cold"),
    (utc("2024-02-29 10:00"), "archive"),
    (utc("2025-02-25 12:00:00.999"), "cold"),
    (utc("2025-02-25 12:00:01"), "hot"),
    (utc("2031-01-01"), "hot"),
]


def populate_store(store: Store) -> Store:
    store.trades.append(
        trades(*[trade(time) for time, _ in EXPECTED_LOCATIONS]), shuffle=False
    )
    return store


def get_trade_locations(store: Store) -> list[tuple]:
    return values(store.trades.read(places=ALL_TIERS), "timestamp", TIER_COLUMN)


def test_expiry_clamps_month_ends_and_leaves_other_partitions_untouched(store):
    times = [
        "2024-07-01",
        "2024-08-28 13:00",
        "2024-08-31 10:00",
        "2024-08-31 13:00",
        "2024-09-01",
    ]
    store.snapshots.append(snapshots(*[snapshot(utc(time)) for time in times]))
    hot_path = store.snapshots.tiers[HOT].folder.path
    files_before = list_data_files(hot_path)

    retention.expire_snapshots(store, AS_OF)
    assert values(store.snapshots.read(), "timestamp") == [
        utc(times[n]) for n in (1, 3, 4)
    ]
    assert {file.parent.name for file in files_before & list_data_files(hot_path)} == {
        "yyyymm=202409"
    }
    assert store.spark.read.parquet(hot_path).count() == 3


def test_trade_expiry_includes_cold_tier(store):
    retention.split_hot_cold(populate_store(store), AS_OF)
    assert store.spark.table(f"{store.database.name}.trades").count() == len(
        EXPECTED_LOCATIONS
    )
    retention.expire_trades(store, AS_OF)
    assert get_trade_locations(store) == [
        row for row in EXPECTED_LOCATIONS if row[1] != ARCHIVE
    ]


def test_tiers_support_separate_storage_roots(spark, tmp_path):
    roots = [str(tmp_path / name) for name in ("fast", "slow", "vault")]
    store = populate_store(Store(spark, roots[0], "three_roots", *roots[1:]).create())
    retention.run_retention(store, AS_OF)
    assert spark.read.parquet(f"{roots[1]}/trades").count() == 2
    assert (
        values(spark.read.parquet(f"{roots[2]}/trades"), "yyyymm")
        == [202401] * 4 + [202402] * 2
    )

    assert Store(spark, roots[0], "three_roots").trades.tiers[ARCHIVE].folder.names()
    with pytest.raises(StoreError, match="other tier roots"):
        Store(spark, roots[0], "three_roots", cold_root=roots[2])


def test_retention_reports_every_row_and_is_idempotent(store):
    populate_store(store).snapshots.append(
        snapshots(snapshot(utc("2024-03-01")), snapshot(at(0)))
    )
    store.markets.append(
        versions(*[market_version(n, updated_at=at(min(n, 2))) for n in (1, 2, 3)])
    )

    report_df = retention.run_retention(store, AS_OF)
    assert values(report_df, *report_df.columns) == [
        ("markets", "deleted", 2, at(1), at(2)),
        ("markets", "kept", 1, at(2), at(2)),
        ("orderbook_snapshots", "cold", 1, at(0), at(0)),
        ("orderbook_snapshots", "deleted", 1, utc("2024-03-01"), utc("2024-03-01")),
        ("orderbook_snapshots", "hot", 0, None, None),
        ("trades", "archive", 6, EXPECTED_LOCATIONS[0][0], EXPECTED_LOCATIONS[6][0]),
        ("trades", "cold", 2, EXPECTED_LOCATIONS[5][0], EXPECTED_LOCATIONS[7][0]),
        ("trades", "hot", 2, EXPECTED_LOCATIONS[8][0], EXPECTED_LOCATIONS[9][0]),
    ]
    files_before = list_data_files(store.root.path)
    retention.run_retention(store, AS_OF)
    assert list_data_files(store.root.path) == files_before
    assert get_trade_locations(store) == EXPECTED_LOCATIONS


@pytest.mark.parametrize(
    "rows_written", [0, 2], ids=["before a write", "during a write"]
)
def test_tiering_recovers_from_failure_at_any_step(spark, rows_written):
    for step in count(1):
        store = populate_store(Store.scratch(spark))
        retention.age_rows(
            store.trades, utc("2025-01-15"), retention.TRADE_RETENTION_RULES
        )
        try:
            with stop_at_write(step, rows_written):
                retention.age_rows(store.trades, AS_OF, retention.TRADE_RETENTION_RULES)
            break
        except Stopped:
            if rows_written == 0:
                assert {time for time, _ in get_trade_locations(store)} == {
                    time for time, _ in EXPECTED_LOCATIONS
                }
        retention.age_rows(store.trades, AS_OF, retention.TRADE_RETENTION_RULES)
        assert get_trade_locations(store) == EXPECTED_LOCATIONS
    assert step > 4


@pytest.mark.parametrize(("step", "rows_written"), [(1, 0), (1, 1), (2, 0)])
def test_latest_view_stays_consistent_when_compaction_is_interrupted(
    store, step, rows_written
):
    store.markets.append(
        versions(
            *[
                market_version(n, condition_id=f"m{n % 3}", volume=float(n))
                for n in range(9)
            ]
        )
    )
    expected = collect_dicts(store.markets_latest(), "condition_id")
    with pytest.raises(Stopped), stop_at_write(step, rows_written):
        retention.compact_markets(store)
    assert collect_dicts(store.markets_latest(), "condition_id") == expected

    store.markets.append(versions(market_version(20, condition_id="new")))
    retention.compact_markets(store)
    assert values(store.markets.read(), "version_id") == [6, 7, 8, 20]


def test_clustering_compacts_small_files_after_interrupted_run(store):
    for batch in range(4):
        rows = [trade(at(-batch), condition_id=market) for market in ("b", "a", "b")]
        store.trades.append(trades(*rows), shuffle=False)
    hot_tier = store.trades.tiers[HOT]
    assert len(list_data_files(hot_tier.folder.path)) >= 4

    with pytest.raises(Stopped), stop_at_write(1):
        retention.cluster_by_market_time(store.trades)
    assert store.trades.count() == 12
    retention.cluster_by_market_time(store.trades)
    assert len(list_data_files(hot_tier.folder.path)) == 1
    actual = values(
        get_market_row_offsets(hot_tier.read()),
        "condition_id",
        "row_count",
        "first_position",
    )
    assert actual == [("a", 4, 1), ("b", 8, 5)]


def test_row_offsets_are_contiguous_across_files_in_month_partition(store, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    store.trades.append(
        trades(*[trade(at(n), condition_id="abc"[n % 3]) for n in range(90)])
    )
    offsets_df = get_market_row_offsets(store.trades.tiers[HOT].read())
    assert values(offsets_df, "condition_id", "first_position") == [
        ("a", 1),
        ("b", 31),
        ("c", 61),
    ]
