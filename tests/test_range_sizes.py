"""Test that range partition sizes stay bounded as tables grow, even with few shuffle partitions."""

import pyarrow.parquet as pq
import pytest

from marketlake.plans import retention
from marketlake.queries.dataset import Dataset
from marketlake.schemas import PAST_TOKENS
from marketlake.storage.table import ALL_TIERS
from tests.rows import (
    at,
    snapshot,
    snapshots,
    trade,
    trades,
    utc,
    values,
    market_version,
    versions,
)

RANGE_ROWS, ROWS = 200, 2000


@pytest.fixture(autouse=True)
def small_ranges(settings, monkeypatch):
    settings({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr("marketlake.storage.tiers._RANGE_ROWS", RANGE_ROWS)


def make_many_trades(count=ROWS, **overrides):
    return trades(
        *[trade(at(second), **overrides) for second in range(count)]
    ).coalesce(1)


def make_many_versions():
    rows = [market_version(i, condition_id=f"m{i // 2}") for i in range(ROWS)]
    return versions(*rows).coalesce(1)


def make_many_snapshots():
    return snapshots(*[snapshot(at(second)) for second in range(ROWS)]).coalesce(1)


def assert_sorted_in_bounded_ranges(tier, expected_rows=ROWS):
    file_row_counts = [
        pq.read_table(path).num_rows for path in tier.read().inputFiles()
    ]
    assert sum(file_row_counts) == expected_rows
    # Range boundaries are estimated by sampling, so allow some tolerance.
    assert max(file_row_counts) < 1.5 * RANGE_ROWS


@pytest.mark.parametrize("count", [ROWS // 2, ROWS * 3])
def test_load_and_tiering_partitions_scale_with_row_count(spark, tmp_path, count):
    table = Dataset(spark, tmp_path).store(trades=make_many_trades(count)).trades
    assert_sorted_in_bounded_ranges(table.tiers["hot"], count)
    retention.age_rows(table, utc("2025-03-01"), retention.TRADE_RETENTION_RULES)
    assert_sorted_in_bounded_ranges(table.tiers["cold"], count)
    actual = values(table.read(at(1), at(count), ALL_TIERS), "timestamp", "place")
    assert actual == [(at(second), "cold") for second in range(1, count)]


def test_reload_writes_bounded_partitions(store):
    store.trades.append(trades(trade(), trade(utc("2024-01-05"))))
    store.trades.reload(make_many_trades(condition_id="snow"))
    assert_sorted_in_bounded_ranges(store.trades.tiers["hot"])
    actual = values(store.trades.read(), "condition_id", "timestamp")
    assert actual == [("snow", at(second)) for second in range(ROWS)]


def test_main_tables_load_with_bounded_partitions_and_correct_row_counts(
    spark, tmp_path
):
    store = Dataset(spark, tmp_path).store(
        markets=make_many_versions(),
        trades=make_many_trades(),
        snapshots=make_many_snapshots(),
    )
    for table in store.main_tables:
        assert_sorted_in_bounded_ranges(table.tiers["hot"])
    assert values(store.table_row_counts(), "row_count") == [ROWS] * 3


def test_retention_writes_bounded_partitions_for_every_table(store):
    input_dfs = make_many_versions(), make_many_trades(), make_many_snapshots()
    for table, df in zip(store.main_tables, input_dfs, strict=True):
        table.append(df, shuffle=False)
    retention.run_retention(store, utc("2025-03-01"))
    assert_sorted_in_bounded_ranges(store.side_table(PAST_TOKENS).tiers["hot"])
    assert_sorted_in_bounded_ranges(store.markets.tiers["hot"], ROWS // 2)
    assert_sorted_in_bounded_ranges(store.trades.tiers["cold"])
    assert_sorted_in_bounded_ranges(store.snapshots.tiers["cold"])
