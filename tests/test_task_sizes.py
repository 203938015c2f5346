"""Test that large writes are split across tasks.

Each task sorts its output, so a file's row count indicates how much data one task had to hold.
"""

import pyarrow.parquet as pq
import pytest

from marketlake.plans import retention
from marketlake.queries.dataset import Dataset
from tests.rows import at, snapshot, snapshots, trade, trades, utc, values

ROWS = 4000


@pytest.fixture(autouse=True)
def small_tasks(settings):
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


@pytest.fixture
def one_split(spark):
    return trades(*[trade(at(second)) for second in range(ROWS)]).coalesce(1)


def assert_write_is_split(tier, expected_rows=ROWS):
    file_row_counts = [
        pq.read_table(path).num_rows for path in tier.read().inputFiles()
    ]
    assert sum(file_row_counts) == expected_rows
    assert max(file_row_counts) < expected_rows / 3


def test_trade_load_splits_large_partition_across_tasks(spark, tmp_path, one_split):
    store = Dataset(spark, tmp_path).store(trades=one_split)
    assert_write_is_split(store.trades.tiers["hot"])


def test_archiving_splits_large_file_across_tasks(store, one_split):
    store.trades.append(one_split, shuffle=False)
    retention.archive_trades(store, utc("2030-01-01"))
    assert_write_is_split(store.trades.tiers["archive"])


def test_expiry_splits_rewrite_of_retained_rows_across_tasks(store, one_split):
    store.trades.append(one_split, shuffle=False)
    retention.expire_trades(store, utc("2026-01-10 12:00"))
    assert_write_is_split(store.trades.tiers["hot"], ROWS - 1)


def test_move_to_cold_tier_splits_large_file_across_tasks(store, one_split):
    store.trades.append(one_split, shuffle=False)
    retention.age_rows(store.trades, utc("2025-03-01"), retention.TRADE_RETENTION_RULES)
    assert_write_is_split(store.trades.tiers["cold"])


def test_initial_load_and_reload_split_writes_across_tasks(spark, tmp_path, one_split):
    table = Dataset(spark, tmp_path).store(trades=one_split).trades
    assert_write_is_split(table.tiers["hot"])
    table.reload(one_split.limit(ROWS // 2))
    assert_write_is_split(table.tiers["hot"], ROWS // 2)


def test_scheduled_retention_splits_large_file_across_tasks(store, one_split):
    store.trades.append(one_split, shuffle=False)
    retention.run_retention(store, utc("2025-03-01"))
    assert_write_is_split(store.trades.tiers["cold"])


def test_snapshot_load_splits_large_partition_across_tasks_and_reports_row_count(
    spark, tmp_path
):
    snapshots_df = snapshots(
        *[snapshot(at(second)) for second in range(ROWS)]
    ).coalesce(1)
    store = Dataset(spark, tmp_path).store(snapshots=snapshots_df)
    assert_write_is_split(store.snapshots.tiers["hot"])
    assert values(store.table_row_counts(), "row_count") == [0, 0, ROWS]
