import shutil
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from marketlake import Store, StoreError
from marketlake.folders import materialize, create_scratch_folder, scratch_scope
from marketlake.plans.retention import apply_retention
from marketlake.session import run_concurrently
from marketlake.storage.tiers import HOT
from tests.rows import (
    at,
    list_data_files,
    trade,
    trades,
    utc,
    values,
    market_version,
    versions,
)


def test_create_is_idempotent_and_view_reflects_table(store):
    store.markets.append(versions(market_version(1), market_version(2)))
    assert sorted(store.create().describe().collect()) == [
        ("markets", "table", False, 2),
        ("markets_latest", "view", False, 1),
        ("orderbook_snapshots", "table", True, 0),
        ("trades", "table", True, 0),
    ]


def test_store_missing_from_catalog_reads_existing_data(spark, store, tmp_path):
    store.trades.append(trades(trade(), trade(utc("2024-03-01"))))
    store.markets.append(versions(market_version()))
    shutil.copytree(store.root.path, tmp_path / "copy")
    reopened = Store(spark, str(tmp_path / "copy"), f"{store.database.name}_copy")
    assert (reopened.trades.count(), reopened.markets_latest().count()) == (2, 1)


def test_new_reader_sees_hot_and_cold_tiers_under_one_table_name(spark, store):
    store.trades.append(
        trades(trade(), trade(utc("2024-12-01")), trade(utc("2023-01-01")))
    )
    apply_retention(store, at(0))
    store.trades.append(trades(trade(utc("2022-01-01"))))
    reader = Store(
        spark.newSession(), store.root.path, f"{store.database.name}_reader"
    ).open()
    for database in (store.database.name, reader.database.name):
        timestamps = values(spark.table(f"{database}.trades"), "timestamp")
        assert timestamps == [utc("2022-01-01"), utc("2024-12-01"), at(0)]
        assert spark.table(f"{database}.orderbook_snapshots").count() == 0


def test_read_around_skips_data_between_distant_timestamps(store):
    timestamps = [
        utc("2024-11-30 23:10"),
        utc("2024-12-15"),
        at(-86400),
        at(-1),
        at(0),
        at(3599.999),
    ]
    store.trades.append(
        trades(*map(trade, [*timestamps, at(3600)]), trade(condition_id="snow"))
    )
    for file in list_data_files(f"{store.trades.tiers[HOT].folder.path}/yyyymm=202412"):
        # Corrupt the file so the read fails unless this partition is pruned.
        file.write_bytes(b"not parquet")
    result_df = store.trades.read_around(
        trades(trade(utc("2024-11-30 23:59")), trade(at(60)))
    )
    assert values(result_df, "timestamp") == [timestamps[0], *timestamps[4:]]
    assert store.trades.read_around(trades()).count() == 0


def test_small_files_are_compacted_at_file_count_threshold(store, monkeypatch):
    monkeypatch.setattr("marketlake.storage.tiers._MERGE_FILES", 3)
    for timestamp in (utc("2024-12-01"), utc("2024-12-02"), at(0), at(1), at(2)):
        store.trades.append(trades(trade(timestamp)), shuffle=False)
    store.trades.merge_small_files()
    file_partitions = sorted(
        file.parent.name
        for file in list_data_files(store.trades.tiers[HOT].folder.path)
    )
    assert file_partitions == ["yyyymm=202412", "yyyymm=202412", "yyyymm=202501"]
    assert store.trades.count() == 5


def test_scratch_scope_cleans_up_only_its_own_folders_on_failure(spark):
    outer_df = materialize(spark.range(1))
    scratch_files = []
    with pytest.raises(ZeroDivisionError), scratch_scope():
        run_concurrently(
            spark,
            lambda: scratch_files.extend(materialize(outer_df).inputFiles()),
            lambda: 1 / 0,
        )
    assert scratch_files and not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_files
    )
    assert outer_df.count() == 1


def test_recover_discovers_partition_missing_from_catalog(store):
    store.trades.append(trades(trade()))
    folder = Path(store.trades.tiers[HOT].folder.path)
    shutil.copytree(folder / "yyyymm=202501", folder / "yyyymm=202502")
    store.trades.recover()
    assert store.trades.count() == 2


def test_append_does_not_commit_orphaned_task_output_from_killed_write(store):
    store.trades.append(trades(trade()))
    folder = Path(store.trades.tiers[HOT].folder.path)
    orphaned_dir = (
        folder
        / "_temporary"
        / "0"
        / "task_202501010000_0001_m_000000"
        / "yyyymm=202501"
    )
    orphaned_dir.mkdir(parents=True)
    shutil.copy(
        list_data_files(str(folder)).pop(), orphaned_dir / "part-killed.parquet"
    )
    store.trades.append(trades(trade(at(1))))
    assert store.trades.count() == 2


def test_create_rejects_folder_with_unmanaged_files(spark, tmp_path):
    unmanaged_file = tmp_path / "hot" / "trades" / "notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("mine")
    with pytest.raises(StoreError, match="not a table of this store"):
        Store(spark, str(tmp_path), "foreign_files").create()
    assert unmanaged_file.read_text() == "mine"


def test_database_name_must_be_valid_and_unique_per_store(spark, store, tmp_path):
    with pytest.raises(StoreError, match="already exists"):
        Store(spark, str(tmp_path / "elsewhere"), store.database.name)
    with pytest.raises(ValueError, match="database name"):
        Store(spark, str(tmp_path), "a; b")
    Store(spark, store.root.path, store.database.name).require_tables()


def test_skewed_market_is_split_across_sorted_non_overlapping_files(store, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    markets = ["busy", "busy", "a", "z"]
    store.trades.append(
        trades(
            *[trade(at(n * 37 % 800), condition_id=markets[n % 4]) for n in range(800)]
        )
    )
    files = list_data_files(store.trades.tiers[HOT].folder.path)
    assert {file.parent.name for file in files} == {"yyyymm=202501"}
    keys_per_file = sorted(
        [
            (row["condition_id"], row["timestamp"])
            for row in pq.read_table(file).to_pylist()
        ]
        for file in files
    )
    assert sum(keys_per_file, []) == sorted(sum(keys_per_file, []))
    assert max(map(len, keys_per_file)) < 200


def test_duplicate_rows_are_split_across_files(store, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    store.trades.append(trades(*[trade()] * 800).repartition(8))
    assert store.trades.count() == 800
    assert len(list_data_files(store.trades.tiers[HOT].folder.path)) >= 4


def test_rewrite_aborts_on_concurrent_append_during_staging(store):
    store.trades.append(trades(trade(at(1))))

    def delete_all_with_concurrent_append(df):
        store.trades.append(trades(trade(at(2))))
        return df.limit(0)

    with pytest.raises(StoreError, match="another writer"):
        store.trades.rewrite(
            store.trades.partitions(), delete_all_with_concurrent_append
        )
    assert values(store.trades.read(), "timestamp") == [at(1), at(2)]


def test_range_read_prunes_partitions_outside_range(store):
    timestamps = [
        "2024-01-31 23:59:59",
        "2024-02-14",
        "2024-02-15",
        "2024-03-31 23:00",
        "2024-04-01",
    ]
    store.trades.append(trades(*[trade(utc(timestamp)) for timestamp in timestamps]))
    for file in list_data_files(store.trades.tiers[HOT].folder.path):
        if file.parent.name in ("yyyymm=202401", "yyyymm=202404"):
            # Corrupt the file so the read fails unless this partition is pruned.
            file.write_bytes(b"not parquet")
    result_df = store.trades.read(utc("2024-02-15"), utc("2024-04-01"))
    assert values(result_df, "timestamp") == [utc(timestamps[2]), utc(timestamps[3])]


def test_reload_drops_partitions_absent_from_new_data(store):
    store.trades.append(trades(trade(utc("2023-05-01")), trade()))
    store.trades.reload(trades(trade(at(1)), trade(at(1))))
    assert values(store.trades.read(), "timestamp") == [at(1), at(1)]
    assert not Path(store.trades.tiers[HOT].folder.path, "yyyymm=202305").exists()


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session)
