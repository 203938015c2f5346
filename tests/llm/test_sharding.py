import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from marketlake.llm import queries, sharding
from marketlake.llm.sharding import assign_shards, stored_size, write_shards
from tests.llm.corpus import with_conflicting_columns, documents, random_text
from tests.rows import collect_dicts, values


def shard_by_text(docs, num_shards):
    return assign_shards(
        docs,
        num_shards,
        key=col("text"),
        size=stored_size("text"),
        identity=col("doc_id"),
    )


def assert_shards_balanced_and_contiguous(rows: list[dict], num_shards: int):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    assert sorted(rows_by_shard) == list(range(num_shards))
    mean_shard_size = sum(row["size"] for row in rows) / num_shards
    max_row_size = max(row["size"] for row in rows)
    for shard_rows in rows_by_shard.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row["size"] for row in shard_rows) - mean_shard_size)
            <= max_row_size + mean_shard_size / 30
        )


def test_sample_corpus_shards_are_balanced(spark, data_dir):
    rows = collect_dicts(queries.balanced_shards(spark, data_dir), "doc_id")
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    for doc, row in zip(docs, rows, strict=True):
        text = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert (row["law"], row["grown_shard"]) == ("bytes", None)
    assert_shards_balanced_and_contiguous(rows, 16)


@pytest.mark.parametrize("samples", [16, 0.5], ids=["full sample", "overfull ranges"])
def test_splits_only_skewed_keys_and_preserves_key_order(spark, monkeypatch, samples):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", samples)
    rows = [(i, random_text(i % 1500, 3 + i % 1500 % 9)) for i in range(3000)]
    rows += [(i, "copied " * 8) for i in range(3000, 5000)] + [
        (None, "repeated " * 6)
    ] * 2000
    docs = with_conflicting_columns(
        documents([*rows, (-1, None), (-2, ""), (-3, "é" * 400)])
    )
    assigned = shard_by_text(docs, 8)
    assert set(assigned.columns) == set(docs.columns)
    result = collect_dicts(
        assigned.select("text", "shard", "slot", stored_size("text").alias("size"))
    )
    assert len(result) == 7003
    assert_shards_balanced_and_contiguous(result, 8)
    result.sort(key=lambda row: (row["shard"], row["slot"]))
    first, *texts = [row["text"] for row in result]
    assert first is None and texts == sorted(texts)
    key_shard_pairs = {
        (row["text"], row["shard"])
        for row in result
        if (row["text"] or "").startswith("w")
    }
    assert len(key_shard_pairs) == 1500


def test_shards_are_deterministic_and_written_in_slot_order(spark, tmp_path):
    docs = documents([random_text(i, 5) for i in range(200)])
    write_shards(shard_by_text(docs, 3), str(tmp_path / "shards"))
    expected = values(shard_by_text(docs.repartition(4), 3), "shard", "slot", "doc_id")
    stored = [
        (int(file.parent.name.removeprefix("shard=")), row["slot"], row["doc_id"])
        for file in sorted(tmp_path.rglob("*.parquet"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert stored == expected


def test_small_input_fills_first_shards_and_empty_input_returns_no_rows(spark):
    assigned = shard_by_text(documents(["a" * 2_000_000, "b" * 2_000_000]), 4)
    assert values(assigned, "doc_id", "shard", "slot") == [(0, 0, 0), (1, 1, 0)]
    assert shard_by_text(documents([]), 4).collect() == []
