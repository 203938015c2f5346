import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketlake.llm import queries
from marketlake.llm.mixing import (
    allocate_copies,
    mix_sources,
    assign_round_robin_weights,
)
from marketlake.llm.sampling import cutoffs, is_within_cutoff, uniform
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    random_text,
    write_tables,
)
from tests.rows import collect_dicts, make_df, values

WEIGHT_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes: dict) -> dict:
    """Compute reference targets by repeatedly capping sources and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_mix_matches_targets(spark, input_dir):
    docs = pq.read_table(f"{input_dir}/documents.parquet").to_pylist()
    result = {
        row["doc_id"]: row
        for row in collect_dicts(queries.source_mixing(spark, input_dir))
    }
    assert len(result) == len(docs)
    by_source = {}
    for doc in docs:
        row = result[doc["doc_id"]]
        assert row["size"] == len(re.findall(r"[^ \t-\r]+", doc["text"] or ""))
        assert row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 3
        by_source.setdefault(doc["source"], []).append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = by_source[source]
        assert all(row["source_size"] == sizes[source] for row in rows)
        assert all(row["target"] == pytest.approx(target) for row in rows)
        assert (
            max(row["copies"] for row in rows) - min(row["copies"] for row in rows) <= 1
        )
        max_size = max(row["size"] for row in rows)
        assert abs(sum(row["taken"] for row in rows) - target) <= (max_size + 1) / 2


def test_sample_corpus_meets_targets(spark, data_dir):
    assert_mix_matches_targets(spark, data_dir)


def test_small_empty_and_null_sources_meet_capped_targets(spark, tmp_path):
    counts = {"big": 300, "Z": 2, "": 20, "～": 30, "😀": 60, None: 45}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, random_text(i, 1 + i % 40), None, source)
        for i, source in enumerate(sources)
    ]
    rows += [(-1, None, None, "void"), (-2, " \n", None, "void")]
    rows.append((-3, "x\xa0y " * 900, None, "big"))
    assert_mix_matches_targets(
        spark,
        write_tables(tmp_path, documents=with_conflicting_columns(documents(rows))),
    )


def test_allocation_follows_priority_regardless_of_partitioning(spark):
    docs = spark.range(30_000).select(
        col("id").alias("doc_id"), lit("web").alias("source")
    )
    options = {"size": lit(1), "priority": col("doc_id") % 3 + 1, "total_share": 1.4}
    allocated = allocate_copies(docs, make_df(WEIGHT_SCHEMA, [("web", 1.0)]), **options)
    means = allocated.groupBy(col("doc.doc_id") % 3).avg("copies").toDF("class", "mean")
    assert [mean for _, mean in values(means, "class", "mean")] == pytest.approx(
        [1.2, 1.4, 1.6], abs=0.02
    )
    assert allocated.agg(F.sum("copies")).first()[0] == 42_000
    reallocated = allocate_copies(
        docs.repartition(5), make_df(WEIGHT_SCHEMA, [("web", 1.0)]), **options
    )
    assert allocated.exceptAll(reallocated).isEmpty()


def test_mix_replicates_full_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (1, "a b", None, "kept"),
        (1, "a b", None, "kept"),
        (None, "c d", None, "kept"),
    ]
    docs = with_conflicting_columns(
        documents([*rows, (2, "e f g h i j", None, "unlisted")])
    )
    mixed = mix_sources(docs, make_df(WEIGHT_SCHEMA, [("kept", 1.0)]))
    assert mixed.dtypes == docs.dtypes
    assert values(mixed, "doc_id", "size") == [(None, "extra")] * 2 + [(1, "extra")] * 4


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(documents([]), assign_round_robin_weights(documents([]))).collect()
        == []
    )


def test_cutoff_matches_sort_based_selection(spark):
    df = spark.range(5000).select(
        (col("id") % 4).alias("stratum"),
        F.round(uniform(0, "id") * 1e-3, 7).alias("rank_key"),
        (col("id") % 7).alias("weight"),
    )
    budgets = {0: 0, 1: 1, 2: 1500, 3: sum(i % 7 for i in range(3, 5000, 4))}
    cutoffs_df = cutoffs(
        df, make_df("stratum long, budget long", list(budgets.items()))
    )
    joined = df.join(cutoffs_df, "stratum", "left")
    joined = collect_dicts(
        joined.withColumn("is_taken", is_within_cutoff(col("rank_key"), col("cutoff")))
    )
    for stratum, budget in budgets.items():
        stratum_rows = [row for row in joined if row["stratum"] == stratum]
        cumulative_weights = {-1.0: 0}
        for row in sorted(stratum_rows, key=lambda row: row["rank_key"]):
            cumulative_weights[row["rank_key"]] = (
                next(reversed(cumulative_weights.values())) + row["weight"]
            )
        selected = [row for row in stratum_rows if row["is_taken"]]
        total = sum(row["weight"] for row in selected)
        assert (
            total
            == cumulative_weights[
                max((row["rank_key"] for row in selected), default=-1.0)
            ]
        )
        assert abs(total - budget) == min(
            abs(weight - budget) for weight in cumulative_weights.values()
        )
