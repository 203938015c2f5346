"""End-to-end corpus pipeline tests. The abusive words and the benchmark item are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, isnull, lit

import corpus_pipeline
from marketlake.folders import materialize, create_scratch_folder
from tests.llm.corpus import (
    LABEL_SCHEMA,
    with_conflicting_columns,
    documents,
    replace_random_words,
    random_text,
    write_tables,
)
from tests.rows import make_df, values

BENCHMARK_TEXT = f"{random_text(1, 25, prefix='q')}? {random_text(2, 4, prefix='q')}."
CLEAN_DOC_IDS = list(range(200))
TOXIC = list(range(200, 260))
COPIES = list(range(300, 320))
LEAKS = [400, 401]
BLANK = [500, 501]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = {doc_id: random_text(doc_id, 100) for doc_id in CLEAN_DOC_IDS}
    texts |= {
        doc_id: f"{random_text(doc_id, 100)} you grobnik zoddle" for doc_id in TOXIC
    }
    texts |= {
        doc_id: replace_random_words(texts[doc_id % 2], doc_id, doc_id % 3 // 2)
        for doc_id in COPIES
    }
    texts |= {
        doc_id: f"{random_text(doc_id)} {BENCHMARK_TEXT} {random_text(-doc_id)}"
        for doc_id in LEAKS
    }
    texts |= dict(zip(BLANK, [None, ""])) | {None: random_text(999, 20_000)}
    sources = ["hot", "hot", "hot", "rare", None]
    rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 5])
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, 1, int(doc_id in TOXIC))
        for doc_id in CLEAN_DOC_IDS + TOXIC
        if doc_id % 4
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=with_conflicting_columns(documents([*rows, rows[5]])),
        labels=make_df(LABEL_SCHEMA, labels),
        benchmark=make_df(
            "item_id long, text string", [(1, BENCHMARK_TEXT), (2, None)]
        ),
    )


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes, id_counts = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        id_counts[name] = Counter(values(docs, "doc_id"))
    assert id_counts["toxicity"] == Counter(
        [None, 5, *CLEAN_DOC_IDS, *COPIES, *LEAKS, *BLANK]
    )
    assert id_counts["near_duplicates"] == Counter(
        [None, *CLEAN_DOC_IDS, *LEAKS, *BLANK]
    )
    assert id_counts["decontamination"] == Counter([None, *CLEAN_DOC_IDS, *BLANK])
    assert id_counts["mixing"].keys() < id_counts["decontamination"].keys()
    assert {
        id_counts["mixing"][doc_id] for doc_id in CLEAN_DOC_IDS if doc_id % 5 > 2
    } == {3}
    assert id_counts["sharding"] == id_counts["mixing"]
    assert sorted(set(values(docs, "shard"))) == list(range(16))


def test_handles_empty_tables_and_cleans_up_intermediate_output(spark, tmp_path):
    tables = {
        "labels": make_df(LABEL_SCHEMA, []),
        "benchmark": make_df("item_id long, text string", []),
    }
    scratch_root = Path(create_scratch_folder(spark).path).parent
    paths_before = set(scratch_root.glob("*"))
    result = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=documents([]), **tables)
    )
    assert result.columns == [*documents([]).columns, "shard", "slot"]
    assert result.collect() == []
    assert len(set(scratch_root.glob("*")) - paths_before) == 1


def test_interrupted_run_resumes_from_failed_stage(
    spark, folder, tmp_path, monkeypatch
):
    started_stages = []

    def run_decontamination(*args):
        started_stages.append("decontamination")
        return corpus_pipeline.drop_benchmark_leaks(*args)

    def fail_once(spark, docs, sf_dir):
        started_stages.append("second")
        return docs.filter(
            isnull(assert_true(lit(len(started_stages) > 2) | (docs.doc_id != 7)))
        )

    stages = [("decontamination", run_decontamination), ("second", fail_once)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_resumably(spark, folder, str(tmp_path))
    for _ in range(2):
        doc_ids = values(
            corpus_pipeline.run_resumably(spark, folder, str(tmp_path)), "doc_id"
        )
        assert Counter(doc_ids) == Counter(
            [None, 5, *CLEAN_DOC_IDS, *TOXIC, *COPIES, *BLANK]
        )
    assert started_stages == ["decontamination", "second", "second"]
