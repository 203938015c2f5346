"""Corpus preparation pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Every stage except the last returns rows of
``docs`` unmodified and preserves their schema. Empty input produces empty output in every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from marketlake.folders import (
    Folder,
    WorkFolder,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from marketlake.llm.decontamination import find_leaks, split_last_sentence
from marketlake.llm.jaccard import near_duplicate_classes
from marketlake.llm.mixing import mix_sources, assign_round_robin_weights
from marketlake.llm.queries import NUM_SHARDS, read_table
from marketlake.llm.rows import deduplicate_by_id, exclude_documents
from marketlake.llm.sharding import assign_shards, stored_size
from marketlake.llm.toxicity import fit_toxicity

_FINISHED = "_finished"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``.

    Nothing is dropped if there are no labels. Each row is classified on its own text, and null
    text is treated as empty.
    """
    return fit_toxicity(docs, read_table(spark, sf_dir, "labels")).without_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of exact and near duplicates.

    Texts with no words never count as duplicates and are kept. Rows that share an id (including
    null) are first deduplicated to the row whose text sorts last.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = near_duplicate_classes(docs).filter(
        col("doc_id") != col("component_id")
    )
    return exclude_documents(docs, duplicates)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table.

    Null and empty texts never count as leaks. Rows that share an id (including null) are kept or
    dropped together.
    """
    benchmark_items = split_last_sentence(read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, find_leaks(docs, benchmark_items))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that word counts per source follow the weights 1, 2, 3, 1 and so on.

    Each row is sampled at most three times. The null source sorts last, null text counts as zero
    words, and duplicate rows are sampled the same number of times.
    """
    return mix_sources(docs, assign_round_robin_weights(docs))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to 16 shards of similar byte size, adding or replacing ``shard`` and ``slot``.

    Rows are ordered by text hash, which interleaves the sources. Null texts and duplicate rows
    are assigned slots like any other row.
    """
    return assign_shards(
        docs,
        NUM_SHARDS,
        key=xxhash64("text"),
        size=stored_size("text"),
        identity=col("doc_id"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        output = create_scratch_folder(spark)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), output)
        if previous_output:
            previous_output.discard()
        previous_output = output
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under ``work_dir`` and skip completed stages.

    Each attempt writes to a new folder under the stage's name and adds a completion marker on
    success, so an interrupted run resumes at the first incomplete stage. Use a new ``work_dir``
    whenever the input tables or stages change.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = Folder(spark, work_dir) / name
        attempt_dirs = (stage_dir / attempt for attempt in stage_dir.names())
        output = next(
            (folder for folder in attempt_dirs if (folder / _FINISHED).exists()), None
        )
        if output is None:
            output = WorkFolder(stage_dir)
            with scratch_scope():
                materialize(stage(spark, docs, sf_dir), output)
            output.write_note(_FINISHED)
        docs = spark.read.parquet(output.path)
    return docs
