"""Entry points of the form ``(spark, data_dir)`` that run each operator on full tables with defaults.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``pages``. Large outputs, such as cleaned text and span lists, are returned as digests.
"""

import posixpath
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    crc32,
    isnotnull,
    length,
    lit,
    sha2,
    sort_array,
    xxhash64,
)

from marketlake.folders import frees_scratch, materialize, create_scratch_folder
from marketlake.llm.decontamination import find_leaks, split_last_sentence
from marketlake.llm.embedding_dedup import embedding_near_duplicates
from marketlake.llm.jaccard import jaccard_join
from marketlake.llm.line_dedup import drop_common_lines
from marketlake.llm.mixing import (
    allocate_copies,
    assign_round_robin_weights,
    word_count,
)
from marketlake.llm.quality import importance_resample
from marketlake.llm.sharding import assign_shards, stored_size
from marketlake.llm.toxicity import REJECT_THRESHOLD, fit_toxicity
from marketlake.llm.warc import read_warc, write_warc
from marketlake.operators.relational import skew_aware_join
from marketlake.session import configure

NUM_SHARDS = 16
BASE_SECRETS = ("assign", "access", "hex")
# The pages have no capture timestamp, so all records use this fixed value.
CAPTURE_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(
        posixpath.join(str(data_dir), f"{name}.parquet")
    )


def quality_resampling(
    spark: SparkSession, data_dir: str, max_target_docs: int = 50_000
) -> DataFrame:
    """Resample all documents against a target of up to ``max_target_docs`` labelled as good.

    The sampling fraction is the fraction of labels that are good. If there are no labels, all
    documents are selected.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", col("quality") == 1)
    labels = labels.toDF("doc_id", "is_good")
    (good_fraction,) = labels.agg(avg(col("is_good").cast("double"))).first()
    good_ids = (
        labels.filter("is_good")
        .select("doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_target_docs)
    )
    target = docs.join(broadcast(good_ids), "doc_id", "left_semi")
    return importance_resample(
        docs, target, 1.0 if good_fraction is None else good_fraction
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights 1, 2, 3, 1, ... and return the words ``taken`` per document."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return allocate_copies(
        doc_sizes, assign_round_robin_weights(doc_sizes), size=col("size")
    ).select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        "doc.source",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop common lines and return each document's line counts and cleaned-text digest."""
    cleaned = drop_common_lines(read_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a quarter of the labels out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= REJECT_THRESHOLD).cast("int").alias("predicted")
    scores = model.score(docs).select("doc.doc_id", "score")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 byte-balanced shards, ordered by text hash."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    return assign_shards(
        records,
        NUM_SHARDS,
        key=col("text_hash"),
        size=col("size"),
        identity=col("doc_id"),
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors into connected components linked by a cosine similarity of at least 0.95."""
    return embedding_near_duplicates(read_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ``contaminated`` flag and the matching benchmark ``item_ids`` for every document."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(
        docs, split_last_sentence(read_table(spark, data_dir, "benchmark"))
    )
    leaks_by_doc = leaks.groupBy(col("doc_id").alias("leaking")).agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        *[
            F.max(name).alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ],
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, col("doc_id").eqNullSafe(col("leaking")), "left")
        .select(
            "doc_id",
            isnotnull("item_ids").alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            "score",
            "question_overlap",
            "answer_overlap",
        )
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back their record types and payload sizes and digests.

    Revisit records report the payload of the response record they refer to.
    """
    records = _archive_and_read(read_table(spark, data_dir, "pages"))
    is_response = col("record_type") == "response"
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = records.filter(is_response)
    payload_lookup = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = records.filter(~is_response).drop(*payload_cols)
    revisits = skew_aware_join(
        revisits, payload_lookup.distinct(), ["refers_to_record"]
    )
    return revisits.unionByName(responses, allowMissingColumns=True).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


@frees_scratch
def _archive_and_read(pages: DataFrame) -> DataFrame:
    archive_path = create_scratch_folder(pages.sparkSession).path
    write_warc(pages, archive_path, CAPTURE_TIME)
    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    return (
        read_warc(pages.sparkSession, archive_path)
        .withColumns(payload_stats)
        .drop("payload", "url")
    )
