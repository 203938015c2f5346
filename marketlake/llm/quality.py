"""Select documents that resemble a target corpus using importance resampling.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). One
generative model over hashed unigrams and bigrams is fitted to the target corpus and another to the
raw corpus. A document's weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, proportional to weight.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log

from marketlake.folders import frees_scratch, materialize
from marketlake.llm.rows import select_id_and_text
from marketlake.llm.sampling import cutoffs, is_within_cutoff, uniform
from marketlake.llm.tokens import (
    WORDS_AND_MARKS,
    normalize_texts,
    rebatch_by_bytes,
    make_text_udf,
)

# Smoothing pseudocount: at this count, a bucket's observed ratio weighs as much as the prior of 1.
PRIOR_COUNT = 20


@frees_scratch
def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    buckets: int = 1 << 16,
    seed: int = 1,
) -> DataFrame:
    """Sample a fraction ``share`` of the documents to match the distribution of ``target``.

    The sample size is rounded to the nearest integer. Returns ``doc_id``, ``log_weight``,
    ``gumbel_key`` and a ``selected`` flag for every row. Both models are fitted on their full
    input. Text is never shuffled, and only ``buckets`` counts per model are collected to the driver.

    Null or empty text has log weight 0, as does all text if the target is empty. The noise is keyed
    on ``doc_id``, including null, so identical texts with different IDs are sampled independently
    and duplicate rows are selected together. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the share must lie between 0 and 1, got {share}")
    docs = select_id_and_text(docs)
    ratios = compute_log_ratios(
        count_ngrams(target, buckets), count_ngrams(docs, buckets)
    )
    log_weight_udf = make_text_udf(partial(_compute_log_weights, ratios), "double")
    gumbel_noise = -log(-log(uniform(seed, "doc_id")))
    scored = materialize(
        docs.select("doc_id", log_weight_udf("text").alias("log_weight")).withColumn(
            "gumbel_key", col("log_weight") + gumbel_noise
        )
    )
    ranked = scored.withColumns(
        {"stratum": lit(0), "rank_key": -col("gumbel_key"), "weight": lit(1)}
    )
    budgets = ranked.groupBy("stratum").agg(F.round(count("*") * share).alias("budget"))
    cutoff = cutoffs(ranked, budgets).select("cutoff").scalar()
    return scored.withColumn("selected", is_within_cutoff(-col("gumbel_key"), cutoff))


def count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count the unigrams and bigrams of the ``text`` column per hash bucket."""
    texts = docs.select(col("text").cast("string"))
    partial_counts = texts.mapInArrow(
        partial(_count_ngram_batches, buckets), "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return log(target probability / raw probability) for each bucket.

    Each target count is smoothed towards its expected count under the raw model, so sparse buckets
    have little influence. The target model is then renormalized to sum to 1.
    """
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + len(raw_counts))
    ratios = (target_counts + PRIOR_COUNT) / (
        raw_probs * target_counts.sum() + PRIOR_COUNT
    )
    return np.log(ratios / np.average(ratios, weights=raw_probs))


def _hash_ngrams(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and bucket IDs for unigrams, then bigrams. Punctuation counts as tokens."""
    tokens = normalize_texts(texts).tokens(WORDS_AND_MARKS)
    for ngrams in (tokens, tokens.ngrams(2)):
        yield ngrams.owners, (ngrams.hashes >> np.uint64(33)).view(
            np.int64
        ) * buckets >> 31


def _count_ngram_batches(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in rebatch_by_bytes(batches):
        for _, bucket_ids in _hash_ngrams(batch["text"], buckets):
            counts += np.bincount(bucket_ids, minlength=buckets)
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "count": counts[nonzero_buckets]})


def _compute_log_weights(ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    log_weights = np.zeros(len(texts))
    for text_indices, bucket_ids in _hash_ngrams(texts, len(ratios)):
        log_weights += np.bincount(text_indices, ratios[bucket_ids], len(texts))
    return pa.array(log_weights)
