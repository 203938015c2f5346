"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The lexicons behind the features are learned from the labelled data, so they cover the same
languages. Training rows are split into folds, and each row's features use an out-of-fold lexicon.
This prevents target leakage from terms that look abusive only because of that row. One fold is
held out from tree training and used for calibration.
"""

import posixpath
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from marketlake.folders import Folder, materialize, scratch_scope
from marketlake.llm.rows import select_id_and_text, deduplicate_by_id
from marketlake.llm.tokens import splitmix64, shingle_sets, make_text_udf
from marketlake.llm.toxicity_features import (
    EVIDENCE_LEVELS,
    Lexicon,
    counted_terms,
    dense_features,
)
from marketlake.operators.relational import union_all

REJECT_THRESHOLD = 0.3
NUM_FOLDS = 5
MAX_LEXICON_TERMS = 4096

# Number of LSH bands, each of two MinHash values. Rows that match in any band are near-duplicates.
_NUM_BANDS = 3
# Minimum fraction of label variance a split must explain, so the trees do not fit label noise.
_MIN_GAIN = 0.025
# Weight of the uncalibrated probability in the score. Breaks ties introduced by calibration.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a calibrated GBT pipeline. ``stages`` is None if nothing could be learned."""

    lexicon: Lexicon
    stages: PipelineModel | None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each input row as a ``doc`` struct, with its toxicity probability in ``score``.

        The score depends only on ``text``; null text is treated as empty. No shuffle is required.
        """
        features_df = docs.select(
            struct("*").alias("doc"), _feature_column(self.lexicon)
        )
        if self.stages is None:
            return features_df.select("doc", lit(0.0).alias("score"))
        predictions = self.stages.transform(
            features_df.withColumn("features", array_to_vector("features"))
        )
        raw = vector_to_array("probability")[1]
        calibrated = col("calibrated")
        return predictions.select(
            "doc", (calibrated + _TIE_BREAK * (raw - calibrated)).alias("score")
        )

    def without_toxic(
        self, docs: DataFrame, threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Return the input rows that score below ``threshold``, with their columns unchanged."""
        return self.score(docs).filter(col("score") < threshold).select("doc.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        lexicon_table = pa.table(
            {"term": self.lexicon.terms, "evidence": self.lexicon.evidence}
        )
        if self.stages is not None:
            self.stages.save(posixpath.join(path, "stages"))
        spark.createDataFrame(lexicon_table).write.parquet(
            posixpath.join(path, "lexicon")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        lexicon = Lexicon.of(
            spark.read.parquet(posixpath.join(path, "lexicon")).toArrow()
        )
        if "stages" not in Folder(spark, path).names():
            return cls(lexicon, None)
        return cls(lexicon, PipelineModel.load(posixpath.join(path, "stages")))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    num_trees: int = 20,
    seed: int = 5,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` joined to ``labels`` (``toxic``, 0 or 1) on ``doc_id``.

    At most ``max_rows`` labelled ids are sampled by hash, and near-duplicates are then removed.
    Null ids, null labels and extra columns are ignored. An id with conflicting labels is treated
    as toxic, and an id with several texts uses the lexicographically greatest. If either class has
    fewer than two examples, or no feature separates the classes, the model scores every text 0.
    """
    with scratch_scope():
        sample = _build_training_sample(docs, labels, max_rows, seed)
        num_clean, num_toxic = sample.agg(
            *[count_if(col("label") == label) for label in (0, 1)]
        ).first()
        if min(num_clean, num_toxic) < 2:
            return ToxicityModel(Lexicon(np.empty(0, np.int64), np.empty(0)), None)
        *out_of_fold_lexicons, lexicon = _learn_lexicons(sample)
        fold_dfs = (
            sample.filter(col("fold") == fold).select(
                "doc_id", "label", "fold", _feature_column(fold_lexicon)
            )
            for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
        )
        # The feature set is small, so use a single sorted partition to make training deterministic.
        features_df = (
            materialize(union_all(fold_dfs)).coalesce(1).sortWithinPartitions("doc_id")
        )
        features_df = features_df.withColumn("features", array_to_vector("features"))
        label_variance = 4 * num_clean * num_toxic / (num_clean + num_toxic) ** 2
        gbt = GBTClassifier(
            maxIter=num_trees,
            maxDepth=2,
            maxBins=128,
            stepSize=0.3,
            minInstancesPerNode=4,
            minInfoGain=_MIN_GAIN * label_variance,
            checkpointInterval=-1,
            seed=seed,
        )
        gbt_model = gbt.fit(features_df.filter(col("fold") > 0))
        if gbt_model.totalNumNodes == num_trees:
            return ToxicityModel(lexicon, None)
        isotonic = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="calibrated"
        )
        calibration_model = isotonic.fit(
            gbt_model.transform(features_df.filter(col("fold") == 0))
        )
        return ToxicityModel(lexicon, PipelineModel([gbt_model, calibration_model]))


def _feature_column(lexicon: Lexicon) -> Column:
    features_udf = make_text_udf(partial(dense_features, lexicon), "array<double>")
    return features_udf(col("text").cast("string")).alias("features")


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled texts, drop near-duplicates and assign stratified folds."""
    id_hash = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .filter(isnotnull("doc_id") & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .join(select_id_and_text(docs).select("doc_id"), "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(max_rows)
    )
    labelled = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    bands_udf = make_text_udf(_compute_lsh_bands, "array<long>")
    labelled = materialize(labelled.withColumn("bands", bands_udf("text")))
    labelled = deduplicate_by_id(labelled, "doc_id", "text")
    rank_in_class = row_number().over(Window.partitionBy("label").orderBy(id_hash))
    fold_assignments = (
        labelled.select("doc_id", "label", posexplode("bands").alias("band", "value"))
        .groupBy("label", "band", "value")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id", "label")
        .count()
        .filter(col("count") == _NUM_BANDS)
        .orderBy("label", id_hash)
        .limit(max_rows)
        .select("doc_id", ((rank_in_class - 1) % NUM_FOLDS).alias("fold"))
    )
    return labelled.drop("bands").join(
        broadcast(materialize(fold_assignments)), "doc_id"
    )


def _compute_lsh_bands(texts: pa.Array) -> pa.Array:
    shingles = shingle_sets(texts, 5)
    non_empty = np.flatnonzero(shingles.lengths)
    bands = np.zeros((len(texts), _NUM_BANDS), np.uint64)
    for hash_index in range(2 * _NUM_BANDS if len(non_empty) else 0):
        hashes = splitmix64(shingles.hashes + np.uint64(hash_index))
        bands[non_empty, hash_index // 2] ^= np.minimum.reduceat(
            hashes, shingles.bounds[non_empty]
        )
    return pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))


def _learn_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon for the full sample."""
    terms = explode(make_text_udf(counted_terms, "array<long>")("text")).alias("term")

    def count_occurrences(label: int, held_out_fold: int) -> Column:
        return count_if((col("label") == label) & (col("fold") != held_out_fold))

    variants = [
        struct(
            count_occurrences(0, fold).alias("clean"),
            count_occurrences(1, fold).alias("toxic"),
        )
        for fold in range(NUM_FOLDS + 1)
    ]
    term_counts = (
        sample.select("fold", "label", terms).groupBy("term").agg(array(*variants))
    )
    term_counts = materialize(term_counts.toDF("term", "variants")).select(
        "term", posexplode("variants").alias("variant", "uses")
    )
    clean_count = col("uses.clean")
    toxic_count = col("uses.toxic")
    base_rates = term_counts.groupBy("variant").agg(
        try_divide(F.sum(toxic_count), F.sum(clean_count + toxic_count))
    )
    rank_window = Window.partitionBy("variant").orderBy(desc("evidence"), "term")
    top_terms = (
        term_counts.join(broadcast(base_rates.toDF("variant", "base_rate")), "variant")
        .select(
            "variant",
            "term",
            _term_evidence_score(clean_count, toxic_count, col("base_rate")).alias(
                "evidence"
            ),
        )
        .filter(col("evidence") >= EVIDENCE_LEVELS["possible"])
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= MAX_LEXICON_TERMS)
        .toArrow()
    )
    return [
        Lexicon.of(top_terms.filter(pc.field("variant") == variant))
        for variant in range(NUM_FOLDS + 1)
    ]


def _term_evidence_score(
    clean_count: Column, toxic_count: Column, base_rate: Column
) -> Column:
    """Return a term's log-likelihood ratio against the base rate, or null unless it is mostly toxic."""
    toxic_rate = try_divide(toxic_count, clean_count + toxic_count)
    toxic_llr = toxic_count * log(try_divide(toxic_rate, base_rate))
    clean_llr = clean_count * log(try_divide(1 - toxic_rate, 1 - base_rate))
    return when(
        toxic_rate >= (1 + base_rate) / 2, toxic_llr + coalesce(clean_llr, lit(0.0))
    )
