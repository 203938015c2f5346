"""Predict categories for uncategorized markets from their question text."""

import logging
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, lower, regexp_extract_all, upper, when

from marketlake.folders import frees_scratch, materialize
from marketlake.functions.times import time_literal
from marketlake.functions.values import strip
from marketlake.operators.markets import UNKNOWN_CATEGORY

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def build_labelled_questions(
    listing: DataFrame, meta: DataFrame, test_from: datetime
) -> DataFrame:
    """Return one question per listing id, with its ``known_category`` and split (``row_role``).

    Labelled markets created at or after ``test_from`` are held out to simulate new markets.
    """
    questions = (
        listing.groupBy("id")
        .agg(
            F.min("question").alias("question"), F.min("created_at").alias("created_at")
        )
        .dropna(subset=["question"])
    )
    category = lower(strip(col("category")))
    labels = (
        meta.filter(~category.isin("", UNKNOWN_CATEGORY))
        .groupBy(col("market_id").alias("id"))
        .agg(F.min(category).alias("known_category"))
    )
    split = (
        when(col("known_category").isNull(), UNLABELLED)
        .when(col("created_at") >= time_literal(test_from), TEST)
        .otherwise(TRAIN)
    )
    return questions.join(labels, "id", "left").select(
        "id", split.alias("row_role"), "known_category", "question"
    )


@frees_scratch
def predict_unknown_categories(
    listing: DataFrame, meta: DataFrame, test_from: datetime
) -> DataFrame:
    """Add ``predicted_category`` using a bag-of-words naive Bayes model fit on the training split.

    Feature hashing keeps the model size independent of the vocabulary size. Accuracy on the
    held-out markets is logged.
    """
    # Uppercase before lowercasing to case-fold letters such as the German sharp s.
    words = regexp_extract_all(lower(upper("question")), lit(r"\p{IsHan}|\p{L}+"), 0)
    markets = materialize(
        build_labelled_questions(listing, meta, test_from)
        .withColumn("words", words)
        .drop("question")
    )
    train_df = markets.filter(col("row_role") == TRAIN)
    if train_df.isEmpty():
        return markets.drop("words").withColumn(
            "predicted_category", lit(None).cast("string")
        )

    stages = [
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=1 << 16, binary=True
        ),
        NaiveBayes(smoothing=0.05),
    ]
    indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(train_df)
    model = Pipeline(stages=stages).fit(indexer.transform(train_df))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    predictions = label_decoder.transform(model.transform(markets)).select(
        "id", "row_role", "known_category", "predicted_category"
    )
    log.info(
        "category accuracy on held-out markets: %s", held_out_accuracy(predictions)
    )
    return predictions


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the test split, or None if it is empty."""
    is_correct = col("predicted_category").eqNullSafe(col("known_category"))
    return (
        predictions.filter(col("row_role") == TEST)
        .agg(avg(is_correct.cast("int")))
        .first()[0]
    )
