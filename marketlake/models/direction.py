"""Predict whether a market's YES mid price rises in the minute after an epoch."""

import json
import logging
import math
import posixpath
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, expr

from marketlake.folders import Folder, frees_scratch, materialize
from marketlake.functions.times import MINUTE, time_literal

log = logging.getLogger(__name__)

# Mid price changes up to this size are treated as flat and excluded from the examples.
MIN_MOVE = 1e-6

# Model features. Each is bounded or log-scaled so that one outlier order book cannot skew the fit.
_FEATURE_EXPRESSIONS = (
    "least(greatest(imbalance, 0d), 1d)",
    "net_sign / sqrt(trade_count + 1)",
    "log1p(trade_count)",
    "log1p(least(spread_bps, 20000d))",
    "least(mid_price, 1d)",
)

_MODEL, QUALITY_NOTE = "model", "quality.json"


@dataclass(frozen=True)
class EvaluationMetrics:
    """Evaluation metrics for the predicted probabilities. Undefined metrics are None."""

    examples: int
    area_under_roc: float | None
    mean_squared_error: float | None


def build_direction_examples(features: DataFrame) -> DataFrame:
    """Keep the epochs followed by a mid price change and add the ``went_up`` label."""
    mid_change = col("next_mid") - col("mid_price")
    return (
        features.filter(F.abs(mid_change) > MIN_MOVE)
        .withColumn("went_up", mid_change > 0)
        .drop("next_mid")
    )


def fit_direction_model(examples: DataFrame) -> SQLTransformer:
    """Fit a logistic regression and return it as a transformer that adds ``p_up``.

    The transformer is a single SQL expression, so scoring needs no feature vectors and also works
    on streaming DataFrames. If either class is missing from the examples, it always predicts 0.5.
    """
    num_examples, num_positives = examples.agg(count("*"), count_if("went_up")).first()
    terms = ["0d"]
    if 0 < num_positives < num_examples:
        train_df = examples.select(
            col("went_up").cast("double").alias("label"),
            array_to_vector(array(*map(expr, _FEATURE_EXPRESSIONS))).alias("features"),
        )
        # An L1 penalty of about one standard error zeroes out features that look like noise.
        lasso = LogisticRegression(
            regParam=0.5 / math.sqrt(num_examples), elasticNetParam=1.0, tol=1e-4
        )
        model = lasso.fit(train_df)
        terms = [f"{model.intercept!r}d"] + [
            f"{weight!r}d * ({feature_expr})"
            for weight, feature_expr in zip(
                model.coefficients.toArray().tolist(), _FEATURE_EXPRESSIONS, strict=True
            )
        ]
    probability_expr = f"1 / (1 + exp(-({' + '.join(terms)})))"
    return SQLTransformer(
        statement=f"SELECT *, {probability_expr} AS p_up FROM __THIS__"
    )


def load_direction_model(folder: str) -> SQLTransformer:
    """Load the transformer saved by :func:`train_direction_model` for scoring epoch features."""
    return SQLTransformer.load(posixpath.join(folder, _MODEL))


def evaluate_predictions(predictions: DataFrame) -> EvaluationMetrics:
    """Compute ROC AUC and mean squared error for ``p_up`` against the ``went_up`` label."""
    scores_and_labels = predictions.select(
        "p_up", col("went_up").cast("double").alias("label")
    )
    num_examples, num_positives, mse = scores_and_labels.agg(
        count("*"), count_if(col("label") == 1), avg((col("p_up") - col("label")) ** 2)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_up")
    return EvaluationMetrics(
        num_examples,
        (
            evaluator.evaluate(scores_and_labels)
            if 0 < num_positives < num_examples
            else None
        ),
        mse,
    )


@frees_scratch
def train_direction_model(
    features: DataFrame, cutoff: datetime, folder: str
) -> DataFrame:
    """Train on the epochs before ``cutoff`` and score the epochs at or after it.

    The last minute before the cutoff is excluded to avoid leakage, as its labels overlap the test
    period. The model is saved to ``<folder>/model``, which must not already exist. Test metrics are
    logged and written to ``<folder>/quality.json``.
    """
    examples = materialize(build_direction_examples(features))
    epoch_start = col("epoch_start")
    model = fit_direction_model(
        examples.filter(epoch_start < time_literal(cutoff - timedelta(seconds=MINUTE)))
    )
    predictions = model.transform(examples.filter(epoch_start >= time_literal(cutoff)))
    metrics = evaluate_predictions(predictions)

    output_folder = Folder(features.sparkSession, folder)
    model.save((output_folder / _MODEL).path)
    output_folder.write_note(QUALITY_NOTE, json.dumps(asdict(metrics)))
    log.info("direction model saved under %s: %s", folder, metrics)
    return predictions.select("epoch_id", "condition_id", "went_up", "p_up")
