"""Queries that train a model on the raw tables and apply it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics.epochs import epoch_features
from marketlake.folders import create_scratch_folder
from marketlake.models import anomalies, categories, direction, liquidity_classes
from marketlake.queries.dataset import Dataset

SCORE_FROM = datetime(2025, 1, 1, tzinfo=UTC)
HOLDOUT_FROM = datetime(2024, 11, 1, tzinfo=UTC)


def train_direction_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = SCORE_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on epochs before ``cutoff`` and predict the probability of a YES mid rise in the rest.

    The model and its evaluation metrics are saved in ``model_dir``, by default a scratch folder.
    """
    data = Dataset(spark, data_dir)
    features = epoch_features(
        data.table("market_epochs"),
        data.snapshots(),
        data.live_trades(),
        data.table("market_versions"),
    )
    output_dir = model_dir or create_scratch_folder(spark).path
    return direction.train_direction_model(features, cutoff, output_dir)


def predict_unknown_categories(
    spark: SparkSession, data_dir: str, test_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Predict a category for every listing with a text classifier trained on labelled listings."""
    data = Dataset(spark, data_dir)
    raw_markets = data.table("raw_markets")
    market_meta = data.table("market_meta")
    return categories.predict_unknown_categories(raw_markets, market_meta, test_from)


def cluster_market_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster quoted markets into liquidity classes, from 1 (tightest spreads) to 3."""
    return liquidity_classes.cluster_market_liquidity(
        Dataset(spark, data_dir).snapshots()
    )


def detect_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted live trades and books that are anomalous for their market, with reasons."""
    data = Dataset(spark, data_dir)
    return anomalies.detect_feed_anomalies(
        data.live_trades(), data.snapshots(), data.latest_tokens()
    )
