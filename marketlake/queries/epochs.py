"""Point-in-time market queries."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import epochs
from marketlake.plans.features import publish_epoch_features
from marketlake.queries.dataset import Dataset


def asof_join_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each epoch to the latest YES and NO snapshots as of its start."""
    dataset = Dataset(spark, data_dir)
    return epochs.asof_join_books(dataset.table("market_epochs"), dataset.snapshots())


def epoch_trade_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each market's trades over the five minutes, hour and day before each epoch."""
    dataset = Dataset(spark, data_dir)
    return epochs.epoch_trade_flow(
        dataset.table("market_epochs"), dataset.history_trades()
    )


def epoch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build forecasting features (quote, trade flow, category as of each epoch) and next mid."""
    dataset = Dataset(spark, data_dir)
    return publish_epoch_features(
        dataset.store(),
        dataset.table("market_epochs"),
        dataset.snapshots(),
        dataset.live_trades(),
        dataset.table("market_versions"),
    )


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live trade's 30-second and five-minute markouts against the YES mid price."""
    dataset = Dataset(spark, data_dir)
    return epochs.trade_markouts(dataset.live_trades(), dataset.snapshots())
