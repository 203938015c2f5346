"""Publish the feature table used for forecasting."""

from pyspark.sql import DataFrame

from marketlake.analytics.epochs import epoch_features
from marketlake.schemas import MARKET_EPOCHS, TableSpec
from marketlake.storage.store import Store

EPOCH_FEATURES = TableSpec(
    name="epoch_features",
    columns={
        **MARKET_EPOCHS,
        "mid_price": "double",
        "spread_bps": "double",
        "imbalance": "double",
        "trade_count": "bigint",
        "net_sign": "bigint",
        "category": "string",
        "next_mid": "double",
    },
    sort_by=("condition_id", "epoch_start"),
    month_of="epoch_start",
)


def publish_epoch_features(
    store: Store,
    epochs: DataFrame,
    snapshots: DataFrame,
    trades: DataFrame,
    versions: DataFrame,
) -> DataFrame:
    """Overwrite the month-partitioned table with the given epochs' features and read it back."""
    table = store.side_table(EPOCH_FEATURES)
    table.reload(epoch_features(epochs, snapshots, trades, versions))
    return table.read().select(*EPOCH_FEATURES.columns)
