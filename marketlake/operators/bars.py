"""YES-price OHLC bars built from canonical trades, for batch and streaming use."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from marketlake.functions.times import time_bucket_start
from marketlake.functions.trades import dollar_volume_for_sign, vwap_weight
from marketlake.operators.summaries import AggregationSpec

BAR_AGGREGATION = AggregationSpec(
    key=("bar_start", "condition_id"),
    folds={
        "opening": "min",
        "closing": "max",
        "high_price": "max",
        "low_price": "min",
        "trade_count": "sum",
        "net_sign": "sum",
        "buy_dollars": "sum",
        "sell_dollars": "sum",
        "weighted_prices": "sum",
        "weights": "sum",
    },
)

# SQL expressions for the output columns of a merged bar.
BAR_COLUMNS = (
    "condition_id",
    "bar_start",
    "opening.price AS open_price",
    "high_price",
    "low_price",
    "closing.price AS close_price",
    "trade_count",
    "buy_dollars",
    "sell_dollars",
    "weighted_prices / weights AS vwap",
    "net_sign",
)


def to_partial_bars(trades: DataFrame, bar_seconds: int, tiebreak: str) -> DataFrame:
    """Convert each trade to a partial bar. The ``tiebreak`` column breaks timestamp ties."""
    price = col("canonical_price")
    sortable_price = struct(
        "timestamp", col(tiebreak).alias("tiebreak"), price.alias("price")
    )
    return trades.select(
        "condition_id",
        time_bucket_start(col("timestamp"), bar_seconds).alias("bar_start"),
        sortable_price.alias("opening"),
        sortable_price.alias("closing"),
        price.alias("high_price"),
        price.alias("low_price"),
        lit(1).alias("trade_count"),
        col("trade_sign").alias("net_sign"),
        dollar_volume_for_sign(1).alias("buy_dollars"),
        dollar_volume_for_sign(-1).alias("sell_dollars"),
        (price * vwap_weight()).alias("weighted_prices"),
        vwap_weight().alias("weights"),
    )
