"""Queries that expose each step of canonicalizing trades to YES-token prices and signs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlake.functions import trades as frame
from marketlake.operators import rejects, trades
from marketlake.operators.markets import with_tokens
from marketlake.queries.dataset import RUN_TIME, Dataset
from marketlake.schemas import TRADES


def filter_valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical trades that pass the bulk load's strict validation."""
    return trades.filter_valid_trades(Dataset(spark, data_dir).table("raw_trades"))


def join_trades_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid historical trades to their market's condition ID and token IDs."""
    raw_markets = Dataset(spark, data_dir).table("raw_markets")
    return trades.join_trades_markets(filter_valid_trades(spark, data_dir), raw_markets)


def canonicalize_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the token ID, YES price and trade sign to valid historical trades in listed markets."""
    return trades.canonicalize_bulk(join_trades_markets(spark, data_dir))


def shape_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project canonicalized historical trades to the trade schema without enforcing constraints."""
    return trades.to_trade_schema(canonicalize_bulk(spark, data_dir))


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast historical trades to the trades table's types and flag constraint violations."""
    return rejects.conform_to_schema(shape_trades(spark, data_dir), TRADES, RUN_TIME)


def canonicalize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize all historical trades in listed markets, parsing labels and sides leniently."""
    data = Dataset(spark, data_dir)
    joined_df = trades.join_trades_markets(
        data.table("raw_trades"), data.table("raw_markets")
    )
    return trades.canonicalize_history(joined_df, on_error="flag")


def canonicalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize every logged live trade, flagging invalid ones with a reject reason."""
    return trades.canonicalize_events(_events(spark, data_dir), on_error="flag").select(
        "event_id",
        "condition_id",
        "asset_id",
        "is_yes",
        "side",
        "canonical_price",
        "trade_sign",
        "dollar_volume",
        rejects.REJECT_REASON_COLUMN,
    )


def resolve_token_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map labels to token IDs for historical trades in listed markets; null for unknown labels."""
    data = Dataset(spark, data_dir)
    is_yes = frame.resolve_token_by_label(col("nonusdc_side"))
    return trades.join_trades_markets(
        data.table("raw_trades"), data.table("raw_markets")
    ).select(
        "market_id",
        "nonusdc_side",
        is_yes.alias("is_yes"),
        frame.traded_token(is_yes, col("token1"), col("token2")).alias("asset_id"),
    )


def resolve_token_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each live trade is on its market's YES token; null if neither token matches."""
    return _events(spark, data_dir).select(
        "event_id", "condition_id", "asset_id", "is_yes"
    )


def normalize_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live trade's raw side and its normalized value, which is null if unparseable."""
    normalized = frame.normalize_side(col("side")).alias("normalized")
    return (
        Dataset(spark, data_dir)
        .table("live_trades")
        .select("event_id", "side", normalized)
    )


def canonical_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live trade's raw token price and the equivalent YES price."""
    price = frame.canonical_price(col("raw_price"), col("is_yes")).alias(
        "canonical_price"
    )
    return _events(spark, data_dir).select("event_id", "is_yes", "raw_price", price)


def trade_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live trade's sign: +1 for buying YES exposure, -1 for selling it."""
    sign = frame.trade_sign(col("is_yes"), frame.normalize_side(col("side")))
    return _events(spark, data_dir).select(
        "event_id", "is_yes", "side", sign.alias("trade_sign")
    )


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return with_tokens(data.table("live_trades"), data.latest_tokens()).withColumn(
        "is_yes", frame.resolve_token_by_id(col("asset_id"), col("asset_ids"))
    )
