"""Point-in-time market features at forecasting epochs, and post-trade markouts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from marketlake.functions.times import DAY, HOUR, MINUTE, add_seconds, millis_between
from marketlake.functions.trades import dollar_volume_for_sign
from marketlake.operators.books import BOOK_ORDER
from marketlake.operators.markets import UNKNOWN_CATEGORY, VERSION_ORDER
from marketlake.operators.relational import explode_literals, skew_aware_join, union_all
from marketlake.operators.series import (
    asof_join,
    compute_trailing_aggregates,
    asof_lookup,
)
from marketlake.schemas import BOOK_METRICS, MARKET_EPOCHS

_MARKET_KEY = ["condition_id"]
_EPOCH_KEY = ["condition_id", "epoch_start"]


def _select_yes_quotes(snapshots: DataFrame, *metrics: str) -> DataFrame:
    return snapshots.filter("is_yes").select("condition_id", *BOOK_ORDER, *metrics)


def _coalesce_zero(name: str) -> Column:
    return coalesce(name, lit(0)).alias(name)


def asof_join_books(
    epochs: DataFrame, snapshots: DataFrame, tolerance: int | None = None
) -> DataFrame:
    """Join each epoch to the latest YES and non-YES snapshots at or before its start.

    Returns two rows per epoch. The snapshot columns are null if no snapshot exists, or if none
    is within ``tolerance`` seconds.
    """
    join_keys = ["condition_id", "is_yes"]
    matched = asof_join(
        epochs.withColumn("is_yes", explode_literals([True, False])),
        snapshots.select(*join_keys, *BOOK_ORDER, *BOOK_METRICS),
        join_keys,
        "epoch_start",
        BOOK_ORDER,
        tolerance,
    )
    book = col("match")
    return matched.select(
        "epoch_id",
        "is_yes",
        *_EPOCH_KEY,
        book["event_id"].alias("book_event_id"),
        book["timestamp"].alias("snapshot_at"),
        millis_between(book["timestamp"], col("epoch_start")).alias("age_ms"),
        *[book[name].alias(name) for name in BOOK_METRICS],
    )


def epoch_trade_flow(
    epochs: DataFrame,
    trades: DataFrame,
    lookbacks: Sequence[int] = (5 * MINUTE, HOUR, DAY),
) -> DataFrame:
    """Aggregate trades strictly before each epoch over each lookback window (in seconds)."""
    sum_columns = {
        "trade_count": lit(1),
        "net_sign": col("trade_sign"),
        "buy_dollars": dollar_volume_for_sign(1),
        "sell_dollars": dollar_volume_for_sign(-1),
    }
    flows = compute_trailing_aggregates(
        epochs,
        trades.withColumns(
            sum_columns | {"last_trade": struct("timestamp", "canonical_price")}
        ),
        _MARKET_KEY,
        "epoch_start",
        "timestamp",
        lookbacks,
        dict.fromkeys(sum_columns, F.sum) | {"last_trade": F.max},
    )
    return skew_aware_join(
        epochs.withColumn("span", explode_literals(lookbacks)),
        flows,
        [*_EPOCH_KEY, "span"],
    ).select(
        "epoch_id",
        col("span").alias("lookback_s"),
        *_EPOCH_KEY,
        *map(_coalesce_zero, sum_columns),
        col("last_trade.canonical_price").alias("last_price"),
    )


def epoch_features(
    epochs: DataFrame,
    snapshots: DataFrame,
    trades: DataFrame,
    versions: DataFrame,
    span: int = MINUTE,
) -> DataFrame:
    """Build one forecasting example per epoch with a YES quote in the preceding ``span`` seconds.

    The quote, the trade flow over that window and the category are as of the epoch's start. Only
    the target, ``next_mid``, uses future data: the last mid price in the next ``span`` seconds.
    """
    epoch_start = col("epoch_start")
    metrics = ("mid_price", "spread_bps", "imbalance")
    shift = col("shift")

    # Each as-of quote is both the opening quote of the epoch starting at that time and the
    # closing quote of the epoch starting ``span`` seconds earlier.
    boundaries = epochs.withColumn("shift", explode_literals([0, span])).withColumn(
        "at", add_seconds(epoch_start, shift)
    )
    asof_quotes = asof_lookup(
        boundaries,
        _select_yes_quotes(snapshots, *metrics),
        _MARKET_KEY,
        "at",
        BOOK_ORDER,
        span,
    )
    quotes = (
        asof_quotes.withColumn("shift", explode_literals([0, span]))
        .withColumn("epoch_start", add_seconds(col("at"), -shift))
        .select(
            *_EPOCH_KEY,
            *[when(shift == 0, col("match")[name]).alias(name) for name in metrics],
            when(col("match.timestamp") > epoch_start, col("match.mid_price")).alias(
                "next_mid"
            ),
        )
    )
    flows = compute_trailing_aggregates(
        epochs,
        trades.withColumns({"trade_count": lit(1), "net_sign": col("trade_sign")}),
        _MARKET_KEY,
        "epoch_start",
        "timestamp",
        [span],
        {"trade_count": F.sum, "net_sign": F.sum},
    )
    category_history = versions.select("condition_id", "category", *VERSION_ORDER)
    categories = asof_lookup(
        epochs, category_history, _MARKET_KEY, "epoch_start", VERSION_ORDER
    ).select(*_EPOCH_KEY, "match.category")

    # The inputs populate disjoint columns, so a union and one aggregation replace three joins.
    feature_columns = (*metrics, "next_mid", "trade_count", "net_sign", "category")
    features = (
        union_all([quotes, flows, categories])
        .groupBy("epoch_start", "condition_id")
        .agg(*[F.max(name).alias(name) for name in feature_columns])
        .filter(col("mid_price").isNotNull())
    )
    return skew_aware_join(epochs, features, _EPOCH_KEY, "inner").select(
        *MARKET_EPOCHS,
        *metrics,
        _coalesce_zero("trade_count"),
        _coalesce_zero("net_sign"),
        coalesce("category", lit(UNKNOWN_CATEGORY)).alias("category"),
        "next_mid",
    )


def trade_markouts(
    trades: DataFrame, snapshots: DataFrame, horizons: Sequence[int] = (30, 5 * MINUTE)
) -> DataFrame:
    """Compute live trade markouts against the YES mid per horizon; positive if the taker gained."""
    trade_horizons = trades.withColumn(
        "horizon_s", explode_literals(horizons)
    ).withColumn("deadline", add_seconds(col("timestamp"), col("horizon_s")))
    quotes = _select_yes_quotes(snapshots, "mid_price")
    matched = asof_join(
        trade_horizons, quotes, _MARKET_KEY, "deadline", BOOK_ORDER, max(horizons)
    )
    later_mid = when(col("match.timestamp") > col("timestamp"), col("match.mid_price"))
    markout = col("trade_sign") * (later_mid - col("canonical_price"))
    return matched.select(
        "event_id",
        "horizon_s",
        "condition_id",
        "canonical_price",
        "trade_sign",
        later_mid.alias("later_mid"),
        markout.alias("markout"),
        (markout * col("size")).alias("markout_dollars"),
    )
