"""YES price analytics: OHLC bars, daily series, pre-resolution prices, and price impact.

Trades are first aggregated to one row per market and minute, hour or day. Window functions run
over those aggregates only, so partition size is bounded by the time range, not by trade volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from marketlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    millis_between,
    time_bucket_start,
    utc_date,
)
from marketlake.operators.bars import BAR_AGGREGATION, BAR_COLUMNS, to_partial_bars
from marketlake.operators.markets import get_latest_attributes
from marketlake.operators.relational import broadcast_if_small, skew_aware_join
from marketlake.operators.series import SLICE_COLUMN, with_overlapping_slices


def _time_price_struct() -> Column:
    """Build a struct whose max is the latest trade, with ties broken by the highest price."""
    return struct("timestamp", "canonical_price")


def price_bars(trades: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Compute OHLC prices, order flow and cumulative net trade sign per market and bar."""
    cumulative_window = Window.partitionBy("condition_id").orderBy("bar_start")
    bars = BAR_AGGREGATION.merge(
        to_partial_bars(trades, seconds, tiebreak="canonical_price")
    )
    return bars.selectExpr(*BAR_COLUMNS).select(
        "condition_id",
        "bar_start",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "vwap",
        "trade_count",
        "buy_dollars",
        "sell_dollars",
        F.sum("net_sign").over(cumulative_window).alias("running_net_sign"),
    )


def daily_price_series(trades: DataFrame) -> DataFrame:
    """Return daily closes from each market's first trade to its last, forward-filling gaps.

    ``stale_days`` is the number of days since the last trading day. ``volatility_7d`` is the
    square root of the sum of squared daily price changes over the trailing seven days.
    """
    trading_days = trades.groupBy(
        utc_date(col("timestamp")).alias("day"), "condition_id"
    ).agg(
        count("*").alias("trades"),
        F.max(_time_price_struct())["canonical_price"].alias("close_price"),
    )
    next_day = lead("day").over(Window.partitionBy("condition_id").orderBy("day"))
    gap_days = coalesce(datediff(next_day, "day") - 1, lit(0))
    window = Window.partitionBy("condition_id").orderBy("price_day")
    change = col("price_change")
    return (
        trading_days.withColumn("quiet_days", gap_days)
        .withColumn("stale_days", explode(sequence(lit(0), "quiet_days")))
        .select(
            "condition_id",
            date_add("day", "stale_days").alias("price_day"),
            when(col("stale_days") == 0, col("trades"))
            .otherwise(0)
            .alias("trade_count"),
            "close_price",
            "stale_days",
        )
        .withColumn(
            "price_change", col("close_price") - lag("close_price").over(window)
        )
        .withColumn(
            "volatility_7d",
            sqrt(F.sum(change * change).over(window.rowsBetween(-6, 0))),
        )
    )


def price_before_resolution(
    trades: DataFrame, versions: DataFrame, hours_before: Sequence[int] = (1, 24, 168)
) -> DataFrame:
    """Compare each resolved market's final price with its price ``hours_before`` resolution.

    There are only a few cutoffs per market, so each is computed with a conditional aggregate.
    """
    resolved = get_latest_attributes(versions, "category", "resolution_time").dropna(
        subset=["resolution_time"]
    )

    def last_trade(hours: int) -> Column:
        cutoff = add_seconds(col("resolution_time"), -hours * HOUR)
        return F.max(when(col("timestamp") <= cutoff, _time_price_struct()))

    prices = (
        skew_aware_join(trades, broadcast_if_small(resolved), ["condition_id"], "inner")
        .filter(col("timestamp") <= col("resolution_time"))
        .groupBy("condition_id")
        .agg(
            last_trade(0)["canonical_price"].alias("final_price"),
            array(*map(last_trade, hours_before)).alias("early_trades"),
        )
    )
    early_trade = get("early_trades", col("position"))
    return (
        resolved.join(prices, "condition_id", "left")
        .select(
            "*", posexplode(lit(list(hours_before))).alias("position", "hours_before")
        )
        .select(
            "condition_id",
            "hours_before",
            "category",
            "resolution_time",
            early_trade["canonical_price"].alias("early_price"),
            early_trade["timestamp"].alias("early_trade_at"),
            "final_price",
            F.abs(col("final_price") - early_trade["canonical_price"]).alias(
                "abs_move"
            ),
        )
    )


def fit_price_impact(trades: DataFrame, min_points: int = 10) -> DataFrame:
    """Fit a least-squares regression of one-minute price change on net trade sign per market.

    A minute is included only if the preceding minute also had trades.
    """
    minute = time_bucket_start(col("timestamp"), MINUTE).alias("minute")
    minute_bars = trades.groupBy(minute, "condition_id").agg(
        F.sum("trade_sign").alias("x"),
        F.max(_time_price_struct())["canonical_price"].alias("close"),
    )
    slice_window = Window.partitionBy(SLICE_COLUMN, "condition_id").orderBy("minute")
    points = (
        with_overlapping_slices(minute_bars, "minute", reach=MINUTE, width=DAY)
        .select(
            "condition_id",
            "x",
            (col("close") - lag("close").over(slice_window)).alias("y"),
            millis_between(lag("minute").over(slice_window), col("minute")).alias(
                "step_ms"
            ),
        )
        .filter(col("step_ms") == MINUTE * 1000)
    )

    # Pre-aggregate points by x. A group's mean squared residual is its variance plus the squared
    # residual of its mean. Neither subtracts large terms, which avoids catastrophic cancellation.
    stats_by_x = points.groupBy("condition_id", "x").agg(
        count("*").alias("points"), avg("y").alias("y"), var_pop("y").alias("spread")
    )
    market_window = Window.partitionBy("condition_id")
    weight = col("points")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(market_window) / F.sum(weight).over(
            market_window
        )

    dx = col("x") - col("mean_x")
    dy = col("y") - col("mean_y")
    slope = col("slope")
    squared_residuals = weight * (col("spread") + (dy - slope * dx) ** 2)
    return (
        stats_by_x.withColumns(
            {"mean_x": weighted_mean(col("x")), "mean_y": weighted_mean(col("y"))}
        )
        .withColumn("slope", try_divide(weighted_mean(dx * dy), weighted_mean(dx * dx)))
        .groupBy("condition_id")
        .agg(
            F.sum(weight).alias("point_count"),
            F.max(slope).alias("slope"),
            F.max(col("mean_y") - slope * col("mean_x")).alias("intercept"),
            sqrt(F.sum(squared_residuals) / F.sum(weight)).alias("rmse"),
            (count("*") > 1).alias("x_varies"),
        )
        .filter((col("point_count") >= min_points) & col("x_varies"))
        .drop("x_varies")
    )
