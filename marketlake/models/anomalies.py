"""Detect live trades and order book snapshots that pass validation but are outliers for their market.

Each event has several signals. A market's baseline for a signal is its median, with a scale derived
from the interdecile range; both are robust to the outliers being detected. Markets with few events
fall back to the global baseline across all markets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    greatest,
    inline,
    least,
    lit,
    ln,
    percentile_approx,
    struct,
    when,
)

from marketlake.folders import frees_scratch, materialize
from marketlake.functions.times import MINUTE, time_bucket_index
from marketlake.functions.trades import (
    canonical_price,
    is_valid_price,
    resolve_token_by_id,
)
from marketlake.functions.values import is_positive
from marketlake.operators.markets import with_tokens
from marketlake.operators.rejects import first_failed_check
from marketlake.operators.relational import skew_aware_join, union_all

# Interdecile range (p90 - p10) of a normal distribution, in standard deviations.
_INTERDECILE_RANGE = 2.563
_SKETCH_ACCURACY = 1000

# Tumbling window size (seconds) and minimum sample size for a market's median reference price.
_PRICE_WINDOW = 5 * MINUTE
_MIN_PRICES = 5

_EVENT_COLUMNS = ("feed", "event_id", "condition_id", "asset_id", "timestamp")


@dataclass(frozen=True)
class Signal:
    """A monitored column, measured on a log scale or as an offset from ``prevailing_price``.

    ``least_scale`` is a floor on the scale, so low-variance markets do not flag every small change.
    """

    name: str
    least_scale: float
    is_price: bool = False

    def value(self) -> Column:
        observed = col(self.name)
        return observed - col("prevailing_price") if self.is_price else ln(observed)

    def in_own_units(self, value: Column) -> Column:
        return value + col("prevailing_price") if self.is_price else exp(value)


SIGNALS = (
    Signal("trade_price", least_scale=0.015, is_price=True),
    Signal("trade_size", least_scale=0.5),
    Signal("mid_price", least_scale=0.015, is_price=True),
    Signal("spread", least_scale=0.3),
    Signal("levels", least_scale=0.4),
)


@frees_scratch
def detect_feed_anomalies(
    trades: DataFrame,
    snapshots: DataFrame,
    latest: DataFrame,
    threshold: float = 5.0,
    min_events: int = 30,
) -> DataFrame:
    """Return one row per event and ``signal`` whose absolute robust z-score exceeds ``threshold``.

    ``observed`` and ``expected`` are in the signal's original units, with prices normalized to the
    YES side, and ``score`` is the signed z-score. Events that are invalid in any market, such as a
    price above one dollar, have the failed check as their signal and nulls in these three columns.
    """
    events = materialize(_build_observations(trades, snapshots, latest))
    valid_events = _with_prevailing_price(events.filter(col("fault").isNull()))

    def approx_deciles(signal: Signal) -> Column:
        return percentile_approx(signal.value(), [0.1, 0.5, 0.9], _SKETCH_ACCURACY)

    global_deciles = valid_events.agg(*map(approx_deciles, SIGNALS)).first()
    market_deciles = valid_events.groupBy("condition_id").agg(
        *[
            when(count(signal.value()) >= min_events, approx_deciles(signal)).alias(
                f"{signal.name}_deciles"
            )
            for signal in SIGNALS
        ]
    )

    def score_signal(signal: Signal, fallback_deciles: list[float] | None) -> Column:
        baseline = coalesce(f"{signal.name}_deciles", lit(fallback_deciles))
        scale = greatest(
            (baseline[2] - baseline[0]) / _INTERDECILE_RANGE, lit(signal.least_scale)
        )
        return struct(
            lit(signal.name).alias("signal"),
            col(signal.name).alias("observed"),
            signal.in_own_units(baseline[1]).alias("expected"),
            ((signal.value() - baseline[1]) / scale).alias("score"),
        )

    outliers = (
        skew_aware_join(valid_events, market_deciles, ["condition_id"])
        .select(
            *_EVENT_COLUMNS, inline(array(*map(score_signal, SIGNALS, global_deciles)))
        )
        .filter(F.abs("score") > threshold)
    )
    invalid_events = events.dropna(subset=["fault"]).select(
        *_EVENT_COLUMNS, col("fault").alias("signal")
    )
    return union_all([outliers, invalid_events])


def _build_observations(
    trades: DataFrame, snapshots: DataFrame, latest: DataFrame
) -> DataFrame:
    trade_events = trades.withColumn("feed", lit("trades")).select(
        *_EVENT_COLUMNS,
        col("canonical_price").alias("trade_price"),
        col("size").alias("trade_size"),
        first_failed_check(
            impossible_price=is_valid_price(col("price")),
            impossible_size=is_positive(col("size")),
        ).alias("fault"),
    )
    is_yes = resolve_token_by_id(col("asset_id"), col("asset_ids"))
    book_events = with_tokens(
        snapshots.withColumn("feed", lit("books")), latest
    ).select(
        *_EVENT_COLUMNS,
        canonical_price(col("mid_price"), is_yes).alias("mid_price"),
        (col("best_ask") - col("best_bid")).alias("spread"),
        (col("bid_levels") + col("ask_levels")).cast("double").alias("levels"),
        first_failed_check(
            foreign_token=is_yes.isNotNull(),
            impossible_price=is_valid_price(col("best_ask")),
            impossible_size=least("depth_bid_5pct", "depth_ask_5pct") >= 0,
        ).alias("fault"),
    )
    return union_all([trade_events, book_events])


def _with_prevailing_price(events: DataFrame) -> DataFrame:
    """Add the median price per market and window, pooling trades and mids to cross-check the feeds."""
    price = coalesce("trade_price", "mid_price")
    windowed = events.withColumn(
        "window", time_bucket_index(col("timestamp"), _PRICE_WINDOW)
    )
    median = when(
        count("*") >= _MIN_PRICES, percentile_approx(price, 0.5, _SKETCH_ACCURACY)
    )
    median_prices = windowed.groupBy("window", "condition_id").agg(
        median.alias("prevailing_price")
    )
    return skew_aware_join(
        windowed, materialize(median_prices), ["window", "condition_id"]
    )
