"""Approximate statistics from mergeable sketches, which use bounded memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    unix_millis,
    when,
)

from marketlake.functions.times import MINUTE, utc_date, utc_month
from marketlake.functions.values import is_finite
from marketlake.schemas import MONTH_COLUMN

# Gives a deterministic rank error bound of 1/2000 of the row count.
QUANTILE_ACCURACY = 2000

# 2**14 HyperLogLog buckets give a standard error of 0.8 percent.
HLL_BITS = 14


def approx_trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate quantiles of positive trade sizes in dollars, per month and overall (month 0)."""
    dollar_volume = col("dollar_volume")
    quantiles = percentile_approx(dollar_volume, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        trades.filter((dollar_volume > 0) & is_finite(dollar_volume))
        .withColumn(MONTH_COLUMN, utc_month(col("timestamp")))
        .rollup(MONTH_COLUMN)
        .agg(
            count("*").alias("trade_count"),
            F.max(dollar_volume).alias("max_dollars"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
        )
        .fillna({MONTH_COLUMN: 0})
    )


def approx_distinct_activity(trades: DataFrame) -> DataFrame:
    """Estimate distinct transactions and markets per trading day and trailing 30-day window.

    Trades are scanned once to build daily HyperLogLog sketches. Each sketch is then merged into
    the 30 windows that include its day.
    """
    sketch_columns = {"transactions": "transaction_hash", "markets": "condition_id"}
    daily_sketches = trades.groupBy(utc_date(col("timestamp")).alias("day")).agg(
        count("*").alias("trades"),
        *[
            hll_sketch_agg(column, HLL_BITS).alias(name)
            for name, column in sketch_columns.items()
        ],
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(29))))
        .groupBy(date_add("day", "days_later").alias("trade_day"))
        .agg(
            F.max(when(is_same_day, col("trades"))).alias("trade_count"),
            *[
                F.max(when(is_same_day, hll_sketch_estimate(name))).alias(name)
                for name in sketch_columns
            ],
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_30d")
                for name in sketch_columns
            ],
        )
        .dropna(subset=["trade_count"])
    )


def approx_feed_lag(
    trade_events: DataFrame, book_events: DataFrame, late_after: int = MINUTE
) -> DataFrame:
    """Summarize event delivery lag in milliseconds per feed and arrival day."""
    ts_ms = col("ts_ms")
    event_times = trade_events.select(
        lit("trades").alias("feed"), "received_at", unix_millis("ts").alias("sent_ms")
    ).union(
        book_events.select(
            lit("books"),
            "received_at",
            when(ts_ms.rlike(r"^[0-9]{1,14}\z"), ts_ms.try_cast("bigint")),
        )
    )
    lag_ms = unix_millis("received_at") - col("sent_ms")
    quantiles = percentile_approx(lag_ms, [0.5, 0.99], QUANTILE_ACCURACY)
    return (
        event_times.dropna(subset=["sent_ms"])
        .groupBy("feed", utc_date(col("received_at")).alias("received_day"))
        .agg(
            count("*").alias("event_count"),
            count_if(lag_ms > late_after * 1000).alias("late_events"),
            F.max(lag_ms).alias("max_lag_ms"),
            quantiles[0].alias("p50_lag_ms"),
            quantiles[1].alias("p99_lag_ms"),
        )
    )
