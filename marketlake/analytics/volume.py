"""Trading volume aggregations by category, market, transaction and storage tier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    lit,
    row_number,
    when,
)

from marketlake.analytics.market_history import flag_changed_versions
from marketlake.folders import frees_scratch, materialize
from marketlake.functions.times import DAY, time_bucket_start, utc_date, utc_month
from marketlake.functions.trades import dollar_volume_for_sign, vwap_weight
from marketlake.operators.markets import UNKNOWN_CATEGORY, get_latest_attributes
from marketlake.operators.relational import broadcast_if_small, skew_aware_join
from marketlake.operators.series import asof_join
from marketlake.schemas import MONTH_COLUMN, TIER_COLUMN


def _volume_aggregates() -> list[Column]:
    return [
        count("*").alias("trade_count"),
        F.sum("dollar_volume").alias("dollar_volume"),
    ]


def _category_or_unknown(category_column: str) -> Column:
    return coalesce(category_column, lit(UNKNOWN_CATEGORY))


def category_volume_rollup(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate volume by current category and month, with subtotals for each and a grand total."""
    monthly_volume = trades.groupBy(
        "condition_id", utc_month(col("timestamp")).alias(MONTH_COLUMN)
    ).agg(*_volume_aggregates(), F.sum(dollar_volume_for_sign(1)).alias("buy_dollars"))
    grains = lit(["category_month", "category", "month", "total"])
    return (
        monthly_volume.join(
            get_latest_attributes(versions, "category"), "condition_id", "left"
        )
        .withColumn("category", _category_or_unknown("category"))
        .cube("category", MONTH_COLUMN)
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("trade_count").alias("trade_count"),
            count_distinct("condition_id").alias("market_count"),
            F.sum("dollar_volume").alias("dollar_volume"),
            F.sum("buy_dollars").alias("buy_dollars"),
        )
        .select(
            "grain",
            "category",
            MONTH_COLUMN,
            "trade_count",
            "market_count",
            "dollar_volume",
            "buy_dollars",
        )
    )


@frees_scratch
def volume_by_category_as_of(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate monthly volume by each market's category at trade time and its current category.

    A trade's exact timestamp matters only on days when its market changed category. All other
    trades are pre-aggregated by day to keep the as-of join small.
    """
    category_changes = materialize(
        flag_changed_versions(versions, ["category"])
        .filter("is_change")
        .select("condition_id", "updated_at", "category")
    )
    change_days = category_changes.select(
        "condition_id",
        time_bucket_start(col("updated_at"), DAY).alias("day"),
        lit(True).alias("hit"),
    ).distinct()
    trades_with_day = trades.withColumn("day", time_bucket_start(col("timestamp"), DAY))
    asof_time = when(col("hit"), col("timestamp")).otherwise(col("day"))
    partial_sums = materialize(
        skew_aware_join(
            trades_with_day, broadcast_if_small(change_days), ["condition_id", "day"]
        )
        .groupBy("condition_id", asof_time.alias("moment"))
        .agg(*_volume_aggregates())
    )
    categorized = asof_join(
        partial_sums, category_changes, ["condition_id"], "moment", ["updated_at"]
    )
    return (
        skew_aware_join(
            categorized, get_latest_attributes(versions, "category"), ["condition_id"]
        )
        .groupBy(
            utc_month(col("moment")).alias(MONTH_COLUMN),
            _category_or_unknown("match.category").alias("category_then"),
            _category_or_unknown("category").alias("category_now"),
        )
        .agg(
            F.sum("trade_count").alias("trade_count"),
            count_distinct("condition_id").alias("market_count"),
            F.sum("dollar_volume").alias("dollar_volume"),
        )
    )


@frees_scratch
def top_markets_daily(
    trades: DataFrame, versions: DataFrame, top: int = 10
) -> DataFrame:
    """Return each day's top markets by dollar volume, with their question and volume share.

    Volumes are rounded to six decimals for ranking, so that floating-point summation order does
    not affect the ranks.
    """
    daily_volume = trades.groupBy(
        utc_date(col("timestamp")).alias("trade_day"), "condition_id"
    ).agg(*_volume_aggregates())
    daily_volume = materialize(daily_volume)
    daily_totals = daily_volume.groupBy("trade_day").agg(
        F.sum("dollar_volume").alias("day_total")
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives a full day.
    rank_window = Window.partitionBy("trade_day").orderBy(
        F.round("dollar_volume", 6).desc(), "condition_id"
    )
    top_markets = daily_volume.withColumn(
        "day_rank", row_number().over(rank_window)
    ).filter(col("day_rank") <= top)
    share = when(col("day_total") > 0, col("dollar_volume") / col("day_total"))
    return (
        top_markets.join(daily_totals, "trade_day")
        .join(get_latest_attributes(versions, "question"), "condition_id", "left")
        .select(
            "trade_day",
            "day_rank",
            "condition_id",
            "question",
            "dollar_volume",
            "trade_count",
            share.alias("day_share"),
        )
    )


def transaction_sweeps(trades: DataFrame) -> DataFrame:
    """Return the taker orders that were filled at two or more price levels."""
    order_keys = ("condition_id", "transaction_hash", "asset_id", "side")
    price_levels = trades.groupBy(*order_keys, "price").agg(
        count("*").alias("fills"),
        F.min("canonical_price").alias("low"),
        F.max("canonical_price").alias("high"),
        F.sum("size").alias("size"),
        F.sum("dollar_volume").alias("dollar_volume"),
        F.min("timestamp").alias("first_at"),
        F.sum(col("canonical_price") * vwap_weight()).alias("weighted_prices"),
        F.sum(vwap_weight()).alias("weights"),
    )
    return (
        price_levels.groupBy(*order_keys)
        .agg(
            F.sum("fills").alias("fill_count"),
            count("*").alias("price_levels"),
            F.min("low").alias("low_price"),
            F.max("high").alias("high_price"),
            F.sum("size").alias("size"),
            F.sum("dollar_volume").alias("dollar_volume"),
            F.min("first_at").alias("first_at"),
            (F.sum("weighted_prices") / F.sum("weights")).alias("vwap"),
        )
        .filter(col("price_levels") >= 2)
    )


def volume_by_tier(trades: DataFrame) -> DataFrame:
    """Aggregate volume per market and storage tier. ``trades`` must be read from the store."""
    return trades.groupBy("condition_id", TIER_COLUMN).agg(
        *_volume_aggregates(),
        F.sum("trade_sign").alias("net_sign"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def volume_by_month(trades: DataFrame) -> DataFrame:
    """Aggregate volume per UTC month and market."""
    return trades.groupBy(
        utc_month(col("timestamp")).alias(MONTH_COLUMN), "condition_id"
    ).agg(*_volume_aggregates(), F.sum("trade_sign").alias("net_sign"))
