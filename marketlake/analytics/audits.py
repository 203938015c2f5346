"""Cross-source reconciliation and data quality audits of loaded data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from marketlake.folders import frees_scratch, materialize
from marketlake.functions.times import (
    HOUR,
    MINUTE,
    add_seconds,
    time_bucket_index,
    time_bucket_start,
    utc_month,
)
from marketlake.functions.trades import (
    is_valid_price,
    normalize_side,
    resolve_token_by_id,
    resolve_token_by_label,
    trade_sign,
)
from marketlake.functions.values import holds, is_non_empty, is_positive
from marketlake.operators.markets import get_latest_attributes, get_token_pairs
from marketlake.operators.relational import (
    broadcast_if_small,
    skew_aware_join,
    sum_by_key,
    union_all,
)
from marketlake.operators.series import asof_join, with_previous_row
from marketlake.operators.trades import bulk_canonical_columns, filter_valid_trades
from marketlake.schemas import MONTH_COLUMN, TRADE

# Scraped dollar amounts are in whole cents, so they may differ from price * size by this much.
AMOUNT_TOLERANCE = 0.01


def compare_canonical_paths(history: DataFrame) -> DataFrame:
    """Compare bulk and lenient canonicalization for each raw token label and direction."""
    bulk = bulk_canonical_columns()
    label = col("nonusdc_side")
    direction = col("taker_direction")
    side = normalize_side(direction)
    is_yes = when(side.isNotNull(), resolve_token_by_label(label))
    sign = trade_sign(is_yes, side)
    return history.groupBy(label, direction).agg(
        count("*").alias("row_count"),
        bulk["is_yes"].alias("bulk_is_yes"),
        bulk["trade_sign"].alias("bulk_sign"),
        avg(when(is_valid_price(col("price")), bulk["canonical_price"])).alias(
            "bulk_mean_price"
        ),
        is_yes.alias("lenient_is_yes"),
        sign.alias("lenient_sign"),
        holds((is_yes == bulk["is_yes"]) & (sign == bulk["trade_sign"])).alias("agree"),
    )


def reconcile_live_history(live: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile the canonical fills of each live transaction against historical trades.

    Timestamps and dollar amounts are not compared because the sources measure them differently.
    The inputs are unioned and aggregated rather than joined, which avoids a many-to-many join
    between a transaction's fills.
    """
    transaction_key = ("condition_id", "transaction_hash")
    fill_key = ("asset_id", "canonical_price", "size", "trade_sign")
    sum_columns = ("live_fills", "history_fills", "live_dollars", "history_dollars")

    def select_fills(trades: DataFrame, source: str) -> DataFrame:
        return trades.select(
            *transaction_key,
            *fill_key,
            lit(1).alias(f"{source}_fills"),
            col("dollar_volume").alias(f"{source}_dollars"),
        )

    live_markets = live.select("condition_id").distinct()
    matched_history = skew_aware_join(
        history, live_markets, ["condition_id"], "left_semi"
    )
    fill_totals = sum_by_key(
        [select_fills(live, "live"), select_fills(matched_history, "history")],
        transaction_key + fill_key,
    )
    live_fills = col("live_fills")
    history_fills = col("history_fills")
    status = (
        when(F.sum(history_fills) == 0, "live_only")
        .when(bool_or(least(live_fills, history_fills) == 0), "values_differ")
        .when(bool_or(live_fills != history_fills), "counts_differ")
        .otherwise("agree")
    )
    return (
        fill_totals.groupBy(*transaction_key)
        .agg(*[F.sum(name).alias(name) for name in sum_columns], status.alias("status"))
        .filter(live_fills > 0)
    )


@frees_scratch
def find_feed_outages(
    events: DataFrame, history: DataFrame, gap: int = 2 * MINUTE
) -> DataFrame:
    """Find feed-wide gaps longer than ``gap`` seconds during which trades were missed.

    A historical trade counts as missed if it falls strictly inside a gap and its market appears
    anywhere in the feed. Timestamps are truncated to whole seconds. An outage cannot fit inside a
    bucket of ``gap`` seconds, so only each bucket's first and last timestamps need to be sorted.
    """
    event_second = time_bucket_start(col("ts"), 1)
    buckets = (
        events.filter(event_second.isNotNull())
        .groupBy(time_bucket_index(event_second, max(gap, 1)).alias("cell"))
        .agg(
            F.min(event_second).alias("outage_end"),
            F.max(event_second).alias("last_heard"),
        )
    )
    feed_gaps = materialize(
        with_previous_row(buckets, [], "outage_end", ["last_heard"])
        .select(col("previous.last_heard").alias("outage_start"), "outage_end")
        .filter(col("outage_end") > add_seconds(col("outage_start"), gap))
    )
    live_markets = broadcast_if_small(
        materialize(events.select("condition_id").distinct())
    )
    trades = skew_aware_join(
        history, live_markets, ["condition_id"], "left_semi"
    ).withColumn("second", time_bucket_start(col("timestamp"), 1))
    start = col("match.outage_start")
    end = col("match.outage_end")
    return (
        asof_join(trades, feed_gaps, [], "second", ["outage_start"])
        .filter((start < col("second")) & (col("second") < end))
        .groupBy(start, end)
        .agg(
            count("*").alias("missed_trades"),
            count_distinct("transaction_hash").alias("missed_transactions"),
            count_distinct("condition_id").alias("affected_markets"),
            F.sum("dollar_volume").alias("missed_dollars"),
        )
    )


def audit_duplicate_fills(trades: DataFrame) -> DataFrame:
    """Report excess rows and dollars for each month and market with exact duplicate trades.

    Nearly all trades are unique, so each aggregation task holds its entire input. Rows are first
    rebalanced to Spark's advisory partition size, which also splits large groups of duplicates.
    """
    occurrences = col("count")
    partition_key = xxhash64("condition_id", time_bucket_index(col("timestamp"), HOUR))
    return (
        trades.withColumn("_route", partition_key)
        .hint("rebalance", "_route")
        .groupBy(*TRADE)
        .count()
        .groupBy(utc_month(col("timestamp")).alias(MONTH_COLUMN), "condition_id")
        .agg(
            F.sum(occurrences).alias("trade_count"),
            count("*").alias("distinct_trades"),
            F.sum(occurrences - 1).alias("excess_rows"),
            F.max(occurrences).alias("max_copies"),
            F.sum(
                when(occurrences > 1, (occurrences - 1) * col("dollar_volume"))
            ).alias("excess_dollars"),
        )
        .filter(col("excess_rows") > 0)
    )


def reconcile_market_volume(listing: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile listed against traded dollar volume for each listing id.

    Also counts amount mismatches and trades dated before the market's creation or after its close.
    """
    markets = listing.groupBy(col("id").alias("market_id")).agg(
        F.max("volume").alias("listed_volume"),
        F.min("created_at").alias("created_at"),
        F.max("closed_time").alias("closed_time"),
    )
    amount_error = F.abs(col("usd_amount") - col("price") * col("token_amount"))
    trade_stats = (
        skew_aware_join(
            filter_valid_trades(history),
            broadcast_if_small(markets),
            ["market_id"],
            "inner",
        )
        .groupBy("market_id")
        .agg(
            count("*").alias("trade_count"),
            F.sum("usd_amount").alias("traded_volume"),
            count_if(amount_error > AMOUNT_TOLERANCE).alias("amount_mismatches"),
            count_if(col("ts") < col("created_at")).alias("before_creation"),
            count_if(col("ts") > col("closed_time")).alias("after_close"),
        )
    )
    listed_volume = col("listed_volume")
    return (
        markets.join(trade_stats, "market_id", "left")
        .withColumns({name: coalesce(name, lit(0)) for name in trade_stats.columns[1:]})
        .select(
            col("market_id").alias("id"),
            listed_volume,
            "trade_count",
            "traded_volume",
            when(
                is_positive(listed_volume), col("traded_volume") / listed_volume
            ).alias("coverage"),
            "amount_mismatches",
            "before_creation",
            "after_close",
        )
    )


def audit_mismatched_tokens(
    trade_events: DataFrame, book_events: DataFrame, latest_markets: DataFrame
) -> DataFrame:
    """Summarize live events whose token is not in their market, with the token's owning market."""
    token_pairs = get_token_pairs(latest_markets)
    feeds = {
        "trades": trade_events,
        "books": book_events.withColumnRenamed("market", "condition_id"),
    }
    event_stats = (
        union_all(
            events.select(
                lit(feed).alias("feed"), "condition_id", "asset_id", "received_at"
            )
            for feed, events in feeds.items()
        )
        .filter(is_non_empty(col("asset_id")))
        .groupBy("feed", "condition_id", "asset_id")
        .agg(
            count("*").alias("event_count"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    mismatched = skew_aware_join(
        event_stats, token_pairs, ["condition_id"], "inner"
    ).filter(resolve_token_by_id(col("asset_id"), col("asset_ids")).isNull())
    token_owners = (
        token_pairs.select(
            "condition_id", explode(array_distinct("asset_ids")).alias("asset_id")
        )
        .groupBy("asset_id")
        .agg(
            count("*").alias("owners"),
            F.min("condition_id").alias("owner_condition_id"),
        )
    )
    return skew_aware_join(mismatched, token_owners, ["asset_id"]).select(
        *event_stats.columns,
        coalesce("owners", lit(0)).alias("owner_count"),
        "owner_condition_id",
    )


def market_coverage(
    listing: DataFrame,
    versions: DataFrame,
    history: DataFrame,
    trade_events: DataFrame,
    book_events: DataFrame,
) -> DataFrame:
    """Count each market's rows per source and flag whether live ingestion can find its tokens."""
    trades_per_id = history.groupBy(col("market_id").alias("id")).count()
    trade_counts = skew_aware_join(
        listing.select("id", "condition_id").distinct(), trades_per_id, ["id"], "inner"
    )
    sources = {
        "listing_rows": listing.select("condition_id", lit(1)),
        "version_rows": versions.select("condition_id", lit(1)),
        "history_trade_rows": trade_counts.select("condition_id", "count"),
        "live_trade_rows": trade_events.select("condition_id", lit(1)),
        "live_book_rows": book_events.select("market", lit(1)),
        "indexed": get_token_pairs(get_latest_attributes(versions, "asset_ids")).select(
            "condition_id", lit(1)
        ),
    }
    source_counts = [df.toDF("condition_id", name) for name, df in sources.items()]
    return (
        sum_by_key(source_counts, ["condition_id"])
        .filter(is_non_empty(col("condition_id")))
        .withColumn("indexed", col("indexed") > 0)
    )


def get_market_row_offsets(tier_df: DataFrame) -> DataFrame:
    """Return the 1-based position of each market's first row in each month of a clustered tier.

    Positions reflect the physical layout: the market's first row index within a file plus the
    row counts of all files that sort before it. The only window is over each month's files.
    """
    file_path = col("_metadata.file_path").alias("file")
    market_ranges = tier_df.groupBy(MONTH_COLUMN, file_path, "condition_id").agg(
        count("*").alias("rows"),
        F.min("_metadata.row_index").alias("first_row"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )
    file_stats = market_ranges.groupBy(MONTH_COLUMN, "file").agg(
        F.sum("rows").alias("file_rows"),
        F.min(struct("condition_id", "first_at")).alias("first_key"),
        F.max(struct("condition_id", "last_at")).alias("last_key"),
    )
    cumulative_window = Window.partitionBy(MONTH_COLUMN).orderBy(
        "first_key", "last_key", "file"
    )
    file_offsets = file_stats.select(
        "file",
        (F.sum("file_rows").over(cumulative_window) - col("file_rows")).alias("offset"),
    )
    return (
        market_ranges.join(file_offsets, "file")
        .groupBy(MONTH_COLUMN, "condition_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min(col("offset") + col("first_row") + 1).alias("first_position"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
