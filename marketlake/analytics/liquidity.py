"""Order book liquidity metrics: depth, fill cost, update cadence, parity and smoothed mid price."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    median,
    min_by,
    sort_array,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from marketlake.functions.books import (
    book_depth,
    book_imbalance,
    level_flow,
    count_levels_in_band,
    fill_from_ladder,
)
from marketlake.functions.times import (
    HOUR,
    MINUTE,
    add_seconds,
    millis_between,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from marketlake.functions.trades import BUY, SELL
from marketlake.operators.books import BOOK_ORDER, SAMPLE_SECONDS
from marketlake.operators.markets import with_tokens
from marketlake.operators.relational import explode_literals, get_max_row_per_key
from marketlake.operators.series import (
    SLICE_COLUMN,
    with_overlapping_slices,
    with_previous_row,
)

_TOKEN_KEY = ("condition_id", "asset_id")

# Tolerance bounds within which the sum of two quotes is treated as exactly one dollar.
PARITY_FLOOR, PARITY_CEILING = 0.999999, 1.000001

# Smoothing runs in blocks of _BLOCK_HALF_LIVES half-lives. Doubles span fewer than 2,100 powers of
# two, so any value underflows to zero after decaying for _LOOKBACK_BLOCKS full blocks.
_BLOCK_HALF_LIVES = 64
_LOOKBACK_BLOCKS = 34


def book_depth_bands(
    books: DataFrame, percents: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Compute dollar depth and imbalance within each percentage band around the mid price.

    ``books`` must be validated order books that still include their parsed price levels.
    """
    band_args = col("bids"), col("asks"), col("mid_price"), col("band_pct") / 100.0
    depth_bid, depth_ask = book_depth(*band_args)
    bids_in_band, asks_in_band = count_levels_in_band(*band_args)
    return (
        books.withColumn("band_pct", explode_literals(percents))
        .select(
            "event_id",
            "band_pct",
            "condition_id",
            "is_yes",
            "mid_price",
            depth_bid.alias("depth_bid"),
            depth_ask.alias("depth_ask"),
            bids_in_band.alias("bids_in_band"),
            asks_in_band.alias("asks_in_band"),
        )
        .withColumn("imbalance", book_imbalance(col("depth_bid"), col("depth_ask")))
    )


def book_fill_cost(
    books: DataFrame, quantities: Sequence[int] = (100, 5000)
) -> DataFrame:
    """Compute the average fill price of a market buy and a market sell of each quantity.

    Prices are those of the token itself, not YES-equivalent prices. ``books`` must be validated
    order books that still include their parsed price levels. ``filled`` is less than the
    requested quantity when the book has insufficient depth.
    """
    ladders = array(
        struct(lit(BUY).alias("side"), sort_array("asks").alias("ladder")),
        struct(lit(SELL).alias("side"), sort_array("bids", asc=False).alias("ladder")),
    )
    return (
        books.select("event_id", "condition_id", "is_yes", "mid_price", inline(ladders))
        .withColumn("quantity", explode_literals(quantities))
        .withColumn("taken", fill_from_ladder(col("ladder"), col("quantity")))
        .select(
            "event_id",
            "side",
            "quantity",
            "condition_id",
            "is_yes",
            "mid_price",
            col("taken.tokens").alias("filled"),
            try_divide("taken.dollars", "taken.tokens").alias("average_price"),
        )
    )


def book_level_flow(books: DataFrame) -> DataFrame:
    """Compute the quantity added and removed across price levels since each token's previous book.

    ``books`` must be validated order books that still include their parsed price levels. Books
    with the same token and timestamp are deduplicated to the last one delivered. A token's first
    book produces no output row.
    """
    deduplicated = get_max_row_per_key(
        books.select(*_TOKEN_KEY, *BOOK_ORDER, "bids", "asks"),
        ["timestamp", *_TOKEN_KEY],
        ["event_id"],
    )
    previous = col("previous")
    flows = {
        side: level_flow(previous[f"{side}s"], col(f"{side}s"))
        for side in ("bid", "ask")
    }
    return (
        with_previous_row(
            deduplicated, _TOKEN_KEY, "timestamp", ["event_id", "bids", "asks"]
        )
        .filter(previous.isNotNull())
        .withColumns(flows)
        .select(
            "event_id",
            *_TOKEN_KEY,
            "timestamp",
            previous["event_id"].alias("previous_event_id"),
            millis_between(previous["timestamp"], col("timestamp")).alias("gap_ms"),
            *[
                col(side)[change].alias(f"{side}_{change}")
                for side in flows
                for change in ("added", "removed")
            ],
        )
    )


def token_coverage(snapshots: DataFrame) -> DataFrame:
    """Return the snapshot count, time range and mean spread for each token."""
    return snapshots.groupBy(*_TOKEN_KEY, "is_yes").agg(
        count("*").alias("snapshot_count"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        avg("spread_bps").alias("mean_spread_bps"),
    )


def book_cadence(
    snapshots: DataFrame, expected_interval: int = SAMPLE_SECONDS
) -> DataFrame:
    """Summarize the gaps between distinct book timestamps per token and day.

    Each gap is attributed to the day it ends. The exact median is cheap at any scale: Spark keeps
    one counter per distinct value, and at most about 13,000 distinct gap lengths fit in a day.
    """
    book_times = snapshots.select("timestamp", *_TOKEN_KEY).distinct()
    gap_ms = millis_between(col("previous.timestamp"), col("timestamp"))
    return (
        with_previous_row(book_times, _TOKEN_KEY, "timestamp")
        .groupBy(*_TOKEN_KEY, utc_date(col("timestamp")).alias("book_day"))
        .agg(
            count("*").alias("book_times"),
            count(gap_ms).alias("gap_count"),
            count_if(gap_ms > expected_interval * 1000).alias("long_gaps"),
            F.max(gap_ms).alias("max_gap_ms"),
            median(gap_ms).alias("median_gap_ms"),
        )
    )


def time_weighted_liquidity(snapshots: DataFrame, max_age: int = MINUTE) -> DataFrame:
    """Compute hourly time-weighted averages of spread, depth and imbalance per token.

    A book is valid until the token's next book, for at most ``max_age`` seconds. Each book is
    replicated to every hour it could overlap, so hours can be computed independently.
    """
    metrics = {
        "mean_spread_bps": col("spread_bps"),
        "mean_depth": col("depth_bid_5pct") + col("depth_ask_5pct"),
        "mean_imbalance": col("imbalance"),
    }
    books = get_max_row_per_key(
        snapshots.withColumns(metrics).select(*_TOKEN_KEY, *BOOK_ORDER, *metrics),
        ["timestamp", *_TOKEN_KEY],
        ["event_id"],
    )
    time = col("timestamp")
    hour_start = timestamp_seconds(col(SLICE_COLUMN) * HOUR)
    expiry = add_seconds(time, max_age)
    next_time = lead(time).over(
        Window.partitionBy(SLICE_COLUMN, *_TOKEN_KEY).orderBy(time)
    )
    duration_ms = millis_between(
        greatest(time, hour_start),
        least(next_time, expiry, add_seconds(hour_start, HOUR)),
    )
    weight = col("in_force")
    return (
        with_overlapping_slices(books, "timestamp", reach=max_age, width=HOUR)
        .withColumn("in_force", duration_ms)
        .filter(weight > 0)
        .groupBy(SLICE_COLUMN, *_TOKEN_KEY)
        .agg(
            F.sum(weight).alias("covered_ms"),
            *[
                (F.sum(col(name) * weight) / F.sum(weight)).alias(name)
                for name in metrics
            ],
        )
        .select(*_TOKEN_KEY, hour_start.alias("hour_start"), "covered_ms", *metrics)
    )


def yes_no_parity(
    snapshots: DataFrame,
    latest_markets: DataFrame,
    window_seconds: int = SAMPLE_SECONDS,
) -> DataFrame:
    """Check whether the latest YES and NO prices in each window sum to one dollar.

    A window is ``cheap`` if the best asks sum to less than a dollar, ``dear`` if the best bids sum
    to more, and ``fair`` otherwise.
    """

    def get_latest_quote(token_index: int) -> Column:
        is_token = col("asset_id") == get("asset_ids", token_index)
        return F.max(
            when(is_token, struct(*BOOK_ORDER, "mid_price", "best_bid", "best_ask"))
        )

    def sum_yes_no(metric: str) -> Column:
        return col("yes")[metric] + col("no")[metric]

    parity = (
        when(sum_yes_no("best_ask") < PARITY_FLOOR, "cheap")
        .when(sum_yes_no("best_bid") > PARITY_CEILING, "dear")
        .otherwise("fair")
    )
    return (
        with_tokens(snapshots, latest_markets)
        .groupBy(
            time_bucket_start(col("timestamp"), window_seconds).alias("window_start"),
            "condition_id",
        )
        .agg(get_latest_quote(0).alias("yes"), get_latest_quote(1).alias("no"))
        .dropna(subset=["yes", "no"])
        .select(
            "condition_id",
            "window_start",
            col("yes.mid_price").alias("yes_mid"),
            col("no.mid_price").alias("no_mid"),
            sum_yes_no("mid_price").alias("mid_sum"),
            sum_yes_no("best_bid").alias("bid_sum"),
            sum_yes_no("best_ask").alias("ask_sum"),
            parity.alias("parity"),
            F.abs(millis_between(col("yes.timestamp"), col("no.timestamp"))).alias(
                "apart_ms"
            ),
        )
    )


def smoothed_mid_price(snapshots: DataFrame, half_life: int = MINUTE) -> DataFrame:
    """Compute a time-decayed exponential moving average (EMA) of each market's YES mid price.

    The recurrence is linear, so it does not need a sequential pass over each market. Each time
    block first computes a local EMA with a running sum, as if the series started at that block.
    The resulting initialization error decays at the same rate as any other value, and is
    corrected using one summary row per block.
    """
    time, mid = col("timestamp"), col("mid_price")

    def decay(start: Column, end: Column) -> Column:
        return F.pow(0.5, millis_between(start, end) / (half_life * 1000))

    quotes = get_max_row_per_key(
        snapshots.filter("is_yes").select("condition_id", *BOOK_ORDER, "mid_price"),
        ["timestamp", "condition_id"],
        ["event_id"],
    )
    # A non-nullable join key avoids an inferred null filter, so both join sides share one scan.
    block_index = coalesce(
        time_bucket_index(time, half_life * _BLOCK_HALF_LIVES), lit(0)
    )
    quotes = quotes.withColumn("block", block_index)

    block_window = Window.partitionBy("block", "condition_id").orderBy(time)
    block_start = col("began")
    alpha = 1.0 - coalesce(decay(lag(time).over(block_window), time), lit(0.0))
    local_ema = F.sum(col("own_share") * mid * decay(time, block_start)).over(
        block_window
    ) * decay(block_start, time)
    quotes_with_ema = quotes.withColumns(
        {"began": first(time).over(block_window), "own_share": alpha}
    ).withColumn("local", local_ema)

    block_summaries = quotes_with_ema.groupBy("condition_id", "block", "began").agg(
        min_by(mid, time).alias("first_mid"),
        F.max(time).alias("ended"),
        max_by("local", time).alias("last_local"),
    )
    market_window = Window.partitionBy("condition_id").orderBy("block")
    boundary_error = decay(lag("ended").over(market_window), block_start) * (
        lag("last_local").over(market_window) - col("first_mid")
    )
    recent_errors = collect_list(struct("began", "jump")).over(
        market_window.rangeBetween(-_LOOKBACK_BLOCKS, 0)
    )
    correction = aggregate(
        "jumps",
        lit(0.0),
        lambda acc, x: acc + x["jump"] * decay(x["began"], block_start),
    )
    corrections = (
        block_summaries.withColumn("jump", coalesce(boundary_error, lit(0.0)))
        .withColumn("jumps", recent_errors)
        .select("condition_id", "block", correction.alias("error"))
    )
    smoothed_mid = col("local") + col("error") * decay(block_start, time)
    return quotes_with_ema.join(corrections, ["block", "condition_id"]).select(
        "condition_id", time, mid, smoothed_mid.alias("smoothed_mid")
    )
