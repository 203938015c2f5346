"""Streaming jobs that monitor feed health: duplicate messages, gaps and heavy-hitter markets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    inline,
    least,
    lit,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from marketlake.functions.times import DAY, MICROS_PER_SECOND, time_bucket_start
from marketlake.functions.values import is_non_empty
from marketlake.operators.relational import cached
from marketlake.operators.summaries import AggregationSpec
from marketlake.schemas import LIVE_TRADES, TableSpec
from marketlake.storage.store import Store
from marketlake.streaming.jobs import BATCH_ID, MicroBatch, StreamJob
from marketlake.streaming.upserts import UpsertSpec, UpsertTable

# Columns that identify a message: all event columns except the two delivery metadata columns.
_MESSAGE_COLUMNS = {
    name: dtype
    for name, dtype in LIVE_TRADES.items()
    if name not in ("event_id", "received_at")
}

UNIQUE_TRADE_EVENTS = UpsertSpec(
    name="unique_trade_events",
    columns={
        "filed_at": "timestamp",
        **_MESSAGE_COLUMNS,
        "event_id": "bigint",
        "first_received_at": "timestamp",
        "deliveries": "bigint",
    },
    summary=AggregationSpec(
        key=("filed_at", *_MESSAGE_COLUMNS),
        folds={"event_id": "min", "first_received_at": "min", "deliveries": "sum"},
    ),
    month_of="filed_at",
    query=f"""
        SELECT event_id, {", ".join(_MESSAGE_COLUMNS)}, first_received_at, deliveries, yyyymm FROM merged
    """,
)

# Maximum inactivity gap, in seconds, allowed within a session.
SESSION_GAP_SECONDS = 120
_GAP_MICROS = SESSION_GAP_SECONDS * MICROS_PER_SECOND

_SESSIONS_TYPE = """struct<batch: bigint, sessions: array<struct<
    session_start: timestamp, session_end: timestamp, trade_events: bigint, book_events: bigint
>>>"""

# Each stored row is a snapshot of all sessions (at most 720) for one market and UTC day as of a
# given batch. Interior sessions need no further merging, so a ``yyyymm`` filter can prune them.
# Only the two sessions at the day boundaries can extend into an adjacent day, so only those go
# through the per-market window.
FEED_SESSIONS = UpsertSpec(
    name="feed_sessions",
    columns={
        "day": "timestamp",
        "condition_id": "string",
        "inside": _SESSIONS_TYPE,
        "edges": _SESSIONS_TYPE,
    },
    summary=AggregationSpec(
        key=("day", "condition_id"), folds={"inside": "max", "edges": "max"}
    ),
    month_of="day",
    query=f"""
        SELECT condition_id, inline(inside.sessions), yyyymm FROM merged
        UNION ALL
        SELECT condition_id, min(session_start), max(session_end), sum(trade_events),
               sum(book_events), min(yyyymm)
        FROM (
            SELECT *,
                   count_if(silence > {_GAP_MICROS})
                       OVER (PARTITION BY condition_id ORDER BY session_start) AS session_no
            FROM (
                SELECT *,
                       unix_micros(session_start) - lag(unix_micros(session_end))
                           OVER (PARTITION BY condition_id ORDER BY session_start) AS silence
                FROM (SELECT condition_id, inline(edges.sessions), yyyymm FROM merged)
            )
        )
        GROUP BY condition_id, session_no
    """,
)

HEAVY_HITTER_COUNTERS = TableSpec(
    name="heavy_market_counters",
    columns={
        "condition_id": "string",
        "estimated_events": "bigint",
        "total_events": "bigint",
    },
    sort_by=("condition_id",),
    bookkeeping={BATCH_ID: "bigint"},
)

# With 800 counters, each count is underestimated by at most 1/800 of the total event count.
DEFAULT_COUNTERS = 800


def stream_drop_replays(store: Store, events: DataFrame) -> StreamJob:
    """Maintain the ``unique_trade_events`` view of deduplicated messages and their delivery counts.

    Messages are partitioned by event time (the Unix epoch if it is null), so a duplicate lands in
    the same monthly partition as the original no matter how late it arrives.
    """
    deliveries = events.withColumns(
        {
            "filed_at": coalesce("ts", timestamp_seconds(lit(0))),
            "first_received_at": col("received_at"),
            "deliveries": lit(1),
        }
    )
    return UpsertTable(store, UNIQUE_TRADE_EVENTS).job(deliveries)


def stream_feed_sessions(
    store: Store, trades: DataFrame, books: DataFrame
) -> StreamJob:
    """Maintain the ``feed_sessions`` view, which sessionizes live messages per market.

    Each micro-batch recomputes only the (day, market) pairs it has events for.
    """
    table = UpsertTable(store, FEED_SESSIONS)
    key = FEED_SESSIONS.summary.key

    def to_event_intervals(
        events: DataFrame, market_col: str, is_trade: bool
    ) -> DataFrame:
        received_at = col("received_at")
        return events.filter(is_non_empty(col(market_col))).select(
            time_bucket_start(received_at, DAY).alias("day"),
            col(market_col).alias("condition_id"),
            received_at.alias("session_start"),
            received_at.alias("session_end"),
            lit(int(is_trade)).alias("trade_events"),
            lit(int(not is_trade)).alias("book_events"),
        )

    def compute_updates(batch: MicroBatch) -> DataFrame:
        # Pre-aggregate into gap-sized time buckets: events in one bucket always share a session.
        bucket = time_bucket_start(col("session_start"), SESSION_GAP_SECONDS)
        grouped = batch.rows.groupBy(*key, bucket.alias("cell"))
        intervals = grouped.agg(*_session_merge_aggs()).drop("cell")
        if batch.id > 0:
            affected_keys = intervals.select(*key).distinct()
            stored_df = table.parts.read_around(
                affected_keys.withColumnRenamed("day", "timestamp")
            )
            affected_df = stored_df.join(affected_keys, list(key), "left_semi")
            previous_df = affected_df.filter(col("inside.batch") < batch.id)
            sessions = inline(concat("inside.sessions", "edges.sessions"))
            intervals = intervals.union(
                FEED_SESSIONS.summary.merge(previous_df).select(*key, sessions)
            )
        return _merge_sessions_by_day(intervals, batch.id)

    event_intervals = to_event_intervals(trades, "condition_id", True).union(
        to_event_intervals(books, "market", False)
    )
    return table.job(event_intervals, compute_updates)


def _session_merge_aggs() -> list[Column]:
    agg_funcs = {"session_start": F.min, "session_end": F.max}
    agg_funcs |= {"trade_events": F.sum, "book_events": F.sum}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _merge_sessions_by_day(intervals: DataFrame, batch_id: int) -> DataFrame:
    """Merge possibly overlapping intervals into sessions, returning one row per market and day."""
    key = FEED_SESSIONS.summary.key
    start, end, day_start = map(unix_micros, ("session_start", "session_end", "day"))
    window = Window.partitionBy(*key).orderBy("session_start")
    gap = start - F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_boundary = (
        least(start - day_start, day_start + DAY * MICROS_PER_SECOND - end)
        <= _GAP_MICROS
    )

    def collect_sessions(condition: Column) -> Column:
        session = struct("session_start", "session_end", "trade_events", "book_events")
        return struct(lit(batch_id), collect_list(when(condition, session)))

    return (
        intervals.withColumn("silence", gap)
        .withColumn("session_no", count_if(col("silence") > _GAP_MICROS).over(window))
        .groupBy(*key, "session_no")
        .agg(*_session_merge_aggs())
        .groupBy(*key)
        .agg(
            collect_sessions(~is_boundary).alias("inside"),
            collect_sessions(is_boundary).alias("edges"),
        )
    )


def stream_heavy_markets(
    store: Store, events: DataFrame, counters: int = DEFAULT_COUNTERS
) -> StreamJob:
    """Maintain approximate per-market event counts for :func:`get_heavy_hitter_markets`.

    Uses a fixed-size Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries"
    (2012): add the batch's exact counts, keep the largest counters, and, if all are in use,
    decrement each by the smallest. Each batch writes its summary atomically as a single file.
    """
    table = store.side_table(HEAVY_HITTER_COUNTERS)

    def write_batch(batch: MicroBatch) -> None:
        previous_summary = _get_latest_summary(
            table.read().filter(col(BATCH_ID) < batch.id)
        )
        with cached(batch.rows.groupBy("condition_id").count()) as counts:
            batch.append(
                table,
                _merge_counts(previous_summary, counts, counters),
                ["condition_id"],
            )

    def compact(after_batch: int) -> None:
        table.rewrite(table.partitions(), _get_latest_summary)

    market_events = events.select("condition_id").dropna()
    return StreamJob(
        store, HEAVY_HITTER_COUNTERS.name, market_events, [table], write_batch, compact
    )


def _merge_counts(summary: DataFrame, counts: DataFrame, counters: int) -> DataFrame:
    totals = counts.select("count").union(summary.select("total_events").limit(1))
    (total_events,) = totals.agg(F.sum("count")).first()
    top_counts = (
        counts.union(summary.select("condition_id", "estimated_events"))
        .groupBy("condition_id")
        .agg(F.sum("count").alias("events"))
        .orderBy(desc("events"), "condition_id")
        .limit(counters)
    )
    counters_in_use, min_count = top_counts.agg(count("*"), F.min("events")).first()
    decrement = min_count if counters_in_use == counters else 0
    return top_counts.withColumns(
        {
            "estimated_events": col("events") - decrement,
            "total_events": lit(total_events),
        }
    )


def get_heavy_hitter_markets(
    store: Store, share: float = 0.01, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return every market that accounts for at least ``share`` of all events.

    Counts are approximate, so the result may include false positives, but never a market whose
    true share is below ``share - 1/counters``.
    """
    summary = _get_latest_summary(store.side_table(HEAVY_HITTER_COUNTERS).read())
    threshold = (share - 1 / counters) * col("total_events")
    return summary.filter(col("estimated_events") >= threshold).select(
        *HEAVY_HITTER_COUNTERS.columns
    )


def _get_latest_summary(summaries: DataFrame) -> DataFrame:
    (latest_batch_id,) = summaries.agg(F.max(BATCH_ID)).first()
    return summaries.filter(col(BATCH_ID) == lit(latest_batch_id))
