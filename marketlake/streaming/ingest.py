"""Streaming ingestion of the metadata, trade and book feeds into the store's three tables."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.streaming import StreamingQuery

from marketlake.folders import frozen
from marketlake.operators.books import (
    BOOK_ORDER,
    SAMPLE_KEY,
    SAMPLE_SECONDS,
    validate_books,
    add_book_metrics,
    sample_books,
)
from marketlake.operators.markets import with_tokens, with_tokens_asof_arrival
from marketlake.operators.rejects import (
    REJECT_REASON_COLUMN,
    filter_accepted,
    filter_rejected,
    with_ingested_at,
)
from marketlake.operators.relational import cached, sum_by_key, union_all
from marketlake.operators.trades import validate_trade_events, live_trades
from marketlake.plans.retention import apply_retention
from marketlake.schemas import (
    BOOK_METRICS,
    LIVE_BOOKS,
    LIVE_TRADES,
    SNAPSHOT,
    TableSpec,
)
from marketlake.session import run_concurrently
from marketlake.storage.store import Store
from marketlake.streaming.jobs import BATCH_ID, MicroBatch, StreamJob
from marketlake.streaming.tokens import KnownTokens, TokenHistory

TRADE_QUARANTINE = TableSpec(
    name="quarantined_trade_events",
    columns={**LIVE_TRADES, REJECT_REASON_COLUMN: "string"},
    sort_by=("received_at",),
    bookkeeping={BATCH_ID: "bigint"},
)

# Rejected books store their metrics instead of price levels, which is enough to reprocess them.
BOOK_QUARANTINE = TableSpec(
    name="quarantined_book_events",
    columns={
        **{
            name: dtype
            for name, dtype in LIVE_BOOKS.items()
            if name not in ("bids", "asks")
        },
        **BOOK_METRICS,
        "timestamp": "timestamp",
        "level_fault": "string",
        REJECT_REASON_COLUMN: "string",
    },
    sort_by=("received_at",),
    bookkeeping={BATCH_ID: "bigint"},
)


def stream_market_updates(store: Store, versions: DataFrame) -> StreamJob:
    """Append polled versions to the markets table. The latest-market view deduplicates them."""

    def write_batch(batch: MicroBatch) -> None:
        batch.append(store.markets, batch.rows, ["version_id"])

    return StreamJob(store, "markets", versions, [store.markets], write_batch)


def stream_trades(
    store: Store, events: DataFrame, *, tokens_on_arrival: bool = False
) -> StreamJob:
    """Append live trades normalized to the YES outcome, quarantining any that fail validation.

    New markets are picked up without a restart. With ``tokens_on_arrival``, each event is joined
    to the tokens as of its arrival time rather than the latest ones.
    """
    tables = trades, quarantine = store.trades, store.side_table(TRADE_QUARANTINE)
    token_cache = TokenHistory(store) if tokens_on_arrival else KnownTokens(store)

    def write_batch(batch: MicroBatch) -> None:
        with _with_tokens(
            batch.rows, token_cache.versions_for(batch.rows), tokens_on_arrival
        ) as df:
            run_concurrently(
                df.sparkSession,
                partial(
                    batch.append,
                    trades,
                    with_ingested_at(live_trades(df)),
                    ["event_id"],
                ),
                partial(
                    batch.append,
                    quarantine,
                    filter_rejected(validate_trade_events(df)),
                    ["event_id"],
                ),
            )

    def compact(batch_id: int) -> None:
        for table in tables:
            table.merge_small_files()

    return StreamJob(
        store, "trades", events, tables, write_batch, compact, token_cache.forget
    )


def stream_sample_books(
    store: Store,
    events: DataFrame,
    *,
    every: int = SAMPLE_SECONDS,
    tokens_on_arrival: bool = False,
) -> StreamJob:
    """Keep the latest valid book for each token and tumbling window of ``every`` seconds.

    A newer book in a later batch replaces its window's sample, however late it arrives.
    """
    tables = snapshots, quarantine = store.snapshots, store.side_table(BOOK_QUARANTINE)
    token_cache = TokenHistory(store) if tokens_on_arrival else KnownTokens(store)

    def write_batch(batch: MicroBatch) -> None:
        metrics_df = add_book_metrics(batch.rows).drop("bids", "asks")
        with _with_tokens(
            metrics_df, token_cache.versions_for(batch.rows), tokens_on_arrival
        ) as df:
            validated_df = validate_books(df)
            run_concurrently(
                df.sparkSession,
                partial(upsert_samples, store, filter_accepted(validated_df), every),
                partial(
                    batch.append,
                    quarantine,
                    filter_rejected(validated_df),
                    ["event_id"],
                ),
            )

    def compact(batch_id: int) -> None:
        snapshots.purge_withdrawn()
        for table in tables:
            table.merge_small_files()

    return StreamJob(
        store, "books", events, tables, write_batch, compact, token_cache.forget
    )


def upsert_samples(store: Store, books: DataFrame, every: int = SAMPLE_SECONDS) -> None:
    """Upsert accepted books into the snapshots table, keeping the latest per token and window.

    Superseded samples are soft-deleted in whichever tier holds them, so no files are rewritten.
    Only the hours covered by ``books`` are read, and the operation is idempotent.
    """
    table = store.snapshots
    samples_df = sample_books(books.select("event_id", *SNAPSHOT), every)
    if not table.partitions():
        table.append(with_ingested_at(samples_df), shuffle=False)
        table.refresh()
        return
    existing_df = table.read_around(books).join(
        samples_df, list(SAMPLE_KEY), "left_semi"
    )
    is_stored = col("is_stored")
    is_latest = col("is_best")
    # Each key has one new sample and very few stored ones, so ranking carries no risk of skew.
    latest_first = Window.partitionBy(*SAMPLE_KEY).orderBy(
        *map(desc, (*BOOK_ORDER, "is_stored"))
    )
    ranked_df = union_all(
        [
            samples_df.withColumn("is_stored", lit(False)),
            existing_df.select(*SAMPLE_KEY, *BOOK_ORDER, lit(True).alias("is_stored")),
        ]
    ).withColumn("is_best", rank().over(latest_first) == 1)
    with frozen(ranked_df.filter(is_latest != is_stored)) as changes_df:
        table.append(with_ingested_at(changes_df.filter(is_latest)), shuffle=False)
        if not (superseded_df := changes_df.filter(is_stored)).isEmpty():
            table.withdraw(superseded_df)
    table.refresh()


def read_live_samples(store: Store) -> DataFrame:
    """Return the snapshots written by the live book feed, one per token and window."""
    return store.snapshots.read().filter(col("window_start").isNotNull())


def ingestion_summary(store: Store) -> DataFrame:
    """Return ingested and quarantined row counts and the net trade sign for each known market."""
    market_key, one = "condition_id", lit(1)
    rejected_trades_df = store.side_table(TRADE_QUARANTINE).read()
    rejected_books_df = store.side_table(BOOK_QUARANTINE).read()
    count_dfs = [
        store.markets.read().select(market_key, one.alias("version_rows")),
        store.trades.read().select(
            market_key, one.alias("trade_rows"), col("trade_sign").alias("net_sign")
        ),
        store.snapshots.read().select(market_key, one.alias("snapshot_rows")),
        rejected_trades_df.select(market_key, one.alias("rejected_trades")),
        rejected_books_df.select(
            col("market").alias(market_key), one.alias("rejected_books")
        ),
    ]
    return sum_by_key(count_dfs, [market_key]).filter(col("version_rows") > 0)


@contextmanager
def _with_tokens(
    events: DataFrame, versions: DataFrame, on_arrival: bool
) -> Iterator[DataFrame]:
    """Yield the events with ``asset_ids``, cached for both the table and quarantine writes."""
    if on_arrival:
        with cached(events), cached(
            with_tokens_asof_arrival(events, versions)
        ) as enriched_df:
            yield enriched_df
    else:
        with cached(with_tokens(events, versions)) as enriched_df:
            yield enriched_df


class LiveIngestor:
    """Runs the three feeds together, creating missing tables first.

    The metadata feed is caught up before any event is read, and each event is judged by the
    tokens known when it was received. An event that outruns its market's first version waits in a
    quarantine until the store is repaired.

    After every ``upkeep_every`` batches of events, all feeds pause between batches while the small
    files of the markets are merged. Given a ``retention_clock``, the store is then also tiered,
    archived, expired and compacted as of the time that it returns.
    """

    def __init__(
        self,
        store: Store,
        versions: DataFrame,
        trades: DataFrame,
        books: DataFrame,
        retention_clock: Callable[[], datetime] | None = None,
        upkeep_every: int = 720,
    ):
        self._store = store.create()
        self._clock = retention_clock
        self._markets = stream_market_updates(store, versions)
        self._events = (
            stream_trades(store, trades, tokens_on_arrival=True),
            stream_sample_books(store, books, tokens_on_arrival=True),
        )
        self._running: list[StreamingQuery] = []
        batch_counter = count(1)

        def run_maintenance_if_due() -> None:
            if next(batch_counter) % upkeep_every == 0:
                self.upkeep()

        for job in self._events:
            job.before_batch = run_maintenance_if_due

    def upkeep(self, as_of: datetime | None = None) -> None:
        """Run maintenance now, between batches of running feeds. ``as_of`` overrides the clock."""
        with ExitStack() as locks:
            for job in (self._markets, *self._events):
                locks.enter_context(job.lock)
            if as_of or self._clock:
                apply_retention(self._store, as_of or self._clock())
            self._store.markets.merge_small_files()

    def catch_up(self, tidy: bool = True, as_of: datetime | None = None) -> None:
        """Ingest all available data, then stop. If ``tidy`` is set, finish with :meth:`upkeep`."""
        self._markets.catch_up()
        run_concurrently(
            self._store.spark, *[partial(job.catch_up, tidy) for job in self._events]
        )
        if tidy:
            self.upkeep(as_of)

    def start(
        self, every: str = "30 seconds", tidy_every: int = 120
    ) -> list[StreamingQuery]:
        """Ingest until :meth:`stop` is called, with one batch per feed per trigger interval."""
        self._markets.catch_up()
        for job in (self._markets, *self._events):
            self._running.append(job.start(every, tidy_every))
        return list(self._running)

    def stop(self) -> None:
        """Stop all feeds. On restart, each resumes from its checkpoint."""
        while self._running:
            self._running.pop().stop()
