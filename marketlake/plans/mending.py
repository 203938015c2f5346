"""Reconcile the whole live store with the latest market tokens and trade history.

Every step derives its remaining work from the stored rows, so the job can be interrupted at any
point and safely rerun.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    when,
)

from marketlake.folders import frozen, scratch_scope
from marketlake.functions.values import holds
from marketlake.operators.books import validate_books
from marketlake.operators.markets import with_tokens
from marketlake.operators.rejects import filter_accepted
from marketlake.operators.relational import union_all
from marketlake.plans.repairs import (
    readmit_quarantined_trades,
    recompute_backfill,
    repair_flipped_trades,
)
from marketlake.schemas import MONTH_COLUMN, TIER_COLUMN
from marketlake.session import run_concurrently
from marketlake.storage.store import Store
from marketlake.storage.table import ALL_TIERS
from marketlake.streaming.ingest import (
    BOOK_QUARANTINE,
    read_live_samples,
    upsert_samples,
)
from marketlake.streaming.jobs import BATCH_ID
from marketlake.streaming.market_views import (
    MARKET_STATE,
    MINUTE_BARS,
    to_market_state_parts,
    to_minute_bar_parts,
)
from marketlake.streaming.trade_quotes import (
    QUOTE_LOG,
    TRADE_QUOTES,
    to_trade_quote_parts,
)
from marketlake.streaming.upserts import UpsertSpec, UpsertTable


@dataclass(frozen=True)
class RepairResult:
    """Counts of the rows changed by one repair run."""

    trades_reframed: int
    trades_readmitted: int
    trades_backfilled: int
    snapshots_retagged: int
    books_readmitted: int


def repair_store(
    store: Store, history: DataFrame | None = None, now: datetime | None = None
) -> RepairResult:
    """Revalidate all live events against current tokens, backfill, and refresh streaming views.

    Events that are valid under the current tokens get recomputed values, even if they were
    quarantined; all others are unchanged. ``history`` holds canonical trades. Without it nothing is
    backfilled, but a readmitted event still replaces its backfilled copy.
    """
    store.require_tables()

    def repair_trades() -> list[int]:
        return [
            repair_flipped_trades(store).count(),
            readmit_quarantined_trades(store).count(),
            0 if history is None else recompute_backfill(store, history, now).count(),
        ]

    with scratch_scope():
        trade_counts, book_counts = run_concurrently(
            store.spark,
            repair_trades,
            lambda: [repair_snapshot_is_yes(store), readmit_quarantined_books(store)],
        )
        refresh_views(store)
    return RepairResult(*trade_counts, *book_counts)


def repair_snapshot_is_yes(store: Store) -> int:
    """Correct ``is_yes`` in live samples whose market's tokens have changed; return the count."""
    table = store.snapshots
    table.recover()
    latest_tokens = store.tokens_for(table.read())

    def correct_is_yes(df: DataFrame) -> DataFrame:
        expected_is_yes = col("asset_id") == get("asset_ids", 0)
        is_mismatch = holds(isnotnull("event_id") & (expected_is_yes != col("is_yes")))
        return with_tokens(df, latest_tokens).withColumns(
            {"is_wrong": is_mismatch, "is_yes": col("is_yes") != is_mismatch}
        )

    mismatch_counts = (
        correct_is_yes(table.read())
        .filter("is_wrong")
        .groupBy(TIER_COLUMN, MONTH_COLUMN)
        .count()
        .collect()
    )
    table.rewrite(
        [(tier, month) for tier, month, _ in mismatch_counts],
        correct_is_yes,
        shuffle=True,
    )
    return sum(row_count for _, _, row_count in mismatch_counts)


def readmit_quarantined_books(store: Store) -> int:
    """Reprocess quarantined books that are valid under the current tokens; return the count.

    The books are sampled into the snapshots table and then removed from quarantine.
    """
    quarantine = store.side_table(BOOK_QUARANTINE)
    quarantine.recover()
    store.snapshots.recover()
    quarantined = (
        quarantine.read()
        .withColumn("condition_id", col("market"))
        .drop(TIER_COLUMN, BATCH_ID)
    )
    with frozen(
        filter_accepted(
            validate_books(with_tokens(quarantined, store.tokens_for(quarantined)))
        )
    ) as books:
        if count := books.count():
            upsert_samples(store, books)
            if store.has_table(QUOTE_LOG):
                quotes = store.side_table(QUOTE_LOG)
                quotes.recover()
                with frozen(
                    books.join(quotes.read_around(books), "event_id", "left_anti")
                ) as new_quotes:
                    quotes.append(new_quotes, shuffle=False)
            quarantine.rewrite(
                quarantine.partitions(),
                lambda df: df.join(books, "event_id", "left_anti"),
            )
    return count


def refresh_views(store: Store) -> None:
    """Recompute the minute bar, market state and trade quote views from the store, if they exist.

    Their streaming jobs read the feeds independently, so let them and the ingestor catch up to the
    same point first. Otherwise the views may be inconsistent until the next call.
    """
    trades = store.trades.read(places=ALL_TIERS).filter(isnotnull("event_id"))

    def build_market_state() -> DataFrame:
        # Samples expire, so keep the existing quote for markets with no remaining samples.
        samples = read_live_samples(store)
        quotes = (
            store.side_table(MARKET_STATE.parts).read().select("condition_id", "quote")
        )
        sampled_markets = samples.select("condition_id").distinct()
        retained_quotes = quotes.dropna().join(
            sampled_markets, "condition_id", "left_anti"
        )
        return union_all([to_market_state_parts(trades, samples), retained_quotes])

    def refresh_view(spec: UpsertSpec, build_parts: Callable[[], DataFrame]) -> None:
        if store.has_table(spec.parts):
            view = UpsertTable(store, spec)
            view.parts.recover()
            view.restate(build_parts())

    run_concurrently(
        store.spark,
        partial(refresh_view, MINUTE_BARS, lambda: to_minute_bar_parts(trades)),
        partial(refresh_view, MARKET_STATE, build_market_state),
        partial(
            refresh_view,
            TRADE_QUOTES,
            lambda: to_trade_quote_parts(trades, store.side_table(QUOTE_LOG).read()),
        ),
    )


def market_totals(store: Store) -> DataFrame:
    """Return per-market counts, sums and means of trades and snapshots, for verifying a repair."""
    trades = store.trades.read(places=ALL_TIERS).select(
        "condition_id",
        isnotnull("event_id").alias("is_live"),
        "trade_sign",
        "dollar_volume",
        "canonical_price",
    )
    snapshots = store.snapshots.read().select("condition_id", "is_yes", "mid_price")
    return (
        union_all([trades, snapshots])
        .groupBy("condition_id")
        .agg(
            count_if("is_live").alias("live_trade_rows"),
            count_if(~col("is_live")).alias("history_trade_rows"),
            coalesce(F.sum("trade_sign"), lit(0)).alias("net_sign"),
            coalesce(F.sum("dollar_volume"), lit(0.0)).alias("dollar_volume"),
            avg("canonical_price").alias("mean_price"),
            F.count("is_yes").alias("snapshot_rows"),
            count_if("is_yes").alias("yes_snapshot_rows"),
            avg(when(col("is_yes"), col("mid_price"))).alias("mean_yes_mid"),
        )
    )
