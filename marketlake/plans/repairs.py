"""Repair, backfill and audit the stored trades."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from marketlake.folders import frees_scratch, frozen, materialize
from marketlake.functions.times import time_bucket_start, utc_month
from marketlake.functions.trades import canonical_price, resolve_token_by_id, trade_sign
from marketlake.functions.values import holds
from marketlake.operators.markets import with_tokens
from marketlake.operators.rejects import with_ingested_at
from marketlake.operators.relational import (
    broadcast_if_small,
    cached,
    key_digest,
    skew_aware_join,
    repeat_rows,
    sum_by_key,
    union_all,
)
from marketlake.operators.trades import flag_invariants, live_trades
from marketlake.schemas import LIVE_TRADES, MONTH_COLUMN, TIER_COLUMN, TRADE, TableSpec
from marketlake.storage.store import Store
from marketlake.storage.table import ALL_TIERS, Table
from marketlake.storage.tiers import HOT
from marketlake.streaming.ingest import TRADE_QUARANTINE

# Composite key for a fill. The hash alone is not enough, as a transaction can have many fills. The
# timestamp is excluded because it differs between the live feed and the history.
FILL_KEY = ("transaction_hash", "condition_id", "asset_id", "side", "price", "size")

INVARIANTS = ("bad_price", "bad_sign", "bad_volume")

TRADE_VIOLATIONS = TableSpec(
    name="trade_violations",
    columns={"source": "string", **TRADE, "broken_rules": "array<string>"},
    sort_by=("condition_id", "timestamp"),
)


def _is_live() -> Column:
    return col("event_id").isNotNull()


def _is_backfilled() -> Column:
    return col("backfilled").eqNullSafe(True)


def _filter_to_live_range(history: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the history trades between the first and last live trade of their market."""
    timestamp = col("timestamp")
    start = col("live_from")
    end = col("live_to")
    live_ranges = materialize(
        stored.filter(_is_live())
        .groupBy("condition_id")
        .agg(
            time_bucket_start(F.min(timestamp), 1).alias("live_from"),
            F.max(timestamp).alias("live_to"),
        )
    )
    # Literal bounds are pushed down to the history scan, ahead of any upstream join.
    bounds = live_ranges.agg(unix_micros(F.min(start)), unix_micros(F.max(end))).first()
    prefiltered = history.filter(unix_micros(timestamp).between(*map(lit, bounds)))
    joined = skew_aware_join(
        prefiltered, broadcast_if_small(live_ranges), ["condition_id"], "inner"
    )
    return joined.filter(timestamp.between(start, end)).select(*TRADE)


def _filter_backfill_candidates(trades: DataFrame) -> DataFrame:
    """Keep all rows of fills whose ``origin`` is mostly ``history``, allowing false positives.

    The feed misses few fills, so counting by key digest avoids shuffling most rows' wide keys.
    """
    digest = key_digest(FILL_KEY)
    candidate_digests = materialize(
        trades.groupBy(digest.alias("digest"))
        .agg(
            F.sum(when(col("origin") == "history", 1).otherwise(-1)).alias("shortfall")
        )
        .filter(col("shortfall") > 0)
        .select("digest.high")
    )
    hashed_trades = trades.withColumn("high", digest["high"])
    return hashed_trades.join(
        broadcast_if_small(candidate_digests), "high", "left_semi"
    ).drop("high")


@frees_scratch
def missing_fills(stored: DataFrame, history: DataFrame) -> DataFrame:
    """Return the history trades missing from ``stored`` within each market's live time range.

    If a fill occurs more often in the history than in the table, the difference is taken from its
    earliest rows that are not yet stored. Identical rows are aggregated before the window step, so
    a heavily duplicated fill cannot skew a single task.
    """
    candidates = materialize(_filter_to_live_range(history, stored))
    origin = when(_is_live(), "live").otherwise("loaded")
    trades = union_all(
        [
            candidates.select(*TRADE, lit("history").alias("origin")),
            stored.select(*TRADE, origin.alias("origin")),
        ]
    )
    origin_counts = (
        _filter_backfill_candidates(trades)
        .groupBy(*TRADE)
        .agg(
            *[
                count_if(col("origin") == name).alias(name)
                for name in ("history", "loaded", "live")
            ]
        )
    )

    fill_window = Window.partitionBy(*FILL_KEY).orderBy(
        "timestamp", "dollar_volume", "is_yes"
    )
    full_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = fill_window.rowsBetween(Window.unboundedPreceding, -1)
    unloaded_count = col("history") - col("loaded")
    available_count = greatest(unloaded_count, lit(0))
    missing_count = F.sum(unloaded_count - col("live")).over(full_window)
    remaining_count = missing_count - coalesce(
        F.sum(available_count).over(preceding_window), lit(0)
    )
    backfill_counts = origin_counts.select(
        *TRADE, least(available_count, remaining_count).alias("copies")
    )
    return repeat_rows(backfill_counts, "copies")


def backfill_trade_gaps(
    store: Store, history: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Append and return the :func:`missing_fills` found in the canonical history trades."""
    store.trades.recover()
    fills = missing_fills(store.trades.read(places=ALL_TIERS), history)
    store.trades.append(
        with_ingested_at(fills, now).withColumn("backfilled", lit(True))
    )
    return fills


def recompute_backfill(
    store: Store, history: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Reconcile backfilled trades with what a fresh backfill would append; return the new rows.

    Fills that are absent from ``history`` are left unchanged, so a partial history is safe to use.
    """
    table = store.trades
    table.recover()
    stored = table.read(places=ALL_TIERS)
    expected = missing_fills(stored.filter(~_is_backfilled()), history)
    existing = stored.filter(_is_backfilled()).select(*TRADE)
    signed_rows = [
        expected.withColumn("lack", lit(1)),
        existing.withColumn("lack", lit(-1)),
    ]
    count_diffs = materialize(
        sum_by_key(signed_rows, list(TRADE)).filter(col("lack") != 0)
    )
    missing = materialize(repeat_rows(count_diffs, "lack"))
    surplus = materialize(
        repeat_rows(count_diffs.withColumn("lack", -col("lack")), "lack")
    )
    if not surplus.isEmpty():
        surplus_keys = broadcast_if_small(surplus.select(*FILL_KEY))
        matched_keys = (
            history.select(*FILL_KEY)
            .join(surplus_keys, list(FILL_KEY), "left_semi")
            .distinct()
        )
        surplus = surplus.join(matched_keys, list(FILL_KEY), "left_semi")
    _replace_backfilled(
        table,
        surplus,
        with_ingested_at(missing, now).withColumn("backfilled", lit(True)),
    )
    return missing


def readmit_quarantined_trades(store: Store) -> DataFrame:
    """Move quarantined events that the current tokens accept to the trades table and return them.

    Each replaces a backfilled copy of its fill, if one exists. Events are removed from quarantine
    only after they are stored, and a rerun after an interruption does not create duplicates.
    """
    trades = store.trades
    quarantine = store.side_table(TRADE_QUARANTINE)
    trades.recover()
    quarantine.recover()
    events = quarantine.read().select(*LIVE_TRADES)
    readmitted = materialize(live_trades(with_tokens(events, store.tokens_for(events))))

    months = readmitted.select(utc_month(col("timestamp"))).distinct().collect()
    if months:
        stored = trades.read(places=ALL_TIERS).filter(
            col(MONTH_COLUMN).isin([row[0] for row in months])
        )
        with frozen(readmitted.join(stored, "event_id", "left_anti")) as new_trades:
            _replace_backfilled(
                trades, new_trades.select(*FILL_KEY), with_ingested_at(new_trades)
            )
        quarantine.rewrite(
            quarantine.partitions(),
            lambda df: df.join(readmitted, "event_id", "left_anti"),
        )
    return readmitted


def _replace_backfilled(
    table: Table, delete_keys: DataFrame, inserts: DataFrame
) -> None:
    """In one rewrite, add ``inserts`` and delete one backfilled trade per ``delete_keys`` row.

    Trades are matched on all columns of ``delete_keys``, and the latest match is deleted first.
    """
    key_columns = delete_keys.columns
    latest_first = Window.partitionBy(*key_columns).orderBy(
        *map(desc, ("timestamp", "dollar_volume", "is_yes", "row"))
    )
    preceding_count = F.sum("count").over(latest_first) - col("count")
    delete_counts = (
        table.read(places=ALL_TIERS)
        .filter(_is_backfilled())
        .withColumn("row", struct("*"))
        .groupBy(*TRADE, "row")
        .count()
        .join(
            delete_keys.groupBy(*key_columns).agg(count("*").alias("excess")),
            key_columns,
        )
        .select(
            "row.*", least("count", col("excess") - preceding_count).alias("copies")
        )
    )
    with frozen(repeat_rows(delete_counts, "copies")) as deletes:

        def apply_changes(df: DataFrame) -> DataFrame:
            retained = df.filter(_is_backfilled()).exceptAll(deletes)
            hot_inserts = inserts.withColumn(TIER_COLUMN, lit(HOT))
            return union_all([df.filter(~_is_backfilled()), retained, hot_inserts])

        if partitions := table.partitions_of(deletes):
            table.rewrite(partitions, apply_changes, shuffle=True)
        else:
            table.append(inserts)


def repair_flipped_trades(store: Store) -> DataFrame:
    """Recanonicalize live trades whose market's token order was reversed after they were stored.

    Returns the corrected trades with their old price and sign. Only the affected month partitions
    are rewritten, in whichever storage tier holds them.
    """
    trades = store.trades
    trades.recover()
    live = trades.read(places=ALL_TIERS).filter(_is_live())
    latest_tokens = store.tokens_for(live)

    def recanonicalize(df: DataFrame) -> DataFrame:
        expected_is_yes = resolve_token_by_id(col("asset_id"), col("asset_ids"))
        is_flipped = holds(_is_live() & (expected_is_yes != col("is_yes")))
        corrections = {
            "is_yes": expected_is_yes,
            "canonical_price": canonical_price(col("price"), expected_is_yes),
            "trade_sign": trade_sign(expected_is_yes, col("side")),
        }
        updated_columns = {
            name: when(is_flipped, value).otherwise(col(name))
            for name, value in corrections.items()
        }
        old_columns = {f"old_{name}": col(name) for name in corrections}
        return with_tokens(df, latest_tokens).withColumns(
            updated_columns | old_columns | {"flipped": is_flipped}
        )

    repairs = materialize(
        recanonicalize(live)
        .filter("flipped")
        .select(
            "event_id",
            "condition_id",
            "asset_id",
            "timestamp",
            "is_yes",
            "canonical_price",
            "trade_sign",
            "old_canonical_price",
            "old_trade_sign",
            TIER_COLUMN,
            MONTH_COLUMN,
        )
    )
    trades.rewrite(trades.partitions_of(repairs), recanonicalize, shuffle=True)
    return repairs.drop(TIER_COLUMN, MONTH_COLUMN)


def check_trade_invariants(store: Store, trades: DataFrame | None = None) -> DataFrame:
    """Count the trades that violate each invariant, per source and market.

    All stored trades are checked by default; pass ``trades`` to check a time range or rows that are
    not loaded yet. :data:`TRADE_VIOLATIONS` is overwritten with the invalid trades and the rules
    they violate.
    """
    trades = store.trades.read() if trades is None else trades
    source = when(_is_live(), "live").otherwise("history")
    flagged = flag_invariants(trades).withColumn("source", source)
    has_violation = greatest(*INVARIANTS)
    broken_rules = array_compact(array(*[when(col(rule), rule) for rule in INVARIANTS]))
    with cached(
        flagged.filter(has_violation).withColumn("broken_rules", broken_rules)
    ) as violations:
        store.side_table(TRADE_VIOLATIONS).reload(violations)
    return flagged.groupBy("source", "condition_id").agg(
        count("*").alias("trade_count"),
        *[count_if(rule).alias(rule) for rule in INVARIANTS],
        count_if(has_violation).alias("bad_trades"),
    )
