"""Store maintenance jobs: tiering, archiving, expiry, compaction and clustering.

Ages are measured against an explicit ``as_of``. Each job rewrites only the partitions that contain
an affected row, is idempotent, and recovers from an interrupted previous run.
"""

from collections import Counter
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from marketlake.folders import frozen, materialize
from marketlake.functions.times import Age, has_reached_age, latest_month_with_age
from marketlake.operators.markets import TIEBREAK_ORDER, VERSION_ORDER
from marketlake.operators.relational import (
    get_max_row_per_key,
    skew_aware_join,
    union_all,
)
from marketlake.schemas import MONTH_COLUMN, PAST_TOKENS, TIER_COLUMN
from marketlake.session import run_concurrently
from marketlake.storage.store import Store
from marketlake.storage.table import ALL_TIERS, Table
from marketlake.storage.tiers import ARCHIVE, COLD

COLD_TIER_AGE = Age(days=3)
TRADE_RETENTION = Age(months=12)
SNAPSHOT_RETENTION = Age(months=6)

DELETED, KEPT = "deleted", "kept"

TRADE_RETENTION_RULES = {ARCHIVE: TRADE_RETENTION, COLD: COLD_TIER_AGE}
SNAPSHOT_RETENTION_RULES = {DELETED: SNAPSHOT_RETENTION, COLD: COLD_TIER_AGE}


def age_rows(table: Table, as_of: datetime, fates: Mapping[str, Age]) -> None:
    """Move or delete each row according to the first retention rule whose age it has reached.

    ``fates`` maps a target (a tier or ``deleted``) to a minimum age. Timestamps are scanned only in
    months old enough to match a rule. A month whose rows all share a target is moved or dropped
    whole; only the others are split row by row. Moved rows are sorted in key ranges of bounded
    size, regardless of how well their files compress.
    """
    table.recover()
    event_time = col(table.spec.month_of)
    month = col(MONTH_COLUMN)
    target_tier, is_candidate = col(TIER_COLUMN), lit(False)
    for tier, age in reversed(fates.items()):
        target_tier = when(has_reached_age(event_time, age, as_of), tier).otherwise(
            target_tier
        )
        is_candidate |= (col(TIER_COLUMN) != tier) & (
            month <= latest_month_with_age(age, as_of)
        )

    transitions = (
        table.read()
        .filter(is_candidate)
        .select(TIER_COLUMN, MONTH_COLUMN, target_tier)
        .distinct()
        .collect()
    )
    targets_per_month = Counter(
        yyyymm for yyyymm, _ in {row[1:] for row in transitions}
    )
    targets = {
        (tier, yyyymm): target for tier, yyyymm, target in transitions if target != tier
    }
    partitions_to_split = {
        partition for partition in targets if targets_per_month[partition[1]] > 1
    }
    table.rewrite(
        partitions_to_split,
        lambda df: df.withColumn(TIER_COLUMN, target_tier).filter(
            col(TIER_COLUMN) != DELETED
        ),
        whole={
            part: None if targets[part] == DELETED else targets[part]
            for part in targets.keys() - partitions_to_split
        },
        shuffle=True,
    )


def split_hot_cold(store: Store, as_of: datetime) -> None:
    """Move trades and snapshots that are at least three days old to the cold tier."""
    fact_tables = store.trades, store.snapshots
    jobs = [
        partial(age_rows, table, as_of, {COLD: COLD_TIER_AGE}) for table in fact_tables
    ]
    run_concurrently(store.spark, *jobs)


def summarize_tiers(store: Store) -> DataFrame:
    """Return the row count and time range per online tier and month for both fact tables."""
    return union_all(
        table.read()
        .groupBy(
            lit(table.spec.name).alias("table_name"),
            col(TIER_COLUMN).alias("tier"),
            MONTH_COLUMN,
        )
        .agg(
            count("*").alias("row_count"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        for table in (store.trades, store.snapshots)
    )


def summarize_tiers_by_market(store: Store) -> DataFrame:
    """Return the row count, YES row count and time range per table, tier and market."""
    fact_dfs = [
        table.read(places=ALL_TIERS).withColumn("table_name", lit(table.spec.name))
        for table in (store.trades, store.snapshots)
    ]
    markets = store.markets.read().withColumns(
        {
            "table_name": lit(store.markets.spec.name),
            TIER_COLUMN: lit(KEPT),
            "timestamp": col("updated_at"),
        }
    )
    return (
        union_all([*fact_dfs, markets])
        .groupBy("table_name", TIER_COLUMN, "condition_id")
        .agg(
            count("*").alias("row_count"),
            count_if("is_yes").alias("yes_rows"),
            F.min("timestamp").alias("oldest"),
            F.max("timestamp").alias("newest"),
        )
    )


def expire_trades(store: Store, as_of: datetime) -> None:
    """Delete trades that are at least one calendar year old, without archiving them."""
    age_rows(store.trades, as_of, {DELETED: TRADE_RETENTION})


def expire_snapshots(store: Store, as_of: datetime) -> None:
    """Delete snapshots that are at least six calendar months old."""
    age_rows(store.snapshots, as_of, {DELETED: SNAPSHOT_RETENTION})


def archive_trades(store: Store, as_of: datetime) -> None:
    """Archive trades at least one calendar year old. Source rows are removed only once archived."""
    age_rows(store.trades, as_of, {ARCHIVE: TRADE_RETENTION})


def compact_markets(store: Store) -> None:
    """Keep only the latest version of each market. The latest-market view is unchanged throughout.

    Tokens of superseded versions are saved to a side table first, as unprocessed events need them.
    """
    markets = store.markets
    markets.recover()
    multi_version_markets = (
        markets.read().groupBy("condition_id").count().filter(col("count") > 1)
    )
    if multi_version_markets.isEmpty():
        return
    versions = skew_aware_join(
        markets.read(), multi_version_markets, ["condition_id"], "left_semi"
    )
    with frozen(versions.select(*PAST_TOKENS.columns)) as tokens:
        store.side_table(PAST_TOKENS).append(tokens)
    old_partitions = markets.partitions()
    markets.rewrite(
        old_partitions,
        lambda df: get_max_row_per_key(
            df, ["condition_id"], VERSION_ORDER + TIEBREAK_ORDER
        ),
        generation=max(generation for _, generation in old_partitions) + 1,
        shuffle=True,
    )


def cluster_by_market_time(table: Table, months: Collection[int] | None = None) -> None:
    """Compact the small files of the given months (default: all), sorting by market and time."""
    table.recover()
    partitions = {
        part for part in table.partitions() if months is None or part[1] in months
    }
    table.rewrite(partitions, lambda df: df, shuffle=True)


def apply_retention(store: Store, as_of: datetime) -> None:
    """Archive, expire and tier each fact table in a single pass, and compact the markets table."""
    run_concurrently(
        store.spark,
        partial(age_rows, store.trades, as_of, TRADE_RETENTION_RULES),
        partial(age_rows, store.snapshots, as_of, SNAPSHOT_RETENTION_RULES),
        partial(compact_markets, store),
    )


def run_retention(store: Store, as_of: datetime) -> DataFrame:
    """Run :func:`apply_retention` and report the resulting row counts per tier.

    Returns one row per ``table_name`` and possible ``place``, with ``row_count`` and the
    ``oldest`` and ``newest`` timestamps. The ``deleted`` entries count the rows this run removed.
    """
    store.require_tables()
    markets, trades, snapshots = store.main_tables
    markets.recover()
    snapshots.recover()
    candidates = snapshots.read().filter(
        col(MONTH_COLUMN) <= latest_month_with_age(SNAPSHOT_RETENTION, as_of)
    )
    expired = candidates.filter(
        has_reached_age(col("timestamp"), SNAPSHOT_RETENTION, as_of)
    )
    superseded_summary = _summarize_tier_rows(
        markets,
        DELETED,
        _count_superseded_versions(markets.read()),
        copies=col("copies"),
    )
    deleted_summary = materialize(
        _summarize_tier_rows(snapshots, DELETED, expired).union(superseded_summary)
    )

    apply_retention(store, as_of)
    tier_summaries = [
        _summarize_tier_rows(table, tier, table.read(places=[tier]))
        for table in (trades, snapshots)
        for tier in table.tiers
    ]
    return union_all(
        [
            *tier_summaries,
            _summarize_tier_rows(markets, KEPT, markets.read()),
            deleted_summary,
        ]
    )


def _count_superseded_versions(versions: DataFrame) -> DataFrame:
    """Count the rows that compaction removes per market and version timestamp, as ``copies``."""
    version_counts = versions.groupBy("condition_id", "updated_at").count()
    latest_updates = version_counts.groupBy("condition_id").agg(
        F.max("updated_at").alias("newest")
    )
    superseded_count = col("count") - (col("updated_at") == col("newest")).cast("int")
    return (
        skew_aware_join(version_counts, latest_updates, ["condition_id"])
        .withColumn("copies", superseded_count)
        .filter(superseded_count > 0)
    )


def _summarize_tier_rows(
    table: Table, tier: str, df: DataFrame, copies: Column | int = 1
) -> DataFrame:
    time_column = table.spec.month_of or "updated_at"
    return df.agg(
        lit(table.spec.name).alias("table_name"),
        lit(tier).alias(TIER_COLUMN),
        coalesce(F.sum(lit(copies)), lit(0)).alias("row_count"),
        F.min(time_column).alias("oldest"),
        F.max(time_column).alias("newest"),
    )
