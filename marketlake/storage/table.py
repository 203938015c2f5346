"""A logical table that is read and rewritten across its storage tiers."""

from collections.abc import Callable, Collection, Mapping
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, timestamp_seconds

from marketlake.folders import Folder
from marketlake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    month_of,
    time_bucket_index,
    time_literal,
    utc_month,
)
from marketlake.operators.relational import union_all
from marketlake.schemas import MONTH_COLUMN, TIER_COLUMN, TableSpec
from marketlake.storage.rewrites import RewriteManager
from marketlake.storage.tiers import (
    ARCHIVE,
    COLD,
    HOT,
    Database,
    Partition,
    StoreError,
    Tier,
)

ONLINE_TIERS = (HOT, COLD)
ALL_TIERS = (HOT, COLD, ARCHIVE)

# Maximum number of gaps that read_around skips when splitting its scan into time ranges.
_MAX_RANGES = 12
_PURGE_FRACTION = 0.02


class Table:
    """A tiered table. New rows go to the hot tier; cold and archive are created on first use.

    For a multi-tier table, the SQL ``name`` refers to a view over the hot and cold tiers.

    ``withdrawn`` is a small tombstone table holding the keys of soft-deleted rows. These rows are
    filtered out on read and physically removed whenever their partition is next rewritten.

    Only one writer at a time is supported. As a safeguard, a rewrite aborts if it detects that its
    partitions changed during staging.
    """

    def __init__(
        self,
        database: Database,
        spec: TableSpec,
        tier_roots: Mapping[str, Folder],
        staging_root: Folder,
        withdrawn: "Table | None" = None,
    ):
        self.spec = spec
        self.name = f"{database.name}.{spec.name}"
        self.withdrawn = withdrawn
        self.tiers = {}
        for tier_name, root in tier_roots.items():
            table_name = (
                f"{spec.name}_{tier_name}" if len(tier_roots) > 1 else spec.name
            )
            self.tiers[tier_name] = Tier(
                database, table_name, spec, root / spec.name, self.publish
            )
        self._database = database
        self._rewrites = RewriteManager(self.tiers, staging_root / spec.name)

    def exists(self) -> bool:
        return self.tiers[HOT].exists()

    def create(self) -> "Table":
        """Create the table if it does not exist."""
        self.tiers[HOT].create()
        return self

    def publish(self) -> None:
        """Create or update a multi-tier table's view to return the same rows as :meth:`read`."""
        if len(self.tiers) == 1:
            return
        tier_queries = [
            f"SELECT * FROM {tier.name} WHERE {tier.any_partition}"
            for _, tier in self._existing(ONLINE_TIERS)
        ]
        query = " UNION ALL ".join(tier_queries)
        if self._has_withdrawals():
            columns = ", ".join([*self.spec.stored_columns, self.spec.partition])
            tombstones = self.withdrawn.tiers[HOT]
            query = f"""
                SELECT {columns} FROM ({query})
                ANTI JOIN (SELECT * FROM {tombstones.name} WHERE {tombstones.any_partition})
                USING ({", ".join(self._withdrawal_key)})
            """
        self._database.create_view(self.spec.name, query)

    def recover(self) -> None:
        """Recover from an interrupted write. Jobs call this before evaluating the stored rows."""
        self._rewrites.finish_pending()
        self.tiers[HOT].find_partitions()
        if self.withdrawn:
            self.withdrawn.recover()

    def refresh(self) -> None:
        """Refresh cached metadata so SQL readers in this session see rows appended by streams."""
        for _, tier in self._existing(ONLINE_TIERS):
            self._database.spark.catalog.refreshTable(tier.name)
        if self.withdrawn:
            self.withdrawn.refresh()

    def read(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        places: Collection[str] = ONLINE_TIERS,
    ) -> DataFrame:
        """Return the rows in ``[start, end)``, with each row's tier in the ``place`` column.

        Spark cannot derive a partition filter from a time filter, so the month range is added.
        """
        df = self._stored(places)
        if self._has_withdrawals():
            active_df = df.join(
                self.withdrawn.read(), self._withdrawal_key, "left_anti"
            )
            df = active_df.select(*df.columns)
        if start is not None:
            df = df.filter(col(self.spec.month_of) >= time_literal(start))
            df = df.filter(col(MONTH_COLUMN) >= month_of(start))
        if end is not None:
            df = df.filter(col(self.spec.month_of) < time_literal(end))
            df = df.filter(col(MONTH_COLUMN) <= month_of(end - timedelta.resolution))
        return df

    def read_around(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the online rows that share a market and hour with ``lookup_df``.

        ``lookup_df`` must have ``condition_id`` and ``timestamp`` columns. The scan is limited to
        a few time ranges, each with its own market range, so an outlying timestamp adds one hour
        of rows rather than the whole interval in between.
        """
        market = col("condition_id")
        event_time = col(self.spec.month_of)
        hour = time_bucket_index(col("timestamp"), HOUR)
        hours = lookup_df.groupBy(hour).agg(F.min(market), F.max(market))
        hours = sorted(hours.dropna().collect())
        gaps = sorted((hours[i][0] - hours[i - 1][0], i) for i in range(1, len(hours)))
        split_points = sorted(i for gap, i in gaps[-_MAX_RANGES:] if gap > 1)
        predicate = lit(False)
        for start, end in pairwise([0, *split_points, len(hours)] if hours else []):
            hour_indexes, min_markets, max_markets = zip(*hours[start:end])
            start_ts = timestamp_seconds(lit(hour_indexes[0] * HOUR))
            end_ts = timestamp_micros(
                lit((hour_indexes[-1] + 1) * HOUR * MICROS_PER_SECOND - 1)
            )
            predicate |= (
                col(MONTH_COLUMN).between(utc_month(start_ts), utc_month(end_ts))
                & event_time.between(start_ts, end_ts)
                & market.between(min(min_markets), max(max_markets))
            )
        return self.read().filter(predicate)

    def count(self) -> int:
        """Return the number of rows in the online tiers."""
        return self.read().count()

    def partitions(self, places: Collection[str] = ONLINE_TIERS) -> set[Partition]:
        """Return the partitions registered in the catalog, without scanning any data."""
        return {
            (tier_name, value)
            for tier_name, tier in self._existing(places)
            for value in tier.partitions()
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions containing the rows of ``df``, a subset of :meth:`read`."""
        return set(
            map(tuple, df.select(TIER_COLUMN, self.spec.partition).distinct().collect())
        )

    def append(self, df: DataFrame, *, shuffle: bool = True) -> None:
        """Append rows without deduplicating. Use ``shuffle=False`` to only sort a small batch."""
        self._rewrites.finish_pending()
        self.tiers[HOT].insert(self._as_stored(df, generation=0), shuffle=shuffle)

    def withdraw(self, keys_df: DataFrame) -> None:
        """Soft-delete the rows with these keys by writing tombstones; no files are rewritten."""
        if not self.withdrawn.partitions():
            self.withdrawn.create()
            self.publish()
        self.withdrawn.append(keys_df, shuffle=False)

    def purge_withdrawn(self) -> None:
        """Rewrite partitions with enough soft-deleted rows, then drop the obsolete tombstones."""
        if not self._has_withdrawals():
            return
        tombstones_df = self.withdrawn.read()
        tombstone_counts = dict(tombstones_df.groupBy(MONTH_COLUMN).count().collect())

        def read_months(months: Collection[int]) -> DataFrame:
            return self._stored(ONLINE_TIERS).filter(
                col(MONTH_COLUMN).isin(list(months))
            )

        def count_by_partition(df: DataFrame) -> dict[Partition, int]:
            return {
                row[:2]: row[2]
                for row in df.groupBy(TIER_COLUMN, MONTH_COLUMN).count().collect()
            }

        row_counts = count_by_partition(read_months(tombstone_counts))
        months = [
            month
            for month, count in tombstone_counts.items()
            if count
            >= _PURGE_FRACTION
            * sum(row_counts.get((tier_name, month), 0) for tier_name in ONLINE_TIERS)
        ]
        if months:
            deleted_counts = count_by_partition(
                read_months(months).join(
                    tombstones_df, self._withdrawal_key, "left_semi"
                )
            )
            to_purge = [
                part
                for part, count in deleted_counts.items()
                if count >= _PURGE_FRACTION * row_counts[part]
            ]
            self.rewrite(to_purge, lambda df: df, shuffle=True)
            self.withdrawn.rewrite(
                [(HOT, month) for month in months],
                lambda df: df.join(
                    read_months(months), self._withdrawal_key, "left_semi"
                ),
            )

    def merge_small_files(self) -> None:
        """Compact partitions fragmented by many small appends into a few sorted files."""
        fragmented = [
            (tier_name, value)
            for tier_name, tier in self._existing(ONLINE_TIERS)
            for value in tier.fragmented_partitions()
        ]
        latest_generation = max((value for _, value in fragmented), default=0)
        self.rewrite(
            fragmented, lambda df: df, generation=latest_generation, shuffle=True
        )

    def truncate(self) -> None:
        """Delete all rows before a new load.

        Raises :class:`StoreError` if the table has archived rows. The archive is never truncated,
        so those rows would be reloaded and later archived a second time.
        """
        self.recover()
        if self.partitions([ARCHIVE]):
            raise StoreError(
                f"{self.spec.name} has archived rows; load into a new store instead"
            )
        for _, tier in self._existing(ONLINE_TIERS):
            tier.drop_partitions(tier.partitions())
        if self._has_withdrawals():
            self.withdrawn.truncate()

    def reload(self, df: DataFrame) -> None:
        """Overwrite the online tiers with ``df``, keeping the old rows until it is computed."""
        self.recover()
        if partitions := self.partitions():
            self.rewrite(
                partitions, lambda existing_df: df.drop(TIER_COLUMN), shuffle=True
            )
        else:
            self.append(df)
        if self._has_withdrawals():
            self.withdrawn.truncate()

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        *,
        whole: Mapping[Partition, str | None] | None = None,
        generation: int = 0,
        shuffle: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``transform`` of their rows; others are untouched.

        The transform deletes a row by omitting it and moves it to another tier by changing its
        ``place`` column. ``whole`` maps additional partitions to a target tier to move them
        unchanged, or to None to drop them without reading, which is much cheaper than transforming
        them. For a table not partitioned by month, a new ``generation`` keeps the old rows
        readable until all new rows are written.
        """
        self._rewrites.finish_pending()
        whole = whole or {}
        replaced = {*partitions, *whole}
        if not replaced:
            return
        existing = self.partitions(ALL_TIERS)
        old_files = set(self._rows_in(replaced).inputFiles())
        self._rewrites.run(
            self._as_stored(transform(self._rows_in(partitions)), generation),
            moves={
                partition: target_tier
                for partition, target_tier in whole.items()
                if target_tier
            },
            replaced=replaced,
            untouched=existing - replaced,
            shuffle=shuffle,
            may_commit=lambda: set(self._rows_in(replaced).inputFiles()) == old_files,
        )

    @property
    def _withdrawal_key(self) -> list[str]:
        return [MONTH_COLUMN, *self.withdrawn.spec.columns]

    def _has_withdrawals(self) -> bool:
        return self.withdrawn is not None and self.withdrawn.exists()

    def _stored(self, places: Collection[str]) -> DataFrame:
        tiers = self._existing({HOT, *places})
        if not tiers:
            raise StoreError(f"missing table: {self.spec.name}")
        df = union_all(
            tier.read().withColumn(TIER_COLUMN, lit(tier_name))
            for tier_name, tier in tiers
        )
        return df.filter(col(TIER_COLUMN).isin(*places))

    def _rows_in(self, partitions: Collection[Partition]) -> DataFrame:
        tier_names = {tier_name for tier_name, _ in partitions}
        predicate = lit(False)
        for tier_name in tier_names:
            values = [
                value
                for partition_tier, value in partitions
                if partition_tier == tier_name
            ]
            predicate |= (col(TIER_COLUMN) == tier_name) & col(
                self.spec.partition
            ).isin(values)
        return self.read(places=tier_names).filter(predicate)

    def _existing(self, places: Collection[str]) -> list[tuple[str, Tier]]:
        return [
            (tier_name, tier)
            for tier_name, tier in self.tiers.items()
            if tier_name in places and tier.exists()
        ]

    def _as_stored(self, df: DataFrame, generation: int) -> DataFrame:
        spec, input_columns = self.spec, df.columns
        missing_columns = spec.bookkeeping.keys() - input_columns
        partition = utc_month(col(spec.month_of)) if spec.month_of else lit(generation)
        return df.select(
            *[
                (lit(None) if name in missing_columns else col(name))
                .cast(dtype)
                .alias(name)
                for name, dtype in spec.stored_columns.items()
            ],
            partition.alias(spec.partition),
            (
                TIER_COLUMN
                if TIER_COLUMN in input_columns
                else lit(HOT).alias(TIER_COLUMN)
            ),
        )
