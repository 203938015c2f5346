"""Merge-on-read upserts on Parquet, whose cost scales with batch size rather than table size."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from marketlake.folders import frozen
from marketlake.functions.times import utc_month
from marketlake.functions.values import holds
from marketlake.operators.relational import key_digest, union_all
from marketlake.operators.summaries import AggregationSpec
from marketlake.schemas import MONTH_COLUMN, TIER_COLUMN, Columns, TableSpec
from marketlake.storage.store import Store
from marketlake.storage.table import Table
from marketlake.storage.tiers import HOT
from marketlake.streaming.jobs import BATCH_ID, MicroBatch, StreamJob

_COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class UpsertSpec:
    """Definition of the view ``name`` and its backing table of partial aggregates.

    The backing table is called ``<name>_parts`` and has the given ``columns``. ``query`` is the
    view's SQL; it selects from ``merged``, which has one row per key of ``summary``. ``month_of``
    must be part of that key, so that all partial aggregates of a row share a month partition.

    With ``keyed_by_event``, keys rarely repeat within a batch, so rows are written without
    pre-aggregation and merged by the view at read time.
    """

    name: str
    columns: Columns
    summary: AggregationSpec
    query: str
    month_of: str | None = None
    keyed_by_event: bool = False

    @property
    def parts(self) -> TableSpec:
        return TableSpec(
            name=f"{self.name}_parts",
            columns=self.columns,
            sort_by=self.summary.key,
            month_of=self.month_of,
            bookkeeping={BATCH_ID: "bigint"},
        )


class UpsertTable:
    """A merge-on-read table.

    Each batch appends one partial aggregate per changed key, and readers immediately see it merged
    with the existing ones.
    """

    def __init__(self, store: Store, spec: UpsertSpec):
        self._store = store
        self._spec = spec
        self.parts = store.side_table(spec.parts)
        merge_sql = spec.summary.merge_sql(
            self.parts.name, *([MONTH_COLUMN] if spec.month_of else [])
        )
        view_sql = f"WITH merged AS ({merge_sql}) {spec.query}"
        self._view = store.database.create_view(spec.name, view_sql)

    def read(self) -> DataFrame:
        """Read the merged view. Filtering on ``yyyymm``, if present, enables partition pruning."""
        self.parts.refresh()
        return self._store.spark.table(self._view)

    def upsert(self, batch: MicroBatch, changes: DataFrame) -> None:
        """Upsert ``changes`` by key. Idempotent if the batch is replayed."""
        batch.append(self.parts, self._condensed(changes), self._spec.summary.key)

    def job(
        self,
        source: DataFrame,
        compute_changes: Callable[[MicroBatch], DataFrame] = lambda batch: batch.rows,
        on_close: Callable[[], None] = lambda: None,
    ) -> StreamJob:
        """Build a job that upserts ``compute_changes(batch)`` and compacts during maintenance."""

        def write_batch(batch: MicroBatch) -> None:
            self.upsert(batch, compute_changes(batch))

        name, tables = self._spec.name, [self.parts]
        return StreamJob(
            self._store, name, source, tables, write_batch, self.compact, on_close
        )

    def restate(self, parts: DataFrame) -> None:
        """Replace the view's contents with the merged ``parts``, rewriting only changed months."""
        spec, table = self._spec, self.parts
        partition_expr = utc_month(col(spec.month_of)) if spec.month_of else lit(0)
        with frozen(self._condensed(parts)) as restated_df:
            changed_partitions = self._differing(restated_df, partition_expr)
            table.rewrite(
                [(HOT, value) for value in changed_partitions],
                lambda existing_df: restated_df.filter(
                    partition_expr.isin(changed_partitions)
                ),
                shuffle=True,
            )

    def compact(self, after_batch_id: int) -> None:
        """Compact partitions that have reached the compaction threshold to one row per key."""
        compact_batches(self.parts, after_batch_id, self._spec.summary.merge)

    def _condensed(self, parts: DataFrame) -> DataFrame:
        return parts if self._spec.keyed_by_event else self._spec.summary.merge(parts)

    def _differing(self, parts: DataFrame, partition_expr: Column) -> list[int]:
        """Return the partitions where the stored rows and ``parts`` differ after merging."""
        key_columns = self._spec.summary.key
        aggregations = {**self._spec.summary.folds, "_exists": "max"}
        dfs_by_side = {"old": self.parts.read(), "new": parts}
        combined_df = union_all(
            df.withColumn("_exists", lit(True)).select(
                partition_expr.alias("_partition"),
                key_digest(key_columns).alias("_key"),
                *[col(name).alias(f"{side}_{name}") for name in aggregations],
            )
            for side, df in dfs_by_side.items()
        )
        prefixed_aggregations = {
            f"{side}_{name}": agg_func
            for side in dfs_by_side
            for name, agg_func in aggregations.items()
        }
        diff_conditions = [
            _differs_beyond_tolerance(name, self._spec.columns.get(name))
            for name in aggregations
        ]
        diff_df = AggregationSpec(("_key", "_partition"), prefixed_aggregations).merge(
            combined_df
        )
        diff_df = diff_df.filter(reduce(or_, diff_conditions))
        return [value for (value,) in diff_df.select("_partition").distinct().collect()]


def compact_batches(
    table: Table,
    after_batch_id: int,
    merge: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge and sort partitions written to after ``after_batch_id`` that have enough new rows.

    A partition is compacted only once its share of uncompacted rows reaches the threshold. This
    bounds write amplification, so a single late event never triggers a rewrite of an old month.
    """
    needs_compaction = (F.max(BATCH_ID) > after_batch_id) & (
        count(BATCH_ID) >= _COMPACTION_THRESHOLD * count("*")
    )
    partition_status = (
        table.read()
        .groupBy(TIER_COLUMN, table.spec.partition)
        .agg(needs_compaction.alias("is_due"))
    )
    partitions_to_compact = table.partitions_of(partition_status.filter("is_due"))
    table.rewrite(
        partitions_to_compact, lambda df: merge(df).drop(BATCH_ID), shuffle=True
    )


def _differs_beyond_tolerance(column_name: str, data_type: str | None) -> Column:
    """Check whether a column changed, ignoring floating-point error from summation order."""
    old = col(f"old_{column_name}")
    new = col(f"new_{column_name}")
    is_equal = old.eqNullSafe(new)
    if data_type == "double":
        is_equal |= holds(F.abs(old - new) <= 1e-10 * F.abs(new))
    return ~is_equal
