"""Join and selection helpers that keep tasks balanced under key skew."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from marketlake.folders import frozen, materialize

# Enough for about a million markets with their token pairs.
BROADCAST_BYTES = 256 << 20

# Maximum build-side size per shuffle partition in a hash join, since the hash table cannot spill.
_HASHED_BYTES = 32 << 20


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Hint a broadcast or shuffled hash join for a per-market table, based on its measured size.

    Spark broadcasts tables up to 10 MB by default. The tokens of a few hundred thousand markets
    exceed that, but broadcasting them is far cheaper than shuffling the fact table. A table above
    Spark's threshold is therefore measured, and broadcast if it fits within both
    :data:`BROADCAST_BYTES` and a small fraction of the heap. No broadcast hint is added if the
    session has broadcasts disabled.

    Without a broadcast, Spark would use a sort-merge join and sort a hot market's facts in one
    task: they compress so well that a skewed partition is only split at millions of rows. In a
    shuffled hash join, each task holds only its partition of the markets and streams the facts.
    The table is returned without a hint if its partitions would exceed :data:`_HASHED_BYTES`.
    """
    spark = dimension.sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    broadcast_enabled = conf.autoBroadcastJoinThreshold() >= 0
    if broadcast_enabled and not exceeds_broadcast_threshold(dimension):
        return dimension
    size_bytes = (
        dimension.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    broadcast_limit = min(
        BROADCAST_BYTES, spark._jvm.Runtime.getRuntime().maxMemory() // 32
    )
    if broadcast_enabled and size_bytes <= broadcast_limit:
        return broadcast(dimension)
    fits_hash_join = size_bytes <= _HASHED_BYTES * conf.numShufflePartitions()
    return dimension.hint("shuffle_hash") if fits_hash_join else dimension


def prune_dimension(dimension: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a dimension to ``keys`` and materialize the result.

    Facts often reference only a few markets, so the pruned dimension may be small enough to
    broadcast even when the full table is not.
    """
    with frozen(keys.distinct()) as distinct_keys:
        return materialize(
            dimension.join(broadcast_if_small(distinct_keys), keys.columns, "left_semi")
        )


def exceeds_broadcast_threshold(dimension: DataFrame) -> bool:
    """Return whether auto-broadcast is enabled and the estimated size exceeds its threshold."""
    conf = dimension.sparkSession._jsparkSession.sessionState().conf()
    estimated_bytes = (
        dimension._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return 0 <= conf.autoBroadcastJoinThreshold() < estimated_bytes


def key_digest(keys: Sequence[str]) -> Column:
    """Return a null-safe 128-bit hash (``high``, ``low``) to shuffle in place of a wide key."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    hash_inputs = [*keys, *map(isnull, keys)]
    return struct(
        xxhash64(*hash_inputs).alias("high"),
        xxhash64(lit(1), *hash_inputs).alias("low"),
    )


def skew_aware_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``rows``.

    AQE only splits a skewed non-broadcast join when both sides come directly from an exchange
    and no downstream operator reuses its partitioning. Neither is true of a plain join to a
    per-market aggregate followed by a per-market window. Adding a hash of the keys as an extra
    join key gives the join its own exchanges, which satisfies both conditions.
    """
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("_route", key_hash).join(
        other.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def get_max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by ``order_by``, breaking ties by the remaining columns.

    This uses an aggregate rather than a ranking window, so each task shuffles one row per key.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    max_rows = rows.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_row")
    )
    return max_rows.select(*keys, "_row.*").select(*rows.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the DataFrames and sum all non-key columns per key, using 0 for missing values.

    This replaces a chain of full outer joins between aggregates with a single shuffle.
    """
    unioned = union_all(dfs)
    value_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in value_cols]
    )


def explode_literals(values: Iterable) -> Column:
    """Explode a short list of literals, producing one output row per value."""
    return explode(array(*[lit(value) for value in values]))


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in ``count_col``, spreading large counts across tasks."""
    block_size = 4096
    block_starts = sequence(lit(0), col(count_col) - 1, lit(block_size))
    copy_indices = sequence(
        lit(1), least(col(count_col) - col("_start"), lit(block_size))
    )
    return (
        rows.filter(col(count_col) > 0)
        .withColumn("_start", explode(block_starts))
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, "_start", *rows.columns
        )
        .withColumn("_copy", explode(copy_indices))
        .drop(count_col, "_start", "_copy")
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines a column's expression into every predicate that references it.
    Generators block this, so the computed columns are passed through a single-row generator.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *other_cols, inline(array(struct(*columns)))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse by several actions, and unpersist it on exit.

    Lineage is preserved, so lost blocks are recomputed. The cache is populated eagerly because
    concurrent actions would otherwise each compute it.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
