"""Split records into shards of nearly equal byte size using sample-based range partitioning.

A size-weighted sample of the keys gives quantile boundaries, many per shard. The resulting ranges
are measured exactly, and oversized ones are resampled and split further. Each shard is then a run
of consecutive ranges. Sorting is done per range, never over a whole shard.
"""

import itertools
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from marketlake.folders import frozen, materialize
from marketlake.llm.sampling import uniform

RANGES_PER_SHARD, MAX_RANGE_BYTES = 128, 1 << 30
SAMPLES_PER_RANGE = 16

_LAYOUT = pa.schema(
    {"range": pa.int32(), "shard": pa.int32(), "first_slot": pa.int64()}
)


def assign_shards(
    records: DataFrame,
    num_shards: int,
    *,
    key: Column,
    size: Column,
    identity: Column,
    seed: int = 7,
) -> DataFrame:
    """Assign each record a ``shard`` and a contiguous ``slot`` in it, both 0-based, in ``key`` order.

    The key must be an integer or a string. A shard's total ``size`` deviates from the mean by at
    most about the largest record plus 1/30 of a shard. Records with the same key stay in one shard
    unless their combined size exceeds both the target range size and the largest record. Such
    skewed keys are salted by ``identity``, and duplicate rows are split up too if necessary.

    Null keys sort first, and sizes that are null or below 1 count as 1. All rows and columns are
    preserved, except that existing ``shard`` or ``slot`` columns are replaced. With fewer records
    than shards, the trailing shards are empty. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError(f"need at least one shard, got {num_shards}")
    df = materialize(
        records.select(
            struct("*").alias("record"),
            struct(key.alias("key"), lit(0).cast("long").alias("tie")).alias(
                "position"
            ),
            greatest(size.cast("long"), lit(1)).alias("size"),
            identity.alias("identity"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    total_size, max_record_size = (
        value or 0 for value in df.agg(F.sum("size"), F.max("size")).first()
    )
    target_size = min(
        max(total_size / (num_shards * RANGES_PER_SHARD), 1.0), MAX_RANGE_BYTES
    )
    skew_threshold = max(target_size, max_record_size)
    for salt_column in ("identity", "serial"):
        df = _salt_skewed_keys(df, skew_threshold, salt_column)
    agg_exprs = F.sum("size").alias("size"), count("*").alias("rows")
    with frozen(df.groupBy("position").agg(*agg_exprs)) as positions:
        bounds, ranges = _compute_range_bounds(
            positions, target_size, skew_threshold + 2 * target_size, seed
        )
    layout = pa.Table.from_pylist(
        list(_assign_ranges_to_shards(ranges, num_shards)), _LAYOUT
    )
    range_window = Window.partitionBy("range").orderBy(
        "position", "identity", "size", "serial"
    )
    slot = col("first_slot") + row_number().over(range_window) - 1
    data_cols = [
        name for name in records.columns if name.lower() not in ("shard", "slot")
    ]
    return (
        _with_range(df, bounds)
        .join(broadcast(records.sparkSession.createDataFrame(layout)), "range")
        .select(
            *[col("record")[name].alias(name) for name in data_cols],
            "shard",
            slot.alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each shard to a new partition directory ``shard=<n>`` as Parquet, sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of ``text`` plus one separator byte. Null text has size 1."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def _salt_skewed_keys(df: DataFrame, threshold: float, salt_column: str) -> DataFrame:
    """Salt the ``tie`` field of positions whose total size exceeds ``threshold``.

    There are fewer skewed positions than ranges, so they are small enough to broadcast.
    """
    skew_flags = df.groupBy("position").agg(
        (F.sum("size") > threshold).alias("is_heavy")
    )
    skewed_positions = broadcast(materialize(skew_flags.filter("is_heavy")))
    position = col("position")
    salted_position = position.withField("tie", xxhash64(position["tie"], salt_column))
    return (
        df.join(skewed_positions, "position", "left")
        .withColumn(
            "position", when(col("is_heavy"), salted_position).otherwise(position)
        )
        .drop("is_heavy")
    )


def _compute_range_bounds(
    positions: DataFrame, target_size: float, max_size: float, seed: int
) -> tuple[list, list[Row]]:
    """Return bounds that keep every range within ``max_size``, and each range's size and row count."""
    bounds = []
    for attempt in itertools.count():
        ranged_df = _with_range(positions, bounds)
        totals = (
            ranged_df.groupBy("range").sum("size", "rows").toDF("range", "size", "rows")
        )
        ranges = sorted(totals.collect())
        oversized = [
            row.range
            for row in ranges
            if row.size > (max_size if attempt else target_size)
        ]
        if not oversized:
            return bounds, ranges
        draw = uniform(seed, lit(attempt), "position")
        new_bounds = _sample_weighted_quantiles(
            ranged_df.filter(col("range").isin(oversized)), target_size, draw
        )
        bounds = sorted(
            {*bounds, *new_bounds}, key=lambda bound: (bound.key is not None, *bound)
        )


def _sample_weighted_quantiles(
    ranged_df: DataFrame, target_size: float, draw: Column
) -> list[Row]:
    """Return positions about ``target_size`` bytes apart, estimated from a size-weighted sample."""
    bytes_per_sample = target_size / SAMPLES_PER_RANGE
    sample_weight = greatest(col("size"), lit(bytes_per_sample))
    cum_weight = F.sum(sample_weight).over(
        Window.partitionBy("range").orderBy("position")
    )
    is_boundary = floor(cum_weight / target_size) > floor(
        (cum_weight - sample_weight) / target_size
    )
    sample = ranged_df.filter(draw * bytes_per_sample < col("size")).withColumn(
        "is_boundary", is_boundary
    )
    return sample.filter("is_boundary").select("position.*").collect()


def _with_range(df: DataFrame, bounds: list[Row]) -> DataFrame:
    """Add ``range``, the number of bounds at or below the row's position, using binary search."""
    bounds_json = json.dumps([bound.asDict() for bound in bounds])
    bounds_array = from_json(
        lit(bounds_json), ArrayType(df.schema["position"].dataType)
    )
    strides = [1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]

    def binary_search_step(index: Column, stride: Column) -> Column:
        should_advance = get(bounds_array, index + stride - 1) <= col("position")
        return when(should_advance, index + stride).otherwise(index)

    return df.withColumn("range", aggregate(lit(strides), lit(0), binary_search_step))


def _assign_ranges_to_shards(ranges: list[Row], num_shards: int) -> Iterator[dict]:
    """Pack ranges into shards in order, ending each closest to an even share of the remaining size."""
    remaining_size = sum(row.size for row in ranges)
    shard = shard_size = slot = 0
    for row in ranges:
        if shard_size and shard_size + row.size / 2 > remaining_size / (
            num_shards - shard
        ):
            shard = shard + 1
            remaining_size = remaining_size - shard_size
            shard_size = 0
            slot = 0
        yield {"range": row.range, "shard": shard, "first_slot": slot}
        shard_size = shard_size + row.size
        slot = slot + row.rows
