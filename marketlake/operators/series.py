"""Skew-resistant time series operators: running aggregates, as-of joins and trailing windows.

A window partitioned by market would sort the busiest market in a single task. Instead, each
series is split into time slices that are processed in parallel, and only one summary row per slice
goes through a per-series window. A task therefore handles at most the distinct timestamps of one
slice, or one row per slice of the full time range, regardless of how many rows a market has.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    inline,
    last,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)

from marketlake.functions.times import (
    HOUR,
    MINUTE,
    add_seconds,
    time_bucket_index,
    time_bucket_start,
)
from marketlake.operators.relational import explode_literals, skew_aware_join, union_all

AggregateFunction = Callable[[Column | str], Column]
"""An aggregate that can also merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``."""

SLICE_COLUMN = "_slice"


def with_overlapping_slices(
    df: DataFrame, time_col: str, reach: int, width: int = HOUR
) -> DataFrame:
    """Replicate each row into its own slice and any slice starting up to ``reach`` seconds later.

    A window with a lookback of at most ``reach`` can then be partitioned by ``SLICE_COLUMN``.
    """
    first_slice = time_bucket_index(col(time_col), width)
    last_slice = time_bucket_index(add_seconds(col(time_col), reach), width)
    return df.withColumn(SLICE_COLUMN, explode(sequence(first_slice, last_slice)))


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    agg_func: AggregateFunction,
    value: Column,
    *,
    inclusive: bool = True,
    wanted: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the running ``agg_func`` of ``value`` per key in time order.

    Rows must be unique by key and timestamp, and timestamps must be non-null. The current row is
    included if ``inclusive`` is true. All rows contribute to the aggregate, but only those
    matching the ``wanted`` predicate are returned.
    """
    wanted = lit(True) if wanted is None else wanted
    sliced = df.withColumns(
        {SLICE_COLUMN: time_bucket_index(col(time_col), HOUR), "_value": value}
    )

    # Using a count stops Spark from optimizing away an upstream distinct on this branch only,
    # which would prevent the two branches from sharing a scan.
    slice_totals = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        agg_func("_value").alias("_value"), (count_if(wanted) > 0).alias("_wanted")
    )
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each slice with the aggregate of all earlier slices. The seed's null time sorts first.
    seed_rows = (
        slice_totals.withColumn("_value", agg_func("_value").over(prior_slices_window))
        .filter(col("_wanted") & col("_value").isNotNull())
        .drop("_wanted")
    )

    running_window = (
        Window.partitionBy(SLICE_COLUMN, *keys)
        .orderBy(col(time_col).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        union_all([sliced, seed_rows])
        .withColumn(output_col, agg_func("_value").over(running_window))
        .filter(col(time_col).isNotNull() & wanted)
        .drop(SLICE_COLUMN, "_value")
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``, a struct with the timestamp and ``columns`` of the key's preceding row."""
    return with_running_aggregate(
        df,
        keys,
        time_col,
        "previous",
        F.max,
        struct(time_col, *columns),
        inclusive=False,
    )


def asof_lookup(
    lookups: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    asof_col: str,
    order_by: Sequence[str],
    tolerance: int | None = None,
) -> DataFrame:
    """Find the latest ``series`` row for each distinct key and ``asof_col`` time in ``lookups``.

    ``order_by`` lists the series' time column followed by any tiebreakers. The greatest row at or
    before the lookup time is returned in the ``match`` struct. Lookups with no match, or whose
    match is more than ``tolerance`` seconds old, are omitted.
    """
    time_col = order_by[0]
    lookup_rows = lookups.select(*keys, asof_col, lit(True).alias("_asked"))
    timeline = (
        union_all([lookup_rows, _pack_series_rows(series, keys, asof_col, order_by)])
        .dropna(subset=[*keys, asof_col])
        .groupBy(asof_col, *keys)
        .agg(F.max("_row").alias("_row"), F.max("_asked").alias("_asked"))
    )
    if tolerance is None or tolerance > HOUR:
        candidates = with_running_aggregate(
            timeline, keys, asof_col, "match", F.max, col("_row"), wanted=col("_asked")
        )
    else:
        candidates = _asof_within_lookback(timeline, keys, asof_col, tolerance)

    is_match = col("match").isNotNull()
    if tolerance is not None:
        is_match = add_seconds(col("match")[time_col], tolerance) >= col(asof_col)
    return candidates.filter(is_match).select(*keys, asof_col, "match")


def _pack_series_rows(
    series: DataFrame, keys: Sequence[str], asof_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Select the keys, the time as ``asof_col``, and non-key columns as a sortable ``_row``."""
    value_cols = [name for name in series.columns if name not in (*keys, *order_by)]
    return series.select(
        *keys,
        col(order_by[0]).alias(asof_col),
        struct(*order_by, *value_cols).alias("_row"),
    )


def _asof_within_lookback(
    timeline: DataFrame, keys: Sequence[str], asof_col: str, reach: int
) -> DataFrame:
    """Find as-of matches for a short lookback, using overlapping slices instead of summaries."""
    running_window = (
        Window.partitionBy(SLICE_COLUMN, *keys)
        .orderBy(asof_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_overlapping_slices(timeline, asof_col, reach)
        .withColumn("match", last("_row", ignorenulls=True).over(running_window))
        .filter(
            col("_asked")
            & (col(SLICE_COLUMN) == time_bucket_index(col(asof_col), HOUR))
        )
    )


def asof_join(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    asof_col: str,
    order_by: Sequence[str],
    tolerance: int | None = None,
    *,
    shared_moments: bool = True,
) -> DataFrame:
    """Left as-of join ``df`` to ``series``, adding the ``match`` from :func:`asof_lookup` or null.

    No rows are dropped or duplicated.

    Pass ``shared_moments=False`` if few rows share a key and timestamp. With a tolerance of up to
    an hour, the rows are then matched directly within slices, using one shuffle instead of four.
    """
    if shared_moments or tolerance is None or tolerance > HOUR:
        return skew_aware_join(
            df,
            asof_lookup(df, series, keys, asof_col, order_by, tolerance),
            [*keys, asof_col],
        )
    lookup_rows = df.withColumn(SLICE_COLUMN, time_bucket_index(col(asof_col), HOUR))
    series_rows = _pack_series_rows(series, keys, asof_col, order_by).dropna(
        subset=[*keys, asof_col]
    )
    row, match = col("_row"), col("match")
    running_window = (
        Window.partitionBy(SLICE_COLUMN, *keys)
        .orderBy(asof_col, row.asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all(
            [lookup_rows, with_overlapping_slices(series_rows, asof_col, tolerance)]
        )
        .withColumn("match", last(row, ignorenulls=True).over(running_window))
        .filter(row.isNull())
        .withColumn(
            "match",
            when(add_seconds(match[order_by[0]], tolerance) >= col(asof_col), match),
        )
        .drop(SLICE_COLUMN, "_row")
    )


def compute_trailing_aggregates(
    lookups: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    asof_col: str,
    event_time_col: str,
    spans: Sequence[int],
    measures: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Aggregate the ``measures`` of ``events`` over trailing windows ending at each lookup time.

    ``spans`` gives the window lengths in seconds. The result has one row per distinct key,
    lookup time and ``span``. A window includes its start but excludes the lookup time; measures
    are null if it contains no events.

    Lookups are never joined to individual events. Time is split into buckets whose width divides
    every span, so a window consists of the tail of its first bucket, any full buckets in between,
    and the head of the lookup time's bucket. Each part is a running aggregate. Parts are never
    subtracted from one another, so no precision is lost and an outlier only affects the windows
    that contain it.
    """
    if not spans or min(spans) <= 0:
        raise ValueError(f"spans must be positive numbers of seconds, got {spans!r}")
    spans = sorted(set(spans))
    width = math.gcd(5 * MINUTE, *spans)
    agg_exprs = _aggregate_measures(measures)

    # A boundary is either a window end (the lookup time, offset 0) or a start (offset = span).
    boundaries = lookups.select(
        *keys, asof_col, explode_literals([0, *spans]).alias("_offset")
    ).select(
        *keys, add_seconds(col(asof_col), -col("_offset")).alias("_time"), "_offset"
    )
    timeline = (
        union_all(
            [
                boundaries,
                events.select(*keys, col(event_time_col).alias("_time"), *measures),
            ]
        )
        .dropna(subset=[*keys, "_time"])
        .groupBy("_time", *keys, "_offset")
        .agg(*agg_exprs)
        .withColumn("_cell", time_bucket_start(col("_time"), width))
    )

    partial_aggs = _aggregate_partial_buckets(timeline, keys, spans, measures)
    if long_spans := [span for span in spans if span > width]:
        full_bucket_aggs = _aggregate_full_buckets(
            timeline, keys, long_spans, width, measures
        )
        partial_aggs = skew_aware_join(
            partial_aggs, full_bucket_aggs, [*keys, "_cell", "_offset", "span"]
        ).withColumn("_piece", explode(array_compact(array("_piece", "_middle"))))
    window_end = add_seconds(col("_time"), col("_offset")).alias(asof_col)
    return (
        partial_aggs.select(*keys, window_end, "span", "_piece.*")
        .groupBy(asof_col, *keys, "span")
        .agg(*agg_exprs)
    )


def _aggregate_partial_buckets(
    timeline: DataFrame,
    keys: Sequence[str],
    spans: list[int],
    measures: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Aggregate the partial bucket at each window boundary into ``_piece``, per span.

    This covers the bucket's events before a window end, or at and after a window start.
    """
    # Boundaries sort before events at the same time, so a window includes events at its start.
    bucket_window = Window.partitionBy("_cell", *keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward = bucket_window.orderBy(col("_time").asc(), col("_offset").asc_nulls_last())
    backward = bucket_window.orderBy(
        col("_time").desc(), col("_offset").desc_nulls_first()
    )
    prefix_agg, suffix_agg = (
        struct(*_aggregate_measures(measures, window)) for window in (forward, backward)
    )
    is_window_end = col("_offset") == 0
    applicable_spans = when(is_window_end, lit(spans)).otherwise(array("_offset"))
    return (
        timeline.withColumn(
            "_piece", when(is_window_end, prefix_agg).otherwise(suffix_agg)
        )
        .filter(col("_offset").isNotNull())
        .select(
            *keys,
            "_time",
            "_offset",
            "_cell",
            "_piece",
            explode(applicable_spans).alias("span"),
        )
    )


def _aggregate_full_buckets(
    timeline: DataFrame,
    keys: Sequence[str],
    spans: list[int],
    width: int,
    measures: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Aggregate the full buckets between a window's two partial buckets into ``_middle``.

    Returns one row per key and span for each bucket that contains a window end.
    """
    buckets = timeline.groupBy(*keys, "_cell").agg(
        *_aggregate_measures(measures), F.min("_offset").alias("_offset")
    )
    slice_width = 8 * max(spans)
    slice_window = Window.partitionBy(SLICE_COLUMN, *keys).orderBy(
        unix_seconds("_cell")
    )
    span_aggs = [
        struct(
            lit(span).alias("span"),
            struct(
                *_aggregate_measures(
                    measures, slice_window.rangeBetween(width - span, -1)
                )
            ).alias("_middle"),
        )
        for span in spans
    ]
    return (
        with_overlapping_slices(buckets, "_cell", max(spans), slice_width)
        .withColumn("_middles", array(*span_aggs))
        .filter(
            (col("_offset") == 0)
            & (col(SLICE_COLUMN) == time_bucket_index(col("_cell"), slice_width))
        )
        .select(*keys, "_cell", "_offset", inline("_middles"))
    )


def _aggregate_measures(
    measures: Mapping[str, AggregateFunction], window: WindowSpec | None = None
) -> list[Column]:
    return [
        (agg_func(name) if window is None else agg_func(name).over(window)).alias(name)
        for name, agg_func in measures.items()
    ]
