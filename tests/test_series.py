"""Compare time-series operators with brute-force loops on rows around time bucket boundaries."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds

from marketlake.analytics.liquidity import smoothed_mid_price, time_weighted_liquidity
from marketlake.functions.times import (
    Age,
    has_reached_age,
    latest_month_with_age,
    time_bucket_start,
    utc_month,
)
from marketlake.operators.relational import repeat_rows
from marketlake.operators.series import (
    asof_join,
    with_running_aggregate,
    compute_trailing_aggregates,
    with_previous_row,
)
from tests.rows import at, collect_dicts, make_df, snapshot, snapshots, utc, values

EVENT_SCHEMA = "key string, time timestamp, id bigint"
PROBE_SCHEMA = "key string, at timestamp, probe bigint"


def make_skewed_events(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    offsets = [-300, -60.001, -60, -30, -0.001, 0, 0.001, 30, 60, 299.999, 300, 1800]
    return [
        (
            rng.choice(["busy", "busy", "busy", "quiet", f"only{seed}"]),
            at(rng.choice([0, 1, 2, 24, 25, 900]) * 3600 + rng.choice(offsets)),
            event_id,
        )
        for event_id in range(count)
    ]


@pytest.mark.parametrize("tolerance", [None, 0, 60, 3600, 7200])
def test_asof_join_matches_brute_force(spark, tolerance):
    events = make_skewed_events(1, 60) + [(None, at(0), -1), ("busy", None, -2)]
    probes = make_skewed_events(2, 300) + [(None, at(0), 300), ("busy", None, 301)]

    def find_asof_match(key, probe_time):
        if key is None or probe_time is None:
            return None
        candidates = [
            (time, n)
            for k, time, n in events
            if k == key and time and time <= probe_time
        ]
        time, match_id = max(candidates, default=(probe_time, None))
        return (
            match_id
            if tolerance is None or (probe_time - time).total_seconds() <= tolerance
            else None
        )

    joined_df = asof_join(
        make_df(PROBE_SCHEMA, probes),
        make_df(EVENT_SCHEMA, events),
        ["key"],
        "at",
        ["time", "id"],
        tolerance,
    )
    actual = values(joined_df.select("probe", "match.id"), "probe", "id")
    assert actual == [
        (probe_id, find_asof_match(key, probe_time))
        for key, probe_time, probe_id in probes
    ]


def test_running_aggregate_and_previous_row_cross_bucket_boundaries(spark):
    unique_events = sorted(
        {
            (key, time): (key, time, n) for key, time, n in make_skewed_events(3, 200)
        }.values()
    )
    totals_df = with_running_aggregate(
        make_df(EVENT_SCHEMA, unique_events), ["key"], "time", "total", F.sum, col("id")
    )
    actual = collect_dicts(
        with_previous_row(totals_df, ["key"], "time", ["id"]), "key", "time"
    )
    assert len(actual) == len(unique_events)
    for row in actual:
        preceding_ids = [
            n
            for key, time, n in unique_events
            if key == row["key"] and time < row["time"]
        ]
        assert row["total"] == sum(preceding_ids) + row["id"]
        assert (row["previous"] and row["previous"]["id"]) == (
            preceding_ids[-1] if preceding_ids else None
        )


@pytest.mark.parametrize("spans", [[60], [300, 3600, 86400], [30, 45, 1800]])
def test_trailing_aggregates_match_brute_force(spark, spans):
    events = make_skewed_events(4, 250)
    probes = make_skewed_events(5, 120)
    aggregates_df = compute_trailing_aggregates(
        make_df(PROBE_SCHEMA, probes),
        make_df(EVENT_SCHEMA, events).withColumn("top", col("id")),
        ["key"],
        "at",
        "time",
        spans,
        {"id": F.sum, "top": F.max},
    )
    expected = {}
    for key, probe_time, _ in probes:
        for span in spans:
            window_start = probe_time - timedelta(seconds=span)
            ids = [
                n
                for k, time, n in events
                if k == key and window_start <= time < probe_time
            ]
            expected[key, probe_time, span] = (
                (sum(ids), max(ids)) if ids else (None, None)
            )
    actual = values(aggregates_df, "key", "at", "span", "id", "top")
    assert actual == [(*key, *expected[key]) for key in sorted(expected)]


def test_extreme_value_affects_only_windows_containing_it(spark):
    events = [("m", at(0), math.inf), ("m", at(5), 1e300), ("m", at(20), 0.25)]
    aggregates_df = compute_trailing_aggregates(
        make_df(PROBE_SCHEMA, [("m", at(70), 0)]),
        make_df("key string, time timestamp, dollars double", events),
        ["key"],
        "at",
        "time",
        [60, 3600],
        {"dollars": F.sum},
    )
    assert values(aggregates_df, "span", "dollars") == [(60, 0.25), (3600, math.inf)]


@pytest.mark.parametrize("half_life", [1, 60, 7200])
def test_smoothed_mid_price_matches_ewma_recurrence(spark, half_life):
    rng = random.Random(6)
    rows, expected, seconds = [], [], 0.0
    for event_id in range(600):
        gap = rng.choice([0.001, 1, 20, 45, 45, 300] * 10 + [86400 * 40])
        seconds = seconds + gap
        mid = rng.uniform(0.01, 0.99)
        decay = 0.5 ** (gap / half_life)
        expected.append(decay * expected[-1] + (1 - decay) * mid if expected else mid)
        rows.append(snapshot(at(round(seconds, 3)), mid_price=mid, event_id=event_id))
    superseded_row = rows[5] | {"mid_price": 0.999, "event_id": -1}
    non_yes_row = rows[6] | {"mid_price": 0.999, "event_id": 9999, "is_yes": False}

    smoothed_df = smoothed_mid_price(
        snapshots(*rows, superseded_row, non_yes_row), half_life
    )
    actual = collect_dicts(smoothed_df, "timestamp")
    assert [row["smoothed_mid"] for row in actual] == pytest.approx(expected, rel=1e-11)


def test_snapshot_duration_is_capped_and_split_at_hour_boundaries(spark):
    snapshots_df = snapshots(
        snapshot(at(-20), spread_bps=100.0),
        snapshot(at(10), spread_bps=999.0, event_id=1),
        snapshot(at(10), spread_bps=800.0, event_id=2),
        snapshot(at(7140), spread_bps=50.0),
    )
    actual = values(
        time_weighted_liquidity(snapshots_df),
        "hour_start",
        "covered_ms",
        "mean_spread_bps",
    )
    assert actual == [
        (at(-3600), 20_000, 100),
        (at(0), 70_000, 700),
        (at(3600), 60_000, 50),
    ]


def test_time_buckets_and_months_use_utc_including_before_1970(spark):
    df = make_df(
        "time timestamp",
        [(utc("1969-12-31 23:59:59.5"),), (utc("2024-12-31 23:59:59"),)],
    )
    time_col = col("time")
    bucketed_df = df.select(
        utc_month(time_col).alias("month"),
        time_bucket_start(time_col, 3600).alias("hour"),
    )
    assert values(bucketed_df, "month", "hour") == [
        (196912, utc("1969-12-31 23:00")),
        (202412, utc("2024-12-31 23:00")),
    ]


@pytest.mark.parametrize("age", [Age(days=3), Age(months=6), Age(months=12)])
def test_latest_month_with_age_matches_latest_expired_row(spark, age):
    hours_df = spark.range(24 * 800).select(
        timestamp_seconds((469_000 + col("id")) * 3600)
    )
    time_col = col("time")
    for as_of in map(
        utc, ["2025-02-28 23:59:59", "2025-03-01", "2024-08-31 12:00", "2025-01-02"]
    ):
        expired_df = hours_df.toDF("time").filter(has_reached_age(time_col, age, as_of))
        assert expired_df.agg(F.max(utc_month(time_col))).first()[
            0
        ] == latest_month_with_age(age, as_of)


def test_repeat_rows_handles_counts_larger_than_block_size(spark):
    df = make_df(
        "key string, copies bigint",
        [("no", 0), ("owed", -2), ("one", 1), ("lots", 9000)],
    )
    counts_df = repeat_rows(df, "copies").groupBy("key").count()
    assert dict(counts_df.collect()) == {"one": 1, "lots": 9000}
