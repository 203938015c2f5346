"""Test the sketch-based approximate queries against exact results from DuckDB."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from marketlake.queries import estimates
from marketlake.queries.dataset_sql import (
    HISTORY_TRADES,
    floor_timestamp,
    utc_day,
    utc_month,
)
from tests.compare import connect_duckdb


@pytest.fixture(params=["large", "odd"])
def tables(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def compute_exact_groups(data_dir: str, sql: str) -> dict:
    groups = defaultdict(list)
    for key, value in connect_duckdb(data_dir).sql(sql).fetchall():
        groups[key].append(value)
    return groups


def assert_is_quantile(estimate: float, quantile: float, values: list) -> None:
    assert np.mean(np.array(values) < estimate) <= quantile + 0.005
    assert np.mean(np.array(values) <= estimate) >= quantile - 0.005


def test_trade_size_quantiles(spark, tables):
    sizes_by_month = compute_exact_groups(
        tables,
        f"""SELECT unnest([0, {utc_month("timestamp")}]), dollar_volume
            FROM ({HISTORY_TRADES}) WHERE dollar_volume > 0""",
    )
    actual = estimates.approx_trade_size_quantiles(spark, tables).collect()
    assert sorted(row.yyyymm for row in actual) == sorted(sizes_by_month)
    for row in actual:
        sizes = sizes_by_month[row.yyyymm]
        assert (row.trade_count, row.max_dollars) == (len(sizes), max(sizes))
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert_is_quantile(estimate, quantile, sizes)


def test_distinct_activity(spark, tables):
    pairs_by_day = compute_exact_groups(
        tables,
        f"SELECT {utc_day('timestamp')}, [transaction_hash, condition_id] FROM ({HISTORY_TRADES})",
    )
    actual = estimates.approx_distinct_activity(spark, tables).collect()
    assert sorted(row.trade_day for row in actual) == sorted(pairs_by_day)
    for row in actual:
        daily_pairs = pairs_by_day[row.trade_day]
        trailing_30d_pairs = [
            pair
            for days_ago in range(30)
            for pair in pairs_by_day[row.trade_day - timedelta(days_ago)]
        ]
        assert row.trade_count == len(daily_pairs)
        for index, name in enumerate(["transactions", "markets"]):
            for estimate, pairs in [
                (row[name], daily_pairs),
                (row[f"{name}_30d"], trailing_30d_pairs),
            ]:
                exact = len({pair[index] for pair in pairs})
                assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_feed_lag(spark, tables):
    lags = compute_exact_groups(
        tables,
        f"""SELECT feed || {utc_day("received_at")},
                   epoch_ms({floor_timestamp("received_at", 1000)}) - sent
            FROM (SELECT 'trades' AS feed, received_at, epoch_ms({floor_timestamp("ts", 1000)}) AS sent
                  FROM live_trades WHERE ts IS NOT NULL
                  UNION ALL SELECT 'books', received_at, try_cast(ts_ms AS BIGINT)
                  FROM live_books WHERE regexp_full_match(ts_ms, '[0-9]{{1,14}}'))""",
    )
    rows = estimates.approx_feed_lag(spark, tables).collect()
    actual = {f"{row.feed}{row.received_day}": row for row in rows}
    assert actual.keys() == lags.keys()
    for key, row in actual.items():
        exact = lags[key]
        late_count = sum(lag > 60_000 for lag in exact)
        assert (row.event_count, row.late_events, row.max_lag_ms) == (
            len(exact),
            late_count,
            max(exact),
        )
        assert_is_quantile(row.p50_lag_ms, 0.5, exact)
        assert_is_quantile(row.p99_lag_ms, 0.99, exact)


def test_heavy_markets_finds_all_heavy_hitters_within_error_bound(spark, data_dir):
    counts_sql = "SELECT condition_id, count(*) FROM live_trades WHERE condition_id NOT NULL GROUP BY 1"
    exact = dict(connect_duckdb(data_dir).sql(counts_sql).fetchall())
    total = sum(exact.values())
    actual = {
        row[0]: row[1]
        for row in estimates.approx_heavy_markets(spark, data_dir).collect()
    }
    assert {
        market for market, count in exact.items() if count >= total / 100
    } <= actual.keys()
    assert all(
        0 <= exact[market] - count <= total / 800 for market, count in actual.items()
    )
