"""DuckDB SQL for the results of :mod:`marketlake.queries.trading`."""

from marketlake.queries.dataset_sql import (
    HISTORY_TRADES,
    LATEST_VERSIONS,
    floor_timestamp,
    utc_day,
    utc_month,
)

VWAP = "sum(canonical_price * size) FILTER (size > 0) / sum(size) FILTER (size > 0)"
BUY_DOLLARS = "coalesce(sum(dollar_volume) FILTER (trade_sign = 1), 0)"
SELL_DOLLARS = "coalesce(sum(dollar_volume) FILTER (trade_sign = -1), 0)"
CLOSE = "last(canonical_price ORDER BY timestamp, canonical_price)"

PRICE_BARS = f"""
    SELECT condition_id, bar_start,
           first(canonical_price ORDER BY timestamp, canonical_price) AS open_price,
           max(canonical_price) AS high_price, min(canonical_price) AS low_price,
           {CLOSE} AS close_price, {VWAP} AS vwap, count(*) AS trade_count,
           {BUY_DOLLARS} AS buy_dollars, {SELL_DOLLARS} AS sell_dollars,
           (sum(sum(trade_sign)) OVER (PARTITION BY condition_id ORDER BY bar_start))::BIGINT
               AS running_net_sign
    FROM (SELECT *, {floor_timestamp("timestamp", 3_600_000_000)} AS bar_start FROM ({HISTORY_TRADES}))
    GROUP BY condition_id, bar_start
"""

DAILY_PRICE_SERIES = f"""
    WITH traded AS (
        SELECT condition_id, {utc_day("timestamp")} AS trade_day, count(*) AS n,
               {CLOSE} AS close_price
        FROM ({HISTORY_TRADES}) GROUP BY ALL
    ), calendar AS (
        SELECT condition_id,
               min(trade_day) + unnest(range(max(trade_day) - min(trade_day) + 1))::INTEGER
                   AS price_day
        FROM traded GROUP BY condition_id
    ), filled AS (
        SELECT c.condition_id, price_day, if(trade_day = price_day, n, 0) AS trade_count,
               close_price, (price_day - trade_day)::INTEGER AS stale_days,
               close_price - lag(close_price) OVER (PARTITION BY c.condition_id ORDER BY price_day)
                   AS price_change
        FROM calendar c
        ASOF JOIN traded t ON t.condition_id = c.condition_id AND trade_day <= price_day
    )
    SELECT *, sqrt(sum(price_change * price_change) OVER (
               PARTITION BY condition_id ORDER BY price_day ROWS 6 PRECEDING)) AS volatility_7d
    FROM filled
"""

PRICE_BEFORE_RESOLUTION = f"""
    WITH prices AS (
        SELECT condition_id, timestamp, max(canonical_price) AS price
        FROM ({HISTORY_TRADES}) GROUP BY ALL
    ), moments AS (
        SELECT *, resolution_time - to_hours(hours_before) AS early
        FROM (SELECT *, unnest([1, 24, 168]) AS hours_before FROM ({LATEST_VERSIONS}))
        WHERE resolution_time IS NOT NULL
    )
    SELECT m.condition_id, hours_before, category, resolution_time, e.price AS early_price,
           e.timestamp AS early_trade_at, f.price AS final_price, abs(f.price - e.price) AS abs_move
    FROM moments m
    ASOF LEFT JOIN prices e ON e.condition_id = m.condition_id AND e.timestamp <= early
    ASOF LEFT JOIN prices f ON f.condition_id = m.condition_id AND f.timestamp <= resolution_time
"""

FIT_PRICE_IMPACT = f"""
    WITH closes AS (
        SELECT condition_id, floor(epoch_ms(timestamp) / 60000) AS slot, sum(trade_sign) AS x,
               {CLOSE} AS close_price
        FROM ({HISTORY_TRADES}) GROUP BY ALL
    ), points AS (
        SELECT a.condition_id, a.x::DOUBLE AS x, a.close_price - b.close_price AS y
        FROM closes a JOIN closes b ON a.condition_id = b.condition_id AND a.slot = b.slot + 1
    ), lines AS (
        SELECT condition_id, count(*) AS point_count, regr_slope(y, x) AS slope,
               regr_intercept(y, x) AS intercept
        FROM points GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT x) >= 2
    )
    SELECT lines.*, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
    FROM lines JOIN points USING (condition_id) GROUP BY ALL
"""

CATEGORY_VOLUME_ROLLUP = f"""
    SELECT ['category_month', 'category', 'month', 'total'][grouping(category, yyyymm) + 1]
               AS grain,
           category, yyyymm, count(*) AS trade_count, count(DISTINCT condition_id) AS market_count,
           sum(dollar_volume) AS dollar_volume, {BUY_DOLLARS} AS buy_dollars
    FROM (
        SELECT t.*, coalesce(category, 'unknown') AS category, {utc_month("timestamp")} AS yyyymm
        FROM ({HISTORY_TRADES}) t LEFT JOIN ({LATEST_VERSIONS}) USING (condition_id)
    )
    GROUP BY CUBE (category, yyyymm) HAVING count(*) > 0
"""

VOLUME_BY_CATEGORY_AS_OF = f"""
    WITH versions AS (
        SELECT condition_id, updated_at, arg_max(category, version_id) AS category
        FROM market_versions GROUP BY ALL
    )
    SELECT {utc_month("timestamp")} AS yyyymm, coalesce(v.category, 'unknown') AS category_then,
           coalesce(n.category, 'unknown') AS category_now, count(*) AS trade_count,
           count(DISTINCT t.condition_id) AS market_count, sum(dollar_volume) AS dollar_volume
    FROM ({HISTORY_TRADES}) t
    ASOF LEFT JOIN versions v ON v.condition_id = t.condition_id AND v.updated_at <= t.timestamp
    LEFT JOIN ({LATEST_VERSIONS}) n ON n.condition_id = t.condition_id
    GROUP BY ALL
"""

TOP_MARKETS_DAILY = f"""
    WITH daily AS (
        SELECT {utc_day("timestamp")} AS trade_day, condition_id,
               sum(dollar_volume) AS dollar_volume, count(*) AS trade_count
        FROM ({HISTORY_TRADES}) GROUP BY ALL
    ), ranked AS (
        SELECT *, sum(dollar_volume) OVER (PARTITION BY trade_day) AS total,
               row_number() OVER (
                   PARTITION BY trade_day ORDER BY round(dollar_volume, 6) DESC, condition_id) AS n
        FROM daily
    )
    SELECT trade_day, n::INTEGER AS day_rank, condition_id, question, dollar_volume, trade_count,
           if(total > 0, dollar_volume / total, NULL) AS day_share
    FROM ranked LEFT JOIN ({LATEST_VERSIONS}) USING (condition_id)
    WHERE n <= 10
"""

TRANSACTION_SWEEPS = f"""
    SELECT condition_id, transaction_hash, asset_id, side, count(*) AS fill_count,
           count(DISTINCT price) AS price_levels, min(canonical_price) AS low_price,
           max(canonical_price) AS high_price, sum(size) AS size,
           sum(dollar_volume) AS dollar_volume, min(timestamp) AS first_at, {VWAP} AS vwap
    FROM ({HISTORY_TRADES})
    GROUP BY ALL HAVING count(DISTINCT price) >= 2
"""
