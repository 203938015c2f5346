"""DuckDB SQL for the results of :mod:`marketlake.queries.liquidity`."""

from marketlake.queries.dataset_sql import (
    BOOK_SAMPLES,
    VALIDATED_BOOKS,
    SNAPSHOTS,
    TOKEN_INDEX,
    floor_timestamp,
    utc_day,
)

_ACCEPTED_BOOKS = f"SELECT * FROM ({VALIDATED_BOOKS}) WHERE reject_reason IS NULL"

BOOK_DEPTH_BANDS = f"""
    WITH banded AS (
        SELECT *, [l FOR l IN bids IF l.price >= mid_price * (1 - band_pct / 100)] AS near_bids,
               [l FOR l IN asks IF l.price <= mid_price * (1 + band_pct / 100)] AS near_asks
        FROM (SELECT *, unnest([1, 2, 5, 10]) AS band_pct FROM ({_ACCEPTED_BOOKS}))
    ), summed AS (
        SELECT event_id, band_pct, condition_id, is_yes, mid_price,
               coalesce(list_sum([l.price * l.size FOR l IN near_bids]), 0) AS depth_bid,
               coalesce(list_sum([l.price * l.size FOR l IN near_asks]), 0) AS depth_ask,
               len(near_bids) AS bids_in_band, len(near_asks) AS asks_in_band
        FROM banded
    )
    SELECT *, if(depth_bid + depth_ask > 0, depth_bid / (depth_bid + depth_ask), 0.5) AS imbalance
    FROM summed
"""

BOOK_FILL_COST = f"""
    WITH books AS ({_ACCEPTED_BOOKS}), levels AS (
        SELECT event_id, 'BUY' AS side, unnest(asks, recursive := true) FROM books
        UNION ALL SELECT event_id, 'SELL', unnest(bids, recursive := true) FROM books
    ), ladder AS (
        SELECT *, coalesce(sum(greatest(size, 0)) OVER (
                   PARTITION BY event_id, side ORDER BY if(side = 'BUY', price, -price)
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
        FROM levels
    ), takes AS (
        SELECT *, greatest(0, least(size, quantity - ahead)) AS taken
        FROM (SELECT *, unnest([100, 5000]) AS quantity FROM ladder)
    )
    SELECT event_id, side, quantity, condition_id, is_yes, mid_price, sum(taken) AS filled,
           sum(taken * price) / nullif(sum(taken), 0) AS average_price
    FROM takes JOIN books USING (event_id)
    GROUP BY ALL
"""

BOOK_CADENCE = f"""
    WITH gaps AS (
        SELECT *, epoch_ms(timestamp) - lag(epoch_ms(timestamp))
                      OVER (PARTITION BY condition_id, asset_id ORDER BY timestamp) AS gap
        FROM (SELECT DISTINCT condition_id, asset_id, timestamp FROM ({SNAPSHOTS}))
    )
    SELECT condition_id, asset_id, {utc_day("timestamp")} AS book_day, count(*) AS book_times,
           count(gap) AS gap_count, count(*) FILTER (gap > 30000) AS long_gaps,
           max(gap) AS max_gap_ms, median(gap::DOUBLE) AS median_gap_ms
    FROM gaps GROUP BY ALL
"""

TIME_WEIGHTED_LIQUIDITY = f"""
    WITH books AS (
        SELECT *, epoch_ms(timestamp) AS since FROM ({SNAPSHOTS})
        QUALIFY event_id = max(event_id) OVER (PARTITION BY condition_id, asset_id, timestamp)
    ), spans AS (
        SELECT *, epoch_ms({floor_timestamp("timestamp", 3_600_000_000)}) AS own_hour,
               least(since + 60000,
                     lead(since) OVER (PARTITION BY condition_id, asset_id ORDER BY since)) AS till
        FROM books
    ), pieces AS (
        SELECT *, least(till, hour_ms + 3600000) - greatest(since, hour_ms) AS ms
        FROM (SELECT *, unnest([own_hour, own_hour + 3600000]) AS hour_ms FROM spans)
    )
    SELECT condition_id, asset_id, make_timestamptz(hour_ms * 1000) AS hour_start,
           sum(ms)::BIGINT AS covered_ms, sum(spread_bps * ms) / sum(ms) AS mean_spread_bps,
           sum((depth_bid_5pct + depth_ask_5pct) * ms) / sum(ms) AS mean_depth,
           sum(imbalance * ms) / sum(ms) AS mean_imbalance
    FROM pieces WHERE ms > 0 GROUP BY ALL
"""

YES_NO_PARITY = f"""
    WITH samples AS (SELECT * FROM ({BOOK_SAMPLES}) JOIN ({TOKEN_INDEX}) USING (condition_id))
    SELECT condition_id, window_start, y.mid_price AS yes_mid, n.mid_price AS no_mid,
           y.mid_price + n.mid_price AS mid_sum, y.best_bid + n.best_bid AS bid_sum,
           y.best_ask + n.best_ask AS ask_sum,
           CASE WHEN ask_sum < 0.999999 THEN 'cheap' WHEN bid_sum > 1.000001 THEN 'dear'
                ELSE 'fair' END AS parity,
           abs(epoch_ms(y.timestamp) - epoch_ms(n.timestamp)) AS apart_ms
    FROM samples y JOIN samples n USING (condition_id, window_start)
    WHERE y.asset_id = y.yes_token AND n.asset_id = n.no_token
"""

SMOOTHED_MID_PRICE = f"""
    WITH RECURSIVE quotes AS MATERIALIZED (
        SELECT condition_id, timestamp, arg_max(mid_price, event_id) AS mid_price,
               row_number() OVER (PARTITION BY condition_id ORDER BY timestamp) AS n
        FROM ({SNAPSHOTS}) WHERE is_yes GROUP BY condition_id, timestamp
    ), smoothed AS (
        SELECT *, mid_price AS smoothed_mid FROM quotes WHERE n = 1
        UNION ALL
        SELECT q.*, q.mid_price + (s.smoothed_mid - q.mid_price)
                    * pow(0.5, (epoch_ms(q.timestamp) - epoch_ms(s.timestamp)) / 60000)
        FROM smoothed s JOIN quotes q ON q.condition_id = s.condition_id AND q.n = s.n + 1
    )
    SELECT condition_id, timestamp, mid_price, smoothed_mid FROM smoothed
"""

BOOK_LEVEL_FLOW = f"""
    WITH books AS (
        FROM ({_ACCEPTED_BOOKS})
        QUALIFY event_id = max(event_id) OVER (PARTITION BY condition_id, asset_id, timestamp)
    ), steps AS (
        SELECT event_id, condition_id, asset_id, timestamp,
               lag(event_id) OVER token AS previous_event_id,
               epoch_ms(timestamp) - lag(epoch_ms(timestamp)) OVER token AS gap_ms
        FROM books WINDOW token AS (PARTITION BY condition_id, asset_id ORDER BY timestamp)
        QUALIFY previous_event_id IS NOT NULL
    ), levels AS (
        SELECT event_id AS book, true AS is_bid, unnest(bids) AS level FROM books
        UNION ALL SELECT event_id, false, unnest(asks) FROM books
    ), changes AS (
        SELECT event_id, is_bid, sum(if(book = event_id, 1, -1) * greatest(level.size, 0)) AS net
        FROM (SELECT event_id, unnest([event_id, previous_event_id]) AS book FROM steps)
        JOIN levels USING (book) GROUP BY event_id, is_bid, level.price
    )
    SELECT steps.*, sum(greatest(net, 0)) FILTER (is_bid) AS bid_added,
           sum(greatest(-net, 0)) FILTER (is_bid) AS bid_removed,
           sum(greatest(net, 0)) FILTER (NOT is_bid) AS ask_added,
           sum(greatest(-net, 0)) FILTER (NOT is_bid) AS ask_removed
    FROM steps JOIN changes USING (event_id) GROUP BY ALL
"""
