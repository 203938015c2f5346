"""DuckDB SQL for the results of :mod:`marketlake.queries.epochs`."""

from marketlake.queries.dataset_sql import (
    HISTORY_TRADES,
    LIVE_TRADES,
    METRIC_COLUMNS,
    SNAPSHOTS,
)
from marketlake.queries.trading_sql import BUY_DOLLARS, CLOSE, SELL_DOLLARS

_DEDUPLICATED_SNAPSHOTS = f"""
    SELECT * FROM ({SNAPSHOTS})
    QUALIFY event_id = max(event_id) OVER (PARTITION BY condition_id, is_yes, timestamp)
"""

ASOF_JOIN_BOOKS = f"""
    SELECT epoch_id, e.is_yes, e.condition_id, epoch_start, event_id AS book_event_id,
           timestamp AS snapshot_at,
           (epoch_us(epoch_start) - epoch_us(timestamp)) // 1000 AS age_ms, {METRIC_COLUMNS}
    FROM (SELECT *, unnest([true, false]) AS is_yes FROM market_epochs) e
    ASOF LEFT JOIN ({_DEDUPLICATED_SNAPSHOTS}) s
      ON s.condition_id = e.condition_id AND s.is_yes = e.is_yes AND s.timestamp <= e.epoch_start
"""

EPOCH_TRADE_FLOW = f"""
    SELECT epoch_id, lookback_s, e.condition_id, epoch_start, count(trade_sign) AS trade_count,
           coalesce(sum(trade_sign), 0)::BIGINT AS net_sign, {BUY_DOLLARS} AS buy_dollars,
           {SELL_DOLLARS} AS sell_dollars, {CLOSE} AS last_price
    FROM (SELECT *, unnest([300, 3600, 86400]) AS lookback_s FROM market_epochs) e
    LEFT JOIN ({HISTORY_TRADES}) t
      ON t.condition_id = e.condition_id AND timestamp < epoch_start
     AND timestamp >= epoch_start - to_seconds(lookback_s)
    GROUP BY ALL
"""

EPOCH_FEATURES = f"""
    WITH quotes AS (
        SELECT * FROM ({_DEDUPLICATED_SNAPSHOTS}) WHERE is_yes
    ), versions AS (
        SELECT condition_id, updated_at, arg_max(category, version_id) AS category
        FROM market_versions GROUP BY ALL
    ), flows AS (
        SELECT e.*, epoch_start + INTERVAL 60 SECOND AS epoch_end,
               count(trade_sign) AS trade_count, coalesce(sum(trade_sign), 0)::BIGINT AS net_sign
        FROM market_epochs e LEFT JOIN ({LIVE_TRADES}) t
          ON t.condition_id = e.condition_id AND timestamp < epoch_start
         AND timestamp >= epoch_start - INTERVAL 60 SECOND
        GROUP BY ALL
    )
    SELECT epoch_id, e.condition_id, epoch_start, q.mid_price, q.spread_bps, q.imbalance,
           trade_count, net_sign, coalesce(category, 'unknown') AS category,
           if(n.timestamp > epoch_start, n.mid_price, NULL) AS next_mid
    FROM flows e
    ASOF JOIN quotes q ON q.condition_id = e.condition_id AND q.timestamp <= epoch_start
    ASOF JOIN quotes n ON n.condition_id = e.condition_id AND n.timestamp <= epoch_end
    ASOF LEFT JOIN versions v ON v.condition_id = e.condition_id AND updated_at <= epoch_start
    WHERE q.timestamp >= epoch_start - INTERVAL 60 SECOND
"""

TRADE_MARKOUTS = f"""
    WITH trades AS (
        SELECT *, timestamp + to_seconds(horizon_s) AS deadline
        FROM (SELECT *, unnest([30, 300]) AS horizon_s FROM ({LIVE_TRADES}))
    )
    SELECT t.event_id, horizon_s, t.condition_id, canonical_price, trade_sign,
           if(q.timestamp > t.timestamp, mid_price, NULL) AS later_mid,
           trade_sign * (later_mid - canonical_price) AS markout, markout * size AS markout_dollars
    FROM trades t
    ASOF LEFT JOIN (SELECT * FROM ({_DEDUPLICATED_SNAPSHOTS}) WHERE is_yes) q
      ON q.condition_id = t.condition_id AND q.timestamp <= deadline
"""
