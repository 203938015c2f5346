"""DuckDB SQL for the results of :mod:`marketlake.queries.upkeep`."""

from marketlake.queries.dataset_sql import (
    HISTORY_TRADES,
    LIVE_TRADES,
    LATEST_VERSIONS,
    SNAPSHOTS,
    TRADE_COLUMNS,
    utc_month,
)
from marketlake.queries.tables_sql import IMPORT_BOOK_LINES


def aged(interval: str) -> str:
    return f"""(date_trunc('second', make_timestamp(epoch_us(timestamp))) + INTERVAL {interval}
                <= TIMESTAMP '2025-02-28 12:00:00')"""


TIER = f"if({aged('3 DAY')}, 'cold', 'hot')"
TRADE_TIER = f"if({aged('1 YEAR')}, 'archive', {TIER})"

COMPACT_MARKETS = LATEST_VERSIONS

SPLIT_HOT_COLD = f"""
    SELECT table_name, {TIER} AS tier, {utc_month("timestamp")} AS yyyymm, count(*) AS row_count,
           min(timestamp) AS first_at, max(timestamp) AS last_at
    FROM (SELECT 'trades' AS table_name, timestamp FROM ({HISTORY_TRADES})
          UNION ALL SELECT 'orderbook_snapshots', timestamp FROM ({SNAPSHOTS}))
    GROUP BY ALL
"""

EXPIRE_TRADES = (
    f"SELECT {TRADE_COLUMNS} FROM ({HISTORY_TRADES}) WHERE NOT {aged('1 YEAR')}"
)

EXPIRE_SNAPSHOTS = f"SELECT * FROM ({SNAPSHOTS}) WHERE NOT {aged('6 MONTH')}"

ARCHIVE_TRADES = f"""
    SELECT {TRADE_COLUMNS}, {utc_month("timestamp")} AS yyyymm
    FROM ({HISTORY_TRADES}) WHERE {aged("1 YEAR")}
"""

RUN_RETENTION = f"""
    WITH fates AS (
        SELECT 'trades' AS table_name, {TRADE_TIER} AS place, timestamp FROM ({HISTORY_TRADES})
        UNION ALL
        SELECT 'orderbook_snapshots', if({aged("6 MONTH")}, 'deleted', {TIER}), timestamp
        FROM ({SNAPSHOTS})
        UNION ALL
        SELECT 'markets',
               if(version_id IN (SELECT version_id FROM ({LATEST_VERSIONS})), 'kept', 'deleted'),
               updated_at
        FROM market_versions
    ), places AS (
        SELECT 'trades' AS table_name, unnest(['hot', 'cold', 'archive']) AS place
        UNION ALL SELECT 'orderbook_snapshots', unnest(['hot', 'cold', 'deleted'])
        UNION ALL SELECT 'markets', unnest(['kept', 'deleted'])
    )
    SELECT table_name, place, count(timestamp) AS row_count, min(timestamp) AS oldest,
           max(timestamp) AS newest
    FROM places LEFT JOIN fates USING (table_name, place) GROUP BY ALL
"""

READ_TRADES_ACROSS_TIERS = f"""
    SELECT condition_id, {TRADE_TIER} AS place, count(*) AS trade_count,
           sum(dollar_volume) AS dollar_volume, sum(trade_sign)::BIGINT AS net_sign,
           min(timestamp) AS first_at, max(timestamp) AS last_at
    FROM ({HISTORY_TRADES})
    WHERE timestamp >= TIMESTAMPTZ '2024-02-15 00:00:00+00'
      AND timestamp < TIMESTAMPTZ '2025-02-27 00:00:00+00'
    GROUP BY ALL
"""

_LOADED_FACTS = f"""
    SELECT 'trades' AS table_name, condition_id, timestamp, {aged("1 YEAR")} AS has_expired
    FROM ({HISTORY_TRADES})
    UNION ALL
    SELECT 'orderbook_snapshots', condition_id, timestamp, {aged("6 MONTH")}
    FROM ({IMPORT_BOOK_LINES})
"""

SERVE_WHOLE_TABLES = f"""
    WITH shown AS (
        SELECT unnest(if(has_expired, ['loaded'], ['loaded', 'aged', 'appended'])) AS stage,
               table_name, condition_id, timestamp
        FROM ({_LOADED_FACTS})
        UNION ALL SELECT 'appended', 'trades', condition_id, timestamp FROM ({LIVE_TRADES})
        UNION ALL
        SELECT 'appended', 'orderbook_snapshots', condition_id, timestamp FROM ({SNAPSHOTS})
    ), asked AS (
        SELECT stage, unnest(['trades', 'orderbook_snapshots']) AS table_name
        FROM (SELECT unnest(['created', 'loaded', 'aged', 'appended']) AS stage)
    )
    SELECT stage, table_name, count(timestamp) AS row_count,
           count(DISTINCT condition_id) AS market_count, min(timestamp) AS first_at,
           max(timestamp) AS last_at
    FROM asked LEFT JOIN shown USING (stage, table_name) GROUP BY ALL
"""
