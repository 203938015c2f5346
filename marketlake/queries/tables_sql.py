"""DuckDB SQL for the results of :mod:`marketlake.queries.tables`."""

from marketlake.queries.books_sql import VALIDATED_LINES
from marketlake.queries.dataset_sql import (
    HISTORY_TRADES,
    LISTED_MARKETS,
    LIVE_TRADES,
    SNAPSHOT_COLUMNS,
    SNAPSHOTS,
    TRADE_COLUMNS,
    validate_events,
    utc_month,
    with_tokens_on_arrival,
)

CREATE_TABLES = """
    SELECT 'markets' AS object_name, 'table' AS kind, false AS monthly, count(*) AS row_count
    FROM market_versions
    UNION ALL SELECT 'markets_latest', 'view', false, count(DISTINCT condition_id)
              FROM market_versions
    UNION ALL SELECT unnest(['trades', 'orderbook_snapshots']), 'table', true, 0
"""

SINK_MARKETS = "SELECT * FROM market_versions"

SINK_TRADES = f"SELECT {TRADE_COLUMNS}, {utc_month('timestamp')} AS yyyymm FROM ({HISTORY_TRADES})"

SINK_SNAPSHOTS = f"SELECT *, {utc_month('timestamp')} AS yyyymm FROM ({SNAPSHOTS})"

RELOAD_TABLE = LIVE_TRADES

TABLE_ROW_COUNTS = f"""
    SELECT 'markets' AS table_name, count(*) AS row_count FROM ({LISTED_MARKETS})
    UNION ALL SELECT 'trades', count(*) FROM ({HISTORY_TRADES})
    UNION ALL SELECT 'orderbook_snapshots', count(*) FROM ({SNAPSHOTS})
"""

IMPORT_BOOK_LINES = f"""
    SELECT line_id, {SNAPSHOT_COLUMNS} FROM ({VALIDATED_LINES})
    WHERE verdict = 'ok' AND NOT file_failed
"""

QUARANTINE_TRADES = """
    SELECT * FROM (
        SELECT *,
            CASE WHEN (nonusdc_side IN ('token1', 'token2')) IS NOT true THEN 'bad_label'
                 WHEN (taker_direction IN ('BUY', 'SELL')) IS NOT true THEN 'bad_side'
                 WHEN (price > 0 AND price < 1) IS NOT true THEN 'bad_price'
                 WHEN NOT EXISTS (FROM raw_markets WHERE id = market_id) THEN 'unknown_market'
                 WHEN NOT EXISTS (
                     FROM raw_markets WHERE id = market_id AND condition_id <> ''
                      AND if(nonusdc_side = 'token1', token1, token2) <> '')
                     THEN 'incomplete_market'
                 WHEN ts IS NULL OR usd_amount IS NULL OR token_amount IS NULL
                   OR coalesce(transaction_hash, '') = '' THEN 'missing_value' END AS reject_reason
        FROM raw_trades
    ) WHERE reject_reason IS NOT NULL
"""

CHECK_TRADE_INVARIANTS = f"""
    WITH flagged AS (
        SELECT *, NOT (canonical_price > 0 AND canonical_price < 1) AS p,
               trade_sign NOT IN (-1, 1) AS s, dollar_volume <= 0 OR isnan(dollar_volume) AS v
        FROM (SELECT 'history' AS source, {TRADE_COLUMNS} FROM ({HISTORY_TRADES})
              UNION ALL SELECT 'live', {TRADE_COLUMNS} FROM ({LIVE_TRADES}))
    )
    SELECT source, condition_id, count(*) AS trade_count, count(*) FILTER (p) AS bad_price,
           count(*) FILTER (s) AS bad_sign, count(*) FILTER (v) AS bad_volume,
           count(*) FILTER (p OR s OR v) AS bad_trades
    FROM flagged GROUP BY ALL
"""

_FILL_KEY = "condition_id, asset_id, side, price, size, transaction_hash"


def find_missing_fills(live_trades_sql: str) -> str:
    return f"""
        WITH live AS ({live_trades_sql}), spans AS (
            SELECT condition_id, date_trunc('second', min(timestamp)) AS since,
                   max(timestamp) AS till
            FROM live GROUP BY ALL
        ), candidates AS (
            SELECT *, count(*) OVER (PARTITION BY {_FILL_KEY}) AS wanted,
                   row_number() OVER (
                       PARTITION BY {_FILL_KEY} ORDER BY timestamp, dollar_volume, is_yes)
                       AS n
            FROM ({HISTORY_TRADES}) JOIN spans USING (condition_id)
            WHERE timestamp BETWEEN since AND till
        )
        SELECT {TRADE_COLUMNS}
        FROM candidates
        LEFT JOIN (SELECT {_FILL_KEY}, count(*) AS present FROM live GROUP BY ALL) USING ({_FILL_KEY})
        WHERE n <= wanted - coalesce(present, 0)
    """


BACKFILL_TRADE_GAPS = find_missing_fills(LIVE_TRADES)

EVENTS_VALIDATED_ON_ARRIVAL = validate_events(
    with_tokens_on_arrival("live_trades", "condition_id")
)

REPAIR_FLIPPED_TRADES = f"""
    SELECT event_id, t.condition_id, t.asset_id, t.timestamp, t.is_yes, t.canonical_price,
           t.trade_sign, s.canonical_price AS old_canonical_price, s.trade_sign AS old_trade_sign
    FROM ({LIVE_TRADES}) t JOIN ({EVENTS_VALIDATED_ON_ARRIVAL}) s USING (event_id)
    WHERE s.reject_reason IS NULL AND s.is_yes <> t.is_yes
"""
