"""DuckDB SQL for the results of :mod:`marketlake.queries.streams`."""

from marketlake.queries.dataset_sql import (
    BOOK_SAMPLES,
    LISTED_MARKETS,
    LIVE_TRADES,
    SNAPSHOTS,
    floor_timestamp,
    validate_books,
    with_tokens_on_arrival,
)
from marketlake.queries.tables_sql import (
    EVENTS_VALIDATED_ON_ARRIVAL,
    find_missing_fills,
)
from marketlake.queries.trading_sql import BUY_DOLLARS, SELL_DOLLARS, VWAP

STREAM_TRADES = LIVE_TRADES

READMIT_QUARANTINED_TRADES = f"""
    SELECT * FROM ({LIVE_TRADES})
    WHERE event_id IN (
        SELECT event_id FROM ({EVENTS_VALIDATED_ON_ARRIVAL}) WHERE reject_reason IS NOT NULL)
"""


def _repaired_events(currently_valid_sql: str, validated_on_arrival_sql: str) -> str:
    return f"""
        FROM ({currently_valid_sql})
        UNION ALL BY NAME
        FROM ({validated_on_arrival_sql}) ANTI JOIN ({currently_valid_sql}) USING (event_id)
        WHERE reject_reason IS NULL
    """


REPAIR_STORE = f"""
    WITH trades AS ({_repaired_events(LIVE_TRADES, EVENTS_VALIDATED_ON_ARRIVAL)}), samples AS (
        FROM ({_repaired_events(SNAPSHOTS, validate_books(with_tokens_on_arrival("live_books", "market")))})
        QUALIFY row_number() OVER (
            PARTITION BY condition_id, asset_id, {floor_timestamp("timestamp", 30_000_000)}
            ORDER BY timestamp DESC, event_id DESC) = 1
    )
    SELECT condition_id, count(*) FILTER (kind = 'live') AS live_trade_rows,
           count(*) FILTER (kind = 'history') AS history_trade_rows,
           coalesce(sum(trade_sign), 0)::BIGINT AS net_sign,
           coalesce(sum(dollar_volume), 0) AS dollar_volume, avg(canonical_price) AS mean_price,
           count(*) FILTER (kind = 'book') AS snapshot_rows,
           count(*) FILTER (kind = 'book' AND is_yes) AS yes_snapshot_rows,
           avg(mid_price) FILTER (is_yes) AS mean_yes_mid
    FROM (SELECT *, 'live' AS kind FROM trades
          UNION ALL BY NAME SELECT *, 'history' AS kind FROM ({find_missing_fills("FROM trades")})
          UNION ALL BY NAME SELECT condition_id, is_yes, mid_price, 'book' AS kind FROM samples)
    GROUP BY condition_id
"""

STREAM_SAMPLE_BOOKS = BOOK_SAMPLES

STREAM_MARKET_UPDATES = f"""
    WITH imported AS ({LISTED_MARKETS}), only_unknown AS (
        SELECT condition_id FROM imported GROUP BY ALL HAVING bool_and(category = 'unknown')
    )
    SELECT condition_id, asset_ids, question, category, volume, active, end_date_iso,
           updated_at AS last_updated_at, origin,
           category <> 'unknown' AND condition_id IN (FROM only_unknown) AS category_corrected
    FROM (SELECT *, 'import' AS origin FROM imported
          UNION ALL BY NAME SELECT *, 'feed' AS origin FROM market_versions)
    QUALIFY row_number() OVER (
        PARTITION BY condition_id
        ORDER BY updated_at DESC, version_id DESC NULLS LAST, asset_ids DESC, question DESC,
                 category DESC, volume DESC) = 1
"""

STREAM_MARKET_STATE = f"""
    WITH traded AS (
        SELECT condition_id, last(canonical_price ORDER BY timestamp, event_id) AS last_price,
               last(trade_sign ORDER BY timestamp, event_id) AS last_sign,
               max(timestamp) AS last_trade_at, count(*) AS trades, sum(dollar_volume) AS dollars
        FROM ({LIVE_TRADES}) GROUP BY condition_id
    ), quoted AS (
        SELECT * FROM ({SNAPSHOTS}) WHERE is_yes
        QUALIFY row_number() OVER (
            PARTITION BY condition_id ORDER BY timestamp DESC, event_id DESC) = 1
    )
    SELECT condition_id, last_price, last_sign, last_trade_at, coalesce(trades, 0) AS trade_count,
           coalesce(dollars, 0) AS dollar_volume, best_bid, best_ask, mid_price, imbalance,
           timestamp AS quote_at
    FROM traded FULL JOIN quoted USING (condition_id)
"""

STREAM_MINUTE_BARS = f"""
    SELECT condition_id, {floor_timestamp("timestamp", 60_000_000)} AS bar_start,
           first(canonical_price ORDER BY timestamp, event_id) AS open_price,
           max(canonical_price) AS high_price, min(canonical_price) AS low_price,
           last(canonical_price ORDER BY timestamp, event_id) AS close_price,
           count(*) AS trade_count, {BUY_DOLLARS} AS buy_dollars, {SELL_DOLLARS} AS sell_dollars,
           {VWAP} AS vwap
    FROM ({LIVE_TRADES}) GROUP BY ALL
"""

STREAM_TRADE_QUOTES = f"""
    SELECT t.event_id, t.condition_id, t.asset_id, t.timestamp, price, q.event_id AS book_event_id,
           best_bid, best_ask, epoch_ms(t.timestamp) - epoch_ms(q.timestamp) AS quote_age_ms,
           price < best_bid OR price > best_ask AS outside_quotes
    FROM ({LIVE_TRADES}) t LEFT JOIN ({SNAPSHOTS}) q
      ON q.condition_id = t.condition_id AND q.asset_id = t.asset_id
     AND q.timestamp BETWEEN t.timestamp - INTERVAL 60 SECOND AND t.timestamp
    QUALIFY row_number() OVER (
        PARTITION BY t.event_id ORDER BY q.timestamp DESC, q.event_id DESC) = 1
"""

STREAM_DROP_REPLAYS = """
    SELECT min(event_id) AS event_id, condition_id, asset_id, raw_price, size, side, ts,
           transaction_hash, min(received_at) AS first_received_at, count(*) AS deliveries
    FROM live_trades GROUP BY ALL
"""

STREAM_FEED_SESSIONS = """
    WITH arrivals AS (
        SELECT condition_id, received_at, count(*) FILTER (is_trade) AS trades,
               count(*) FILTER (NOT is_trade) AS books,
               epoch_us(received_at) - lag(epoch_us(received_at))
                   OVER (PARTITION BY condition_id ORDER BY received_at) AS silence
        FROM (SELECT condition_id, received_at, true AS is_trade FROM live_trades
              UNION ALL SELECT market, received_at, false FROM live_books)
        WHERE condition_id <> '' GROUP BY condition_id, received_at
    ), numbered AS (
        SELECT *, count(*) FILTER (silence > 120000000)
                      OVER (PARTITION BY condition_id ORDER BY received_at) AS n
        FROM arrivals
    )
    SELECT condition_id, min(received_at) AS session_start, max(received_at) AS session_end,
           sum(trades)::BIGINT AS trade_events, sum(books)::BIGINT AS book_events
    FROM numbered GROUP BY condition_id, n
"""
