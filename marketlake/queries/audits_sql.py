"""DuckDB SQL for the results of :mod:`marketlake.queries.audits`."""

from marketlake.queries.dataset_sql import (
    HISTORY_TRADES,
    LIVE_TRADES,
    TOKEN_INDEX,
    VALID_HISTORY,
    floor_timestamp,
    lenient_is_yes,
    parse_side_lenient,
    sign,
    utc_month,
)

COMPARE_CANONICAL_PATHS = f"""
    WITH readings AS (
        SELECT *, nonusdc_side IS NOT DISTINCT FROM 'token1' AS bulk_is_yes,
               {sign("bulk_is_yes", "coalesce(taker_direction, '')")} AS bulk_sign,
               {parse_side_lenient("taker_direction")} AS side,
               if(side IS NULL, NULL, {lenient_is_yes("nonusdc_side")}) AS lenient_is_yes,
               {sign("lenient_is_yes", "side")} AS lenient_sign
        FROM raw_trades
    )
    SELECT nonusdc_side, taker_direction, count(*) AS row_count, bulk_is_yes, bulk_sign,
           avg(if(bulk_is_yes, price, 1 - price)) FILTER (price > 0 AND price < 1)
               AS bulk_mean_price,
           lenient_is_yes, lenient_sign,
           (bulk_is_yes = lenient_is_yes AND bulk_sign = lenient_sign) IS true AS agree
    FROM readings GROUP BY ALL
"""


def _aggregate_transactions(trades: str) -> str:
    return f"""
        SELECT condition_id, transaction_hash, count(*) AS fills, sum(dollar_volume) AS dollars,
               list_sort(list((asset_id, canonical_price, size, trade_sign))) AS forms
        FROM ({trades}) GROUP BY ALL
    """


RECONCILE_LIVE_HISTORY = f"""
    SELECT condition_id, transaction_hash, l.fills AS live_fills,
           coalesce(h.fills, 0) AS history_fills, l.dollars AS live_dollars,
           coalesce(h.dollars, 0) AS history_dollars,
           CASE WHEN h.fills IS NULL THEN 'live_only'
                WHEN NOT (list_has_all(l.forms, h.forms) AND list_has_all(h.forms, l.forms))
                    THEN 'values_differ'
                WHEN l.forms <> h.forms THEN 'counts_differ' ELSE 'agree' END AS status
    FROM ({_aggregate_transactions(LIVE_TRADES)}) l
    LEFT JOIN ({_aggregate_transactions(HISTORY_TRADES)}) h USING (condition_id, transaction_hash)
"""

REPEATED_FILLS = f"""
    SELECT {utc_month("timestamp")} AS yyyymm, condition_id, sum(n)::BIGINT AS trade_count,
           count(*) AS distinct_trades, sum(n - 1)::BIGINT AS excess_rows, max(n) AS max_copies,
           sum((n - 1) * dollar_volume) FILTER (n > 1) AS excess_dollars
    FROM (SELECT *, count(*) AS n FROM ({HISTORY_TRADES}) GROUP BY ALL)
    GROUP BY ALL HAVING max(n) > 1
"""

RECONCILE_MARKET_VOLUME = f"""
    WITH markets AS (
        SELECT id, max(volume) AS listed_volume, min(created_at) AS opened,
               max(closed_time) AS closed
        FROM raw_markets GROUP BY id
    )
    SELECT id, listed_volume, count(market_id) AS trade_count,
           coalesce(sum(usd_amount), 0) AS traded_volume,
           if(listed_volume > 0, traded_volume / listed_volume, NULL) AS coverage,
           count(*) FILTER (abs(usd_amount - price * token_amount) > 0.01::DOUBLE)
               AS amount_mismatches,
           count(*) FILTER (ts < opened) AS before_creation,
           count(*) FILTER (ts > closed) AS after_close
    FROM markets LEFT JOIN ({VALID_HISTORY}) ON market_id = id
    GROUP BY id, listed_volume
"""

TRACE_FOREIGN_TOKENS = f"""
    WITH pairs AS ({TOKEN_INDEX}), strays AS (
        SELECT feed, condition_id, asset_id, count(*) AS event_count,
               min(received_at) AS first_received_at, max(received_at) AS last_received_at
        FROM (
            SELECT 'trades' AS feed, condition_id, asset_id, received_at FROM live_trades
            UNION ALL SELECT 'books', market, asset_id, received_at FROM live_books
        ) JOIN pairs USING (condition_id)
        WHERE asset_id <> '' AND asset_id IS DISTINCT FROM yes_token
          AND asset_id IS DISTINCT FROM no_token
        GROUP BY ALL
    ), owners AS (
        SELECT condition_id AS holder, yes_token AS asset_id FROM pairs
        UNION SELECT condition_id, no_token FROM pairs
    )
    SELECT strays.*, count(holder) AS owner_count, min(holder) AS owner_condition_id
    FROM strays LEFT JOIN owners USING (asset_id) GROUP BY ALL
"""

MARKET_COVERAGE = f"""
    SELECT condition_id, count(*) FILTER (source = 'listing') AS listing_rows,
           count(*) FILTER (source = 'version') AS version_rows,
           count(*) FILTER (source = 'history') AS history_trade_rows,
           count(*) FILTER (source = 'trade') AS live_trade_rows,
           count(*) FILTER (source = 'book') AS live_book_rows,
           condition_id IN (SELECT condition_id FROM ({TOKEN_INDEX})) AS indexed
    FROM (
        SELECT condition_id, 'listing' AS source FROM raw_markets
        UNION ALL SELECT condition_id, 'version' FROM market_versions
        UNION ALL SELECT condition_id, 'trade' FROM live_trades
        UNION ALL SELECT market, 'book' FROM live_books
        UNION ALL SELECT condition_id, 'history' FROM raw_trades
                  JOIN (SELECT DISTINCT id, condition_id FROM raw_markets) ON id = market_id
    )
    WHERE condition_id <> '' GROUP BY condition_id
"""

FIND_FEED_OUTAGES = f"""
    WITH silences AS (
        SELECT lag(heard) OVER (ORDER BY heard) AS outage_start, heard AS outage_end
        FROM (SELECT DISTINCT {floor_timestamp("ts", 1_000_000)} AS heard FROM live_trades)
        QUALIFY epoch(outage_end) - epoch(outage_start) > 120
    )
    SELECT outage_start, outage_end, count(*) AS missed_trades,
           count(DISTINCT transaction_hash) AS missed_transactions,
           count(DISTINCT condition_id) AS affected_markets, sum(dollar_volume) AS missed_dollars
    FROM (SELECT *, {floor_timestamp("timestamp", 1_000_000)} AS traded FROM ({HISTORY_TRADES}))
    JOIN silences ON outage_start < traded AND traded < outage_end
    WHERE condition_id IN (SELECT condition_id FROM live_trades)
    GROUP BY ALL
"""
