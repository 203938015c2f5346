"""DuckDB reference SQL for the canonical datasets that the other queries build on."""

RUN_TIME = "TIMESTAMPTZ '2025-02-28 12:00:00+00'"
LISTING_TIME = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

TRADE_COLUMNS = """
    condition_id, asset_id, is_yes, price, canonical_price, size, dollar_volume, side, trade_sign,
    timestamp, transaction_hash
"""
METRIC_COLUMNS = """
    best_bid, best_ask, mid_price, spread_bps, depth_bid_5pct, depth_ask_5pct, imbalance,
    bid_levels, ask_levels
"""
SNAPSHOT_COLUMNS = f"condition_id, asset_id, is_yes, {METRIC_COLUMNS}, timestamp"


def strip_whitespace(text: str) -> str:
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x{85}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def floor_timestamp(timestamp: str, micros: int) -> str:
    remainder = f"((epoch_us({timestamp}) % {micros}) + {micros}) % {micros}"
    return f"make_timestamptz(epoch_us({timestamp}) - {remainder})"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_month(timestamp: str) -> str:
    return f"(year({utc_day(timestamp)}) * 100 + month({utc_day(timestamp)}))::INTEGER"


def sign(is_yes: str, side: str) -> str:
    return f"(CASE ({is_yes}) = ({side} = 'BUY') WHEN true THEN 1 WHEN false THEN -1 END)::TINYINT"


def parse_side_lenient(side: str) -> str:
    return f"CASE upper({strip_whitespace(side)}) WHEN 'BUY' THEN 'BUY' WHEN 'SELL' THEN 'SELL' END"


def lenient_is_yes(label: str) -> str:
    return f"CASE lower({strip_whitespace(label)}) WHEN 'token1' THEN true WHEN 'token2' THEN false END"


LATEST_VERSIONS = """
    SELECT * FROM market_versions
    QUALIFY row_number() OVER (
        PARTITION BY condition_id ORDER BY updated_at DESC, version_id DESC) = 1
"""

TOKEN_INDEX = f"""
    SELECT condition_id, asset_ids[1] AS yes_token, asset_ids[2] AS no_token
    FROM ({LATEST_VERSIONS}) WHERE len(asset_ids) >= 2
"""

COMPLETE_MARKETS = """
    SELECT id, condition_id, token1, token2, question, created_at, closed_time, volume, neg_risk
    FROM raw_markets WHERE condition_id <> '' AND token1 <> '' AND token2 <> ''
"""

LISTED_MARKETS = f"""
    SELECT condition_id, [token1, token2] AS asset_ids, question,
           coalesce(category, 'unknown') AS category,
           {floor_timestamp("closed_time", 1000)} AS resolution_time,
           {floor_timestamp("created_at", 1000)} AS created_at,
           coalesce(volume, 0) AS volume, coalesce(neg_risk, false) AS neg_risk,
           false AS active, '' AS end_date_iso, {LISTING_TIME} AS updated_at
    FROM ({COMPLETE_MARKETS}) m LEFT JOIN market_meta ON market_id = id
    WHERE question <> '' AND m.created_at IS NOT NULL
"""

VALID_HISTORY = """
    SELECT * FROM raw_trades
    WHERE nonusdc_side IN ('token1', 'token2') AND taker_direction IN ('BUY', 'SELL')
      AND price > 0 AND price < 1
"""

SHAPED_HISTORY = f"""
    SELECT nullif(condition_id, '') AS condition_id,
           nullif(if(nonusdc_side = 'token1', token1, token2), '') AS asset_id,
           nonusdc_side = 'token1' AS is_yes, price,
           if(nonusdc_side = 'token1', price, 1 - price) AS canonical_price,
           token_amount AS size, usd_amount AS dollar_volume, taker_direction AS side,
           {sign("nonusdc_side = 'token1'", "taker_direction")} AS trade_sign,
           ts AS timestamp, nullif(transaction_hash, '') AS transaction_hash
    FROM ({VALID_HISTORY}) JOIN raw_markets ON market_id = id
"""

VALIDATED_HISTORY = f"""
    SELECT * REPLACE ({floor_timestamp("timestamp", 1000)} AS timestamp), {RUN_TIME} AS ingested_at,
           CASE WHEN condition_id IS NULL OR asset_id IS NULL OR size IS NULL
                  OR dollar_volume IS NULL OR timestamp IS NULL OR transaction_hash IS NULL
                THEN 'missing_value' END AS reject_reason
    FROM ({SHAPED_HISTORY})
"""

HISTORY_TRADES = f"""
    SELECT * EXCLUDE (reject_reason) FROM ({VALIDATED_HISTORY}) WHERE reject_reason IS NULL
"""


def with_latest_tokens(events: str, market_column: str) -> str:
    return f"""
        SELECT e.*, if(len(v.asset_ids) >= 2, v.asset_ids, NULL) AS asset_ids
        FROM {events} e LEFT JOIN ({LATEST_VERSIONS}) v ON v.condition_id = e.{market_column}
    """


def with_tokens_on_arrival(events: str, market_column: str) -> str:
    return f"""
        SELECT e.*, if(len(v.asset_ids) >= 2, v.asset_ids, NULL) AS asset_ids
        FROM {events} e ASOF LEFT JOIN (
            SELECT condition_id, updated_at, arg_max(asset_ids, version_id) AS asset_ids
            FROM market_versions GROUP BY ALL
        ) v ON v.condition_id = e.{market_column} AND v.updated_at <= e.received_at
    """


def validate_events(events_with_tokens: str) -> str:
    return f"""
        SELECT event_id, condition_id, asset_id, is_yes, raw_price AS price,
               if(is_yes, raw_price, 1 - raw_price) AS canonical_price, size,
               raw_price * size AS dollar_volume, clean_side AS side,
               {sign("is_yes", "clean_side")} AS trade_sign,
               {floor_timestamp("ts", 1000)} AS timestamp, transaction_hash,
               CASE WHEN asset_ids IS NULL THEN 'unknown_market'
                    WHEN is_yes IS NULL THEN 'foreign_token'
                    WHEN clean_side IS NULL THEN 'bad_side'
                    WHEN raw_price IS NULL OR size IS NULL OR ts IS NULL
                      OR transaction_hash IS NULL THEN 'missing_value' END AS reject_reason
        FROM (
            SELECT *, {parse_side_lenient("side")} AS clean_side,
                   CASE asset_id WHEN asset_ids[1] THEN true WHEN asset_ids[2] THEN false END
                       AS is_yes
            FROM ({events_with_tokens})
        )
    """


VALIDATED_EVENTS = validate_events(with_latest_tokens("live_trades", "condition_id"))

LIVE_TRADES = f"""
    SELECT * EXCLUDE (reject_reason) FROM ({VALIDATED_EVENTS}) WHERE reject_reason IS NULL
"""


def _parse_number(text: str) -> str:
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match({strip_whitespace(text)}, '{decimal_pattern}')
                    THEN try_cast({strip_whitespace(text)} AS DOUBLE) END"""


def with_book_metrics(books: str) -> str:
    level_struct = f"struct_pack(price := {_parse_number('l.price')}, size := {_parse_number('l.size')})"
    parse_level = f"lambda l: if(l IS NULL, NULL, {level_struct})"
    millis = f"""CASE WHEN regexp_full_match({strip_whitespace("ts_ms")}, '[+-]?[0-9]+')
                      THEN try_cast({strip_whitespace("ts_ms")} AS BIGINT) END"""
    return f"""
        WITH parsed AS (
            SELECT * REPLACE (list_transform(bids, {parse_level}) AS bids,
                              list_transform(asks, {parse_level}) AS asks),
                   {millis} AS millis
            FROM ({books})
        ), quoted AS (
            SELECT *, list_max([l.price FOR l IN bids]) AS best_bid,
                   list_min([l.price FOR l IN asks]) AS best_ask
            FROM parsed
        ), centred AS (
            SELECT *, (best_bid + best_ask) / 2 AS mid_price FROM quoted
        ), deep AS (
            SELECT *,
                coalesce(list_sum([l.price * l.size FOR l IN bids
                                   IF l.price >= mid_price * 0.95::DOUBLE]), 0) AS depth_bid_5pct,
                coalesce(list_sum([l.price * l.size FOR l IN asks
                                   IF l.price <= mid_price * 1.05::DOUBLE]), 0) AS depth_ask_5pct
            FROM centred
        )
        SELECT *, market AS condition_id,
               (best_ask - best_bid) / mid_price * 10000 AS spread_bps,
               if(depth_bid_5pct + depth_ask_5pct > 0,
                  depth_bid_5pct / (depth_bid_5pct + depth_ask_5pct), 0.5) AS imbalance,
               len(bids) AS bid_levels, len(asks) AS ask_levels,
               CASE WHEN millis BETWEEN -62135596800000 AND 253402300799999
                    THEN make_timestamptz(millis * 1000) END AS timestamp,
               CASE WHEN coalesce(len(bids), 0) = 0 OR coalesce(len(asks), 0) = 0 THEN 'empty_book'
                    WHEN len([1 FOR l IN bids || asks
                              IF (isfinite(l.price) AND isfinite(l.size)) IS NOT true]) > 0
                        THEN 'bad_level'
                    WHEN best_bid <= 0 OR best_ask <= best_bid THEN 'bad_quotes' END AS level_fault
        FROM deep
    """


def validate_books(books_with_tokens: str) -> str:
    return f"""
        SELECT *, (asset_id = asset_ids[1]) IS true AS is_yes,
               CASE WHEN (market <> '' AND asset_id <> '' AND ts_ms <> '') IS NOT true
                        THEN 'missing_key'
                    WHEN asset_ids IS NULL THEN 'unknown_market'
                    WHEN level_fault IS NOT NULL THEN level_fault
                    WHEN timestamp IS NULL THEN 'bad_timestamp' END AS reject_reason
        FROM ({with_book_metrics(books_with_tokens)})
    """


VALIDATED_BOOKS = validate_books(with_latest_tokens("live_books", "market"))

SNAPSHOTS = f"""
    SELECT event_id, {SNAPSHOT_COLUMNS} FROM ({VALIDATED_BOOKS}) WHERE reject_reason IS NULL
"""

BOOK_SAMPLES = f"""
    SELECT {floor_timestamp("timestamp", 30_000_000)} AS window_start, * FROM ({SNAPSHOTS})
    QUALIFY row_number() OVER (
        PARTITION BY condition_id, asset_id, window_start
        ORDER BY timestamp DESC, event_id DESC) = 1
"""
