"""DuckDB SQL for the results of :mod:`marketlake.queries.trades`."""

from marketlake.queries.dataset_sql import (
    VALIDATED_EVENTS,
    VALIDATED_HISTORY,
    SHAPED_HISTORY,
    VALID_HISTORY,
    floor_timestamp,
    lenient_is_yes,
    parse_side_lenient,
    sign,
)

FILTER_VALID_TRADES = VALID_HISTORY

JOIN_TRADES_MARKETS = f"""
    SELECT market_id, t.* EXCLUDE (market_id), condition_id, token1, token2
    FROM ({VALID_HISTORY}) t JOIN raw_markets ON market_id = id
"""

CANONICALIZE_BULK = f"""
    SELECT *, nonusdc_side = 'token1' AS is_yes, if(is_yes, price, 1 - price) AS canonical_price,
           {sign("is_yes", "taker_direction")} AS trade_sign, if(is_yes, token1, token2) AS asset_id
    FROM ({JOIN_TRADES_MARKETS})
"""

SHAPE_TRADES = SHAPED_HISTORY

CONFORM_TO_SCHEMA = VALIDATED_HISTORY

CANONICALIZE_HISTORY = f"""
    WITH spelled AS (
        SELECT *, {lenient_is_yes("nonusdc_side")} AS yes, {parse_side_lenient("taker_direction")} AS dir
        FROM raw_trades JOIN raw_markets ON market_id = id
    ), judged AS (
        SELECT *, if(dir IS NULL, NULL, yes) AS is_yes, if(yes IS NULL, NULL, dir) AS side
        FROM spelled
    )
    SELECT condition_id, CASE is_yes WHEN true THEN token1 WHEN false THEN token2 END AS asset_id,
           is_yes, price,
           CASE is_yes WHEN true THEN price WHEN false THEN 1 - price END AS canonical_price,
           token_amount AS size, usd_amount AS dollar_volume, side,
           {sign("is_yes", "side")} AS trade_sign, {floor_timestamp("ts", 1000)} AS timestamp,
           transaction_hash,
           CASE WHEN yes IS NULL THEN 'bad_label' WHEN dir IS NULL THEN 'bad_side' END
               AS reject_reason
    FROM judged
"""

CANONICALIZE_EVENTS = f"""
    WITH judged AS ({VALIDATED_EVENTS})
    SELECT e.event_id, e.condition_id, e.asset_id, ok.is_yes, ok.side, ok.canonical_price,
           ok.trade_sign, ok.dollar_volume, e.reject_reason
    FROM judged e LEFT JOIN judged ok ON ok.event_id = e.event_id AND ok.reject_reason IS NULL
"""

RESOLVE_TOKEN_BY_LABEL = f"""
    SELECT market_id, nonusdc_side, {lenient_is_yes("nonusdc_side")} AS is_yes,
           CASE is_yes WHEN true THEN token1 WHEN false THEN token2 END AS asset_id
    FROM raw_trades JOIN raw_markets ON market_id = id
"""

RESOLVE_TOKEN_BY_ID = (
    f"SELECT event_id, condition_id, asset_id, is_yes FROM ({VALIDATED_EVENTS})"
)

NORMALIZE_SIDE = f"SELECT event_id, side, {parse_side_lenient('side')} AS normalized FROM live_trades"

CANONICAL_PRICE = f"""
    SELECT event_id, is_yes, price AS raw_price,
           if(is_yes IS NULL, NULL, canonical_price) AS canonical_price
    FROM ({VALIDATED_EVENTS})
"""

TRADE_SIGN = f"""
    SELECT event_id, is_yes, live_trades.side, trade_sign
    FROM ({VALIDATED_EVENTS}) JOIN live_trades USING (event_id)
"""
