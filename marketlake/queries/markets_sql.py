"""DuckDB SQL for the results of :mod:`marketlake.queries.markets`."""

from marketlake.queries.dataset_sql import (
    COMPLETE_MARKETS,
    LISTING_TIME,
    LATEST_VERSIONS,
    TOKEN_INDEX,
)

SCAN_MARKET_META = "SELECT market_id, category FROM market_meta"

FILTER_COMPLETE_MARKETS = COMPLETE_MARKETS

JOIN_MARKET_CATEGORY = """
    SELECT id, condition_id, token1, token2, question, created_at, closed_time, volume, neg_risk,
           coalesce(category, 'unknown') AS category
    FROM raw_markets LEFT JOIN market_meta ON market_id = id
"""

SHAPE_MARKETS = f"""
    SELECT condition_id, [token1, token2] AS asset_ids, nullif(question, '') AS question,
           coalesce(category, 'unknown') AS category, closed_time AS resolution_time, created_at,
           coalesce(volume, 0) AS volume, coalesce(neg_risk, false) AS neg_risk,
           false AS active, '' AS end_date_iso, {LISTING_TIME} AS updated_at
    FROM ({COMPLETE_MARKETS}) LEFT JOIN market_meta ON market_id = id
"""

MARKETS_LATEST = f"""
    SELECT condition_id, asset_ids, question, category, resolution_time, created_at, volume,
           neg_risk, active, end_date_iso, updated_at AS last_updated_at
    FROM ({LATEST_VERSIONS})
"""

MARKET_TOKEN_INDEX = TOKEN_INDEX

MARKET_CHANGE_HISTORY = """
    WITH counted AS (
        SELECT *, (asset_ids, question, category, active) AS state FROM market_versions
        QUALIFY version_id = max(version_id) OVER (PARTITION BY condition_id, updated_at)
    ), flagged AS (
        SELECT *, state IS DISTINCT FROM
                  lag(state) OVER (PARTITION BY condition_id ORDER BY updated_at) AS opens
        FROM counted
    ), numbered AS (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY condition_id ORDER BY updated_at) AS n
        FROM flagged
    )
    SELECT condition_id, n::INTEGER AS period_no, asset_ids, question, category, active,
           min(updated_at) AS valid_from,
           lead(min(updated_at)) OVER (PARTITION BY condition_id ORDER BY n) AS valid_to,
           count(*) AS version_count
    FROM numbered
    GROUP BY condition_id, n, asset_ids, question, category, active
"""

LINK_MARKET_LISTINGS = """
    WITH RECURSIVE names AS (
        SELECT id, 'key ' || condition_id AS name FROM raw_markets WHERE condition_id <> ''
        UNION SELECT id, 'token ' || token1 FROM raw_markets WHERE token1 <> ''
        UNION SELECT id, 'token ' || token2 FROM raw_markets WHERE token2 <> ''
    ), links AS (
        SELECT DISTINCT a.id, b.id AS other FROM names a JOIN names b USING (name)
    ), reach(id, other) AS (
        SELECT DISTINCT id, id FROM raw_markets
        UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
    )
    SELECT reach.id, min(other) AS family_id, count(DISTINCT other) AS family_size,
           count(DISTINCT nullif(condition_id, '')) AS family_keys
    FROM reach JOIN raw_markets m ON m.id = other
    GROUP BY reach.id
"""
