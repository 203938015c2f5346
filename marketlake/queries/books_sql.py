"""DuckDB SQL for the results of :mod:`marketlake.queries.books`."""

from marketlake.queries.dataset_sql import (
    VALIDATED_BOOKS,
    SNAPSHOTS,
    validate_books,
    with_book_metrics,
    strip_whitespace,
    with_latest_tokens,
)


def _text(value: str, key: str) -> str:
    return f"""CASE WHEN json_type({value}, '$.{key}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN json_extract_string({value}, '$.{key}') END"""


def _levels(side: str) -> str:
    return f"""CASE WHEN json_type(book, '$.{side}') = 'ARRAY' THEN [
        CASE WHEN json_type(l) = 'OBJECT'
             THEN struct_pack(price := {_text("l", "price")}, size := {_text("l", "size")}) END
        FOR l IN json_extract(book, '$.{side}[*]')] END"""


# DuckDB's JSON parser also accepts NaN, Infinity and trailing commas, so reject those with a
# regex on the text outside string literals.
PARSE_BOOK_JSON = rf"""
    WITH trimmed AS (
        SELECT line_id, file_name, {strip_whitespace("line_text")} AS line FROM book_lines
    ), checked AS (
        SELECT *,
               CASE WHEN line = '' THEN 'blank'
                    WHEN NOT json_valid(line) OR regexp_matches(
                        regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'),
                        '(?i)nan|inf|,\s*[]}}]') THEN 'bad_json'
                    WHEN line NOT LIKE '{{%' THEN 'not_object' END AS line_fault
        FROM trimmed
    ), objects AS (
        SELECT *, if(line_fault IS NULL, line, NULL) AS book FROM checked
    )
    SELECT line_id, file_name, {_text("book", "market")} AS market,
           {_text("book", "asset_id")} AS asset_id, {_text("book", "timestamp")} AS ts_ms,
           {_levels("bids")} AS bids, {_levels("asks")} AS asks, line_fault
    FROM objects
"""


def validate_lines(lines_with_tokens: str) -> str:
    return f"""
        SELECT *, coalesce(line_fault, reject_reason, 'ok') AS verdict,
               bool_or(line_fault IS NOT DISTINCT FROM 'not_object') OVER (PARTITION BY file_name)
                   AS file_failed
        FROM ({validate_books(lines_with_tokens)})
    """


VALIDATED_LINES = validate_lines(with_latest_tokens(f"({PARSE_BOOK_JSON})", "market"))

CLASSIFY_BOOK_LINES = (
    f"SELECT line_id, file_name, verdict, file_failed FROM ({VALIDATED_LINES})"
)

BOOK_SNAPSHOTS = SNAPSHOTS

FILTER_BOOK_KEYS = """
    SELECT event_id, market, asset_id, ts_ms FROM live_books
    WHERE market <> '' AND asset_id <> '' AND ts_ms <> ''
"""

_BOOKS_WITH_METRICS = f"({with_book_metrics('SELECT * FROM live_books')})"
_VALID_BOOKS = f"{_BOOKS_WITH_METRICS} WHERE level_fault IS NULL"

PARSE_BOOK_LEVELS = (
    f"SELECT event_id, bids, asks, level_fault FROM {_BOOKS_WITH_METRICS}"
)

FILTER_UNCROSSED_BOOKS = (
    f"SELECT event_id, market, asset_id, best_bid, best_ask FROM {_VALID_BOOKS}"
)

JOIN_BOOKS_MARKETS = f"""
    SELECT event_id, condition_id, asset_id, is_yes, reject_reason FROM ({VALIDATED_BOOKS})
"""

BEST_QUOTES = f"SELECT event_id, best_bid, best_ask FROM {_VALID_BOOKS}"

MID_PRICE = f"SELECT event_id, mid_price FROM {_VALID_BOOKS}"

SPREAD_BPS = f"SELECT event_id, spread_bps FROM {_VALID_BOOKS}"

BOOK_DEPTH = f"SELECT event_id, depth_bid_5pct, depth_ask_5pct FROM {_VALID_BOOKS}"

BOOK_IMBALANCE = f"SELECT event_id, imbalance FROM {_VALID_BOOKS}"

LEVEL_COUNTS = f"SELECT event_id, bid_levels, ask_levels FROM {_VALID_BOOKS}"

BOOK_TIMESTAMP = f"SELECT event_id, ts_ms, timestamp FROM {_BOOKS_WITH_METRICS}"
