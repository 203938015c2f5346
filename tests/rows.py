"""Builders for small test inputs. All markets, tokens and hashes are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake import schemas

NOON = datetime(2025, 1, 10, 12, tzinfo=UTC)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def epoch_millis_str(seconds: float) -> str:
    return str(round(at(seconds).timestamp() * 1000))


def make_df(columns: schemas.Columns | str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts, or from tuples in column order."""
    schema = StructType.fromDDL(
        columns if isinstance(columns, str) else schemas.to_ddl(columns)
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(table, schema)


def collect_dicts(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, sorted by the given columns."""
    table = (df.orderBy(*order_by) if order_by else df).toArrow()
    return [
        {
            name: value.astimezone(UTC) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns), *columns)]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def raw_market(**changes) -> dict:
    return {
        "id": 1,
        "condition_id": "rain",
        "token1": "rain-yes",
        "token2": "rain-no",
        "question": "Will it rain?",
        "created_at": at(-86400),
        "volume": 10.0,
        "neg_risk": True,
    } | changes


def market_version(version_id: int | None = 1, **changes) -> dict:
    return {
        "version_id": version_id,
        "condition_id": "rain",
        "asset_ids": ["rain-yes", "rain-no"],
        "question": "Will it rain?",
        "category": "weather",
        "created_at": at(-86400),
        "volume": 10.0,
        "neg_risk": False,
        "active": True,
        "end_date_iso": "",
        "updated_at": at(-3600),
    } | changes


def raw_trade(**changes) -> dict:
    return {
        "ts": NOON,
        "market_id": 1,
        "nonusdc_side": "token1",
        "taker_direction": "BUY",
        "price": 0.125,
        "usd_amount": 10.01,
        "token_amount": 80.0,
        "transaction_hash": "tx",
    } | changes


def trade_event(event_id: int = 1, seconds: float = 0, **changes) -> dict:
    return {
        "event_id": event_id,
        "condition_id": "rain",
        "asset_id": "rain-yes",
        "raw_price": 0.125,
        "size": 80.0,
        "side": "BUY",
        "ts": at(seconds),
        "transaction_hash": "tx",
        "received_at": at(seconds),
    } | changes


def levels(*pairs: tuple) -> list[dict]:
    return [{"price": price, "size": size} for price, size in pairs]


def book_event(event_id: int = 1, seconds: float = 0, **changes) -> dict:
    return {
        "event_id": event_id,
        "market": "rain",
        "asset_id": "rain-yes",
        "ts_ms": epoch_millis_str(seconds),
        "bids": levels(("0.49", "100")),
        "asks": levels(("0.51", "100")),
        "received_at": at(seconds),
    } | changes


def book_line(**changes) -> str:
    book = {
        "market": "rain",
        "asset_id": "rain-yes",
        "timestamp": epoch_millis_str(0),
        "bids": levels(("0.49", "100")),
        "asks": levels(("0.51", "100")),
    }
    return json.dumps(book | changes)


def trade(timestamp: datetime = NOON, **changes) -> dict:
    return {
        "condition_id": "rain",
        "asset_id": "rain-yes",
        "is_yes": True,
        "price": 0.125,
        "canonical_price": 0.125,
        "size": 80.0,
        "dollar_volume": 10.0,
        "side": "BUY",
        "trade_sign": 1,
        "timestamp": timestamp,
        "transaction_hash": "tx",
        "ingested_at": NOON,
    } | changes


def snapshot(timestamp: datetime = NOON, **changes) -> dict:
    return {
        "event_id": 1,
        "condition_id": "rain",
        "asset_id": "rain-yes",
        "is_yes": True,
        "best_bid": 0.49,
        "best_ask": 0.51,
        "mid_price": 0.5,
        "spread_bps": 400.0,
        "depth_bid_5pct": 49.0,
        "depth_ask_5pct": 51.0,
        "imbalance": 0.49,
        "bid_levels": 5,
        "ask_levels": 5,
        "timestamp": timestamp,
        "ingested_at": NOON,
    } | changes


def versions(*rows: dict) -> DataFrame:
    return make_df(schemas.MARKET_VERSIONS, list(rows))


def trades(*rows: dict) -> DataFrame:
    return make_df(schemas.TRADES.columns | {"event_id": "bigint"}, list(rows))


def snapshots(*rows: dict) -> DataFrame:
    return make_df(schemas.SNAPSHOTS.columns | {"event_id": "bigint"}, list(rows))
