"""Explicit schemas for the inputs and the store's main tables. Schemas are never inferred."""

from dataclasses import dataclass, field

Columns = dict[str, str]
"""Ordered mapping of column name to SQL type."""

# The two kinds of partition column, and the column that identifies a row's storage tier.
MONTH_COLUMN = "yyyymm"
GENERATION = "generation"
TIER_COLUMN = "place"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """Schema, sort order and partitioning of a stored table.

    ``columns`` is the public schema. ``bookkeeping`` holds lineage columns, which are null where
    they do not apply. Files are sorted by ``sort_by``. If ``month_of`` is set, the table is
    partitioned by the UTC month of that column. Otherwise it is partitioned by generation number,
    so that a rewrite can finish before the previous generation is dropped.
    """

    name: str
    columns: Columns
    sort_by: tuple[str, ...]
    month_of: str | None = None
    bookkeeping: Columns = field(default_factory=dict)

    @property
    def stored_columns(self) -> Columns:
        return self.columns | self.bookkeeping

    @property
    def partition(self) -> str:
        return MONTH_COLUMN if self.month_of else GENERATION


TEXT_LEVELS = "array<struct<price: string, size: string>>"

RAW_MARKETS = {
    "id": "bigint",
    "condition_id": "string",
    "token1": "string",
    "token2": "string",
    "question": "string",
    "created_at": "timestamp",
    "closed_time": "timestamp",
    "volume": "double",
    "neg_risk": "boolean",
}

MARKET_META = {"market_id": "bigint", "category": "string"}

RAW_TRADES = {
    "ts": "timestamp",
    "market_id": "bigint",
    "nonusdc_side": "string",
    "taker_direction": "string",
    "price": "double",
    "usd_amount": "double",
    "token_amount": "double",
    "transaction_hash": "string",
}

LIVE_TRADES = {
    "event_id": "bigint",
    "condition_id": "string",
    "asset_id": "string",
    "raw_price": "double",
    "size": "double",
    "side": "string",
    "ts": "timestamp",
    "transaction_hash": "string",
    "received_at": "timestamp",
}

LIVE_BOOKS = {
    "event_id": "bigint",
    "market": "string",
    "asset_id": "string",
    "ts_ms": "string",
    "bids": TEXT_LEVELS,
    "asks": TEXT_LEVELS,
    "received_at": "timestamp",
}

BOOK_LINES = {"line_id": "bigint", "file_name": "string", "line_text": "string"}

MARKET_EPOCHS = {
    "epoch_id": "bigint",
    "condition_id": "string",
    "epoch_start": "timestamp",
}

BOOK_METRICS = {
    "best_bid": "double",
    "best_ask": "double",
    "mid_price": "double",
    "spread_bps": "double",
    "depth_bid_5pct": "double",
    "depth_ask_5pct": "double",
    "imbalance": "double",
    "bid_levels": "bigint",
    "ask_levels": "bigint",
}

TRADE = {
    "condition_id": "string",
    "asset_id": "string",
    "is_yes": "boolean",
    "price": "double",
    "canonical_price": "double",
    "size": "double",
    "dollar_volume": "double",
    "side": "string",
    "trade_sign": "tinyint",
    "timestamp": "timestamp",
    "transaction_hash": "string",
}

SNAPSHOT = {
    "condition_id": "string",
    "asset_id": "string",
    "is_yes": "boolean",
    **BOOK_METRICS,
    "timestamp": "timestamp",
}

MARKET = {
    "condition_id": "string",
    "asset_ids": "array<string>",
    "question": "string",
    "category": "string",
    "resolution_time": "timestamp",
    "created_at": "timestamp",
    "volume": "double",
    "neg_risk": "boolean",
    "active": "boolean",
    "end_date_iso": "string",
    "updated_at": "timestamp",
}

MARKET_VERSIONS = {"version_id": "bigint", **MARKET}

# Lineage columns: live rows have the feed's event_id or version_id and the stream's batch_id, and
# sampled books also have window_start. Scraped books have file_name and line_id. Rows appended to
# an existing month partition of another tier have that rewrite's move_id. The backfilled flag
# marks trades that fill a gap in the live feed.
TRADES = TableSpec(
    name="trades",
    columns={**TRADE, "ingested_at": "timestamp"},
    sort_by=("condition_id", "timestamp"),
    month_of="timestamp",
    bookkeeping={
        "event_id": "bigint",
        "batch_id": "bigint",
        "move_id": "string",
        "backfilled": "boolean",
    },
)

SNAPSHOTS = TableSpec(
    name="orderbook_snapshots",
    columns={**SNAPSHOT, "ingested_at": "timestamp"},
    sort_by=("condition_id", "timestamp"),
    month_of="timestamp",
    bookkeeping={
        "event_id": "bigint",
        "window_start": "timestamp",
        "batch_id": "bigint",
        "file_name": "string",
        "line_id": "bigint",
        "move_id": "string",
    },
)

REPLACED_SAMPLES = TableSpec(
    name="replaced_samples",
    columns={"window_start": "timestamp", "event_id": "bigint"},
    sort_by=("window_start",),
    month_of="window_start",
)

MARKETS = TableSpec(
    name="markets",
    columns=MARKET,
    sort_by=("condition_id",),
    bookkeeping={"version_id": "bigint", "batch_id": "bigint"},
)

# Token history of versions removed by compaction, so late events can still look up their tokens.
PAST_TOKENS = TableSpec(
    name="past_market_tokens",
    columns={
        "condition_id": "string",
        "updated_at": "timestamp",
        "version_id": "bigint",
        "asset_ids": "array<string>",
    },
    sort_by=("condition_id", "updated_at"),
)
