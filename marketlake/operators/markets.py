"""The market dimension: versions built from the scraped listing, latest rows and token lookups."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    get,
    lit,
    struct,
    when,
)

from marketlake.functions.times import time_literal
from marketlake.functions.values import holds, is_non_empty, null_if_empty
from marketlake.operators.rejects import conform_to_schema
from marketlake.operators.relational import (
    broadcast_if_small,
    get_max_row_per_key,
    skew_aware_join,
    union_all,
)
from marketlake.operators.series import asof_join
from marketlake.schemas import MARKET, MARKETS

UNKNOWN_CATEGORY = "unknown"

ATTRIBUTES = tuple(
    name for name in MARKET if name not in ("condition_id", "updated_at")
)

# Versions are ordered by update time, then by write order. Imported rows have no version ID, so
# polled rows take precedence at equal times. Ties between imported rows are broken by the
# attributes in TIEBREAK_ORDER.
VERSION_ORDER = ("updated_at", "version_id")
_PRIMARY_TIEBREAKERS = ("asset_ids", "question", "category", "volume")
TIEBREAK_ORDER = _PRIMARY_TIEBREAKERS + tuple(
    name for name in ATTRIBUTES if name not in _PRIMARY_TIEBREAKERS
)


def filter_complete_markets(listing: DataFrame) -> DataFrame:
    """Keep listing rows that have a ``condition_id`` and both tokens."""
    return listing.filter(
        is_non_empty(col("condition_id"))
        & is_non_empty(col("token1"))
        & is_non_empty(col("token2"))
    )


def join_market_category(listing: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add ``category`` from the metadata table, defaulting to ``unknown``.

    Duplicate market IDs in the metadata produce one output row per match.
    """
    categories = metadata.select(col("market_id").alias("id"), "category")
    return skew_aware_join(listing, categories, ["id"]).fillna(
        {"category": UNKNOWN_CATEGORY}
    )


def to_market_versions(
    listing: DataFrame, now: datetime | None = None, *passthrough_cols: str
) -> DataFrame:
    """Convert categorized listing rows to market versions with ``updated_at`` set to ``now``.

    The listing has no active flag or scheduled end date. Those columns keep their defaults
    until the metadata feed supplies a newer version.
    """
    return listing.select(
        *passthrough_cols,
        "condition_id",
        array("token1", "token2").alias("asset_ids"),
        null_if_empty(col("question")).alias("question"),
        "category",
        col("closed_time").alias("resolution_time"),
        "created_at",
        coalesce("volume", lit(0.0)).alias("volume"),
        coalesce("neg_risk", lit(False)).alias("neg_risk"),
        lit(False).alias("active"),
        lit("").alias("end_date_iso"),
        time_literal(now).alias("updated_at"),
    )


def validate_listing(
    listing: DataFrame,
    metadata: DataFrame,
    now: datetime | None = None,
    *passthrough_cols: str,
) -> DataFrame:
    """Conform complete listing rows to the markets schema and add ``reject_reason``.

    Any ``passthrough_cols`` are preserved.
    """
    categorized = join_market_category(filter_complete_markets(listing), metadata)
    return conform_to_schema(
        to_market_versions(categorized, now, *passthrough_cols), MARKETS, now
    )


def get_latest_versions(
    versions: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return the latest version of each market, never mixing values from different versions."""
    projected = versions.select("condition_id", *attributes, *VERSION_ORDER)
    tiebreakers = [name for name in TIEBREAK_ORDER if name in attributes]
    return get_max_row_per_key(
        projected, ["condition_id"], [*VERSION_ORDER, *tiebreakers]
    )


def markets_latest(versions: DataFrame) -> DataFrame:
    """Return the current row for each market, with ``updated_at`` as ``last_updated_at``."""
    return get_latest_versions(versions).select(
        "condition_id", *ATTRIBUTES, col("updated_at").alias("last_updated_at")
    )


def markets_latest_view_sql(source: str) -> str:
    """Return view SQL equivalent to :func:`markets_latest` over a table or subquery."""
    attributes = ", ".join(f"newest.{name}" for name in ATTRIBUTES)
    return f"""
        SELECT condition_id, {attributes}, newest.updated_at AS last_updated_at
        FROM (
            SELECT condition_id, max(struct({", ".join(VERSION_ORDER + TIEBREAK_ORDER)})) AS newest
            FROM {source}
            GROUP BY condition_id
        )
    """


def get_latest_attributes(versions: DataFrame, *attributes: str) -> DataFrame:
    """Return each market's key and latest ``attributes``, without reading other attributes."""
    return get_latest_versions(versions, attributes).drop(*VERSION_ORDER)


def get_token_pairs(latest_markets: DataFrame) -> DataFrame:
    """Return the YES/NO pair as ``asset_ids`` for each market with at least two tokens."""
    return latest_markets.filter(array_size("asset_ids") >= 2).select(
        "condition_id", F.slice("asset_ids", 1, 2).alias("asset_ids")
    )


def market_token_index(latest_markets: DataFrame) -> DataFrame:
    """Split the pairs from :func:`get_token_pairs` into ``yes_token`` and ``no_token`` columns."""
    return get_token_pairs(latest_markets).select(
        "condition_id",
        get("asset_ids", 0).alias("yes_token"),
        get("asset_ids", 1).alias("no_token"),
    )


def with_tokens(events: DataFrame, latest_markets: DataFrame) -> DataFrame:
    """Add ``asset_ids``, the current token pair of the event's market, or null if it has none."""
    return skew_aware_join(
        events, broadcast_if_small(get_token_pairs(latest_markets)), ["condition_id"]
    )


def with_tokens_asof_arrival(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``asset_ids`` as of the event's ``received_at``, or null if unknown at that time.

    Most markets never change their tokens, and live events are newer than every version. An
    equi-join resolves those cases, so only the remaining events need the costlier as-of join.
    """
    token_pair = when(array_size("asset_ids") >= 2, F.slice("asset_ids", 1, 2))
    history = versions.select(
        "condition_id", *VERSION_ORDER, token_pair.alias("asset_ids")
    )
    has_changed = F.min(struct("asset_ids")) != F.max(struct("asset_ids"))
    markets = history.groupBy("condition_id").agg(
        struct(
            F.min("updated_at").alias("known_from"),
            when(has_changed, F.max("updated_at")).alias("unsettled_until"),
            F.max(struct(*VERSION_ORDER, "asset_ids"))["asset_ids"].alias("newest"),
        ).alias("_tokens")
    )
    received_at = col("received_at")
    tokens = col("_tokens")
    needs_asof_join = holds(received_at < tokens["unsettled_until"])
    markets = broadcast_if_small(markets)
    events = skew_aware_join(events, markets, ["condition_id"])
    lookup_events = events.filter(~needs_asof_join).withColumn(
        "asset_ids", when(received_at >= tokens["known_from"], tokens["newest"])
    )

    changed_markets = markets.filter(tokens["unsettled_until"].isNotNull())
    asof_events = asof_join(
        events.filter(needs_asof_join),
        skew_aware_join(history, changed_markets, ["condition_id"], "left_semi"),
        ["condition_id"],
        "received_at",
        VERSION_ORDER,
    ).withColumn("asset_ids", col("match.asset_ids"))
    return union_all([lookup_events, asof_events]).drop("_tokens", "match")
