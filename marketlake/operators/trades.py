"""Canonicalize historical and live trades to the YES token's perspective.

There are three code paths. The bulk path does no validation and runs after a strict filter. The
lenient history path and the live event path ignore case and padding and report a reject reason.
"""

from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    assert_true,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    format_string,
    lit,
    row_number,
    struct,
    when,
)

from marketlake.functions.times import truncate_to_millis
from marketlake.functions.trades import (
    BUY,
    NO_LABEL,
    SELL,
    YES_LABEL,
    canonical_price,
    is_valid_price,
    normalize_side,
    resolve_token_by_id,
    resolve_token_by_label,
    trade_sign,
    traded_token,
)
from marketlake.functions.values import holds, is_non_empty, is_positive, null_if_empty
from marketlake.operators.rejects import (
    REJECT_REASON_COLUMN,
    filter_accepted,
    conform_to_schema,
    first_failed_check,
    all_not_null,
    filter_rejected,
)
from marketlake.operators.relational import broadcast_if_small, skew_aware_join
from marketlake.schemas import RAW_TRADES, TRADE, TRADES

OnError = Literal["raise", "flag"]


def _bulk_checks() -> dict[str, Column]:
    return {
        "bad_label": col("nonusdc_side").isin(YES_LABEL, NO_LABEL),
        "bad_side": col("taker_direction").isin(BUY, SELL),
        "bad_price": is_valid_price(col("price")),
    }


def filter_valid_trades(history: DataFrame) -> DataFrame:
    """Keep history rows whose label and direction match exactly and whose price is in (0, 1)."""
    for check in _bulk_checks().values():
        history = history.filter(check)
    return history


def join_trades_markets(history: DataFrame, listing: DataFrame) -> DataFrame:
    """Inner join the listing to add the market key and both tokens.

    Trades in unlisted markets are dropped, and duplicate listing ids produce duplicate rows.
    """
    markets = listing.select(
        col("id").alias("market_id"), "condition_id", "token1", "token2"
    )
    return skew_aware_join(history, broadcast_if_small(markets), ["market_id"], "inner")


def bulk_canonical_columns() -> dict[str, Column]:
    """Return the canonical column expressions for history rows, without validation.

    Any label other than YES is treated as NO, and any direction other than BUY as SELL.
    """
    is_yes = col("nonusdc_side").eqNullSafe(YES_LABEL)
    return {
        "is_yes": is_yes,
        "canonical_price": canonical_price(col("price"), is_yes),
        "trade_sign": trade_sign(is_yes, coalesce("taker_direction", lit(SELL))),
    }


def canonicalize_bulk(history: DataFrame) -> DataFrame:
    """Add :func:`bulk_canonical_columns` and ``asset_id`` to history rows that have both tokens."""
    return history.withColumns(bulk_canonical_columns()).withColumn(
        "asset_id", traded_token(col("is_yes"), col("token1"), col("token2"))
    )


def to_trade_schema(history: DataFrame) -> DataFrame:
    """Map canonicalized history rows to the trade schema, using the scraped dollar amount as is."""
    return history.withColumns(_trade_columns()).select(*TRADE)


def _trade_columns() -> dict[str, Column]:
    return {
        "condition_id": null_if_empty(col("condition_id")),
        "asset_id": null_if_empty(col("asset_id")),
        "size": col("token_amount"),
        "dollar_volume": col("usd_amount"),
        "side": col("taker_direction"),
        "timestamp": col("ts"),
        "transaction_hash": null_if_empty(col("transaction_hash")),
    }


def history_trades(
    history: DataFrame, listing: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return the rows the history load stores: all valid, complete fills, including duplicates."""
    joined = join_trades_markets(filter_valid_trades(history), listing)
    return filter_accepted(
        conform_to_schema(to_trade_schema(canonicalize_bulk(joined)), TRADES, now)
    )


def get_history_rejects(history: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each row that :func:`history_trades` excludes, once, with its reject reason."""
    return filter_rejected(
        validate_history(history, build_market_lookup(listing))
    ).select("raw.*", REJECT_REASON_COLUMN)


def build_market_lookup(listing: DataFrame) -> DataFrame:
    """Deduplicate the listing into a lookup for :func:`validate_history`, joined on ``market_id``.

    Each distinct row has its occurrence count in ``copies``, plus a flag per token indicating
    whether any row with the same id has both that token and a market key.
    """
    market_columns = ("condition_id", "token1", "token2")
    market_window = Window.partitionBy("market_id")
    has_key = is_non_empty(col("condition_id"))
    return (
        listing.groupBy(col("id").alias("market_id"), *market_columns)
        .agg(count("*").cast("int").alias("copies"))
        .withColumns(
            {
                "serves_yes": bool_or(has_key & is_non_empty(col("token1"))).over(
                    market_window
                ),
                "serves_no": bool_or(has_key & is_non_empty(col("token2"))).over(
                    market_window
                ),
                "is_first": row_number().over(market_window.orderBy(*market_columns))
                == 1,
            }
        )
    )


def validate_history(
    history: DataFrame, markets: DataFrame, **priority_checks: Column
) -> DataFrame:
    """Compute :func:`history_trades` and its rejects in one join with :func:`build_market_lookup`.

    Accepted rows have the trade columns. Each rejected row appears once, with its original values
    in the ``raw`` struct and a ``reject_reason``. ``market_id`` and any columns outside the raw
    trade schema are preserved.
    """
    is_yes = col("nonusdc_side") == YES_LABEL
    reason = first_failed_check(
        **priority_checks,
        **_bulk_checks(),
        unknown_market=col("copies").isNotNull(),
        incomplete_market=when(is_yes, col("serves_yes")).otherwise(col("serves_no")),
        missing_value=all_not_null(["ts", "usd_amount", "token_amount"])
        & is_non_empty(col("transaction_hash")),
    )
    is_rejected = col(REJECT_REASON_COLUMN).isNotNull()
    copies = (
        when(is_rejected, coalesce("is_first", lit(True)).cast("int"))
        .when(all_not_null(["condition_id", "asset_id"]), col("copies"))
        .otherwise(0)
    )
    extra_columns = [name for name in history.columns if name not in RAW_TRADES]
    return (
        skew_aware_join(history, broadcast_if_small(markets), ["market_id"])
        .withColumn(REJECT_REASON_COLUMN, reason)
        .withColumn("raw", when(is_rejected, struct(*RAW_TRADES)))
        .transform(canonicalize_bulk)
        .withColumns(_trade_columns() | {"timestamp": truncate_to_millis(col("ts"))})
        .withColumn("_copy", explode(array_repeat(lit(True), copies)))
        .select(*TRADE, REJECT_REASON_COLUMN, "raw", "market_id", *extra_columns)
    )


def canonicalize_history(history: DataFrame, on_error: OnError = "raise") -> DataFrame:
    """Leniently canonicalize history rows that include their market's key and tokens.

    An invalid label or direction fails the job, reporting the value. With ``on_error="flag"`` the
    row gets a ``reject_reason`` and null derived columns instead. Other nulls pass through.
    """
    label = col("nonusdc_side")
    direction = col("taker_direction")
    is_yes, side = col("is_yes"), col("side")
    validated = history.withColumns(
        {"is_yes": resolve_token_by_label(label), "side": normalize_side(direction)}
    ).withColumn(
        REJECT_REASON_COLUMN,
        first_failed_check(bad_label=is_yes.isNotNull(), bad_side=side.isNotNull()),
    )
    derived_columns = {
        "asset_id": traded_token(is_yes, col("token1"), col("token2")),
        "is_yes": is_yes,
        "canonical_price": canonical_price(col("price"), is_yes),
        "side": side,
        "trade_sign": trade_sign(is_yes, side),
    }
    passthrough_columns = {
        "size": col("token_amount"),
        "dollar_volume": col("usd_amount"),
        "timestamp": truncate_to_millis(col("ts")),
    }
    return (
        _apply_error_policy(validated, on_error, bad_label=label, bad_side=direction)
        .withColumns(_null_if_rejected(derived_columns) | passthrough_columns)
        .select(*TRADE, REJECT_REASON_COLUMN)
    )


def validate_trade_events(events: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` to live trades that have ``asset_ids``, changing nothing else."""
    reason = first_failed_check(
        unknown_market=array_size("asset_ids") >= 2,
        foreign_token=resolve_token_by_id(
            col("asset_id"), col("asset_ids")
        ).isNotNull(),
        bad_side=normalize_side(col("side")).isNotNull(),
        missing_value=all_not_null(["raw_price", "size", "ts", "transaction_hash"]),
    )
    return events.withColumn(REJECT_REASON_COLUMN, reason)


def canonicalize_events(events: DataFrame, on_error: OnError = "raise") -> DataFrame:
    """Canonicalize batch or streaming live trades that include their market's ``asset_ids``.

    Dollar volume is the raw price times the size. A token that does not belong to the market or an
    invalid side fails the job, reporting the value, unless ``on_error="flag"``. Every event that
    cannot be stored has a ``reject_reason`` and null derived columns.
    """
    is_yes = resolve_token_by_id(col("asset_id"), col("asset_ids"))
    side = normalize_side(col("side"))
    price = col("raw_price")
    derived_columns = {
        "is_yes": is_yes,
        "canonical_price": canonical_price(price, is_yes),
        "dollar_volume": price * col("size"),
        "side": side,
        "trade_sign": trade_sign(is_yes, side),
    }
    passthrough_columns = {"price": price, "timestamp": truncate_to_millis(col("ts"))}
    validated = validate_trade_events(events)
    return (
        _apply_error_policy(
            validated, on_error, foreign_token=col("asset_id"), bad_side=col("side")
        )
        .withColumns(_null_if_rejected(derived_columns) | passthrough_columns)
        .select("event_id", *TRADE, REJECT_REASON_COLUMN)
    )


def live_trades(events: DataFrame) -> DataFrame:
    """Return the rows that live ingestion stores, given events that include ``asset_ids``."""
    return filter_accepted(canonicalize_events(events, on_error="flag"))


def flag_invariants(trades: DataFrame) -> DataFrame:
    """Add one boolean column per canonical trade invariant, true where it is violated."""
    return trades.withColumns(
        {
            "bad_price": ~holds(is_valid_price(col("canonical_price"))),
            "bad_sign": ~holds(col("trade_sign").isin(-1, 1)),
            "bad_volume": ~holds(is_positive(col("dollar_volume"))),
        }
    )


def _null_if_rejected(columns: dict[str, Column]) -> dict[str, Column]:
    return {
        name: when(col(REJECT_REASON_COLUMN).isNull(), value)
        for name, value in columns.items()
    }


def _apply_error_policy(
    validated: DataFrame, on_error: OnError, **values_by_reason: Column
) -> DataFrame:
    """Fail on the given reject reasons when ``on_error="raise"``.

    The assertion runs in a filter so that column pruning cannot remove it.
    """
    if on_error == "flag":
        return validated
    if on_error != "raise":
        raise ValueError(f"on_error must be 'raise' or 'flag', got {on_error!r}")
    for reason, value in values_by_reason.items():
        message = format_string(f"{reason}: '%s' in market %s", value, "condition_id")
        validated = validated.filter(
            assert_true(~col(REJECT_REASON_COLUMN).eqNullSafe(reason), message).isNull()
        )
    return validated
