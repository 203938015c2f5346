"""Column expressions for normalizing trades to the YES token's perspective.

A market has a YES and a NO token, and one of each is worth a dollar together. Buying NO at ``p``
is therefore equivalent to selling YES at ``1 - p``. Trades are normalized once, at load time, so
downstream consumers see a single price convention.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lower, upper, when

from marketlake.functions.values import is_positive, strip

# Taker sides, and the labels for the YES and NO tokens in the trade history.
BUY, SELL = "BUY", "SELL"
YES_LABEL, NO_LABEL = "token1", "token2"


def is_valid_price(price: Column) -> Column:
    """Check that the price is strictly between 0 and 1."""
    return (price > 0) & (price < 1)


def canonical_price(price: Column, is_yes: Column) -> Column:
    """Return the YES-equivalent price, or null if the token is unknown."""
    return when(is_yes, price).when(~is_yes, 1.0 - price)


def normalize_side(side: Column) -> Column:
    """Normalize to ``BUY`` or ``SELL``, ignoring case and surrounding whitespace; else null."""
    normalized = upper(strip(side))
    return when(side.isin(BUY, SELL), side).when(normalized.isin(BUY, SELL), normalized)


def trade_sign(is_yes: Column, side: Column) -> Column:
    """Return +1 if the taker's YES exposure rises and -1 if it falls.

    ``side`` must already be normalized.
    """
    increases_exposure = is_yes == (side == BUY)
    return when(increases_exposure, 1).when(~increases_exposure, -1).cast("tinyint")


def resolve_token_by_id(asset_id: Column, asset_ids: Column) -> Column:
    """Return true for the market's first (YES) token, false for its second (NO), else null."""
    return when(asset_id == get(asset_ids, 0), True).when(
        asset_id == get(asset_ids, 1), False
    )


def resolve_token_by_label(label: Column) -> Column:
    """Return true for the YES label, false for the NO label, else null.

    Matching ignores case and surrounding whitespace.
    """
    normalized = lower(strip(label))
    return when(normalized == YES_LABEL, True).when(normalized == NO_LABEL, False)


def traded_token(is_yes: Column, yes_token: Column, no_token: Column) -> Column:
    """Return the ID of the traded token, or null if ``is_yes`` is null."""
    return when(is_yes, yes_token).when(~is_yes, no_token)


def dollar_volume_for_sign(sign: int) -> Column:
    """Return a canonical trade's dollar volume if its trade sign equals ``sign``, else 0."""
    return when(col("trade_sign") == sign, col("dollar_volume")).otherwise(0.0)


def vwap_weight() -> Column:
    """Return a canonical trade's VWAP weight: its size if positive, else null."""
    return when(is_positive(col("size")), col("size"))
