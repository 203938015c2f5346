"""Column expressions for order book metrics.

Each side of a book is an unsorted array of ``(price, size)`` levels. All metrics are computed
within the row, so books are never exploded into levels or shuffled.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_size,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    timestamp_millis,
    transform,
    try_divide,
    when,
)

from marketlake.functions.values import holds, is_positive, parse_decimal, parse_integer

# Maximum distance from the mid price, as a fraction of it, for levels counted in the stored depth.
DEPTH_BAND = 0.05

# Epoch milliseconds at the start of year 1 and the end of year 9999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999

_LevelPredicate = Callable[[Column], Column]


def parse_levels(levels: Column) -> Column:
    """Parse string prices and sizes as doubles; invalid decimals become null."""

    def parse_level(level: Column) -> Column:
        fields = [parse_decimal(level[name]).alias(name) for name in ("price", "size")]
        return when(level.isNotNull(), struct(*fields))

    # Fast path: with only these characters, a cast accepts nothing but decimals and is far
    # cheaper than a higher-order function.
    has_non_numeric_char = concat_ws("", levels["price"], levels["size"]).rlike(
        "[^0-9.eE+-]"
    )
    return when(has_non_numeric_char, transform(levels, parse_level)).otherwise(
        levels.try_cast("array<struct<price: double, size: double>>")
    )


def has_levels(levels: Column) -> Column:
    """Check that a book side is neither null nor empty."""
    return holds(array_size(levels) > 0)


def levels_are_finite(levels: Column) -> Column:
    """Check that every parsed price and size on a book side is finite."""
    values = concat(levels["price"], levels["size"])
    # With no match, array_contains returns null if the array has a null, so nulls fail too.
    return holds(~array_contains(values, math.inf) & ~array_contains(values, -math.inf))


def level_counts(bids: Column, asks: Column) -> tuple[Column, Column]:
    """Count the levels on each side, including duplicate prices."""
    return array_size(bids).cast("bigint"), array_size(asks).cast("bigint")


def best_quotes(bids: Column, asks: Column) -> tuple[Column, Column]:
    """Return the highest bid and the lowest ask, regardless of size."""
    return array_max(bids["price"]), array_min(asks["price"])


def is_uncrossed(bid: Column, ask: Column) -> Column:
    """Check that the best quotes are positive and the book is neither crossed nor locked."""
    return holds((bid > 0) & (bid < ask))


def mid_price(bid: Column, ask: Column) -> Column:
    """Return the midpoint of the best bid and ask."""
    return (bid + ask) / 2.0


def spread_bps(bid: Column, ask: Column) -> Column:
    """Return the bid-ask spread in basis points of the mid price."""
    return try_divide(ask - bid, mid_price(bid, ask)) * 10_000.0


def book_depth(
    bids: Column, asks: Column, mid: Column, band: Column | float = DEPTH_BAND
) -> tuple[Column, Column]:
    """Return the bid and ask dollar depth within ``band`` of the mid price."""

    def sum_notional(levels: Column, in_band: _LevelPredicate) -> Column:
        def add_level(acc: Column, level: Column) -> Column:
            return when(in_band(level), acc + level["price"] * level["size"]).otherwise(
                acc
            )

        return aggregate(levels, lit(0.0), add_level)

    bid_in_band, ask_in_band = _band_predicates(mid, band)
    return sum_notional(bids, bid_in_band), sum_notional(asks, ask_in_band)


def count_levels_in_band(
    bids: Column, asks: Column, mid: Column, band: Column | float = DEPTH_BAND
) -> tuple[Column, Column]:
    """Count the levels on each side that contribute to :func:`book_depth`."""
    bid_in_band, ask_in_band = _band_predicates(mid, band)
    return level_counts(F.filter(bids, bid_in_band), F.filter(asks, ask_in_band))


def _band_predicates(
    mid: Column, band: Column | float
) -> tuple[_LevelPredicate, _LevelPredicate]:
    min_bid = mid * (1.0 - band)
    max_ask = mid * (1.0 + band)
    return lambda bid: bid["price"] >= min_bid, lambda ask: ask["price"] <= max_ask


def book_imbalance(depth_bid: Column, depth_ask: Column) -> Column:
    """Return the bid side's share of total depth, or 0.5 if total depth is not positive."""
    total_depth = depth_bid + depth_ask
    return when(is_positive(total_depth), depth_bid / total_depth).otherwise(0.5)


def parse_book_timestamp(epoch_millis_str: Column) -> Column:
    """Parse integer epoch milliseconds as a timestamp; null if invalid or outside years 1-9999."""
    millis = parse_integer(epoch_millis_str)
    return timestamp_millis(
        when(millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), millis)
    )


def fill_from_ladder(ladder: Column, quantity: Column) -> Column:
    """Fill up to ``quantity`` from the levels in order; return a ``(tokens, dollars)`` struct."""

    def fill_level(acc: Column, level: Column) -> Column:
        fill_size = greatest(lit(0.0), least(level["size"], quantity - acc["tokens"]))
        return struct(
            (acc["tokens"] + fill_size).alias("tokens"),
            (acc["dollars"] + fill_size * level["price"]).alias("dollars"),
        )

    empty_fill = struct(lit(0.0).alias("tokens"), lit(0.0).alias("dollars"))
    return aggregate(ladder, empty_fill, fill_level)


def level_flow(before: Column, after: Column) -> Column:
    """Compute the quantity ``added`` and ``removed`` between two level arrays, netted per price.

    Only positive sizes count. The arrays are concatenated, sorted and aggregated in a single pass.
    """

    def to_signed_levels(levels: Column, sign: float) -> Column:
        def apply_sign(level: Column) -> Column:
            size = sign * greatest(level["size"], lit(0.0))
            return struct(level["price"].alias("price"), size.alias("size"))

        return transform(levels, apply_sign)

    def make_state(*values: Column | float) -> Column:
        names = ("price", "net", "added", "removed")
        return struct(*[lit(value).alias(name) for name, value in zip(names, values)])

    def update_state(
        acc: Column, price: Column | float, size: Column | float, is_same_price: Column
    ) -> Column:
        net = acc["net"]
        added = acc["added"]
        removed = acc["removed"]
        increase = greatest(net, lit(0.0))
        decrease = greatest(-net, lit(0.0))
        return when(
            is_same_price, make_state(price, net + size, added, removed)
        ).otherwise(make_state(price, size, added + increase, removed + decrease))

    return aggregate(
        sort_array(
            concat(to_signed_levels(before, -1.0), to_signed_levels(after, 1.0))
        ),
        make_state(0.0, 0.0, 0.0, 0.0),
        lambda acc, x: update_state(
            acc, x["price"], x["size"], x["price"] == acc["price"]
        ),
        lambda acc: update_state(acc, 0.0, 0.0, lit(False)),
    )
