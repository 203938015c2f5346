"""Generate small synthetic raw tables with many edge cases and key collisions.

Values are drawn from short lists, so ties, duplicates, shared tokens and boundary timestamps
are common.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from marketlake.queries.dataset import TABLES
from tests.rows import make_df, levels, utc

MARKETS = ["a", "a", "a", "A", "a ", "é", "\U0001f327", "￥"]
TIMESTAMPS = [
    "1969-12-31 23:59:30",
    "2024-02-28 12:00",
    "2024-02-29 12:00",
    "2024-08-31 12:00",
    "2024-11-01",
    "2025-01-01",
    "2025-01-01",
    "2025-02-25 12:00",
]
OFFSET_SECONDS = [
    -300,
    -120,
    -60,
    -60,
    -30,
    -0.001,
    -1e-6,
    0,
    0,
    1e-6,
    0.999,
    1,
    30,
    60,
    60.001,
    120,
    300,
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_edge_case(default, *edge_cases):
        return default if rng.random() < 0.93 else choice(edge_cases)

    def random_timestamp():
        return utc(choice(TIMESTAMPS)) + timedelta(seconds=choice(OFFSET_SECONDS))

    def random_version_time():
        return random_timestamp().replace(microsecond=0)

    def random_token(market):
        return maybe_edge_case(market + choice("yn"), None, "", "ay", "stray")

    def random_side():
        return maybe_edge_case(
            choice(["BUY", "SELL"]), None, "", "buy", " SELL", "BUY\n", "hold"
        )

    def random_price():
        return maybe_edge_case(choice([0.25, 0.5, 0.625]), None, 0.0, 1.0, -0.5)

    def random_amount():
        return maybe_edge_case(choice([1.0, 4.0]), None, 0.0, -2.0)

    def random_tx_hash():
        return maybe_edge_case(
            f"t{rng.randrange(25)}", None, "", 'with "quotes", and\nlines'
        )

    def random_book_side(prices):
        pairs = [
            (choice(prices), choice(["50", "80", "1e3", " 20 ", "0", "-30"]))
            for _ in range(rng.randint(1, 4))
        ]
        return maybe_edge_case(
            levels(*pairs), None, [], [None], levels(("NaN", "1")), levels(("0.5", "1"))
        )

    def make_book():
        market = choice(MARKETS)
        millis = str(int(random_timestamp().timestamp() * 1000))
        return {
            "market": maybe_edge_case(market, None, "", "other"),
            "asset_id": random_token(market),
            "ts_ms": maybe_edge_case(
                millis, None, "", "1.5", "-62135596800000", "253402300700000"
            ),
            "bids": random_book_side(["0.49", ".475", "0.46", "0.3"]),
            "asks": random_book_side(["0.51", "0.525", "0.54", "1.2"]),
        }

    def make_raw_market(_):
        market_id = rng.randrange(14)
        market = MARKETS[market_id % len(MARKETS)]
        return {
            "id": market_id,
            "condition_id": maybe_edge_case(market, None, ""),
            "token1": maybe_edge_case(market + "y", None, "", market + "n"),
            "token2": maybe_edge_case(market + "n", None, "", "ay"),
            "question": maybe_edge_case(
                choice(["Rain?", ' "Snow",\r\n\\ or not? ']), None, "", " "
            ),
            "created_at": maybe_edge_case(random_timestamp(), None),
            "closed_time": choice([random_timestamp(), None]),
            "volume": random_amount(),
            "neg_risk": choice([True, False, None]),
        }

    def make_market_meta(_):
        return rng.randrange(16), choice(["weather", "Sports ", "", None])

    def make_market_version(version_id):
        market = choice([*MARKETS, ""])
        asset_ids = [market + "y", market + "n"]
        return {
            "version_id": version_id,
            "condition_id": market,
            "asset_ids": maybe_edge_case(
                choice([asset_ids, asset_ids, asset_ids[::-1]]),
                [],
                asset_ids[:1],
                [*asset_ids, "stray"],
            ),
            "question": maybe_edge_case("Rain?", "rain?", ""),
            "category": choice(["weather", "weather", "unknown", ""]),
            "resolution_time": choice([random_version_time(), None]),
            "created_at": random_version_time(),
            "volume": choice([0.0, 5.0]),
            "neg_risk": False,
            "active": maybe_edge_case(True, False),
            "end_date_iso": "",
            "updated_at": maybe_edge_case(random_version_time(), random_timestamp()),
        }

    def make_raw_trade(_):
        token_label = maybe_edge_case(
            choice(["token1", "token2"]), None, "", "Token1", "token2\t"
        )
        market_id = maybe_edge_case(rng.randrange(15), None)
        ts = maybe_edge_case(random_timestamp(), None)
        return (
            ts,
            market_id,
            token_label,
            random_side(),
            random_price(),
            random_amount(),
            random_amount(),
            random_tx_hash(),
        )

    def make_trade_event(event_id):
        market = choice(MARKETS)
        condition_id = maybe_edge_case(market, None, "", "other")
        ts = maybe_edge_case(random_timestamp(), None)
        return (
            event_id,
            condition_id,
            random_token(market),
            random_price(),
            random_amount(),
            random_side(),
            ts,
            random_tx_hash(),
            random_timestamp(),
        )

    def make_book_line(line_id):
        text = json.dumps(
            {key.replace("ts_ms", "timestamp"): v for key, v in make_book().items()}
        )
        return (
            line_id,
            f"file {line_id % 40}",
            maybe_edge_case(text, "", text[:-1], text * 2, "null", " {} "),
        )

    table_specs = {
        "raw_markets": (24, make_raw_market),
        "market_meta": (16, make_market_meta),
        "market_versions": (90, make_market_version),
        "raw_trades": (1500, make_raw_trade),
        "live_trades": (900, make_trade_event),
        "live_books": (
            900,
            lambda n: make_book() | {"event_id": n, "received_at": random_timestamp()},
        ),
        "book_lines": (300, make_book_line),
        "market_epochs": (
            300,
            lambda n: (n, choice([*MARKETS, "other"]), random_timestamp()),
        ),
    }
    for name, (count, make_row) in table_specs.items():
        rows = [make_row(row_id) for row_id in rng.sample(range(-count, count), count)]
        pq.write_table(
            make_df(TABLES[name], rows).toArrow(), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
