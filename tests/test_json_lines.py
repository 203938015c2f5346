"""Fuzz the JVM-side line parser against Python's JSON parser on thousands of mutated lines."""

import json
import math
import random

from marketlake import schemas
from marketlake.operators.book_lines import parse_book_json
from marketlake.operators.books import parse_book_levels
from tests.rows import book_line, collect_dicts, make_df

SCALARS = [None, True, 0, 17, 10**40, 0.25, "", "0.4", "true", "[x", "é\n"]
JSON_FRAGMENTS = [*"{}[],:\"'\\ \tx-", "null", "NaN", "]}", "},{", ",,"]


def make_fuzzed_lines(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)

    def generate_value(depth: int = 2):
        kind = rng.choice(["scalar", "list", "level"]) if depth else "scalar"
        if kind == "list":
            return [generate_value(depth - 1) for _ in range(rng.randrange(3))]
        if kind == "level":
            return {"price": generate_value(depth - 1), "size": generate_value(0)}
        return rng.choice(SCALARS)

    def generate_line() -> str:
        keys = ["market", "asset_id", "timestamp", "bids", "asks", "seal", "line"]
        overrides = {
            key: generate_value() for key in rng.sample(keys, rng.randrange(3))
        }
        text = (
            book_line(**overrides)
            if rng.random() < 0.9
            else json.dumps(generate_value())
        )
        for _ in range(rng.choice([0, 0, 1, 2])):
            pos = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
            text = (
                text[:pos]
                + rng.choice(["", *JSON_FRAGMENTS])
                + text[pos + rng.randrange(3) :]
            )
        return text

    return [generate_line() for _ in range(count)]


def read_in_python(line: str) -> tuple:
    def reject_constant(constant):
        raise ValueError(constant)

    def string_or_none(value):
        return value if isinstance(value, str) else None

    def validate_levels(levels):
        if not isinstance(levels, list):
            return None
        return [
            is_finite_number(level, "price") and is_finite_number(level, "size")
            for level in levels
        ]

    def is_finite_number(level, key):
        try:
            return math.isfinite(float(string_or_none(level[key])))
        except (TypeError, KeyError, ValueError):
            return False

    if not line.strip():
        return ("blank",)
    try:
        book = json.loads(
            line, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return ("bad_json",)
    if not isinstance(book, dict):
        return ("not_object",)
    key_values = [
        string_or_none(book.get(key)) for key in ("market", "asset_id", "timestamp")
    ]
    return (
        *key_values,
        validate_levels(book.get("bids")),
        validate_levels(book.get("asks")),
    )


def parse_with_spark(lines: list[str]) -> list[tuple]:
    def validate_levels(levels):
        return levels and [
            bool(level) and None not in level.values() for level in levels
        ]

    lines_df = make_df(
        schemas.BOOK_LINES,
        [(line_id, "file", line) for line_id, line in enumerate(lines)],
    )
    return [
        (
            (row["line_fault"],)
            if row["line_fault"]
            else (
                row["market"],
                row["asset_id"],
                row["ts_ms"],
                validate_levels(row["bids"]),
                validate_levels(row["asks"]),
            )
        )
        for row in collect_dicts(
            parse_book_levels(parse_book_json(lines_df)), "line_id"
        )
    ]


def test_spark_parser_matches_python_parser_on_fuzzed_lines(spark):
    lines = make_fuzzed_lines(5000)
    results = zip(
        lines, parse_with_spark(lines), map(read_in_python, lines), strict=True
    )
    assert [result for result in results if result[1] != result[2]] == []
