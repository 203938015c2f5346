import pytest
from pyspark.sql.functions import col, unix_millis

from marketlake import schemas
from marketlake.analytics.liquidity import book_fill_cost
from marketlake.functions.books import parse_book_timestamp
from marketlake.operators.book_lines import (
    audit_files,
    book_import_audit,
    validate_lines,
    filter_loadable_snapshots,
    parse_book_json,
)
from marketlake.operators.books import (
    build_book_snapshots,
    join_books_markets,
    sample_books,
)
from marketlake.operators.rejects import REJECT_REASON_COLUMN, filter_accepted
from tests.rows import (
    at,
    book_event,
    book_line,
    collect_dicts,
    make_df,
    levels,
    snapshot,
    snapshots,
    values,
    market_version,
    versions,
)

LONG_TOKEN = "7" * 77


@pytest.fixture
def latest(spark):
    return versions(
        market_version(), market_version(2, condition_id="lone", asset_ids=["lone-yes"])
    )


def books(*rows):
    return make_df(schemas.LIVE_BOOKS, list(rows))


def lines(texts, file_name="1.jsonl.zst"):
    return make_df(
        schemas.BOOK_LINES, [(n, file_name, text) for n, text in enumerate(texts)]
    )


@pytest.mark.parametrize(
    ("bids", "asks", "measures"),
    [
        (
            [("0.48", "200"), ("0.40", "1000"), ("0.49", "100")],
            [("0.60", "500"), ("0.52", "50"), ("0.51", "100")],
            (0.49, 0.51, 0.5, 400, 145, 77, 145 / 222, 3, 3),
        ),
        ([("0.10", "5")], [("0.90", "5")], (0.1, 0.9, 0.5, 16000, 0, 0, 0.5, 1, 1)),
        (
            [(".475", "1e2")],
            [("0.525", "100.")],
            (0.475, 0.525, 0.5, 1000, 47.5, 52.5, 0.475, 1, 1),
        ),
        (
            [("\t+0.49\xa0", "0")],
            [("0.51", "100")],
            (0.49, 0.51, 0.5, 400, 0, 51, 0, 1, 1),
        ),
        (
            [("0.49", "-200")],
            [("0.51", "100")],
            (0.49, 0.51, 0.5, 400, -98, 51, 0.5, 1, 1),
        ),
    ],
    ids=[
        "unsorted",
        "nothing in the band",
        "on the edge",
        "padded, empty top",
        "negative total",
    ],
)
def test_book_metrics(latest, bids, asks, measures):
    event = book_event(bids=levels(*bids), asks=levels(*asks))
    (row,) = collect_dicts(build_book_snapshots(books(event), latest))
    assert [row[name] for name in schemas.BOOK_METRICS] == pytest.approx(measures)


def test_non_yes_books_are_flagged_without_inverting_prices(latest):
    events = books(
        book_event(1), book_event(2, asset_id="rain-no"), book_event(3, asset_id="odd")
    )
    actual = values(
        build_book_snapshots(events, latest), "event_id", "is_yes", "best_bid"
    )
    assert actual == [(1, True, 0.49), (2, False, 0.49), (3, False, 0.49)]


def test_book_gets_first_matching_reject_reason(latest):
    bad_values = [
        None,
        "",
        "n/a",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "0,45",
        "1_0",
        "1e999",
        "-1e999",
    ]
    bad_values += ["e", "-", ".", "1e", "1.2.3", "1 0", "\x001"]
    cases = [
        ("missing_key", {"market": "", "bids": None}),
        ("missing_key", {"ts_ms": None}),
        ("unknown_market", {"market": "RAIN", "bids": []}),
        ("unknown_market", {"market": "lone"}),
        ("empty_book", {"bids": None, "asks": levels(("x", "1"))}),
        ("empty_book", {"asks": []}),
        ("bad_level", {"bids": [None]}),
        *[
            ("bad_level", {"bids": levels(("0.9", "1"), ("0.1", bad))})
            for bad in bad_values
        ],
        ("bad_quotes", {"bids": levels(("0.51", "1")), "ts_ms": "soon"}),
        ("bad_quotes", {"bids": levels(("0.55", "1"))}),
        ("bad_quotes", {"bids": levels(("0", "1"))}),
        ("bad_timestamp", {"ts_ms": "17.5"}),
        (None, {"asks": levels(("1.5", "1"))}),
    ]
    events = books(
        *[
            book_event(event_id, **overrides)
            for event_id, (_, overrides) in enumerate(cases)
        ]
    )
    actual = values(
        join_books_markets(events, latest), "event_id", REJECT_REASON_COLUMN
    )
    assert [reason for _, reason in actual] == [reason for reason, _ in cases]


def test_book_timestamp_must_be_integer_millis_within_valid_range(spark):
    valid = ["0", "-1", " +17 ", "-62135596800000", "253402300799999"]
    invalid = [
        "-62135596800001",
        "253402300800000",
        "9" * 30,
        "1e3",
        "1.0",
        "2025-01-01",
        "",
    ]
    df = make_df("ms string", [(text,) for text in valid + invalid])
    actual = df.select("ms", unix_millis(parse_book_timestamp(col("ms")))).collect()
    assert dict(actual) == {text: int(text) for text in valid} | dict.fromkeys(invalid)


def test_sampling_keeps_latest_book_per_window(spark):
    df = snapshots(
        snapshot(at(1), event_id=9),
        snapshot(at(29.999), event_id=2),
        snapshot(at(29.999), event_id=3),
        snapshot(at(30), event_id=4),
        snapshot(at(5), event_id=5, asset_id="rain-no"),
    )
    actual = values(sample_books(df), "event_id", "window_start")
    assert actual == [(3, at(0)), (4, at(30)), (5, at(0))]


def test_fill_cost_walks_book_from_best_price(latest):
    event = book_event(
        bids=levels(("0.4", "0"), ("0.3", "-5")),
        asks=levels(("0.7", "100"), ("0.5", "30"), ("0.6", "-9"), ("0.5", "20")),
    )
    costs = book_fill_cost(filter_accepted(join_books_markets(books(event), latest)))
    assert values(costs, "side", "quantity", "filled", "average_price") == [
        ("BUY", 100, 100, pytest.approx(0.6)),
        ("BUY", 5000, 150, pytest.approx(95 / 150)),
        ("SELL", 100, 0, None),
        ("SELL", 5000, 0, None),
    ]


def test_validate_lines_assigns_expected_verdicts(latest):
    # The malformed lines are synthetic test data.
    valid_line = book_line()
    cases = {
        valid_line: "ok",
        f"\xa0\t{valid_line}\r ": "ok",
        book_line(extra={"nested": [1, {"market": 2}]}, seal="x", misfit="y"): "ok",
        book_line(timestamp=1736510400000, bids=[{"price": 0.49, "size": 5}]): "ok",
        book_line(asset_id="true"): "ok",
        book_line(asset_id="[odd]"): "ok",
        '{"market": "snow", ' + valid_line[1:]: "ok",
        '{"bids": 5, ' + valid_line[1:]: "ok",
        "": "blank",
        " \t": "blank",
        valid_line[:-1]: "bad_json",
        valid_line + valid_line: "bad_json",
        f"{valid_line},{valid_line}": "bad_json",
        valid_line + " x": "bad_json",
        valid_line + "]}": "bad_json",
        f'{valid_line}],"line":[{valid_line},{valid_line}': "bad_json",
        valid_line[:-1] + ",}": "bad_json",
        valid_line[:-1] + ', "x": 01}': "bad_json",
        valid_line[:-1] + ', "x": "\\q"}': "bad_json",
        valid_line[:-1] + ', "x": "a\tb"}': "bad_json",
        valid_line[:-1] + " /* note */}": "bad_json",
        valid_line.replace('"', "'"): "bad_json",
        book_line(extra=float("nan")): "bad_json",
        "1 2": "bad_json",
        "nul": "bad_json",
        **dict.fromkeys(
            ["null", "42", "true", '"text"', '""', "[]", f"[{valid_line}]"],
            "not_object",
        ),
        "{}": "missing_key",
        valid_line.replace("market", "Market"): "missing_key",
        book_line(market=["rain"]): "missing_key",
        book_line(asset_id={"id": 1}): "missing_key",
        book_line(asset_id=True): "missing_key",
        book_line(timestamp=""): "missing_key",
        book_line(market=5): "unknown_market",
        book_line(bids="[]"): "empty_book",
        book_line(bids=""): "empty_book",
        book_line(bids={"price": "0.4", "size": "1"}): "empty_book",
        book_line(bids=[7, {"price": "0.4", "size": "1"}]): "bad_level",
        book_line(bids=[["0.4", "1"]]): "bad_level",
        book_line(bids=[{"price": "0.4", "size": True}]): "bad_level",
        book_line(bids=[{"price": ["0.4"], "size": "1"}]): "bad_level",
        book_line(bids=[{"price": "0.4"}]): "bad_level",
        book_line(timestamp=1736510400000.0): "bad_timestamp",
    }
    actual = values(validate_lines(lines(cases), latest), "line_id", "verdict")
    assert dict(zip(cases, [verdict for _, verdict in actual], strict=True)) == cases


def test_unquoted_asset_id_is_parsed_without_precision_loss(spark):
    texts = [
        book_line(asset_id=int(LONG_TOKEN)),
        book_line(asset_id=int(LONG_TOKEN), bids=5),
    ]
    assert values(parse_book_json(lines(texts)), "asset_id") == [LONG_TOKEN, LONG_TOKEN]


def test_non_object_line_fails_entire_file(latest):
    loadable_file_df = lines([book_line(), book_line(), "", "{"], "sound")
    failing_file_df = lines([book_line(), "{", "null"], "spoiled")
    verdicts = validate_lines(loadable_file_df.union(failing_file_df), latest)
    loadable = filter_loadable_snapshots(verdicts, audit_files(verdicts))
    assert values(loadable, "file_name") == ["sound", "sound"]
    audit = book_import_audit(audit_files(verdicts))
    assert values(audit, *audit.columns) == [
        ("sound", 1, 0, 2, 1),
        ("spoiled", 1, 1, 0, 0),
        ("total", 2, 1, 2, 1),
    ]


def test_import_audit_returns_zero_totals_for_empty_input(latest):
    audit = book_import_audit(audit_files(validate_lines(lines([]), latest)))
    assert audit.collect() == [("total", 0, 0, 0, 0)]
