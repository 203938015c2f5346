"""Test batch loads from files on disk, both through the Python API and through the CLI."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
import zstandard
from pyspark.errors import AnalysisException

from marketlake import Store, StoreError, cli, schemas
from marketlake.folders import create_scratch_folder
from marketlake.plans import history, orderbooks, rebuild, retention
from marketlake.plans.orderbooks import BookLoadResult
from marketlake.sources.book_files import list_book_files, scan_books_zstd
from marketlake.storage.tiers import HOT
from tests.rows import (
    NOON,
    at,
    book_event,
    book_line,
    make_df,
    levels,
    trade,
    trade_event,
    trades,
    utc,
    values,
    market_version,
    versions,
)
from tests.stops import Stopped, stop_at_write

MARKETS_CSV = """\
id,condition_id,token1,token2,question,createdAt,closedTime,volume,neg_risk
1,rain,rain-yes,rain-no,Will it rain?,2024-01-01 00:00:00,,5,false
2,snow,snow-yes,snow-no,,2024-01-01 00:00:00,,5,false
"""
TRADES_CSV = """\
timestamp,market_id,nonusdc_side,taker_direction,price,usd_amount,token_amount,transactionHash
2024-01-31 23:59:59.9999,1,token2,BUY,0.25,1,4,a
2024-02-01 00:00:00,2,token1,BUY,0.5,1,2,b
2024-02-01 00:00:00,2,token1,BUY,0.5,1,2,b
2024-02-01 00:00:00,3,token1,BUY,0.5,1,2,c
2024-02-01 00:00:00,1,token1,BUY,0.5,,2,d
"""


@pytest.fixture
def scrape(spark, tmp_path):
    (tmp_path / "markets.csv").write_text(MARKETS_CSV)
    (tmp_path / "trades.csv").write_text(TRADES_CSV)
    make_df(schemas.MARKET_META, [(1, "weather")]).write.parquet(str(tmp_path / "meta"))
    # The malformed lines and the corrupt file are synthetic test data.
    contents = {
        "1": zstandard.compress(
            f"{book_line()}\n\n{{\n{book_line(market='snow')}\n".encode()
        ),
        "10": b"",
        "2": zstandard.compress(book_line().encode()) + b"junk",
        "3": zstandard.compress(book_line(asset_id="rain-no").encode()),
    }
    (tmp_path / "books").mkdir()
    for name, content in contents.items():
        (tmp_path / "books" / f"{name}.jsonl.zst").write_bytes(content)
    names = {
        "trades": "trades.csv",
        "markets": "markets.csv",
        "meta": "meta",
        "books": "books",
    }
    return SimpleNamespace(**{key: str(tmp_path / name) for key, name in names.items()})


def test_history_import_appends_valid_rows_and_quarantines_rejects(store, scrape):
    sources = scrape.trades, scrape.markets, scrape.meta
    assert history.import_history(store, *sources, now=NOON) == {
        "markets": 1,
        "trades": 3,
    }
    assert values(
        store.trades.read(), "yyyymm", "asset_id", "canonical_price", "ingested_at"
    ) == [
        (202401, "rain-no", 0.75, NOON),
        (202402, "snow-yes", 0.5, NOON),
        (202402, "snow-yes", 0.5, NOON),
    ]
    rejects = store.side_table(history.HISTORY_QUARANTINE).read()
    assert values(rejects, "reject_reason") == ["missing_value", "unknown_market"]
    assert values(
        store.side_table(history.MARKET_QUARANTINE).read(), "condition_id"
    ) == ["snow"]
    assert history.import_history(store, *sources, skip_markets=True) == {"trades": 6}
    assert history.import_history(store, *sources, skip_trades=True) == {"markets": 2}


def test_unparseable_rows_are_quarantined_with_raw_text(store, scrape):
    # The malformed rows are synthetic test data.
    bad_market = (
        '3,hail,yes,no,"Hail,\n""soon""?",2024-01-01,03/01/2024 10:00,"1,200.5",1'
    )
    bad_trade = 'pending,1,token9,BUY,"0,45",,2,e'
    Path(scrape.markets).write_text(
        f"{MARKETS_CSV}{bad_market}\n4,fog,a,b,Fog?,2024-01-01,,,\n"
    )
    Path(scrape.trades).write_text(f"{TRADES_CSV}{bad_trade}\n")
    totals = history.import_history(
        store, scrape.trades, scrape.markets, scrape.meta, account=True
    )

    assert totals == {"markets": 2, "trades": 4}
    assert ("fog", 0.0, False) in values(
        store.markets.read(), "condition_id", "volume", "neg_risk"
    )
    assert history.count_unreadable(store) == {"markets": 1, "trades": 1}
    bad_markets_df, bad_trades_df = (
        store.side_table(spec).read() for spec in history.UNREADABLE_ROWS.values()
    )
    assert values(
        bad_markets_df.union(bad_trades_df), "market_id", "bad_values", "raw_row"
    ) == [
        (1, ["timestamp=pending", "price=0,45"], bad_trade),
        (
            3,
            ["closedTime=03/01/2024 10:00", "volume=1,200.5", "neg_risk=1"],
            bad_market,
        ),
    ]
    assert values(
        store.side_table(history.HISTORY_QUARANTINE).read(), "transaction_hash"
    ) == ["d"]
    row_counts_df = (
        history.load_accounts(store).filter("market_id IN (1, 3)").drop("bad_values")
    )
    assert values(row_counts_df, *row_counts_df.columns) == [
        ("markets", 1, 1, 0, 1),
        ("markets", 3, 1, 1, 0),
        ("trades", 1, 3, 1, 1),
        ("trades", 3, 1, 0, 1),
    ]


def test_large_history_is_sorted_in_batches_of_months(store, scrape, monkeypatch):
    monkeypatch.setattr(history, "SORT_BYTES", 1)
    append_calls = []
    original_append = store.trades.append
    monkeypatch.setattr(
        store.trades, "append", lambda df: append_calls.append(original_append(df))
    )
    assert history.import_trades(store, scrape.trades, scrape.markets) == 3
    assert len(append_calls) == 2


def test_import_reports_missing_table_before_writing(store, scrape):
    store.spark.sql(f"DROP TABLE {store.snapshots.tiers[HOT].name}")
    with pytest.raises(StoreError, match="orderbook_snapshots"):
        history.import_history(store, scrape.trades, scrape.markets, scrape.meta)
    assert (store.markets.count(), store.trades.count()) == (0, 0)


def test_reload_overwrites_only_trades_and_requires_readable_source(store, scrape):
    store.trades.append(trades(trade(utc("2020-01-01"))))
    store.markets.append(versions(market_version()))
    with pytest.raises(AnalysisException):
        history.reload_trades(store, scrape.trades + ".typo", scrape.markets)
    assert store.trades.count() == 1
    for _ in range(2):
        assert history.reload_trades(store, scrape.trades, scrape.markets) == 3
    assert store.side_table(history.HISTORY_QUARANTINE).count() == 2
    assert store.markets.count() == 1


def test_reload_fails_if_it_would_duplicate_archived_trades(store, scrape):
    history.import_trades(store, scrape.trades, scrape.markets)
    retention.archive_trades(store, utc("2025-01-31 23:59:59"))
    with pytest.raises(StoreError, match="archived rows"):
        history.reload_trades(store, scrape.trades, scrape.markets)
    assert store.trades.count() == 2


def test_book_import_requires_markets_and_continues_after_failed_file(store, scrape):
    with pytest.raises(StoreError, match="token index is empty"):
        orderbooks.import_orderbook(store, scrape.books)
    store.markets.append(versions(market_version()))
    limited_result = orderbooks.import_orderbook(store, scrape.books, limit_files=2)
    assert limited_result == BookLoadResult(2, 0, 1, 2, 1)
    assert orderbooks.import_orderbook(store, scrape.books) == BookLoadResult(
        4, 1, 2, 2, 3
    )


def test_empty_book_folder_loads_no_rows(store, tmp_path):
    store.markets.append(versions(market_version()))
    assert orderbooks.import_orderbook(store, str(tmp_path)) == BookLoadResult(
        0, 0, 0, 0, 0
    )


def test_rebuild_after_interruption_produces_same_tables(spark, scrape, tmp_path):
    store = Store(spark, str(tmp_path / "rebuilt"), "rebuilt")
    lines = scan_books_zstd(scrape.books, list_book_files(spark, scrape.books))
    sources = scrape.trades, scrape.markets, scrape.meta, lines
    with pytest.raises(Stopped), stop_at_write(5, rows_written=1):
        rebuild.rebuild_store(store, *sources)
    totals = rebuild.rebuild_store(store, *sources)
    assert totals == {"markets": 1, "trades": 3, "orderbook_snapshots": 2}
    per_market = rebuild.summarize_tables_by_market(store).collect()
    assert sorted(per_market) == [("rain", 1, 1, 2, 1), ("snow", 0, 2, 0, 0)]


def test_cli_end_to_end(spark, scrape, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(*args):
        status = cli.main(
            ["--store", str(tmp_path / "cli"), "--database", "cli", *args]
        )
        captured = capsys.readouterr()
        return json.loads(captured.out) if status == 0 else captured.err

    feeds = {
        "versions": versions(market_version()),
        "trades": make_df(schemas.LIVE_TRADES, [trade_event(raw_price=1.5)]),
        "books": make_df(
            schemas.LIVE_BOOKS,
            [book_event(), book_event(2, 40, bids=levels(("0.5", "1")))],
        ),
    }
    for name, df in feeds.items():
        df.write.json(str(tmp_path / "feeds" / name))
    feed_args = [f"--{name}={tmp_path / 'feeds' / name}" for name in feeds]
    csv_args = "--trades", scrape.trades, "--markets", scrape.markets

    scratch_root = Path(create_scratch_folder(spark).path).parent
    scratch_before = set(scratch_root.glob("*"))
    assert "missing tables" in run("import-history", *csv_args, "--meta", scrape.meta)
    assert run("create") == {"markets": 0, "trades": 0, "orderbook_snapshots": 0}
    load_counts = run("import-history", *csv_args, "--meta", scrape.meta)
    assert load_counts == {
        "markets": 1,
        "trades": 3,
        "unreadable": {"markets": 0, "trades": 0},
    }
    assert (
        run("import-books", "--folder", scrape.books, "--limit-files", "1")[
            "rows_loaded"
        ]
        == 1
    )
    assert run("watch-books", "--folder", scrape.books)["orderbook_snapshots"] == 2
    assert run("ingest", *feed_args, "--feed-format=json")["trades"] == 4
    assert "--books" in run("follow", "market_state", feed_args[1])
    run("follow", "minute_bars", feed_args[1], "--feed-format=json")
    assert spark.table("cli.minute_bars").count() == 1
    assert {row["source"]: row["bad_price"] for row in run("check")} == {
        "history": 0,
        "live": 1,
    }
    assert run("backfill", *csv_args) == {"appended": 0}
    assert set(run("repair").values()) == set(run("repair", *csv_args).values()) == {0}

    model_arg = f"--model={tmp_path / 'model'}"
    assert "publish them first" in run(
        "train-direction", model_arg, "--cutoff=2025-01-01"
    )
    make_df(schemas.MARKET_EPOCHS, [(1, "rain", at(10))]).write.parquet(
        str(tmp_path / "epochs")
    )
    assert run("features", f"--epochs={tmp_path / 'epochs'}") == {"epoch_features": 1}
    expected_metrics = {
        "examples": 1,
        "area_under_roc": None,
        "mean_squared_error": 0.25,
    }
    assert run("train-direction", model_arg, "--cutoff=2025-01-01") == expected_metrics
    assert (
        run("score-direction", model_arg, f"--output={tmp_path / 'scores'}")
        == expected_metrics
    )
    assert values(spark.read.parquet(str(tmp_path / "scores")), "epoch_id", "p_up") == [
        (1, 0.5)
    ]
    suggest_args = (
        "--markets",
        scrape.markets,
        "--meta",
        scrape.meta,
        f"--output={tmp_path / 'tags'}",
    )
    suggest_result = run("suggest-categories", *suggest_args, "--cutoff=2025-01-01")
    assert suggest_result == {"markets": 1, "accuracy": None}

    report = run("retention", "--as-of", "2025-01-31T23:59:59")
    assert [row["row_count"] for row in report if row["table_name"] == "trades"] == [
        0,
        3,
        1,
    ]
    assert run("cluster", "--months", "202402")["trades"] == 3
    assert set(scratch_root.glob("*")) == scratch_before
