"""Command-line interface: ``python -m marketlake --store FOLDER COMMAND``."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct, to_json

from marketlake.folders import Folder, scratch_scope
from marketlake.functions.times import as_utc
from marketlake.models import categories, direction
from marketlake.operators.trades import history_trades
from marketlake.plans import (
    features,
    history,
    mending,
    orderbooks,
    rebuild,
    repairs,
    retention,
)
from marketlake.schemas import (
    LIVE_BOOKS,
    LIVE_TRADES,
    MARKET_EPOCHS,
    MARKET_VERSIONS,
    to_ddl,
)
from marketlake.session import build_session
from marketlake.sources.book_files import list_book_files, scan_books_zstd
from marketlake.sources.feeds import read_feed
from marketlake.sources.scrapes import (
    scan_market_meta,
    scan_markets_csv,
    scan_trades_csv,
)
from marketlake.storage.store import Store
from marketlake.storage.tiers import StoreError
from marketlake.streaming import feed_health, market_views, trade_quotes
from marketlake.streaming.book_files import stream_book_files
from marketlake.streaming.ingest import LiveIngestor
from marketlake.streaming.jobs import StreamJob

Options = argparse.Namespace
Report = dict[str, object] | list[dict[str, object]]

_FEEDS = {"versions": MARKET_VERSIONS, "trades": LIVE_TRADES, "books": LIVE_BOOKS}

# Maps each derived table to its streaming job factory and input feeds.
_FOLLOWERS = {
    "minute_bars": (market_views.stream_minute_bars, ["trades"]),
    "market_state": (market_views.stream_market_state, ["trades", "books"]),
    "trade_quotes": (trade_quotes.stream_trade_quotes, ["trades", "books"]),
    "unique_trade_events": (feed_health.stream_drop_replays, ["trades"]),
    "feed_sessions": (feed_health.stream_feed_sessions, ["trades", "books"]),
    "heavy_market_counters": (feed_health.stream_heavy_markets, ["trades"]),
}


def _create(store: Store, options: Options) -> Report:
    """Create any missing parts of the store and report table row counts."""
    return dict(store.create().table_row_counts().collect())


def _import_history(store: Store, options: Options) -> Report:
    """Append the scraped market listing and trade history."""
    totals = history.import_history(
        store,
        options.trades,
        options.markets,
        options.meta,
        skip_markets=options.skip_markets,
        skip_trades=options.skip_trades,
        meta_format=options.meta_format,
        multi_line=options.multi_line,
        account=options.account,
    )
    return totals | {"unreadable": history.count_unreadable(store)}


def _reload_trades(store: Store, options: Options) -> Report:
    """Truncate the trades table and reload the trade history."""
    trade_count = history.reload_trades(
        store, options.trades, options.markets, multi_line=options.multi_line
    )
    return {"trades": trade_count}


def _import_books(store: Store, options: Options) -> Report:
    """Append order books from a folder of zstd files."""
    return asdict(
        orderbooks.import_orderbook(store, options.folder, options.limit_files)
    )


def _rebuild(store: Store, options: Options) -> Report:
    """Truncate the markets, trades and snapshots tables and rebuild them from scraped data."""
    book_lines = scan_books_zstd(
        options.folder, list_book_files(store.spark, options.folder)
    )
    return rebuild.rebuild_store(
        store,
        options.trades,
        options.markets,
        options.meta,
        book_lines,
        meta_format=options.meta_format,
        multi_line=options.multi_line,
    )


def _backfill(store: Store, options: Options) -> Report:
    """Backfill historical trades that the live feed missed."""
    return {
        "appended": repairs.backfill_trade_gaps(
            store, _read_scraped_trades(store, options)
        ).count()
    }


def _repair(store: Store, options: Options) -> Report:
    """Revalidate live events against current tokens, backfill any history, and repair views."""
    if bool(options.trades) != bool(options.markets):
        raise ValueError("give both --trades and --markets, or neither")
    scraped_trades = _read_scraped_trades(store, options) if options.trades else None
    return asdict(mending.repair_store(store, scraped_trades))


def _read_scraped_trades(store: Store, options: Options) -> DataFrame:
    return history_trades(
        scan_trades_csv(store.spark, options.trades, options.multi_line),
        scan_markets_csv(store.spark, options.markets),
    )


def _check(store: Store, options: Options) -> Report:
    """Validate the stored trades and write violations to a side table."""
    count_columns = ("trade_count", *repairs.INVARIANTS, "bad_trades")
    by_source = repairs.check_trade_invariants(store).groupBy("source")
    return _collect_report(
        by_source.agg(*[F.sum(name).alias(name) for name in count_columns])
    )


def _retention(store: Store, options: Options) -> Report:
    """Tier, archive and expire fact table rows, and compact the markets table."""
    return _collect_report(retention.run_retention(store, as_utc(options.as_of)))


def _cluster(store: Store, options: Options) -> Report:
    """Compact the fact tables' small files, clustering by market and time."""
    for table in (store.trades, store.snapshots):
        retention.cluster_by_market_time(table, options.months)
    return dict(store.table_row_counts().collect())


def _ingest(store: Store, options: Options) -> Report:
    """Ingest the metadata, trade and book feeds."""
    feeds = _read_feeds(store, options, list(_FEEDS))
    clock = as_utc if options.retention else None
    return _run_streaming_job(
        store, LiveIngestor(store, *feeds, clock, options.upkeep_every), options
    )


def _watch_books(store: Store, options: Options) -> Report:
    """Load order-book files as they land in a folder."""
    store.require_tables()
    return _run_streaming_job(store, stream_book_files(store, options.folder), options)


def _follow(store: Store, options: Options) -> Report:
    """Keep a derived table up to date from the feeds."""
    store.require_tables()
    job_factory, feed_names = _FOLLOWERS[options.table]
    return _run_streaming_job(
        store, job_factory(store, *_read_feeds(store, options, feed_names)), options
    )


def _features(store: Store, options: Options) -> Report:
    """Publish forecasting features for the given epochs from stored books and live trades."""
    store.require_tables()
    published = features.publish_epoch_features(
        store,
        store.spark.read.schema(to_ddl(MARKET_EPOCHS)).parquet(options.epochs),
        store.snapshots.read(),
        store.trades.read().filter(isnotnull("event_id")),
        store.markets.read(),
    )
    return {features.EPOCH_FEATURES.name: published.count()}


def _train_direction(store: Store, options: Options) -> Report:
    """Train the mid-price direction model on the published features and report its metrics."""
    direction.train_direction_model(
        _read_published_features(store), as_utc(options.cutoff), options.model
    )
    return json.loads(
        Folder(store.spark, options.model).read_note(direction.QUALITY_NOTE)
    )


def _score_direction(store: Store, options: Options) -> Report:
    """Score the published features with a saved model and report evaluation metrics."""
    model = direction.load_direction_model(options.model)
    model.transform(_read_published_features(store)).write.parquet(options.output)
    predictions = store.spark.read.parquet(options.output)
    return asdict(
        direction.evaluate_predictions(direction.build_direction_examples(predictions))
    )


def _suggest_categories(store: Store, options: Options) -> Report:
    """Predict a category for every listed market and report held-out accuracy."""
    predictions = categories.predict_unknown_categories(
        scan_markets_csv(store.spark, options.markets),
        scan_market_meta(store.spark, options.meta, options.meta_format),
        as_utc(options.cutoff),
    )
    predictions.write.parquet(options.output)
    return {
        "markets": predictions.count(),
        "accuracy": categories.held_out_accuracy(predictions),
    }


def _read_published_features(store: Store) -> DataFrame:
    if not store.has_table(features.EPOCH_FEATURES):
        raise StoreError("there are no features yet; publish them first")
    return (
        store.side_table(features.EPOCH_FEATURES)
        .read()
        .select(*features.EPOCH_FEATURES.columns)
    )


def _read_feeds(
    store: Store, options: Options, feed_names: Sequence[str]
) -> list[DataFrame]:
    if missing := [f"--{name}" for name in feed_names if not getattr(options, name)]:
        raise ValueError(f"this job also needs {', '.join(missing)}")
    return [
        read_feed(
            store.spark, getattr(options, name), _FEEDS[name], options.feed_format
        )
        for name in feed_names
    ]


def _run_streaming_job(
    store: Store, job: StreamJob | LiveIngestor, options: Options
) -> Report:
    if options.every:
        job.start(options.every)
        store.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(tidy=not options.no_tidy)
    return dict(store.table_row_counts().collect())


def _collect_report(df: DataFrame) -> Report:
    return [json.loads(row[0]) for row in df.select(to_json(struct("*"))).collect()]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlake")
    parser.add_argument("--store", required=True, help="the store's root folder")
    parser.add_argument(
        "--database", default="marketlake", help="its name in the catalog"
    )
    parser.add_argument("--cold", help="at creation: another root for the cold tier")
    parser.add_argument("--archive", help="at creation: another root for the archive")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def make_parent() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    def add_command(
        name: str,
        handler: Callable[[Store, Options], Report],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    csv = make_parent()
    meta = make_parent()
    books = make_parent()
    stream = make_parent()
    feeds = make_parent()
    csv.add_argument("--trades", required=True, help="the trade history, as CSV")
    csv.add_argument("--markets", required=True, help="the market listing, as CSV")
    csv.add_argument(
        "--multi-line", action="store_true", help="trade fields hold line breaks"
    )
    meta.add_argument("--meta", required=True, help="the table of market categories")
    meta.add_argument("--meta-format", default="parquet")
    books.add_argument("--folder", required=True, help="the folder of order-book files")
    stream.add_argument(
        "--every", help="keep running, with a batch every e.g. '30 seconds'"
    )
    stream.add_argument(
        "--no-tidy", action="store_true", help="catch up without tidying after"
    )
    feeds.add_argument("--trades", required=True, help="the folder of the trade feed")
    feeds.add_argument("--books", help="the folder of the book feed")
    feeds.add_argument("--feed-format", default="parquet")

    model = make_parent()
    cutoff = make_parent()
    output = make_parent()
    model.add_argument("--model", required=True, help="the model's folder")
    cutoff.add_argument(
        "--cutoff",
        required=True,
        type=datetime.fromisoformat,
        help="learn only from before this",
    )
    output.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )

    add_command("create", _create)
    import_parser = add_command("import-history", _import_history, csv, meta)
    import_parser.add_argument("--skip-markets", action="store_true")
    import_parser.add_argument("--skip-trades", action="store_true")
    import_parser.add_argument(
        "--account", action="store_true", help="record each market's row counts"
    )
    add_command("reload-trades", _reload_trades, csv)
    add_command("import-books", _import_books, books).add_argument(
        "--limit-files",
        type=int,
        default=0,
        help="load only so many files; 0 means all",
    )
    add_command("rebuild", _rebuild, csv, meta, books)
    add_command("backfill", _backfill, csv)
    repair_parser = add_command("repair", _repair)
    repair_parser.add_argument("--trades", help="the trade history, as CSV")
    repair_parser.add_argument("--markets", help="the market listing, as CSV")
    repair_parser.add_argument(
        "--multi-line", action="store_true", help="trade fields hold line breaks"
    )
    add_command("check", _check)
    add_command("retention", _retention).add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="ISO time, UTC unless it says; default now",
    )
    add_command("cluster", _cluster).add_argument(
        "--months", type=int, nargs="+", help="such as 202501; default all"
    )
    ingest_parser = add_command("ingest", _ingest, feeds, stream)
    ingest_parser.add_argument(
        "--versions", required=True, help="the folder of the metadata feed"
    )
    ingest_parser.add_argument(
        "--retention", action="store_true", help="age the store between batches"
    )
    ingest_parser.add_argument(
        "--upkeep-every", type=int, default=720, help="batches between two upkeeps"
    )
    add_command("watch-books", _watch_books, books, stream)
    add_command("follow", _follow, feeds, stream).add_argument(
        "table", choices=_FOLLOWERS
    )
    add_command("features", _features).add_argument(
        "--epochs", required=True, help="the epochs, as Parquet"
    )
    add_command("train-direction", _train_direction, model, cutoff)
    add_command("score-direction", _score_direction, model, output)
    add_command(
        "suggest-categories", _suggest_categories, meta, cutoff, output
    ).add_argument("--markets", required=True, help="the market listing, as CSV")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report as JSON, and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("marketlake").setLevel(logging.INFO)
    try:
        spark = build_session()
        store = Store(
            spark, options.store, options.database, options.cold, options.archive
        )
        with scratch_scope():
            print(json.dumps(options.run(store, options)))
    except (StoreError, ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"marketlake: {error}", file=sys.stderr)
        return 1
    return 0
