"""Incremental ingestion of order-book files as they land in the scrape folder."""

import logging
import time
from threading import Thread

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from marketlake.folders import frozen, scratch_scope
from marketlake.operators.markets import get_token_pairs
from marketlake.operators.rejects import with_ingested_at
from marketlake.plans.orderbooks import BOOK_FILE_LEDGER, judged_files
from marketlake.sources.book_files import (
    is_ignored_by_file_source,
    list_book_files,
    scan_books_zstd,
    watch_book_files,
)
from marketlake.storage.store import Store
from marketlake.streaming.jobs import MicroBatch, StreamJob
from marketlake.streaming.tokens import KnownTokens

log = logging.getLogger(__name__)

SWEEP_SECONDS = 600

# The batch ID shared by all sweeps, and the marker file recording whether the last one completed.
_SWEEP_BATCH = -1
_SWEEP_NOTE = "sweep"
_FINISHED = "finished"


def stream_book_files(
    store: Store, folder: str, max_files: int | None = None
) -> StreamJob:
    """Ingest each file in the folder once, with the same validation as the batch load.

    A file is recorded in the ledger, as done or failed, after its snapshots are written. Files
    already in the ledger are skipped, so the watcher can take over a folder from a batch load.
    """
    return _BookFileWatcher(store, folder, max_files)


class _BookFileWatcher(StreamJob):
    """Streaming job that loads the files discovered by Spark's file source.

    The few files that the source ignores are picked up by a sweep (a full folder listing), which
    runs at the end of a catch-up and every :data:`SWEEP_SECONDS` while the query is active.
    """

    def __init__(self, store: Store, folder: str, max_files: int | None):
        self._store, self._scrape = store, folder
        self._ledger = store.side_table(BOOK_FILE_LEDGER)
        self._tokens = KnownTokens(store)
        file_stream = watch_book_files(store.spark, folder, max_files).filter(
            ~is_ignored_by_file_source()
        )
        super().__init__(
            store,
            "book_files",
            file_stream,
            [store.snapshots, self._ledger],
            self._load,
            lambda batch_id: self._ledger.merge_small_files(),
            self._tokens.forget,
        )

    def catch_up(self, tidy: bool = True) -> None:
        super().catch_up(tidy)
        self._sweep()
        self._tokens.forget()

    def start(self, every: str = "30 seconds", tidy_every: int = 120) -> StreamingQuery:
        query = super().start(every, tidy_every)
        Thread(target=self._sweep_while_active, args=[query], daemon=True).start()
        return query

    def _sweep_while_active(self, query: StreamingQuery) -> None:
        while query.isActive:
            try:
                self._sweep()
            except Exception:
                log.exception(
                    "the sweep of %s failed; the next one makes up for it", self._scrape
                )
            time.sleep(SWEEP_SECONDS)

    def _sweep(self) -> None:
        with self.lock, scratch_scope():
            files_df = list_book_files(self._store.spark, self._scrape).filter(
                is_ignored_by_file_source()
            )
            is_replay = self._folder.read_note(_SWEEP_NOTE) not in (None, _FINISHED)
            self._folder.write_note(_SWEEP_NOTE)
            self._load(MicroBatch(files_df.drop("file_rank"), _SWEEP_BATCH, is_replay))
            self._folder.write_note(_SWEEP_NOTE, _FINISHED)

    def _load(self, batch: MicroBatch) -> None:
        with frozen(self._not_in_ledger(batch.rows)) as files_df:
            if files_df.isEmpty():
                return
            token_pairs = get_token_pairs(self._tokens.versions())
            if token_pairs.isEmpty():
                token_pairs = self._store.require_token_pairs()
            with judged_files(scan_books_zstd(self._scrape, files_df), token_pairs) as (
                snapshots,
                audit,
            ):
                batch.append(
                    self._store.snapshots,
                    with_ingested_at(snapshots),
                    ["file_name", "line_id"],
                )
                batch.append(self._ledger, with_ingested_at(audit), ["file_name"])

    def _not_in_ledger(self, files_df: DataFrame) -> DataFrame:
        """Return unprocessed files. The ledger is sorted by name, so only their range is read."""
        min_name, max_name = files_df.agg(
            F.min("file_name"), F.max("file_name")
        ).first()
        processed_df = self._ledger.read().filter(
            col("file_name").between(lit(min_name), lit(max_name))
        )
        return files_df.join(processed_df, "file_name", "left_anti")
