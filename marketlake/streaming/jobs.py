"""Streaming jobs that write to the store's tables with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from marketlake.folders import scratch_scope
from marketlake.storage.store import Store
from marketlake.storage.table import ALL_TIERS, Table

BATCH_ID = "batch_id"

_STARTED = "last_started_batch"
_TIDIED = "last_tidied_batch"


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch. If ``is_replay``, a previous attempt may have written some."""

    rows: DataFrame
    id: int
    is_replay: bool

    def append(self, table: Table, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append ``df`` idempotently, skipping rows that a previous attempt already wrote.

        ``key_columns`` must uniquely identify a row within the batch.
        """
        if self.is_replay:
            written_df = table.read(places=ALL_TIERS).filter(col(BATCH_ID) == self.id)
            # Wrap the join key in a struct to make the comparison null-safe.
            df = df.withColumn("_key", struct(*key_columns)).join(
                written_df.select(struct(*key_columns).alias("_key")),
                "_key",
                "left_anti",
            )
        table.append(df.withColumn(BATCH_ID, lit(self.id)), shuffle=False)
        table.refresh()


class StreamJob:
    """A streaming job that writes each micro-batch of ``source`` to ``tables`` via ``write_batch``.

    ``tidy`` is an optional maintenance callback, such as compaction, and receives the ID of the
    last batch covered by the previous maintenance run. It only sees batches that Spark has
    committed, so it cannot interfere with a replay. The checkpoint is kept in the store because the
    batch IDs in the tables are only meaningful together with it.

    The job holds ``lock`` while processing a batch, so acquiring it gives exclusive access to the
    tables between batches. ``before_batch`` is called without the lock. ``on_close`` releases
    resources shared across batches.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        source: DataFrame,
        tables: Sequence[Table],
        write_batch: Callable[[MicroBatch], None],
        tidy: Callable[[int], None] | None = None,
        on_close: Callable[[], None] = lambda: None,
    ):
        self.lock = Lock()
        self.before_batch: Callable[[], None] = lambda: None
        self._name = f"{store.database.name}.{name}"
        self._folder = store.root / "_streams" / name
        self._source = source
        self._tables = tables
        self._write = write_batch
        self._tidy = tidy
        self._close = on_close

    def start(self, every: str = "30 seconds", tidy_every: int = 120) -> StreamingQuery:
        """Start the query with trigger interval ``every`` and run until stopped.

        Maintenance runs every ``tidy_every`` batches.
        """
        return self._start(tidy_every, processingTime=every)

    def catch_up(self, tidy: bool = True) -> None:
        """Process all available data and stop, then run any pending maintenance if ``tidy``."""
        query = self._start(tidy_every=None, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
            self._close()
        if tidy:
            with self.lock:
                self._tidy_up_to(int(self._folder.read_note(_STARTED) or 0))

    def _start(self, tidy_every: int | None, **trigger_options) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.before_batch()
            with self.lock:
                is_replay = self._folder.read_note(_STARTED) not in (
                    None,
                    str(batch_id - 1),
                )
                if tidy_every and not is_replay:
                    self._tidy_up_to(batch_id - 1, at_least=tidy_every)
                self._folder.write_note(_STARTED, str(batch_id))
                with scratch_scope():
                    self._write(MicroBatch(batch_df, batch_id, is_replay))

        with self.lock:
            for table in self._tables:
                table.recover()
        return (
            self._source.writeStream.queryName(self._name)
            .option("checkpointLocation", (self._folder / "checkpoint").path)
            .foreachBatch(process_batch)
            .trigger(**trigger_options)
            .start()
        )

    def _tidy_up_to(self, committed_batch_id: int, at_least: int = 1) -> None:
        # Default to batch 0: it has nothing to be merged with, so it needs no maintenance.
        last_maintained_id = int(self._folder.read_note(_TIDIED) or 0)
        if self._tidy and committed_batch_id - last_maintained_id >= at_least:
            self._tidy(last_maintained_id)
            self._folder.write_note(_TIDIED, str(committed_batch_id))
