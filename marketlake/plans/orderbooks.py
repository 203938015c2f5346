"""Load scraped order books into the snapshots table."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from marketlake.folders import frozen, scratch_scope
from marketlake.functions.times import as_utc
from marketlake.operators.book_lines import (
    audit_files,
    validate_lines,
    filter_loadable_snapshots,
)
from marketlake.operators.rejects import with_ingested_at
from marketlake.schemas import TableSpec
from marketlake.session import run_concurrently
from marketlake.sources.book_files import list_book_files, scan_books_zstd
from marketlake.storage.store import Store

BOOK_FILE_LEDGER = TableSpec(
    name="book_file_ledger",
    columns={
        "file_name": "string",
        "failed": "boolean",
        "rows_kept": "bigint",
        "lines_skipped": "bigint",
        "ingested_at": "timestamp",
    },
    sort_by=("file_name",),
    bookkeeping={"batch_id": "bigint"},
)


@dataclass(frozen=True)
class BookLoadResult:
    """Metrics for one load, and the resulting row count of the snapshots table."""

    files_done: int
    files_failed: int
    rows_loaded: int
    lines_skipped: int
    total_rows: int


def import_orderbook(
    store: Store, folder: str, limit_files: int = 0, now: datetime | None = None
) -> BookLoadResult:
    """Load a folder's order book files, or only the first ``limit_files`` by name for a trial."""
    with scratch_scope():
        files = list_book_files(store.spark, folder, limit_files)
        return import_book_lines(store, scan_books_zstd(folder, files), now)


def import_book_lines(
    store: Store, lines: DataFrame, now: datetime | None = None
) -> BookLoadResult:
    """Load JSON lines, each with its ``file_name`` and ``line_id``.

    Invalid lines are skipped. A failed file contributes no rows and does not stop the load. Each
    file's outcome is appended to the ledger table.
    """
    store.require_tables()
    now = as_utc(now)
    with judged_files(lines, store.require_token_pairs()) as (snapshots, file_audit):
        store.snapshots.append(with_ingested_at(snapshots, now))
        totals = file_audit.agg(
            F.count("*"), count_if("failed"), F.sum("rows_kept"), F.sum("lines_skipped")
        )
        _, counts, total_rows = run_concurrently(
            store.spark,
            lambda: store.side_table(BOOK_FILE_LEDGER).append(
                with_ingested_at(file_audit, now), shuffle=False
            ),
            totals.first,
            store.snapshots.count,
        )
    return BookLoadResult(*[count or 0 for count in counts], total_rows)


@contextmanager
def judged_files(
    lines: DataFrame, pairs: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Validate the lines and yield the loadable snapshots and a per-file audit.

    The parsed lines and the audit are each computed once and materialized in shared scratch space.
    """
    with frozen(validate_lines(lines, pairs)) as validated, frozen(
        audit_files(validated)
    ) as file_audit:
        yield filter_loadable_snapshots(validated, file_audit), file_audit
