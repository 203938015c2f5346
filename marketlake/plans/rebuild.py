"""Rebuild the whole store from the scraped data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketlake.functions.times import as_utc
from marketlake.operators.relational import sum_by_key
from marketlake.plans.history import (
    HISTORY_QUARANTINE,
    LOAD_ACCOUNTS,
    MARKET_QUARANTINE,
    UNREADABLE_ROWS,
    import_history,
)
from marketlake.plans.orderbooks import BOOK_FILE_LEDGER, import_book_lines
from marketlake.schemas import PAST_TOKENS, SNAPSHOTS
from marketlake.sources.scrapes import (
    scan_market_meta,
    scan_markets_csv,
    scan_trades_csv,
)
from marketlake.storage.store import Store


def rebuild_store(
    store: Store,
    trades_csv: str,
    markets_csv: str,
    meta_path: str,
    book_lines: DataFrame,
    *,
    now: datetime | None = None,
    meta_format: str = "parquet",
    multi_line: bool = False,
) -> dict[str, int]:
    """Create the store and load markets, trades and books; return each table's row count.

    Books load last because their tokens are looked up in the newly loaded markets. The tables are
    truncated first, so a rerun after an interruption at any step produces the same rows. The
    sources are opened before that, so a mistyped path fails before anything is truncated.
    """
    now = as_utc(now)
    scan_trades_csv(store.spark, trades_csv, multi_line)
    scan_markets_csv(store.spark, markets_csv)
    scan_market_meta(store.spark, meta_path, meta_format)

    store.create()
    quarantine_specs = (
        MARKET_QUARANTINE,
        HISTORY_QUARANTINE,
        *UNREADABLE_ROWS.values(),
    )
    side_table_specs = (*quarantine_specs, BOOK_FILE_LEDGER, LOAD_ACCOUNTS, PAST_TOKENS)
    side_tables = map(store.side_table, filter(store.has_table, side_table_specs))
    # Truncate trades first: if their archive blocks truncation, the other tables are still intact.
    for table in (store.trades, store.snapshots, store.markets, *side_tables):
        table.truncate()

    totals = import_history(
        store,
        trades_csv,
        markets_csv,
        meta_path,
        now=now,
        meta_format=meta_format,
        multi_line=multi_line,
    )
    return totals | {
        SNAPSHOTS.name: import_book_lines(store, book_lines, now).total_rows
    }


def summarize_tables_by_market(store: Store) -> DataFrame:
    """Return per-market row counts for the three main tables, for verifying a rebuild."""
    one = lit(1)
    is_yes = col("is_yes").cast("int")
    count_inputs = [
        store.markets.read().select("condition_id", one.alias("market_rows")),
        store.trades.read().select("condition_id", one.alias("trade_rows")),
        store.snapshots.read().select(
            "condition_id",
            one.alias("snapshot_rows"),
            is_yes.alias("yes_snapshot_rows"),
        ),
    ]
    return sum_by_key(count_inputs, ["condition_id"])
