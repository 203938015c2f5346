"""Load the scraped market listing and trade history.

Loads are append-only and not idempotent: a rerun stores the rows again, and duplicates in the
source are preserved. After an interrupted load, use :func:`reload_trades`.

A row with an unparseable timestamp, number or boolean goes to a separate quarantine table with its
raw text, regardless of any other errors. With ``account`` set, a load also records per-market row
counts in :data:`LOAD_ACCOUNTS`.
"""

import logging
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
)

from marketlake.folders import frozen, create_scratch_folder
from marketlake.functions.times import as_utc, utc_month
from marketlake.operators.markets import validate_listing
from marketlake.operators.rejects import (
    REJECT_REASON_COLUMN,
    filter_accepted,
    count_reject_reasons,
    filter_rejected,
    with_ingested_at,
)
from marketlake.operators.relational import cached, union_all
from marketlake.operators.trades import (
    get_history_rejects,
    validate_history,
    build_market_lookup,
)
from marketlake.schemas import (
    MARKET,
    MARKETS,
    MONTH_COLUMN,
    RAW_TRADES,
    TRADES,
    TableSpec,
)
from marketlake.session import run_concurrently
from marketlake.sources.scrapes import (
    UNREADABLE,
    scan_market_meta,
    scan_markets_csv,
    scan_trades_csv,
)
from marketlake.storage.store import Store

log = logging.getLogger(__name__)

MARKET_QUARANTINE = TableSpec(
    "quarantined_markets",
    {**MARKET, REJECT_REASON_COLUMN: "string"},
    sort_by=("condition_id",),
)
HISTORY_QUARANTINE = TableSpec(
    "quarantined_history",
    {**RAW_TRADES, REJECT_REASON_COLUMN: "string"},
    sort_by=(REJECT_REASON_COLUMN, "market_id", "ts"),
)
UNREADABLE_ROWS = {
    source: TableSpec(
        f"unreadable_{source}",
        {"market_id": "bigint", "bad_values": "array<string>", "raw_row": "string"},
        sort_by=("market_id",),
    )
    for source in (MARKETS.name, TRADES.name)
}
LOAD_ACCOUNTS = TableSpec(
    "load_accounts",
    {
        "source": "string",
        "market_id": "bigint",
        "rows_read": "bigint",
        "rows_loaded": "bigint",
    },
    sort_by=("source", "market_id"),
)

# Target bytes of staged trades to sort per batch, to limit shuffle file size on the executors.
SORT_BYTES = 1 << 40


def import_markets(
    store: Store,
    markets_csv: str,
    meta_path: str,
    now: datetime | None = None,
    meta_format: str = "parquet",
    account: bool = False,
) -> int:
    """Append the listing as market versions timestamped ``now``; return the table's row count.

    Markets with a key and both tokens but no question or creation time are quarantined.
    """
    store.require_tables()
    meta = scan_market_meta(store.spark, meta_path, meta_format)
    with cached(scan_markets_csv(store.spark, markets_csv)) as listing:
        validated = validate_listing(
            listing.filter(isnull(UNREADABLE)), meta, as_utc(now), "id"
        )
        source_rows, validated = (
            df.withColumnRenamed("id", "market_id") for df in (listing, validated)
        )
        run_concurrently(
            store.spark,
            lambda: store.markets.append(filter_accepted(validated)),
            lambda: store.side_table(MARKET_QUARANTINE).append(
                filter_rejected(validated), shuffle=False
            ),
            lambda: _quarantine_unreadable(store, MARKETS.name, source_rows),
        )
        if account:
            _record_load_counts(
                store, MARKETS.name, source_rows, filter_accepted(validated)
            )
    return store.markets.count()


def import_trades(
    store: Store,
    trades_csv: str,
    markets_csv: str,
    now: datetime | None = None,
    multi_line: bool = False,
    account: bool = False,
) -> int:
    """Canonicalize and append the history's valid fills; return the table's row count.

    Markets are looked up in the raw listing, so this does not depend on :func:`import_markets`.
    Every rejected row is quarantined with its reason. The history is parsed, joined and validated
    in one pass and staged in shared scratch space rather than cached on the executors.
    """
    store.require_tables()
    now = as_utc(now)
    staging_folder = create_scratch_folder(store.spark)
    history = scan_trades_csv(store.spark, trades_csv, multi_line)
    with cached(
        build_market_lookup(scan_markets_csv(store.spark, markets_csv))
    ) as markets:
        validated = validate_history(history, markets, unreadable=isnull(UNREADABLE))
        with frozen(
            validated.withColumn(MONTH_COLUMN, utc_month(col("timestamp"))),
            staging_folder,
        ) as validated:
            trades = with_ingested_at(filter_accepted(validated), now)
            rejects = validated.filter(col(REJECT_REASON_COLUMN) != UNREADABLE).select(
                "raw.*", REJECT_REASON_COLUMN
            )

            def append_trades() -> None:
                for month_filter in _month_batch_filters(trades, staging_folder.size()):
                    store.trades.append(trades.filter(month_filter))

            run_concurrently(
                store.spark,
                append_trades,
                lambda: store.side_table(HISTORY_QUARANTINE).append(
                    rejects, shuffle=False
                ),
                lambda: _quarantine_unreadable(store, TRADES.name, validated),
            )
            if account:
                _record_load_counts(store, TRADES.name, history, trades)
    return store.trades.count()


def import_history(
    store: Store,
    trades_csv: str,
    markets_csv: str,
    meta_path: str,
    *,
    skip_markets: bool = False,
    skip_trades: bool = False,
    now: datetime | None = None,
    meta_format: str = "parquet",
    multi_line: bool = False,
    account: bool = False,
) -> dict[str, int]:
    """Check the store, then load markets and trades; return each loaded table's row count."""
    store.require_tables()
    now = as_utc(now)
    totals = {}
    if not skip_markets:
        totals[MARKETS.name] = import_markets(
            store, markets_csv, meta_path, now, meta_format, account
        )
    if not skip_trades:
        totals[TRADES.name] = import_trades(
            store, trades_csv, markets_csv, now, multi_line, account
        )
    return totals


def reload_trades(
    store: Store,
    trades_csv: str,
    markets_csv: str,
    now: datetime | None = None,
    multi_line: bool = False,
) -> int:
    """Truncate the trades table and its quarantine tables, then reload the history.

    Live trades are deleted too. Both CSV headers are read first, so a mistyped path fails before
    anything is truncated.
    """
    store.require_tables()
    scan_trades_csv(store.spark, trades_csv, multi_line)
    scan_markets_csv(store.spark, markets_csv)
    store.trades.truncate()
    for spec in filter(
        store.has_table, (HISTORY_QUARANTINE, UNREADABLE_ROWS[TRADES.name])
    ):
        store.side_table(spec).truncate()
    if store.has_table(LOAD_ACCOUNTS):
        audit_table = store.side_table(LOAD_ACCOUNTS)
        audit_table.reload(audit_table.read().filter(col("source") != TRADES.name))
    return import_trades(store, trades_csv, markets_csv, now, multi_line)


def quarantine_trades(
    store: Store, history: DataFrame, listing: DataFrame
) -> dict[str, int]:
    """Quarantine the rows a load would reject; return the quarantine's row count per reason."""
    quarantine = store.side_table(HISTORY_QUARANTINE)
    quarantine.append(get_history_rejects(history, listing), shuffle=False)
    counts = count_reject_reasons(quarantine.read())
    log.info("history rows in quarantine: %s", counts)
    return counts


def count_unreadable(store: Store) -> dict[str, int]:
    """Count the rows quarantined for an unparseable value, per source."""
    return {
        source: store.side_table(spec).count() if store.has_table(spec) else 0
        for source, spec in UNREADABLE_ROWS.items()
    }


def load_accounts(store: Store) -> DataFrame:
    """Return read, unreadable and loaded row counts and distinct bad values by source and market."""
    unreadable = [
        store.side_table(spec)
        .read()
        .select(lit(source).alias("source"), "market_id", posexplode("bad_values"))
        for source, spec in UNREADABLE_ROWS.items()
    ]
    return (
        union_all([store.side_table(LOAD_ACCOUNTS).read(), *unreadable])
        .groupBy("source", "market_id")
        .agg(
            F.sum("rows_read").alias("rows_read"),
            count_if(col("pos") == 0).alias("rows_unreadable"),
            F.sum("rows_loaded").alias("rows_loaded"),
            sort_array(collect_set("col")).alias("bad_values"),
        )
    )


def _month_batch_filters(trades: DataFrame, size: int) -> Iterator[Column]:
    """Yield filters that group consecutive months into batches of about :data:`SORT_BYTES`.

    ``size`` is the total size of the staged trades in bytes.
    """
    if size <= SORT_BYTES:
        yield lit(True)
        return
    month_counts = sorted(trades.groupBy(MONTH_COLUMN).count().collect())
    max_batch_rows = sum(row_count for _, row_count in month_counts) * SORT_BYTES / size
    batch_months, batch_rows = [], 0
    for month, row_count in month_counts:
        if batch_months and batch_rows + row_count > max_batch_rows:
            yield col(MONTH_COLUMN).isin(batch_months)
            batch_months, batch_rows = [], 0
        batch_months = [*batch_months, month]
        batch_rows = batch_rows + row_count
    yield col(MONTH_COLUMN).isin(batch_months)


def _quarantine_unreadable(store: Store, source: str, df: DataFrame) -> None:
    unreadable = df.filter(isnotnull(UNREADABLE)).select("market_id", f"{UNREADABLE}.*")
    if count := unreadable.count():
        store.side_table(UNREADABLE_ROWS[source]).append(unreadable, shuffle=False)
        log.warning("%d rows of the %s file have unreadable values", count, source)


def _record_load_counts(
    store: Store, source: str, source_rows: DataFrame, loaded: DataFrame
) -> None:
    dfs_by_metric = {"rows_read": source_rows, "rows_loaded": loaded}
    load_counts = (
        union_all(
            df.select("market_id", lit(1).alias(name))
            for name, df in dfs_by_metric.items()
        )
        .groupBy(lit(source).alias("source"), "market_id")
        .agg(*[F.count(name).alias(name) for name in dfs_by_metric])
    )
    store.side_table(LOAD_ACCOUNTS).append(load_counts, shuffle=False)
