"""The store: a root folder and catalog database holding the trade, snapshot and market tables."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from marketlake.folders import Folder, create_scratch_folder
from marketlake.operators.markets import markets_latest_view_sql, get_token_pairs
from marketlake.operators.relational import prune_dimension, union_all
from marketlake.schemas import (
    MARKETS,
    MONTH_COLUMN,
    REPLACED_SAMPLES,
    SNAPSHOTS,
    TRADES,
    TableSpec,
)
from marketlake.session import configure
from marketlake.storage.table import Table
from marketlake.storage.tiers import ARCHIVE, COLD, HOT, Database, StoreError

LATEST_VIEW = "markets_latest"

_TIER_ROOTS_FILE = "_tier_roots.json"


class Store:
    """A handle to the store under ``root``. Constructing it does not write anything.

    ``cold_root`` and ``archive_root`` can place older facts on cheaper storage, and default to
    folders under ``root``. They are fixed when the store is created and can be omitted afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "marketlake",
        cold_root: str | None = None,
        archive_root: str | None = None,
    ):
        if not (database.isascii() and database.isidentifier()):
            raise ValueError(f"not a valid database name: {database!r}")
        self.spark = configure(spark)
        self.root = Folder(spark, root)
        self.database = Database(database, self.root / "_catalog")
        self.database.check_location()

        self._own_roots = self._settle_roots({COLD: cold_root, ARCHIVE: archive_root})
        self.markets = self._table(MARKETS)
        self.trades = self._table(TRADES, COLD, ARCHIVE)
        self.snapshots = self._table(
            SNAPSHOTS, COLD, withdrawn=self._table(REPLACED_SAMPLES)
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared scratch space, for trial runs."""
        folder = create_scratch_folder(spark)
        return cls(
            spark, folder.path, f"scratch_{folder.path.rsplit('/', 1)[1]}"
        ).create()

    @property
    def main_tables(self) -> tuple[Table, Table, Table]:
        return self.markets, self.trades, self.snapshots

    def create(self) -> "Store":
        """Create the database, the three main tables and the view if they do not exist."""
        if not self.root.read_note(_TIER_ROOTS_FILE):
            self.root.write_note(_TIER_ROOTS_FILE, json.dumps(self._own_roots))
        for table in self.main_tables:
            table.create()
        self.markets_latest()
        return self

    def open(self) -> "Store":
        """Register the tables and the view of an existing store in this session's catalog."""
        self.require_tables()
        for table in self.main_tables:
            table.publish()
            table.refresh()
        self.markets_latest()
        return self

    def require_tables(self) -> None:
        """Raise a ``StoreError`` listing the missing main tables, if there are any."""
        if missing := [
            table.spec.name for table in self.main_tables if not table.exists()
        ]:
            raise StoreError(
                f"missing tables: {', '.join(missing)}; create the store first"
            )

    def side_table(self, spec: TableSpec) -> Table:
        """Return an auxiliary table, such as a quarantine table, creating it on first use."""
        return self._table(spec).create()

    def has_table(self, spec: TableSpec) -> bool:
        """Return whether an auxiliary table exists."""
        return self._table(spec).exists()

    def markets_latest(self) -> DataFrame:
        """Return the view with the latest row for each market, creating it if needed."""
        if not self.markets.exists():
            raise StoreError(f"missing table: {MARKETS.name}")
        tier = self.markets.tiers[HOT]
        view = f"{self.database.name}.{LATEST_VIEW}"
        if not self.spark.catalog.tableExists(view):
            versions_sql = f"(SELECT * FROM {tier.name} WHERE {tier.any_partition})"
            self.database.create_view(
                LATEST_VIEW, markets_latest_view_sql(versions_sql)
            )
        self.markets.refresh()
        return self.spark.table(view)

    def tokens_for(self, df: DataFrame) -> DataFrame:
        """Return the current ``asset_ids`` of the markets referenced in ``df``."""
        tokens = self.markets_latest().select("condition_id", "asset_ids")
        return prune_dimension(tokens, df.select("condition_id"))

    def require_token_pairs(self) -> DataFrame:
        """Return the current token pairs. Raise if empty, as a book load would skip every line."""
        pairs = get_token_pairs(self.markets_latest())
        if pairs.isEmpty():
            raise StoreError("the market token index is empty; load the markets first")
        return pairs

    def table_row_counts(self) -> DataFrame:
        """Return the ``table_name`` and total ``row_count`` of each main table."""
        return union_all(
            table.read().agg(
                lit(table.spec.name).alias("table_name"), count("*").alias("row_count")
            )
            for table in self.main_tables
        )

    def describe(self) -> DataFrame:
        """List each public table and view with its kind, monthly partitioning flag and row count.

        A multi-tier table is reported as one object, with the partitioning of its hot tier.
        """
        catalog = self.spark.catalog
        hot_tables = {table.name: table.tiers[HOT].name for table in self.main_tables}
        tier_tables = {
            tier.name for table in self.main_tables for tier in table.tiers.values()
        }
        summaries = []
        for entry in catalog.listTables(self.database.name):
            name = f"{self.database.name}.{entry.name}"
            if entry.isTemporary or name in tier_tables - hot_tables.keys():
                continue
            physical_name = hot_tables.get(name, name)
            catalog.refreshTable(physical_name)
            is_view = catalog.getTable(physical_name).tableType == "VIEW"
            partition_cols = [
                c.name for c in catalog.listColumns(physical_name) if c.isPartition
            ]
            summaries.append(
                self.spark.table(name).agg(
                    lit(entry.name).alias("object_name"),
                    lit("view" if is_view else "table").alias("kind"),
                    lit(MONTH_COLUMN in partition_cols).alias("monthly"),
                    count("*").alias("row_count"),
                )
            )
        return union_all(summaries)

    def _settle_roots(self, overrides: dict[str, str | None]) -> dict[str, str]:
        """Resolve custom tier roots. Reject changes, which would hide a tier's existing rows."""
        requested = {
            tier: Folder(self.spark, path).uri
            for tier, path in overrides.items()
            if path
        }
        saved_json = self.root.read_note(_TIER_ROOTS_FILE)
        roots = json.loads(saved_json) if saved_json else requested
        if requested.items() - roots.items():
            raise StoreError(
                f"the store was created with other tier roots: {roots or 'defaults'}"
            )
        return roots

    def _table(
        self, spec: TableSpec, *extra_tiers: str, withdrawn: Table | None = None
    ) -> Table:
        roots = {
            tier: Folder(self.spark, self._own_roots.get(tier, (self.root / tier).path))
            for tier in (HOT, *extra_tiers)
        }
        return Table(self.database, spec, roots, self.root / "_staging", withdrawn)
