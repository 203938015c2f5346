"""Storage tiers, each backed by a partitioned Parquet table in the Spark catalog."""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from marketlake.folders import Folder
from marketlake.schemas import TableSpec, to_ddl

HOT, COLD, ARCHIVE = "hot", "cold", "archive"

Partition = tuple[str, int]
"""A tier name and a partition value, which is either a month or a generation."""

_OWNER_MARKER = "_marketlake_table"

# About 500 MB of trade data.
_MAX_ROWS_PER_FILE = 16_000_000
_SMALL_FILE_BYTES = 4 << 20
_MERGE_FILES = 64
_MERGE_SHARE = 0.1

# About 200 MB of trade data per task during the sort. Ranges are split further to use idle cores.
_RANGE_ROWS, _RANGE_PIECES = 400_000, 4


class StoreError(RuntimeError):
    """Raised when the store is not in the state that a job requires."""


@dataclass(frozen=True)
class Database:
    """The catalog database of a store."""

    name: str
    folder: Folder

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def check_location(self) -> None:
        """Raise :class:`StoreError` if a database with this name exists at another location."""
        catalog = self.spark.catalog
        if catalog.databaseExists(self.name):
            location = catalog.getDatabase(self.name).locationUri
            if self.folder.uri not in (location, unquote(location)):
                raise StoreError(f"database {self.name} already exists at {location}")

    def create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_path(self.folder)}"
        )

    def create_view(self, name: str, query: str) -> str:
        """Create the view or update its definition, and return its qualified name."""
        view = f"{self.name}.{name}"
        view_exists = self.spark.catalog.tableExists(view)
        command = "ALTER VIEW" if view_exists else "CREATE VIEW IF NOT EXISTS"
        self.spark.sql(f"{command} {view} AS {query}")
        return view


class Tier:
    """A single storage tier of a table. Rows are only removed through table commands.

    ``on_register`` is called whenever the tier is registered in the catalog.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        spec: TableSpec,
        folder: Folder,
        on_register: Callable[[], None] = lambda: None,
    ):
        self.spark = database.spark
        self.spec = spec
        self.folder = folder
        self.name = f"{database.name}.{name}"
        self._database = database
        self._on_register = on_register

    @property
    def any_partition(self) -> str:
        """A partition filter that matches all rows.

        Spark assumes that a partitioned table without statistics is huge, and only estimates its
        size from the files when there is a partition filter. This lets a small table be broadcast.
        """
        return f"{self.spec.partition} IS NOT NULL"

    def exists(self) -> bool:
        """Return whether the tier was ever created, re-registering it if the catalog lacks it."""
        if self.spark.catalog.tableExists(self.name):
            return True
        if _OWNER_MARKER not in self.folder.names():
            return False
        self._register()
        self.spark.catalog.recoverPartitions(self.name)
        return True

    def create(self) -> None:
        """Create the tier if it does not exist. Fails if its folder contains unrelated files."""
        if self.exists():
            return
        if self.folder.names():
            raise StoreError(
                f"{self.folder.path} holds files that are not a table of this store"
            )
        self.folder.write_note(_OWNER_MARKER)
        self._register()

    def _register(self) -> None:
        # The table must be managed for DROP PARTITION to free storage. A LOCATION clause would
        # make it external, so the location is set afterwards.
        self._database.create()
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name}
            ({to_ddl(self.spec.stored_columns)}, {self.spec.partition} int)
            USING parquet
            OPTIONS (
                compression 'zstd', partitionOverwriteMode 'dynamic', maxRecordsPerFile {_MAX_ROWS_PER_FILE}
            )
            PARTITIONED BY ({self.spec.partition})
            """)
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_path(self.folder)}"
        )
        self._on_register()

    def read(self) -> DataFrame:
        """Refresh and read the tier, including rows written by other sessions such as streams."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).filter(self.any_partition)

    def partitions(self) -> list[int]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(int(row.partition.split("=")[1]) for row in partition_rows)

    def fragmented_partitions(self) -> list[int]:
        """Return the partitions that need small-file compaction, reading only file sizes.

        Compaction rewrites the whole partition, so it is deferred until small files account for a
        significant fraction of its bytes.
        """
        if len(self.read().inputFiles()) < _MERGE_FILES:
            return []
        is_small = col("length") < _SMALL_FILE_BYTES
        small_fraction = F.sum(when(is_small, col("length"))) / F.sum("length")
        needs_compaction = (count_if(is_small) >= _MERGE_FILES) & (
            small_fraction >= _MERGE_SHARE
        )
        files_df = self.spark.read.format("binaryFile").load(self.folder.path)
        partition_flags = (
            files_df.groupBy(self.spec.partition).agg(needs_compaction).collect()
        )
        return [value for value, is_fragmented in partition_flags if is_fragmented]

    def insert(self, df: DataFrame, *, shuffle: bool, overwrite: bool = False) -> None:
        """Write ``df`` as sorted files. With ``overwrite``, replace the partitions written to.

        With ``shuffle``, the files of a partition also cover disjoint key ranges. Range
        partitioning uses the full sort key, so a skewed market is split by time across as many
        tasks as needed, and rows with equal keys are split by their input partition.
        """
        sort_columns = [self.spec.partition, *self.spec.sort_by]
        df = df.select(*self.spec.stored_columns, self.spec.partition)
        if shuffle:
            df = _range_partition(df, sort_columns)
        df.sortWithinPartitions(*sort_columns).write.insertInto(
            self.name, overwrite=overwrite
        )

    def drop_partitions(self, values: Collection[int]) -> None:
        if values:
            clauses = ", ".join(
                f"PARTITION ({self.spec.partition} = {value})" for value in values
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")

    def find_partitions(self) -> None:
        """Recover partitions that an interrupted writer did not register in the catalog."""
        prefix = f"{self.spec.partition}="
        partition_dirs = {
            name for name in self.folder.names() if name.startswith(prefix)
        }
        if (
            partition_dirs
            and self.exists()
            and partition_dirs - {f"{prefix}{n}" for n in self.partitions()}
        ):
            self.spark.catalog.recoverPartitions(self.name)


def _range_partition(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` into partitions of at most about :data:`_RANGE_ROWS` rows.

    By default, Spark caps the number of ranges at the session's shuffle partition count and
    coalesces them by compressed size. Neither bounds the data that a task has to sort, so the
    number of partitions is derived from a row count.
    """
    min_partitions = math.ceil(df.count() / _RANGE_ROWS)
    tagged_df = df.withColumn("_origin", spark_partition_id())
    range_keys = [*sort_columns, "_origin"]
    if min_partitions <= 1:
        return tagged_df.repartitionByRange(*range_keys).drop("_origin")
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min_partitions, min(cores, min_partitions * _RANGE_PIECES))
    return tagged_df.repartitionByRange(num_partitions, *range_keys).drop("_origin")


def _quote_path(folder: Folder) -> str:
    escaped = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
