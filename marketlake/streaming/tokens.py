"""Market token caches that let a stream avoid scanning every market version in each batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct

from marketlake.folders import WorkFolder, materialize, create_scratch_folder
from marketlake.operators.markets import VERSION_ORDER, get_latest_versions
from marketlake.operators.relational import (
    exceeds_broadcast_threshold,
    skew_aware_join,
    prune_dimension,
    union_all,
)
from marketlake.schemas import PAST_TOKENS
from marketlake.storage.store import Store
from marketlake.storage.tiers import HOT


class KnownTokens:
    """A small, incrementally refreshed cache of each market's latest tokens, owned by one stream.

    Each batch lists the files of the markets table and merges in only the new ones; a full rebuild
    happens only after a compaction. The cache does not change during a batch. Otherwise, an event
    could be rejected by one write and accepted by the next, and end up in neither table.
    """

    def __init__(self, store: Store):
        self._store = store
        self._home = create_scratch_folder(store.spark)
        self._files: set[str] = set()
        self._copy: DataFrame | None = None
        self._folder: WorkFolder | None = None

    def versions(self) -> DataFrame:
        """Refresh the cache and return the versions needed to resolve tokens.

        Rows have the :data:`PAST_TOKENS` schema. This class keeps only the latest per market.
        """
        markets = self._store.markets.read()
        current_files = set(markets.inputFiles())
        if self._copy is None or not self._files <= current_files:
            self._replace_copy(self._summarize(markets.select(*PAST_TOKENS.columns)))
        elif new_files := current_files - self._files:
            file_names = [path.rsplit("/", 1)[1] for path in new_files]
            hot_tier_df = self._store.markets.tiers[HOT].read()
            new_versions = hot_tier_df.filter(
                col("_metadata.file_name").isin(file_names)
            )
            self._replace_copy(self._extend(new_versions.select(*PAST_TOKENS.columns)))
        self._files = current_files
        return self._copy

    def versions_for(self, events: DataFrame) -> DataFrame:
        """Return :meth:`versions` for at least the markets referenced by trade or book events."""
        versions = self.versions()
        if not exceeds_broadcast_threshold(versions):
            return versions
        id_columns = [
            name for name in ("condition_id", "market") if name in events.columns
        ]
        market_ids = events.select(explode(array(*id_columns)).alias("condition_id"))
        return prune_dimension(versions, market_ids)

    def forget(self) -> None:
        """Clear the cache and delete its files. The next batch rebuilds it."""
        self._copy = self._folder = None
        self._home.discard()

    def _summarize(self, versions: DataFrame) -> DataFrame:
        return get_latest_versions(versions, ["asset_ids"])

    def _extend(self, new_versions: DataFrame) -> DataFrame:
        return self._summarize(self._copy.unionByName(new_versions))

    def _replace_copy(self, df: DataFrame) -> None:
        previous_folder, self._folder = self._folder, WorkFolder(self._home)
        self._copy = materialize(df, self._folder)
        if previous_folder:
            previous_folder.discard()


class TokenHistory(KnownTokens):
    """A token cache for point-in-time lookups, including versions removed by compaction.

    Markets whose tokens never changed keep only their first version. The few others keep every
    version, since a late-arriving version can turn any of them into a change point.
    """

    def _summarize(self, versions: DataFrame) -> DataFrame:
        if self._store.has_table(PAST_TOKENS):
            past_versions = self._store.side_table(PAST_TOKENS).read()
            versions = versions.unionByName(past_versions.select(*PAST_TOKENS.columns))
        return _prune_unchanged_versions(versions)

    def _extend(self, new_versions: DataFrame) -> DataFrame:
        combined_df = self._copy.unionByName(new_versions)
        unchanged_df = _get_first_versions(self._copy).filter(~col("has_changed"))
        if (
            _get_first_versions(combined_df)
            .filter("has_changed")
            .join(unchanged_df, "condition_id")
            .isEmpty()
        ):
            return _prune_unchanged_versions(combined_df)
        return self._summarize(self._store.markets.read().select(*PAST_TOKENS.columns))


def _get_first_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("condition_id").agg(
        F.min(struct(*VERSION_ORDER, "asset_ids")).alias("first"),
        (F.min("asset_ids") != F.max("asset_ids")).alias("has_changed"),
    )


def _prune_unchanged_versions(versions: DataFrame) -> DataFrame:
    first_versions = _get_first_versions(versions)
    unchanged_df = first_versions.filter(~col("has_changed")).select(
        "condition_id", "first.*"
    )
    changed_df = skew_aware_join(
        versions, first_versions.filter("has_changed"), ["condition_id"], "left_semi"
    )
    return union_all([unchanged_df, changed_df])
