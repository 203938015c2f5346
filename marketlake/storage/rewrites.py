"""Crash-safe partition rewrites for Parquet tables.

New rows are first written to a staging folder. A small plan file then commits the rewrite, and only
after that are the tables modified: all rows are written, then emptied partitions are dropped. Both
steps are idempotent, so the table's next writer can complete an interrupted rewrite without losing
or duplicating rows.
"""

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketlake.folders import Folder, WorkFolder, materialize
from marketlake.operators.relational import union_all
from marketlake.schemas import TIER_COLUMN, to_ddl
from marketlake.storage.tiers import ARCHIVE, COLD, HOT, Partition, StoreError, Tier

_ROWS = "rows"
_PLAN = "plan.json"
_WRITTEN = "written"
_PUBLISHED = "published"


@dataclass(frozen=True)
class _RewritePlan:
    """The partitions that a rewrite overwrites, appends to and drops.

    ``moves`` lists whole partitions that move to another tier. They are not staged: the source
    partitions stay unchanged until all rows are written, so a retry can read them again.
    """

    move_id: str
    shuffle: bool
    moves: list[tuple[Partition, str]]
    overwrite: list[Partition]
    extend: list[Partition]
    drop: list[Partition]


class RewriteManager:
    """Runs and recovers staged rewrites for one table."""

    def __init__(self, tiers: Mapping[str, Tier], staging: Folder):
        self._tiers = tiers
        self._spec = tiers[HOT].spec
        self._staging = staging

    def run(
        self,
        df: DataFrame,
        *,
        moves: Mapping[Partition, str],
        replaced: Collection[Partition],
        untouched: Collection[Partition],
        shuffle: bool,
        may_commit: Callable[[], bool],
    ) -> None:
        """Replace the ``replaced`` partitions with ``df`` and the partitions in ``moves``.

        Rows that belong to one of the table's ``untouched`` partitions are appended to it.
        """
        stage_dir = WorkFolder(self._staging)
        staged = materialize(df, stage_dir / _ROWS)
        targets = set(
            map(
                tuple,
                staged.select(TIER_COLUMN, self._spec.partition).distinct().collect(),
            )
        )
        targets |= {(target_tier, value) for (_, value), target_tier in moves.items()}
        plan = _RewritePlan(
            move_id=uuid4().hex,
            shuffle=shuffle,
            moves=sorted(moves.items()),
            overwrite=sorted(targets.difference(untouched)),
            extend=sorted(targets.intersection(untouched)),
            drop=sorted(set(replaced) - targets),
        )
        if not may_commit():
            stage_dir.discard()
            raise StoreError(
                f"{self._spec.name} has another writer; nothing was rewritten"
            )
        stage_dir.write_note(_PLAN, json.dumps(asdict(plan)))
        self._publish(stage_dir, plan, resumed=False)
        # Delete the plan first, so a partially deleted folder is not treated as a pending rewrite.
        stage_dir.discard(_PLAN)
        stage_dir.discard()

    def finish_pending(self) -> None:
        """Complete committed but interrupted rewrites. Their folders get a marker and are kept."""
        for name in self._staging.names():
            stage_dir = self._staging / name
            if _PUBLISHED not in stage_dir.names() and (plan := _read_plan(stage_dir)):
                self._publish(stage_dir, plan, resumed=True)
                stage_dir.write_note(_PUBLISHED)

    def _publish(self, stage_dir: Folder, plan: _RewritePlan, resumed: bool) -> None:
        if _WRITTEN not in stage_dir.names():
            # Rows move towards the archive, so this order writes each target before its source.
            for tier_name in (ARCHIVE, COLD, HOT):
                self._write(stage_dir, plan, tier_name, resumed)
            stage_dir.write_note(_WRITTEN)
        for tier_name, tier in self._tiers.items():
            if (to_drop := _partitions_in_tier(plan.drop, tier_name)) and tier.exists():
                tier.find_partitions()
                tier.drop_partitions(to_drop)

    def _write(
        self, stage_dir: Folder, plan: _RewritePlan, tier_name: str, resumed: bool
    ) -> None:
        overwrite = _partitions_in_tier(plan.overwrite, tier_name)
        append = _partitions_in_tier(plan.extend, tier_name)
        if not (overwrite or append):
            return
        tier = self._tiers[tier_name]
        tier.create()
        df = self._incoming(stage_dir, plan, tier_name)
        partition = col(self._spec.partition)
        if append:
            new_rows = df.filter(partition.isin(append)).withColumn(
                "move_id", lit(plan.move_id)
            )
            if resumed:
                already_written = tier.read().filter(partition.isin(append))
                already_written = already_written.filter(col("move_id") == plan.move_id)
                new_rows = new_rows.exceptAll(already_written.select(new_rows.columns))
            tier.insert(new_rows, shuffle=plan.shuffle)
        if overwrite:
            tier.insert(
                df.filter(partition.isin(overwrite)),
                shuffle=plan.shuffle,
                overwrite=True,
            )

    def _incoming(
        self, stage_dir: Folder, plan: _RewritePlan, tier_name: str
    ) -> DataFrame:
        columns = self._spec.stored_columns | {
            self._spec.partition: "int",
            TIER_COLUMN: "string",
        }
        staged = stage_dir.spark.read.schema(to_ddl(columns)).parquet(
            (stage_dir / _ROWS).path
        )
        dfs = [staged.filter(col(TIER_COLUMN) == tier_name).drop(TIER_COLUMN)]
        moved = [
            partition
            for partition, target_tier in plan.moves
            if target_tier == tier_name
        ]
        for source_name, tier in self._tiers.items():
            if (values := _partitions_in_tier(moved, source_name)) and tier.exists():
                dfs.append(tier.read().filter(col(self._spec.partition).isin(values)))
        return union_all(dfs)


def _partitions_in_tier(partitions: Collection[Partition], tier_name: str) -> list[int]:
    return [
        value for partition_tier, value in partitions if partition_tier == tier_name
    ]


def _read_plan(stage_dir: Folder) -> _RewritePlan | None:
    """Return the plan, or None if it is missing or incomplete, meaning no table was modified."""
    try:
        return _RewritePlan(**json.loads(stage_dir.read_note(_PLAN) or ""))
    except json.JSONDecodeError:
        return None
