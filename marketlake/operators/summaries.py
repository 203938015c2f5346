"""Aggregations whose partial results can be merged in any order."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class AggregationSpec:
    """A grouping key and the aggregate function (sum, min or max) for each non-key column.

    The same spec is used for batch queries, streaming micro-batches, and the view that merges
    the micro-batch results.
    """

    key: tuple[str, ...]
    folds: Mapping[str, str]

    def merge(self, partial_aggs: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        return partial_aggs.groupBy(*self.key).agg(*map(expr, self._aggregates()))

    def merge_sql(self, table: str, *extra_keys: str) -> str:
        """Return the SQL equivalent of :meth:`merge` over ``table``."""
        group_by = ", ".join(self.key + extra_keys)
        return f"SELECT {group_by}, {', '.join(self._aggregates())} FROM {table} GROUP BY {group_by}"

    def _aggregates(self) -> list[str]:
        return [
            f"{agg_func}({name}) AS {name}" for name, agg_func in self.folds.items()
        ]
