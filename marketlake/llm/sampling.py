"""Deterministic random numbers and cutoff-based sampling that avoids sorting the rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from marketlake.folders import frees_scratch, materialize

_FINE_CELLS = 1 << 16


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform random value in (0, 1) determined only by ``seed`` and ``key_cols``.

    Unlike ``rand``, the result is stable across task retries, reruns and repartitioning.
    """
    bits = shiftrightunsigned(xxhash64(xxhash64(lit(seed)), *key_cols), 12)
    return (bits + 0.5) / float(1 << 52)


@frees_scratch
def cutoffs(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the ``cutoff`` per ``stratum`` whose cumulative weight is closest to its ``budget``.

    ``rows`` must have ``stratum``, ``rank_key`` and an integer ``weight``. Rows are selected in
    ascending key order, and ties are selected together. Apply the result with
    :func:`is_within_cutoff`. A stratum is omitted unless its budget is an integer between 1 and its
    total weight.

    Three successively finer histograms narrow the search to the bin where the budget is exhausted.
    Keys must include random noise of roughly unit scale to keep the final bin small.
    """
    key = col("rank_key")
    weight = col("weight")
    budget = col("budget")
    preceding_weight = (
        F.sum(weight).over(Window.partitionBy("stratum").orderBy("cell")) - weight
    )
    for bin_expr in (floor(key), floor(key * _FINE_CELLS), key):
        rows = rows.withColumn("cell", bin_expr)
        budgets = materialize(
            rows.groupBy("stratum", "cell")
            .agg(F.sum(weight).alias("weight"))
            .join(budgets.select("stratum", "budget"), "stratum")
            .withColumn("budget", budget - preceding_weight)
            .filter(budget.between(1, weight))
        )
        rows = rows.join(budgets, ["stratum", "cell"], "left_semi")
    cutoff = struct(
        col("cell").alias("rank_key"), (2 * budget >= weight).alias("is_taken")
    )
    return budgets.select("stratum", cutoff.alias("cutoff"))


def is_within_cutoff(rank_key: Column, cutoff: Column) -> Column:
    """Check whether a cutoff from :func:`cutoffs` selects a row. A null cutoff selects nothing."""
    is_boundary_match = (rank_key == cutoff["rank_key"]) & cutoff["is_taken"]
    return coalesce((rank_key < cutoff["rank_key"]) | is_boundary_match, lit(False))
