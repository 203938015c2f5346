"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size gives two whole copies of every document for certain.
The remaining 0.4 is a sample in which documents have unequal inclusion probabilities: they are
ranked by their random odds over their inclusion odds, and taken in that order. The sample's size
is fixed in the unit of the targets, so a source misses its target by at most half a document.

Only built-in functions are used. Documents are neither sorted nor shuffled: each source gets one
cutoff, and every document is compared with that of its source. Only one row per source is put in
order, by a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    regexp_count,
    row_number,
    struct,
    try_divide,
)

from marketlake.folders import frees_scratch, materialize
from marketlake.llm.sampling import cutoffs, is_within_cutoff, uniform

# Inclusion probabilities stay this far from 0 and 1, so that all odds are finite.
_EPSILON = 1e-9


def word_count(text: Column | str) -> Column:
    """The number of runs of characters other than ASCII blanks; 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_round_robin_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Deal the weights of ``cycle`` to the sources in code point order, the null source last."""
    turn = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = get(lit([float(value) for value in cycle]), turn % len(cycle))
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: each row, unchanged, as often as :func:`allocate_copies` says."""
    allocated = allocate_copies(docs, weights, **options)
    return allocated.select(inline(array_repeat("doc", col("copies"))))


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    priority: Column | None = None,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 2,
) -> DataFrame:
    """Decide how often a mix takes each row, given a ``weight`` per ``source``.

    The sources share ``total_share`` of the sum of ``size``, by default words, as
    :func:`source_targets` describes. Within a source, the chance of one more copy is in proportion
    to ``priority``, by default the size. Returns every row whole in the struct ``doc``, with its
    ``size`` and ``copies`` and its source's ``source_size`` and ``target``.

    Null is a source like any other, and a source without a positive weight or size gives nothing.
    A null or empty text has size 0. Chance depends on ``doc_id``, null included, so reruns agree
    and repeated rows are taken equally often. No documents give no rows.
    """
    size = word_count("text") if size is None else size
    rows = docs.select(
        struct("*").alias("doc"),
        _stratum_key(),
        greatest(size.cast("long"), lit(0)).alias("size"),
        lit(priority).cast("double").alias("priority"),
        uniform(seed, "doc_id").alias("draw"),
    )
    chosen = col("size" if priority is None else "priority")
    rows = rows.withColumn("priority", greatest(chosen, lit(0.0)))
    plan = _build_sampling_plan(rows.drop("doc"), weights, total_share, max_copies)
    copies = col("whole_copies") + is_within_cutoff(
        _log_odds_ratio(), col("cutoff")
    ).cast("int")
    return rows.join(plan, "stratum").select(
        "doc", "size", "source_size", "target", copies.alias("copies")
    )


def compute_source_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` to rows with a ``source_size`` and a ``weight``, one per source.

    Targets are in proportion to weight, but stop at ``max_copies`` times the source's size; the
    excess is shared again among the others. Sources fill up in the order of capacity over weight.
    Assuming that any first few are full understates what a unit of weight gets, unless they are the
    right ones, so the greatest such estimate is exact.
    """
    weight = col("weight")
    capacity = col("source_size") * float(max_copies)
    filling = Window.orderBy(try_divide(capacity, weight).asc_nulls_last(), "stratum")
    everyone = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = (
        F.sum(capacity).over(filling.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    open_weight = F.sum(weight).over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everyone) * float(total_share)
    return (
        sources.withColumn("per_weight", try_divide(total - full, open_weight))
        .withColumn(
            "per_weight", coalesce(F.max("per_weight").over(everyone), lit(0.0))
        )
        .withColumn("target", least(capacity, weight * col("per_weight")))
        .drop("per_weight")
    )


@frees_scratch
def _build_sampling_plan(
    rows: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Per source: its target, its certain copies and the cutoff of its sample."""
    rows = materialize(rows)
    sources = (
        rows.groupBy("stratum")
        .agg(
            F.sum("size").alias("source_size"),
            # A decimal sum does not depend on the order of its terms.
            F.sum((col("size") * col("priority")).cast("decimal(38, 9)")).alias("mass"),
        )
        .join(
            weights.groupBy(_stratum_key()).agg(F.max("weight").alias("weight")),
            "stratum",
            "left",
        )
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast(
        "int"
    )
    budget = F.round(col("target") - whole_copies * col("source_size"))
    plan = materialize(
        compute_source_targets(sources, total_share, max_copies).withColumns(
            {
                "whole_copies": whole_copies,
                "budget": budget,
                "inclusion_rate": try_divide(budget, col("mass").cast("double")),
            }
        )
    )
    ranked = rows.join(plan, "stratum").select(
        "stratum", _log_odds_ratio().alias("rank_key"), col("size").alias("weight")
    )
    return plan.join(cutoffs(ranked, plan), "stratum", "left")


def _stratum_key() -> Column:
    """The source inside a struct, where a join finds null equal to null."""
    return struct(col("source").cast("string").alias("source")).alias("stratum")


def _log_odds_ratio() -> Column:
    """The log of a row's random odds over its inclusion odds, by which Pareto sampling ranks."""
    inclusion = col("priority") * col("inclusion_rate")
    inclusion = least(greatest(inclusion, lit(_EPSILON)), lit(1 - _EPSILON))
    draw = col("draw")
    return log(draw / (1 - draw)) - log(inclusion / (1 - inclusion))
