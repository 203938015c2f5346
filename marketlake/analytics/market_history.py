"""Market change history and entity resolution across listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from marketlake.functions.values import holds, is_non_empty, null_if_empty
from marketlake.operators.components import connected_components
from marketlake.operators.markets import (
    ATTRIBUTES,
    TIEBREAK_ORDER,
    UNKNOWN_CATEGORY,
    VERSION_ORDER,
)
from marketlake.operators.relational import get_max_row_per_key, skew_aware_join
from marketlake.operators.series import with_running_aggregate, with_previous_row

TRACKED_COLUMNS = ("asset_ids", "question", "category", "active")


def flag_changed_versions(
    versions: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Keep the last write per market and timestamp; set ``is_change`` on tracked column changes."""
    deduplicated = get_max_row_per_key(
        versions.select(
            "condition_id", *VERSION_ORDER, struct(*tracked_columns).alias("state")
        ),
        ["updated_at", "condition_id"],
        ["version_id"],
    )
    with_previous = with_previous_row(
        deduplicated, ["condition_id"], "updated_at", ["state"]
    )
    is_change = ~col("state").eqNullSafe(col("previous.state"))
    return with_previous.select(
        "condition_id", "updated_at", "state.*", is_change.alias("is_change")
    )


def market_change_history(
    versions: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build contiguous SCD Type 2 validity periods per market, split on tracked column changes."""
    numbered_versions = with_running_aggregate(
        flag_changed_versions(versions, tracked_columns),
        ["condition_id"],
        "updated_at",
        "changes",
        F.sum,
        col("is_change").cast("int"),
    )
    # Each version belongs to one period. A version that starts a period is also emitted for the
    # previous period to supply its ``valid_to``.
    current_period = col("changes").cast("int")
    starts_period = col("is_change")
    periods = when(
        starts_period & (current_period > 1), array(current_period, current_period - 1)
    ).otherwise(array(current_period))
    in_period = col("period_no") == current_period
    return (
        numbered_versions.withColumn("period_no", explode(periods))
        .groupBy("condition_id", "period_no")
        .agg(
            *[
                F.max(when(in_period & starts_period, col(name))).alias(name)
                for name in tracked_columns
            ],
            F.min("updated_at").alias("valid_from"),
            F.max(when(~in_period, col("updated_at"))).alias("valid_to"),
            count_if(in_period).alias("version_count"),
        )
    )


def market_origins(versions: DataFrame) -> DataFrame:
    """Return the latest version of each market with its ``origin`` (``feed`` or ``import``).

    ``category_corrected`` is true if the imported category was unknown and the feed supplied one.
    """
    is_imported = col("version_id").isNull()
    markets = versions.groupBy("condition_id").agg(
        F.max(struct(*VERSION_ORDER, *TIEBREAK_ORDER)).alias("newest"),
        bool_and(when(is_imported, col("category") == UNKNOWN_CATEGORY)).alias(
            "was_unknown"
        ),
    )
    is_corrected = col("was_unknown") & (col("category") != UNKNOWN_CATEGORY)
    return markets.select("condition_id", "was_unknown", "newest.*").select(
        "condition_id",
        *ATTRIBUTES,
        col("updated_at").alias("last_updated_at"),
        when(is_imported, "import").otherwise("feed").alias("origin"),
        holds(is_corrected).alias("category_corrected"),
    )


def link_market_listings(listing: DataFrame) -> DataFrame:
    """Group listing ids into families: connected components over shared market keys or tokens.

    Listings that share a key or token are linked to the lowest id among them rather than
    pairwise, so the edge count stays linear in the group size.
    """
    identifier_kinds = {"condition_id": "key", "token1": "token", "token2": "token"}
    identifier_structs = [
        struct(lit(kind).alias("kind"), col(column).alias("name"))
        for column, kind in identifier_kinds.items()
    ]
    identifiers = listing.select("id", inline(array(*identifier_structs))).filter(
        is_non_empty(col("name"))
    )
    shared_identifiers = (
        identifiers.groupBy("name", "kind")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter(col("first_id") < col("last_id"))
    )
    edges = skew_aware_join(
        identifiers, shared_identifiers, ["name", "kind"], "inner"
    ).select("id", "first_id")

    members = (
        skew_aware_join(listing, connected_components(edges).toDF("id", "root"), ["id"])
        .select(
            "id",
            coalesce("root", "id").alias("family_id"),
            null_if_empty(col("condition_id")).alias("key"),
        )
        .distinct()
    )
    family_stats = members.groupBy("family_id").agg(
        count_distinct("id").alias("family_size"),
        count_distinct("key").alias("family_keys"),
    )
    family_assignments = members.select("id", "family_id").distinct()
    return skew_aware_join(family_assignments, family_stats, ["family_id"]).select(
        "id", "family_id", "family_size", "family_keys"
    )
