"""Row-level DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, to_json, xxhash64

from marketlake.folders import materialize


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Keep the row with the greatest ``order_column`` for each ID, treating null as one ID.

    IDs are almost always unique, in which case only the ID column is read and shuffled.
    """
    counts = df.groupBy(col(id_column).alias("id")).count()
    duplicate_ids = materialize(counts.filter(col("count") > 1).select("id"))
    if duplicate_ids.isEmpty():
        return df
    join_condition = df[id_column].eqNullSafe(duplicate_ids["id"])
    max_row = max_by(struct("*"), struct(order_column, to_json(struct("*"))))
    deduplicated = (
        df.join(duplicate_ids, join_condition, "left_semi")
        .groupBy(id_column)
        .agg(max_row)
    )
    return df.join(duplicate_ids, join_condition, "left_anti").union(
        deduplicated.toDF("id", "row").select("row.*")
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` appears in ``excluded_docs``, using a null-safe anti join."""
    excluded_ids = materialize(excluded_docs.select("doc_id").distinct())
    return docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]), "left_anti"
    )


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash. A 64-bit hash would collide at a few billion distinct values."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))
