"""Near-duplicate embedding detection with random-hyperplane LSH (Charikar, 2002).

A random hyperplane separates two vectors with probability angle / pi. Each hash table buckets a
vector by the signs of its projections against a few hyperplanes. Vectors in the same bucket are
compared exactly, and a pair is counted only in the first table where it collides. Large buckets
are split into tiles and still compared exhaustively.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from marketlake.folders import frees_scratch, materialize
from marketlake.llm.links import (
    replicate_to_tiles,
    search_tiles,
    eager_shuffle_cleanup,
    split_tile_indices,
    with_duplicate_clusters,
)
from marketlake.llm.rows import fingerprint, deduplicate_by_id
from marketlake.operators.relational import union_all

# Target number of unrelated vectors per bucket, and target maximum per block of a bucket.
BUCKET_VECTORS, BLOCK_VECTORS = 256, 512
# Limit the hash tables shuffled at once, so disk usage does not grow with the table count.
TABLES_PER_PASS = 3


@frees_scratch
def embedding_near_duplicates(
    vectors: DataFrame, min_cosine: float = 0.95, miss_rate: float = 1e-4, seed: int = 8
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, in double precision, is at least ``min_cosine``.

    There are no false positives. A pair exactly at the threshold is missed with probability at most
    ``miss_rate``, and more similar pairs far less often. Returns one row per ``vec_id`` with
    ``n_links``, ``component_id`` (the minimum id in its connected component) and ``kept``, which is
    true for that minimum id.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never
    linked; neither are vectors of different dimensions. Rows are deduplicated by id, keeping the
    greatest vector. Rows with a null id are deduplicated the same way and never linked. Other
    columns are ignored. Empty input gives an empty result.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ValueError(
            f"need a cosine and a rate inside (0, 1), got {min_cosine}, {miss_rate}"
        )
    rows = vectors.select(col("vec_id").cast("long").alias("id"), "embedding")
    is_valid = isnotnull("id") & _is_finite_nonzero(col("embedding"))
    rows = deduplicate_by_id(rows, "id", "embedding").withColumn(
        "fingerprint", when(is_valid, fingerprint(col("embedding")))
    )
    nodes = materialize(
        rows.filter(is_valid)
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("node"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    n_tables, n_bits = choose_lsh_params(nodes.count(), min_cosine, miss_rate)
    signature_udf = arrow_udf(
        lambda batch: _compute_signatures(batch, n_tables, n_bits, seed), "array<long>"
    )
    hashed_nodes = materialize(
        nodes.drop("fingerprint").withColumn("signatures", signature_udf("embedding"))
    )
    find_pairs = partial(_find_new_pairs, min_cosine)
    with eager_shuffle_cleanup(vectors.sparkSession):
        links = union_all(
            search_tiles(_assign_tiles(hashed_nodes, first_table), "bucket", find_pairs)
            for first_table in range(0, n_tables, TABLES_PER_PASS)
        )
    return with_duplicate_clusters(rows.drop("embedding"), nodes, links).select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


def choose_lsh_params(
    vectors: int, min_cosine: float, miss_rate: float
) -> tuple[int, int]:
    """Return the table count and bits per table that keep buckets small and satisfy ``miss_rate``."""
    n_bits = max(1, (vectors // BUCKET_VECTORS).bit_length())
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** n_bits
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), n_bits


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _assign_tiles(hashed_nodes: DataFrame, first_table: int) -> DataFrame:
    """Replicate each vector per table and tile in this pass, with its signatures from ``earlier`` tables."""
    exploded = hashed_nodes.select(
        "*", posexplode("signatures").alias("table", "signature")
    )
    in_pass = col("table").between(first_table, first_table + TABLES_PER_PASS - 1)
    bucketed = exploded.filter(in_pass).select(
        "node",
        "copies",
        "embedding",
        struct("table", "signature", size("embedding").alias("length")).alias("bucket"),
        F.slice("signatures", 1, col("table")).alias("earlier"),
    )
    oversized_buckets = materialize(
        bucketed.groupBy("bucket")
        .agg(ceil(count("*") / BLOCK_VECTORS).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    n_blocks = coalesce("blocks", lit(1))
    with_block_counts = bucketed.join(oversized_buckets, "bucket", "left")
    partner_blocks = sequence(lit(0), n_blocks - 1)
    return replicate_to_tiles(
        with_block_counts, pmod(xxhash64("node"), n_blocks), partner_blocks
    ).drop("blocks")


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so norms cannot overflow or underflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_signatures(
    vectors: pa.Array, n_tables: int, n_bits: int, seed: int
) -> pa.Array:
    dims = pc.list_value_length(vectors).to_numpy()
    signatures = np.zeros((len(vectors), n_tables), np.int64)
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        matrix = _to_scaled_matrix(vectors.take(rows))
        hyperplanes = np.random.default_rng([seed, dim]).standard_normal(
            (n_tables, dim, n_bits)
        )
        for table in range(n_tables):
            signatures[rows, table] = (matrix @ hyperplanes[table] > 0) @ (
                1 << np.arange(n_bits)
            )
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * n_tables
    return pa.ListArray.from_arrays(offsets, signatures.ravel())


def _find_new_pairs(min_cosine: float, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's pairs that meet ``min_cosine`` and did not collide in an earlier table."""
    low, high = split_tile_indices(tile)
    matrix = _to_scaled_matrix(tile["embedding"])
    norms = np.linalg.norm(matrix, axis=1)
    is_similar = (
        matrix[low] @ matrix[high].T / np.outer(norms[low], norms[high]) >= min_cosine
    )
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if np.array_equal(low, high) else is_similar
    )
    left, right = low[rows], high[columns]
    for signatures in (
        pc.list_flatten(tile["earlier"]).to_numpy().reshape(len(tile), -1).T
    ):
        is_new = signatures[left] != signatures[right]
        left, right = left[is_new], right[is_new]
    return left, right
