"""An exact Jaccard self-join on word shingles, using T-occurrence search over a sharded index.

A set of n shingles can only match a set that contains at least T = ceil(threshold * n) of them.

1. Deduplicate identical sets into one node, so any number of exact duplicates costs one search.
2. Prefilter: count how many of each document's shingles occur in other documents, and prune those
   with fewer than T. This is the only step that shuffles the shingles of all documents.
3. Prefix filter: exclude each remaining node's T - 1 longest inverted lists. Matching nodes always
   share one of the remaining short lists. Boilerplate has long lists, so it yields no candidates.
4. Index each node in one shard, keyed by the minimum node id in its short lists. The node queries
   that shard as a member, and each lower shard it shares a short list with as a visitor. Each pair
   is compared only once.
5. Split shards into tiles of bounded size, in which :mod:`divide_skip` computes exact overlaps.

Counting all links among m distinct near-duplicates takes O(m^2) time, spread over many tasks.
:func:`near_duplicate_classes` finds the same clusters but skips pairs that are already connected.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from marketlake.folders import frees_scratch, materialize
from marketlake.llm.divide_skip import InvertedLists
from marketlake.llm.links import (
    replicate_to_tiles,
    search_tiles,
    eager_shuffle_cleanup,
    split_tile_indices,
    with_duplicate_clusters,
)
from marketlake.llm.rows import select_id_and_text, deduplicate_by_id
from marketlake.llm.tokens import (
    lengths_to_offsets,
    rebatch_by_bytes,
    shingle_sets,
    make_text_udf,
)
from marketlake.operators.components import connected_components
from marketlake.operators.relational import skew_aware_join

# Shingles sorted at once per prefilter bucket, and the cap on prefilter tasks (one per bucket).
BUCKET_SHINGLES, SIEVE_TASKS = 1 << 20, 1 << 17
# Approximate shingle and node limits per block of a shard; whichever is reached first applies.
BLOCK_SHINGLES, BLOCK_NODES = 1 << 19, 256

# A node's role in a shard is a bitmask of these flags. Two nodes are compared unless they share a bit.
_MEMBER, _VISITOR, _CONNECTED = 0, 1, 2
_ROLES = range(_VISITOR + _CONNECTED + 1)


@frees_scratch
def jaccard_join(docs: DataFrame, width: int = 5, min_percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Shingles are n-grams of ``width`` whitespace-separated words, with only A to Z lowercased; a
    shorter text is a single shingle. Returns one row per ``doc_id`` with ``n_shingles``,
    ``component_id`` (the minimum id in its connected component) and ``n_links`` (the number of
    other documents it matches directly).

    A text that is null or has no words has no shingles and is never linked. Rows are deduplicated
    by id, keeping the greatest text. Rows with a null id are deduplicated the same way and never
    linked. Other columns are ignored. Empty input gives an empty result.
    """
    return _similarity_join(docs, width, min_percent, _find_all_edges)


@frees_scratch
def near_duplicate_classes(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the same result as :func:`jaccard_join`, including edge cases, but without ``n_links``.

    A large group of near-duplicates takes linear time if they all match each other or one original.
    Similar texts that end up in different clusters are still compared pairwise.
    """
    return _similarity_join(docs, width, min_percent, _find_connecting_edges).drop(
        "n_links"
    )


def _similarity_join(
    docs: DataFrame, width: int, min_percent: int, find_edges: Callable[..., DataFrame]
) -> DataFrame:
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            f"need a width from 1 and 1 to 100 percent, got {width}, {min_percent}"
        )
    with eager_shuffle_cleanup(docs.sparkSession):
        texts = deduplicate_by_id(select_id_and_text(docs), "doc_id", "text").toDF(
            "node", "text"
        )
        fingerprint_schema = "id long, n_shingles long, fingerprint binary"
        fingerprints = materialize(
            texts.mapInArrow(partial(_fingerprint_documents, width), fingerprint_schema)
        )
        nodes = materialize(
            fingerprints.filter(isnotnull("id") & (col("n_shingles") > 0))
            .groupBy("fingerprint", "n_shingles")
            .agg(F.min("id").alias("node"), count("*").alias("copies"))
        )
        texts = texts.filter(isnotnull("node"))
        shingle_udf = make_text_udf(
            lambda batch: shingle_sets(batch, width).to_arrow(), "array<long>"
        )
        sets = materialize(
            texts.join(
                _filter_candidate_nodes(texts, nodes, width, min_percent), "node"
            ).select(
                "node", "copies", "n_shingles", shingle_udf("text").alias("shingles")
            )
        )
        edges = find_edges(
            sets,
            _assign_shard_roles(_build_short_lists(sets, min_percent)),
            min_percent,
        )
        return with_duplicate_clusters(fingerprints, nodes, edges).select(
            col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
        )


def _filter_candidate_nodes(
    texts: DataFrame, nodes: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Keep the nodes that have at least ``min_percent`` percent of their shingles in other documents."""
    (total_shingles,) = nodes.agg(F.sum(col("n_shingles") * col("copies"))).first()
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    buckets = max(parallelism, math.ceil((total_shingles or 0) / BUCKET_SHINGLES))
    packed_schema = "bucket int, keys array<int>, holders array<long>"
    shared_counts = (
        texts.mapInArrow(partial(_pack_postings, width, buckets), packed_schema)
        .repartitionById(min(buckets, SIEVE_TASKS), "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_shared_shingle_nodes, "node long")
        .groupBy("node")
        .agg(count("*").alias("shared"))
    )
    return materialize(
        nodes.join(shared_counts, "node")
        .filter(100 * col("shared") >= min_percent * col("n_shingles"))
        .select("node", "copies", "n_shingles")
    )


@frees_scratch
def _build_short_lists(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per node and shared ``shingle`` in its short lists, with the node's ``shard``.

    ``typicality`` is the mean number of other nodes that contain each of the node's shingles.
    """
    postings = sets.select("node", "n_shingles", explode("shingles").alias("shingle"))
    list_stats = materialize(
        postings.groupBy("shingle")
        .agg(count("*").alias("length"), F.min("node").alias("head"))
        .filter(col("length") > 1)
    )
    node_window = Window.partitionBy("node")
    return (
        postings.join(list_stats, "shingle")
        .withColumn(
            "place", row_number().over(node_window.orderBy(desc("length"), "shingle"))
        )
        .withColumn(
            "typicality", F.sum(col("length") - 1).over(node_window) / col("n_shingles")
        )
        .filter(100 * col("place").cast("long") >= min_percent * col("n_shingles"))
        .withColumn("shard", F.min("head").over(node_window))
        .select("node", "n_shingles", "typicality", "shingle", "shard")
    )


def _assign_shard_roles(short_lists: DataFrame) -> DataFrame:
    """Return one row per node and ``shard`` it queries, with the node's ``role`` in that shard."""
    shingle_shards = short_lists.select(
        "shingle", col("shard").alias("visited")
    ).distinct()
    role = when(col("visited") == col("shard"), _MEMBER).otherwise(_VISITOR)
    return materialize(
        skew_aware_join(short_lists, shingle_shards, ["shingle"], "inner")
        .filter(col("visited") <= col("shard"))
        .select("node", "n_shingles", "typicality", "visited", role.alias("role"))
        .withColumnRenamed("visited", "shard")
        .distinct()
    )


def _find_all_edges(sets: DataFrame, seats: DataFrame, min_percent: int) -> DataFrame:
    return search_tiles(
        _assign_tiles(sets, seats), "shard", partial(_find_similar_pairs, min_percent)
    )


def _find_connecting_edges(
    sets: DataFrame, seats: DataFrame, min_percent: int
) -> DataFrame:
    """Return a subset of the edges that is sufficient to connect every cluster.

    The first pass compares each shard with its seed nodes: a one-block sample of its members (all
    of them in most shards) and the node with the highest ``typicality``, the likely original of a
    group of edited copies. The second pass compares the remaining pairs, except those within the
    shard's largest component so far.
    """
    is_member = col("role") == _MEMBER
    is_oversized = col("blocks") > 1
    shard_stats = materialize(
        seats.groupBy("shard").agg(
            _block_count_for_role(_MEMBER).alias("blocks"),
            max_by("node", "typicality").alias("original"),
        )
    )
    is_sampled = is_member & (pmod(xxhash64("shard", "node"), col("blocks")) == 0)
    is_seed = is_sampled | (is_oversized & (col("node") == col("original")))
    seats = seats.join(shard_stats, "shard")
    seed_roles = seats.withColumn("role", when(is_seed, _MEMBER).otherwise(_VISITOR))
    seed_edges = _find_all_edges(sets, seed_roles, min_percent)
    if shard_stats.filter(is_oversized).isEmpty():
        return seed_edges
    components = connected_components(seed_edges.select("node", "root"))
    remaining = materialize(
        seats.filter(is_oversized & ~is_seed)
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_sizes = remaining.groupBy("shard", "component").count()
    largest = materialize(
        component_sizes.groupBy("shard").agg(max_by("component", "count").alias("main"))
    )
    role = col("role") + when(col("component") == col("main"), _CONNECTED).otherwise(0)
    remaining = remaining.join(largest, "shard").withColumn("role", role)
    return seed_edges.union(_find_all_edges(sets, remaining, min_percent))


def _block_count_for_role(role: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by the nodes with this role."""
    block_fraction = greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_NODES))
    return ceil(F.sum(when(col("role") == role, block_fraction).otherwise(0)))


def _assign_tiles(sets: DataFrame, seats: DataFrame) -> DataFrame:
    """Replicate each set to its tiles. Each role gets its own contiguous range of a shard's blocks."""
    role, bounds = col("role"), col("bounds")
    role_offsets = array(
        *accumulate(map(_block_count_for_role, _ROLES), initial=lit(0))
    )
    shard_bounds = materialize(seats.groupBy("shard").agg(role_offsets.alias("bounds")))

    def get_partner_blocks(other_role: int) -> Column:
        start = bounds[other_role]
        end = bounds[other_role + 1]
        should_compare = (role.bitwiseAND(other_role) == 0) & (start < end)
        return when(should_compare, sequence(start, end - 1)).otherwise(array())

    block = bounds[role] + pmod(xxhash64("node"), bounds[role + 1] - bounds[role])
    sharded_sets = seats.join(shard_bounds, "shard").join(
        sets.drop("n_shingles"), "node"
    )
    return replicate_to_tiles(
        sharded_sets, block, concat(*map(get_partner_blocks, _ROLES))
    ).select("shard", "low_block", "high_block", "block", "node", "copies", "shingles")


def _fingerprint_documents(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        sets = shingle_sets(batch["text"], width)
        digests = [
            xxhash.xxh3_128_digest(sets[row].tobytes()) for row in range(len(sets))
        ]
        yield pa.record_batch(
            [batch["node"], sets.lengths, pa.array(digests, pa.binary())],
            ["id", "n_shingles", "fingerprint"],
        )


def _pack_postings(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's postings into one row of arrays per shingle bucket.

    A shingle that repeats within a batch is emitted once, with a null node id. Its nodes are already
    known to share it and are emitted in a separate row with null keys, so a frequent shingle cannot
    skew a bucket. Keys are only 32 bits, since a collision just lets an extra document through the
    prefilter.
    """
    for batch in rebatch_by_bytes(batches):
        sets = shingle_sets(batch["text"], width)
        order = np.argsort(sets.hashes)
        hashes = sets.hashes[order]
        node_ids = batch["node"].to_numpy()[sets.owners[order]]
        is_first, is_repeated = _flag_first_and_repeated(hashes)
        unique_idx = np.flatnonzero(is_first)
        bucket_ids = (hashes[unique_idx] >> np.uint64(33)).view(
            np.int64
        ) * buckets >> 31
        # Ordered node ids compress better in the shuffle.
        unique_idx = unique_idx[np.argsort(bucket_ids * len(order) + order[unique_idx])]
        used_buckets, counts = np.unique(bucket_ids, return_counts=True)
        to_list_array = partial(
            pa.ListArray.from_arrays, lengths_to_offsets(counts).astype(np.int32)
        )
        packed = {
            "bucket": used_buckets.astype(np.int32),
            "keys": to_list_array(hashes[unique_idx].astype(np.int32)),
            "holders": to_list_array(
                pa.array(node_ids[unique_idx], mask=is_repeated[unique_idx])
            ),
        }
        yield pa.record_batch(packed)
        if is_repeated.any():
            prematched = np.sort(node_ids[is_repeated])
            arbitrary_bucket = np.int32(
                xxhash.xxh3_64_intdigest(prematched.tobytes()) % buckets
            )
            null_keys = pa.nulls(1, packed["keys"].type)
            yield pa.record_batch(
                {
                    "bucket": [arbitrary_bucket],
                    "keys": null_keys,
                    "holders": [prematched],
                }
            )


def _find_shared_shingle_nodes(packets: pa.Table) -> pa.Table:
    """Return the node id of each posting in a bucket whose shingle also occurs in another document."""
    is_prematched = pc.is_null(packets["keys"])
    keys = pc.list_flatten(packets["keys"]).to_numpy()
    node_ids = pc.list_flatten(packets["holders"].filter(pc.invert(is_prematched)))
    order = np.argsort(keys)
    matched = (
        node_ids.take(order[_flag_first_and_repeated(keys[order])[1]])
        .drop_null()
        .to_numpy()
    )
    prematched = pc.list_flatten(packets["holders"].filter(is_prematched)).to_numpy()
    return pa.table({"node": np.concatenate([matched, prematched])})


def _flag_first_and_repeated(
    sorted_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks over a sorted array for first occurrences and for values that occur more than once."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return is_boundary[:-1], ~(is_boundary[:-1] & is_boundary[1:])


def _find_similar_pairs(
    min_percent: int, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Find a tile's matching pairs by indexing the low block and querying it with the high block."""
    index_rows, query_rows = split_tile_indices(tile)
    left = [np.empty(0, np.int64)]
    right = [np.empty(0, np.int64)]
    if len(index_rows) and len(tile) > 1:
        sets = [row.values.to_numpy() for row in tile["shingles"]]
        index = InvertedLists([sets[row] for row in index_rows])
        is_same_block = np.array_equal(index_rows, query_rows)
        for row in query_rows.tolist():
            size = len(sets[row])
            min_overlap = (min_percent * size + 99) // 100
            matches, overlap = index.search(
                sets[row], min_overlap, row if is_same_block else len(index_rows)
            )
            matches = matches[
                100 * overlap >= min_percent * (size + index.sizes[matches] - overlap)
            ]
            left.append(index_rows[matches])
            right.append(np.full(len(matches), row))
    return np.concatenate(left), np.concatenate(right)
