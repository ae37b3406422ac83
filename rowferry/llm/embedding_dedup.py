"""Near-duplicate embedding detection by sorting on random-hyperplane LSH keys (Charikar, 2002).

Each pass sorts the distinct vectors by a key of concatenated hyperplane bits and splits them into
blocks. A vector's window covers its own block and the two adjacent ones, and is extended only when
its bucket (the vectors sharing its key prefix) spans further. Oversized buckets therefore lose no
matches, and the number of passes can be derived from the target recall. A pair is counted only in
the first pass where it is a candidate, so passes are combined without materializing all pairs.

Windows are pre-filtered on 256-bit sketches, so that only vectors with a likely match are
shuffled. Candidates are then verified by cosine similarity in double precision.
"""

from __future__ import annotations

import math
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.llm.arrays import (
    hamming_distances,
    from_list_array,
    offsets_to_parent_indices,
    ranges,
    to_list_array,
)
from rowferry.llm.components import (
    connected_components,
    assign_component_ids,
    local_connected_components,
)
from rowferry.llm.runtime import annotate, map_groups, stage
from rowferry.operators.joins import skew_join

_SKETCH_WORDS = 4
_TILE_KEY = ["pass", "earlier", "later"]

# Prune a pair only if its sketch distance is this many standard deviations above the expected
# distance at the similarity threshold.
_SKETCH_DEVIATIONS = 4.5

# Number of low bits in a monotonically increasing id that hold the row index within a partition.
_ROW_BITS = 33


def find_embedding_duplicates(
    vectors: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.99,
    window: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` (other rows matched), ``component_id`` and ``kept`` per row.

    Pairs with a cosine similarity below ``threshold`` never match. A pair at the threshold is found
    with probability ``recall``, and more similar pairs with higher probability. An ``embedding``
    that is null, empty or all zeros, or contains a null or non-finite value, matches nothing.
    Embeddings of different lengths never match. Rows with null or duplicate ids are processed
    normally. One row per component is kept: the one with the smallest id, nulls last. Empty input
    produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold and recall must be in (0, 1), and the window positive"
        )
    hashed = vectors.select("vec_id", "embedding", _vector_hash().alias("node"))
    rows = hashed.select("vec_id", "node", F.monotonically_increasing_id().alias("row"))
    members = stage(rows, "members")
    by_vector = hashed.where(F.col("node").isNotNull()).groupBy("node", "embedding")
    nodes = stage(by_vector.agg(F.count("*").alias("copies")), "vectors")

    # A random hyperplane separates two vectors with probability proportional to their angle.
    p_split = math.acos(threshold) / math.pi
    prefix_bits = max((nodes.count() // window).bit_length(), 1)
    passes = math.ceil(
        math.log1p(-recall) / math.log1p(-((1 - p_split) ** prefix_bits))
    )
    assignments = stage(_place(nodes, passes, prefix_bits, window, seed), "places")

    bits = 64 * _SKETCH_WORDS
    max_hamming = (
        bits * p_split
        + _SKETCH_DEVIATIONS * math.sqrt(bits * p_split * (1 - p_split))
        + 1
    )
    prefilter = partial(_screen_tile, most_bits=max_hamming)
    candidates = map_groups(
        _tiles(assignments.drop("prefix")), _TILE_KEY, prefilter, "node binary"
    ).distinct()

    node_window = (
        Window.partitionBy("node").orderBy("pass").rowsBetween(-passes, passes)
    )
    enriched = (
        assignments.drop("sketch")
        .join(nodes.join(candidates, "node"), "node")
        .withColumn("blocks", F.collect_list("block").over(node_window))
        .withColumn("prefixes", F.collect_list("prefix").over(node_window))
    )
    verify = partial(_link_tile, threshold=threshold)
    edges = map_groups(
        _tiles(enriched), _TILE_KEY, verify, "left binary, right binary, links long"
    )
    edges = stage(
        edges.groupBy("left", "right").agg(F.sum("links").alias("links")), "links"
    )

    duplicate_counts = nodes.where(F.col("copies") > 1).select(
        "node", F.col("copies") - 1
    )
    link_counts = edges.select(F.col("left").alias("node"), "links").union(
        duplicate_counts
    )
    degrees = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = assign_component_ids(members, connected_components(edges), "vec_id")
    return skew_join(labelled, degrees, ["node"], "left", skewed_like=members).select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), "component_id", "kept"
    )


def _vector_hash() -> Column:
    """Return a 128-bit hash of the embedding, or null unless it is finite and non-zero."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), vector)), 16, "0") for salt in (0, 1)
    )
    is_zero = F.forall(vector, lambda value: value == 0)
    return F.when(is_finite & ~is_zero, F.unhex(F.concat(*hashes)))


def _place(
    nodes: DataFrame, passes: int, prefix_bits: int, window: int, seed: int
) -> DataFrame:
    """Assign each node a ``block`` and window bounds (``first`` and ``last`` block) per pass."""
    kernel = partial(_project, passes=passes, seed=seed)
    hashed = annotate(
        nodes, kernel, "sketch array<long>, keys array<long>", "embedding"
    )
    sort_columns = ("pass", "key", "node")
    sorted_keys = stage(
        hashed.select("node", "sketch", F.posexplode("keys").alias("pass", "key"))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumn("place", F.monotonically_increasing_id()),
        "sorted-keys",
    )

    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    sizes = dict(sorted_keys.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    rank = F.lit(np.fromiter(offsets, np.int64))[partition_id] + F.col("place") % (
        1 << _ROW_BITS
    )
    block = F.col("block")
    assignments = sorted_keys.select(
        "node",
        "sketch",
        "pass",
        F.shiftright("key", 64 - prefix_bits).alias("prefix"),
        F.floor(rank / window).alias("block"),
    )
    oversized_buckets = (
        assignments.groupBy("pass", "prefix")
        .agg(F.min(block).alias("first"), F.max(block).alias("last"))
        .where(F.col("last") > F.col("first") + 1)
    )
    bounds = {
        "first": F.least("first", block - 1),
        "last": F.greatest("last", block + 1),
    }
    return skew_join(
        assignments, oversized_buckets, ["pass", "prefix"], "left"
    ).withColumns(bounds)


def _tiles(assignments: DataFrame) -> DataFrame:
    """Explode each row into tiles (block pairs), one for every other block in its window."""
    other_blocks = F.array_remove(F.sequence("first", "last"), F.col("block"))
    return (
        assignments.withColumn("other", F.explode(other_blocks))
        .withColumns(
            {
                "earlier": F.least("block", "other"),
                "later": F.greatest("block", "other"),
            }
        )
        .drop("first", "last", "other")
    )


def _find_similar_pairs(
    tile: pa.Table, values: np.ndarray, is_similar
) -> tuple[np.ndarray, np.ndarray]:
    """Find similar pairs across a tile's blocks, and within the later one if they are adjacent."""
    earlier = tile["earlier"][0].as_py()
    later = tile["later"][0].as_py()
    is_later = tile["block"].to_numpy() == later
    left = np.flatnonzero(is_later)
    right = np.flatnonzero(~is_later | (later == earlier + 1))
    rows, columns = np.nonzero(is_similar(values[left], values[right]))
    left, right = left[rows], right[columns]
    dedup_mask = ~is_later[right] | (right < left)
    return left[dedup_mask], right[dedup_mask]


def _screen_tile(tile: pa.Table, most_bits: float):
    sketches = _to_padded_matrix(tile["sketch"])[0]
    pairs = _find_similar_pairs(
        tile, sketches, lambda a, b: hamming_distances(a, b) <= int(most_bits)
    )
    return (tile["node"].take(np.flatnonzero(np.bincount(np.concatenate(pairs)))),)


def _link_tile(tile: pa.Table, threshold: float):
    """Return each node with new matches, its local component root and its matched row count."""
    unit_vectors, lengths = _unit_vectors(tile["embedding"])
    left, right = _find_similar_pairs(
        tile, unit_vectors, lambda a, b: a @ b.T >= threshold
    )

    blocks = _to_padded_matrix(tile["blocks"])[0].T
    prefixes = _to_padded_matrix(tile["prefixes"])[0].T
    current_pass = tile["pass"][0].as_py()
    for i in range(current_pass + 1):
        block, prefix = blocks[i], prefixes[i]
        in_window = (abs(block[left] - block[right]) <= 1) | (
            prefix[left] == prefix[right]
        )
        is_new = (
            in_window & (lengths[left] == lengths[right])
            if i == current_pass
            else ~in_window
        )
        left, right = left[is_new], right[is_new]

    copies = tile["copies"].to_numpy()
    size = len(tile)
    link_counts = np.bincount(left, copies[right], size) + np.bincount(
        right, copies[left], size
    )
    matched = np.flatnonzero(link_counts)
    nodes = tile["node"]
    roots = local_connected_components(size, left, right)
    return (
        nodes.take(matched),
        nodes.take(roots[matched]),
        link_counts[matched].astype(np.int64),
    )


def _project(embeddings: pa.Array, passes: int, seed: int):
    unit_vectors, _ = _unit_vectors(embeddings)
    hash_words = np.empty((len(unit_vectors), _SKETCH_WORDS + passes), np.int64)
    for word_index in range(hash_words.shape[1]):
        sign_bits = (
            unit_vectors @ _hyperplanes(seed, word_index, unit_vectors.shape[1]) > 0
        )
        hash_words[:, word_index] = np.packbits(sign_bits).view(np.int64)
    parts = np.hsplit(hash_words, [_SKETCH_WORDS])
    return [
        to_list_array(part.ravel(), np.arange(len(part) + 1) * part.shape[1])
        for part in parts
    ]


@lru_cache(maxsize=256)
def _hyperplanes(seed: int, number: int, dimensions: int) -> np.ndarray:
    """Generate 64 hyperplane normals whose leading components do not depend on ``dimensions``."""
    return np.random.default_rng([seed, number]).standard_normal(
        (dimensions, 64), np.float32
    )


def _unit_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    matrix, lengths = _to_padded_matrix(embeddings)
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True), lengths


def _to_padded_matrix(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array as a zero-padded matrix, along with the original list lengths."""
    values, offsets = from_list_array(lists)
    lengths = np.diff(offsets)
    if lengths.min() == lengths.max():
        return values.reshape(len(lengths), -1), lengths
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[offsets_to_parent_indices(offsets), ranges(0, lengths)] = values
    return matrix, lengths
