"""Pack tokenized documents into training sequences by multiway differencing.

A document is split only if it exceeds the sequence capacity. The pieces are hash-partitioned into
groups of bounded size, and each group is packed into bins of nearly equal load using the largest
differencing method of Karmarkar and Karp (1982). Packing starts from a lower bound on the number of
bins and adds more whenever a bin overflows and no swap of two pieces can fix it.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import (
    lengths_to_offsets,
    ranges,
    run_start_mask,
    to_string_array,
)
from rowferry.llm.components import local_connected_components
from rowferry.llm.runtime import annotate, flat_map, map_groups, stage, valid_text
from rowferry.llm.text import text_bytes
from rowferry.llm.tokenizing import load_tokenizer, broadcast_vocabulary
from rowferry.operators.joins import skew_join

SEQUENCE_CAPACITY = 4096
END_OF_DOCUMENT = 2

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PIECE_KEY = ("doc_id", "start", "length")

# A subset is encoded as one integer: its load in the high bits, one item's index in the low bits.
_ITEM_BITS = 24
_ITEM_MASK = (1 << _ITEM_BITS) - 1


def pack_documents(
    docs: DataFrame, tokenizer: str, *, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Split documents with :func:`tokenize_into_pieces`, then pack with :func:`assign_sequences`."""
    return assign_sequences(
        tokenize_into_pieces(docs, tokenizer, capacity=capacity), capacity=capacity
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    *,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each row with a ``tokenizers`` file, append ``end_id``, and split at ``capacity``.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text
    yields only ``end_id``. Rows with null or duplicate ids are processed like any other document.
    """
    broadcast_vocab = broadcast_vocabulary(docs.sparkSession, tokenizer)

    def tokenize_batch(texts: pa.Array, doc_ids: pa.Array):
        token_ids, offsets = load_tokenizer(broadcast_vocab.value).encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        rows = np.repeat(np.arange(len(token_counts)), piece_counts)
        starts = ranges(0, piece_counts) * capacity
        lengths = np.minimum(token_counts[rows] - starts, capacity)
        packed = to_string_array(
            token_ids, 4 * lengths_to_offsets(lengths), pa.binary()
        )
        return doc_ids.take(rows), starts, lengths, token_counts[rows], packed

    return flat_map(docs.select(valid_text(), "doc_id"), tokenize_batch, _PIECE_SCHEMA)


def assign_sequences(
    pieces: DataFrame, *, capacity: int = SEQUENCE_CAPACITY, group_pieces: int = 1024
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, laying pieces out contiguously from 0.

    Assignments depend only on ``doc_id``, ``start`` and ``length``, not on input order or
    partitioning, except among pieces that are equal in all three. Sequence ids are unique but not
    consecutive. Empty input gives empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    id_columns = {
        "_key": F.xxhash64(*_PIECE_KEY),
        "_row": F.monotonically_increasing_id(),
    }
    keyed = stage(pieces.withColumns(id_columns), "pieces")
    num_groups = max(round(keyed.count() / group_pieces), 1)

    # Salt duplicate keys with the row id so that identical pieces do not all land in one group.
    key_counts = keyed.groupBy("_key").agg(F.count("*").alias("_copies"))
    duplicate_keys = stage(key_counts.where(F.col("_copies") > 1), "repeated-pieces")
    keyed = skew_join(
        keyed, duplicate_keys, ["_key"], "left", right_size=duplicate_keys.count()
    )
    salted_key = F.xxhash64("_key", F.when(F.col("_copies").isNotNull(), F.col("_row")))
    bucketed = keyed.select(
        *pieces.columns, F.pmod(salted_key, F.lit(num_groups)).alias("_group")
    )
    return map_groups(
        bucketed, ["_group"], partial(_pack_group, capacity=capacity), schema
    )


def assemble_sequences(
    assigned_pieces: DataFrame, *, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``n_tokens``, ``doc_ids`` and their ``offsets``.

    ``input_ids`` is padded to ``capacity`` unless its length is already a power of two.
    """

    def pad_sequences(packed: pa.Array):
        data, offsets = text_bytes(packed.view(pa.string()))
        sequences = np.split(np.frombuffer(data, "<i4"), offsets[1:-1] // 4)
        pad_widths = [
            capacity - len(ids) if len(ids).bit_count() > 1 else 0 for ids in sequences
        ]
        pairs = zip(sequences, pad_widths, strict=True)
        return (
            [np.pad(ids, (0, width), constant_values=pad_id) for ids, width in pairs],
        )

    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    packed = F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    return annotate(sequences, pad_sequences, "input_ids array<int>", packed).select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        "input_ids",
    )


def pack_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items to bins without exceeding ``capacity``. A bin's id is its first item's index."""
    if lengths.max() > capacity:
        raise ValueError(
            f"a piece of {lengths.max()} tokens exceeds the capacity of {capacity}"
        )
    num_bins = int(
        max(-(-lengths.sum() // capacity), np.count_nonzero(2 * lengths > capacity), 1)
    )
    while True:
        bin_ids = balance_bins(lengths.tolist(), num_bins)
        _rebalance_overfull_bins(bin_ids, lengths, capacity)
        overflow = int(np.maximum(np.bincount(bin_ids, lengths) - capacity, 0).sum())
        if not overflow:
            return bin_ids
        num_bins += max(overflow // (2 * capacity), 1)


def balance_bins(lengths: Sequence[int], num_bins: int) -> np.ndarray:
    """Partition items into at most ``num_bins`` bins of nearly equal load, by largest differencing.

    Each item starts as its own partial partition, a list of non-empty subsets sorted by load. The
    two most imbalanced partitions are merged, pairing the heaviest subset of one with the lightest
    of the other, until one partition remains.
    """
    heap = [
        (-size, item, [size << _ITEM_BITS | item]) for item, size in enumerate(lengths)
    ]
    heapq.heapify(heap)
    edges = []
    while len(heap) > 1:
        (_, partition_id, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        num_merges = max(len(first) + len(second) - num_bins, 0)
        subsets = second[num_merges:] + first[num_merges:]
        for light, heavy in zip(
            first[:num_merges], reversed(second[:num_merges]), strict=True
        ):
            subsets.append(light + (heavy & ~_ITEM_MASK))
            edges.append((light & _ITEM_MASK, heavy & _ITEM_MASK))
        subsets.sort()
        min_load = subsets[0] >> _ITEM_BITS if len(subsets) == num_bins else 0
        heapq.heappush(
            heap, (min_load - (subsets[-1] >> _ITEM_BITS), partition_id, subsets)
        )
    return local_connected_components(
        len(lengths), *np.array(edges, np.int64).reshape(-1, 2).T
    )


def _rebalance_overfull_bins(
    bin_ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> None:
    """Swap items in overfull bins for shorter ones from bins with spare capacity, in place."""
    slack = capacity - np.bincount(bin_ids, lengths).astype(np.int64)
    for bin_id in np.flatnonzero(slack < 0):
        while (overflow := -slack[bin_id]) > 0:
            bin_items = np.flatnonzero(bin_ids == bin_id)
            deltas = lengths[bin_items, None] - lengths
            deltas[deltas > slack[bin_ids]] = 0
            swap_scores = np.minimum(deltas, overflow) * capacity - (
                slack[bin_ids] - deltas
            )
            swap_scores[deltas <= 0] = -1
            source, target = np.unravel_index(swap_scores.argmax(), swap_scores.shape)
            if (delta := deltas[source, target]) <= 0:
                break
            slack[bin_id] += delta
            slack[bin_ids[target]] -= delta
            bin_ids[bin_items[source]], bin_ids[target] = bin_ids[target], bin_id


def _pack_group(group: pa.Table, capacity: int):
    order = pc.sort_indices(
        group, [(name, "ascending") for name in _PIECE_KEY]
    ).to_numpy()
    lengths = group["length"].to_numpy()[order]
    bin_ids = pack_bins(lengths, capacity)

    bin_order = np.argsort(bin_ids, kind="stable")
    bin_ids = bin_ids[bin_order]
    starts = lengths_to_offsets(lengths[bin_order])[:-1]
    offsets = starts - np.maximum.accumulate(
        np.where(run_start_mask(bin_ids), starts, 0)
    )
    sequence_ids = group["_group"][0].as_py() << _ITEM_BITS | bin_ids
    return (
        *group.drop_columns("_group").take(order[bin_order]).columns,
        sequence_ids,
        offsets,
    )
