"""Exact substring deduplication using one FM-index per shard.

Querying every shard with every document would be quadratic, so the corpus is sharded by content.
A window's anchor (its minimizer) is the smallest hash among its word n-grams, and consecutive
windows with the same anchor form a segment. Identical windows have identical anchors, so a segment
can only match within its anchor's shard, and cannot match at all if the anchor is unique. Each
shard indexes its segments, queries them against the index, and emits the intervals whose matching
statistics reach the window length. Hashes are used only for partitioning: duplicates are confirmed
by comparing the words themselves.

To avoid skew, hot anchors that are too frequent for one shard are replaced with full-window hashes,
and identical segments are pre-aggregated before the shuffle. Shard size is therefore independent of
how often a passage occurs.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_start_mask,
    to_list_array,
)
from rowferry.llm.fm_index import FmIndex
from rowferry.llm.runtime import (
    annotate,
    flat_map,
    map_groups,
    stage,
    unique_column_name,
)
from rowferry.llm.selection import document_key
from rowferry.llm.text import Spans, find_words, ngram_hashes
from rowferry.operators.joins import skew_join

WINDOW_WORDS = 35

# Target number of words per shard. Building the index takes about 150 bytes per word.
SHARD_WORDS = 400_000

_MAX_SEGMENT_WINDOWS = 64


def remove_duplicate_spans(
    docs: DataFrame, *, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the
    original input, and all occurrences are removed, including those within a single document. Adds
    ``n_words``, ``n_removed`` and ``removed``, the disjoint ``start`` to ``end`` word ranges that
    were removed. The remaining text keeps its spacing. Text that is null or shorter than a window
    is returned unchanged. Each row is a separate document regardless of its id, so every window of
    a duplicate row counts as a duplicate.
    """
    return _remove_duplicate_spans(
        docs, window, shard_words, ["n_words", "n_removed", "removed"]
    )


def deduplicate_substrings(
    docs: DataFrame, *, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Apply :func:`remove_duplicate_spans`, dropping its added columns and any rows it empties."""
    stat_cols = [
        unique_column_name(docs, name) for name in ("n_words", "n_removed", "removed")
    ]
    n_words, n_removed, _ = map(F.col, stat_cols)
    cleaned_df = _remove_duplicate_spans(docs, window, shard_words, stat_cols)
    return cleaned_df.where((n_removed == 0) | (n_removed < n_words)).drop(*stat_cols)


def _remove_duplicate_spans(
    docs: DataFrame, window: int, shard_words: int, stat_cols: list[str]
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed_df = docs.select(
        F.col("text").cast("string"), document_key().alias("document_key")
    )
    anchors = stage(_anchored_segments(keyed_df, window), "anchors")
    segments = stage(
        _shared_segments(keyed_df, anchors, window, shard_words), "segments"
    )
    spans = stage(
        _find_duplicate_spans(segments, window, shard_words), "repeated-spans"
    )

    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    joined_df = docs.withColumn(key_col, document_key()).join(
        spans.toDF(key_col, spans_col), key_col, "left"
    )
    schema = (
        "text string, {} long, {} long, {} array<struct<start int, end int>>".format(
            *stat_cols
        )
    )
    return annotate(
        joined_df, _strip_spans, schema, F.col("text").cast("string"), spans_col
    ).drop(key_col, spans_col)


def _anchored_segments(keyed_df: DataFrame, window: int) -> DataFrame:
    """Return each segment's position, its anchor, and the anchor's count within the segment."""
    ngram_size = -(-window // 3)
    ngrams_per_window = window - ngram_size + 1

    def kernel(texts: pa.Array, keys: pa.Array):
        words = find_words(texts)
        ngrams = ngram_hashes(words.hashes(), ngram_size).view(np.int64)
        window_counts = np.maximum(words.counts - window + 1, 0)
        rows = offsets_to_parent_indices(lengths_to_offsets(window_counts))
        positions = ranges(words.offsets[:-1], window_counts)
        anchors = _sliding_minimum(ngrams, ngrams_per_window).take(positions)

        run_starts = np.flatnonzero(run_start_mask(rows, anchors))
        num_splits = -(
            -np.diff(run_starts, append=len(positions)) // _MAX_SEGMENT_WINDOWS
        )
        first_windows = (
            np.repeat(run_starts, num_splits)
            + ranges(0, num_splits) * _MAX_SEGMENT_WINDOWS
        )
        sizes = np.diff(first_windows, append=len(positions))
        rows = rows[first_windows]
        positions = positions[first_windows]
        anchors = anchors[first_windows]

        ngram_counts = sizes + ngrams_per_window - 1
        is_anchor = ngrams.take(ranges(positions, ngram_counts)) == np.repeat(
            anchors, ngram_counts
        )
        occurrences = np.add.reduceat(
            is_anchor, lengths_to_offsets(ngram_counts)[:-1], dtype=np.int32
        )
        starts = positions - words.offsets[rows]
        return keys.take(rows), starts, sizes + window - 1, anchors, occurrences

    key_type = keyed_df.schema["document_key"].dataType.simpleString()
    schema = (
        f"document_key {key_type}, start int, words int, anchor long, occurrences int"
    )
    return flat_map(keyed_df, kernel, schema)


def _shared_segments(
    keyed_df: DataFrame, anchors: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their text in ``wording``."""
    is_hot_anchor = (F.sum("words") > shard_words // 2).alias("crowded")
    anchor_stats = anchors.groupBy("anchor").agg(
        F.sum("occurrences").alias("total"), is_hot_anchor
    )
    shared_anchors = anchor_stats.where(F.col("total") > 1).drop("total")
    candidates = (
        skew_join(anchors.drop("occurrences"), shared_anchors, ["anchor"], "inner")
        .groupBy("document_key")
        .agg(
            F.collect_set(F.struct("start", "words", "anchor", "crowded")).alias(
                "wanted"
            )
        )
    )

    def kernel(texts: pa.Array, keys: pa.Array, segment_lists: pa.Array):
        words = find_words(texts)
        starts, lengths, shard_keys, is_hot = _flatten_struct_fields(segment_lists)
        num_splits = np.where(is_hot, lengths - window + 1, 1)
        rows = np.repeat(pc.list_parent_indices(segment_lists).to_numpy(), num_splits)
        starts = ranges(starts, num_splits)
        lengths = np.repeat(lengths - num_splits + 1, num_splits)
        positions = words.offsets[rows] + starts
        shard_keys = np.repeat(shard_keys, num_splits)
        if is_hot.any():
            window_hashes = ngram_hashes(words.hashes(), window).view(np.int64)
            shard_keys = np.where(
                np.repeat(is_hot, num_splits), window_hashes[positions], shard_keys
            )
        byte_ranges = zip(
            words.starts[positions], words.ends[positions + lengths - 1], strict=True
        )
        segment_texts = pa.array(
            [words.data[start:end] for start, end in byte_ranges], pa.binary()
        )
        return (
            keys.take(rows),
            starts,
            lengths,
            shard_keys,
            segment_texts.view(pa.string()),
        )

    key_type = keyed_df.schema["document_key"].dataType.simpleString()
    schema = (
        f"document_key {key_type}, start int, words int, anchor long, wording string"
    )
    joined_df = keyed_df.join(stage(candidates, "wanted-segments"), "document_key")
    return flat_map(
        joined_df.select("text", "document_key", F.sort_array("wanted")), kernel, schema
    )


def _find_duplicate_spans(
    segments: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return the duplicated word ranges of each document that has any. Ranges may overlap."""
    num_shards = (segments.agg(F.sum("words")).first()[0] or 0) // shard_words + 1
    content_hash = F.unhex(F.md5("wording")).alias("identity")
    distinct_segments = segments.groupBy("anchor", "wording").agg(
        F.count("*").alias("copies")
    )
    shard = F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).alias("shard")
    intervals = map_groups(
        distinct_segments.select(shard, content_hash, "wording", "copies"),
        ["shard"],
        partial(_search_shard, window=window),
        "identity binary, first int, last int",
    )

    occurrences = segments.select("document_key", "start", content_hash)
    start = F.col("start")
    span = F.struct(
        (start + F.col("first")).alias("start"), (start + F.col("last")).alias("end")
    )
    matches = skew_join(
        stage(occurrences, "occurrences"), intervals, ["identity"], "inner"
    )
    return matches.groupBy("document_key").agg(F.collect_set(span).alias("spans"))


def _search_shard(shard: pa.Table, window: int):
    """Index a shard's segments and find the word ranges that occur at least twice in the shard."""
    words = find_words(shard["wording"].chunk(0))
    word_ids = words.strings().dictionary_encode().indices.to_numpy()

    # Index at most two copies of each segment, which is enough to detect a duplicate.
    indexed_rows = np.repeat(
        np.arange(len(shard)), np.minimum(shard["copies"].to_numpy(), 2)
    )
    sizes = words.counts[indexed_rows]
    index = FmIndex(
        word_ids[ranges(words.offsets[indexed_rows], sizes)], lengths_to_offsets(sizes)
    )

    match_lengths = index.matching_statistics(word_ids, words.offsets, least_count=2)
    starts = np.flatnonzero(match_lengths >= window)
    rows, span_starts, span_ends = _merge_spans(
        words, starts, starts + match_lengths[starts]
    )
    return shard["identity"].take(rows), span_starts, span_ends


def _strip_spans(texts: pa.Array, spans: pa.Array):
    words = find_words(texts)
    row_offsets = words.offsets[pc.list_parent_indices(spans).to_numpy()]
    rows, starts, ends = _merge_spans(
        words, *(row_offsets + bound for bound in _flatten_struct_fields(spans))
    )
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))

    # Remove each span with its trailing whitespace, and its leading whitespace if it ends the text.
    cleaned = texts.cast(pa.binary()).to_pylist()
    text_starts = lengths_to_offsets([len(text or b"") + 1 for text in cleaned])
    for row in np.unique(rows):
        word_starts = (
            words.starts[words.offsets[row] : words.offsets[row + 1]] - text_starts[row]
        )
        row_slice, text = slice(offsets[row], offsets[row + 1]), cleaned[row]
        byte_ends = np.append(word_starts, len(text))[ends[row_slice]]
        keep_ranges = zip(
            chain([0], byte_ends),
            chain(word_starts[starts[row_slice]], [len(text)]),
            strict=True,
        )
        remaining = b"".join(text[start:end] for start, end in keep_ranges)
        cleaned[row] = remaining.rstrip() if byte_ends[-1] == len(text) else remaining

    removed = to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )
    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    return (
        pa.array(cleaned, pa.binary()).view(pa.string()),
        words.counts,
        n_removed,
        removed,
    )


def _merge_spans(words: Spans, starts: np.ndarray, ends: np.ndarray):
    """Merge overlapping or adjacent word ranges within each text.

    Takes indices into the flattened words and returns row indices and row-relative starts and ends.
    """
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    is_first = run_start_mask(rows) | (starts > np.roll(ends, 1))
    rows = rows[is_first]
    row_offsets = words.offsets[rows]
    return (
        rows,
        starts[is_first] - row_offsets,
        ends[np.roll(is_first, -1)] - row_offsets,
    )


def _flatten_struct_fields(struct_lists: pa.Array) -> list[np.ndarray]:
    return [
        field.to_numpy(zero_copy_only=False)
        for field in struct_lists.flatten().flatten()
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
