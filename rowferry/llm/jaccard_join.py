"""Exact self-join on the Jaccard similarity of word shingles.

Identical shingle sets are collapsed into one node. Nodes of similar size are compared in tiles,
where the Hamming distance between their bitmap signatures gives an upper bound on their overlap.
Candidate pairs that could still meet the threshold are verified by intersecting their sorted arrays.

Two filters, neither of which causes false negatives, decide which nodes share a tile. The first
prunes sets with too many unique shingles to meet the threshold. The second is a prefix filter: two
sets can only match if they share a block among their rarest shingles (Chaudhuri, Ganti and Kaushik,
2006). A cell is a (block, size band) pair, and large cells are split into tiles of bounded size.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.llm.arrays import hamming_distances
from rowferry.llm.components import connected_components, assign_component_ids
from rowferry.llm.runtime import annotate, flat_map, map_groups, stage
from rowferry.llm.selection import document_key, filter_documents
from rowferry.llm.shingles import ShingleSets, fold_signatures, intersection_sizes
from rowferry.operators.joins import broadcast_if_small, skew_join

_CELL = ["block", "band"]

# The share of hashes probed for unique shingles, as a multiple of the share that prunes a set.
_PROBE_MARGIN = 1.4

# Number of top candidates verified per node and tile before components are recomputed. That
# usually makes the remaining candidates redundant; any that are left are then all verified.
_FIRST_CHOICES = 8

# Stripe size for the initial pass, in which each node searches nearby stripes for one match.
_NEARBY_SETS = 128


class JaccardJoin:
    """Find documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle
    yields a single shingle. A text that is null or has no words yields none and never matches.
    Every row is treated as a document, regardless of its id. Empty input gives empty output.

    ``members`` holds each input row's ``doc_id``, ``n_shingles`` and the ``node`` id of its set.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        threshold: float = 0.75,
        shingle_words: int = 5,
        tile_sets: int = 1024,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError("threshold must be in (0, 1], and a shingle needs a word")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._sets_of = partial(ShingleSets.of, shingle_words=shingle_words)
        self._tile_sets = tile_sets

        texts = docs.select(
            F.col("text").cast("string"), document_key().alias("document_key")
        )
        self.members = stage(self._describe(texts), "members")
        candidate_keys = stage(self._find_suspects(texts), "suspects")
        self._sets = stage(self._load_sets(texts, candidate_keys), "shingle-sets")
        self._entries = stage(self._enter_cells(), "cell-entries")

    def pairs(self) -> DataFrame:
        """Return matching pairs of distinct sets: ``left`` and ``right`` node, and ``jaccard``."""
        singletons = self._entries.withColumn("component", F.col("node"))
        return self._verify(self._candidates(self._tiles(singletons, self._tile_sets)))

    def components(self) -> DataFrame:
        """Return each row's ``component_id`` (the smallest id in its component) and ``kept`` flag.

        One row is kept per connected component, preferring non-null ids. Each node first verifies
        its best candidate among a few neighbours. Nodes already in the same component are not
        compared again, so a large cluster of near-duplicates takes linear work.
        """
        entries = self._entries
        singletons = entries.withColumn("component", F.col("node"))
        nearby_tiles = self._tiles(
            singletons, min(self._tile_sets, _NEARBY_SETS), nearby_only=True
        )
        best = (
            self._candidates(nearby_tiles, 1)
            .groupBy("left")
            .agg(F.max_by("right", "bound"))
        )
        edges = self._verify(best.toDF("left", "right"))
        labels = connected_components(edges)
        for top_k in (_FIRST_CHOICES, None):
            labelled = entries.join(labels, "node", "left")
            labelled = labelled.withColumn("component", F.coalesce("component", "node"))
            tiles = self._tiles(labelled, self._tile_sets)
            candidates = stage(self._candidates(tiles, top_k), "candidates")
            if (
                not candidates.isEmpty()
                and not (new_edges := self._verify(candidates)).isEmpty()
            ):
                edges = edges.union(new_edges)
                labels = connected_components(edges)
            pending_cells = candidates.where("has_more").select(_CELL).distinct()
            if not (num_pending := pending_cells.count()):
                break
            entries = skew_join(
                entries, pending_cells, _CELL, "left_semi", right_size=num_pending
            )
        return assign_component_ids(self.members, labels, "doc_id").drop("node", "row")

    def _describe(self, texts: DataFrame) -> DataFrame:
        build_sets = self._sets_of

        def summarize_sets(texts: pa.Array):
            sets = build_sets(texts)
            return sets.sizes, sets.digests()

        return annotate(
            texts, summarize_sets, "n_shingles long, node binary", "text"
        ).select(
            "document_key.doc_id",
            "n_shingles",
            "node",
            "document_key",
            F.monotonically_increasing_id().alias("row"),
        )

    def _find_suspects(self, texts: DataFrame) -> DataFrame:
        """Return one document key per set, pruning sets known to have too many unique shingles.

        A lower bound is sufficient, so unique shingles are only counted within one hash range.
        """
        build_sets = self._sets_of
        sample_rate = min(_PROBE_MARGIN * (1 - self._threshold), 1)

        def sample_shingles(texts: pa.Array):
            sets = build_sets(texts)
            return (
                sets.digests(),
                sets.subset(sets.hashes / 2**64 + 0.5 <= sample_rate).lists(),
            )

        node_hash = F.xxhash64("node").alias("owner")
        unique_counts = (
            flat_map(
                texts.select("text"), sample_shingles, "node binary, probes array<long>"
            )
            .select(node_hash, "probes")
            .select("owner", F.explode("probes").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
            .where(F.col("owner") == F.col("other"))
            .groupBy("owner")
            .agg(F.count("*").alias("private"))
        )
        nodes = (
            self.members.where(F.col("node").isNotNull())
            .groupBy("node", "n_shingles")
            .agg(F.min("document_key").alias("document_key"))
            .withColumn("owner", node_hash)
            .withColumn(
                "is_sole_owner", F.count("*").over(Window.partitionBy("owner")) == 1
            )
        )
        min_unique = F.coalesce(
            F.when(F.col("is_sole_owner"), F.col("private")), F.lit(0)
        )
        can_match = self._reaches(F.col("n_shingles") - min_unique, F.col("n_shingles"))
        return (
            nodes.join(unique_counts, "owner", "left")
            .where(can_match)
            .select("document_key")
        )

    def _load_sets(self, texts: DataFrame, candidate_keys: DataFrame) -> DataFrame:
        build_sets = self._sets_of

        def build_set_columns(texts: pa.Array):
            sets = build_sets(texts)
            return sets.digests(), sets.sizes, sets.lists(), sets.signatures()

        join_keys = broadcast_if_small(candidate_keys, candidate_keys.count())
        unique_texts = (
            texts.join(join_keys, "document_key", "left_semi").select("text").distinct()
        )
        schema = "node binary, size long, shingles array<long>, signature array<long>"
        return flat_map(unique_texts, build_set_columns, schema)

    def _enter_cells(self) -> DataFrame:
        """Build the prefix index, with one row per node and cell where it could first match.

        Shingles that occur in the same nodes form a block. Blocks are ordered from rare to common,
        and ``remaining`` counts a node's shingles in the current and later blocks. Each node is
        assigned to its own size band and replicated to the next one (``is_guest``). Sets in higher
        bands are too large to match it.
        """
        postings = self._sets.select("node", F.explode("shingles").alias("shingle"))
        blocks = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("block")
        )
        suffix_window = Window.partitionBy("node").orderBy(
            F.desc("holders"), F.desc("block")
        )
        band_width = math.log(1 / self._threshold) + 1e-6
        return (
            skew_join(
                postings, blocks.where(F.col("holders") > 1), ["shingle"], "inner"
            )
            .groupBy("node", "holders", "block")
            .count()
            .withColumn("remaining", F.sum("count").over(suffix_window))
            .join(self._sets.drop("shingles"), "node")
            .where(self._reaches(F.col("remaining"), F.col("size")))
            .withColumn("is_guest", F.explode(F.array(F.lit(False), F.lit(True))))
            .withColumn(
                "band",
                F.floor(F.log("size") / band_width) + F.col("is_guest").cast("int"),
            )
            .drop("holders", "count")
        )

    def _tiles(
        self, entries: DataFrame, stripe_size: int, nearby_only: bool = False
    ) -> DataFrame:
        """Partition cells that contain multiple components into tiles.

        Each cell is split into stripes, with those of its largest component numbered first. A tile
        pairs an ``earlier`` stripe with a ``later`` stripe from the remaining components. With
        ``nearby_only``, each stripe is paired only with itself and the two adjacent stripes.
        """
        count = F.col("count")
        cells = (
            entries.groupBy(*_CELL, "component")
            .agg(
                F.count("*").alias("count"), F.bool_and("is_guest").alias("only_guests")
            )
            .groupBy(*_CELL)
            .agg(
                F.max(F.struct(count, "component"))["component"].alias("main"),
                F.ceil(F.max(count) / stripe_size).alias("main_stripes"),
                F.ceil((F.sum(count) - F.max(count)) / stripe_size).alias(
                    "rest_stripes"
                ),
                (F.sum(count) <= stripe_size).alias("is_small"),
                F.bool_and("only_guests").alias("only_guests"),
            )
            .where((F.col("rest_stripes") > 0) & ~F.col("only_guests"))
        )

        num_main = F.col("main_stripes")
        num_rest = F.col("rest_stripes")
        is_small = F.col("is_small")
        in_main = (F.col("component") == F.col("main")) & F.lit(not nearby_only)
        node_hash = F.shiftrightunsigned(F.xxhash64("node"), 32)
        stripe = (
            F.when(is_small, 0)
            .when(in_main, F.shiftright(node_hash * num_main, 32))
            .otherwise(num_main + F.shiftright(node_hash * num_rest, 32))
        )
        first = F.when(in_main, num_main).otherwise(0)
        last = num_main + num_rest - 1
        if nearby_only:
            first = F.greatest(stripe - 1, num_main)
            last = F.least(stripe + 1, last)
        paired_stripes = F.when(is_small, F.array(stripe)).otherwise(
            F.sequence(first, last)
        )
        return (
            skew_join(entries, cells, _CELL, "inner", skewed_like=self._entries)
            .withColumns({"in_main": in_main, "turn": node_hash, "stripe": stripe})
            .withColumn("other", F.explode(paired_stripes))
            .withColumn("later", F.greatest("stripe", "other"))
            .withColumn("earlier", F.least("stripe", "other"))
            .select(*entries.columns, "in_main", "turn", "stripe", "later", "earlier")
        )

    def _candidates(self, tiles: DataFrame, choices: int | None = None) -> DataFrame:
        """Return candidate pairs from different components that pass the bitmap filter."""
        return map_groups(
            tiles,
            [*_CELL, "later", "earlier"],
            partial(_compare_tile, threshold=self._threshold, choices=choices),
            "block long, band long, left binary, right binary, bound double, has_more boolean",
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        sides = ("left", "right")
        ordered = candidates.select(
            F.least(*sides).alias("left"), F.greatest(*sides).alias("right")
        )
        joined = pairs = stage(ordered.distinct(), "candidate-pairs")
        for side in sides:
            sets = self._sets.select("node", "shingles").toDF(side, f"{side}_set")
            joined = skew_join(joined, sets, [side], "inner", skewed_like=pairs)

        def count_overlap(left: pa.Array, right: pa.Array):
            return (intersection_sizes(left, right),)

        overlap = F.col("overlap")
        union_size = F.size("left_set") + F.size("right_set") - overlap
        with_overlap = annotate(
            joined, count_overlap, "overlap long", "left_set", "right_set"
        )
        edges = with_overlap.where(self._reaches(overlap, union_size))
        return stage(
            edges.select(*sides, (overlap / union_size).alias("jaccard")), "links"
        )

    def _reaches(self, overlap: Column, total: Column) -> Column:
        return (
            overlap * self._threshold.denominator >= total * self._threshold.numerator
        )


def drop_near_duplicates(docs: DataFrame, **join_options) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id per :class:`JaccardJoin` component."""
    return filter_documents(docs, JaccardJoin(docs, **join_options).components())


def _compare_tile(tile: pa.Table, threshold: Fraction, choices: int | None):
    """Return the top ``choices`` earlier candidates (all if None) per node of the later stripe."""
    stripes = tile["stripe"].to_numpy()
    is_rest = ~tile["in_main"].to_numpy()
    later = np.flatnonzero((stripes == tile["later"][0].as_py()) & is_rest)
    earlier = np.flatnonzero(stripes == tile["earlier"][0].as_py())

    def align_pairs(values) -> tuple[np.ndarray, np.ndarray]:
        values = np.asarray(values)
        return values[later, None], values[earlier]

    signatures = fold_signatures(tile["signature"])
    size_sum = np.add(*align_pairs(tile["size"]))
    overlap = (
        size_sum - hamming_distances(signatures[later], signatures[earlier])
    ) // 2
    np.minimum(overlap, np.minimum(*align_pairs(tile["remaining"])), out=overlap)
    is_candidate = (
        (overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator)
        & np.not_equal(
            *align_pairs(tile["component"].chunk(0).dictionary_encode().indices)
        )
        & np.greater_equal(
            *align_pairs((2 * stripes + is_rest) << 32 | tile["turn"].to_numpy())
        )
        & ~np.logical_and(*align_pairs(tile["is_guest"]))
    )
    bounds = np.where(is_candidate, overlap / (size_sum - overlap), 0)
    ranked = np.argsort(-bounds, axis=1)[:, :choices]
    rows, ranks = np.nonzero(np.take_along_axis(is_candidate, ranked, axis=1))
    columns = ranked[rows, ranks]
    has_more = is_candidate.sum(axis=1) > ranked.shape[1]
    left = tile.select([*_CELL, "node"]).take(later[rows])
    return (
        *left.columns,
        tile["node"].take(earlier[columns]),
        bounds[rows, columns],
        has_more[rows],
    )
