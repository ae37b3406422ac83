"""Exact deduplication by tree-merging sorted runs of digests. No Python code runs on executors.

Each input partition becomes one run with an entry per distinct text, sorted by a 64-bit digest.
Runs are merged along a binomial tree of radix ``fan_in``. In round ``r``, a partition sends its run
to the partition whose id is its own with the last ``r`` digits zeroed. The receiver merges the runs
and, to guard against digest collisions, combines entries only if their SHA-256 and length match.

Runs are split into blocks by digest range, and each range is merged independently, so no task holds
a whole run. A text appears at most ``fan_in`` times per merge, regardless of its duplicate count.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.runtime import stage
from rowferry.llm.selection import document_key, filter_documents
from rowferry.operators.joins import skew_join

KeepStrategy = Literal["smallest", "largest"]

# Digest ranges are sized to hold at most roughly this many distinct texts each.
_BLOCK_ENTRIES = 64


def find_exact_duplicates(
    docs: DataFrame, *, keep: KeepStrategy = "smallest", fan_in: int = 8
) -> DataFrame:
    """Label each row with its group of identical texts and the row to keep from that group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
    ``document_key``. Null text is treated as empty. Exactly one row per group is kept, even if that
    row is itself duplicated. A null id is kept only if every id in the group is null. Empty input
    produces empty output.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    rows = stage(_fingerprints(docs, keep), "fingerprints")
    num_rows, max_run_id = rows.agg(F.count("*"), F.max("run")).first()

    runs = _build_leaf_runs(
        rows, range_bits=max((num_rows // _BLOCK_ENTRIES).bit_length(), 1)
    )
    stride = 1
    while stride <= (max_run_id or 0):
        stride *= fan_in
        runs = _merge_runs(runs, receiver=F.col("run") - F.col("run") % stride)

    duplicate_groups = runs.select(F.inline("entries")).where(F.col("copies") > 1)
    joined = skew_join(rows, duplicate_groups, ["fingerprint"], "left")
    representative = F.coalesce("keeper", "claim")
    return joined.select(
        F.col("claim.doc_id").alias("doc_id"),
        representative["doc_id"].alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (representative["row"] == F.col("claim.row")).alias("kept"),
        F.lower(F.hex("fingerprint.sha256")).alias("text_sha256"),
        "document_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return one full row per distinct text, as selected by :func:`find_exact_duplicates`."""
    return filter_documents(docs, find_exact_duplicates(docs, keep=keep))


def _digest(text: Column) -> Column:
    return F.xxhash64(text)


def _fingerprints(docs: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Compute each row's text fingerprint and ``claim`` sort key. The smallest per text is kept."""
    text = F.coalesce("text", F.lit(""))
    doc_id = F.col("doc_id")
    return docs.select(
        F.spark_partition_id().alias("run"),
        F.struct(
            _digest(text).alias("digest"),
            F.unhex(F.sha2(text, 256)).alias("sha256"),
            F.octet_length(text).alias("length"),
        ).alias("fingerprint"),
        F.struct(
            doc_id.isNull().alias("unnamed"),
            (doc_id if keep == "smallest" else F.bitwise_not(doc_id)).alias("rank"),
            F.monotonically_increasing_id().alias("row"),
            doc_id.alias("doc_id"),
        ).alias("claim"),
        document_key().alias("document_key"),
    )


def _build_leaf_runs(rows: DataFrame, range_bits: int) -> DataFrame:
    entries = rows.groupBy("run", "fingerprint").agg(
        F.min("claim").alias("keeper"), F.count("*").alias("copies")
    )
    digest_range = F.shiftright("fingerprint.digest", 64 - range_bits).alias(
        "digest_range"
    )
    block = F.sort_array(F.collect_list(F.struct("fingerprint", "keeper", "copies")))
    return entries.groupBy("run", digest_range).agg(block.alias("entries"))


def _merge_runs(runs: DataFrame, receiver: Column) -> DataFrame:
    """Merge each receiver's blocks, keeping the smallest sort key and total count for each text."""
    merged = F.col("merged")
    boundaries = F.col("bounds")

    def is_boundary(index: Column) -> Column:
        previous = F.get(merged, index - 1)
        current = F.get(merged, index)
        return ~previous["fingerprint"].eqNullSafe(current["fingerprint"])

    def merge_group(start: Column, group_index: Column) -> Column:
        group = F.slice(merged, start + 1, boundaries[group_index + 1] - start)
        total_copies = F.aggregate(
            group, F.lit(0).cast("long"), lambda acc, x: acc + x["copies"]
        )
        return merged[start].withField("copies", total_copies)

    starts = F.slice(boundaries, 1, F.size(boundaries) - 1)
    return (
        runs.groupBy(receiver.alias("run"), "digest_range")
        .agg(F.sort_array(F.flatten(F.collect_list("entries"))).alias("merged"))
        .withColumn(
            "bounds", F.filter(F.sequence(F.lit(0), F.size(merged)), is_boundary)
        )
        .select(
            "run", "digest_range", F.transform(starts, merge_group).alias("entries")
        )
    )
