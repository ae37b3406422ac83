"""Compare tables using digests and key bitmaps to avoid transferring full rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.numbers import floor_div, row_hash
from rowferry.layouts import Layout
from rowferry.operators.joins import skew_join
from rowferry.sources.tables import StoredTable

_DIGEST_COLUMNS = ("first_half", "second_half")


def row_digests(df: DataFrame, layout: Layout) -> DataFrame:
    """Return ``row_key`` and a 128-bit hash of each row, split into two 64-bit columns."""
    hashes = [
        row_hash(layout.columns, seed).alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    ]
    return df.select(F.col(layout.key).alias("row_key"), *hashes)


def range_digests(digests: DataFrame, width: int) -> DataFrame:
    """Aggregate row digests into ``range_no``, ``row_count`` and ``digest`` per key range.

    Each range spans ``width`` keys. Its digest is the XOR of the row hashes, which is
    order-independent and allows partial aggregation before the shuffle.
    """
    hex_parts = [
        F.expr(f"lpad(hex(bit_xor({name})), 16, '0')") for name in _DIGEST_COLUMNS
    ]
    ranges = digests.groupBy(floor_div(F.col("row_key"), width).alias("range_no"))
    return ranges.agg(
        F.count("*").alias("row_count"), F.concat(*hex_parts).alias("digest")
    )


def compare_digests(source: DataFrame, target: DataFrame) -> DataFrame:
    """Join source and target range digests and add an ``in_sync`` flag for each range."""
    joined = source.alias("source").join(target.alias("target"), "range_no", "full")
    return joined.selectExpr(
        "range_no",
        "coalesce(source.row_count, 0) AS source_rows",
        "coalesce(target.row_count, 0) AS target_rows",
        "source.digest AS source_digest",
        "target.digest AS target_digest",
        "source.digest <=> target.digest AND source.row_count <=> target.row_count AS in_sync",
    )


def disagreeing_ranges(source: DataFrame, target: DataFrame, width: int) -> DataFrame:
    """Return the ranges of ``width`` keys where source and target row digests differ."""
    compared = compare_digests(
        range_digests(source, width), range_digests(target, width)
    )
    return compared.where("NOT in_sync")


def filter_by_key_ranges(
    df: DataFrame, key: str, ranges: StoredTable, width: int
) -> DataFrame:
    """Keep rows whose key falls in one of the given ranges of ``width`` keys."""
    bucketed = df.withColumn("range_no", floor_div(F.col(key), width))
    range_ids = ranges.read().select("range_no")
    matched = skew_join(
        bucketed, range_ids, ["range_no"], "left_semi", right_size=ranges.size()
    )
    return matched.drop("range_no")


def key_bitmaps(df: DataFrame, key: str) -> DataFrame:
    """Encode a table's keys as one 64-bit bitmap per ``block`` of 64 consecutive keys."""
    blocks = df.groupBy(F.shiftright(key, 6).alias("block"))
    return blocks.agg(F.expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS bits"))


def find_missing_keys(df: DataFrame, key: str, bitmaps: DataFrame) -> DataFrame:
    """Return exactly the keys of ``df`` missing from ``bitmaps``, shuffling only bitmap blocks."""
    joined = key_bitmaps(df, key).join(bitmaps.toDF("block", "known"), "block", "left")
    missing = joined.selectExpr("block", "bits & ~coalesce(known, 0) AS bits").where(
        "bits != 0"
    )
    offsets = (
        "explode(filter(sequence(0, 63), place -> getbit(bits, place) = 1)) AS place"
    )
    return missing.selectExpr("block", offsets).selectExpr(
        f"shiftleft(block, 6) | place AS {key}"
    )
