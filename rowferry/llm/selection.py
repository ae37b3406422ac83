"""Document join keys and keep/drop filtering that handle null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.llm.runtime import stage, unique_column_name
from rowferry.operators.joins import broadcast_if_small


def document_key() -> Column:
    """Build a non-null join key from the document id and a hash of its text."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``decisions``, which has a ``document_key`` and ``kept`` flag per row.

    Rows with the same id and text are all retained if all are flagged ``kept``, deduplicated to one
    row if only some are, and dropped if none are.
    """
    key_decisions = decisions.groupBy("document_key").agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    affected_df = stage(key_decisions.where(~F.col("all_stay")), "dropped-documents")
    num_keys, num_duplicate_keys = affected_df.agg(
        F.count("*"), F.count_if("one_stays")
    ).first()

    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    keyed_df = docs.withColumn(key_col, document_key())
    keys_df = affected_df.withColumnRenamed("document_key", key_col)
    result_df = keyed_df.join(
        broadcast_if_small(keys_df.select(key_col), num_keys), key_col, "left_anti"
    )
    if num_duplicate_keys:
        duplicate_keys = broadcast_if_small(
            keys_df.where("one_stays").select(key_col), num_duplicate_keys
        )
        window = Window.partitionBy(key_col).orderBy(
            F.xxhash64(F.to_json(F.struct("*")))
        )
        duplicates_df = keyed_df.join(duplicate_keys, key_col, "left_semi")
        deduped_df = duplicates_df.withColumn(
            rank_col, F.row_number().over(window)
        ).where(F.col(rank_col) == 1)
        result_df = result_df.union(deduped_df.drop(rank_col))
    return result_df.drop(key_col)
