"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema.
Rows with null or duplicate ids are processed normally. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.exact_dedup import drop_exact_duplicates
from rowferry.llm.jaccard_join import drop_near_duplicates
from rowferry.llm.language import drop_undetermined, learn_profiles
from rowferry.llm.packing import pack_documents
from rowferry.llm.queries import PACKING_TOKENIZER, filter_training_rows, read_table
from rowferry.llm.runtime import stage
from rowferry.llm.substring_dedup import deduplicate_substrings
from rowferry.llm.tokenizing import tokenizer_path

# Below this score, almost none of a text's n-grams appear in the best-matching language profile.
MIN_LANGUAGE_SCORE = 0.1


def language_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    If no language profile can be learned, every document that contains a letter is kept.
    """
    profiles = learn_profiles(filter_training_rows(docs))
    return drop_undetermined(docs, profiles, least_score=MIN_LANGUAGE_SCORE)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings and drop documents that have no content left."""
    deduped_df = deduplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("language_id", language_filter),
    ("exact_dedup", exact_dedup),
    ("ngram_jaccard_join", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
