"""Small synthetic corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.sources.frames import create_small_df

# Column names that the operators also use.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "result",
    "score",
    "node",
    "row",
    "spans",
    "n_words",
    "kept",
    "start",
    "place",
)

# Characters that tokenizers and word splitters tend to handle inconsistently.
EDGE_CASE_CHARS = [
    *"ab Z'sdl.,!<|>0\n\t\x0b\x1c\x00éßİΣ語😀▁\u0301\u00a0\u0085\u2003\u3000\uffff"
]
EDGE_CASE_CHARS += ["  ", " the", "ing", "'ll", "<|endoftext|>"]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=40).map("".join)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def altered(text: str, seed: int, num_edits: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t "),
    (-4, "12 34 !?"),
    (-5, "É\u00a0é 語 😀 a\x00b\x0bc\x1cd"),
    (-6, generate_text(-6, 100_000, 10**7)),
    (-7, "z" * 3000),
    (-8, generate_text(1008, 60)),
    (-8, generate_text(1008, 60)),
    (-9, generate_text(1009, 50)),
    (-9, generate_text(1010, 50)),
    (None, generate_text(1009, 50)),
    (None, generate_text(1011, 40)),
    (None, None),
    (2**63 - 1, "Two words"),
    (-(2**63), "two  WORDS"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with operator columns."""
    docs_df = create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def get_component_min_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component."""
    groups = [{node} for node in range(len(ids))]
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            for node in merged:
                groups[node] = merged
    return [
        min((ids[i] for i in group if ids[i] is not None), default=None)
        for group in groups
    ]
