from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rowferry.llm import exact_dedup
from rowferry.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import get_query_plan
from tests.llm.helpers import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    collect_row_counts,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, "hot" if n % 3 else f"text {n % 200}") for n in range(900)),
]


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_brute_force_with_hash_collisions(
    spark, monkeypatch, keep, best
):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: F.shiftleft(F.xxhash64(text), 61)
    )
    result_df = find_exact_duplicates(
        documents(spark, ROWS, partitions=7), keep=keep, fan_in=2
    )

    expected = Counter()
    for doc_id, text in ROWS:
        group = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        canonical_id = best(
            (other_id for other_id in group if other_id is not None), default=None
        )
        expected[
            doc_id, canonical_id, len(group), sha256((text or "").encode()).hexdigest()
        ] += 1
    rows = result_df.collect()
    assert Counter((*row[:3], row.text_sha256) for row in rows) == expected
    retained = Counter((row.doc_id, row.text_sha256) for row in rows if row.kept)
    assert retained == Counter(
        {(canonical_id, digest) for _, canonical_id, _, digest in expected}
    )
    assert not any(
        op in get_query_plan(result_df) for op in ("Python", "Arrow", "SinglePartition")
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark, small_and_large):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df).fillna({"text": ""})
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df, "text", *CONFLICTING_COLUMN_NAMES) == Counter(
        {(t or "", *CONFLICTING_COLUMN_NAMES) for _, t in ROWS}
    )
