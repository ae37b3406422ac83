"""Tests for the reports and the pipeline on sample tables, edge-case rows and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from rowferry.llm import queries
from rowferry.llm.runtime import stage
from rowferry.llm.tokenizing import tokenizer_path
from tests.helpers import assert_equals_sql, connect_duckdb
from tests.llm.helpers import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    altered,
    documents,
    generate_text,
)

REPORTS = [
    queries.license_scan,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.sentence_piece_ids,
    queries.embedding_duplicate_groups,
    queries.packed_pieces,
    queries.near_duplicate_groups,
    queries.language_predictions,
    queries.exact_duplicate_groups,
]


def run_reports(spark, reports, data_dir):
    with ThreadPoolExecutor(4) as pool:
        return {
            r: pool.submit(lambda r: r(spark, data_dir).toArrow(), r) for r in reports
        }


@pytest.fixture(scope="module")
def results(spark, folders):
    return run_reports(spark, REPORTS, folders["sample"])


@pytest.fixture
def ask(results, folders):
    """Return a function that runs SQL over the sample tables and a report's ``result`` view."""

    def run_query(report, statement):
        connection = connect_duckdb(folders["sample"])
        connection.register("result", results[report].result())
        return connection.sql(statement).fetchall()

    return run_query


@pytest.mark.parametrize(
    "report, statement",
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
    ],
    ids=["passages", "near", "exact"],
)
def test_report_matches_reference_sql(results, folders, report, statement):
    assert_equals_sql(results[report].result(), statement, folders["sample"])


def test_base_license_phrases_match_reference_sql_and_preserve_labels(
    results, folders, ask
):
    base_table = (
        results[queries.license_scan].result().drop_columns(["labels", "score"])
    )
    assert_equals_sql(base_table, queries.BASE_LICENSE_PHRASES_SQL, folders["sample"])
    actual = ask(
        queries.license_scan, "SELECT DISTINCT base_labels, labels, score FROM result"
    )
    assert {("", "", 0), ("mit", "mit", 1), ("", "gpl-3", 1)} <= set(actual)


def test_language_accuracy_on_held_out_documents(ask):
    accuracy_sql = (
        "SELECT avg((lang_pred = lang)::int) FROM result JOIN documents USING (doc_id)"
    )
    assert (
        ask(queries.language_predictions, f"{accuracy_sql} WHERE held_out")[0][0]
        >= 0.97
    )


def test_toxicity_metrics_on_held_out_documents(ask):
    [(precision, recall, mse)] = ask(
        queries.toxicity_scores,
        """SELECT avg(toxic) FILTER (predicted = 1), avg(predicted) FILTER (toxic = 1),
            avg((score - toxic) ^ 2)
        FROM result JOIN labels USING (doc_id) WHERE held_out""",
    )
    assert precision >= 0.8 and recall >= 0.7 and mse < 0.05


def test_piece_ids_match_sentencepiece(ask):
    processor = SentencePieceProcessor(
        model_file=tokenizer_path(queries.SENTENCEPIECE_MODEL)
    )
    ids_sql = (
        "SELECT text, ids, round_trips FROM documents LEFT JOIN result USING (doc_id)"
    )
    for text, ids, round_trips in ask(queries.sentence_piece_ids, ids_sql):
        assert round_trips and ids == processor.encode(text)


def test_packed_pieces_have_correct_ids_and_low_padding(ask):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    pieces_sql = "SELECT text, start, length, ids_crc32 FROM documents LEFT JOIN result USING (doc_id)"
    for text, start, length, checksum in ask(queries.packed_pieces, pieces_sql):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        assert checksum == crc32(ids[start : start + length])
    lengths_sql = "SELECT sum(length) FROM result GROUP BY sequence_id"
    sequence_lengths = np.array(ask(queries.packed_pieces, lengths_sql))
    assert sequence_lengths.max() <= 4096 and sequence_lengths.mean() > 0.99 * 4096


def test_empty_tables_produce_empty_results(spark, folders, results, tmp_path):
    for name in ("documents", "labels", "embeddings"):
        schema = pq.read_schema(f"{folders['sample']}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{name}.parquet")
    for report, future in run_reports(
        spark, [corpus_pipeline.run, *REPORTS], str(tmp_path)
    ).items():
        assert not len(future.result())
        if report in results:
            assert future.result().schema.types == results[report].result().schema.types


def test_each_pipeline_stage_changes_only_expected_rows(spark):
    passage = generate_text(1, 60)
    clean_text = generate_text(2, 80)
    rows = [
        (1, clean_text),
        (2, generate_text(3, 90)),
        (3, generate_text(3, 90)),
        (4, generate_text(4, 200)),
    ]
    rows += [
        (5, altered(generate_text(4, 200), 0, 1)),
        (6, f"{generate_text(5, 70)}\n{passage}"),
        (7, passage),
    ]
    docs_df = documents(spark, [*rows, *EDGE_CASE_ROWS]).selectExpr(
        "*", "if(doc_id > 0, 'ww', NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    dtypes = docs_df.dtypes
    ids_before = Counter(n for n, _ in [*rows, *EDGE_CASE_ROWS])
    dropped_ids = []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, "unused"), name)
        output_rows = docs_df.collect()
        ids_after = Counter(row.doc_id for row in output_rows)
        assert docs_df.dtypes == dtypes and ids_after <= ids_before
        dropped_ids.append(ids_before - ids_after)
        ids_before = ids_after

    assert dropped_ids == [
        Counter([-1, -2, -3, -4, -5, -7, None, 2**63 - 1, -(2**63)]),
        Counter([2, -8, None]),
        Counter([5]),
        Counter([7]),
    ]
    text_by_id = {row.doc_id: row.text for row in output_rows}
    assert (text_by_id[1], text_by_id[6]) == (clean_text, generate_text(5, 70))
    assert all(
        row.n_chars == len(row.text) and row[2:-2] == CONFLICTING_COLUMN_NAMES
        for row in output_rows
    )
    first_pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused").where(
        "start = 0"
    )
    assert (
        Counter(row.doc_id for row in first_pieces_df.select("doc_id").collect())
        == ids_before
    )
