from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowferry.llm.packing import (
    assemble_sequences,
    balance_bins,
    tokenize_into_pieces,
    pack_bins,
    assign_sequences,
)
from rowferry.llm.queries import PACKING_TOKENIZER
from rowferry.llm.tokenizing import tokenizer_path
from rowferry.sources.frames import create_small_df
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_row_counts,
)

TOKENIZER_PATH = tokenizer_path(PACKING_TOKENIZER)


def get_window_token_counts(lengths, bin_ids):
    return sorted(total for total in np.bincount(bin_ids, lengths).tolist() if total)


@pytest.mark.parametrize(
    "count, expected", [(2, [14, 16]), (3, [8, 11, 11]), (9, [4, 5, 6, 7, 8])]
)
def test_balance_bins_matches_known_karmarkar_karp_partitions(count, expected):
    lengths = [8, 7, 6, 5, 4]
    assert get_window_token_counts(lengths, balance_bins(lengths, count)) == expected


def test_pack_bins_adds_bins_until_all_pieces_fit():
    lengths = np.array([4] * 10)
    assert get_window_token_counts(lengths, pack_bins(lengths, 10)) == [8] * 5
    with pytest.raises(ValueError, match="capacity"):
        pack_bins(lengths, 3)


def test_packs_every_token_exactly_once_into_contiguous_sequences(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, n)) for n in range(150)),
        *[(7, "the same row")] * 200,
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), TOKENIZER_PATH, capacity=512
    )
    assigned_df = assign_sequences(pieces_df, capacity=512, group_pieces=100)

    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        expected.update(
            (doc_id, n, len(ids), ids[n : n + 512]) for n in range(0, len(ids), 512)
        )
    actual, sequences = Counter(), defaultdict(list)
    for piece in assigned_df.orderBy("offset").collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual[piece.doc_id, piece.start, piece.doc_tokens, tuple(ids)] += 1
        assert (piece.offset, piece.length) == (
            len(sequences[piece.sequence_id]),
            len(ids),
        )
        sequences[piece.sequence_id] += ids
    assert actual == expected

    for row in assemble_sequences(assigned_df, capacity=512, pad_id=-1).collect():
        ids = sequences.pop(row.sequence_id)
        assert row.input_ids in (ids, ids + [-1] * (512 - len(ids)))
        assert len(row.input_ids) == (len(ids) if len(ids).bit_count() == 1 else 512)
    assert not sequences


def test_sequence_assignment_is_independent_of_partitioning(spark):
    rows = [(n, 0, 1 + n * 37 % 90) for n in range(400)]
    pieces_df = create_small_df(
        spark, rows, "doc_id bigint, start bigint, length bigint"
    )
    first, second = (
        collect_row_counts(
            assign_sequences(pieces_df.repartition(n), capacity=128, group_pieces=100),
            "*",
        )
        for n in (1, 5)
    )
    assert first == second
