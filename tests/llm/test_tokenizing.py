import json
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowferry.llm.queries import PACKING_TOKENIZER
from rowferry.llm.tokenizing import CachedTokenizer, tokenizer_path

TOKENIZER_DEFINITION = Path(tokenizer_path(PACKING_TOKENIZER)).read_bytes()

# Synthetic words, all distinct so that every lookup is a cache miss.
WORDS = ["".join(letters) for letters in product("aTnéßя語", repeat=4)]


def assert_same_ids(definition, texts, cached_tokenizer=None):
    ids, offsets = (cached_tokenizer or CachedTokenizer(definition)).encode(
        pa.array(texts)
    )
    reference_tokenizer = Tokenizer.from_buffer(definition)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_uncached_words_are_tokenized_in_batches():
    cached_tokenizer = CachedTokenizer(TOKENIZER_DEFINITION)
    cached_tokenizer._tokenizer = spy = Mock(wraps=cached_tokenizer._tokenizer)
    assert_same_ids(
        TOKENIZER_DEFINITION,
        [" ".join(WORDS[:999]), "it's 42!", "\n".join(WORDS[999:])],
        cached_tokenizer,
    )
    input_count = sum(
        len(call.args[0]) for call in spy.encode_batch_fast.call_args_list
    )
    assert 0 < input_count < len(WORDS) / 20


def test_words_split_by_normalization_preserve_ids_and_alignment():
    texts = [*WORDS[:50], "İzmir", *WORDS[50:150], "aक़b", " ", *WORDS[150:250]]
    assert_same_ids(TOKENIZER_DEFINITION, texts)


@pytest.mark.parametrize("token", ["zzq", " zzq"])
def test_added_tokens_among_uncached_words_preserve_ids(token):
    tokenizer = Tokenizer.from_buffer(TOKENIZER_DEFINITION)
    tokenizer.add_tokens([token])
    assert_same_ids(tokenizer.to_str().encode(), ["one", "zzq", "two zzq"])
    assert_same_ids(tokenizer.to_str().encode(), ["zzq", "İ", "two"])


@pytest.mark.parametrize(
    "change",
    [
        {"ignore_merges": True},
        {"continuing_subword_prefix": "##", "merges": []},
        {"vocab": {"t": 0, "h": 1, "i</w>": 2, "ĩ</w>": 3}, "merges": []},
    ],
)
def test_vocabulary_with_missing_end_of_word_markers_preserves_ids(change):
    definition = json.loads(TOKENIZER_DEFINITION)
    definition["model"] |= change
    assert_same_ids(json.dumps(definition).encode(), ["the", "İ"])
