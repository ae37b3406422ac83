"""Scan documents for license text in a single pass, without a shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.license_templates import STANDARD_TEMPLATES
from rowferry.llm.runtime import annotate
from rowferry.llm.text import ALPHANUMERIC, Spans, find_words, ngram_hashes
from rowferry.llm.token_automata import Template, TokenAutomaton

_SCHEMA = """
    n_words long,
    matches array<struct<first_word long, words long, template string, label string, score double>>
"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = STANDARD_TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and ``matches``, the occurrences of each template's required text.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters, indexed
    from 0. Each match has its ``first_word``, its length in ``words``, its ``template`` and
    ``label``, and a ``score``: the fraction of its words outside replaceable regions. Matches are
    sorted by position and may overlap. A null or empty text has no words and no matches. Every row
    is scanned independently and in full, regardless of its id.
    """
    return annotate(
        docs, _LicenseScanner(templates), _SCHEMA, F.col("text").cast("string")
    )


class _LicenseScanner:
    """Run each template's automaton only at positions that match its prefix hash."""

    def __init__(self, templates: Sequence[Template]):
        self._by_opening = defaultdict(list)
        self._opening_sizes = set()
        for template in templates:
            automaton = TokenAutomaton(template.markup)
            words = find_words(pa.array([b" ".join(automaton.opening)]))
            (prefix_hash,) = ngram_hashes(words.hashes(), len(words)).tolist()
            self._by_opening[prefix_hash].append((template, automaton))
            self._opening_sizes.add(len(words))

    def __call__(self, texts: pa.Array):
        words = find_words(pc.ascii_lower(texts), ALPHANUMERIC)
        matches = [[] for _ in range(len(texts))]
        for start, template, automaton in self._candidates(words):
            row = np.searchsorted(words.offsets, start, "right") - 1
            row_start, row_end = words.offsets[row : row + 2].tolist()
            if match := automaton.match(words[i] for i in range(start, row_end)):
                score = 1 - match.replaced_words / match.words
                matches[row].append(
                    (
                        start - row_start,
                        match.words,
                        template.name,
                        template.label,
                        score,
                    )
                )
        return words.counts, [sorted(row_matches) for row_matches in matches]

    def _candidates(
        self, words: Spans
    ) -> Iterator[tuple[int, Template, TokenAutomaton]]:
        word_hashes = words.hashes()
        prefix_hashes = pa.array(list(self._by_opening), pa.uint64())
        for size in self._opening_sizes:
            ngrams = ngram_hashes(word_hashes, size)
            for start in pc.indices_nonzero(
                pc.is_in(ngrams, prefix_hashes)
            ).to_pylist():
                for template, automaton in self._by_opening[int(ngrams[start])]:
                    yield start, template, automaton
