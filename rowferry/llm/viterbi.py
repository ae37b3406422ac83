"""Streaming Viterbi segmentation of text into vocabulary pieces, buffering only a short window."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

# SentencePiece scores an unknown character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10

# Sum log probabilities as fixed-point integers so that ties break the same way throughout a stream.
_SCORE_SCALE = 1 << 24


class UnigramRule:
    """Scores a path as the sum of its pieces' log probabilities."""

    has_one_path = False

    def __init__(self, scores: Mapping[str, float]):
        self._scores = {
            piece: round(score * _SCORE_SCALE) for piece, score in scores.items()
        }
        self.unknown = min(self._scores.values()) - _UNKNOWN_PENALTY * _SCORE_SCALE

    def step(self, previous: str, piece: str) -> float:
        return self._scores[piece]


class MergeRule:
    """Allows only the path that byte-pair encoding (BPE) would produce.

    BPE scores are merge priorities, so summing them is meaningless. However, a sequence is a valid
    encoding if and only if each adjacent pair is the encoding of its own concatenated text
    (Berglund and van der Merwe, 2023), so BPE can be modelled as a first-order lattice.
    """

    has_one_path = True
    unknown = -1

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self.step = lru_cache(maxsize=1 << 18)(self._step)

    def _step(self, previous: str, piece: str) -> float:
        get_priority = self._scores.get
        neg_inf = -math.inf
        symbols = [*previous, *piece]
        priorities = [
            get_priority(left + right, neg_inf) for left, right in pairwise(symbols)
        ]
        while priorities and (best := max(priorities)) > neg_inf:
            i = priorities.index(best)
            symbols[i] += symbols.pop(i + 1)
            del priorities[i]
            if i:
                priorities[i - 1] = get_priority(symbols[i - 1] + symbols[i], neg_inf)
            if i < len(priorities):
                priorities[i] = get_priority(symbols[i] + symbols[i + 1], neg_inf)
        return 0 if symbols[-1] == piece else neg_inf


class StreamingViterbi:
    """Online Viterbi decoder that finds the best path through the lattice of pieces.

    The maximum piece length bounds the lookback, so only paths ending at that many recent
    boundaries survive. Once their backpointers converge on one boundary, the prefix before it is
    final and is emitted and dropped from the buffer. A character that no piece covers is emitted on
    its own.
    """

    def __init__(self, pieces: Iterable[str], rule: UnigramRule | MergeRule):
        self._rule = rule
        self._trie: dict = {}
        self.longest = 1
        for piece in pieces:
            node = self._trie
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = piece
            self.longest = max(self.longest, len(piece))

    def split(self, chars: Iterable[str]) -> Iterator[str]:
        trie, rule = self._trie, self._rule
        step = rule.step
        unknown_score = rule.unknown
        has_one_path = rule.has_one_path

        # For each boundary in the window, track the best path's score and last piece, which doubles
        # as its backpointer. Active prefix matches are (trie node, start boundary) pairs.
        scores, last_pieces, active = [0], [""], []
        end, next_commit = 0, self.longest
        for char in chars:
            active.append((trie, end))
            active = [(node[char], start) for node, start in active if char in node]
            best_score = scores[end] + unknown_score
            best_piece = char
            for node, start in active:
                if "" in node:
                    score = scores[start] + step(last_pieces[start], node[""])
                    if score > best_score:
                        best_score, best_piece = score, node[""]
                        if has_one_path:
                            break
            scores.append(best_score)
            last_pieces.append(best_piece)
            end += 1

            if end >= next_commit:
                ancestor = _find_common_ancestor(
                    last_pieces, {end, *(start for _, start in active)}
                )
                yield from _backtrack(last_pieces, ancestor)
                del scores[:ancestor], last_pieces[:ancestor]
                active = [(node, start - ancestor) for node, start in active]
                end -= ancestor
                next_commit = max(self.longest, 2 * end)
        yield from _backtrack(last_pieces, end)


def _find_common_ancestor(last_pieces: list[str], boundaries: set[int]) -> int:
    while len(boundaries) > 1:
        latest = max(boundaries)
        boundaries.remove(latest)
        boundaries.add(latest - len(last_pieces[latest]))
    return boundaries.pop()


def _backtrack(last_pieces: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(piece := last_pieces[boundary])
        boundary -= len(piece)
    return pieces[::-1]
