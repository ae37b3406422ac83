"""License template matching with word-level automata.

The markup follows that of SPDX license templates. ``<<beginOptional>>`` and ``<<endOptional>>``
enclose text that may be omitted as a whole, and may be nested. ``<<var;name=holder;words=12>>``
is a replaceable region that matches up to that many arbitrary words. All other text is mandatory.
Case, punctuation and whitespace are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_REGION_SIZE = re.compile(r';\s*words="?(\d+)')
_DEFAULT_REGION_WORDS = 20
_PREFIX_WORDS = 3


@dataclass(frozen=True)
class Template:
    """One variant of a license text. Several templates may share a label."""

    name: str
    label: str
    markup: str


class Match(NamedTuple):
    words: int
    replaced_words: int


class TokenAutomaton:
    """A nondeterministic finite automaton (NFA) whose state ``i`` expects template step ``i``.

    A step is a literal word, or None for a wildcard. Optional and replaceable regions add forward
    epsilon transitions. Matching starts at the first mandatory word, since earlier regions cannot
    affect whether the template matches.
    """

    def __init__(self, markup: str):
        self._steps: list[bytes | None] = []
        epsilon_edges, mandatory = self._compile(markup)
        if not mandatory:
            raise ValueError("a template needs some mandatory wording")

        self._first, self._final = mandatory[0], len(self._steps)
        self._reach: dict[int, set[int]] = {}
        for state in range(self._final, -1, -1):
            self._reach[state] = {state}.union(
                *(self._reach[target] for target in epsilon_edges[state])
            )

        prefix_steps = enumerate(mandatory[:_PREFIX_WORDS], self._first)
        self.opening = [
            self._steps[step] for expected, step in prefix_steps if step == expected
        ]

    def match(self, words: Iterable[bytes]) -> Match | None:
        """Return the prefix match with the most literal template words, or None if none matches."""
        best_match, max_literals = None, 0
        active_states = {self._first: 0}
        for length, word in enumerate(words, 1):
            next_states: dict[int, int] = {}
            for state, num_literals in active_states.items():
                if (step := self._steps[state]) is None or step == word:
                    for target in self._reach[state + 1]:
                        next_states[target] = max(
                            next_states.get(target, 0),
                            num_literals + (step is not None),
                        )
            if (num_literals := next_states.pop(self._final, 0)) > max_literals:
                best_match = Match(length, length - num_literals)
                max_literals = num_literals
            if not (active_states := next_states):
                break
        return best_match

    def _compile(self, markup: str) -> tuple[dict[int, set[int]], list[int]]:
        steps = self._steps
        epsilon_edges = defaultdict(set)
        mandatory = []
        open_regions = []
        for index, part in enumerate(_MARKUP.split(markup)):
            start = len(steps)
            if index % 2 == 0:
                steps += _WORD.findall(part.encode().lower())
                if not open_regions:
                    mandatory += range(start, len(steps))
            elif part.startswith("beginOptional"):
                open_regions.append(start)
            elif part == "endOptional" and open_regions:
                if (region_start := open_regions.pop()) < start:
                    epsilon_edges[region_start].add(start)
            elif part.split(";")[0] == "var":
                size_match = _REGION_SIZE.search(part)
                steps += [None] * (
                    int(size_match[1]) if size_match else _DEFAULT_REGION_WORDS
                )
                for state in range(start, len(steps)):
                    epsilon_edges[state].add(len(steps))
            else:
                raise ValueError(f"unexpected markup <<{part}>>")
        if open_regions:
            raise ValueError("an optional region is never closed")
        return epsilon_edges, mandatory
