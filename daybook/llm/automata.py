"""Compile licence templates into word-level automata and match them against batches of texts.

Templates use the markup of the SPDX matching guidelines. ``<<beginOptional>> ... <<endOptional>>``
marks an optional section and can be nested. ``<<var;name="holder";match=".{1,8}">>`` marks
replaceable text: ``match`` is either a number of wildcard words, as here, or alternatives such as
``license|licence``. ``.+``, ``.*`` and ``.{2,}`` are unbounded and non-greedy: they stop at the
first position where the rest of the template matches. All other text is required. Matching ignores
ASCII case, punctuation and line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np

from daybook.llm.batches import ASCII_LOWER

# Words consist of digits, letters and non-ASCII bytes; every other byte maps to a space.
WORD_BYTE_TABLE = re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", ASCII_LOWER)

# Transition symbols: single-word wildcard, unbounded wildcard, and epsilon (consumes no word).
ANY, RUN, NOTHING = "*", "**", ""

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_SHORTHANDS = {".+": ".{1,}", ".*": ".{0,}"}


@dataclass
class Automaton:
    """A word-level NFA in which ``edges[state]`` lists ``(symbol, next state)`` transitions.

    Transitions only lead to higher states. State 0 is the start and the last state accepts.
    """

    edges: list[list[tuple[str, int]]] = field(default_factory=lambda: [[]])

    @property
    def last(self) -> int:
        return len(self.edges) - 1

    def words(self) -> set[str]:
        return {symbol for edges in self.edges for symbol, _ in edges} - {
            ANY,
            RUN,
            NOTHING,
        }

    def openings(self, source: int = 0) -> set[str]:
        """Return the symbols that can consume the first word from state ``source``."""
        reachable, symbols = {source}, set()
        for state, edges in enumerate(self.edges):
            if state in reachable:
                reachable |= {target for symbol, target in edges if symbol == NOTHING}
                symbols |= {symbol for symbol, _ in edges} - {NOTHING}
        return symbols | {ANY} if self.last in reachable or RUN in symbols else symbols

    def run(
        self, tokens: np.ndarray, starts: np.ndarray, vocab: Mapping[str, int]
    ) -> np.ndarray:
        """Match from all ``starts`` at once; return each match's start, end and literal word count.

        ``tokens`` holds word IDs from ``vocab``, with 0 for unknown words and -1 after each text.
        Among matches with the same start or end, the one with the most literal words is kept.
        """
        # Match the suffix after each unbounded wildcard once for all paths to keep runtime linear.
        suffix_matches: dict[int, np.ndarray] = {}
        suffix_states = {
            target for edges in self.edges for symbol, target in edges if symbol == RUN
        }
        for state in sorted(suffix_states, reverse=True):
            positions = self._places(state, tokens, vocab)
            suffix_matches[state] = self._follow(
                state, tokens, positions, vocab, suffix_matches
            )
        return _best_path_per_key(
            self._follow(0, tokens, starts, vocab, suffix_matches), (1,)
        )

    def _places(
        self, state: int, tokens: np.ndarray, vocab: Mapping[str, int]
    ) -> np.ndarray:
        """Return the token positions where a match from ``state`` can start."""
        first_symbols = self.openings(state)
        if ANY in first_symbols:
            return np.arange(len(tokens))
        return np.flatnonzero(
            np.logical_or.reduce([tokens == vocab[word] for word in first_symbols])
        )

    def _follow(
        self,
        source: int,
        tokens: np.ndarray,
        starts: np.ndarray,
        vocab: Mapping[str, int],
        suffix_matches: Mapping[int, np.ndarray],
    ) -> np.ndarray:
        """Return the best accepting path from ``source`` for each of ``starts``, in order."""
        pending = {source: [np.array([starts, starts, np.zeros_like(starts)])]}
        while pending and min(pending) < self.last:
            state = min(pending)
            paths = _merge_best_paths(pending.pop(state), (0, 1))
            for symbol, target in self.edges[state]:
                if symbol == NOTHING:
                    advanced = paths
                elif symbol == RUN:
                    advanced = _extend_paths(paths, suffix_matches[target], tokens)
                    target = self.last
                elif symbol == ANY:
                    advanced = paths[:, tokens[paths[1]] >= 0] + [[0], [1], [0]]
                else:
                    advanced = paths[:, tokens[paths[1]] == vocab[symbol]] + [
                        [0],
                        [1],
                        [1],
                    ]
                if advanced.size:
                    pending.setdefault(target, []).append(advanced)
        accepted = np.hstack([np.empty((3, 0), np.int64), *pending.get(self.last, [])])
        return _best_path_per_key(accepted, (0,))

    def extend(self, symbols: list[str], source: int | None = None) -> None:
        """Append a chain of states starting from ``source`` (by default the last state)."""
        source = self.last if source is None else source
        for symbol in symbols:
            self.edges.append([])
            self.edges[source].append((symbol, self.last))
            source = self.last

    def merge(self, states: list[int]) -> None:
        """Append a state with an epsilon transition from each of ``states``."""
        self.edges.append([])
        for state in states:
            self.edges[state].append((NOTHING, self.last))


def compile_template(markup: str) -> Automaton:
    automaton, optional_starts = Automaton(), []
    for index, part in enumerate(_MARKUP.split(markup)):
        if index % 2 == 0:
            automaton.extend(_words(part))
        elif part == "beginOptional":
            optional_starts.append(automaton.last)
        elif part == "endOptional" and optional_starts:
            automaton.merge([optional_starts.pop(), automaton.last])
        elif replaceable := re.fullmatch(r'var;.*match="([^"]*)".*', part, re.DOTALL):
            _add_replaceable(automaton, replaceable[1])
        else:
            raise ValueError(f"Unexpected markup <<{part}>>")
    if optional_starts:
        raise ValueError("An optional region is not closed")
    if ANY in automaton.openings():
        raise ValueError(
            "A template must have mandatory wording, and cannot open with free words"
        )
    return automaton


def _add_replaceable(automaton: Automaton, pattern: str) -> None:
    source, end_states = automaton.last, []
    for alternative in pattern.split("|"):
        bounds = re.fullmatch(
            r"\.\{(\d+),(\d*)\}", _SHORTHANDS.get(alternative, alternative)
        )
        if not bounds:
            automaton.extend(_words(alternative) or [NOTHING], source)
        elif bounds[2]:
            automaton.extend([NOTHING, *[ANY] * int(bounds[2])], source)
            end_states += range(
                automaton.last - int(bounds[2]) + int(bounds[1]), automaton.last
            )
        else:
            automaton.extend([*[ANY] * int(bounds[1]), RUN], source)
        end_states.append(automaton.last)
    automaton.merge(end_states)


def _words(text: str) -> list[str]:
    return [word.decode() for word in text.encode().translate(WORD_BYTE_TABLE).split()]


def _extend_paths(
    paths: np.ndarray, suffixes: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Complete each path with the nearest suffix match that follows it in the same text."""
    text_ends = np.flatnonzero(tokens < 0)
    nearest = np.searchsorted(suffixes[0], paths[1])
    limits = np.searchsorted(
        suffixes[0], text_ends[np.searchsorted(text_ends, paths[1])], "right"
    )
    heads = paths[:, nearest < limits]
    tails = suffixes[:, nearest[nearest < limits]]
    return np.array([heads[0], tails[1], heads[2] + tails[2]])


def _merge_best_paths(
    incoming: list[np.ndarray], key_rows: tuple[int, ...]
) -> np.ndarray:
    return (
        incoming[0]
        if len(incoming) == 1
        else _best_path_per_key(np.hstack(incoming), key_rows)
    )


def _best_path_per_key(paths: np.ndarray, key_rows: tuple[int, ...]) -> np.ndarray:
    """Deduplicate paths on ``key_rows``, preferring the most literal words, then the shortest."""
    ranked = paths[:, np.lexsort((paths[1] - paths[0], -paths[2]))]
    return ranked[:, np.unique(ranked[key_rows, :], axis=1, return_index=True)[1]]
