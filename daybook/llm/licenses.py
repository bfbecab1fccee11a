"""Template-based detection of license notices and license texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
)

from daybook.llm.automata import WORD_BYTE_TABLE, compile_template
from daybook.llm.batches import (
    lengths_to_offsets,
    map_text_slices,
    split_words,
    to_lists,
    to_structs,
)
from daybook.llm.license_templates import TEMPLATES, Template
from daybook.llm.text import expand_struct

# Number of matched fixed words at which the score reaches 0.5.
_HALF_SCORE_WORDS = 3

_MATCH = (
    "struct<label: string, kind: string, start: long, end: long, fixed_words: long>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Scan ``text`` for licenses and add ``n_words``, ``matches``, ``labels`` and ``score``.

    A template matches wherever all of its required words appear exactly, at any position in a text
    of any length. Each match holds the template's ``label`` and ``kind``, zero-based ``start`` and
    ``end`` word offsets, and the number of ``fixed_words`` matched. Matches are sorted by start,
    then by template, and include overlapping and repeated matches. ``labels`` is deduplicated and
    sorted. ``score`` is in [0, 1) and increases with the largest ``fixed_words`` of any match.

    Null or empty text yields no words and no matches. Rows are scanned independently, without a
    shuffle. Existing columns with the same names as the outputs are overwritten.
    """
    scanner = _Scanner(templates)
    scanned = expand_struct(
        docs, map_text_slices(docs, scanner, f"n_words long, matches array<{_MATCH}>")
    )
    max_fixed_words = coalesce(array_max("matches.fixed_words"), lit(0))
    return scanned.withColumns(
        {
            "labels": distinct_labels(col("matches")),
            "score": max_fixed_words / (max_fixed_words + _HALF_SCORE_WORDS),
        }
    )


def distinct_labels(matches: Column) -> Column:
    return sort_array(array_distinct(matches["label"]))


class _Scanner:
    """Runs every template's automaton over a slice of texts."""

    def __init__(self, templates: Sequence[Template]):
        self._labels = pa.array([template.label for template in templates], pa.string())
        self._kinds = pa.array([template.kind for template in templates], pa.string())
        self._automata = [compile_template(template.markup) for template in templates]
        vocabulary = sorted(
            {word for automaton in self._automata for word in automaton.words()}
        )
        self._codes = {word: code for code, word in enumerate(vocabulary, start=1)}

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, WORD_BYTE_TABLE)
        vocab_indices = pc.index_in(
            words.distinct, pa.array(self._codes, words.distinct.type)
        )
        tokens = (vocab_indices.fill_null(-1).to_numpy() + 1)[words.codes]
        tokens = np.insert(tokens, words.counts.cumsum(), -1)
        start, template_indices, end, fixed_words = self._matches(tokens)
        offsets = lengths_to_offsets(words.counts + 1)
        text_indices = np.searchsorted(offsets, start, "right") - 1
        matches = to_structs(
            label=self._labels.take(template_indices),
            kind=self._kinds.take(template_indices),
            start=start - offsets[text_indices],
            end=end - offsets[text_indices],
            fixed_words=fixed_words,
        )
        match_counts = np.bincount(text_indices, minlength=len(texts))
        return to_structs(n_words=words.counts, matches=to_lists(matches, match_counts))

    def _matches(self, tokens: np.ndarray) -> np.ndarray:
        known_positions = np.flatnonzero(tokens > 0)
        known_tokens = tokens[known_positions]
        results = [np.empty((4, 0), np.int64)]
        for template_idx, automaton in enumerate(self._automata):
            is_start = np.isin(
                known_tokens, [self._codes[word] for word in automaton.openings()]
            )
            results.append(
                np.insert(
                    automaton.run(tokens, known_positions[is_start], self._codes),
                    1,
                    template_idx,
                    0,
                )
            )
        matches = np.hstack(results)
        return matches[:, np.lexsort(matches[1::-1])]
