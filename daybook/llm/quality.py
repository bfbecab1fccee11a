"""Line-level quality filtering: remove bad lines, then reject documents that lost too many words.

Everything is a built-in expression on one row, so there is no shuffle and no Python on executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from daybook.llm.text import let, coerce_to_text, split_on_whitespace, expand_struct

_SYMBOL = "[#*$%&|<>]"
# Terminal punctuation. In Latin script it must end a word, ignoring closing quotes and brackets.
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?!\S)|[。！？؟।]"""
# Repeated punctuation used for emphasis, as in "!!" or "###".
_PUNCTUATION_RUN = "[!?#*$%&@~^=_]{2,}+"
# Separators between menu or breadcrumb entries.
_SEPARATOR = r"[|•·›]| [>»/](?= )"


@dataclass(frozen=True)
class QualityRules:
    """Line and document thresholds. Line-level ratios are relative to the line's word count."""

    max_mark_run_share: float = 0.3
    max_separator_share: float = 0.2
    # Phrase filters only apply to short lines: a valid paragraph may discuss a privacy policy.
    max_phrase_line_words: int = 25
    navigation_phrases: tuple[str, ...] = (
        "back to top",
        "click here",
        "log in",
        "main menu",
        "next page",
        "previous page",
        "read more",
        "sign in",
        "sign up",
        "skip to content",
        "skip to main content",
    )
    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "lorem ipsum",
        "privacy policy",
        "subscribe to our newsletter",
        "terms of service",
        "terms of use",
        "use cookies",
        "uses cookies",
    )
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Apply line and document quality rules to ``text`` and add the results as columns.

    A line is removed for the first of these reasons that applies:

    - ``navigation``: it has too many menu separators, or is short and starts with a link phrase.
    - ``boilerplate``: it is short and contains a boilerplate phrase.
    - ``punctuation``: it has no terminal punctuation, or too much repeated punctuation.

    ``clean_text`` contains the remaining lines, including blank ones. ``n_<reason>_lines`` count
    the removed lines, and ``lost_share`` is the fraction of the document's words removed.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and
    ``n_repeat_words`` (words in a repeated trigram) describe the original text.
    ``base_failed`` flags text that is too short or too repetitive. A document is ``kept`` if it
    passes that check and ``lost_share`` is at most ``max_lost_share``.

    Null or empty text has zero counts and is not kept. No other column is read, each row is
    evaluated independently regardless of length, and existing output columns are overwritten.
    """
    text = coerce_to_text()
    classified_lines = transform(
        split(text, "\n"), lambda line: _classify_line(line, rules)
    )
    metrics = let(
        classified_lines,
        lambda lines: struct(
            *_text_count_columns(text, lines), *_remove_failed_lines(lines)
        ),
    )
    cleaned = expand_struct(docs, metrics)
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    is_kept = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    return cleaned.withColumns({"base_failed": base_failed, "kept": is_kept})


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return documents that pass the rules, with ``text`` cleaned and other columns unchanged."""
    assessed = assess_quality(docs.select(struct("*").alias("row"), "text"), rules)
    cleaned_row = col("row").withField("text", col("clean_text"))
    return assessed.filter("kept").select(cleaned_row.alias("row")).select("row.*")


def _classify_line(line: Column, rules: QualityRules) -> Column:
    def classify(words: Column) -> Column:
        n_words = size(words)

        def exceeds_ratio(pattern: str, max_ratio: float) -> Column:
            return regexp_count(line, lit(pattern)) > greatest(
                max_ratio * n_words, lit(1)
            )

        def has_phrase(prefix: str, phrases: tuple[str, ...]) -> Column:
            alternatives = "|".join(map(re.escape, phrases)) or "(?!)"
            pattern = rf"(?iu){prefix}(?:{alternatives})(?!\p{{L}})"
            return (n_words <= rules.max_phrase_line_words) & line.rlike(pattern)

        reason = (
            when(n_words == 0, None)
            .when(exceeds_ratio(_SEPARATOR, rules.max_separator_share), "navigation")
            .when(has_phrase(r"^\P{L}*+", rules.navigation_phrases), "navigation")
            .when(has_phrase(r"(?<!\p{L})", rules.boilerplate_phrases), "boilerplate")
            .when(~line.rlike(_SENTENCE_END), "punctuation")
            .when(
                exceeds_ratio(_PUNCTUATION_RUN, rules.max_mark_run_share), "punctuation"
            )
        )
        return struct(line.alias("text"), words.alias("words"), reason.alias("reason"))

    return let(split_on_whitespace(line), classify)


def _remove_failed_lines(lines: Column) -> list[Column]:
    def filter_by_reason(reason: str | None) -> Column:
        return F.filter(lines, lambda line: line["reason"].eqNullSafe(reason))

    n_removed_words = _total_word_count(lines) - _total_word_count(
        filter_by_reason(None)
    )
    return [
        array_join(filter_by_reason(None)["text"], "\n").alias("clean_text"),
        *(
            size(filter_by_reason(reason)).cast("long").alias(f"n_{reason}_lines")
            for reason in ("navigation", "boilerplate", "punctuation")
        ),
        (n_removed_words / greatest(_total_word_count(lines), lit(1))).alias(
            "lost_share"
        ),
    ]


def _text_count_columns(text: Column, lines: Column) -> list[Column]:
    words = flatten(lines["words"])
    non_blank_lines = F.filter(lines, lambda line: size(line["words"]) > 0)["text"]
    counts = {
        "n_words": _total_word_count(lines),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": size(non_blank_lines) - size(array_distinct(non_blank_lines)),
        "n_repeat_words": let(words, _count_repeated_trigram_words),
    }
    return [count.cast("long").alias(name) for name, count in counts.items()]


def _total_word_count(lines: Column) -> Column:
    return aggregate(lines, lit(0), lambda total, line: total + size(line["words"]))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicates adjacent. All trigrams are sorted as longs, with a hash in the upper
    32 bits and the start index in the lower; only those that share a hash are then sorted as text.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return shiftleft(F.hash(*trigram_at(start)).cast("long"), 32).bitwiseOR(start)

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("wording"), start.alias("start")
        )

    packed_trigrams = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = _values_with_duplicate_keys(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _values_with_duplicate_keys(
        transform(candidates, unpack_trigram), lambda trigram: trigram["wording"]
    )
    word_indices = flatten(
        transform(duplicates["start"], lambda i: array(i, i + 1, i + 2))
    )
    return when(size(words) > 3, size(array_distinct(word_indices))).otherwise(0)


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key`` is not unique. Values must sort by their key first."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def matches_neighbor(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, matches_neighbor)

    return let(sort_array(values), filter_duplicates)
