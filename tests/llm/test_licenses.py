import random
import re

import pytest

from daybook.llm import queries
from daybook.llm.automata import compile_template
from daybook.llm.license_templates import Template
from daybook.llm.licenses import scan_licenses
from tests.helpers import to_multiset, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    create_documents_df_from_texts,
    with_conflicting_columns,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")

# BSD 3-Clause license text with a fictional organization.
BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
 * Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.
 * Redistributions in binary form must reproduce the above copyright notice, this list of conditions
   and the following disclaimer in the documentation and/or other materials provided with the
   distribution.
 * Neither the name of Example Works Ltd. nor the names of its contributors may be used to endorse
   or promote products derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""


def compute_expected_phrase_matches(doc_id, text):
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for phrase, label in PHRASES.items()
        for pos, word in enumerate(tokens)
        if phrase.startswith(word)
        and tokens[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(tokens), len(matches), first, last, labels


def test_corpus_phrase_matches_agree_with_reference(spark, corpus_dir, corpus_texts):
    expected = [compute_expected_phrase_matches(*row) for row in corpus_texts.items()]
    assert collect_rows(
        queries.license_labels(spark, corpus_dir), *BASE_COLUMNS
    ) == to_multiset(expected)


def test_handles_edge_case_rows_and_phrase_boundaries(spark, tmp_path):
    texts = [
        "under the",
        "MIT license",
        "CC-BY-NC cc_by\nnc",
        "écc by nc",
        "apache license version 20",
        generate_text(1, 30_000) + " Apache License, Version 2.0",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((20 + n, text, "en", "a", 0) for n, text in enumerate(texts)),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "labels", "matches", "score"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [compute_expected_phrase_matches(*row[:2]) for row in rows]
    assert collect_rows(
        queries.license_labels(spark, str(tmp_path)), *BASE_COLUMNS
    ) == to_multiset(expected)
    assert scan_licenses(docs.limit(0)).collect() == []


def test_mandatory_wording_must_match_exactly(spark):
    expected_labels = {
        BSD_LICENSE_TEXT: ["bsd-3-clause"],
        BSD_LICENSE_TEXT.replace("must retain", "may retain"): [],
        BSD_LICENSE_TEXT.replace("Example Works Ltd.", "word " * 11): ["bsd-3-clause"],
        BSD_LICENSE_TEXT.replace("Example Works Ltd.", ""): [],
        re.sub(r"\* Neither.*permission\.", "", BSD_LICENSE_TEXT, flags=re.DOTALL): [
            "bsd-2-clause"
        ],
        "Licensed under the GNU General Public License, version 3.": ["gpl-3"],
        "released under the terms of the GNU Affero General Public Licence v3": [
            "agpl-3"
        ],
        "Licensed under the GNU General Public License, version 4.": [],
        "CC BY-SA 4.0. All rights reserved.": ["all-rights-reserved", "cc-by-sa"],
    }
    rows = scan_licenses(
        create_documents_df_from_texts(spark, expected_labels)
    ).collect()
    assert {row.text: row.labels for row in rows} == expected_labels
    assert all((0 < row.score < 1) if row.labels else row.score == 0 for row in rows)


def test_automaton_matches_equivalent_regex(spark):
    markup = (
        "a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> a "
        '<<var;name="x";match=".{0,2}">> <<var;name="y";match="b c|c|">> d'
    )
    pattern = re.compile(r"a (b (c )?)?a (\w ){0,2}(b c |c |)d")
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 12))) for _ in range(3000)]
    rows = scan_licenses(
        create_documents_df_from_texts(spark, texts), [Template("x", "notice", markup)]
    ).collect()
    for row in rows:
        assert bool(row.matches) == bool(pattern.search(row.text))
        assert all(
            pattern.fullmatch(row.text[2 * m.start : 2 * m.end - 1])
            for m in row.matches
        )


def test_matches_copyright_holder_names_of_any_length(spark):
    # Fictional copyright holders; the second contains words from the license text that follows it.
    names = ["Example " * 13, "Example AS nor the like as is " * 3, "word " * 20_000]
    texts = [
        re.sub("Example Works Ltd.|THE COPYRIGHT HOLDERS", name, BSD_LICENSE_TEXT)
        for name in names
    ]
    expected_labels = {text: ["bsd-3-clause"] for text in texts}
    expected_labels |= {fragment: [] for fragment in BSD_LICENSE_TEXT.split("Works")}
    rows = scan_licenses(
        create_documents_df_from_texts(spark, expected_labels).coalesce(1)
    ).collect()
    assert {row.text: row.labels for row in rows} == expected_labels


@pytest.mark.parametrize("match, repeat", [(".+", "+"), (".*", "*"), (".{2,}", "{2,}")])
def test_unbounded_wildcard_is_non_greedy(spark, match, repeat):
    wildcard = f'<<var;name="x";match="{match}">>'
    template = Template("x", "notice", f"a {wildcard} b c {wildcard} d")
    pattern = re.compile(rf"a (\w ){repeat}?b c (\w ){repeat}?d")
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 40))) for _ in range(1000)]
    for row in scan_licenses(
        create_documents_df_from_texts(spark, texts), [template]
    ).collect():
        regex_matches = filter(
            None, (pattern.match(row.text, pos) for pos in range(len(row.text)))
        )
        start_by_end = {(m.end() + 1) // 2: m.start() // 2 for m in regex_matches}
        assert {m.end: m.start for m in row.matches} == start_by_end


def test_consecutive_licenses_match_separately(spark):
    bsd_2_clause = re.sub(
        r"\* Neither.*permission\.", "", BSD_LICENSE_TEXT, flags=re.DOTALL
    )
    row = scan_licenses(
        create_documents_df_from_texts(
            spark, [f"{BSD_LICENSE_TEXT} {bsd_2_clause} {BSD_LICENSE_TEXT}"]
        )
    ).first()
    assert [m.label for m in row.matches] == [
        "bsd-3-clause",
        "bsd-2-clause",
        "bsd-3-clause",
    ]
    assert [m.start for m in row.matches[1:]] == [m.end for m in row.matches[:-1]]


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        "a <<b>>",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        compile_template(markup)
