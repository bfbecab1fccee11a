import random

import pytest

from daybook.frames import create_local_dataframe
from daybook.llm import queries
from daybook.llm.statements import URL_VERDICTS_SQL
from daybook.llm.url_filter import compile_rules, classify_urls
from tests.helpers import assert_matches_sql, to_multiset, collect_rows
from tests.llm.corpus import (
    get_executed_plan,
    connect_duckdb_with_table,
    with_conflicting_columns,
)

RULE_SCHEMA = "host string, path string, verdict string"


def test_corpus_verdicts_match_sql_without_a_shuffle(spark, corpus_dir):
    result = queries.url_verdicts(spark, corpus_dir)
    assert_matches_sql(
        result, connect_duckdb_with_table(corpus_dir, "pages"), URL_VERDICTS_SQL
    )
    assert "Exchange" not in get_executed_plan(
        result
    ) and "html" not in get_executed_plan(result)


def test_classifies_edge_case_urls(spark):
    long_host = "a." * 20_000 + "net"
    expected = [
        (None, "", "", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        ("http://", "", "", None, "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://NET/", "net", "/", "net/", "block"),
        ("http://NET/", "net", "/", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        (
            "x://É.Example.net/en/#://b",
            "É.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
    ]
    rules = compile_rules(create_local_dataframe(spark, queries.URL_RULES, RULE_SCHEMA))
    pages = with_conflicting_columns(
        create_local_dataframe(spark, [row[:1] for row in expected], "url string"),
        "rule",
    )
    classified = classify_urls(pages, rules)
    assert collect_rows(
        classified, "url", "host", "path", "rule", "verdict"
    ) == to_multiset(expected)
    assert classify_urls(pages.limit(0), rules).collect() == []


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_matches_brute_force_with_sharding_and_hash_collisions(spark, digest_bits):
    rng = random.Random(0)

    def generate_host_and_path(max_labels):
        segments = rng.choices(["/", "/x", "/y/"], k=rng.randint(0, 3))
        return ".".join(rng.choices("abcde", k=rng.randint(2, max_labels))), "".join(
            segments
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    expected = []
    for host, path in (generate_host_and_path(5) for _ in range(500)):
        matches = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (f"http://{host}{path}", *max(matches, default=(None, "block"))[-2:])
        )
    rules_df = create_local_dataframe(spark, rules, RULE_SCHEMA)
    compiled = compile_rules(rules_df, shard_size=40, digest_bits=digest_bits)
    pages = create_local_dataframe(spark, [row[:1] for row in expected], "url string")
    assert collect_rows(
        classify_urls(pages, compiled, "block"), "url", "rule", "verdict"
    ) == to_multiset(expected)


def test_unnormalized_empty_and_invalid_rule_lists(spark):
    def get_matched_rules(*rules):
        pages = create_local_dataframe(
            spark, [("http://a.org",), ("http://b.org/x",)], "url string"
        )
        return collect_rows(
            classify_urls(
                pages, compile_rules(create_local_dataframe(spark, rules, RULE_SCHEMA))
            ),
            "rule",
        )

    raw_rules = [
        ("A.org", None, "block"),
        ("b.org", "x", "block"),
        (None, "/", "block"),
    ]
    assert get_matched_rules(*raw_rules) == to_multiset([["a.org"], ["b.org/x"]])
    assert get_matched_rules() == to_multiset([[None], [None]])
    with pytest.raises(ValueError, match="verdict"):
        get_matched_rules(("a.org", "/", "deny"))
