import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from daybook.frames import create_local_dataframe
from daybook.llm import pigeonhole, queries
from daybook.llm.hamming import link_fingerprints, plan_search
from daybook.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.helpers import to_multiset, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)


def compute_expected_simhash(text):
    tokens = split_lowercase_words(text)
    shingles = [
        " ".join(tokens[pos : pos + 3])
        for pos in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def compute_expected_clusters(rows):
    doc_fingerprints = [
        (doc_id, compute_expected_simhash(text)) for doc_id, text in rows
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def generate_fingerprints(seed=0):
    """Generate a dense Hamming ball, values sharing their low bits, a long chain, and random values."""
    rng = random.Random(seed)
    center = rng.getrandbits(64)
    chain_value = rng.getrandbits(64)
    fingerprints = {rng.getrandbits(64) for _ in range(100)} | {0, 2**64 - 1}
    for n in range(300):
        fingerprints.add(center ^ sum(1 << bit for bit in rng.sample(range(64), n % 6)))
        fingerprints.add(rng.getrandbits(14) << 40 | 0xABCDEF)
    for n in range(40):
        chain_value ^= sum(
            1 << bit for bit in rng.sample(range(64), 4 if n == 20 else 3)
        )
        fingerprints.add(chain_value)
    return fingerprints


def create_fingerprints_df(spark, fingerprints):
    return create_local_dataframe(
        spark, [(v - (v >> 63 << 64),) for v in fingerprints], "fingerprint long"
    )


def test_corpus_clusters_match_brute_force(spark, corpus_dir, corpus_texts):
    clusters = compute_expected_clusters(corpus_texts.items())
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in clusters
    ]
    assert collect_rows(queries.simhash_groups(spark, corpus_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "distance, partitions", [(3, 2), (3, 3), (3, 4), (1, 1), (5, None)]
)
def test_connected_components_match_all_pairs_search(spark, distance, partitions):
    fingerprints = generate_fingerprints()
    rows = link_fingerprints(
        create_fingerprints_df(spark, fingerprints), distance, partitions, tile=64
    ).collect()
    edges = [(src % 2**64, dst % 2**64) for src, dst in rows]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_search_plan_groups_correlated_bits_into_skipped_partition(spark):
    rng = random.Random(1)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    fingerprints = [
        rng.getrandbits(64) & ~correlated_mask | correlated_mask * (n % 2)
        for n in range(4000)
    ]
    plan = plan_search(create_fingerprints_df(spark, fingerprints), 3, 4)
    assert sorted(plan.partitions[0]) == list(range(0, 64, 4))
    thresholds = plan.thresholds(np.array(fingerprints, np.uint64))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_thresholds_minimize_cost():
    costs = list(np.random.default_rng(0).random((3, 5, 20)))
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for query, actual in enumerate(pigeonhole.optimize_thresholds(costs).T + 1):
        expected = min(
            valid_allocations,
            key=lambda allocation: sum(
                c[units, query] for c, units in zip(costs, allocation)
            ),
        )
        assert tuple(actual) == expected


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        pigeonhole.choose_partition_count(10**power, 3) for power in (5, 8, 10)
    ] == [4, 3, 2]


def test_clusters_edge_case_rows(odd_docs, no_docs):
    clusters = group_near_duplicates(
        with_conflicting_columns(odd_docs, "fingerprint", "component_id")
    ).collect()
    actual = [
        (doc_id, fingerprint % 2**64, min_doc_id)
        for doc_id, fingerprint, min_doc_id in clusters
    ]
    assert to_multiset(actual) == to_multiset(
        compute_expected_clusters([row[:2] for row in EDGE_CASE_ROWS])
    )
    assert drop_near_duplicates(no_docs).collect() == []


def test_deduplication_keeps_one_row_per_cluster(odd_docs):
    docs = with_conflicting_columns(odd_docs, "fingerprint", "leader")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = deduplicated_df.collect()
    assert to_multiset([row.doc_id] for row in rows) == to_multiset(
        zip([1, 4, 5, 6, 7, 8, 9, 9, None, -(2**63)])
    )
    assert {row.text for row in rows if row.doc_id == 9} == {
        generate_text(9),
        generate_text(90),
    }
