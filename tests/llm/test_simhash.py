"""Tests for SimHash fingerprints, the trie join and connected components, checked against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from doortime.llm import simhash
from doortime.llm.components import connected_components
from doortime.llm.hamming_join import find_hamming_edges
from doortime.sources.tables import dataframe_from_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)


def plain_fingerprint(text: str | None, length: int = 4) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = (
        [
            words[start : start + length]
            for start in range(max(len(words) - length + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("length", [1, 4])
def test_fingerprints_match_reference_implementation(length):
    for text in [*EDGE_CASE_TEXTS, "a b c d e", prose(0), prose(1, 2**15 + 10)]:
        assert simhash.fingerprint(
            (text or "").encode(), length
        ) % 2**64 == plain_fingerprint(text, length)


@pytest.mark.parametrize(
    ("max_distance", "max_leaves"), [(4, 2048), (4, 48), (1, 2048), (0, 2048)]
)
def test_hamming_join_yields_same_components_as_all_pairs(
    spark, max_distance, max_leaves
):
    rng, fingerprints = random.Random(0), {0, 2**63, 2**64 - 1}
    for centre in (rng.getrandbits(64) for _ in range(60)):
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            for _ in range(6)
        }
    # A dense cluster that varies in only a few bits produces oversized subtrees.
    centre, varying_bits = rng.getrandbits(64), rng.sample(range(64), 18)
    fingerprints |= {
        centre ^ sum(1 << bit for bit in varying_bits if rng.random() < 0.5)
        for _ in range(200)
    }
    fingerprints = [value - 2**63 for value in fingerprints]

    fingerprints_df = dataframe_from_rows(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    edges = find_hamming_edges(fingerprints_df, max_distance, max_leaves).collect()
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= max_distance
    ]
    assert reference_component_roots(fingerprints, edges) == reference_component_roots(
        fingerprints, close_pairs
    )


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    edges = find_hamming_edges(spark.range(1024).toDF("fingerprint"), 4).collect()
    assert len(edges) < 5 * 1024 and set(
        reference_component_roots(range(1024), edges).values()
    ) == {0}


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    cycle = [(51, 52), (52, 50), (50, 51), (50, 51)]
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 300)), *cycle]
    components_df = connected_components(
        dataframe_from_rows(spark, [*edges, (70, 70)], "a bigint, b bigint")
    )
    assert dict(components_df.collect()) == reference_component_roots(
        {node for edge in edges for node in edge}, edges
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    edited = [
        prose(seed, 500).replace("the", "THE").replace(".", "!", seed + 1)
        for seed in range(6)
    ]
    return [
        *edited,
        *EDGE_CASE_TEXTS,
        *(prose(seed, 500) for seed in range(8)),
        *[prose(7, 500)] * 30,
    ]


@pytest.fixture(scope="module")
def roots(texts) -> dict[int, int]:
    fingerprints = list(map(plain_fingerprint, texts))
    close_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in close_pairs)
    return reference_component_roots(range(len(texts)), close_pairs)


def test_labels_each_row_with_smallest_id_in_its_component(spark, texts, roots):
    docs = with_conflicting_columns(
        documents(
            spark,
            [*enumerate(texts), (0, texts[0]), (None, texts[1]), (None, prose(99))],
        )
    )
    expected = [
        (i, f"{plain_fingerprint(text):016x}", roots[i]) for i, text in enumerate(texts)
    ]
    expected += [
        expected[0],
        (None, *expected[1][1:]),
        (None, f"{plain_fingerprint(prose(99)):016x}", None),
    ]
    assert Counter(simhash.find_near_duplicates(docs).collect()) == Counter(expected)


def test_deduplication_keeps_exactly_one_row_per_component(spark, texts, roots):
    edge_case_rows = [
        (0, texts[0]),
        (None, texts[1]),
        (None, prose(99)),
        (None, prose(99)),
        (0, prose(98)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *edge_case_rows])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    expected = [
        *((i, texts[i]) for i in set(roots.values())),
        (None, prose(99)),
        (0, prose(98)),
    ]
    assert deduplicated_df.columns == docs.columns and Counter(
        row[:2] for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
