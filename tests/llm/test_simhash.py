"""Tests for SimHash grouping and the trie join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from deedflow.llm import queries, simhash
from deedflow.llm.trie import find_hamming_pairs
from deedflow.sources.exports import read_export
from tests.helpers import assert_rows_equal, to_row_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    find_connected_components,
    with_clashing_columns,
    words_of,
)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=2):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def signed(value):
    return value - (value >> 63 << 64)


def generate_clustered_fingerprints(rng, count):
    """Generate random fingerprints, plus random walks from a few of them that flip up to three bits per step."""
    values = [0, 2**64 - 1, 2**63, *[rng.getrandbits(64) for _ in range(count // 4)]]
    while len(values) < count:
        value = rng.choice(values[:6] + values[-3:])
        for _ in range(rng.randrange(4)):
            value ^= 1 << rng.choice([rng.randrange(64), rng.randrange(58, 64)])
        values.append(value)
    return values


@pytest.mark.parametrize("budget", [0, 2, 5])
def test_trie_hamming_pairs_match_brute_force(budget):
    values = np.unique(
        np.array(generate_clustered_fingerprints(random.Random(budget), 900), np.uint64)
    )
    for left, right in [(values, None), (values[::2], values[::3])]:
        is_match = (
            np.bitwise_count(left[:, None] ^ (left if right is None else right))
            <= budget
        )
        pairs = [
            pair
            for chunk in find_hamming_pairs(left, right, budget)
            for pair in zip(*chunk)
        ]
        assert sorted(pairs) == list(
            zip(*np.nonzero(np.triu(is_match, 1) if right is None else is_match))
        )


def test_components_include_edges_across_subtrees(spark):
    fingerprints = dict(
        enumerate(generate_clustered_fingerprints(random.Random(5), 1200))
    )
    df = documents(
        spark,
        [(doc_id, signed(value)) for doc_id, value in fingerprints.items()],
        "doc_id LONG, fingerprint LONG",
    )
    component_ids = reference_components(fingerprints)
    expected = {
        (signed(value), component_ids[doc_id]) for doc_id, value in fingerprints.items()
    }
    assert_rows_equal(simhash.fingerprint_components(df, 2, subtree_size=40), expected)


def test_groups_and_drops_near_duplicates_with_edge_case_texts(spark):
    rng = random.Random(6)
    long_text = generate_text(rng, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two WORDS",
        long_text,
        *[replace_random_words(rng, long_text, n) for n in range(12)],
        *["same old"] * 30,
    ]
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    component_ids = reference_components(fingerprints)
    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), (3, "one"), (None, long_text)]),
        "fingerprint",
    )

    expected = [
        (doc_id, signed(fingerprints[doc_id]), component_ids[doc_id])
        for doc_id in [*fingerprints, 3]
    ]
    assert_rows_equal(
        simhash.find_near_duplicate_groups(docs),
        [*expected, (None, signed(reference_fingerprint(long_text)), None)],
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [
            *[(doc_id, texts[doc_id]) for doc_id in set(component_ids.values())],
            (None, long_text),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_matches_reference_on_sample_documents(spark, tiny_dir):
    texts = to_row_tuples(
        read_export(spark, tiny_dir, "documents").select("doc_id", "text")
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    component_ids = reference_components(fingerprints)
    assert_rows_equal(
        queries.simhash_groups(spark, tiny_dir),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
            for doc_id in fingerprints
        ],
    )
