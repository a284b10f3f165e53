"""Tests for recompression and substring deduplication against a brute-force set of all sliding windows."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedflow.llm import queries, substring_dedup
from deedflow.llm.recompression import group_windows_by_anchor
from deedflow.llm.substring_dedup import remove_repeats
from deedflow.llm.words import split_words
from deedflow.sources.exports import read_export
from tests.helpers import assert_rows_equal, to_row_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
    words_of,
)


def reference_substring_dedup(rows, window=20):
    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return retained_words


def generate_overlapping_texts(rng, count, vocab_size):
    """Generate texts that mix random words, single-word runs, periodic patterns and substrings of earlier texts."""
    texts = [generate_text(rng, 80, vocab_size)]
    while len(texts) < count:
        fragments = []
        for _ in range(rng.randrange(1, 7)):
            source_words = rng.choice(texts).split()
            copied = source_words[rng.randrange(len(source_words)) :][
                : rng.choice([19, 20, 21, 45])
            ]
            periodic = [generate_text(rng, rng.randrange(1, 5), 4)] * rng.randrange(
                1, 26
            )
            fragments += rng.choice(
                [
                    copied,
                    copied,
                    periodic,
                    [generate_text(rng, rng.randrange(1, 30), vocab_size)],
                ]
            )
        texts.append(" ".join(fragments))
    return texts


@settings(max_examples=120, deadline=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([3, 6, 5000]),
    st.sampled_from([1, 2, 5, 20, 50]),
)
def test_identical_windows_share_anchor_regardless_of_context(seed, vocabulary, window):
    texts = generate_overlapping_texts(random.Random(seed), 24, vocabulary)
    anchors = {}
    window_counts = Counter()
    anchor_counts = Counter()
    for batch in (texts[:9], texts[9:10], texts[10:]):
        words = split_words(pa.array(batch))
        flat_words = words.flat.to_pylist()
        for _, first_start, count, anchor, weight in zip(
            *group_windows_by_anchor(words, window)
        ):
            anchor_counts[anchor] += weight
            for start in range(first_start, first_start + count):
                window_counts[ngram := tuple(flat_words[start : start + window])] += 1
                assert anchors.setdefault(ngram, anchor) == anchor
    assert window_counts.total() == sum(
        max(0, len(text.split()) - window + 1) for text in texts
    )
    assert all(
        anchor_counts[anchors[ngram]] > 1
        for ngram, count in window_counts.items()
        if count > 1
    )


@pytest.mark.parametrize("window, frequent_above", [(20, 200), (20, 2), (3, 5)])
def test_matches_reference_on_overlapping_texts_with_skew(
    spark, monkeypatch, window, frequent_above
):
    monkeypatch.setattr(substring_dedup, "_PARSING_CHUNK_BYTES", 5_000)
    monkeypatch.setattr(substring_dedup, "_COMBINED_BYTES", 20_000)
    rng = random.Random(window)
    passage = generate_text(rng, 55)
    texts = [
        *generate_overlapping_texts(rng, 150, 300),
        *[
            f"{generate_text(rng, 9)} {replace_random_words(rng, passage, n % 2)} {n}"
            for n in range(260)
        ],
    ]
    rows = list(
        enumerate(
            rng.sample(
                [*texts, *EDGE_CASE_TEXTS, generate_text(rng, 30_000)],
                len(texts) + len(EDGE_CASE_TEXTS) + 1,
            ),
            -5,
        )
    )
    expected = reference_substring_dedup(rows, window)
    result = remove_repeats(
        documents(spark, rows), window, frequent_above=frequent_above
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        words = words_of(dict(rows)[row.doc_id])
        removed_positions = {pos for span in row.removed_spans for pos in range(*span)}
        assert (
            words_of(row.text)
            == expected[row.doc_id]
            == [w for pos, w in enumerate(words) if pos not in removed_positions]
        )
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))


def test_handles_whitespace_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, " a b\tc "),
        (1, " a b\tc "),
        (2, "x a b c\ny"),
        (3, "u\na  b c v"),
        (4, "a b c"),
        (5, None),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (None, "a b c"), (6, "p q r s"), (6, "p q r t")]),
        "fresh",
    )
    result = remove_repeats(docs, 3)
    assert result.columns == [*docs.columns, "n_words", "n_removed", "removed_spans"]
    unchanged_rows = [
        (1, " a b\tc ", 0),
        (1, " a b\tc ", 0),
        (5, None, 0),
        (None, "a b c", 0),
    ]
    assert_rows_equal(
        result.filter("doc_id IS DISTINCT FROM 6").select(
            "doc_id", "text", "n_removed"
        ),
        [*unchanged_rows, (2, "x\ny", 3), (3, "u\nv", 3), (4, "", 3)],
    )
    assert_rows_equal(
        result.filter("doc_id = 6").select("n_removed", "fresh"),
        [(0, "fresh"), (3, "fresh")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_matches_reference_on_sample_documents(spark, data_dir):
    rows = to_row_tuples(
        read_export(spark, data_dir, "documents").select("doc_id", "text")
    )
    retained_words = reference_substring_dedup(rows)
    word_counts = {doc_id: len(words_of(text)) for doc_id, text in rows}
    assert_rows_equal(
        queries.repeated_passages(spark, data_dir),
        [
            (
                doc_id,
                word_counts[doc_id],
                word_counts[doc_id] - len(retained_words[doc_id]),
                hashlib.sha256(" ".join(retained_words[doc_id]).encode()).hexdigest(),
            )
            for doc_id in retained_words
        ],
    )
