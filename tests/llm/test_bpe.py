"""Tests for batched byte-pair encoding, using the tokenizers library as the reference."""

import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deedflow.llm import bpe, queries, tokenizing
from deedflow.llm.arrays import to_lists
from deedflow.session import create_local_dataframe
from deedflow.sources.exports import read_export
from tests.helpers import assert_rows_equal, to_row_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_tokenizer_path,
    with_clashing_columns,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = get_tokenizer_path(request.param)
    return bpe.BytePairCodec(tokenizing.read_tokenizer(path)), Tokenizer.from_file(path)


def assert_tokenizers_match(tokenizer_pair, texts):
    codec, tokenizer = tokenizer_pair
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert to_lists(*encoded).to_pylist() == expected
    assert codec.decode(*encoded).to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_matches_reference_on_edge_case_texts(both):
    assert_tokenizers_match(both, EDGE_CASE_TEXTS)
    assert_tokenizers_match(both, [])
    assert_tokenizers_match(both, [None])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text(" \n'aAst1!é\u0301\x01"), max_size=5))
def test_matches_reference_on_arbitrary_text(both, texts):
    assert_tokenizers_match(both, texts)


def test_matches_reference_on_very_long_words(both):
    rng = random.Random(0)
    alphabets = [
        "abcdefghijklmnopqrstuvwxyz",
        "aaaaah",
        "!.?",
        "日本語のテキスト",
        ["the", "re", "a" * 70, "o", "ing"],
    ]
    assert_tokenizers_match(
        both,
        [
            "a" * 300_001,
            "ha" * 50_000,
            *["".join(rng.choices(alphabet, k=20_000)) for alphabet in alphabets],
        ],
    )


def test_newly_created_lower_rank_pair_is_merged_first():
    table = bpe.MergeTable(np.array([[1, 0, 2], [0, 0, 1]]), 3)
    assert table.apply(np.zeros(30, int), np.array([0, 30]))[0].tolist() == [2] * 10


def test_word_cache_eviction_does_not_change_output(both, monkeypatch):
    monkeypatch.setattr(tokenizing, "_KNOWN_WORDS", 40)
    rng = random.Random(1)
    for _ in range(4):
        assert_tokenizers_match(both, [generate_text(rng, 100) for _ in range(3)])


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    table = bpe.MergeTable(np.array([[1, 2, 5], [0, 1, 6], [0, 0, 7]]), 2)
    ids, offsets = table.apply(
        np.array([0, 1, 2, 0, 0, 0, 0, 1]), np.array([0, 3, 6, 6, 7, 8])
    )
    assert to_lists(ids, offsets).to_pylist() == [[0, 5], [7, 0], [], [0], [1]]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(tokenizing.read_tokenizer())
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.BytePairCodec(json.dumps(config))


def test_round_trip_preserves_rows_and_columns(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (99, generate_text(random.Random(2), 60_000)),
    ]
    docs = with_clashing_columns(documents(spark, rows), "token_ids", "decoded")
    result = bpe.decode(bpe.encode(docs))
    assert result.columns == docs.columns
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        result.select("doc_id", "token_ids", "decoded"),
        [
            (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
            for doc_id, ids in expected
        ],
    )


def test_decode_skips_null_and_unknown_token_ids(spark):
    encoded = create_local_dataframe(
        spark, [(1, None), (2, [0, None, -4, 10**6, 1])], "n INT, token_ids ARRAY<INT>"
    )
    assert_rows_equal(bpe.decode(encoded).select("n", "decoded"), [(1, ""), (2, '! "')])


def test_empty_input_returns_no_rows(spark):
    assert to_row_tuples(bpe.round_trip(documents(spark, []))) == []


def test_digests_match_reference_on_sample_documents(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in to_row_tuples(
        read_export(spark, tiny_dir, "documents").select("doc_id", "text")
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert_rows_equal(queries.bpe_digests(spark, tiny_dir), expected)
