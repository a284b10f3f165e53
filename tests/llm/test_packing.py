"""Tests for best-fit bin packing with multiple sequence lengths."""

import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deedflow.llm import queries
from deedflow.llm.packing import (
    best_fit_decreasing,
    pack_sequences,
    packing_summary,
    step_costs,
)
from deedflow.sources.exports import read_export
from tests.helpers import assert_rows_equal, to_row_tuples
from tests.llm.corpora import documents, get_tokenizer_path, with_clashing_columns

LENGTHS_SCHEMA = "doc_id LONG, n_tokens LONG"
# Cost per token is lowest at capacity 16 and highest at capacity 4.
BIN_COSTS = {4: 6.0, 16: 17.0, 32: 40.0}


def assert_valid_packing(placements, costs):
    """Assert that each bin's pieces are contiguous and that it uses the cheapest capacity that fits them."""
    bins = defaultdict(list)
    for piece in placements:
        bins[piece.bin_id].append(piece)
    for pieces in bins.values():
        used_tokens = 0
        for piece in sorted(pieces, key=lambda piece: piece.bin_offset):
            assert piece.bin_offset == used_tokens
            used_tokens += piece.n_tokens
        capacity = min(
            (length for length in costs if length >= used_tokens), key=costs.get
        )
        assert {(piece.bin_tokens, piece.bin_capacity) for piece in pieces} == {
            (used_tokens, capacity)
        }


def test_best_fit_decreasing_returns_bins_offsets_and_capacities():
    # 20 needs a 32-token bin, which 12 then fills; 14 opens a 16-token bin; the remaining 3 opens a 4-token bin.
    assert best_fit_decreasing([20, 14, 12, 3], BIN_COSTS) == (
        [0, 1, 0, 2],
        [0, 0, 20, 0],
        [32, 16, 4],
    )


def test_bin_capacity_shrinks_to_fit_contents():
    # With 18 tokens remaining, a 10-token bin is cheapest per token, but it fits only one 6-token piece.
    assert best_fit_decreasing([6, 6, 6], {6: 8.0, 10: 10.0})[2] == [6, 6, 6]


@given(st.lists(st.integers(1, 32), max_size=60))
def test_bin_assignments_match_linear_search(sizes):
    sizes.sort(reverse=True)
    free_space = []
    for index, (size, bin_id) in enumerate(
        zip(sizes, best_fit_decreasing(sizes, BIN_COSTS)[0])
    ):
        if candidates := [space for space in free_space if space >= size]:
            assert free_space[bin_id] == min(candidates)
        else:
            assert bin_id == len(free_space)
            free_space.append(
                min(
                    (n for n in BIN_COSTS if n >= size),
                    key=lambda n: BIN_COSTS[n] / min(n, sum(sizes[index:])),
                )
            )
        free_space[bin_id] -= size


def test_packs_edge_case_rows_and_skewed_id_across_shards(spark):
    rng = random.Random(4)
    rows = [(doc_id, rng.randrange(1, 40)) for doc_id in range(400)]
    rows += [(7, 5)] * 300 + [
        (None, 9),
        (None, 9),
        (900, None),
        (901, 0),
        (902, -3),
        (903, 64),
        (904, 5001),
    ]
    docs = with_clashing_columns(
        documents(spark, rows, LENGTHS_SCHEMA), "piece", "length", "bin_id"
    )
    placements = pack_sequences(docs, BIN_COSTS, pieces_per_shard=100).collect()

    assert_valid_packing(placements, BIN_COSTS)
    expected = [
        (doc_id, offset // 32, offset, min(32, size - offset))
        for doc_id, size in rows
        for offset in range(0, size or 0, 32)
    ]
    assert Counter(piece[:4] for piece in placements) == Counter(expected)
    assert max(Counter(piece.bin_id >> 32 for piece in placements).values()) < 150
    assert_rows_equal(
        pack_sequences(
            documents(spark, rows[::-1], LENGTHS_SCHEMA, 5),
            BIN_COSTS,
            pieces_per_shard=100,
        ),
        map(tuple, placements),
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_sequences(documents(spark, [], LENGTHS_SCHEMA)).count() == 0


def test_packs_sample_documents_with_low_padding(spark, data_dir):
    result = queries.packed_sequences(spark, data_dir)
    placements = result.collect()
    tokens_by_doc = Counter()
    assert_valid_packing(placements, step_costs())
    for piece in placements:
        tokens_by_doc[piece.doc_id] += piece.n_tokens
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = to_row_tuples(
        read_export(spark, data_dir, "documents").select("doc_id", "text")
    )
    assert tokens_by_doc == Counter(
        {
            doc_id: len(tokenizer.encode(text, add_special_tokens=False).ids)
            for doc_id, text in texts
        }
    )
    summary = packing_summary(result).collect()
    assert len(summary) > 1
    assert sum(row.padding for row in summary) < 0.01 * sum(
        row.tokens for row in summary
    )
