"""Tests for the helpers that tasks use to split and combine ragged arrays."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deedflow.llm.arrays import spanning_edges, to_lists, rebatch_by_key
from deedflow.llm.words import split_words
from tests.llm.corpora import find_connected_components, words_of


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aé")), st.integers(0, 2)
)
def test_split_words_splits_only_on_ascii_whitespace(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:])
    assert to_lists(*words).to_pylist() == list(map(words_of, texts[offset:]))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5)).map(sorted), st.lists(st.integers(0, 12)).map(sorted)
)
def test_rebatch_by_key_keeps_each_group_in_one_batch(keys, split_points):
    bounds = pairwise([0, *split_points, None])
    batches = [
        pa.record_batch({"key": pa.array(keys[start:stop], pa.int64())})
        for start, stop in bounds
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == keys
    assert all(previous[-1] != current[0] for previous, current in pairwise(rebatched))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20))))
def test_spanning_edges_map_nodes_to_component_minimum(edges):
    nodes, roots = spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == {
        n: root
        for n, root in find_connected_components(range(21), edges).items()
        if n != root
    }
