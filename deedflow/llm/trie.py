"""Find pairs of 64-bit values within a Hamming distance by traversing two binary tries in lockstep.

Nodes are visited in pairs of equal depth. Descending into opposite branches adds one to the
distance, and a pair that exceeds the maximum distance is pruned along with its descendants.
"""

from collections.abc import Iterator

import numpy as np

from deedflow.llm.arrays import counts_to_offsets

# Node pairs expanded per batch. Traversal is depth-first to keep memory bounded.
_PAIRS_PER_BATCH = 1 << 16


class TriePartitioner:
    """Partitioner that uses the top levels of a trie to split 64-bit values into subtrees of similar size.

    The trie is built from a sample. An unrepresentative sample causes skew but never drops a value.
    """

    def __init__(self, sample: np.ndarray, max_leaf_size: int):
        lower_bounds: list[int] = []

        def build_subtree(values: np.ndarray, prefix: int, depth: int) -> tuple | int:
            if len(values) <= max_leaf_size or depth == 64:
                lower_bounds.append(prefix)
                return len(lower_bounds) - 1
            bit = 1 << (63 - depth)
            split = np.searchsorted(values, np.uint64(prefix | bit))
            return build_subtree(values[:split], prefix, depth + 1), build_subtree(
                values[split:], prefix | bit, depth + 1
            )

        self._root = build_subtree(np.sort(sample), 0, 0)
        self._lowest = np.array(lower_bounds, np.uint64)

    def __len__(self) -> int:
        return len(self._lowest)

    def leaves(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf index of each value."""
        return np.searchsorted(self._lowest, values, side="right") - 1

    def reachable(
        self, values: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each reachable leaf with the indices of the values within ``max_distance`` bits of its prefix."""
        stack = [
            (self._root, 0, np.arange(len(values)), np.zeros(len(values), np.int8))
        ]
        while stack:
            node, depth, indices, distance = stack.pop()
            if not isinstance(node, tuple):
                yield node, indices
                continue
            bits = (values[indices] >> np.uint64(63 - depth)) & np.uint64(1)
            for child_bit, child in enumerate(node):
                child_distance = distance + (bits != child_bit)
                if (is_candidate := child_distance <= max_distance).any():
                    stack.append(
                        (
                            child,
                            depth + 1,
                            indices[is_candidate],
                            child_distance[is_candidate],
                        )
                    )


def find_hamming_pairs(
    left: np.ndarray, right: np.ndarray | None, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose values differ in at most ``max_distance`` bits.

    Both inputs must be sorted and deduplicated, so that each trie node is a contiguous range. If
    ``right`` is None, ``left`` is self-joined and each pair of distinct values is yielded once.
    """
    is_self_join = right is None
    right = left if is_self_join else right
    if not len(left) or not len(right):
        return
    left_zeros = _ZeroCounts(left)
    right_zeros = left_zeros if is_self_join else _ZeroCounts(right)
    # Rows: left start, left stop, right start, right stop, Hamming distance so far.
    stack = [(0, np.array([[0], [len(left)], [0], [len(right)], [0]], np.int32))]
    while stack:
        depth, pairs = stack.pop()
        # When both nodes hold a single value, one comparison replaces the rest of the traversal.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_indices = pairs[0][is_leaf_pair]
        right_indices = pairs[2][is_leaf_pair]
        is_match = (
            np.bitwise_count(left[left_indices] ^ right[right_indices]) <= max_distance
        )
        if is_self_join:
            is_match &= left_indices != right_indices
        if is_match.any():
            yield left_indices[is_match], right_indices[is_match]
        if is_leaf_pair.all():
            continue

        left_start, left_stop, right_start, right_stop, distance = pairs.compress(
            ~is_leaf_pair, axis=1
        )
        left_split = left_zeros.cut(depth, left_start, left_stop)
        right_split = right_zeros.cut(depth, right_start, right_stop)
        children = []
        for left_bit, (left_lo, left_hi) in enumerate(
            [(left_start, left_split), (left_split, left_stop)]
        ):
            for right_bit, (right_lo, right_hi) in enumerate(
                [(right_start, right_split), (right_split, right_stop)]
            ):
                child_distance = distance + (left_bit != right_bit)
                is_candidate = (
                    (left_lo < left_hi)
                    & (right_lo < right_hi)
                    & (child_distance <= max_distance)
                )
                idx = np.flatnonzero(
                    is_candidate & (left_lo <= right_lo)
                    if is_self_join
                    else is_candidate
                )
                children.append(
                    np.stack(
                        [
                            left_lo[idx],
                            left_hi[idx],
                            right_lo[idx],
                            right_hi[idx],
                            child_distance[idx],
                        ]
                    )
                )
        child_pairs = np.concatenate(children, axis=1)
        stack += [
            (depth + 1, child_pairs[:, i : i + _PAIRS_PER_BATCH])
            for i in range(0, child_pairs.shape[1], _PAIRS_PER_BATCH)
        ]


class _ZeroCounts:
    """Cumulative zero-bit counts per depth, used to find node split points in a trie over sorted values."""

    def __init__(self, values: np.ndarray):
        self._values = values
        self._by_depth: dict[int, np.ndarray] = {}

    def cut(self, depth: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        if depth not in self._by_depth:
            self._by_depth[depth] = counts_to_offsets(
                self._values & np.uint64(1 << (63 - depth)) == 0
            ).astype(np.int32)
        zero_counts = self._by_depth[depth]
        return start + zero_counts[stop] - zero_counts[start]
