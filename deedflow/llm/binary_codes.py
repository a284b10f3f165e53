"""Binary quantisation of vectors and nearest-neighbour search by Hamming distance.

Codes are learned by iterative quantisation (Gong and Lazebnik, 2011) and searched by multi-index
hashing (Norouzi et al., 2012). A code is represented as a row of booleans or packed into 64-bit words.
"""

import math
from typing import NamedTuple

import numpy as np

from deedflow.llm.arrays import counts_to_offsets, concat_ranges

_ITERATIONS = 15
_UNSEEN_DISTANCE = np.iinfo(np.uint16).max


class Quantizer(NamedTuple):
    centre: np.ndarray
    projection: np.ndarray

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.projection > 0


def fit_quantizer(
    sample: np.ndarray, n_bits: int, iterations: int = _ITERATIONS, seed: int = 0
) -> Quantizer:
    """Centre the sample, project it onto its principal components, and rotate it to minimise quantisation error.

    The rotation balances variance across bits and moves points away from the decision boundaries.
    If ``n_bits`` exceeds the vector dimension, several independently initialised rotations are concatenated.
    """
    rng = np.random.default_rng(seed)
    centre = np.median(sample, axis=0)
    # Codes depend only on direction, so rescale each vector to keep large outliers from dominating the fit.
    centred = sample - centre
    centred /= np.maximum(
        np.abs(centred).max(axis=1, keepdims=True), np.finfo(float).tiny
    )
    n_components = min(n_bits, sample.shape[1])
    components = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :n_components]
    projected = (centred @ components).astype(np.float32)
    rotations = []
    for _ in range(math.ceil(n_bits / n_components)):
        rotation = np.linalg.qr(
            rng.standard_normal((n_components, n_components), np.float32)
        )[0]
        for _ in range(iterations):
            u, _, vt = np.linalg.svd(
                projected.T @ np.copysign(np.float32(1), projected @ rotation)
            )
            rotation = u @ vt
        rotations.append(rotation)
    return Quantizer(centre, components @ np.hstack(rotations)[:, :n_bits])


def packed(bits: np.ndarray) -> np.ndarray:
    """Pack boolean codes into rows of unsigned 64-bit words."""
    return np.packbits(np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)]), axis=1).view(
        np.uint64
    )


def hamming_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Hamming distances between two sets of packed codes."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_word, right_word in zip(left.T, right.T):
        distances += np.bitwise_count(left_word[:, None] ^ right_word)
    return distances


def substrings(bits: np.ndarray, width: int, count: int) -> np.ndarray:
    """Return each code's first ``count`` substrings of ``width`` bits as integers, zero-padding if needed."""
    bits = np.pad(
        bits[:, : width * count], [(0, 0), (0, max(0, width * count - bits.shape[1]))]
    )
    return bits.reshape(len(bits), count, width) @ (1 << np.arange(width))


class MultiIndex:
    """Multi-index hashing over binary codes, with one hash table per substring position.

    With ``m`` tables, search step ``s`` probes table ``s mod m`` at a Hamming distance of exactly ``s div m``.
    By the pigeonhole principle, a code not found in steps 0 to ``r`` differs by at least ``r + 1`` bits.
    """

    def __init__(self, bits: np.ndarray):
        self._n_bits = bits.shape[1]
        self._codes = packed(bits).T.copy()
        self._width = int(np.clip(math.log2(len(bits)), 1, 16))
        self._n_tables = math.ceil(self._n_bits / self._width)
        keys = substrings(bits, self._width, self._n_tables).T
        self._members = np.argsort(keys, axis=1)
        self._offsets = [
            counts_to_offsets(np.bincount(table_keys, minlength=1 << self._width))
            for table_keys in keys
        ]
        flip_masks = np.arange(1 << self._width)
        self._flips = [
            flip_masks[np.bitwise_count(flip_masks) == count]
            for count in range(self._width + 1)
        ]

    def _probe(self, keys: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        distance, table_idx = divmod(step, self._n_tables)
        buckets = keys[:, table_idx, None] ^ self._flips[distance]
        starts = self._offsets[table_idx][buckets]
        counts = self._offsets[table_idx][buckets + 1] - starts
        candidates = self._members[table_idx][
            concat_ranges(starts.ravel(), counts.ravel())
        ]
        return np.repeat(np.arange(len(keys)), counts.sum(axis=1)), candidates

    def search(
        self, bits: np.ndarray, min_matches: float = math.inf, radius: int | None = None
    ) -> np.ndarray:
        """Return a per-query mask of codes within the smallest radius yielding ``min_matches``, up to ``radius``."""
        radius = self._n_bits if radius is None else min(radius, self._n_bits)
        keys = substrings(bits, self._width, self._n_tables)
        codes = packed(bits).T
        distances = np.full(
            (len(bits), self._codes.shape[1]), _UNSEEN_DISTANCE, np.uint16
        )
        distance_counts = np.zeros((len(bits), self._n_bits + 1), np.int64)
        radii = np.full(len(bits), radius)
        active = np.arange(len(bits))
        for step in range(radius + 1):
            query_idx, code_idx = self._probe(keys[active], step)
            query_idx = active[query_idx]
            is_unseen = distances[query_idx, code_idx] == _UNSEEN_DISTANCE
            query_idx, code_idx = query_idx[is_unseen], code_idx[is_unseen]
            new_distances = sum(
                np.bitwise_count(a[query_idx] ^ b[code_idx]).astype(np.uint16)
                for a, b in zip(codes, self._codes)
            )
            distances[query_idx, code_idx] = new_distances
            np.add.at(
                distance_counts.ravel(),
                query_idx * distance_counts.shape[1] + new_distances,
                1,
            )
            has_min_matches = (
                distance_counts[active, : step + 1].sum(axis=1) >= min_matches
            )
            radii[active[has_min_matches]], active = step, active[~has_min_matches]
            if not len(active):
                break
        return distances <= radii[:, None]
