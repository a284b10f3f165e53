"""Assign an anchor to every sliding window of words using recompression (Jeż, "Recompression", 2016).

Each round replaces runs of the same symbol, then pairs of a *left* and a *right* symbol, with new
symbols. A symbol's name is a hash of what it replaces, and one bit of that hash sets its side in
each round. Names and sides are therefore consistent across tasks without a shared dictionary.

Each symbol tracks its context: the span of words that determined how it was formed. If the context
lies inside a window, the symbol is *interior* to that window and appears in every occurrence of it,
regardless of the surrounding text. A window's anchor is its highest-priority interior symbol, and
priority depends only on those symbols. Identical windows therefore have anchors with the same name,
each at a distinct occurrence of that anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from deedflow.llm.arrays import hash_pairs, counts_to_offsets, concat_ranges, run_starts
from deedflow.llm.words import Words, hash_texts

# Symbols spanning this many bytes rarely repeat by chance. Among those, prefer the one that covers more windows.
_DISTINCTIVE_BYTES = 28
_MAX_ROUNDS = 32
_OUT_OF_BOUNDS = 1 << 30


class Symbols(NamedTuple):
    """A symbol sequence. Each symbol spans words ``start`` to ``stop``, with context words ``low`` to ``high``."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*[field[indices] for field in self])


class WindowRuns(NamedTuple):
    """Runs of ``count`` consecutive windows in a text that share an anchor; ``first`` indexes the flattened words."""

    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    name: np.ndarray
    occurrences: np.ndarray


def name_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Merge each run of identical symbols into one. Return the new sequence and the indices of the merged symbols."""
    first = run_starts(symbols.name)
    run_lengths = np.diff(first, append=len(symbols.name))
    last = first + run_lengths - 1
    merged_idx = np.flatnonzero(run_lengths > 1)
    name = symbols.name[first]
    start = symbols.start[first]
    stop = symbols.stop[last]
    name[merged_idx] = hash_pairs(
        name[merged_idx], run_lengths[merged_idx].astype(np.uint64)
    )
    # One word of context on each side confirms the run boundary, unless that word could belong to another repetition.
    low = np.minimum(symbols.low[first], start - 1)
    high = np.maximum(symbols.high[last], stop + 1)
    ambiguous_idx = np.flatnonzero(words[start[1:] - 1] == words[stop[1:] - 1]) + 1
    low[ambiguous_idx] = symbols.low[first[ambiguous_idx] - 1]
    ambiguous_idx = np.flatnonzero(words[stop[:-1]] == words[start[:-1]])
    high[ambiguous_idx] = symbols.high[last[ambiguous_idx] + 1]
    return Symbols(name, start, stop, low, high), merged_idx


def name_pairs(symbols: Symbols, number: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair in round ``number``. The result has the same form as in ``name_runs``."""
    is_right = symbols.name & np.uint64(1 << number) != 0
    is_pair_start = np.append(~is_right[:-1] & is_right[1:], False)
    first = np.flatnonzero(~np.roll(is_pair_start, 1))
    is_paired = is_pair_start[first]
    name = symbols.name[first]
    merged_idx = np.flatnonzero(is_paired)
    name[merged_idx] = hash_pairs(name[merged_idx], symbols.name[first[merged_idx] + 1])
    # Paired or not, a left symbol's context includes the next symbol, and a right symbol's includes the previous one.
    context_idx = first + 1 - is_right[first]
    low = np.insert(symbols.low, 0, -_OUT_OF_BOUNDS)[context_idx]
    high = np.insert(symbols.high, len(is_right), _OUT_OF_BOUNDS - 1)[context_idx]
    return (
        Symbols(name, symbols.start[first], symbols.stop[first + is_paired], low, high),
        merged_idx,
    )


def interior_symbols(words: np.ndarray, window_size: int) -> Iterator[Symbols]:
    """Yield the new symbols from each compression step that are interior to some window of the hashed ``words``."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    # Symbols grow by a third per round, and those longer than half a window are rarely interior.
    for round_idx in range(
        min(_MAX_ROUNDS, int(np.log(max(window_size / 2, 2)) / np.log(4 / 3)))
    ):
        for compress, arg in ((name_runs, words), (name_pairs, round_idx)):
            symbols, merged_idx = compress(symbols, arg)
            yield symbols.at(
                merged_idx[
                    symbols.high[merged_idx] - symbols.low[merged_idx] <= window_size
                ]
            )


def group_windows_by_anchor(words: Words, window_size: int) -> WindowRuns:
    """Group the windows of each text into consecutive runs that share an anchor."""
    window_counts = np.maximum(np.diff(words.offsets) - window_size + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], window_counts)
    if not len(window_starts):
        return WindowRuns(*[window_starts] * 5)
    vocabulary, codes = words.coded()
    word_hashes = hash_texts(vocabulary)[codes]
    # Parsing the texts as one concatenated sequence is safe: interior symbols do not depend on neighbouring texts.
    symbols = Symbols(
        *map(np.concatenate, zip(*interior_symbols(word_hashes, window_size)))
    )

    byte_offsets = counts_to_offsets(pc.binary_length(words.flat).to_numpy())
    n_bytes = np.minimum(
        byte_offsets[symbols.stop] - byte_offsets[symbols.start], _DISTINCTIVE_BYTES
    )
    coverage = np.minimum(window_size - (symbols.high - symbols.low), 1023).astype(
        np.int64
    )
    # The final tie-breaker is the symbol index, which prefers the later round and then the later position.
    priority = (
        n_bytes << 56
        | coverage << 46
        | (symbols.name >> 50).astype(np.int64) << 32
        | np.arange(len(n_bytes))
    )
    max_priority = _interval_maxima(
        symbols.high - window_size, symbols.low + 1, priority, len(word_hashes)
    )[window_starts]

    # A window with no interior run or pair falls back to its first word as the anchor.
    is_fallback = max_priority < 0
    anchor_idx = np.where(is_fallback, len(n_bytes), max_priority & 0xFFFFFFFF)
    name = np.where(
        is_fallback,
        word_hashes[window_starts],
        np.append(symbols.name, np.uint64(0))[anchor_idx],
    )
    is_boundary = (
        (np.diff(anchor_idx) != 0)
        | (np.diff(name) != 0)
        | (np.diff(window_starts) != 1)
    )
    text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    run_offsets = np.flatnonzero(
        np.insert(is_boundary | (np.diff(text_idx) != 0), 0, True)
    )
    run_lengths = np.diff(run_offsets, append=len(window_starts))
    occurrences = np.where(is_fallback[run_offsets], run_lengths, 1)
    return WindowRuns(
        text_idx[run_offsets],
        window_starts[run_offsets],
        run_lengths,
        name[run_offsets].view(np.int64),
        occurrences,
    )


def _interval_maxima(
    starts: np.ndarray, stops: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """For each position below ``size``, return the maximum value of the intervals containing it, or -1 if none do."""
    starts = np.maximum(starts, 0)
    stops = np.minimum(stops, size)
    # Reverse sparse table: two power-of-two blocks cover each interval, and each block propagates to its two halves.
    levels = np.frexp(np.maximum(stops - starts, 0))[1] - 1
    maxima = np.full(size, -1, np.int64)
    for level in range(levels.max(initial=0), -1, -1):
        block_size = 1 << level
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        interval_idx = np.flatnonzero(levels == level)
        np.maximum.at(maxima, starts[interval_idx], values[interval_idx])
        np.maximum.at(maxima, stops[interval_idx] - block_size, values[interval_idx])
    return maxima
