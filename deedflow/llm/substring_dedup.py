"""Exact substring deduplication using recompression.

1. Recompression assigns each window of words an anchor symbol, which identical windows share.
   Counting the anchors across the corpus shuffles about one row per seven words.
2. A window whose anchor occurs once is a first occurrence (``fresh``). This resolves most windows.
3. Passages that share an anchor are shuffled together and compared word for word. The earliest of
   identical windows is also a first occurrence, so hash collisions add work but never affect correctness.
4. The words of all other windows are removed.

Only first occurrences are reported, so identical rows can be deduplicated map-side, and a passage
shared by a third of the corpus shuffles about one row per task. To avoid skew, when an anchor is
frequent across many different windows, those windows are partitioned by their own hash instead.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.arrays import (
    from_lists,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    chunk_text_batches,
    to_lists,
    rebatch_by_key,
)
from deedflow.llm.frames import (
    DOCUMENT_KEY,
    to_keyed_documents,
    checkpoint_and_clean_shuffle,
    text_udf,
    join_document_results,
    unpack_documents,
)
from deedflow.llm.recompression import group_windows_by_anchor
from deedflow.llm.words import as_bytes, hash_texts, join_words, split_words
from deedflow.sources.tasks import map_batches

WINDOW_WORDS = 20
# Anchors above this threshold are not used as partition keys. The list of them is broadcast, so its size is capped;
# an omitted anchor accounts for under one four-millionth of all occurrences and is still used as a partition key.
FREQUENCY_THRESHOLD = 200
_MAX_FREQUENT_ANCHORS = 4_000_000

_PARSING_CHUNK_BYTES = 512 << 10
_COMBINED_BYTES = 16 << 20
_POSITION_SORT_KEYS = [
    ("doc", "ascending"),
    ("variant", "ascending"),
    ("start", "ascending"),
]
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_SPAN_SCHEMA = "doc LONG, variant INT, span LONG"
_DEDUP_RESULT_SCHEMA = "text STRING, n_words LONG, n_removed LONG, removed_spans ARRAY<STRUCT<start: LONG, stop: LONG>>"


def remove_repeats(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_above: int = FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Remove every window of ``window_size`` words that duplicates an earlier window in the corpus.

    Windows are ordered by document id, then by position in the input text. Every row is returned
    with its deduplicated text, ``n_words`` (before removal), ``n_removed``, and ``removed_spans``
    as half-open ranges of word positions. Whitespace is ignored in comparisons and preserved
    between the remaining words.

    A null text stays null and has zero words; a text shorter than a window is unchanged. Rows with
    a null id are excluded from matching. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered by hash.
    """
    if window_size < 1:
        raise ValueError("A window has at least one word.")
    keyed_df = to_keyed_documents(docs, id_col, text_col)
    first_occurrences = _find_first_occurrence_windows(
        keyed_df.filter("doc IS NOT NULL").drop("rest"), window_size, frequent_above
    )
    dedup_col = text_udf(
        lambda *columns: _remove_duplicate_spans(*columns, window_size),
        _DEDUP_RESULT_SCHEMA,
    )("text", "fresh", F.col("doc").isNotNull())
    # Wrap the UDF in a generator so that a downstream filter on its output does not evaluate it again.
    result_df = join_document_results(keyed_df, first_occurrences).select(
        "rest", F.inline(F.array(dedup_col))
    )
    return unpack_documents(
        result_df, docs.columns, text_col, ["n_words", "n_removed", "removed_spans"]
    )


def _find_first_occurrence_windows(
    docs: DataFrame, window_size: int, frequent_above: int
) -> DataFrame:
    """Return each document's spans of first-occurrence windows in ``fresh``, packed as ``start << 32 | count``."""
    anchors = map_batches(
        docs,
        lambda batches: _extract_anchors(batches, window_size),
        f"name LONG, occurrences LONG, {_SPAN_SCHEMA}",
    )
    # For an anchor that occurs once, min() returns the values of that single occurrence.
    anchor_counts = checkpoint_and_clean_shuffle(
        anchors.groupBy("name")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            *[F.min(col_name).alias(col_name) for col_name in (*DOCUMENT_KEY, "span")],
        )
        .filter(f"occurrences = 1 OR occurrences > {frequent_above}")
        .withColumn("name", F.expr("IF(occurrences > 1, name, NULL)"))
        .repartition("doc", "name")
        .groupBy(*DOCUMENT_KEY, "name", "occurrences")
        .agg(F.collect_list("span").alias("fresh"))
    )
    unique_spans = anchor_counts.filter("occurrences = 1").select(
        *DOCUMENT_KEY, "fresh"
    )
    frequent_anchors_bc = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_anchors(anchor_counts)
    )

    passages = map_batches(
        join_document_results(docs, unique_spans),
        lambda batches: _deduplicate_buffered_passages(
            _extract_candidate_passages(batches, window_size, frequent_anchors_bc.value)
        ),
        "name LONG, doc LONG, variant INT, start LONG, text STRING",
    )
    sorted_passages = passages.repartition("name").sortWithinPartitions("name")
    verified_spans = map_batches(
        sorted_passages,
        lambda batches: _deduplicate_windows(batches, window_size),
        _SPAN_SCHEMA,
    )
    all_spans = unique_spans.unionByName(
        verified_spans.selectExpr(*DOCUMENT_KEY, "array(span) AS fresh")
    ).repartition(*DOCUMENT_KEY)
    return checkpoint_and_clean_shuffle(
        all_spans.groupBy(*DOCUMENT_KEY).agg(
            F.flatten(F.collect_list("fresh")).alias("fresh")
        )
    )


def _collect_frequent_anchors(anchor_counts: DataFrame) -> np.ndarray:
    """Collect the sorted hashes of frequent anchors, requiring a minimum share of occurrences to cap their number."""
    frequent_df = anchor_counts.filter("occurrences > 1")
    total_occurrences = frequent_df.agg(F.sum("occurrences")).first()[0]
    if not total_occurrences:
        return np.zeros(0, np.int64)
    anchor_hashes = frequent_df.filter(
        f"occurrences > {total_occurrences // _MAX_FREQUENT_ANCHORS}"
    ).select("name")
    return np.sort(anchor_hashes.toArrow()["name"].to_numpy())


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, _PARSING_CHUNK_BYTES):
        words = split_words(chunk["text"])
        runs = group_windows_by_anchor(words, window_size)
        yield pa.record_batch(
            {
                "name": runs.name,
                "occurrences": runs.occurrences,
                **{
                    col_name: chunk[col_name].take(runs.text)
                    for col_name in DOCUMENT_KEY
                },
                "span": (runs.first - words.offsets[runs.text]) << 32 | runs.count,
            }
        )


def _extract_candidate_passages(
    batches: Iterable[pa.RecordBatch], window_size: int, frequent_anchors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the passages that may contain duplicates, keyed so that identical windows share a partition key."""
    for chunk in chunk_text_batches(batches, _PARSING_CHUNK_BYTES):
        words = split_words(chunk["text"])
        runs = group_windows_by_anchor(words, window_size)
        is_candidate = ~_spans_to_word_mask(chunk["fresh"], words.offsets)[runs.first]
        is_frequent = np.searchsorted(
            frequent_anchors, runs.name, "right"
        ) > np.searchsorted(frequent_anchors, runs.name)

        passage_counts = np.where(is_frequent, runs.count, 1) * is_candidate
        run_idx = np.repeat(np.arange(len(passage_counts)), passage_counts)
        starts = concat_ranges(runs.first, passage_counts)
        lengths = np.where(is_frequent, 1, runs.count)[run_idx] + window_size - 1
        passages = join_words(
            words.flat.take(concat_ranges(starts, lengths)), counts_to_offsets(lengths)
        )
        partition_keys, text_idx = runs.name[run_idx], runs.text[run_idx]
        partition_keys[is_frequent[run_idx]] = hash_texts(
            passages.filter(is_frequent[run_idx])
        ).view(np.int64)
        yield pa.record_batch(
            {
                "name": partition_keys,
                **{
                    col_name: chunk[col_name].take(text_idx)
                    for col_name in DOCUMENT_KEY
                },
                "start": starts - words.offsets[text_idx],
                "text": passages,
            }
        )


def _deduplicate_buffered_passages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate passages within a bounded buffer, keeping the earliest occurrence of each."""

    def deduplicate(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        sorted_batch = pa.concat_batches(buffer).sort_by(_POSITION_SORT_KEYS)
        return sorted_batch.filter(_is_first_occurrence(sorted_batch["text"]))

    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes > _COMBINED_BYTES:
            buffer = [deduplicate(buffer)]
            if buffer[0].nbytes > _COMBINED_BYTES // 2:
                yield buffer.pop()
            buffer_bytes = sum(buffered_batch.nbytes for buffered_batch in buffer)
    if buffer:
        yield deduplicate(buffer)


def _deduplicate_windows(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of first-occurrence windows from passages sorted by ``name``."""
    for batch in rebatch_by_key(batches, "name"):
        batch = batch.sort_by(_POSITION_SORT_KEYS)
        words = split_words(batch["text"])
        window_counts = np.diff(words.offsets) - window_size + 1
        starts = concat_ranges(words.offsets[:-1], window_counts)
        window_codes = np.lib.stride_tricks.sliding_window_view(
            words.coded()[1], window_size
        )[starts]
        keys = pa.Array.from_buffers(
            pa.binary(window_codes[0].nbytes),
            len(starts),
            [None, pa.py_buffer(window_codes)],
        )
        is_first = _is_first_occurrence(keys)

        passage_idx, starts = (
            np.repeat(np.arange(len(batch)), window_counts)[is_first],
            starts[is_first],
        )
        run_offsets = np.flatnonzero(
            (np.diff(passage_idx, prepend=-1) != 0) | (np.diff(starts, prepend=0) != 1)
        )
        passage_idx = passage_idx[run_offsets]
        span_starts = (
            batch["start"].to_numpy()[passage_idx]
            + starts[run_offsets]
            - words.offsets[passage_idx]
        )
        spans = span_starts << 32 | np.diff(run_offsets, append=len(starts))
        yield pa.record_batch(
            {
                **{
                    col_name: batch[col_name].take(passage_idx)
                    for col_name in DOCUMENT_KEY
                },
                "span": spans,
            }
        )


def _is_first_occurrence(values: pa.Array) -> np.ndarray:
    """Return a mask of first occurrences. Relies on Arrow assigning dictionary indices in order of appearance."""
    running_max = np.maximum.accumulate(values.dictionary_encode().indices.to_numpy())
    return np.diff(running_max, prepend=-1) > 0


def _spans_to_word_mask(spans: pa.Array, word_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words that fall within one of their text's packed ``spans``."""
    packed, offsets = from_lists(spans)
    mask = np.zeros(word_offsets[-1], bool)
    mask[
        concat_ranges(
            word_offsets[parent_indices(offsets)] + (packed >> 32), packed & 0xFFFFFFFF
        )
    ] = True
    return mask


def _remove_duplicate_spans(
    texts: pa.Array, first_occurrences: pa.Array, has_id: pa.Array, window_size: int
) -> pa.Array:
    offsets = split_words(texts).offsets
    n_words = np.diff(offsets)
    window_starts = concat_ranges(
        offsets[:-1],
        np.maximum(n_words - window_size + 1, 0)
        * has_id.to_numpy(zero_copy_only=False),
    )
    duplicate_starts = window_starts[
        ~_spans_to_word_mask(first_occurrences, offsets)[window_starts]
    ]
    text_idx = np.searchsorted(offsets, duplicate_starts, "right") - 1

    # Merge overlapping or adjacent windows into one span.
    is_span_start = (np.diff(text_idx, prepend=-1) != 0) | (
        np.diff(duplicate_starts, prepend=0) > window_size
    )
    text_idx = text_idx[is_span_start]
    starts = duplicate_starts[is_span_start] - offsets[text_idx]
    stops = (
        duplicate_starts[np.roll(is_span_start, -1)] + window_size - offsets[text_idx]
    )
    span_offsets = counts_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    contents = as_bytes(texts)
    for i in np.unique(text_idx):
        contents[i] = _remove_word_spans(
            contents[i],
            starts[span_offsets[i] : span_offsets[i + 1]],
            stops[span_offsets[i] : span_offsets[i + 1]],
        )
    return pa.StructArray.from_arrays(
        [
            pa.array(
                contents,
                pa.binary(),
                mask=texts.is_null().to_numpy(zero_copy_only=False),
            ).view(pa.string()),
            n_words,
            np.bincount(text_idx, stops - starts, len(texts)).astype(np.int64),
            to_lists(
                pa.StructArray.from_arrays([starts, stops], ["start", "stop"]),
                span_offsets,
            ),
        ],
        ["text", "n_words", "n_removed", "removed_spans"],
    )


def _remove_word_spans(content: bytes, starts: np.ndarray, stops: np.ndarray) -> bytes:
    """Remove each span of words and the whitespace on one side of it, preserving a line break that follows it."""
    is_space = _IS_SPACE[np.frombuffer(content, np.uint8)]
    word_starts, word_ends = (
        np.flatnonzero(np.diff(is_space, prepend=True, append=True)).reshape(-1, 2).T
    )
    segments, position = [], 0
    for start, stop in zip(starts.tolist(), stops.tolist()):
        next_word_start = word_starts[stop] if stop < len(word_starts) else len(content)
        if start and (
            stop == len(word_starts)
            or b"\n" in content[word_ends[stop - 1] : next_word_start]
        ):
            segments.append(content[position : word_ends[start - 1]])
            position = word_ends[stop - 1]
        else:
            segments.append(content[position : word_starts[start]])
            position = next_word_start
    return b"".join([*segments, content[position:]])
