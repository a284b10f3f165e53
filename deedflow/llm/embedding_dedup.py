"""Find near-duplicate embeddings using iterative quantisation and multi-index hashing.

1. Deduplicate and count identical vectors.
2. Encode each vector as a learned binary code and index it in one hash table per substring. By the
   pigeonhole principle, codes that differ in fewer bits than there are tables collide in some bucket,
   as do nearly all that differ in slightly more. Only ids and code prefixes are shuffled.
3. Fetch the vectors of candidates with a same-bucket neighbour within the Hamming radius, and verify
   them by cosine similarity. Each pair is counted only in the first table where it collides.

Substring width grows with the dataset to keep buckets small. A bucket that is still oversized due to
near-duplicates is split into blocks, and each pair of blocks (a *tile*) is processed independently.
A tile emits a count and one edge per vector rather than every matching pair.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.arrays import (
    from_lists,
    run_starts,
    spanning_edges,
    to_lists,
    rebatch_by_key,
)
from deedflow.llm.binary_codes import (
    Quantizer,
    fit_quantizer,
    hamming_matrix,
    packed,
    substrings,
)
from deedflow.llm.frames import repartition_by_keys, checkpoint_and_clean_shuffle
from deedflow.llm.vectors import (
    SAMPLE_ROWS,
    is_valid_vector,
    select_vectors,
    sample_matrix,
    to_matrix,
    normalize_rows,
    filter_valid_vectors,
)
from deedflow.operators.components import connected_components
from deedflow.operators.joins import skew_aware_join, salted_join
from deedflow.sources.tasks import map_batches

COSINE_THRESHOLD = 0.95
TARGET_RECALL = 0.998
BLOCK_ROWS = 512

_ROWS_PER_BUCKET = 64
_CALIBRATION_PAIRS = 4_000
_CODE_PREFIX_COLUMNS = ["head0", "head1"]


class _HashTables(NamedTuple):
    """Parameters for ``count`` hash tables on ``width``-bit substrings; ``radius`` applies to the 128-bit code prefix."""

    quantizer: Quantizer
    width: int
    count: int
    radius: int


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``vec_id, n_links, component_id, kept`` for each row.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``. The hash tables
    are sized to reach ``target_recall`` at the threshold, with higher recall for more similar pairs.
    The quantizer is trained on at most ``sample_rows`` vectors. ``component_id`` is the minimum id in
    the connected component, and the row with that id is marked ``kept``.

    A row has no links and is kept if its id is null, or if its vector is null, zero, not of the most
    common dimension, or contains a null or non-finite value. Duplicate rows link to each other.
    Distinct vectors that share an id have separate link counts, but their components are merged.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    input_df = select_vectors(vectors, id_col, vector_col)
    valid = filter_valid_vectors(input_df)
    if not valid.count:
        return input_df.selectExpr(
            "id AS vec_id", "0L AS n_links", "id AS component_id", "true AS kept"
        )

    digest_expr = "unhex(concat(lpad(hex(xxhash64(vector)), 16, '0'), lpad(hex(xxhash64(1, vector)), 16, '0')))"
    distinct_df = checkpoint_and_clean_shuffle(
        valid.rows.groupBy(F.expr(f"{digest_expr} AS digest")).agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    n_vectors = distinct_df.count()
    tables = _fit_hash_tables(
        normalize_rows(sample_matrix(distinct_df, n_vectors, sample_rows)),
        n_vectors,
        threshold,
        target_recall,
    )
    links_df = checkpoint_and_clean_shuffle(
        _links(distinct_df, tables, threshold, block_rows)
    )

    components_df = connected_components(
        links_df.filter("id != root").select("id", "root")
    ).toDF("id", "root")
    duplicates_df = (
        distinct_df.join(
            links_df.groupBy("digest").agg(F.sum("linked").alias("linked")),
            "digest",
            "left",
        )
        .filter("copies > 1 OR linked > 0")
        .join(components_df, "id", "left")
        .selectExpr(
            "digest",
            "coalesce(linked, 0) + copies - 1 AS n_links",
            "coalesce(root, id) AS root",
        )
    )
    digests_df = input_df.selectExpr(
        "id", f"IF({is_valid_vector(valid.dimensions)}, {digest_expr}, NULL) AS digest"
    )
    return salted_join(
        checkpoint_and_clean_shuffle(digests_df),
        duplicates_df,
        "digest",
        spread_by="id",
    ).selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, id) AS component_id",
        "coalesce(root = id, true) AS kept",
    )


def _fit_hash_tables(
    sample: np.ndarray, n_vectors: int, threshold: float, target_recall: float
) -> _HashTables:
    """Fit the quantizer, then calibrate the tables on sample vectors rotated to exactly the similarity threshold."""
    max_width = int(np.clip(math.log2(n_vectors / _ROWS_PER_BUCKET), 4, 40))
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    expected_tables = min(
        256,
        math.ceil(
            -math.log(1 - min(target_recall, 0.9999)) / bit_match_prob**max_width
        ),
    )
    quantizer = fit_quantizer(
        sample, 64 * max(2, math.ceil(1.5 * max_width * expected_tables / 64))
    )

    anchors = np.resize(sample, (_CALIBRATION_PAIRS, sample.shape[1]))
    orthogonal = np.random.default_rng(0).standard_normal(anchors.shape)
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    bit_diffs = quantizer.bits(anchors) != quantizer.bits(
        threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
    )
    radius = int(bit_diffs[:, :128].sum(axis=1).max()) + 4
    for width in range(max_width, 0, -1):
        collisions = substrings(bit_diffs, width, bit_diffs.shape[1] // width) == 0
        meets_recall = (
            np.logical_or.accumulate(collisions, axis=1).mean(axis=0) >= target_recall
        )
        if meets_recall.any():
            return _HashTables(quantizer, width, int(meets_recall.argmax()) + 1, radius)
    # The vectors are too similar for the codes to separate matches from non-matches, so use a single bucket.
    return _HashTables(quantizer, 0, 1, 128)


def _links(
    distinct_df: DataFrame, tables: _HashTables, threshold: float, block_rows: int
) -> DataFrame:
    """Return ``digest, id``, link count (``linked``) and minimum reachable id (``root``) per tile and linked vector."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bits = tables.quantizer.bits(normalize_rows(to_matrix(batch["vector"])))
            buckets = substrings(
                bits, tables.width, tables.count
            ) * tables.count + np.arange(tables.count)
            bucket_lists = to_lists(
                buckets.ravel(), np.arange(len(batch) + 1) * tables.count
            )
            prefixes = packed(bits[:, :128]).view(np.int64).T
            yield pa.record_batch(
                [batch["digest"], bucket_lists, *prefixes],
                ["digest", "buckets", *_CODE_PREFIX_COLUMNS],
            )

    codes_schema = "digest BINARY, buckets ARRAY<LONG>, head0 LONG, head1 LONG"
    codes_df = checkpoint_and_clean_shuffle(
        map_batches(distinct_df.select("digest", "vector"), encode, codes_schema)
    )
    entries_df = codes_df.select(
        "digest", *_CODE_PREFIX_COLUMNS, F.explode("buckets").alias("bucket")
    )
    oversized_df = (
        entries_df.groupBy("bucket")
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    tiled_df = (
        skew_aware_join(entries_df, oversized_df, "bucket", spread_by="digest")
        .selectExpr("*", "pmod(xxhash64(digest, bucket), coalesce(blocks, 1)) AS own")
        .selectExpr("*", "explode(sequence(0L, coalesce(blocks, 1) - 1)) AS other")
        .selectExpr(
            "digest",
            *_CODE_PREFIX_COLUMNS,
            f"bucket % {tables.count} AS table",
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "int(sign(own - other)) AS side",
        )
    )
    candidates_df = map_batches(
        _partition_by_tile(tiled_df),
        lambda batches: _filter_candidate_rows(batches, tables.radius),
        tiled_df.schema,
    )
    candidate_vectors_df = candidates_df.join(
        distinct_df.join(codes_df.select("digest", "buckets"), "digest").hint("merge"),
        "digest",
    )
    return map_batches(
        _partition_by_tile(candidate_vectors_df),
        lambda batches: _rerank(batches, tables.radius, threshold),
        "digest BINARY, id LONG, linked LONG, root LONG",
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return repartition_by_keys(df, "tile").sortWithinPartitions("tile", "side")


def _iter_candidate_pairs(
    batch: pa.RecordBatch, radius: int
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """For each tile with candidates, yield its two row slices and a mask of the pairs within Hamming ``radius``."""
    prefixes = np.stack(
        [batch[name].to_numpy() for name in _CODE_PREFIX_COLUMNS], axis=1
    ).view(np.uint64)
    sides = batch["side"].to_numpy()
    tile_offsets = [*run_starts(batch["tile"].to_numpy()).tolist(), len(batch)]
    for start, stop in zip(tile_offsets, tile_offsets[1:]):
        left = right = slice(start, stop)
        if sides[start]:
            split = start + np.count_nonzero(sides[left] < 0)
            left = slice(start, split)
            right = slice(split, stop)
        pair_mask = hamming_matrix(prefixes[left], prefixes[right]) <= radius
        # Ignore self-matches when comparing a block with itself.
        if np.count_nonzero(pair_mask) > (0 if sides[start] else stop - start):
            yield left, right, pair_mask if sides[start] else np.triu(pair_mask, 1)


def _filter_candidate_rows(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        is_candidate = np.zeros(len(batch), bool)
        for left, right, pair_mask in _iter_candidate_pairs(batch, radius):
            is_candidate[left] |= pair_mask.any(axis=1)
            is_candidate[right] |= pair_mask.any(axis=0)
        yield batch.filter(is_candidate)


def _rerank(
    batches: Iterable[pa.RecordBatch], radius: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        unit_vectors = normalize_rows(to_matrix(batch["vector"]))
        buckets = from_lists(batch["buckets"])[0].reshape(len(batch), -1)
        ids, copies, table_ids = [
            batch[name].to_numpy() for name in ("id", "copies", "table")
        ]
        link_counts = np.zeros(len(batch), np.int64)
        roots = ids.copy()
        for left, right, pair_mask in _iter_candidate_pairs(batch, radius):
            for prev_table in range(table_ids[left.start]):
                pair_mask &= (
                    buckets[left, prev_table, None] != buckets[right, prev_table]
                )
            pair_mask &= unit_vectors[left] @ unit_vectors[right].T >= threshold
            link_counts[left] += pair_mask @ copies[right]
            link_counts[right] += copies[left] @ pair_mask
            left_idx, right_idx = np.nonzero(pair_mask)
            # Rank rows by id so that the minimum rank corresponds to the minimum id.
            id_order = left.start + np.argsort(ids[left.start : right.stop])
            ranks = np.argsort(id_order)
            node_ranks, root_ranks = spanning_edges(
                ranks[left_idx], ranks[right_idx + right.start - left.start]
            )
            roots[id_order[node_ranks]] = ids[id_order[root_ranks]]
        result = pa.record_batch(
            {"digest": batch["digest"], "id": ids, "linked": link_counts, "root": roots}
        )
        yield result.filter(link_counts > 0)
