"""Approximate nearest neighbour search using multi-index hashing of learned binary codes.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicates cannot
skew a task. Queries are likewise partitioned into bounded blocks. For each shard and block, a task
indexes the shard's codes, retrieves every code within each query's Hamming radius, and reranks the
candidates by distance between the original vectors. Each task emits at most ``k`` rows per query.

A query's radius grows until it covers enough candidates for a shortlist. Each shard calibrates the
shortlist size from the Hamming ranks of the true neighbours of a sample of its own vectors.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.llm.binary_codes import (
    MultiIndex,
    Quantizer,
    fit_quantizer,
    hamming_matrix,
    packed,
)
from deedflow.llm.frames import apply_to_groups, checkpoint_and_clean_shuffle
from deedflow.llm.vectors import (
    SAMPLE_ROWS,
    is_valid_vector,
    select_vectors,
    sample_matrix,
    to_matrix,
    filter_valid_vectors,
)
from deedflow.operators.ordering import first_per_key
from deedflow.session import create_local_dataframe

CODE_BITS = 256
TARGET_RECALL = 0.98
SHARD_ROWS = 16_384
BLOCK_QUERIES = 8_192

_CALIBRATION_ROWS = 48
_QUERIES_PER_BATCH = 64
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    target_recall: float = TARGET_RECALL,
    code_bits: int = CODE_BITS,
    sample_rows: int = SAMPLE_ROWS,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` approximate nearest neighbours.

    The query's own id is excluded. ``score`` is the Euclidean distance in double precision, with ties
    broken by the smaller id. The quantizer is fitted on at most ``sample_rows`` vectors, and every
    vector is indexed.

    In both inputs, rows are ignored if the id is null or the vector is null, zero, not of the most
    common dimension, or has a null or non-finite component. Rows are deduplicated by id, keeping the
    vector that sorts first. If there are fewer than ``k`` candidates, all are returned.
    """
    valid_vectors = filter_valid_vectors(select_vectors(vectors, id_col, vector_col))
    if not valid_vectors.count:
        return create_local_dataframe(
            vectors.sparkSession,
            [],
            "query_id LONG, rank INT, vec_id LONG, score DOUBLE",
        )
    valid_queries = select_vectors(queries, id_col, vector_col).filter(
        is_valid_vector(valid_vectors.dimensions)
    )
    valid_queries = checkpoint_and_clean_shuffle(
        first_per_key(valid_queries, ["id"], "vector")
    )
    quantizer = fit_quantizer(
        sample_matrix(valid_vectors.rows, valid_vectors.count, sample_rows), code_bits
    )
    num_shards = math.ceil(valid_vectors.count / shard_rows)
    num_blocks = max(1, math.ceil(valid_queries.count() / block_queries))

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"{partition_col == 'block'} AS is_query",
            f"int(pmod(xxhash64(id), {num_partitions})) AS {partition_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )

    sharded_vectors = partition_and_replicate(
        first_per_key(valid_vectors.rows, ["id"], "vector"),
        "shard",
        num_shards,
        "block",
        num_blocks,
    )
    candidates = apply_to_groups(
        sharded_vectors.unionByName(
            partition_and_replicate(
                valid_queries, "block", num_blocks, "shard", num_shards
            )
        ),
        ["shard", "block"],
        lambda table: _search_shard(table, quantizer, k, target_recall),
        "query_id LONG, vec_id LONG, score DOUBLE",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _calibrate_shortlist_size(
    vectors: np.ndarray, bits: np.ndarray, k: int, target_recall: float
) -> int:
    """Estimate the shortlist size needed to reach ``target_recall``, using a sample of the indexed vectors."""
    probe_indices = np.unique(
        np.linspace(0, len(vectors) - 1, _CALIBRATION_ROWS).astype(int)
    )
    codes, hamming_ranks = packed(bits), []
    for probe_index, hamming_distances in zip(
        probe_indices, hamming_matrix(codes[probe_indices], codes)
    ):
        true_neighbours = np.argsort(
            _euclidean_distances(vectors, vectors[probe_index])
        )[: k + 1]
        hamming_ranks.append(
            np.searchsorted(
                np.sort(hamming_distances), hamming_distances[true_neighbours]
            )
            + 1
        )
    return max(
        8 * (k + 1),
        math.ceil(np.quantile(np.concatenate(hamming_ranks), target_recall)),
    )


def _search_shard(
    table: pa.Table, quantizer: Quantizer, k: int, target_recall: float
) -> pa.Table:
    table = table.sort_by("id")
    is_query = table["is_query"].to_numpy()
    if is_query.all() or not is_query.any():
        return _RESULT_SCHEMA.empty_table()
    all_ids = table["id"].to_numpy()
    matrix = to_matrix(table["vector"])
    vector_ids = all_ids[~is_query]
    vectors = matrix[~is_query]
    query_ids = all_ids[is_query]
    queries = matrix[is_query]
    bits = quantizer.bits(vectors)
    index = MultiIndex(bits)
    shortlist_size = min(
        len(vector_ids), _calibrate_shortlist_size(vectors, bits, k, target_recall)
    )

    results = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        shortlists = index.search(quantizer.bits(queries[batch]), shortlist_size)
        for query_id, query, shortlist in zip(
            query_ids[batch], queries[batch], shortlists
        ):
            candidate_indices = np.flatnonzero(shortlist & (vector_ids != query_id))
            scores = _euclidean_distances(vectors[candidate_indices], query)
            top_k = np.argsort(scores, kind="stable")[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    vector_ids[candidate_indices[top_k]],
                    scores[top_k],
                )
            )
    return pa.table(
        [np.concatenate(parts) for parts in zip(*results)], schema=_RESULT_SCHEMA
    )
