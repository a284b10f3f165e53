"""Near-duplicate detection using SimHash (Charikar, 2002) and a self-join on a binary trie of fingerprints.

Identical fingerprints are deduplicated first, so any number of duplicates takes up one trie leaf.
The top levels of the trie partition the distinct fingerprints into subtrees of bounded size,
splitting deeper where near-duplicates cluster. Each pair of subtrees within the maximum Hamming
distance is traversed by one task, which emits only the edges needed to preserve connectivity.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.arrays import spanning_edges
from deedflow.llm.frames import (
    DOCUMENT_KEY,
    apply_to_groups,
    quoted_col,
    sample_by_hash,
    to_keyed_documents,
    original_columns,
    checkpoint_and_clean_shuffle,
    text_udf,
)
from deedflow.llm.trie import TriePartitioner, find_hamming_pairs
from deedflow.llm.words import as_bytes
from deedflow.operators.components import connected_components
from deedflow.operators.joins import salted_join
from deedflow.operators.ordering import first_per_key
from deedflow.sources.tasks import map_batches

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SUBTREE_SIZE = 500_000

_SEED = 42
# Smaller subtrees do not justify the task overhead, even when cores are idle.
_MIN_SUBTREE_SIZE = 5_000
# Number of fingerprints sampled per subtree to fit the trie partitioner, and the cap on the total sample size.
_SAMPLES_PER_SUBTREE = 32
_MAX_SAMPLES = 4_000_000


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    After ASCII lowercasing, a bit is set if it is set in the XXH64 of more than half of the shingles,
    counting duplicates. A text shorter than ``shingle_words`` is one shingle; one with no words hashes to 0.
    """

    def simhash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*[islice(words, offset, None) for offset in range(shingle_size)]),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(simhash_text, as_bytes(texts))), "<i8")
        )

    return text_udf(simhash_batch, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate documents, returning ``doc_id, fingerprint, component_id`` for each row.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts have fingerprint 0 and match like any other.
    Rows with a null id are excluded from matching and get a null component. Duplicate rows produce duplicate
    results; different texts with the same id are one node, which merges their components.
    """
    fingerprint_col = fingerprint(quoted_col(text_col), shingle_words)
    fingerprints = checkpoint_and_clean_shuffle(
        docs.select(
            quoted_col(id_col).cast("long").alias("doc_id"),
            fingerprint_col.alias("fingerprint"),
        )
    )
    components = fingerprint_components(fingerprints, max_distance)
    return salted_join(
        fingerprints, components, "fingerprint", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "IF(doc_id IS NOT NULL, component_id, NULL) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with the smallest id, per ``find_near_duplicate_groups`` group. Rows with a null id are kept."""
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    canonical_ids = (
        groups.filter("doc_id = component_id").selectExpr("doc_id AS doc").distinct()
    )
    keyed_df = to_keyed_documents(docs, id_col, text_col)
    deduplicated_df = first_per_key(
        keyed_df.join(canonical_ids, "doc", "left_semi"),
        ["doc"],
        f"{DOCUMENT_KEY[1]}, to_json(rest)",
    )
    return deduplicated_df.unionByName(keyed_df.filter("doc IS NULL")).select(
        *original_columns(docs.columns, text_col)
    )


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return ``fingerprint, component_id`` for each distinct fingerprint in the ``doc_id, fingerprint`` input."""
    nodes = checkpoint_and_clean_shuffle(
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(_links(nodes, max_distance, subtree_size))
    return nodes.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS component_id"
    )


def _fit_trie_partitioner(nodes: DataFrame, subtree_size: int) -> TriePartitioner:
    n_nodes = nodes.count()
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    n_subtrees = math.ceil(
        n_nodes / min(subtree_size, max(_MIN_SUBTREE_SIZE, n_nodes / parallelism))
    )
    if n_subtrees <= 1:
        return TriePartitioner(np.zeros(0, np.uint64), _SAMPLES_PER_SUBTREE)
    sample_size = min(n_subtrees * _SAMPLES_PER_SUBTREE, _MAX_SAMPLES)
    sample = sample_by_hash(
        nodes.select("fingerprint"), F.col("fingerprint"), n_nodes, sample_size
    ).toArrow()
    return TriePartitioner(
        sample["fingerprint"].to_numpy().view(np.uint64),
        max(1, len(sample) // n_subtrees),
    )


def _links(nodes: DataFrame, max_distance: int, subtree_size: int) -> DataFrame:
    """Return edges between ``node`` ids that give the same components as all pairs within ``max_distance``."""
    partitioner = _fit_trie_partitioner(nodes, subtree_size)

    def assign_subtree_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            source_leaves = partitioner.leaves(fingerprints)
            reachable_leaves, rows_by_leaf = zip(
                *partitioner.reachable(fingerprints, max_distance)
            )
            row_idx = np.concatenate(rows_by_leaf)
            target_leaves = np.repeat(
                reachable_leaves, [len(indices) for indices in rows_by_leaf]
            )
            pair_ids = np.minimum(source_leaves[row_idx], target_leaves) * len(
                partitioner
            ) + np.maximum(source_leaves[row_idx], target_leaves)
            yield batch.take(row_idx).append_column("meeting", pa.array(pair_ids))

    def join_subtree_pair(table: pa.Table) -> pa.Table:
        left_leaf, right_leaf = divmod(table["meeting"][0].as_py(), len(partitioner))
        fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(fingerprints)
        fingerprints = fingerprints[order]
        ids = table["node"].to_numpy()[order]
        split_idx = (
            0
            if left_leaf == right_leaf
            else np.count_nonzero(partitioner.leaves(fingerprints) == left_leaf)
        )
        join_sides = (
            (fingerprints, None)
            if left_leaf == right_leaf
            else (fingerprints[:split_idx], fingerprints[split_idx:])
        )
        src, dst = ids[:0], ids[:0]
        for left_idx, right_idx in find_hamming_pairs(*join_sides, max_distance):
            src = np.append(src, ids[left_idx])
            dst = np.append(dst, ids[split_idx + right_idx])
            if len(src) > 2 * len(ids):
                src, dst = spanning_edges(src, dst)
        return pa.table(list(spanning_edges(src, dst)), names=["node", "root"])

    assigned_df = map_batches(
        nodes, assign_subtree_pairs, "fingerprint LONG, node LONG, meeting LONG"
    )
    return checkpoint_and_clean_shuffle(
        apply_to_groups(
            assigned_df, ["meeting"], join_subtree_pair, "node LONG, root LONG"
        )
    )
