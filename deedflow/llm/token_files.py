"""Store a tokenized corpus as flat binary files that a training job can memory-map.

A corpus folder contains a manifest and shards that are range-partitioned by document id::

    shards/<name>.tokens    concatenated token ids, little-endian unsigned 16-bit or 32-bit integers
    shards/<name>.offsets   unsigned 64-bit: each document's start offset in that file, then the final end offset
    shards/<name>.docs      signed 64-bit: document ids
    manifest/               Parquet, one row per shard: shard, name, token_type, n_docs, n_tokens, doc_base, token_base

The bases are prefix sums over the preceding shards, so a document's global offset is its shard's
``token_base`` plus its local offset. Each task attempt writes to a unique file name, and only the
attempts that Spark accepts are listed in the manifest, so retries and speculative execution are safe.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deedflow.errors import MissingTableError
from deedflow.llm.arrays import bounded_slices, chunk_text_batches
from deedflow.llm.frames import (
    quoted_col,
    cache_per_worker,
    checkpoint_and_clean_shuffle,
    sanitize_text,
)
from deedflow.llm.tokenizing import (
    ENCODING_CHUNK_BYTES,
    library_encoder,
    read_tokenizer,
)
from deedflow.sources.folders import resolve_filesystem
from deedflow.sources.tasks import map_batches
from deedflow.storage.paths import (
    child,
    escape_glob,
    get_commit_time,
    resolve_existing_uri,
    resolve_uri,
)

_SUFFIXES = ("tokens", "offsets", "docs")
# Represents a null id in a ``.docs`` file.
_NULL_ID_SENTINEL = np.iinfo(np.int64).min
_TOKENS_PER_BATCH = 1 << 20
_DOCS_PER_BATCH = 1 << 16


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    eos_token_id: int,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, write in document id order, and return the manifest.

    ``corpus_dir`` must be accessible to all executors and must not already contain a corpus. A null
    or blank text is stored as just ``eos_token_id``. No rows are dropped: null ids sort first, and
    duplicate ids are ordered by a hash of their text. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    if not 0 <= eos_token_id < 1 << 31:
        raise ValueError(f"end_id must be a token id, not {eos_token_id}.")
    if resolve_existing_uri(spark, child(corpus_dir, "manifest")):
        raise FileExistsError(f"{corpus_dir} already holds a corpus.")
    token_type = (
        "<u2"
        if max(eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    get_encoder = cache_per_worker(spark, library_encoder, tokenizer_json)
    shards_uri = resolve_uri(spark, child(corpus_dir, "shards"))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_text_batches(batches, ENCODING_CHUNK_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        name = f"{shard_id:06d}-{uuid.uuid4().hex}"
        n_docs = 0
        n_tokens = 0
        filesystem, path = resolve_filesystem(shards_uri)
        filesystem.create_dir(path)
        with ExitStack() as stack:
            tokens_file, offsets_file, docs_file = [
                stack.enter_context(
                    filesystem.open_output_stream(f"{path}/{name}.{suffix}")
                )
                for suffix in _SUFFIXES
            ]
            offsets_file.write(np.zeros(1, "<u8"))
            for chunk in chain([first_chunk], chunks):
                token_ids, offsets = get_encoder()(chunk["text"])
                tokens_file.write(
                    np.insert(token_ids, offsets[1:], eos_token_id).astype(token_type)
                )
                offsets_file.write(
                    (n_tokens + offsets + np.arange(len(offsets)))[1:].astype("<u8")
                )
                docs_file.write(
                    chunk["doc_id"]
                    .fill_null(_NULL_ID_SENTINEL)
                    .to_numpy()
                    .astype("<i8")
                )
                n_docs, n_tokens = n_docs + len(chunk), n_tokens + len(token_ids) + len(
                    chunk
                )
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "name": [name],
                "n_docs": [n_docs],
                "n_tokens": [n_tokens],
            }
        )

    input_df = docs.select(
        quoted_col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = checkpoint_and_clean_shuffle(
        map_batches(
            sorted_df,
            write_shard,
            "shard LONG, name STRING, n_docs LONG, n_tokens LONG",
        )
    )
    # An unpartitioned window is safe here: one row per shard, and at most one shard per shuffle partition.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards.select(
        "shard",
        "name",
        F.lit(token_type).alias("token_type"),
        "n_docs",
        "n_tokens",
        F.coalesce(F.sum("n_docs").over(preceding_shards), F.lit(0)).alias("doc_base"),
        F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0)).alias(
            "token_base"
        ),
    ).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        child(corpus_dir, "manifest")
    )
    return read_manifest(spark, corpus_dir)


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the shard manifest of a committed corpus."""
    if get_commit_time(spark, child(corpus_dir, "manifest")) is None:
        raise MissingTableError(f"{corpus_dir} holds no finished corpus.")
    return spark.read.parquet(escape_glob(child(corpus_dir, "manifest")))


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, token_bytes`` for each stored document.

    ``start`` is the document's global token offset. ``token_bytes`` holds its token ids as
    little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    manifest = read_manifest(spark, corpus_dir)
    shards_uri = resolve_uri(spark, child(corpus_dir, "shards"))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenShard(shards_uri, entry["name"], entry["token_type"]) as shard:
                for start in range(0, entry["n_docs"], _DOCS_PER_BATCH):
                    stop = min(start + _DOCS_PER_BATCH, entry["n_docs"])
                    yield from _read_document_batches(
                        shard, start, stop, entry["token_base"]
                    )

    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "shard"
    )
    return map_batches(
        partitioned_manifest,
        read_shards,
        "doc_id LONG, start LONG, n_tokens LONG, token_bytes BINARY",
    )


class TokenShard(ExitStack):
    """Random-access shard reader that uses memory mapping on local filesystems and range reads elsewhere."""

    def __init__(self, shards_uri: str, name: str, token_type: str):
        super().__init__()
        filesystem, path = resolve_filesystem(shards_uri)
        opener = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        self._files = {
            suffix: self.enter_context(opener(f"{path}/{name}.{suffix}"))
            for suffix in _SUFFIXES
        }
        self._types = dict(zip(_SUFFIXES, map(np.dtype, [token_type, "<u8", "<i8"])))

    def read(self, suffix: str, start: int, stop: int) -> np.ndarray:
        """Read entries ``[start, stop)`` from the ``tokens``, ``offsets`` or ``docs`` file."""
        itemsize = self._types[suffix].itemsize
        self._files[suffix].seek(int(start) * itemsize)
        return np.frombuffer(
            self._files[suffix].read_buffer(int(stop - start) * itemsize),
            self._types[suffix],
        )

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the zero-based ``index`` in this shard."""
        return self.read("tokens", *self.read("offsets", index, index + 2))


def _read_document_batches(
    shard: TokenShard, start: int, stop: int, token_base: int
) -> Iterator[pa.RecordBatch]:
    offsets = shard.read("offsets", start, stop + 1).astype(np.int64)
    doc_ids = shard.read("docs", start, stop)
    for row_slice in bounded_slices(np.diff(offsets), _TOKENS_PER_BATCH):
        batch_offsets = offsets[row_slice.start : row_slice.stop + 1]
        batch_doc_ids = doc_ids[row_slice].copy()
        tokens = shard.read("tokens", batch_offsets[0], batch_offsets[-1]).astype("<u4")
        buffers = [
            None,
            pa.py_buffer((4 * (batch_offsets - batch_offsets[0])).astype(np.int32)),
            pa.py_buffer(tokens),
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    batch_doc_ids, mask=batch_doc_ids == _NULL_ID_SENTINEL
                ),
                "start": token_base + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "token_bytes": pa.Array.from_buffers(
                    pa.binary(), len(batch_doc_ids), buffers
                ),
            }
        )
