"""Load tokenizer files and tokenize a corpus with a word-level cache."""

import json
import os
from collections.abc import Callable, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from deedflow.llm.arrays import counts_to_offsets, concat_ranges
from deedflow.llm.frames import cache_per_worker, text_udf, sanitize_text
from deedflow.llm.words import split_words

# Concatenated token ids for a batch of texts, and the offsets that delimit each text.
Encoded = tuple[np.ndarray, np.ndarray]

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Bytes of text encoded per chunk. The word cache is looked up once per chunk.
ENCODING_CHUNK_BYTES = 4 << 20
_KNOWN_WORDS = 800_000
_WORDS_PER_LINE = 256
_SEPARATOR = "\x01"
_PROBE_TEXT = " It's  1984,\tnot\n\n2.5 é\r\n"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file's JSON, defaulting to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class WordCachingEncoder:
    """Encoder that returns the same token ids as ``encode`` but calls it only for uncached words.

    Caching is exact for tokenizers that split on whitespace and discard it. Tokenizers that preserve
    whitespace are detected and bypass the cache, encoding full texts instead.
    """

    def __init__(self, encode: Callable[[Sequence[str]], Encoded], tokenizer_json: str):
        self._encode = encode
        self._separator = encode([_SEPARATOR])[0]
        added_tokens = [
            token["content"] for token in json.loads(tokenizer_json)["added_tokens"]
        ]
        self._wordwise = (
            len(self._separator) == 1
            and all(token.split() == [token] for token in added_tokens)
            and np.array_equal(encode([_PROBE_TEXT])[0], encode(_PROBE_TEXT.split())[0])
        )
        self._known = pa.array([], pa.string())
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> Encoded:
        if not self._wordwise:
            return self._encode(texts.fill_null("").to_pylist())
        words = split_words(texts.cast(pa.string()))
        distinct_words, codes = words.coded()
        cache_indices = self._places(distinct_words)
        starts = self._offsets[cache_indices][codes]
        counts = np.diff(self._offsets)[cache_indices][codes]
        return (
            self._ids[concat_ranges(starts, counts)],
            counts_to_offsets(counts)[words.offsets],
        )

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._known) > _KNOWN_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            n_retained = _KNOWN_WORDS * 3 // 4
            self._known, self._offsets = (
                self._known[:n_retained],
                self._offsets[: n_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        match_indices = (
            pc.index_in(self._known, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        encoded = [
            self._encode_words(batch)
            for batch in batched(new_words.to_pylist(), 32 * _WORDS_PER_LINE)
        ]
        self._known = pa.concat_arrays([self._known, new_words])
        self._ids = np.concatenate([self._ids, *[ids for ids, _ in encoded]])
        self._offsets = counts_to_offsets(
            np.concatenate(
                [np.diff(self._offsets), *[np.diff(offsets) for _, offsets in encoded]]
            )
        )
        return cache_indices

    def _encode_words(self, words: Sequence[str]) -> Encoded:
        """Encode words as delimited lines and split the ids on the separator; twice as fast as per-word encoding."""
        lines = [
            f" {_SEPARATOR} ".join([*line, ""])
            for line in batched(words, _WORDS_PER_LINE)
        ]
        ids, _ = self._encode(lines)
        separator_indices = np.flatnonzero(ids == self._separator[0])
        if len(separator_indices) != len(words):
            return self._encode(words)
        return np.delete(ids, separator_indices), np.concatenate(
            [[0], separator_indices - np.arange(len(separator_indices))]
        )


def library_encoder(tokenizer_json: str) -> WordCachingEncoder:
    """Build an encoder backed by the tokenizers library, without added special tokens, truncation or padding."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Sequence[str]) -> Encoded:
        ids_per_text = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                list(texts), add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), np.int32
        ), counts_to_offsets([len(ids) for ids in ids_per_text])

    return WordCachingEncoder(encode, tokenizer_json)


def token_count(
    spark: SparkSession, text_col: str = "text", tokenizer_path: str | None = None
) -> Column:
    """Return a column with the untruncated token count of each text, or 0 for null."""
    get_encoder = cache_per_worker(
        spark, library_encoder, read_tokenizer(tokenizer_path)
    )
    count_udf = text_udf(
        lambda texts: pa.array(np.diff(get_encoder()(texts)[1])),
        "long",
        ENCODING_CHUNK_BYTES,
    )
    return count_udf(sanitize_text(text_col))
