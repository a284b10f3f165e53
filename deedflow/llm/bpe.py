"""Byte-pair encoding (BPE) and decoding of a corpus, using vectorised merge rounds in numpy.

The symbols of thousands of words are stored in one flat array. Each round merges the lowest-ranked
adjacent pairs in every word, looking up ranks by binary search over the sorted pair keys.
Normalisation and pre-tokenization are delegated to the components declared in the tokenizer file,
so the Unicode tables match those used to train the vocabulary. No shuffle is required.
"""

import json
import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deedflow.llm.arrays import (
    bounded_slices,
    from_lists,
    filter_offsets,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    to_lists,
)
from deedflow.llm.frames import (
    make_arrow_udf,
    quoted_col,
    cache_per_worker,
    text_udf,
    sanitize_text,
)
from deedflow.llm.tokenizing import (
    ENCODING_CHUNK_BYTES,
    Encoded,
    WordCachingEncoder,
    read_tokenizer,
)
from deedflow.llm.words import join_words

_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_IDS_PER_BATCH = 1 << 20


class MergeTable:
    """Lookup table of BPE merge rules, stored as sorted 64-bit keys that each pack two token ids."""

    def __init__(self, merges: np.ndarray, max_token_length: int):
        """``merges`` has one ``left, right, merged`` row per rank; ``max_token_length`` is measured in symbols."""
        creation_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, merges[:, 2], np.arange(len(merges)))
        # In a trained vocabulary, a merge only creates higher-ranked pairs. A pair can then be preempted only by
        # a lower-ranked pair within one token length, so a very long word can merge at many positions per round.
        is_monotonic = (
            creation_ranks[merges[:, :2]] < np.arange(len(merges))[:, None]
        ).all()
        self._reach = max_token_length if is_monotonic else None
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE)
        self._merged = merges[:, 2]

    def _rank(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions] << 32 | symbols[next_positions]
        key_idx = np.searchsorted(self._keys, keys)
        mergeable = (
            (self._keys[key_idx] == keys)
            & (word_ids[positions] == word_ids[next_positions])
            & (next_positions > positions)
        )
        return np.where(mergeable, self._ranks[key_idx], _NO_MERGE)

    def _due(
        self, ranks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the positions to merge in this round, for the words beginning at ``starts``."""
        if self._reach is None or lengths.max() <= 2 * self._reach:
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            return best[best >> 32 != _NO_MERGE] & 0xFFFFFFFF
        pos_in_word = concat_ranges(np.zeros_like(starts), lengths)
        block_starts = np.flatnonzero(pos_in_word % self._reach == 0)
        block_min = np.minimum.reduceat(ranks, block_starts)
        inner_blocks = np.flatnonzero(pos_in_word[block_starts])
        window_min = block_min.copy()
        window_min[inner_blocks] = np.minimum(
            window_min[inner_blocks], block_min[inner_blocks - 1]
        )
        window_min[inner_blocks - 1] = np.minimum(
            window_min[inner_blocks - 1], block_min[inner_blocks]
        )
        positions = np.flatnonzero(
            (ranks == np.repeat(window_min, np.diff(block_starts, append=len(ranks))))
            & (ranks != _NO_MERGE)
        )
        # Pairs overlap in a run of one repeated symbol. Merge alternate pairs once the first is eligible.
        is_run_start = np.diff(positions, prepend=-2) != 1
        run_start = positions[is_run_start][np.cumsum(is_run_start) - 1]
        return positions[
            ((positions - run_start) % 2 == 0)
            & (ranks[run_start - 1] != ranks[run_start])
        ]

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> Encoded:
        """Apply merges within each word until no mergeable pair remains, breaking ties from the left."""
        symbols = symbols.astype(np.int64)
        word_ids = parent_indices(offsets)
        ranks = self._rank(symbols, word_ids, np.arange(len(symbols)))
        finished_symbols = [symbols[:0]]
        finished_word_ids = [word_ids[:0]]
        while len(symbols):
            starts = run_starts(word_ids)
            lengths = np.diff(starts, append=len(word_ids))
            finished_mask = np.repeat(
                np.minimum.reduceat(ranks, starts) == _NO_MERGE, lengths
            )
            finished_symbols.append(symbols[finished_mask])
            finished_word_ids.append(word_ids[finished_mask])

            positions = self._due(ranks, starts, lengths)
            symbols[positions] = self._merged[ranks[positions]]
            active_mask = ~finished_mask
            active_mask[positions + 1] = False
            positions = np.cumsum(active_mask)[positions] - 1
            symbols = symbols[active_mask]
            word_ids = word_ids[active_mask]
            ranks = ranks[active_mask]
            changed = np.concatenate([positions, positions[positions > 0] - 1])
            ranks[changed] = self._rank(symbols, word_ids, changed)
        word_ids = np.concatenate(finished_word_ids)
        ids = np.concatenate(finished_symbols)[np.argsort(word_ids, kind="stable")]
        return ids.astype(np.int32), counts_to_offsets(
            np.bincount(word_ids, minlength=len(offsets) - 1)
        )


class BytePairCodec:
    """BPE encoder and decoder that matches the ``tokenizers`` library for the same tokenizer file."""

    def __init__(self, spec: str):
        config = _validate_tokenizer_spec(spec)
        model = config["model"]
        vocabulary = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(
            np.array(merges, np.int64).reshape(-1, 3), max(map(len, vocabulary))
        )
        self._inner = _character_ids(vocabulary, "")
        self._final = _character_ids(vocabulary, model["end_of_word_suffix"] or "")
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self.encode = WordCachingEncoder(self._encode, spec)

    def _pieces(self, text: str) -> list[str]:
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        return (
            [piece for piece, _ in self._splitter.pre_tokenize_str(text)]
            if self._splitter
            else [text]
        )

    def _encode(self, texts: Sequence[str]) -> Encoded:
        pieces, added_ids, text_offsets = [], {}, [0]
        for text in texts:
            for i, segment in enumerate(self._added_pattern.split(text)):
                if i % 2:
                    added_ids[len(pieces)] = self._added[segment]
                    pieces.append("")
                else:
                    pieces += self._pieces(segment)
            text_offsets.append(len(pieces))
        dict_array = pa.array(pieces, pa.string()).dictionary_encode()
        ids, offsets = self._merges.apply(
            *self._characters(dict_array.dictionary.to_pylist())
        )
        codes = dict_array.indices.to_numpy()
        starts = offsets[codes]
        counts = np.diff(offsets)[codes]
        starts[list(added_ids)], counts[list(added_ids)] = (
            len(ids) + np.arange(len(added_ids)),
            1,
        )
        ids = np.concatenate([ids, np.fromiter(added_ids.values(), np.int32)])
        return (
            ids[concat_ranges(starts, counts)],
            counts_to_offsets(counts)[text_offsets],
        )

    def _characters(self, pieces: list[str]) -> Encoded:
        """Map each character to a symbol id, dropping out-of-vocabulary characters."""
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        offsets = counts_to_offsets([len(piece) for piece in pieces])
        symbols = self._inner.take(code_points, mode="clip")
        last_positions = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_positions] = self._final.take(
            code_points[last_positions], mode="clip"
        )
        return symbols[symbols >= 0], filter_offsets(symbols >= 0, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to text, keeping special tokens and skipping out-of-vocabulary ids."""
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        if tokens.null_count:
            offsets = filter_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False), offsets
            )
            tokens = tokens.drop_null()
        if self._decoder is None:
            return join_words(tokens, offsets)
        return pa.array(
            map(self._decoder.decode, to_lists(tokens, offsets).to_pylist()),
            pa.string(),
        )


def _validate_tokenizer_spec(spec: str) -> dict:
    config = json.loads(spec)
    model = config["model"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    for token in config["added_tokens"]:
        unsupported += filter(token.get, _UNSUPPORTED_TOKEN_OPTIONS)
    if model.get("type") != "BPE" or unsupported:
        raise ValueError(
            f"Only plain BPE tokenizers are supported, not {model.get('type')} with {unsupported}."
        )
    return config


def _character_ids(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the token id of that character plus ``suffix``, or -1. The last entry is a -1 sentinel."""
    ids = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(ids, default=0) + 2, -1, np.int32)
    table[list(ids)] = list(ids.values())
    return table


def _broadcast_codec(
    spark: SparkSession, tokenizer_path: str | None
) -> Callable[[], BytePairCodec]:
    spec = read_tokenizer(tokenizer_path)
    _validate_tokenizer_spec(spec)
    return cache_per_worker(spark, BytePairCodec, spec)


def encode(
    docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Encode each text in full into a ``token_ids`` column, without adding special tokens.

    Null or blank text produces an empty array. Rows are encoded independently, so duplicate rows
    produce identical results.
    """
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_path)
    encode_udf = text_udf(
        lambda texts: to_lists(*get_codec().encode(texts)),
        "array<int>",
        ENCODING_CHUNK_BYTES,
    )
    return docs.withColumn("token_ids", encode_udf(sanitize_text(text_col)))


def decode(
    encoded_df: DataFrame, tokenizer_path: str | None = None, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column. Null arrays count as empty; null and unknown ids are skipped."""
    get_codec = _broadcast_codec(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = bounded_slices(np.diff(from_lists(id_lists)[1]), _IDS_PER_BATCH) or [
            slice(0, 0)
        ]
        return pa.concat_arrays(
            [get_codec().decode(*from_lists(id_lists[chunk])) for chunk in chunks]
        )

    return encoded_df.withColumn(
        "decoded",
        make_arrow_udf(decode_batch, "string")(F.array_compact(quoted_col(ids_col))),
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in a single pass to inspect how a tokenizer transforms a corpus.

    Adds ``token_bytes`` (the ids as little-endian unsigned 32-bit integers) and ``decoded``.
    """
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = get_codec().encode(texts)
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(ids.astype("<u4")),
        ]
        token_bytes = pa.Array.from_buffers(pa.binary(), len(texts), buffers)
        return pa.StructArray.from_arrays(
            [token_bytes, get_codec().decode(ids, offsets)], ["token_bytes", "decoded"]
        )

    result = text_udf(
        round_trip_batch, "token_bytes BINARY, decoded STRING", ENCODING_CHUNK_BYTES
    )(sanitize_text(text_col))
    return docs.withColumns(
        {"token_bytes": result["token_bytes"], "decoded": result["decoded"]}
    )
