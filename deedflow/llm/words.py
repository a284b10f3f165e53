"""Word splitting, dictionary encoding and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from deedflow.llm.arrays import filter_offsets, to_lists


class Words(NamedTuple):
    """The flattened words of a batch of texts, with the offsets that delimit each text."""

    flat: pa.Array
    offsets: np.ndarray

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the dictionary and each word's index into it."""
        encoded = self.flat.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array) -> Words:
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    # Leading or trailing whitespace produces an empty string.
    non_empty = pc.binary_length(words).to_numpy() > 0
    return Words(
        words if non_empty.all() else words.filter(non_empty),
        filter_offsets(non_empty, word_lists.offsets.to_numpy()),
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the words in each offset range into a space-separated string."""
    return pc.binary_join(to_lists(words, offsets), pa.scalar(" ", words.type))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each text that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(texts)), np.uint64, len(texts)
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text."""
    return texts.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)
