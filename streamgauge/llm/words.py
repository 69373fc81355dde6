"""Vectorised tokenisation of text into words on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from streamgauge.llm.arrays import binary_array, byte_view, lengths_to_offsets

HASH_SEED = 42


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order.

    ``starts`` holds each word's byte offset in the concatenated texts. The words of text ``i`` are
    ``values[offsets[i]:offsets[i + 1]]``.
    """

    values: pa.Array
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_offsets = byte_view(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        word_before = np.append(False, in_word)
        word_after = np.append(in_word, False)
        boundary = ~(word_before & word_after)
        boundary[text_offsets] = True
        starts = np.flatnonzero(boundary & word_after)
        ends = np.flatnonzero(boundary & word_before)
        values = binary_array(data[in_word], lengths_to_offsets(ends - starts))
        return cls(values, starts, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def xxh64(values: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each binary value, using Spark's ``xxhash64`` seed."""
    digests = map(
        xxh64_intdigest, values.to_numpy(zero_copy_only=False), repeat(HASH_SEED)
    )
    return np.fromiter(digests, np.uint64, len(values))
