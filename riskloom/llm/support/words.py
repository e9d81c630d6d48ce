"""Vectorised word splitting and hashing for text batches. ASCII whitespace delimits words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.support.batches import segment_sums


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch, flattened and dictionary-encoded as indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.distinct)[self.codes]

    def owners(self) -> np.ndarray:
        """Return the source row index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split each text into words, treating NULL as empty."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    counts = segment_sums(non_empty.astype(np.int64), tokens.value_lengths().to_numpy())
    return TokenizedBatch(encoded.dictionary, codes[non_empty], counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix a value into each 64-bit hash using the SplitMix64 finaliser."""
    state = state + values + np.uint64(0x9E3779B97F4A7C15)
    state ^= state >> np.uint64(30)
    state *= np.uint64(0xBF58476D1CE4E5B9)
    state ^= state >> np.uint64(27)
    state *= np.uint64(0x94D049BB133111EB)
    state ^= state >> np.uint64(31)
    return state
