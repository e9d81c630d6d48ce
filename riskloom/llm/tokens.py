"""Encode batches of texts as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.support.batches import (
    from_binary,
    segment_sums,
    segment_offsets,
    to_binary,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_ID_LIST_TYPE = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 1 << 25
_FRAGMENTS_PER_CALL = 256

# UTF-8 bytes that can start a whitespace character.
_BLANK_BYTES = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_LETTER_BYTES = np.array([bytes([value]).isalpha() for value in range(256)])


class TextEncoder:
    """Batch encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges across the start of a word, or between a letter and a
    following full stop or comma. Texts are split at those boundaries, and each task caches the ids
    of distinct fragments. Other tokenizers receive the full texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._by_fragment = _never_merges_fragments(json.loads(definition))
        self._forget()

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> TextEncoder:
        """Load a tokenizer from ``folder`` (default ``$TOKENIZER_DIR``) to be shipped to tasks."""
        return cls(
            Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_text(
                encoding="utf-8"
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text, treating NULL as empty."""
        texts = texts.fill_null("")
        if self._by_fragment:
            fragments, fragment_counts = _split_fragments(texts)
            encoded = fragments.dictionary_encode()
            id_lists = self._recall(encoded.dictionary).take(encoded.indices)
        else:
            id_lists = self._tokenise(texts)
            fragment_counts = np.ones(len(texts), np.int64)
        lengths = id_lists.value_lengths().to_numpy().astype(np.int64)
        return id_lists.flatten().to_numpy(), segment_sums(lengths, fragment_counts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core; the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def _tokenise(self, texts: pa.Array) -> pa.Array:
        id_arrays = [pa.array([], _ID_LIST_TYPE)]
        for batch in batched(
            texts.cast(pa.string()).to_numpy(zero_copy_only=False), 16
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_arrays)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, by id. Byte-level tokens use one character per byte."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)

    def _tokenise_fragments(self, fragments: pa.Array) -> pa.Array:
        """Tokenise fragments, concatenating those that start a word to reduce per-call overhead."""
        data, sizes = from_binary(fragments, np.uint8)
        bounds = np.append(segment_offsets(sizes), len(data))
        split_mask = ~_find_word_starts(data)[bounds] | np.append(sizes < 2, True)
        split_mask[::_FRAGMENTS_PER_CALL] = True
        ids = self._tokenise(to_binary(data, np.diff(bounds[split_mask]))).flatten()
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        offsets = np.searchsorted(token_ends, bounds, "right").astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids)

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of distinct fragments, tokenising only cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        fragment_indices = pc.index_in(self._known, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices.drop_null().to_numpy()] = np.flatnonzero(
            fragment_indices.is_valid()
        )
        misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._tokenise_fragments(misses)]
        )
        return self._known_ids.take(cache_indices)

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.binary()), pa.array(
            [], _ID_LIST_TYPE
        )


def _never_merges_fragments(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(byte in definition["model"]["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            definition.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            set(token["content"]) & set(" .,")
            or any(token.get(option) for option in ("lstrip", "rstrip", "single_word"))
            or not token["content"].startswith("<")
            for token in definition.get("added_tokens", ())
        )
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking the spaces that start a word."""
    is_word_start = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    next_bytes = data[space_offsets + 1]
    # Special tokens start with "<"; a space before one is grouped with the preceding spaces.
    is_word_start[
        space_offsets[~_BLANK_BYTES[next_bytes] & (next_bytes != ord("<"))]
    ] = True
    return is_word_start


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened fragments of all texts and the fragment count per text."""
    data, sizes = from_binary(texts, np.uint8)
    split_mask = _find_word_starts(data)
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    split_mask[before_punctuation[_LETTER_BYTES[data[before_punctuation]]] + 1] = True
    bounds = np.append(segment_offsets(sizes), len(data))
    split_mask[bounds] = True
    split_offsets = np.flatnonzero(split_mask)
    return to_binary(data, np.diff(split_offsets)), np.diff(
        np.searchsorted(split_offsets, bounds)
    )
