"""Language identification with a string kernel and kernel ridge regression.

The kernel counts the character n-grams, up to a maximum length, that two texts share, normalized
so that self-similarity is 1 (Ionescu, Popescu and Cahill, 2016). N-grams are hashed into a fixed
number of features. The Nystrom approximation restricts the model to a few landmark texts, so
fitting needs only sums over the training rows and scoring a batch of texts takes two matrix
multiplications.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, map_from_arrays, row_number

from riskloom.errors import InputError
from riskloom.llm.support.batches import (
    VECTOR_CHUNK_SCHEMA,
    sum_vectors,
    text_slices,
    chunk_vector,
)
from riskloom.llm.support.rows import deterministic_uniform
from riskloom.runtime import stage

UNDETERMINED = "und"
# A label column with more distinct values than this cannot be a language column.
MAX_LANGUAGES = 8_192

_LETTER = r"\p{L}"
_MATRIX_ROWS = 256
_SLICE_BYTES = 1 << 19
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SpectrumKernel:
    """Blended-spectrum presence kernel over lowercase n-grams of up to ``longest`` characters."""

    longest: int = 4
    hash_bits: int = 15

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a row of n-gram presence flags per space-padded text, treating NULL as empty."""
        padded_texts = [f" {text or ''} " for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le"), np.uint32
        )
        lengths = np.fromiter(map(len, padded_texts), np.int64, len(padded_texts))
        end_offsets = np.cumsum(lengths)
        row_offsets = np.repeat(np.arange(len(padded_texts)) << self.hash_bits, lengths)
        # The last element is a sentinel slot for n-grams that cross a text boundary.
        flags = np.zeros((len(padded_texts) << self.hash_bits) + 1, bool)
        hashes = np.ones(len(code_points), np.uint32)
        for shift in range(min(self.longest, len(code_points))):
            hashes = (
                hashes[: len(code_points) - shift] + code_points[shift:]
            ) * _HASH_FACTOR
            flat_indices = row_offsets[: len(hashes)] + (
                hashes >> np.uint32(32 - self.hash_bits)
            )
            overruns = (end_offsets[:, None] - np.arange(1, shift + 1)).ravel()
            flat_indices[overruns[(overruns >= 0) & (overruns < len(flat_indices))]] = (
                -1
            )
            flags[flat_indices] = True
            hashes ^= hashes >> np.uint32(15)
        return flags[:-1].reshape(len(padded_texts), 1 << self.hash_bits)


@dataclass(frozen=True)
class Landmarks:
    """Bit-packed n-gram presence flags of the landmark texts."""

    kernel: SpectrumKernel
    bits: np.ndarray

    @cached_property
    def _columns(self) -> np.ndarray:
        flags = np.unpackbits(self.bits, axis=1).astype(np.float32)
        return np.ascontiguousarray(
            (flags / np.linalg.norm(flags, axis=1, keepdims=True)).T
        )

    def similarities(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel between each text and each landmark."""
        blocks = []
        for start in range(0, len(texts), _MATRIX_ROWS):
            flags = self.kernel.presence(texts[start : start + _MATRIX_ROWS])
            ngram_counts = np.array([np.count_nonzero(row) for row in flags])
            blocks.append(
                flags.astype(np.float32)
                @ self._columns
                / np.sqrt(ngram_counts)[:, None]
            )
        return np.concatenate(blocks)

    def whitening(self) -> np.ndarray:
        """Return the Nystrom feature map: the inverse square root of the landmark kernel matrix."""
        flags = np.unpackbits(self.bits, axis=1).astype(np.float32)
        gram = (flags @ flags.T).astype(np.float64)
        eigenvalues, eigenvectors = np.linalg.eigh(
            gram / np.sqrt(np.outer(*[np.diag(gram)] * 2))
        )
        above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


@dataclass(frozen=True)
class LanguageModel:
    """One ridge regression per language, with landmark similarities as features."""

    languages: tuple[str, ...]
    landmarks: Landmarks
    weights: np.ndarray

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, lang_pred and a score in [0, 1] per row of ``documents`` (doc_id, text).

        Predictions use only the full text. The score is the highest per-language regression
        output, with ties broken by language sort order. Text that is NULL or has no letters gets
        ``und`` with score 0, as does all text if the model has no languages. Duplicate rows and
        rows with a NULL doc_id are scored normally.
        """
        return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
            self._predict, "doc_id long, lang_pred string, score double"
        )

    def _predict(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([UNDETERMINED, *self.languages])
        for batch in text_slices(batches, _SLICE_BYTES):
            label_indices = np.zeros(len(batch), np.int64)
            scores = np.zeros(len(batch))
            has_letter = pc.match_substring_regex(batch["text"], _LETTER).fill_null(
                False
            )
            if self.languages and len(row_indices := np.flatnonzero(has_letter)):
                class_scores = (
                    self.landmarks.similarities(batch["text"].take(row_indices))
                    @ self.weights
                )
                label_indices[row_indices] = class_scores.argmax(axis=1) + 1
                scores[row_indices] = class_scores.max(axis=1).clip(0, 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(label_indices),
                    "score": scores,
                }
            )


def fit_language_model(
    documents: DataFrame,
    *,
    kernel: SpectrumKernel = SpectrumKernel(),
    landmarks: int = 128,
    rows_per_language: int = 5_000,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a one-vs-rest language classifier on labelled ``documents`` (text, lang).

    Full texts are sampled by hash, up to roughly ``rows_per_language`` per language. About
    ``landmarks`` of them, split evenly across languages, become landmarks. Rows with no label or
    no letters are ignored, and duplicates are removed. Empty input returns a model with no
    languages.
    """
    labelled_df = documents.select("text", "lang").filter("lang IS NOT NULL")
    language_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(language_counts) > MAX_LANGUAGES:
        raise InputError(
            f"lang has over {MAX_LANGUAGES} values, so they are not languages."
        )
    sample_rates = map_from_arrays(
        lit(list(language_counts)).cast("array<string>"),
        lit([rows_per_language / count for count in language_counts.values()]).cast(
            "array<double>"
        ),
    )
    sampled_df = labelled_df.filter(
        (deterministic_uniform("text") < sample_rates[col("lang")])
        & col("text").rlike(_LETTER)
    )
    train_df = stage(sampled_df.distinct())

    rank = row_number().over(
        Window.partitionBy("lang").orderBy(deterministic_uniform("text"))
    )
    landmark_rows = (
        train_df.withColumn("rank", rank)
        .filter(col("rank") <= math.ceil(landmarks / max(len(language_counts), 1)))
        .mapInArrow(partial(_encode_landmarks, kernel), "lang string, bits binary")
        .collect()
    )
    languages = tuple(sorted({row.lang for row in landmark_rows}))
    packed_bits = np.frombuffer(
        b"".join(row.bits for row in sorted(landmark_rows)), np.uint8
    )
    landmark_set = Landmarks(
        kernel, packed_bits.reshape(len(landmark_rows), 1 << kernel.hash_bits - 3)
    )
    if not landmark_rows:
        return LanguageModel(languages, landmark_set, np.empty((0, 0)))

    sums = sum_vectors(
        train_df.mapInArrow(
            partial(_accumulate_normal_equations, landmark_set, languages),
            VECTOR_CHUNK_SCHEMA,
        )
    )
    gram, targets = np.hsplit(
        sums.reshape(len(landmark_rows), -1), [len(landmark_rows)]
    )
    whitening = landmark_set.whitening()
    normal_matrix = whitening.T @ gram @ whitening + ridge * np.eye(whitening.shape[1])
    weights = whitening @ np.linalg.solve(normal_matrix, whitening.T @ targets)
    return LanguageModel(languages, landmark_set, weights)


def _encode_landmarks(
    kernel: SpectrumKernel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, _SLICE_BYTES):
        bits = [
            row.tobytes() for row in np.packbits(kernel.presence(batch["text"]), axis=1)
        ]
        yield pa.record_batch({"lang": batch["lang"], "bits": bits})


def _accumulate_normal_equations(
    landmarks: Landmarks, languages: tuple[str, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's ``X.T @ X`` and ``X.T @ Y`` for similarities X and one-hot labels Y."""
    sums = np.zeros((len(landmarks.bits), len(landmarks.bits) + len(languages)))
    for batch in text_slices(batches, _SLICE_BYTES):
        similarities = landmarks.similarities(batch["text"])
        label_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        targets = label_indices[:, None] == np.arange(len(languages))
        sums += similarities.T @ np.hstack([similarities, targets])
    yield chunk_vector(sums.ravel())
