"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

Tokens are words, identified by a 64-bit hash. A table stores the count of every word in the corpus.
The most frequent words each get a dedicated network unit, and the rest share units by suffix. A
token's probability is that of its unit given the left and right context, multiplied by the word's
share of the unit's count. A document's score is the sum of its token log-probabilities.

The network is trained on every token of every distinct text. Tasks train replicas on equally sized
shards, and Spark averages their parameters several times per epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    rint,
    try_divide,
    xxhash64,
)

from riskloom.llm.support.batches import (
    VECTOR_CHUNK_SCHEMA,
    from_binary,
    segment_sums,
    sum_vectors,
    text_slices,
    to_binary,
    chunk_vector,
)
from riskloom.llm.support.words import (
    TokenizedBatch,
    hash_strings,
    combine_hashes,
    split_words,
)
from riskloom.llm.window_network import WindowNetwork
from riskloom.runtime import broadcast_if_small, stage

_SUFFIX_BYTES = 3
_SCORE_BATCH_SIZE = 1 << 13
_COUNT_BUFFER_SIZE = 1 << 20
# Logs are summed in Spark as integer multiples of this step so the sum is order-independent.
_LOG_STEP = 2.0**-26
_PARTIAL_SCORE_SCHEMA = "doc_id long, n_tokens long, log_likelihood double, rare array<struct<word:long,repeats:long>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the masked model.

    Each epoch masks every token of every text once and averages the replicas ``merges`` times.
    Smoothing assumes that unseen words outnumber seen words by ``unseen_words``. Counts of words
    with a relative frequency above ``1 / held_words`` are cached in each task, and all other counts
    are joined. That threshold affects performance but not scores.
    """

    epochs: int = 1
    merges: int = 3
    shard_tokens: int = 4_000_000
    batch_tokens: int = 2_048
    learning_rate: float = 0.1
    unseen_words: int = 1 << 22
    held_words: int = 1 << 22
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Task-local word lookups. ``leaders`` (top words) and ``held`` (cached) are sorted hashes."""

    leaders: np.ndarray
    leader_units: np.ndarray
    held: np.ndarray
    held_uses: np.ndarray
    unit_counts: np.ndarray
    endings: int
    unseen_uses: float

    @property
    def first_ending(self) -> int:
        """Index of the first shared suffix unit."""
        return len(self.unit_counts) - self.endings

    def units(self, words: TokenizedBatch, hashes: np.ndarray) -> np.ndarray:
        """Return the unit index of each distinct word."""
        units = (self.first_ending + _get_suffix_classes(words, self.endings)).astype(
            np.uint16
        )
        is_top_word, indices = _lookup_hashes(self.leaders, hashes)
        units[is_top_word] = self.leader_units[indices]
        return units

    def log_shares(
        self, hashes: np.ndarray, units: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log P(word | unit) and a mask of rare words provisionally treated as unseen."""
        is_cached, indices = _lookup_hashes(self.held, hashes)
        word_counts = np.full(len(hashes), self.unseen_uses)
        shares_unit = units >= self.first_ending
        word_counts[is_cached] = self.held_uses[indices]
        return (
            np.where(shares_unit, np.log(word_counts / self.unit_counts[units]), 0),
            shares_unit & ~is_cached,
        )


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, its vocabulary, and the stored ``counts`` (word, uses) of all words."""

    network: WindowNetwork
    parameters: np.ndarray
    vocabulary: Vocabulary
    counts: DataFrame

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full text of each row of ``documents`` (doc_id, text) without shuffling text.

        Returns doc_id, n_tokens, log_likelihood (sum of natural logs) and pseudo_perplexity. NULL,
        empty or blank text has no tokens, log-likelihood 0 and NULL perplexity. Out-of-vocabulary
        words get a small positive probability. Identical texts get identical scores. Duplicate
        rows and rows with a NULL doc_id are scored normally.
        """
        score_texts = partial(
            _score_batches, self.network, self.parameters, self.vocabulary
        )
        partial_scores_df = stage(
            documents.select(col("doc_id").cast("long"), "text")
            .mapInArrow(score_texts, _PARTIAL_SCORE_SCHEMA)
            .withColumn("row", monotonically_increasing_id())
        )
        # Rare words were scored as unseen. Correct those in the table by log(count / unseen count).
        correction = rint(
            log(col("uses") / self.vocabulary.unseen_uses) / _LOG_STEP
        ).cast("long")
        corrections_df = stage(
            partial_scores_df.select("row", inline("rare"))
            .join(self.counts, "word")
            .groupBy("row")
            .agg((F.sum(col("repeats") * correction) * _LOG_STEP).alias("gain"))
        )
        log_likelihood = col("log_likelihood") + coalesce("gain", lit(0.0))
        scores_df = partial_scores_df.join(
            broadcast_if_small(corrections_df), "row", "left"
        ).select("doc_id", "n_tokens", log_likelihood.alias("log_likelihood"))
        mean_log_likelihood = try_divide("log_likelihood", "n_tokens")
        return scores_df.withColumn("pseudo_perplexity", exp(-mean_log_likelihood))


def fit_masked_model(
    documents: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    training: TrainingConfig = TrainingConfig(),
) -> MaskedModel:
    """Count the words of all ``documents`` (text) and train the network on their distinct texts.

    Sharding and masking are hash-based, so the model does not depend on input partitioning. Empty
    input returns a model that assigns equal probability to all words.
    """
    texts_df = documents.select("text")
    n_suffix_classes = network.units // 4
    counts_df = stage(
        texts_df.mapInArrow(
            partial(_count_words, n_suffix_classes), "word long, ending int, uses long"
        )
        .groupBy("word", "ending")
        .agg(F.sum("uses").alias("uses"))
    )
    vocabulary = _build_vocabulary(
        counts_df, network.units - n_suffix_classes, n_suffix_classes, training
    )
    encoded_df = stage(
        texts_df.mapInArrow(
            partial(_encode_batches, vocabulary), "units binary, n_tokens long"
        )
        .distinct()
        .withColumn("hash", xxhash64("units"))
    )
    n_tokens = encoded_df.agg(F.sum("n_tokens")).first()[0] or 0
    n_shards = math.ceil(n_tokens / training.merges / training.shard_tokens)

    parameters = network.initial_parameters(vocabulary.unit_counts, training.seed)
    for round_index in range(training.epochs * training.merges if n_tokens else 0):
        shard_id = pmod(xxhash64("hash", lit(round_index)), lit(n_shards)).cast("int")
        replicas_df = (
            encoded_df.filter(
                pmod("hash", lit(training.merges)) == round_index % training.merges
            )
            .repartitionById(n_shards, shard_id)
            .sortWithinPartitions("hash")
            .mapInArrow(
                partial(_train_replica, network, training, parameters, round_index),
                VECTOR_CHUNK_SCHEMA,
            )
        )
        if len(sums := sum_vectors(replicas_df)):
            parameters = (sums[:-1] / sums[-1]).astype(np.float32)
    return MaskedModel(
        network, parameters, vocabulary, counts_df.select("word", "uses")
    )


def _hash_words(words: TokenizedBatch) -> np.ndarray:
    """Hash each distinct word to a signed 64-bit integer, matching Spark's long type."""
    return hash_strings(words.distinct).view(np.int64)


def _get_suffix_classes(words: TokenizedBatch, endings: int) -> np.ndarray:
    """Hash the trailing bytes of each distinct word into one of ``endings`` suffix classes."""
    data, lengths = from_binary(words.distinct, np.uint8)
    end_offsets = np.cumsum(lengths)
    hashes = np.zeros(len(lengths), np.uint64)
    for offset in range(1, _SUFFIX_BYTES + 1):
        hashes[lengths >= offset] = combine_hashes(
            hashes[lengths >= offset], data[end_offsets[lengths >= offset] - offset]
        )
    return (hashes % endings).astype(np.int32)


def _lookup_hashes(
    sorted_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``hashes`` found in ``sorted_hashes`` and their indices in it."""
    order = np.argsort(hashes)
    indices = np.empty(len(hashes), np.intp)
    indices[order] = np.searchsorted(sorted_hashes, hashes[order])
    found = indices < len(sorted_hashes)
    found[found] = sorted_hashes[indices[found]] == hashes[found]
    return found, indices[found]


def _build_vocabulary(
    counts: DataFrame, n_top_words: int, endings: int, training: TrainingConfig
) -> Vocabulary:
    """Collect the ``n_top_words`` most frequent words, the counts to cache and per-suffix totals.

    Following Good-Turing, each suffix class reserves its singleton count for unseen words.
    """

    def collect_columns(df: DataFrame) -> np.ndarray:
        return np.array(df.collect(), np.int64).reshape(-1, len(df.columns)).T

    ranked_df = counts.select("word", "ending", "uses").orderBy(desc("uses"), "word")
    top_hashes, top_suffixes, top_counts = collect_columns(ranked_df.limit(n_top_words))
    suffix_classes, token_counts, distinct_counts, singleton_counts = collect_columns(
        counts.groupBy("ending").agg(
            F.sum("uses"), count("*"), count_if(col("uses") == 1)
        )
    )
    unit_counts = np.append(np.zeros(n_top_words), np.full(endings, 1 / endings))
    unit_counts[: len(top_hashes)] = top_counts
    unit_counts[n_top_words + suffix_classes] += token_counts + singleton_counts
    unit_counts[n_top_words:] -= np.bincount(top_suffixes, top_counts, endings)
    unseen_pseudocount = float(
        (singleton_counts.sum() + 1) / (distinct_counts.sum() + training.unseen_words)
    )

    common_df = counts.filter(
        col("uses") > int(token_counts.sum()) // training.held_words
    )
    cached_table = common_df.select("word", "uses").toArrow().sort_by("word")
    order = np.argsort(top_hashes)
    cached_hashes, cached_counts = (
        column.to_numpy() for column in cached_table.columns
    )
    return Vocabulary(
        top_hashes[order],
        order,
        cached_hashes,
        cached_counts,
        unit_counts,
        endings,
        unseen_pseudocount,
    )


def _count_words(
    endings: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, aggregating and flushing the buffer whenever it fills."""

    def aggregate_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(partial_counts).group_by(
            ["word", "ending"], use_threads=False
        )
        sums = groups.aggregate([("uses", "sum")]).rename_columns({"uses_sum": "uses"})
        return sums.select(["word", "ending", "uses"]).to_batches()

    buffer = []
    for batch in text_slices(batches):
        words = split_words(batch["text"])
        word_counts = np.bincount(words.codes, minlength=len(words.distinct))
        columns = {
            "word": _hash_words(words),
            "ending": _get_suffix_classes(words, endings),
            "uses": word_counts,
        }
        buffer.append(pa.record_batch(columns).filter(word_counts > 0))
        if sum(map(len, buffer)) >= _COUNT_BUFFER_SIZE:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _encode_batches(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch["text"])
        units = vocabulary.units(words, _hash_words(words))[words.codes]
        yield pa.record_batch(
            {"units": to_binary(units, words.counts), "n_tokens": words.counts}
        )


def _score_batches(
    network: WindowNetwork,
    parameters: np.ndarray,
    vocabulary: Vocabulary,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score each text with its rare words treated as unseen, and list them for later correction."""
    for batch in text_slices(batches):
        words = split_words(batch["text"])
        hashes = _hash_words(words)
        units = vocabulary.units(words, hashes)
        log_shares, is_rare = vocabulary.log_shares(hashes, units)
        stream, positions = network.padded(units[words.codes], words.counts)
        log_probs = log_shares[words.codes]
        for start in range(0, len(positions), _SCORE_BATCH_SIZE):
            batch_slice = slice(start, start + _SCORE_BATCH_SIZE)
            log_probs[batch_slice] += network.log_probabilities(
                parameters, stream, positions[batch_slice]
            )
        rare_word_counts = _count_words_per_text(words, hashes, is_rare)
        yield pa.record_batch(
            [
                batch["doc_id"],
                words.counts,
                segment_sums(log_probs, words.counts),
                rare_word_counts,
            ],
            ["doc_id", "n_tokens", "log_likelihood", "rare"],
        )


def _count_words_per_text(
    words: TokenizedBatch, hashes: np.ndarray, word_mask: np.ndarray
) -> pa.Array:
    """Count each text's occurrences of the distinct words selected by ``word_mask``."""
    token_mask = word_mask[words.codes]
    pair_keys = words.owners()[token_mask] * len(hashes) + words.codes[token_mask]
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    text_indices, codes = np.divmod(pair_keys, len(hashes))
    offsets = np.searchsorted(text_indices, np.arange(len(words.counts) + 1)).astype(
        np.int32
    )
    items = pa.StructArray.from_arrays([hashes[codes], counts], ["word", "repeats"])
    return pa.ListArray.from_arrays(offsets, items)


def _train_replica(
    network: WindowNetwork,
    training: TrainingConfig,
    parameters: np.ndarray,
    number: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run AdaGrad on one shard and yield the parameters weighted by token count, then the count."""
    if not (nonempty_batches := list(filter(len, batches))):
        return
    shard = pa.concat_batches(nonempty_batches)
    stream, positions = network.padded(*from_binary(shard["units"], np.uint16))
    rng = np.random.default_rng([training.seed, number, abs(shard["hash"][0].as_py())])
    mask_positions = rng.permutation(positions)
    parameters = parameters.copy()
    embeddings, softmax = network.split(parameters)
    embedding_accum, softmax_accum = network.split(np.ones_like(parameters))
    for start in range(0, len(mask_positions), training.batch_tokens):
        batch_positions = mask_positions[start : start + training.batch_tokens]
        rows, embedding_grads, softmax_grads = network.sparse_gradient(
            parameters, stream, batch_positions
        )
        # Use a sparse update: most embeddings have no gradient in a batch and would not change.
        active_embeddings = embeddings.take(rows, axis=0)
        active_accum = embedding_accum.take(rows, axis=0)
        _apply_adagrad_step(
            active_embeddings, active_accum, embedding_grads, training.learning_rate
        )
        embeddings[rows], embedding_accum[rows] = active_embeddings, active_accum
        _apply_adagrad_step(
            softmax, softmax_accum, softmax_grads, training.learning_rate
        )
    if len(mask_positions):
        yield chunk_vector(np.append(parameters, 1.0) * len(mask_positions))


def _apply_adagrad_step(
    weights: np.ndarray,
    accumulator: np.ndarray,
    grads: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one AdaGrad step, modifying all three arrays in place."""
    scratch = np.square(grads)
    accumulator += scratch
    grads *= learning_rate
    grads /= np.sqrt(accumulator, out=scratch)
    weights += grads
