"""Tests that the masked language model gives valid probabilities and uses bidirectional context."""

import random
import time
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.likelihood import TrainingConfig, _train_replica, fit_masked_model
from riskloom.llm.window_network import WindowNetwork
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

SMALL_NETWORK = WindowNetwork(hidden=16, groups=8)
SHORT_TRAINING_CONFIG = TrainingConfig(merges=1, unseen_words=2**14)


@pytest.fixture(scope="module")
def parameters():
    initial_params = SMALL_NETWORK.initial_parameters(
        np.arange(1, SMALL_NETWORK.units + 1), seed=0
    )
    return initial_params + np.random.default_rng(0).normal(0, 0.3, len(initial_params))


def test_probabilities_sum_to_one_and_depend_only_on_context_window(parameters):
    def compute_target_prob(units):
        stream, positions = SMALL_NETWORK.padded(
            np.array(units), np.array([len(units)])
        )
        return np.exp(SMALL_NETWORK.log_probabilities(parameters, stream, positions))[3]

    assert sum(
        compute_target_prob([1, 2, 3, target, 4, 5, 6])
        for target in range(SMALL_NETWORK.units)
    ) == pytest.approx(1)
    perturbed_probs = [
        compute_target_prob([7] * pos + [40] + [7] * (6 - pos))
        for pos in (0, 1, 2, 4, 5, 6)
    ]
    is_unchanged = [
        prob == pytest.approx(compute_target_prob([7] * 7)) for prob in perturbed_probs
    ]
    assert is_unchanged == [True, False, False, False, False, True]


def test_gradient_matches_finite_differences(parameters):
    rng = np.random.default_rng(1)
    stream, positions = SMALL_NETWORK.padded(
        rng.integers(64, size=90), np.array([1, 0, 60, 29])
    )
    gradient = SMALL_NETWORK.gradient(parameters, stream, positions)
    for direction in rng.normal(0, 1e-6, (5, len(parameters))):
        log_prob_plus, log_prob_minus = (
            SMALL_NETWORK.log_probabilities(
                parameters + sign * direction, stream, positions
            ).sum()
            for sign in (1, -1)
        )
        assert (log_prob_plus - log_prob_minus) / 2 == pytest.approx(
            gradient @ direction, rel=1e-5
        )


def train_replica(network, config, initial_params, units):
    shard = pa.record_batch({"units": [units.astype(np.uint16).tobytes()], "hash": [0]})
    (result_batch,) = _train_replica(network, config, initial_params, 0, [shard])
    weighted_sums = result_batch["numbers"].flatten().to_numpy()
    return weighted_sums[:-1] / weighted_sums[-1]


@pytest.mark.parametrize(
    "network", [SMALL_NETWORK, WindowNetwork(radius=1, hidden=5, groups=8)]
)
def test_training_matches_dense_adagrad(network):
    units = np.random.default_rng(2).zipf(1.3, 1001) % network.units
    initial_params = network.initial_parameters(
        np.bincount(units, minlength=network.units), seed=0
    )
    stream, positions = network.padded(units, np.array([len(units)]))
    masked_positions = np.random.default_rng([0, 0, 0]).permutation(positions)
    expected = initial_params.copy()
    squared_grad_sum = np.ones_like(initial_params)
    for offset in range(0, len(masked_positions), 100):
        gradient = network.gradient(
            expected, stream, masked_positions[offset : offset + 100]
        )
        squared_grad_sum += gradient**2
        expected += 0.1 * gradient / np.sqrt(squared_grad_sum)
    actual = train_replica(
        network, TrainingConfig(batch_tokens=100), initial_params, units
    )
    np.testing.assert_array_equal(actual, expected)


def test_training_step_time_does_not_scale_with_unused_embeddings():
    def measure_training_time(groups):
        network = WindowNetwork(radius=16, groups=groups)
        initial_params = network.initial_parameters(np.ones(network.units), seed=0)
        start_time = time.thread_time()
        train_replica(
            network, TrainingConfig(batch_tokens=4), initial_params, np.arange(2000) % 4
        )
        return time.thread_time() - start_time

    # Both runs take the same steps on the same four units; one has 240 times as many embeddings.
    assert min(measure_training_time(64) for _ in range(2)) < 5 * measure_training_time(
        4
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    def generate_counting_sequence(seed):
        steps = np.random.default_rng(seed).integers(1, 3, 200)
        return [f"w{number}" for number in np.cumsum(steps) % 40]

    train_df = create_documents_df(
        spark,
        [(seed, " ".join(generate_counting_sequence(seed))) for seed in range(400)],
    )
    config = TrainingConfig(shard_tokens=10_000, batch_tokens=64, unseen_words=2**14)
    model = fit_masked_model(train_df, SMALL_NETWORK, config)
    held_out_words = generate_counting_sequence(1000)
    texts = [
        held_out_words,
        random.Random(0).sample(held_out_words, 200),
        [f"new{n}" for n in range(200)],
    ]
    scores = rows(
        model.score(create_documents_df(spark, enumerate(map(" ".join, texts))))
    )
    ordered_ppl, shuffled_ppl, oov_ppl = (row[-1] for row in scores)
    assert ordered_ppl < 4 and 40 < shuffled_ppl < oov_ppl < np.inf

    repartitioned_model = fit_masked_model(
        train_df.repartition(3), SMALL_NETWORK, config
    )
    np.testing.assert_allclose(
        repartitioned_model.parameters, model.parameters, atol=1e-4
    )


def test_handles_edge_case_rows(spark):
    df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    model = fit_masked_model(df, SMALL_NETWORK, SHORT_TRAINING_CONFIG)
    scores = model.score(df.coalesce(1)).collect()
    assert [row[:2] for row in scores] == [
        (row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS
    ]
    assert [row[2:] for row in scores[:3]] == [(0.0, None)] * 3
    assert all(1 < row.pseudo_perplexity < np.inf for row in scores[3:])
    single_doc_score = (
        model.score(create_documents_df(spark, [EDGE_CASE_ROWS[6]]))
        .first()
        .log_likelihood
    )
    assert [row.log_likelihood for row in scores[6:8]] == pytest.approx(
        [single_doc_score] * 2, rel=1e-6
    )

    empty_model = fit_masked_model(df.limit(0), SMALL_NETWORK, SHORT_TRAINING_CONFIG)
    assert empty_model.score(df.limit(0)).count() == 0
    assert empty_model.score(df.where("doc_id = 905")).first()[-1] == pytest.approx(
        2**14
    )


def test_scores_each_word_by_its_frequency(spark):
    word_counts = 1 + np.arange(30_000) % 3
    words = [f"w{number}ing" for number in range(len(word_counts) + 5_000)]
    train_df = create_documents_df(
        spark, enumerate(f"{word} " * n for word, n in zip(words, word_counts))
    )
    model = fit_masked_model(train_df, SMALL_NETWORK, TrainingConfig(epochs=0))
    scores_pdf = (
        model.score(create_documents_df(spark, enumerate(words)))
        .orderBy("doc_id")
        .toPandas()
    )
    vocab_probs, oov_probs = np.split(
        np.exp(scores_pdf.log_likelihood.to_numpy()), [len(word_counts)]
    )
    np.testing.assert_allclose(
        vocab_probs,
        word_counts / (word_counts.sum() + np.sum(word_counts == 1) + 1),
        rtol=1e-4,
    )
    np.testing.assert_allclose(oov_probs, oov_probs[0], rtol=1e-4)
    assert 0 < oov_probs[0] < vocab_probs.min()


def test_joined_and_in_memory_counts_give_same_scores(spark, no_broadcasts):
    train_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (907, generate_text(1)), (None, generate_text(2))]
    )
    eval_df = train_df.union(
        create_documents_df(spark, [(1, f"{generate_text(3)} never never seen")])
    )
    models = [
        fit_masked_model(
            train_df, SMALL_NETWORK, replace(SHORT_TRAINING_CONFIG, held_words=n)
        )
        for n in (1, 10**9)
    ]
    assert [len(model.vocabulary.held) for model in models] == [
        0,
        models[1].counts.count(),
    ]
    joined_pdf, in_memory_pdf = (
        model.score(eval_df).orderBy("doc_id", "log_likelihood").toPandas()
        for model in models
    )
    assert len(joined_pdf) == eval_df.count()
    np.testing.assert_allclose(joined_pdf, in_memory_pdf, rtol=1e-6)


def test_every_token_is_a_training_target(spark):
    train_df = create_documents_df(
        spark, [(1, " ".join(f"w{number}" for number in range(40)))]
    )
    model = fit_masked_model(train_df, SMALL_NETWORK, TrainingConfig(merges=1))
    # Embeddings are initialised to zero, and each target updates the preceding unit's embedding.
    embeddings = SMALL_NETWORK._layers(model.parameters).embeddings
    preceding_embeddings = embeddings.reshape(
        2 * SMALL_NETWORK.radius, -1, SMALL_NETWORK.hidden
    )[SMALL_NETWORK.radius - 1]
    assert np.count_nonzero(preceding_embeddings.any(axis=1)) == 40


def test_model_trained_on_high_quality_documents_gives_junk_higher_perplexity(
    spark, regular_dir
):
    documents_df = queries.load(spark, regular_dir)
    labels_df = queries.load(spark, regular_dir, "labels")
    high_quality_df = labels_df.where("quality = 1")
    model = fit_masked_model(documents_df.join(high_quality_df, "doc_id", "semi"))
    scores_pdf = (
        model.score(documents_df.join(high_quality_df, "doc_id", "anti"))
        .join(documents_df, "doc_id")
        .toPandas()
    )
    is_junk = scores_pdf.text.str.contains("###")
    assert (
        scores_pdf.pseudo_perplexity[is_junk].median()
        > 2 * scores_pdf.pseudo_perplexity[~is_junk].median()
    )


def test_query_scores_every_word_and_beats_unigram_baseline(spark, regular_dir):
    documents = queries.load(spark, regular_dir).collect()
    word_counts = np.array(
        [*Counter(word for row in documents for word in split_words(row.text)).values()]
    )
    scores_pdf = queries.pseudo_likelihood(spark, regular_dir).toPandas()
    assert (len(scores_pdf), scores_pdf.n_tokens.sum()) == (
        len(documents),
        word_counts.sum(),
    )
    assert scores_pdf.log_likelihood.sum() > word_counts @ np.log(
        word_counts / word_counts.sum()
    )
