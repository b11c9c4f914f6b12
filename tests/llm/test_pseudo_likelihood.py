"""Tests for the masked language model's gradient, bidirectional context and scores, using synthetic sentences."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from commensa.llm.pseudo_likelihood import hash_tokens, train_masked_model
from commensa.llm.window_network import PADDING, WindowNetwork
from tests.llm.support import make_documents, generate_text
from tests.support.compare import assert_same_rows, to_tuples


def generate_sentences(seed, n):
    rng = random.Random(seed)
    slots = [
        ["the", "a"],
        ["cat", "dog", "owl"],
        ["sees", "hears"],
        ["one", "no"],
        ["tree.", "lake.", "hill."],
    ]
    return " ".join(rng.choice(words) for _ in range(n) for words in slots)


def test_gradient_matches_finite_differences():
    network = WindowNetwork(n_symbols=6, n_embedding=3, n_hidden=5, n_key=3)
    layers = network.layers(
        np.random.default_rng(0).normal(0, 0.5, network.initial_state().shape)
    )
    symbols = np.array(
        [PADDING, PADDING, 1, 5, 2, PADDING, PADDING, 3, 3, 4, PADDING, PADDING]
    )
    stream = np.stack([symbols, symbols // 2], axis=1)

    def compute_perturbed_loss(weights, index, delta):
        weights[index] += delta
        loss = -network.log_lifts(
            layers,
            stream,
            network.keys(layers, stream[symbols != PADDING]).mean(axis=0),
        ).sum()
        weights[index] -= delta
        return loss

    for weights, analytic_grad in zip(
        layers, network.gradient(layers, stream, symbols[2:-2] != PADDING)[1]
    ):
        loss_diffs = [
            compute_perturbed_loss(weights, index, 1e-5)
            - compute_perturbed_loss(weights, index, -1e-5)
            for index in np.ndindex(weights.shape)
        ]
        assert analytic_grad.ravel() == pytest.approx(
            np.array(loss_diffs) / 2e-5, abs=1e-5
        )


def test_prediction_uses_bidirectional_context_and_ignores_masked_token():
    network = WindowNetwork(n_symbols=3)
    layers = network.layers(network.initial_state())
    stream = np.ones((11, 1), int)
    mean_key = np.ones(network.n_key)
    layers.symbols[2, network.n_embedding :] = layers.symbols[1, network.n_embedding :]
    centre_scores = [
        network.log_lifts(layers, stream + delta[:, None], mean_key)[3]
        for delta in np.eye(11, dtype=int)
    ]
    assert [
        position
        for position, score in enumerate(centre_scores)
        if not math.isclose(score, centre_scores[0])
    ] == [3, 4, 6, 7]


def test_scores_match_per_token_full_softmax(spark):
    texts = [
        f"{generate_sentences(seed, 3)} {generate_text(seed, 20)}" for seed in range(12)
    ]
    model = train_masked_model(make_documents(spark, texts), n_own=10, n_common=20)
    counts = Counter(" ".join(texts).split())
    embedding_dim = model.network.n_embedding
    hashes, (symbol_vectors, hidden_weights, query_weights) = (
        hash_tokens(pa.array(list(counts)))[0],
        model.layers,
    )
    word_vectors = dict(
        zip(
            counts,
            symbol_vectors[
                model.lexicon.symbols_of(hashes, model.lexicon.ranks(hashes))
            ].sum(axis=1),
        )
    )

    def predict_probabilities(context):
        embedded = np.concatenate(
            [
                word_vectors.get(word, 2 * symbol_vectors[PADDING])[:embedding_dim]
                for word in context
            ]
        )
        query = (
            query_weights
            @ np.append(np.maximum(hidden_weights @ np.append(embedded, 1), 0), 1)
        ) ** 2 + 0.003
        weights = {
            word: (counts[word] + 0.5) * query @ (vector[embedding_dim:] ** 2 + 0.003)
            for word, vector in word_vectors.items()
        }
        total = sum(weights.values()) + 0.5 * query.sum()
        return {word: weight / total for word, weight in weights.items()}

    def compute_log_likelihood(words):
        padded = [None, None, *words, None, None]
        return sum(
            math.log(
                predict_probabilities(padded[i : i + 2] + padded[i + 3 : i + 5])[word]
            )
            for i, word in enumerate(words)
        )

    actual = [
        row[2] for row in sorted(to_tuples(model.score(make_documents(spark, texts))))
    ]
    assert actual == pytest.approx(
        [compute_log_likelihood(text.split()) for text in texts], rel=1e-5
    )
    probs_a = predict_probabilities(["the", "cat", "one", "tree."])
    probs_b = predict_probabilities(["sees", "no", "a", "dog"])
    assert not any(math.isclose(probs_a[word], probs_b[word]) for word in counts)


def test_model_is_independent_of_partitioning(spark):
    docs_df = make_documents(
        spark,
        [
            f"{generate_sentences(seed, 20)} {generate_text(seed, 30)}"
            for seed in range(300)
        ],
    )

    baseline, *other_models = (
        train_masked_model(docs_df.repartition(n), shard_bytes=20_000)
        for n in (1, 4, 128)
    )

    for model in other_models:
        assert all(map(np.array_equal, baseline.layers, model.layers))
        assert model.mean_key == pytest.approx(baseline.mean_key)


def test_unseen_fluent_text_has_lower_perplexity_than_shuffled_and_out_of_vocabulary_text(
    spark,
):
    model = train_masked_model(
        make_documents(
            spark, [generate_sentences(seed, 100) for seed in range(400)]
        ).repartition(2)
    )
    fluent = generate_sentences("unseen", 40)
    shuffled = " ".join(random.Random(0).sample(fluent.split(), 200))

    rows = to_tuples(
        model.score(
            make_documents(spark, [fluent, shuffled, generate_text(0, 200), "", None])
        ).orderBy("doc_id")
    )

    assert rows[0][3] < 3 and 20 < rows[1][3] < rows[2][3]
    assert rows[0][1:] == (200, pytest.approx(-200 * math.log(rows[0][3])), rows[0][3])
    assert [row[1:] for row in rows[3:]] == [(0, 0.0, None)] * 2


def test_joined_and_in_memory_counts_give_same_scores_and_probabilities_sum_to_one(
    spark,
):
    texts = [generate_text(seed, 300) for seed in range(30)]
    docs_df = make_documents(spark, texts)
    vocabulary = sorted({word for text in texts for word in text.split()})
    assert len(vocabulary) > 3000

    models = (train_masked_model(docs_df, n_own=1024, n_common=n) for n in (1, 10**5))
    joined_df, in_memory_df = (
        model.score(make_documents(spark, vocabulary)) for model in models
    )

    assert_same_rows(joined_df, in_memory_df)
    assert (
        0.98
        < sum(
            math.exp(value)
            for (value,) in to_tuples(joined_df.select("log_likelihood"))
        )
        <= 1
    )
