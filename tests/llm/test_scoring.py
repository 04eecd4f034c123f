import math
import random

import numpy as np
import pytest

from tarnwell.llm.scoring import MaskedModel, TrainingConfig
from tarnwell.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    assign_ids,
    split_words,
)

SHAPE = NetworkShape(inputs=7, classes=5, reach=2, embedding=3, hidden=6)


def generate_sentences(rng, num_sentences):
    """Generate words in a synthetic language with fixed word order, agreement and part-of-speech suffixes."""
    words = []
    for _ in range(num_sentences):
        (article, suffix), stems = rng.choice(
            [("el", "on"), ("la", "ia")]
        ), rng.choices(range(700), k=2)
        words += [
            article,
            f"n{stems[0]}{suffix}",
            f"v{stems[1]}et",
            rng.choice(["hoy", "ya"]),
            ".",
        ]
    return words


@pytest.fixture(scope="module")
def corpus(frame):
    rng = random.Random(11)
    return frame(
        assign_ids([" ".join(generate_sentences(rng, 40)) for _ in range(300)]),
        DOCUMENTS_SCHEMA,
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(corpus):
    return MaskedModel.fit(corpus, TrainingConfig(batch=64, merges=2))


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    return WindowNetwork(SHAPE, rng.normal(0, 0.5, len(WindowNetwork(SHAPE).weights)))


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    contexts = rng.integers(0, 7, (20, 4))
    labels = rng.integers(0, 5, 20)

    def compute_loss(delta):
        return (
            -WindowNetwork(SHAPE, network.weights + delta)
            .log_probabilities(contexts, labels)
            .mean()
        )

    expected = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert np.allclose(network.gradient(contexts, labels), expected, atol=1e-6)


def test_probabilities_sum_to_one_and_depend_on_left_and_right_context(network):
    contexts = np.array([[1, 2, 3, 4], [0, 2, 3, 4], [1, 2, 3, 0]]).repeat(5, axis=0)
    probs = np.exp(
        network.log_probabilities(contexts, np.tile(np.arange(5), 3))
    ).reshape(3, 5)
    assert np.allclose(probs.sum(axis=1), 1)
    assert not np.allclose(probs[0], probs[1]) and not np.allclose(probs[0], probs[2])


def test_held_out_perplexity_is_near_optimal_and_far_below_shuffled_text(frame, model):
    rng = random.Random(12)
    words = generate_sentences(rng, 200)
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    fluent, shuffled = sorted(
        model.score(frame(assign_ids(texts), DOCUMENTS_SCHEMA)).collect()
    )
    # Given the context, only two stems (700 choices each) and one word (2 choices) are uncertain per five words.
    optimal_perplexity = math.exp((2 * math.log(700) + math.log(2)) / 5)
    assert optimal_perplexity < fluent.pseudo_perplexity < 1.15 * optimal_perplexity
    assert shuffled.pseudo_perplexity > 20 * optimal_perplexity


def test_counts_all_words_and_join_scores_match_broadcast_scores(corpus, model):
    words = [word for row in corpus.collect() for word in split_words(row.text)]
    assert model.counts.selectExpr("count(*)", "sum(count)").first() == (
        len(set(words)),
        len(words),
    )
    join_scores = collect_by_id(
        MaskedModel.fit(
            corpus, TrainingConfig(batch=64, merges=2, broadcast_words=0)
        ).score(corpus)
    )
    for doc_id, row in collect_by_id(model.score(corpus)).items():
        assert row.log_likelihood == pytest.approx(
            join_scores[doc_id].log_likelihood, rel=1e-6
        )


def test_edge_case_scores_are_independent_of_partitioning(frame, model):
    documents_df = frame(
        assign_ids([*EDGE_CASE_TEXTS, "el n1on " * 300_000]), DOCUMENTS_SCHEMA
    )
    coalesced = collect_by_id(model.score(documents_df.coalesce(1)))
    repartitioned = collect_by_id(model.score(documents_df.repartition(9)))
    for doc_id, text in documents_df.collect():
        row = coalesced[doc_id]
        assert row.n_tokens == len(split_words(text))
        assert row.log_likelihood == pytest.approx(
            repartitioned[doc_id].log_likelihood, rel=1e-5
        )
        assert (
            -math.inf < row.log_likelihood < 0 if row.n_tokens else row[2:] == (0, None)
        )
