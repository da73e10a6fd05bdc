import math
from random import Random

import numpy as np
import pytest

from postlens.llm import window_network as network
from postlens.llm.jobs import pseudo_likelihoods
from postlens.llm.masked_lm import fit_masked_model, score_documents
from tests.llm.support import documents, random_text
from tests.support.rows import read_rows, collect_sorted_rows


def generate_sentences(seed: int, count: int) -> str:
    """Generate sentences whose middle word is predictable only from both of its neighbours."""
    rng = Random(seed)
    pairs = [rng.choices("abc", k=2) for _ in range(count)]
    return " ".join(
        f"left{x} {x}{y} right{y} {random_text(rng.random(), 1)}" for x, y in pairs
    )


@pytest.fixture(scope="module")
def weights():
    initial = network.init_weights(np.arange(network.VOCAB_SIZE), seed=0)
    return initial + np.random.default_rng(0).normal(0, 0.2, initial.shape).astype(
        np.float32
    )


@pytest.fixture(scope="module")
def model(spark):
    corpus = documents(
        spark, [(n, generate_sentences(n, 100)) for n in range(150)] + [(None, None)]
    )
    return fit_masked_model(corpus, rounds=3, batch_size=100)


def test_probabilities_sum_to_one(weights):
    contexts = np.tile([5, 6, 700, 0], (network.VOCAB_SIZE, 1))
    targets = np.arange(network.VOCAB_SIZE)
    total = np.exp(network.log_probabilities(weights, contexts, targets)).sum()
    assert total == pytest.approx(1, abs=1e-4)


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(1)
    contexts = rng.integers(0, 9, (20, 4))
    targets = np.sort(rng.integers(0, 150, 20))
    gradient = network.ForwardPass(weights, contexts, targets).gradient()
    for indices in np.array_split(np.flatnonzero(gradient), 60):
        step = np.zeros_like(weights)
        step[indices] = 1e-3 * np.sign(gradient[indices])
        log_probs_minus = network.log_probabilities(weights - step, contexts, targets)
        log_probs_plus = network.log_probabilities(weights + step, contexts, targets)
        assert (log_probs_minus - log_probs_plus).sum() / 2 == pytest.approx(
            gradient @ step, rel=0.03
        )


def test_context_windows_exclude_target_and_pad_at_document_boundaries():
    windows = network.context_windows(
        np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]), np.arange(4)
    )
    assert windows.tolist() == [[0, 0, 2, 3], [0, 1, 3, 0], [1, 2, 0, 0], [0, 0, 0, 0]]


def test_corrupting_left_or_right_context_increases_held_out_perplexity(spark, model):
    text = generate_sentences(999, 200)
    texts = [text, text.replace("lefta", "leftb"), text.replace("righta", "rightb")]
    texts += [" ".join(Random(0).sample(text.split(), 800)), text.upper()]
    scored = collect_sorted_rows(
        score_documents(documents(spark, enumerate(texts)), model)
    )
    clean, corrupted_left, corrupted_right, shuffled, out_of_vocab = (
        row[3] for row in scored
    )
    assert 1.5 * clean < min(corrupted_left, corrupted_right)
    assert max(corrupted_left, corrupted_right) < shuffled < out_of_vocab


def test_log_likelihood_sums_over_all_words(spark, model):
    vocabulary = model.vocabulary.to_pylist()
    words = [b"lefta", b"ab", "né".encode()]
    tokens = [257 + vocabulary.index(w) if w in vocabulary else 1 + w[0] for w in words]
    padded = [0, 0, *tokens, 0, 0]
    contexts = np.array([padded[n : n + 2] + padded[n + 3 : n + 5] for n in range(3)])
    expected = network.log_probabilities(
        model.weights, contexts, np.array(tokens)
    ).sum()
    expected += sum(
        model.spelling[bigram] for bigram in zip(words[2], words[2][1:] + b" ")
    )
    actual = collect_sorted_rows(
        score_documents(documents(spark, [(1, "lefta\tab né\n")]), model)
    )
    assert actual == [
        pytest.approx((1, 3, expected, math.exp(-expected / 3)), rel=1e-5)
    ]


def test_lexicon_words_are_scored_by_identity_and_context(spark):
    # Synthetic words with the same first byte and byte bigrams; the last is unseen in training.
    first = "xabacada"
    second = "xacabada"
    unseen = "xadabaca"
    frequent_words = " ".join(f"word{n}" for n in range(3_000))
    texts = 41 * [f"one two {frequent_words}"] + 40 * [f"one {first}", f"two {second}"]
    model = fit_masked_model(
        documents(spark, enumerate(texts)), rounds=2, batch_size=100
    )

    eval_texts = [
        f"one {first}",
        f"two {second}",
        f"two {first}",
        f"one {second}",
        f"one {unseen}",
    ]
    scored = collect_sorted_rows(
        score_documents(documents(spark, enumerate(eval_texts)), model)
    )
    scores = [row[2] for row in scored]
    assert scores[0] + scores[1] > scores[2] + scores[3] + 0.1
    assert scores[0] > scores[4] + 1
    assert len(model.vocabulary) + len(model.lexicon) == 3_004


def test_handles_edge_case_rows(spark, model):
    long_text = generate_sentences(5, 40_000)
    rows = [
        (1, None),
        (2, " \n"),
        (None, "x" * 600_000),
        (3, long_text),
        (3, long_text),
    ]
    single_word, *blank_rows, first, second = collect_sorted_rows(
        score_documents(documents(spark, rows), model)
    )
    assert blank_rows == [(1, 0, 0.0, None), (2, 0, 0.0, None)]
    assert (
        single_word[1] == 1
        and math.isfinite(single_word[2])
        and math.isfinite(single_word[3])
    )
    assert first[1] == 160_000 and first == pytest.approx(second)

    empty_df = documents(spark, [])
    untrained_model = fit_masked_model(empty_df)
    assert score_documents(empty_df, untrained_model).isEmpty()
    assert (
        score_documents(documents(spark, [(1, "a")]), untrained_model)
        .first()
        .log_likelihood
        < 0
    )


def test_symbol_heavy_sample_documents_have_high_perplexity(spark, sample_dir):
    perplexity = dict(
        collect_sorted_rows(
            pseudo_likelihoods(spark, sample_dir), "doc_id", "perplexity"
        )
    )
    rows = read_rows(sample_dir, "documents")
    symbol_heavy_scores = [
        perplexity[row["doc_id"]] for row in rows if row["text"].count("%%%") > 5
    ]
    assert min(symbol_heavy_scores) > np.quantile(list(perplexity.values()), 0.75)
