"""Test the word-level language model against reference formulas and on held-out synthetic text."""

import math
import random
import subprocess
import sys
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from aftergale.llm.broadcasts import broadcast_model
from aftergale.llm.log_bilinear import NetworkSettings, Network
from aftergale.llm.perplexity import ModelSettings, WordModel
from aftergale.llm.word_counts import SIGNATURES, count_words
from tests.llm.brute_force import words
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    vocabulary,
    with_clashing_columns,
)
from tests.support.compare import assert_rows, rows_of
from tests.support.sessions import LARGE_DATA_SETTINGS, settings

# Small enough to force several training rounds and cover modelled, listed and unlisted words.
SMALL_MODEL_SETTINGS = ModelSettings(
    NetworkSettings(batch_tokens=512),
    modelled_words=40,
    listed_words=90,
    shard_tokens=20_000,
    wave_growth=2,
)
WORDS = vocabulary(3, 30)


def make_markov_text(seed: int, length: int = 200) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    steps = random.Random(seed).choices([1, 7], k=length)
    return " ".join(WORDS[index % len(WORDS)] for index in np.cumsum(steps))


def reference_tokenize(text: str | None) -> list:
    return [*(word.lower() for word in words(text)), None]


@pytest.fixture(scope="module")
def training():
    return [
        *((n, make_markov_text(n)) for n in range(400)),
        *edge_case_documents(),
        (999, "Mixed mIXED É é"),
    ]


@pytest.fixture(scope="module")
def model(table, training):
    return WordModel.fit(
        with_clashing_columns(table(DOCUMENTS_SCHEMA, *training), "word", "count"),
        SMALL_MODEL_SETTINGS,
    )


@pytest.fixture(scope="module")
def network():
    untrained = Network.untrained(
        1 / np.arange(1, 51), NetworkSettings(context=2, classes=6)
    )
    weights = np.random.default_rng(0).normal(size=untrained.weights.shape) / 2
    return replace(untrained, weights=weights.astype(np.float32))


@pytest.mark.parametrize("context", [[], [0], [49, 3], [5, 5, 20]])
def test_next_symbol_probabilities_sum_to_one(network, context):
    sequences = np.array([[*context, symbol] for symbol in range(50)])
    log_probs = network.log_probabilities(
        sequences.ravel(), np.full(50, sequences.shape[1])
    )
    assert np.exp(log_probs.reshape(sequences.shape)[:, -1]).sum() == pytest.approx(
        1, abs=1e-5
    )


@pytest.mark.parametrize("scale", [1, 8], ids=["mild", "factors underflow"])
def test_precomputed_factors_match_direct_softmax(network, scale):
    scaled = replace(network, weights=network.weights * scale)
    symbols = np.random.default_rng(1).integers(50, size=300)
    predictions = scaled._predict(*scaled._padded(symbols, np.array([300])))[2].astype(
        float
    )
    classes = scaled._class_of
    positions = np.arange(300)
    priors = np.bincount(classes, scaled.unigram)
    class_logits = predictions @ scaled._class_vectors.T + np.log(priors)
    symbol_logits = predictions @ scaled.weights[:50].T + np.log(scaled.unigram)
    symbol_logits[classes[symbols, None] != classes] = -np.inf
    expected = sum(
        logits[positions, targets] - np.logaddexp.reduce(logits, axis=1)
        for logits, targets in [
            (class_logits, classes[symbols]),
            (symbol_logits, symbols),
        ]
    )
    actual = scaled.log_probabilities(symbols, np.array([300]))
    assert actual == pytest.approx(expected, abs=2e-5 * scale**3)


def test_broadcast_network_unpickles_without_library_installed(spark, network):
    program = (
        "import pickle, sys; sys.modules['aftergale'] = None;"
        "print(len(pickle.load(open(sys.argv[1], 'rb')).unigram))"
    )
    broadcast = broadcast_model(spark, network)
    assert (
        int(subprocess.check_output([sys.executable, "-c", program, broadcast._path]))
        == 50
    )


def test_context_does_not_cross_document_boundaries(network):
    first = np.array([1, 2, 3])
    second = np.array([40, 7])
    batch_log_probs = network.log_probabilities(
        np.concatenate([first, second]), np.array([3, 2])
    )
    assert batch_log_probs[3:] == pytest.approx(
        network.log_probabilities(second, np.array([2])), abs=1e-4
    )


def test_untrained_network_matches_unigram_model():
    masses = 1 / np.arange(1, 300)
    untrained = Network.untrained(masses, NetworkSettings())
    log_probs = untrained.log_probabilities(np.arange(299), np.array([299]))
    assert log_probs == pytest.approx(np.log(masses / masses.sum()), abs=1e-5)


def test_contrastive_training_recovers_known_probabilities():
    rng = np.random.default_rng(0)
    symbols = np.cumsum(rng.choice(4, 400_000, p=[0.6, 0.25, 0.1, 0.05])) % 4
    architecture = NetworkSettings(context=1, classes=2, learning_rate=0.05)
    untrained = Network.untrained(np.ones(4), architecture)
    trained = untrained.trained(symbols, np.array([len(symbols)]), rng)
    transition_log_probs = trained.log_probabilities(
        np.array([2, 2, 2, 3, 2, 0, 2, 1]), np.full(4, 2)
    )[1::2]
    assert np.exp(transition_log_probs) == pytest.approx(
        [0.6, 0.25, 0.1, 0.05], abs=0.04
    )


@pytest.mark.parametrize(
    "session", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_counts_and_base_scores_match_reference_formula(
    spark, table, training, model, session
):
    counts = Counter(
        token for _, text in training for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = [
        *training[395:],
        *((n, f"MIXED unseen {'x' * 20_000} unseen") for n in range(50)),
    ]
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in reference_tokenize(text)]
        base_score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                len(token_counts) - token_counts.count(0),
                base_score,
            )
        )
    with settings(spark, session):
        documents_df = with_clashing_columns(
            table(DOCUMENTS_SCHEMA, *rows), "score", "unlisted"
        )
        scored_rows = rows_of(model.score(documents_df))
    assert model.vocabulary.token_count == counts.total()
    assert_rows([row[:-1] for row in scored_rows], expected)
    assert all(-math.inf < row[-1] < 0 for row in scored_rows)


def test_seen_word_probabilities_match_smoothed_counts(table, training, model):
    """With an untrained network, the model must reduce to smoothed counts divided by a common total."""
    counts = Counter(
        token for _, text in training for token in reference_tokenize(text)
    )
    masses = model.vocabulary.symbol_masses
    unigram = replace(
        model, network=Network.untrained(masses, SMALL_MODEL_SETTINGS.architecture)
    )
    seen_words = [word for word in counts if word]
    rows = [(-1, ""), *enumerate(word.decode() for word in seen_words)]
    scores = dict(
        rows_of(unigram.score(table(DOCUMENTS_SCHEMA, *rows)).select("doc_id", "score"))
    )
    actual = [10 ** (scores[doc_id] - scores[-1]) for doc_id in range(len(seen_words))]
    assert masses.sum() == pytest.approx(
        counts.total() + 0.1 * (len(counts) + SIGNATURES)
    )
    assert actual == pytest.approx(
        [(counts[word] + 0.1) / masses.sum() for word in seen_words], rel=1e-4
    )


def test_model_learns_word_order(table, model):
    held_out = [make_markov_text(seed) for seed in range(1000, 1020)]
    shuffled = [
        " ".join(random.Random(0).sample(text.split(), 200)) for text in held_out
    ]
    scored_df = model.score(
        table(DOCUMENTS_SCHEMA, *enumerate(held_out + shuffled))
    ).orderBy("doc_id")
    perplexities = [10 ** (-row.score / row.n_tokens) for row in scored_df.collect()]
    assert 2 < min(perplexities[:20]) <= max(perplexities[:20]) < 4
    assert min(perplexities[20:]) > 30


def test_model_is_independent_of_partitioning(table, training, model):
    refitted = WordModel.fit(
        table(DOCUMENTS_SCHEMA, *training[::-1]).repartition(5), SMALL_MODEL_SETTINGS
    )
    assert np.array_equal(refitted.network.weights, model.network.weights)


def test_fit_and_score_matches_separate_calls(table, training, model):
    held_out_rows = [
        (-1, f"{make_markov_text(-1)} unseen"),
        (-2, None),
        (-3, "neither true nor false"),
    ]
    documents_df = with_clashing_columns(
        table(DOCUMENTS_SCHEMA, *training, *held_out_rows), "trains", "symbols"
    )
    doc_id = col("doc_id")
    is_training = (
        when(doc_id == -3, None).when(doc_id.isin(-1, -2), False).otherwise(True)
    )
    refitted, scored_df = WordModel.fit_and_score(
        documents_df, is_training, SMALL_MODEL_SETTINGS
    )
    assert np.array_equal(refitted.network.weights, model.network.weights)
    assert_rows(scored_df, model.score(documents_df))


def test_counts_are_exact_over_many_buckets_and_batches(spark, table, training):
    expected = Counter(
        token.decode()
        for _, text in training
        for token in reference_tokenize(text)[:-1]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        counts_df = count_words(
            table(DOCUMENTS_SCHEMA, *training).repartition(3), bucket_bytes=20_000
        )
        assert_rows(counts_df.select("word", "count"), expected.items())


def test_fitting_and_scoring_handle_empty_input(table, model):
    assert model.score(table(DOCUMENTS_SCHEMA)).collect() == []
    for rows in ([], [(1, None), (2, " ")]):
        scored_row = (
            WordModel.fit(table(DOCUMENTS_SCHEMA, *rows))
            .score(table(DOCUMENTS_SCHEMA, (1, "a b")))
            .first()
        )
        assert (scored_row.n_tokens, scored_row.n_known) == (3, bool(rows))
        assert -math.inf < scored_row.score < 0
