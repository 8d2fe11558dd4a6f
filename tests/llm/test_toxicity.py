"""Tests for weak supervision. The abusive words and sentences are synthetic test data."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from aftergale.llm.label_model import LabelModel
from aftergale.llm.lexicon import grouped_copies, compute_term_credits
from aftergale.llm.logistic import (
    L1_PENALTY,
    L2_PENALTY,
    fit_logistic,
    predict_probabilities,
)
from aftergale.llm.toxicity import SupervisionSettings, ToxicityModel
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_intact,
    edge_case_documents,
    random_text,
    vocabulary,
    with_clashing_columns,
)
from tests.support.compare import assert_rows, rows_of

LABELS_SCHEMA = "doc_id bigint, toxic int"
SLURS = vocabulary(7, size=12, letters="åøþðæ")


def extract_terms(text: str) -> set[str]:
    words = re.findall(r"[^\W\d_]+", text.lower())
    return {
        *words,
        *(f"{word[:n]}*" for word in words for n in (4, 6) if len(word) >= n),
    }


def reference_credits(texts: list[str], labels: list[int]) -> Counter:
    all_docs = [extract_terms(text) for text in texts]
    toxic_docs = [terms for terms, label in zip(all_docs, labels) if label]
    doc_freq, toxic_freq = (
        Counter(term for terms in docs for term in terms)
        for docs in (all_docs, toxic_docs)
    )
    candidates = {
        term
        for term, count in toxic_freq.items()
        if count >= max(2, 0.7 * doc_freq[term])
    }
    credits = Counter(candidates)
    for _ in range(2):
        weights = {
            term: credits[term] * toxic_freq[term] / (doc_freq[term] + 1)
            for term in candidates
        }
        credits = Counter()
        for terms in {frozenset(terms & candidates) for terms in toxic_docs}:
            credits.update(
                {term: weights[term] / sum(map(weights.get, terms)) for term in terms}
            )
    return credits


def reference_score(model: ToxicityModel, text: str) -> float:
    features = extract_terms(text) | {
        cue for cue in model.cues.patterns if re.search(cue, text)
    }
    votes = [
        not features.isdisjoint([*voter.terms, voter.pattern]) for voter in model.voters
    ]
    cue_flags = [cue in features for cue in (*model.cues.terms, *model.cues.patterns)]
    return 1 / (1 + np.exp(-model.bias - model.weights @ [*cue_flags, *votes]))


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    polarities = np.array([1, 1, 1, 1, 0, 1, 1, 1])
    vote_rates = np.zeros((2, 8))
    vote_rates[:, :6] = [0.01, 0.02, 0.01, 0.03, 0.3, 0.1], [
        0.6,
        0.5,
        0.4,
        0.5,
        0.02,
        0.3,
    ]
    votes = (
        rng.random((len(true_labels), 8)) < vote_rates[true_labels.astype(int)]
    ).astype(int)
    votes[:, 6] = votes[:, 7] = votes[:, 5]

    unique_votes, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        unique_votes, counts, np.full(len(counts), np.nan), polarities
    )
    true_accuracies = [
        (true_labels[column == 1] == polarity).mean()
        for column, polarity in zip(votes.T, polarities)
    ]
    np.testing.assert_allclose(model.accuracies, true_accuracies, atol=0.02)
    assert model.positive_share == pytest.approx(0.2, abs=0.01)
    assert model.correlations[5, 6] > 0.99 > 0.05 > abs(model.correlations[0, 1])
    correlated_votes, accurate_votes = np.array(
        [[0, 0, 0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0, 0, 0]]
    )
    low, high = model.posterior(np.stack([correlated_votes, accurate_votes]))
    assert low < 0.1 < 0.9 < high


def test_classifier_recovers_weights_from_soft_targets():
    features = np.array([0, 1, 0, 1])
    sizes = np.array([0, 1, 1, 2])
    targets = predict_probabilities(np.array([3.0, -1.0]), -2.0, features, sizes)
    weights, bias = fit_logistic(features, sizes, targets, np.full(4, 5000), width=3)
    np.testing.assert_allclose([*weights, bias], [3, -1, 0, -2], atol=0.01)


def test_classifier_converges_on_ill_conditioned_problem():
    rng = np.random.default_rng(0)
    features = rng.random((400, 30)) < np.geomspace(0.005, 0.9, 30)
    features[:, 28] = features[:, 29]
    targets = features[:, :6].any(axis=1) * 0.999
    counts = rng.integers(1, 5000, 400)
    weights, bias = fit_logistic(
        np.nonzero(features)[1], features.sum(axis=1), targets, counts, width=30
    )
    residuals = counts * (1 / (1 + np.exp(-bias - features @ weights)) - targets)
    gradient = (
        residuals @ features + L2_PENALTY * weights + L1_PENALTY * np.sign(weights)
    )
    assert abs(residuals.sum()) < 1e-3
    assert (np.abs(gradient) < 1e-3 + L1_PENALTY * (weights == 0)).all()


def test_lexicon_and_scores_match_reference_and_label_conflicts_resolve_to_toxic(table):
    rng = random.Random(2)
    true_labels = [int(rng.random() < 0.3) for _ in range(150)]
    insults = [*SLURS, "You fool", "shut up", "Scumbag!"]
    texts = [
        " ".join([random_text(n, 12), *rng.sample(insults, 2 * is_toxic)])
        for n, is_toxic in enumerate(true_labels)
    ]
    credits = reference_credits(texts, true_labels)
    with grouped_copies(
        table("text string, label int", *zip(texts, true_labels))
    ) as grouped:
        assert_rows(compute_term_credits(grouped), list(credits.items()))

    documents_df = table(DOCUMENTS_SCHEMA, *enumerate(texts))
    labels_df = table(
        LABELS_SCHEMA,
        *enumerate(true_labels),
        *((doc_id, 0) for doc_id in range(len(texts))),
    )
    model = ToxicityModel.fit(documents_df, labels_df)
    seed_terms = {
        term for voter in SupervisionSettings().voters for term in voter.terms
    }
    assert set(model.cues.terms) == seed_terms | {
        term for term in credits if credits[term] >= 0.5
    }
    expected = [
        (n, reference_score(model, text), true_labels[n])
        for n, text in enumerate(texts)
    ]
    assert_rows(model.score(documents_df).drop("text"), expected)


def test_classifies_held_out_documents_in_language_without_seed_voters(table):
    rng, rows, true_labels = random.Random(0), [], {}
    for doc_id in range(1200):
        true_labels[doc_id] = int(rng.random() < 0.15)
        slurs = rng.sample(SLURS, 2 * true_labels[doc_id])
        rows.append(
            (doc_id, " ".join([random_text(doc_id, rng.choice([5, 50, 500])), *slurs]))
        )
    # Near-duplicates of one toxic text must not add its rare but benign words to the lexicon.
    rows += [
        (doc_id, f"quince medlar {' '.join(SLURS[:3])} {doc_id}")
        for doc_id in range(-30, 0)
    ]
    labels = [(doc_id, true_labels.get(doc_id, 1)) for doc_id in range(-30, 500)]
    labels += [(None, 1), (3, None), (4, 9), (10**6, 1), labels[0]]
    model = ToxicityModel.fit(
        with_clashing_columns(
            table(DOCUMENTS_SCHEMA, *rows, *edge_case_documents()), "toxic"
        ),
        with_clashing_columns(table(LABELS_SCHEMA, *labels), "text"),
    )

    long_toxic_text = f"{random_text(1, 30_000)} {SLURS[4].upper()}! ({SLURS[5]})"
    extra_rows = [(2000, long_toxic_text), (2001, "quince medlar")]
    scored_df = model.score(table(DOCUMENTS_SCHEMA, *rows[500:1200], *extra_rows))
    expected = [
        *((doc_id, true_labels[doc_id]) for doc_id in range(500, 1200)),
        (2000, 1),
        (2001, 0),
    ]
    assert_rows(scored_df.select("doc_id", "predicted"), expected)


def test_duplicates_of_long_toxic_text_do_not_displace_lexicon_terms(table):
    rng, rows, true_labels = random.Random(1), [], {}
    for doc_id in range(600):
        true_labels[doc_id] = int(rng.random() < 0.2)
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        random_text(doc_id, 30),
                        *rng.sample(SLURS, 2 * true_labels[doc_id]),
                    ]
                ),
            )
        )
    benign_words = vocabulary(8, size=3000, letters="абвгдежзиклмнопрст")
    # A third of the training rows: 100 exact duplicates and 100 near-duplicates missing some words.
    duplicates = [
        (
            -n,
            " ".join(
                [
                    "idiot",
                    *(w for w in benign_words if n <= 100 or rng.random() > 0.005),
                ]
            ),
        )
        for n in range(1, 201)
    ]
    train_rows = [*duplicates, *rows[:400]]
    labels = [(doc_id, true_labels.get(doc_id, 1)) for doc_id, _ in train_rows]
    model = ToxicityModel.fit(
        table(DOCUMENTS_SCHEMA, *train_rows), table(LABELS_SCHEMA, *labels)
    )

    scored_df = model.score(
        table(DOCUMENTS_SCHEMA, *rows[400:], (2000, random_text(1, 500, benign_words)))
    )
    expected = [
        *((doc_id, true_labels[doc_id]) for doc_id in range(400, 600)),
        (2000, 0),
    ]
    assert_rows(scored_df.select("doc_id", "predicted"), expected)
    lexicon_terms = {term for voter in model.voters for term in voter.terms}
    assert lexicon_terms.issuperset(SLURS) and lexicon_terms.isdisjoint(benign_words)


def test_computes_credits_for_all_candidate_terms_in_spark(table):
    words = vocabulary(9, size=6000)
    documents_df = table(
        DOCUMENTS_SCHEMA, (1, " ".join(words)), (2, " ".join(reversed(words)))
    )
    with grouped_copies(documents_df.selectExpr("text", "1 AS label")) as grouped:
        credits = dict(rows_of(compute_term_credits(grouped)))
    assert all(credits[word] > 0 for word in words)
    assert sum(credits.values()) == pytest.approx(1)


def test_trains_from_seed_voters_without_labels(table):
    insults = [
        "You idiot, shut up",
        "what stupid scum",
        "vile worthless loser",
        "get lost, moron",
    ]
    suffixes = [insults[n // 10 % 4] if n % 10 == 0 else "thanks" for n in range(400)]
    rows = [(n, f"{random_text(n, 20)} {suffix}") for n, suffix in enumerate(suffixes)]
    documents_df = table(DOCUMENTS_SCHEMA, *rows)
    model = ToxicityModel.fit(
        documents_df, table(LABELS_SCHEMA), SupervisionSettings(max_training_rows=300)
    )
    predictions_df = model.score(documents_df).select("doc_id", "predicted")
    assert_rows(predictions_df, [(n, int(n % 10 == 0)) for n in range(400)])


def test_handles_empty_tables_and_edge_case_rows(table):
    model = ToxicityModel.fit(table(DOCUMENTS_SCHEMA), table(LABELS_SCHEMA))
    assert model.score(table(DOCUMENTS_SCHEMA)).isEmpty()
    scored_df = model.score(
        with_clashing_columns(table(DOCUMENTS_SCHEMA, *edge_case_documents()), "score")
    )
    predictions = rows_of(scored_df.select("score", "predicted"))
    assert len(predictions) == len(edge_case_documents())
    assert all(0 <= score < 0.5 and not predicted for score, predicted in predictions)
    assert_clashing_columns_intact(scored_df)
