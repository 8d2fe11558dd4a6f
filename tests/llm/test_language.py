"""Tests for language mixture estimation, using synthetic languages with overlapping alphabets."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from aftergale.errors import InputError
from aftergale.llm.language import LanguageModel
from aftergale.llm.mixture import infer_proportions
from tests.llm.brute_force import windows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_intact,
    edge_case_documents,
    random_text,
    vocabulary,
    with_clashing_columns,
)
from tests.support.compare import assert_rows, rows_of
from tests.support.sessions import get_physical_plan

ALPHABETS = {"aa": "aeiklmnst", "bb": "aeoübdgrst", "cc": "аеиклмнст"}
LABELLED_SCHEMA = "lang string, text string"


def unseen(language: str, n_words: int) -> str:
    """Generate text from a vocabulary that the model was not trained on."""
    return random_text(n_words, n_words, vocabulary(1, letters=ALPHABETS[language]))


TRAINING_ROWS = [
    (language, random_text(seed, 200, vocabulary(0, letters=letters)))
    for language, letters in ALPHABETS.items()
    for seed in range(10)
]


def extract_ngrams(text: str) -> list[tuple]:
    words = [f" {word} ".encode() for word in text.split()]
    return [
        ngram
        for word in words
        for order in (1, 2, 3, 4)
        for ngram in windows(word, order)
    ]


def reference_proportions(text: str) -> dict[str, float]:
    """Fit every subset of languages on unhashed n-grams and return the best one's proportions."""
    corpora = (
        " ".join(sample for lang, sample in TRAINING_ROWS if lang == name)
        for name in ALPHABETS
    )
    ngram_counts = [Counter(extract_ngrams(corpus)) for corpus in corpora]
    totals = np.array([counter.total() for counter in ngram_counts])

    def compute_likelihoods(word: str) -> np.ndarray:
        frequencies = (
            np.array(
                [
                    [counter[ngram] for counter in ngram_counts]
                    for ngram in extract_ngrams(word)
                ]
            )
            / totals
        )
        background = frequencies.mean(axis=1, keepdims=True) + 1 / totals.sum()
        smoothed = 0.99 * frequencies + 0.01 * background
        log_likelihoods = [
            -len(frequencies) * np.log(2**18),
            *np.log(smoothed).sum(axis=0),
        ]
        return np.maximum(np.exp((log_likelihoods - max(log_likelihoods)) / 4), 1e-3)

    word_likelihoods = np.array([compute_likelihoods(word) for word in text.split()])
    mixtures_by_score = {}
    for subset in (
        indices for size in (1, 2, 3, 4) for indices in combinations(range(4), size)
    ):
        likelihoods = word_likelihoods[:, subset]
        weights = np.full(len(subset), 1 / len(subset))
        for _ in range(200):
            weights = (likelihoods * weights / (likelihoods @ weights)[:, None]).mean(
                axis=0
            )
        penalty = len(subset) * (6 + np.log(len(word_likelihoods)) / 2)
        names = np.array(["und", *ALPHABETS])[list(subset)].tolist()
        mixtures_by_score[np.log(likelihoods @ weights).sum() - penalty] = dict(
            zip(names, weights)
        )
    return mixtures_by_score[max(mixtures_by_score)]


@pytest.fixture(scope="module")
def model(table):
    rows = [
        *TRAINING_ROWS,
        (None, "never learned"),
        ("dd", "1 2 3"),
        ("aa", None),
        ("aa", ""),
    ]
    return LanguageModel.fit(with_clashing_columns(table(LABELLED_SCHEMA, *rows)))


def test_proportions_maximise_likelihood():
    rng = np.random.default_rng(0)
    likelihoods = np.vstack([rng.uniform(0.01, 1, (2, 300)) ** 3, np.full(300, 1e-6)])
    counts = rng.integers(1, 5, 300)
    proportions, _ = infer_proportions(
        likelihoods, counts, np.array([300]), penalty=1.0
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    log_likelihoods = (
        np.log(grid * likelihoods[0] + (1 - grid) * likelihoods[1]) @ counts
    )
    best_weight = grid[log_likelihoods.argmax(), 0]
    np.testing.assert_allclose(
        proportions[0], [best_weight, 1 - best_weight, 0], atol=0.005
    )
    sparse_proportions, _ = infer_proportions(
        likelihoods, counts, np.array([300]), penalty=1e6
    )
    assert sorted(sparse_proportions[0]) == [0, 0, 1]


def test_identifies_exactly_the_languages_in_each_mixture(table, model):
    mixtures = [
        {"aa": 200},
        {"bb": 140, "aa": 60},
        {"cc": 100, "aa": 60, "bb": 40},
        {"aa": 5000, "bb": 15_000},
    ]
    texts = [
        " ".join(unseen(*component) for component in mixture.items())
        for mixture in mixtures
    ]
    text_with_loanword = f"{unseen('aa', 200).upper()}, {unseen('cc', 1)}"
    identified = model.identify(
        table(DOCUMENTS_SCHEMA, *enumerate([*texts, text_with_loanword]))
    )
    for doc_id, _, language, score, proportions in rows_of(identified):
        mixture = mixtures[doc_id % len(mixtures)]
        expected = {
            name: n_words / sum(mixture.values()) for name, n_words in mixture.items()
        }
        assert dict(proportions) == pytest.approx(expected, abs=0.04)
        assert language == max(expected, key=expected.get)
        assert score == pytest.approx(expected[language], abs=0.04)
    assert get_physical_plan(identified).count("in_chunks(") == 1


def test_proportions_match_exhaustive_subset_search(table, model):
    word_counts = np.random.default_rng(0).choice([0, 0, 1, 3, 10, 40], (30, 3)) + [
        2,
        0,
        0,
    ]
    texts = [
        " ".join(map(unseen, ALPHABETS, counts)) for counts in word_counts.tolist()
    ]
    identified = model.identify(table(DOCUMENTS_SCHEMA, *enumerate(texts)))
    for text, proportions in rows_of(identified.select("text", "proportions")):
        assert dict(proportions) == pytest.approx(reference_proportions(text), abs=0.01)


def test_classifies_edge_case_rows_and_preserves_columns(table, model):
    assert model.languages == tuple(ALPHABETS)
    documents = with_clashing_columns(
        table(DOCUMENTS_SCHEMA, *edge_case_documents()), "score"
    )
    identified = model.identify(documents)
    predictions = rows_of(identified.select("text", "lang_pred", "score"))
    assert len(predictions) == len(edge_case_documents())
    for text, language, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert language in (ALPHABETS if has_letter else ["und"])
        assert 0 <= score <= has_letter
    assert_clashing_columns_intact(identified)
    assert model.identify(table(DOCUMENTS_SCHEMA)).isEmpty()


def test_drops_texts_without_letters_or_in_unknown_scripts(table, model):
    rows = [
        (1, unseen("aa", 3)),
        (2, None),
        (3, "42!"),
        (4, "字形 漢語"),
        (None, unseen("bb", 50)),
    ]
    filtered = model.keep_identified(table(DOCUMENTS_SCHEMA, *rows))
    assert_rows(filtered, [rows[0], rows[-1]])


def test_handles_empty_training_data_and_rejects_too_many_languages(spark, table):
    model = LanguageModel.fit(table(LABELLED_SCHEMA))
    documents = table(DOCUMENTS_SCHEMA, (1, "words"), (2, "3"))
    assert_rows(
        model.identify(documents).select("lang_pred", "score"), [("und", 0.0)] * 2
    )
    assert_rows(model.keep_identified(documents), [(1, "words")])
    high_cardinality_df = spark.range(300).toDF("lang").withColumn("text", lit("a"))
    with pytest.raises(InputError, match="right column"):
        LanguageModel.fit(high_cardinality_df, max_languages=256)


def test_fits_hundreds_of_languages_and_breaks_ties_by_name(table):
    scripts = [
        "".join(chr(0x4E00 + 7 * n + offset) for offset in range(7)) for n in range(300)
    ]
    rows = [
        (f"l{n}", random_text(n, 60, vocabulary(n, 30, script)))
        for n, script in enumerate(scripts)
    ]
    model = LanguageModel.fit(table(LABELLED_SCHEMA, *rows, ("twin", rows[0][1])))
    assert len(model.languages) == 301
    identified = model.identify(table(LABELLED_SCHEMA, *rows))
    assert_rows(identified.select("lang_pred", "text"), rows)
