"""Check the models against naive reference implementations. All texts and labels are synthetic."""

import math
import random
import zlib
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from candlemill.execution import create_local_dataframe
from candlemill.llm import jobs, language, quality
from candlemill.llm.tables import SCHEMAS
from candlemill.llm.toxicity import ToxicityModel, term_features
from candlemill.llm.words import Characters
from tests.llm.corpora import make_documents, generate_text
from tests.llm.test_language import LABELLED_SCHEMA, SYLLABLES, spoken


def generate_short_texts(count):
    rng = random.Random(1)
    return pa.array(
        " ".join(rng.choices("abcdefg", k=rng.randrange(9))) for _ in range(count)
    )


def as_dicts(sparse_rows):
    pairs = list(zip(sparse_rows.columns.tolist(), sparse_rows.values.tolist()))
    return [dict(pairs[start:end]) for start, end in pairwise(sparse_rows.bounds)]


def logistic(value):
    return 1 / (1 + math.exp(-value))


def test_ordinal_gradients_match_finite_differences_of_cumulative_logit_loss():
    texts = generate_short_texts(30)
    ratings = np.arange(30) % 4
    with patch.object(quality, "descend") as mock_descend:
        model = quality.fit_ordinal(quality.text_features(texts), ratings, penalty=0.5)
    (weights, threshold_params), gradient_fn = mock_descend.call_args.args[:2]
    weights[:] = np.random.default_rng(1).normal(size=len(weights))
    rows = as_dicts(quality.text_features(texts).restricted_to(model.columns))

    def compute_tail_probs(row, params):
        score = sum(params[column] * value for column, value in row.items())
        thresholds = [params[-3]]
        for log_gap in params[-2:]:
            thresholds.append(thresholds[-1] + math.exp(log_gap))
        return [1, *(logistic(score - threshold) for threshold in thresholds), 0]

    def loss(params):
        likelihoods = (
            -np.diff(compute_tail_probs(row, params))[grade]
            for row, grade in zip(rows, ratings)
        )
        return (
            0.5 * sum(params[:-3] ** 2) / 2 - sum(map(math.log, likelihoods))
        ) / len(rows)

    params = np.concatenate([weights, threshold_params])
    numerical_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    np.testing.assert_allclose(
        np.concatenate(gradient_fn(np.arange(30))), numerical_gradient, atol=1e-6
    )
    np.testing.assert_allclose(
        model.tails(texts),
        [compute_tail_probs(r, params)[:-1] for r in rows],
        atol=1e-6,
    )


def test_toxicity_matches_factorization_machine_formula():
    texts = generate_short_texts(20)
    rng = np.random.default_rng(2)
    columns = np.unique(term_features(texts).columns)[1:]
    weights = rng.normal(size=len(columns))
    factors = rng.normal(size=(3, len(columns)))

    def score(row):
        interactions = (
            row[a] * row[b] * factors[:, a] @ factors[:, b]
            for a, b in combinations(row, 2)
        )
        squared_norm = sum(value * value for value in row.values()) or 1
        return logistic(
            0.3
            + sum(weights[term] * row[term] for term in row)
            + sum(interactions) / squared_norm
        )

    expected = map(score, as_dicts(term_features(texts).restricted_to(columns)))
    actual = ToxicityModel(columns, np.array([0.3]), weights, factors).probabilities(
        texts
    )
    np.testing.assert_allclose(actual, list(expected), atol=1e-6)


def test_language_mixture_matches_exhaustive_subset_search(spark):
    labelled_df = create_local_dataframe(
        spark, [(lang, spoken(lang, 2000, 1)) for lang in SYLLABLES], LABELLED_SCHEMA
    )
    model = language.fit_language_model(labelled_df)
    rng = random.Random(3)
    word_counts = [[rng.choice([0, 1, 4, 30]) for _ in SYLLABLES] for _ in range(25)]
    texts = [
        " ".join(map(spoken, SYLLABLES, counts))
        for counts in word_counts
        if max(counts) > 1
    ]

    def fit_mixture(likelihoods, subset):
        weights = dict.fromkeys([*subset, len(SYLLABLES)], 1 / (len(subset) + 1))
        for _ in range(40):
            marginals = [
                sum(weights[k] * word[k] for k in weights) for word in likelihoods
            ]
            ratios = {
                k: [
                    word[k] / marginal for word, marginal in zip(likelihoods, marginals)
                ]
                for k in weights
            }
            weights = {
                k: weights[k] * sum(ratios[k]) / len(likelihoods) for k in weights
            }
        penalty = len(subset) * (10 + math.log(len(likelihoods)) / 2)
        mixture = {model.languages[k]: weights[k] for k in subset}
        return sum(map(math.log, marginals)) - penalty, mixture

    subsets = [subset for size in (1, 2, 3) for subset in combinations(range(3), size)]
    for row in language.identify_languages(
        make_documents(spark, texts), model
    ).collect():
        ngrams = language._WordNgrams(Characters([row.text]))
        likelihoods = ngrams.likelihoods(model).T[ngrams.order].tolist()
        _, best_mixture = max(
            (fit_mixture(likelihoods, subset) for subset in subsets),
            key=lambda fit: fit[0],
        )
        assert dict(row.mixture) == pytest.approx(best_mixture, abs=1e-3)


@pytest.fixture(scope="module")
def twin_dirs(spark, tmp_path_factory):
    """Write two corpora that differ only in the labels and languages of the held-out documents."""
    corpus_dirs = [tmp_path_factory.mktemp("twin") for _ in range(2)]
    for flip, corpus_dir in enumerate(corpus_dirs):
        labels = [(n + flip * (zlib.crc32(b"%d" % n) % 5 == 0)) % 2 for n in range(60)]
        tables = {
            "documents": [
                (n, generate_text(n, 30), "ab"[label], "", 0)
                for n, label in enumerate(labels)
            ],
            "labels": [(n, label, label) for n, label in enumerate(labels)],
        }
        for name, rows in tables.items():
            create_local_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
                f"{corpus_dir}/{name}.parquet"
            )
    return corpus_dirs


@pytest.mark.parametrize(
    "job", [jobs.quality_grades, jobs.language_id, jobs.toxicity_scores]
)
def test_held_out_labels_do_not_affect_scores(spark, twin_dirs, job):
    first, second = (
        sorted(job(spark, str(corpus_dir)).collect()) for corpus_dir in twin_dirs
    )
    assert first == second and any(row.held_out for row in first)
