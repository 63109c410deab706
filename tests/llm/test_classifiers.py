"""Quality and toxicity classifier tests. All ratings, insults and target groups are synthetic."""

import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from candlemill.execution import create_local_dataframe
from candlemill.llm import jobs
from candlemill.llm.learning import SampleLimits, sample_training_data
from candlemill.llm.quality import (
    fit_ordinal,
    fit_quality_model,
    grade_quality,
    text_features,
)
from candlemill.llm.tables import read_table
from candlemill.llm.toxicity import (
    fit_factorization_machine,
    fit_toxicity_model,
    score_toxicity,
    term_features,
)
from tests.llm.corpora import (
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    words,
)

INSULTS = ["zork", "wump", "yuck"]
GROUPS = ["quix", "jolk", "hexy"]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "a b"),
    *[(3, "a b")] * 2,
    (4, generate_text(1, 300_000) + " a"),
]
EDGE_CASE_LABELS = [(1, 1), (2, None), (None, 0), (3, 1), (3, 1), (4, 0), (99, 1)]


def make_labels(spark, rows, label_col):
    return create_local_dataframe(spark, list(rows), f"doc_id long, {label_col} int")


def values(df, column):
    return df.orderBy("doc_id").toArrow()[column].to_numpy()


def test_quality_model_learns_ordinal_grades(spark):
    rng = random.Random(1)
    quality_levels = [rng.random() for _ in range(1500)]
    grades = np.array([1, 2, 3, 5])[np.digitize(quality_levels, [0.2, 0.5, 0.8])]
    texts = [
        " ".join(
            word[:2] + ("" if rng.random() < level else "!!")
            for word in words(seed, 150)
        )
        for seed, level in enumerate(quality_levels)
    ]
    docs = make_documents(spark, texts)
    model = fit_quality_model(
        docs, make_labels(spark, enumerate(grades[:1200]), "grade")
    )
    assert list(model.grades) == [1, 2, 3, 5] and (np.diff(model.thresholds) > 0).all()

    held_out_df = docs.where("doc_id >= 1200")
    graded = {
        grade: grade_quality(held_out_df, model, grade) for grade in (1, 2, 3, 5, 6)
    }
    tail_probs = np.array([values(df, "tail_probability") for df in graded.values()])
    expected_grades = values(graded[3], "expected_grade")
    assert (
        (tail_probs[0] == 1).all()
        and (np.diff(tail_probs, axis=0) <= 0).all()
        and (tail_probs[-1] == 0).all()
    )
    np.testing.assert_allclose(
        expected_grades, [1, 2, 3, 5] @ -np.diff(tail_probs, axis=0)
    )
    assert np.abs(expected_grades - grades[1200:]).mean() < 0.35
    assert ((tail_probs[2] >= 0.5) == (grades[1200:] >= 3)).mean() > 0.9


def test_toxicity_model_learns_term_interactions_that_linear_model_misses(spark):
    rng = random.Random(2)
    toxic = np.array([rng.random() < 0.5 for _ in range(2400)])
    pairs = [
        (
            [rng.choice(INSULTS), rng.choice(GROUPS)]
            if is_toxic
            else rng.sample(rng.choice([INSULTS, GROUPS]), 2)
        )
        for is_toxic in toxic
    ]
    docs = make_documents(
        spark, [" ".join(words(seed, 15) + pair) for seed, pair in enumerate(pairs)]
    )
    labels = make_labels(spark, enumerate(toxic[:2000].astype(int)), "toxic")

    def compute_accuracy(rank):
        model = fit_toxicity_model(docs, labels, rank=rank)
        scores = values(score_toxicity(docs.where("doc_id >= 2000"), model), "toxicity")
        return ((scores >= 0.5) == toxic[2000:]).mean()

    assert compute_accuracy(rank=0) < 0.65
    assert compute_accuracy(rank=4) > 0.95


@pytest.fixture(scope="module")
def rare_insult():
    """Return texts and labels: 150,000 words seen three times each, and two insults as positives."""
    rng = random.Random(3)
    background_texts = [
        " ".join("".join(rng.choices(ascii_lowercase[:20], k=8)) for _ in range(1500))
        for _ in range(100)
    ]
    return (
        pa.array([*background_texts * 3, INSULTS[0], INSULTS[0]]),
        np.arange(302) >= 300,
    )


def test_rare_term_raises_toxicity_in_large_vocabulary(rare_insult):
    texts, has_insult = rare_insult
    model = fit_factorization_machine(term_features(texts), has_insult, rank=0)
    seen_score, unseen_score = model.probabilities(pa.array(INSULTS[:2]))
    assert seen_score > unseen_score


def test_rare_term_lowers_grade_in_large_vocabulary(rare_insult):
    texts, has_insult = rare_insult
    model = fit_ordinal(text_features(texts), 1.0 - has_insult)
    seen_score, unseen_score = model.tails(pa.array(INSULTS[:2]))[:, 1]
    assert seen_score < unseen_score


def test_training_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = make_documents(spark, [generate_text(seed, 20) for seed in range(400)])
    labels = make_labels(
        spark, ((doc_id, doc_id % 2) for doc_id in range(400)), "toxic"
    )

    def sample_features(df, limits):
        return sample_training_data(df, labels, "toxic", term_features, limits)[0]

    assert len(sample_features(docs, SampleLimits(rows=50))) == 50
    baseline, repartitioned = (
        sample_features(df, SampleLimits(50, 300)) for df in (docs, docs.repartition(7))
    )
    assert 280 < len(baseline.columns) <= 300
    np.testing.assert_array_equal(baseline.columns, repartitioned.columns)


def toxicity(docs, known):
    return score_toxicity(docs, fit_toxicity_model(docs, known, "mark")), "toxicity"


def quality(docs, known):
    return (
        grade_quality(docs, fit_quality_model(docs, known, "mark"), 1),
        "tail_probability",
    )


@pytest.mark.parametrize("classify", [toxicity, quality])
def test_handles_edge_case_rows_and_labels(spark, classify):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS), "mark", "toxicity", "tail_probability"
    )
    scored_df, score_col = classify(
        docs,
        with_conflicting_columns(make_labels(spark, EDGE_CASE_LABELS, "mark"), "text"),
    )
    rows = scored_df.collect()
    scores = [row[score_col] for row in rows]
    assert scores[0] == scores[1] and scores[2] == scores[3] == scores[4]
    assert all(0 <= score <= 1 for score in scores) and preserves_conflicting_columns(
        rows
    )


@pytest.mark.parametrize(
    ("classify", "known", "expected"),
    [
        (toxicity, [], 0.5),
        (toxicity, [(0, 0)], 0.25),
        (quality, [], 0),
        (quality, [(0, 1)], 1),
    ],
)
def test_too_few_labels_yield_constant_score(spark, classify, known, expected):
    scored_df, score_col = classify(
        make_documents(spark, ["a b", "c"]), make_labels(spark, known, "mark")
    )
    np.testing.assert_allclose(values(scored_df, score_col), expected)


def test_jobs_are_accurate_on_held_out_labels(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    quality_pdf, toxicity_pdf = (
        job(spark, sample_dir).where("held_out").join(labels, "doc_id").toPandas()
        for job in (jobs.quality_grades, jobs.toxicity_scores)
    )
    assert (quality_pdf.keep == (quality_pdf.quality == 1)).mean() > 0.97
    positive_rates = toxicity_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.6
