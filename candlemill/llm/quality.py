"""Grade document quality with cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector over hashed text features produces a quality score, and ordered thresholds
map that score to grades: ``P(grade > k) = sigmoid(score - threshold[k])``. As weights are shared,
a rating of 4 also informs grades 3 and 5, and tail probabilities are monotonic across grades.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.llm.arrays import (
    to_struct_array,
    list_sums,
    mix_bits,
    get_parent_indices,
)
from candlemill.llm.frames import with_struct_fields
from candlemill.llm.learning import (
    SampleLimits,
    SparseRows,
    descend,
    count_hashed_terms,
    find_recurring_columns,
    sigmoid,
    sample_training_data,
)
from candlemill.llm.tasks import apply_in_chunks, broadcast_model, sanitise_text
from candlemill.llm.words import Characters, split_on_whitespace, hash_spans

_MAX_GRADES = 101
_RESULT_SCHEMA = "expected_grade double, tail_probability double"


@dataclass(frozen=True)
class QualityModel:
    """Weights for hashed ``columns``, the sorted ``grades`` and the ``thresholds`` between them."""

    columns: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return the tail probability ``P(grade >= g)`` for each text and each grade ``g``."""
        scores = _compute_scores(
            text_features(texts).restricted_to(self.columns), self.weights
        )
        return sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    label_col: str = "grade",
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit a model to the numeric ``label_col`` of ``ratings``, on a sample capped by ``limits``.

    Rows with a null ID, text or grade are ignored, and ratings are deduplicated. With only one
    distinct grade, the model always predicts it; with no ratings, it always predicts 0.
    """
    return fit_ordinal(
        *sample_training_data(docs, ratings, label_col, text_features, limits)
    )


def grade_quality(docs: DataFrame, model: QualityModel, min_grade: float) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, which is ``P(grade >= min_grade)``.

    Predictions depend only on the text, so identical texts get identical values. Duplicate rows are
    preserved and null text is treated as empty. Filter with a minimum threshold on either column.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict_grades(texts: pa.Array) -> pa.Array:
        tail_probs = model_broadcast.value.tails(texts)
        grades = model_broadcast.value.grades
        return to_struct_array(
            expected_grade=(tail_probs * np.diff(grades, prepend=0)).sum(axis=1),
            tail_probability=tail_probs[:, grades >= min_grade].max(axis=1, initial=0),
        )

    result = apply_in_chunks(predict_grades, _RESULT_SCHEMA, sanitise_text())
    return with_struct_fields(docs, result, ["expected_grade", "tail_probability"])


def text_features(texts: pa.Array) -> SparseRows:
    """Compute square-root frequencies of words, word shapes, and new and repeated trigrams."""
    characters = Characters(texts)
    words = split_on_whitespace(characters)
    row_ids = get_parent_indices(words.bounds)
    char_classes = characters.map(_classify_character, np.uint32)
    shapes = (
        char_classes[words.starts].astype(np.uint64) << 32
        | char_classes[words.ends - 1]
    )

    starts = np.flatnonzero(row_ids[2:] == row_ids[:-2])
    trigrams = hash_spans(words.hashes, starts, starts + 3) + row_ids[starts].astype(
        np.uint64
    )
    novelty = np.ones(len(starts), np.uint64)
    novelty[np.unique(trigrams, return_index=True)[1]] = 2

    terms = (
        (row_ids, words.hashes),
        (row_ids, mix_bits(shapes)),
        (row_ids[starts], mix_bits(novelty)),
    )
    counts = count_hashed_terms(len(texts), *terms)
    frequencies = counts.values / counts.spread(
        np.diff(words.bounds).astype(np.float32)
    )
    return replace(counts, values=np.sqrt(frequencies))


def fit_ordinal(
    features: SparseRows,
    ratings: np.ndarray,
    penalty: float = 0.1,
    steps: int = 300,
) -> QualityModel:
    """Maximise the cumulative-logit log-likelihood minus the L2 term ``penalty * ||w||^2 / 2``."""
    grades, labels = np.unique(ratings, return_inverse=True)
    if len(grades) > _MAX_GRADES:
        raise ValueError(
            f"the ratings have {len(grades)} distinct values; round them to grades"
        )
    if len(grades) < 2:
        return QualityModel(
            np.zeros(0, int), np.zeros(0), np.append(grades, 0.0)[:1], np.zeros(0)
        )
    columns = find_recurring_columns(features)
    features = features.restricted_to(columns)
    weights = np.zeros(len(columns), np.float32)
    cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    logits = np.log(cdf / (1 - cdf))
    # Parameterise as the first threshold and the log gaps, so the thresholds always stay ordered.
    spacing = np.append(logits[0], np.log(np.diff(logits)))

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))

    def compute_gradients(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = features.take(batch)
        batch_labels = labels[batch]
        cutpoints = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        scores = _compute_scores(rows, weights)
        p_above = sigmoid(scores - cutpoints[batch_labels + 1])
        p_below = sigmoid(cutpoints[batch_labels] - scores)
        gap_term = 1 / np.expm1(np.diff(cutpoints))[batch_labels]
        cutpoint_grad = np.bincount(batch_labels, p_below + gap_term, len(cutpoints))
        cutpoint_grad -= np.bincount(
            batch_labels + 1, p_above + gap_term, len(cutpoints)
        )
        spacing_grad = np.cumsum(cutpoint_grad[1:-1][::-1])[::-1] * np.append(
            1, np.exp(spacing[1:])
        )
        grad_terms = rows.values * rows.spread(p_above - p_below)
        weight_grad = np.bincount(rows.columns, grad_terms, len(columns))
        return weight_grad / len(batch) + penalty / len(
            labels
        ) * weights, spacing_grad / len(batch)

    descend([weights, spacing], compute_gradients, len(labels), steps, rate=0.1)
    return QualityModel(columns, weights, grades, compute_thresholds())


def _compute_scores(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    return list_sums(rows.values * weights[rows.columns], rows.bounds).astype(
        np.float64
    )


def _classify_character(character: str) -> int:
    """Return the shape code: ``A`` (uppercase), ``a`` (other letter), ``0`` (digit) or itself."""
    if character.isalpha():
        return ord("A" if character.isupper() else "a")
    return ord("0" if character.isdigit() else character)
