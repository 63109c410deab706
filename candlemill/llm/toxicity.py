"""Score toxicity with a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a short latent vector. A text's logit is the sum of its term weights plus
the pairwise dot products of its term vectors, computed in linear time. An insult that co-occurs
with a mention of a group can therefore contribute more than the two do separately.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from candlemill.llm.arrays import list_sums, get_parent_indices
from candlemill.llm.frames import with_struct_fields
from candlemill.llm.learning import (
    SEED,
    SampleLimits,
    SparseRows,
    descend,
    count_hashed_terms,
    find_recurring_columns,
    sigmoid,
    sample_training_data,
)
from candlemill.llm.tasks import apply_in_chunks, broadcast_model, sanitise_text
from candlemill.llm.words import Characters, extract_alphanumeric_words, hash_spans

_STEM_LETTERS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A ``bias``, plus a weight and a column of ``factors`` per hashed feature in ``columns``."""

    columns: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows = term_features(texts).restricted_to(self.columns)
        linear_term = list_sums(self.weights[rows.columns] * rows.values, rows.bounds)
        return sigmoid(
            self.bias + linear_term + _PairwiseInteractions(rows, self.factors).total()
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    rank: int = 4,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit on the 0/1 column ``label_col`` of ``labels``, using a document sample within ``limits``.

    ``rank`` is the latent dimension; 0 gives a linear model. Rows with a null id, text or label are
    ignored, and duplicate labels count once. With no labels, every score is 0.5.
    """
    features, targets = sample_training_data(
        docs, labels, label_col, term_features, limits
    )
    return fit_factorization_machine(features, targets > 0, rank)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each row's full text.

    The score depends only on the text, so identical texts get identical scores. Duplicate rows are
    preserved. A null or empty text scores the same as a text with no known terms.
    """
    model_bc = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.probabilities(texts))

    toxicity = apply_in_chunks(score_batch, "double", sanitise_text()).alias("toxicity")
    return with_struct_fields(docs, struct(toxicity), ["toxicity"])


def term_features(texts: pa.Array) -> SparseRows:
    """Return saturated counts of words and their four-letter stems, which inflected forms share.

    Counts aren't normalised by text length, so a long text doesn't dilute an insult.
    """
    characters = Characters(texts)
    words = extract_alphanumeric_words(characters)
    row_indices = get_parent_indices(words.bounds)
    is_long = words.ends - words.starts > _STEM_LETTERS
    starts = words.starts[is_long]
    stems = hash_spans(characters.lowered(), starts, starts + _STEM_LETTERS)
    counts = count_hashed_terms(
        len(texts), (row_indices, words.hashes), (row_indices[is_long], stems)
    )
    return SparseRows(
        counts.bounds, counts.columns, 2 * counts.values / (counts.values + 1)
    )


def fit_factorization_machine(
    features: SparseRows,
    is_toxic: np.ndarray,
    rank: int,
    weight_penalty: float = 0.03,
    factor_penalty: float = 2.0,
    steps: int = 200,
) -> ToxicityModel:
    """Minimise the log loss plus L2 penalties on the weights and on the factors."""
    columns = find_recurring_columns(features)
    features, n_rows = features.restricted_to(columns), len(is_toxic)
    weight_scales = _compute_weight_scales(features, is_toxic, len(columns))
    bias = np.log([(is_toxic.sum() + 0.5) / (n_rows - is_toxic.sum() + 0.5)])
    weights = np.zeros(len(columns), np.float32)
    factors = (
        np.random.default_rng(SEED)
        .normal(0, 0.1, (rank, len(columns)))
        .astype(np.float32)
    )

    def compute_gradients(
        batch: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = features.take(batch)
        inputs = rows.values * weight_scales[rows.columns]
        interactions = _PairwiseInteractions(rows, factors)
        logits = (
            bias
            + list_sums(weights[rows.columns] * inputs, rows.bounds)
            + interactions.total()
        )
        errors = ((sigmoid(logits) - is_toxic[batch]) / len(batch)).astype(np.float32)
        weight_grad = np.bincount(
            rows.columns, inputs * rows.spread(errors), len(columns)
        )
        factor_grad = interactions.gradient(errors) + factor_penalty / n_rows * factors
        return (
            errors.sum(),
            weight_grad + weight_penalty / n_rows * weights,
            factor_grad,
        )

    if 0 < is_toxic.sum() < n_rows:
        descend([bias, weights, factors], compute_gradients, n_rows, steps, rate=0.2)
        return ToxicityModel(columns, bias, weights * weight_scales, factors)
    return ToxicityModel(columns, bias, weights, factors[:0])


class _PairwiseInteractions:
    """The model's interaction term. Rows are L2-normalised to keep it bounded at any text length."""

    def __init__(self, rows: SparseRows, factors: np.ndarray):
        self._rows = rows
        self._n_columns = factors.shape[1]
        self._inputs = rows.values / rows.spread(
            np.sqrt(list_sums(rows.values**2, rows.bounds))
        )
        self._vectors = factors.take(rows.columns, axis=1) * self._inputs
        self._sums = list_sums(self._vectors, rows.bounds)

    def total(self) -> np.ndarray:
        """Sum each row's pairwise interactions as (square of the sum - sum of the squares) / 2."""
        return (self._sums**2 - list_sums(self._vectors**2, self._rows.bounds)).sum(
            axis=0
        ) / 2

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Backpropagate the loss gradient from each row's total to the factors."""
        rows = self._rows
        entry_grads = (rows.spread(self._sums) - self._vectors) * (
            self._inputs * rows.spread(errors)
        )
        column_grads = [
            np.bincount(rows.columns, grad, self._n_columns) for grad in entry_grads
        ]
        return np.array(column_grads, np.float32).reshape(
            len(entry_grads), self._n_columns
        )


def _compute_weight_scales(
    features: SparseRows, is_toxic: np.ndarray, n_columns: int
) -> np.ndarray:
    """Compute each term's weight scale from its absolute log odds ratio minus two standard errors.

    Only a few of many thousands of terms are informative. Without this prior, the rest would
    overfit a small sample.
    """
    n_toxic = np.bincount(
        features.columns[features.spread(is_toxic)], minlength=n_columns
    )
    n_clean = np.bincount(features.columns, minlength=n_columns) - n_toxic
    contingency = (
        np.array(
            [n_toxic, (~is_toxic).sum() - n_clean, n_clean, is_toxic.sum() - n_toxic]
        )
        + 0.5
    )
    log_odds = np.log(
        contingency[0] * contingency[1] / (contingency[2] * contingency[3])
    )
    lower_bound = np.maximum(
        np.abs(log_odds) - 2 * np.sqrt((1 / contingency).sum(axis=0)), 0
    )
    return (0.003 + 0.2 * lower_bound).astype(np.float32)
