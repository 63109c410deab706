"""Identify a document's languages with a mixture model (based on Lui, Lau and Baldwin, 2014).

Each language is a distribution over hashed character n-grams, which gives every word a likelihood
in every language. Expectation-maximisation (EM) estimates each language's share of a document's
words. Languages are then selected greedily in descending order of share, as long as each improves
the log-likelihood by more than a penalty. The mixture always includes a uniform background
component, which absorbs words in scripts not seen in training.

Memory usage scales with words times languages. To bound it, the chunk size shrinks as the number of
languages grows, and repeated words within a text are stored once, with a count.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from candlemill.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_bounds,
    list_sums,
    get_parent_indices,
    chunk_by_weight,
    concat_ranges,
    find_run_bounds,
)
from candlemill.llm.frames import with_struct_fields
from candlemill.llm.tasks import (
    iter_chunks,
    apply_in_chunks,
    broadcast_model,
    sanitise_text,
)
from candlemill.llm.words import Characters, Words, is_letter_or_mark

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.1
# Likelihood floor, so that no single word (e.g. a name or checksum) makes a language more than
# 10,000 times less likely.
_FLOOR = 1e-4
_ITERATIONS = 10
# Memory budget per chunk, in characters times mixture components.
_CELLS = 6 << 20
_RESULT_SCHEMA = "lang_pred string, lang_score double, mixture array<struct<lang string, share double>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log-probabilities: one column per language, plus a final background column."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @property
    def characters_at_once(self) -> int:
        """Chunk size in characters, scaled so memory doesn't grow with the number of languages."""
        return _CELLS // (len(self.languages) + 1)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of rows with a non-null ``lang``, including duplicates.

    Counts are pre-aggregated within each task, so skew across languages is harmless. The model
    takes half a megabyte per language. Raises ValueError for more than ``MAX_LANGUAGES`` labels.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        "lang", sanitise_text().alias("text")
    )
    language_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = sorted(row.lang for row in language_rows)

    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, count double"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.full((_BUCKETS, len(languages) + 1), _SMOOTHING)
    counts[totals["bucket"].to_numpy(), language_indices] += totals["count"].to_numpy()
    return LanguageModel(
        tuple(languages), np.log(counts / counts.sum(axis=0), dtype=np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``mixture`` (the detected languages and their shares).

    Each additional language must improve the log-likelihood by more than ``penalty`` plus half the
    log of the word count. ``lang_pred`` is the language with the largest share, with ties broken by
    name. ``lang_score`` is that share times the confidence that no unselected language explains the
    text better.

    Texts that are null or have no letters get ``und``, score 0 and an empty mixture, as do all texts
    if the model has no languages. Results depend only on the text, and duplicate rows are preserved.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    result = apply_in_chunks(
        lambda texts: identify_batch_languages(texts, model_broadcast.value, penalty),
        _RESULT_SCHEMA,
        sanitise_text(),
    )
    return with_struct_fields(docs, result, ["lang_pred", "lang_score", "mixture"])


def identify_batch_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.Array:
    """Compute the ``identify_languages`` results for a non-empty batch of texts within a task."""
    chunks = chunk_by_weight(
        pc.binary_length(texts).to_numpy() + 1, model.characters_at_once
    )
    return pa.concat_arrays(
        [_estimate_mixtures(texts[chunk], model, penalty) for chunk in chunks]
    )


class _WordNgrams:
    """The words in a batch of texts, with the n-gram buckets of each distinct space-padded word."""

    def __init__(self, characters: Characters):
        is_letter = characters.map(is_letter_or_mark)
        words = Words(characters, is_letter)
        self.text_bounds = words.bounds
        encoded = pa.array(words.hashes).dictionary_encode()
        self.order = encoded.indices.to_numpy()
        representatives = np.zeros(len(encoded.dictionary), int)
        representatives[self.order] = np.arange(len(self.order))

        starts = words.starts[representatives] - 1
        lengths = (words.ends - words.starts)[representatives] + 2
        char_indices = concat_ranges(starts, lengths)
        letters = np.where(
            is_letter[char_indices],
            characters.lowered()[char_indices],
            np.uint32(ord(" ")),
        )
        self.word_bounds = counts_to_bounds(lengths)
        # One row per n-gram length, holding the bucket of the n-gram that ends at each letter.
        self.buckets = np.zeros((_MAX_NGRAM_LENGTH, len(letters)), np.uint32)
        hash_state = np.zeros_like(letters)
        for length, buckets in enumerate(self.buckets, 1):
            hash_state = np.roll(hash_state, 1)
            hash_state[self.word_bounds[:-1]] = length
            hash_state = ((hash_state ^ hash_state >> 15) + letters) * np.uint32(
                0x9E3779B1
            )
            buckets[:] = hash_state >> (32 - _BUCKET_BITS)

    def gram_counts(self) -> np.ndarray:
        """Count the n-gram occurrences in each bucket."""
        weights = np.repeat(np.bincount(self.order), np.diff(self.word_bounds))
        return sum(np.bincount(buckets, weights, _BUCKETS) for buckets in self.buckets)

    def likelihoods(self, model: LanguageModel) -> np.ndarray:
        """Return a (component, distinct word) likelihood matrix, scaled by each word's maximum."""
        word_indices = get_parent_indices(self.word_bounds)
        log_probs = np.zeros(
            (len(model.languages) + 1, len(self.word_bounds) - 1), np.float32
        )
        for chunk in chunk_by_weight(
            np.diff(self.word_bounds), model.characters_at_once
        ):
            chunk_start, chunk_end = self.word_bounds[[chunk.start, chunk.stop]]
            # This loop runs more than once only if a single word exceeds the chunk size.
            for start in range(chunk_start, chunk_end, model.characters_at_once):
                span = slice(start, min(start + model.characters_at_once, chunk_end))
                letter_log_probs = sum(
                    model.log_probabilities.take(row, 0)
                    for row in self.buckets[:, span]
                )
                log_probs[:, chunk] += list_sums(
                    np.ascontiguousarray(letter_log_probs.T),
                    find_run_bounds(word_indices[span]),
                )
        # Correct for overlap: each letter was counted once per n-gram length.
        log_probs /= _MAX_NGRAM_LENGTH
        log_probs -= log_probs.max(axis=0)
        return np.exp(log_probs, out=log_probs) + np.float32(_FLOOR)

    def evidence(self, model: LanguageModel) -> "_Evidence":
        """Return likelihoods and counts of each text's distinct words, by first occurrence."""
        pair_counts = pc.value_counts(
            get_parent_indices(self.text_bounds) << 32 | self.order
        )
        pairs, counts = (column.to_numpy() for column in pair_counts.flatten())
        bounds = np.searchsorted(pairs >> 32, np.arange(len(self.text_bounds)))
        likelihoods = self.likelihoods(model).take(pairs & 0xFFFFFFFF, axis=1)
        return _Evidence(likelihoods, counts.astype(np.float32), bounds)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS))
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                counts[lang.as_py()] += _WordNgrams(Characters(texts)).gram_counts()
    for lang, totals in counts.items():
        buckets = np.flatnonzero(totals)
        columns = {
            "lang": pa.repeat(lang, len(buckets)),
            "bucket": buckets,
            "count": totals[buckets],
        }
        yield pa.record_batch(columns)


def _estimate_mixtures(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.Array:
    characters = Characters(texts)
    labels = pa.array([*model.languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(labels)))
    confidence = np.zeros(len(texts))
    valid_indices = np.flatnonzero(
        list_sums(characters.map(str.isalpha), characters.bounds)
    )
    if model.languages and len(valid_indices):
        evidence = _WordNgrams(characters).evidence(model).take(valid_indices)
        shares[valid_indices, :-1], confidence[valid_indices] = _select_languages(
            evidence, penalty
        )

    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    present = shares > 0
    mixture = to_struct_array(lang=labels.take(order[present]), share=shares[present])
    return to_struct_array(
        lang_pred=labels.take(np.where(present[:, 0], order[:, 0], len(labels) - 1)),
        lang_score=np.minimum(shares[:, 0] * confidence, 1),
        mixture=to_list_array(mixture, counts_to_bounds(present.sum(axis=1))),
    )


@dataclass(frozen=True)
class _Evidence:
    """Per-component word likelihoods, term frequencies (``uses``) and text offsets (``bounds``)."""

    likelihoods: np.ndarray
    uses: np.ndarray
    bounds: np.ndarray

    def take(self, text_indices: np.ndarray) -> "_Evidence":
        counts = np.diff(self.bounds)[text_indices]
        word_indices = concat_ranges(self.bounds[text_indices], counts)
        return _Evidence(
            self.likelihoods.take(word_indices, axis=1),
            self.uses[word_indices],
            counts_to_bounds(counts),
        )

    def totals(self, word_values: np.ndarray | int = 1) -> np.ndarray:
        """Sum ``word_values`` per text, weighted by term frequency; by default, count the words."""
        return list_sums(word_values * self.uses, self.bounds)

    def fit(self, component_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the enabled components and return each text's shares and log-likelihood."""
        counts = np.diff(self.bounds)
        n_words = self.totals()
        shares = (component_mask / component_mask.sum(axis=0)).astype(np.float32)
        for _ in range(_ITERATIONS):
            joint = np.repeat(shares, counts, axis=1)
            joint *= self.likelihoods
            marginals = joint.sum(axis=0)
            joint *= self.uses / marginals
            shares = list_sums(joint, self.bounds) / n_words
            # Clamp tiny shares to avoid subnormal floats, which are very slow.
            shares = np.maximum(shares, np.float32(1e-12)) * component_mask
        return shares, self.totals(np.log(marginals))


def _select_languages(
    evidence: _Evidence, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select each text's languages; return their shares and the selection confidence."""
    text_indices = np.arange(len(evidence.bounds) - 1)
    selected = np.zeros((len(evidence.likelihoods), len(text_indices)), bool)
    unconstrained_shares, max_loglik = evidence.fit(~selected)
    ranking = np.argsort(-unconstrained_shares[:-1], axis=0, kind="stable")
    selected[-1] = selected[ranking[0], text_indices] = True
    shares, loglik = evidence.fit(selected)

    min_gain = penalty + np.log(evidence.totals()) / 2
    for candidate in ranking[1:]:
        text_indices = text_indices[(max_loglik - loglik > min_gain)[text_indices]]
        if not len(text_indices):
            break
        trial_mask = selected[:, text_indices]
        trial_mask[candidate[text_indices], np.arange(len(text_indices))] = True
        trial_shares, trial_loglik = evidence.take(text_indices).fit(trial_mask)
        accepted = trial_loglik - loglik[text_indices] > min_gain[text_indices]
        text_indices = text_indices[accepted]
        selected[:, text_indices], shares[:, text_indices] = (
            trial_mask[:, accepted],
            trial_shares[:, accepted],
        )
        loglik[text_indices] = trial_loglik[accepted]

    monolingual_loglik = evidence.totals(np.log(evidence.likelihoods[:-1])).astype(
        np.float64
    )
    odds = np.exp(monolingual_loglik - monolingual_loglik.max(axis=0))
    return shares[:-1].T, (odds * selected[:-1]).sum(axis=0) / odds.sum(axis=0)
