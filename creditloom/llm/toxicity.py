"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a vector of latent factors, and each pair of terms in a text
contributes the inner product of their vectors. An insult and the name of a group can therefore be
harmless separately but toxic together.

Terms are lowercase words and their prefixes, so inflections of a word share parameters. A term's
feature value grows with its maximum count in any one passage. As a result, a long text neither
dilutes a toxic passage nor accumulates scattered harmless uses into a high score.

Training produces a sparse model. It greedily adds the terms that best explain the residuals and
shrinks uninformative weights and factors to zero, so neutral words contribute nothing regardless
of text length.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creditloom.llm.arrays import (
    lengths_to_bounds,
    to_byte_buffer,
    owners,
    iter_bounded_slices,
)
from creditloom.llm.learning import (
    Adam,
    balanced_weights,
    sample_labelled_texts,
    sigmoid,
)
from creditloom.llm.texts import split_on_punctuation

_STEM_BYTES = (4, 5, 6, 7)
_PASSAGE_WORDS = 512
_TERM_FREQUENCY_WEIGHTS = np.array([0, 1, 1.7, 2.2, 2.5], np.float32)
_SLICE_BYTES = 1 << 19
_FILTER_SHIFT = 14
_FREQUENT_TERMS = 256
_TERMS_PER_PASS = 128
_LINEAR_PASSES = 4
_TRAINING_STEPS = 200


class TermMatrix(NamedTuple):
    """Sparse document-term matrix in coordinate (COO) format: text index, term hash and value."""

    text: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def columns(self, num_texts: int, terms: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one column per term. ``terms`` must be sorted."""
        dense = np.zeros((num_texts, len(terms)), np.float32)
        candidates = np.flatnonzero(
            _build_term_filter(terms)[self.term >> _FILTER_SHIFT]
        )
        matches = candidates[np.isin(self.term[candidates], terms)]
        dense[self.text[matches], np.searchsorted(terms, self.term[matches])] = (
            self.value[matches]
        )
        return dense


@dataclass(frozen=True)
class FactorizationMachine:
    """Model with a bias, plus a weight and factor vector for each sorted 32-bit term hash."""

    bias: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of term features."""
        interactions = (
            (features @ self.factors) ** 2 - features**2 @ self.factors**2
        ).sum(axis=1)
        return self.bias + features @ self.weights + interactions / 2

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        features = extract_hashed_terms(texts, _build_term_filter(self.terms)).columns(
            len(texts), self.terms
        )
        return sigmoid(self.logits(features.astype(np.float64)))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rank: int = 4,
    penalty: float = 0.3,
    max_rows: int = 6000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a model on ``doc_id, label`` rows for :func:`creditloom.llm.learning.text_score`.

    Training uses balanced class weights and a sample of at most ``max_rows`` texts and
    ``max_bytes``, drawn by :func:`creditloom.llm.learning.sample_labelled_texts`. ``penalty`` is
    the L1 strength: the loss reduction required of a rare term per unit of its weight. Without
    labels, every score is 0.5.
    """
    texts, targets = sample_labelled_texts(documents, labels, max_rows, max_bytes, seed)
    return fit_factorization_machine(texts, targets, rank, penalty, seed)


def fit_factorization_machine(
    texts: pa.Array, labels: np.ndarray, rank: int, penalty: float, seed: int
) -> FactorizationMachine:
    """Fit a factorization machine with ``rank`` factors per term on in-memory texts.

    The first passes fit only linear weights, so the factors model what the weights cannot. The
    last pass also considers the most frequent terms, which may matter only in interactions.
    """
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(
        np.zeros(1), np.zeros(0, np.uint32), np.zeros(0), np.zeros((0, 0))
    )
    if not len(texts):
        return model
    matrix = _extract_sorted_terms(texts)
    sample_weights = balanced_weights(labels)
    starts = _run_starts(matrix.term)
    vocabulary = matrix.term[starts]
    doc_freq = np.diff(starts, append=len(matrix.term))

    for is_last in [False] * _LINEAR_PASSES + [True]:
        logits = model.logits(matrix.columns(len(texts), model.terms))
        residuals = (sample_weights * (labels - sigmoid(logits))).astype(np.float32)[
            matrix.text
        ]
        # Centre the residuals so terms don't look predictive just because one class has longer texts.
        residuals -= residuals.sum() / max(len(residuals), 1)
        term_scores = np.abs(np.add.reduceat(residuals, starts)) / np.sqrt(doc_freq + 4)
        candidates = [
            vocabulary[np.argsort(-term_scores, kind="stable")[:_TERMS_PER_PASS]],
            vocabulary[
                np.argsort(-doc_freq, kind="stable")[: _FREQUENT_TERMS * is_last]
            ],
        ]
        model = _expand_vocabulary(
            model, np.concatenate(candidates), rank * is_last, rng
        )
        _run_proximal_descent(
            model,
            matrix.columns(len(texts), model.terms),
            labels,
            sample_weights,
            penalty,
        )
        is_active = (model.weights != 0) | model.factors.any(axis=1)
        model = FactorizationMachine(
            model.bias,
            model.terms[is_active],
            model.weights[is_active],
            model.factors[is_active],
        )
    return model


def extract_hashed_terms(
    texts: pa.Array, term_filter: np.ndarray | None = None
) -> TermMatrix:
    """Extract hashed terms from texts, keeping only those that pass ``term_filter`` if given."""
    words = split_on_punctuation(pc.utf8_lower(texts))
    passage_bounds = lengths_to_bounds(np.diff(words.bounds) // _PASSAGE_WORDS + 1)
    prefixes = words.leading_bytes(8)
    keys = []
    # A stem size of 0 means the whole word.
    for stem_size in (0, *_STEM_BYTES):
        stems = prefixes & np.uint64((1 << 8 * stem_size) - 1)
        hashes = stems * np.uint64(0x9E3779B97F4A7C15) if stem_size else words.hashes()
        terms = (hashes >> np.uint64(32)).view(np.int64)
        mask = words.lengths >= stem_size
        if term_filter is not None:
            mask &= term_filter[terms >> _FILTER_SHIFT]
        word_idx = np.flatnonzero(mask)
        text_idx = np.searchsorted(words.bounds, word_idx, "right") - 1
        passage_idx = (
            passage_bounds[text_idx]
            + (word_idx - words.bounds[text_idx]) // _PASSAGE_WORDS
        )
        keys.append(terms[word_idx] << 31 | passage_idx)

    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    term = keys >> 31
    text_idx = owners(passage_bounds)[keys & (1 << 31) - 1]
    starts = _run_starts(term << 31 | text_idx)
    values = _TERM_FREQUENCY_WEIGHTS.take(
        np.maximum.reduceat(counts, starts), mode="clip"
    )
    return TermMatrix(
        text_idx[starts].astype(np.int32), term[starts].astype(np.uint32), values
    )


def _extract_sorted_terms(texts: pa.Array) -> TermMatrix:
    """Extract all terms, sorted by hash. Columns are processed one at a time to save memory."""
    columns = [[], [], []]
    for batch_slice in iter_bounded_slices(to_byte_buffer(texts)[1], _SLICE_BYTES):
        text_idx, term, value = extract_hashed_terms(texts[batch_slice])
        for parts, part in zip(
            columns, (text_idx + batch_slice.start, term, value), strict=True
        ):
            parts.append(part)
    order = np.argsort(np.concatenate(columns[1]), kind="stable").astype(np.int32)
    return TermMatrix(
        *(np.concatenate(columns.pop(0))[order] for _ in TermMatrix._fields)
    )


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def _build_term_filter(terms: np.ndarray) -> np.ndarray:
    """Build a membership filter indexed by leading hash bits. False positives are possible."""
    table = np.zeros(1 << 32 - _FILTER_SHIFT, bool)
    table[terms >> _FILTER_SHIFT] = True
    return table


def _expand_vocabulary(
    model: FactorizationMachine,
    candidates: np.ndarray,
    rank: int,
    rng: np.random.Generator,
) -> FactorizationMachine:
    terms = np.union1d(model.terms, candidates)
    weights = np.zeros(len(terms), np.float32)
    weights[np.searchsorted(terms, model.terms)] = model.weights
    factors = rng.normal(0, 0.02, (len(terms), rank)).astype(np.float32)
    return FactorizationMachine(model.bias.astype(np.float32), terms, weights, factors)


def _run_proximal_descent(
    model: FactorizationMachine,
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> None:
    """Update the model in place by proximal gradient descent on L1-regularized logistic loss."""
    bias = model.bias
    weights = model.weights
    factors = model.factors
    labels = labels.astype(np.float32)
    squares = features**2
    # An uninformative term's gradient is noise that grows with the square root of its frequency.
    penalties = penalty * np.sqrt(1 + squares.sum(axis=0) / 64)
    linear_optimizer = Adam([bias, weights], rate=0.1)
    factor_optimizer = Adam([factors], rate=0.03)
    for step in range(_TRAINING_STEPS):
        sums = features @ factors
        interactions = (sums**2).sum(axis=1) - (squares @ factors**2).sum(axis=1)
        errors = sample_weights * (
            sigmoid(bias + features @ weights + interactions / 2) - labels
        )
        factor_grads = (
            features.T @ (errors[:, None] * sums)
            - (errors @ squares)[:, None] * factors
        )
        _, weight_steps = linear_optimizer.step([errors.sum(), errors @ features])
        (factor_steps,) = factor_optimizer.step([factor_grads])
        _soft_threshold(weights, penalties * weight_steps)
        # Factors at zero have no gradient, so ramp up their penalty to let them grow first.
        _soft_threshold(
            factors,
            penalties[:, None] * factor_steps * 8 * (step / _TRAINING_STEPS) ** 2,
        )


def _soft_threshold(values: np.ndarray, thresholds: np.ndarray) -> None:
    values -= np.clip(values, -thresholds, thresholds)
