"""Quality scoring with attention-based multiple-instance learning (Ilse et al., 2018).

Each document is a bag of passages, labelled only at the document level. A single layer encodes each
passage, gated attention pools the encodings, and the pooled vector is scored. This lets the model
learn that one bad passage makes a long text low quality, or that a short notice does not.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.arrays import (
    lengths_to_bounds,
    to_byte_buffer,
    owners,
    concat_ranges,
    iter_bounded_slices,
)
from creditloom.llm.learning import (
    Adam,
    balanced_weights,
    sample_labelled_texts,
    minibatches,
    init_layer_weights,
    sigmoid,
)
from creditloom.llm.texts import split_on_spaces, slice_text_batches, select_texts

PASSAGE_WORDS = 64

_BYTE_CLASSES = 136
_WORD_BUCKETS = 128
_LENGTH_CLASSES = 16
_NUM_FEATURES = _BYTE_CLASSES + _WORD_BUCKETS + _LENGTH_CLASSES + 4
_ENCODING_UNITS = 24
_ATTENTION_UNITS = 12
_SLICE_BYTES = 1 << 19
_BAGS_PER_STEP = 48
_TRAINING_STEPS = 900


class ForwardPass(NamedTuple):
    """Per-passage activations and per-bag outputs of a forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


class AttentionModel(NamedTuple):
    """The weights of the passage encoder, the gated attention and the scorer."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    scorer: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return sigmoid(self.forward(*encode_passages(texts)).logits)

    def forward(self, features: np.ndarray, bag_bounds: np.ndarray) -> ForwardPass:
        """Run a forward pass over passage features, grouped by text using ``bag_bounds``."""
        bag_idx = owners(bag_bounds)
        bag_starts = bag_bounds[:-1]
        encoded = np.tanh(features @ self.encoder)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        attn_logits = (content * gate) @ self.attention
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, bag_starts)[bag_idx]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        return ForwardPass(
            encoded, content, gate, attention, pooled, pooled @ self.scorer + self.bias
        )

    def gradients(
        self,
        features: np.ndarray,
        bag_bounds: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> "AttentionModel":
        """Compute the gradients of the weighted bag-level logistic loss."""
        encoded, content, gate, attention, pooled, logits = self.forward(
            features, bag_bounds
        )
        bag_idx = owners(bag_bounds)
        errors = weights * (sigmoid(logits) - labels)
        passage_errors = errors[bag_idx] * attention
        grad_attn_logits = passage_errors * ((encoded - pooled[bag_idx]) @ self.scorer)
        grad_gated = np.outer(grad_attn_logits, self.attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = np.outer(passage_errors, self.scorer)
        grad_encoded += grad_content @ self.content.T + grad_gate @ self.gate.T
        return AttentionModel(
            encoder=features.T @ (grad_encoded * (1 - encoded**2)),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=grad_attn_logits @ (content * gate),
            scorer=errors @ pooled,
            bias=errors.sum(keepdims=True),
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 12 << 20,
    seed: int = 0,
) -> AttentionModel:
    """Fit a quality model on ``doc_id, label`` rows.

    Trains with balanced class weights on at most ``max_rows`` texts and ``max_bytes``, drawn by
    :func:`creditloom.llm.learning.sample_labelled_texts`. Without labels every score is 0.5.
    Apply the model with :func:`creditloom.llm.learning.text_score`.
    """
    return fit_attention(
        *sample_labelled_texts(documents, labels, max_rows, max_bytes, seed), seed
    )


def fit_attention(texts: pa.Array, labels: np.ndarray, seed: int) -> AttentionModel:
    """Fit an attention model on in-memory texts."""
    rng = np.random.default_rng(seed)
    model = AttentionModel(
        encoder=init_layer_weights(rng, _NUM_FEATURES, _ENCODING_UNITS),
        content=init_layer_weights(rng, _ENCODING_UNITS, _ATTENTION_UNITS),
        gate=init_layer_weights(rng, _ENCODING_UNITS, _ATTENTION_UNITS),
        attention=init_layer_weights(rng, _ATTENTION_UNITS, 1).ravel(),
        scorer=np.zeros(_ENCODING_UNITS, np.float32),
        bias=np.zeros(1, np.float32),
    )
    if not len(texts):
        return model
    features = []
    for rows in iter_bounded_slices(to_byte_buffer(texts)[1], _SLICE_BYTES):
        passages, bag_bounds = encode_passages(texts[rows])
        features += np.split(passages.astype(np.float32), bag_bounds[1:-1])

    weights = balanced_weights(labels)
    targets = labels.astype(np.float32)
    optimizer = Adam(model, rate=0.01, decay=0.05)
    for rows in minibatches(rng, len(texts), _BAGS_PER_STEP, _TRAINING_STEPS):
        batch = [features[row] for row in rows]
        bag_bounds = lengths_to_bounds([len(passages) for passages in batch])
        optimizer.step(
            model.gradients(
                np.concatenate(batch), bag_bounds, targets[rows], weights[rows]
            )
        )
    return model


def passage_attention(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``doc_id, attention`` for each row, with the passage weights in text order."""
    return select_texts(documents).mapInArrow(
        partial(_compute_attention, model), "doc_id bigint, attention array<double>"
    )


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage, and the bounds that group the rows by text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text with no words
    yields one empty passage. Features are the square roots of the relative frequencies of bytes,
    hashed words and word lengths, and of repetition and size measures.
    """
    words = split_on_spaces(texts)
    lengths = np.diff(words.bounds)
    n_passages = np.maximum(-(-lengths // PASSAGE_WORDS), 1)
    bag_bounds = lengths_to_bounds(n_passages)
    text_idx = owners(bag_bounds)
    position = concat_ranges(np.zeros_like(n_passages), n_passages)
    word_bounds = np.append(
        words.bounds[text_idx] + position * lengths[text_idx] // n_passages[text_idx],
        sum(lengths),
    )
    passage_idx = owners(word_bounds)
    n_words = np.diff(word_bounds)

    data, text_starts = to_byte_buffer(texts)
    byte_bounds = np.append(words.starts, len(data))[word_bounds]
    byte_bounds[bag_bounds] = text_starts
    # Bucket non-ASCII bytes by their high nibble only.
    byte_classes = np.minimum(data, 120 + (data >> 4) | 128)

    def frequencies(
        classes: np.ndarray, bounds: np.ndarray, n_classes: int
    ) -> np.ndarray:
        flat_idx = (
            np.repeat(np.arange(len(text_idx)) * n_classes, np.diff(bounds)) + classes
        )
        counts = np.bincount(flat_idx, minlength=len(text_idx) * n_classes).reshape(
            -1, n_classes
        )
        return counts / np.maximum(np.diff(bounds), 1)[:, None]

    def adjacent_repeat_rate(keys: np.ndarray) -> np.ndarray:
        repeat_passage_idx = keys[1:][np.diff(keys) == 0] >> 32
        return np.bincount(repeat_passage_idx, minlength=len(text_idx)) / np.maximum(
            n_words, 1
        )

    word_keys = passage_idx << 32 | (words.hashes() >> np.uint64(32)).astype(np.int64)
    features = np.column_stack(
        [
            frequencies(byte_classes, byte_bounds, _BYTE_CLASSES),
            frequencies(word_keys % _WORD_BUCKETS, word_bounds, _WORD_BUCKETS) / 4,
            frequencies(
                np.minimum(words.lengths, _LENGTH_CLASSES) - 1,
                word_bounds,
                _LENGTH_CLASSES,
            ),
            adjacent_repeat_rate(word_keys),
            adjacent_repeat_rate(np.sort(word_keys)),
            n_words / PASSAGE_WORDS / 16,
            np.ones(len(text_idx)),
        ]
    )
    return np.sqrt(features, out=features), bag_bounds


def _compute_attention(
    model: AttentionModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        features, bag_bounds = encode_passages(batch["text"])
        weights = model.forward(features, bag_bounds).attention
        attention = pa.ListArray.from_arrays(bag_bounds.astype(np.int32), weights)
        yield pa.record_batch({"doc_id": batch["doc_id"], "attention": attention})
