"""Shared utilities for small models: bounded labelled sampling, gradient descent and scoring."""

from collections.abc import Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import to_byte_buffer, iter_bounded_slices
from creditloom.llm.texts import select_texts
from creditloom.operators.frames import union_by_name
from creditloom.storage.scratch import materialize, scratch_scope

_SLICE_BYTES = 1 << 18


class TextModel(Protocol):
    """A fixed-size model that scores texts."""

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""


def text_score(model: TextModel) -> Column:
    """Return a column with the model's score, from 0 to 1, for each row's full ``text``.

    The score depends only on the text, so identical texts get the same score. Null text is scored
    as an empty string.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = iter_bounded_slices(to_byte_buffer(texts)[1], _SLICE_BYTES)
        return pa.array(
            np.concatenate([[], *(model.scores(texts[rows]) for rows in slices)])
        )

    return score(F.coalesce("text", F.lit("")))


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> tuple[pa.Array, np.ndarray]:
    """Return full texts and their 0/1 labels, sampled by id hash from ``doc_id, label`` rows.

    Each label is capped at half of ``max_rows`` and ``max_bytes`` to reserve space for the minority
    class. Labels that are not 0 or 1, or have no matching document, are ignored. Duplicate ids are
    counted once, using the maximum label and the maximum text.
    """
    texts = select_texts(documents)
    valid_labels = (
        labels.filter(F.col("label").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    )
    with scratch_scope():
        valid_labels = materialize(valid_labels)
        strata = (valid_labels.filter(F.col("label") == label) for label in (0, 1))
        sampled_labels = union_by_name(
            sample_by_lowest_hash(df, max_rows // 2, df.count()) for df in strata
        )
        sample = materialize(
            texts.join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("draw", "label")
            .agg(F.max("text").alias("text"))
        )
        remaining_bytes = [max_bytes // 2] * 2
        selected_hashes = []
        sizes = sample.select("draw", "label", F.octet_length("text"))
        for id_hash, label, size in sorted(sizes.collect()):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_hashes.append(id_hash)
        within_budget = documents.sparkSession.createDataFrame(
            pa.table({"draw": np.int64(selected_hashes)})
        )
        rows = sample.join(F.broadcast(within_budget), "draw").toArrow().sort_by("draw")
    return rows["text"].combine_chunks(), rows["label"].to_numpy()


def sample_by_lowest_hash(
    df: DataFrame, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows, of about ``total_rows``, with the lowest 64-bit ``draw``."""
    # Filter by a hash cutoff first; otherwise every partition sends its lowest rows to one task.
    cutoff = min(((4 * sample_size + 100) << 64) // (total_rows + 1), (1 << 64) - 1) - (
        1 << 63
    )
    return df.filter(F.col("draw") <= cutoff).orderBy("draw").limit(sample_size)


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    """Return sample weights with mean 1 that give each class the same total weight."""
    counts = np.bincount(labels)
    return (len(labels) / np.count_nonzero(counts) / counts[labels]).astype(np.float32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minibatches(
    rng: np.random.Generator, num_rows: int, batch_size: int, num_steps: int
) -> Iterator[np.ndarray]:
    """Yield random row indices for each of ``num_steps`` steps of stochastic gradient descent."""
    return (
        rng.choice(num_rows, min(batch_size, num_rows), replace=False)
        for _ in range(num_steps)
    )


def init_layer_weights(
    rng: np.random.Generator, fan_in: int, fan_out: int
) -> np.ndarray:
    """Return initial weights that preserve input variance (LeCun normal initialization)."""
    return rng.normal(0, fan_in**-0.5, (fan_in, fan_out)).astype(np.float32)


class Adam:
    """Adam optimizer that updates parameter arrays in place (Kingma and Ba, 2015)."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, decay: float = 0.0
    ):
        self._parameters = parameters
        self._rate = rate
        self._decay = decay
        self._steps = 0
        self._moments = [
            np.zeros((2, *param.shape), param.dtype) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Apply one update from gradients given in parameter order, and return the step sizes."""
        self._steps += 1
        rate = self._rate * (1 - 0.99**self._steps) ** 0.5
        step_sizes = []
        for param, (first_moment, second_moment), gradient in zip(
            self._parameters, self._moments, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            step_sizes.append(rate / (np.sqrt(second_moment) + 1e-8))
            param *= 1 - self._rate * self._decay
            param -= step_sizes[-1] * first_moment / (1 - 0.9**self._steps)
        return step_sizes
