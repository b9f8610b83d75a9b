"""Utilities for size-bounded text batching, word splitting and word hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    lengths_to_bounds,
    to_byte_buffer,
    concat_ranges,
    iter_bounded_slices,
    splitmix64,
)

BATCH_BYTES = 3 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_STEP = np.uint64(0xD6E8FEB86659FD93)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string.

    Texts are sent to Python in Arrow batches, and each task holds several copies of a batch. Unless
    the session already sets the batch size, this lowers it from Spark's 64 MiB to ``BATCH_BYTES``.
    """
    conf = documents.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return documents.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``text``; a longer text gets its own slice."""
    for batch in batches:
        for rows in iter_bounded_slices(to_byte_buffer(batch["text"])[1], max_bytes):
            yield batch[rows]


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of words in the UTF-8 buffer ``data``; ``bounds`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = self.leading_bytes(8) + self.lengths.astype(np.uint64) * _HASH_STEP
        long_idx = np.flatnonzero(self.lengths > 8)
        if len(long_idx):
            n_tail_blocks = (self.lengths[long_idx] - 1) // 8
            word_idx = np.repeat(long_idx, n_tail_blocks)
            offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
            tail_blocks = self._read(
                self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
            )
            block_hashes = splitmix64(
                tail_blocks + offsets.astype(np.uint64) * _HASH_STEP
            )
            hashes[long_idx] += np.add.reduceat(
                block_hashes, lengths_to_bounds(n_tail_blocks)[:-1]
            )
        return splitmix64(hashes)

    def leading_bytes(self, count: int) -> np.ndarray:
        """Return each word's first ``count`` bytes (at most eight) as a little-endian integer."""
        return self._read(self.starts, np.minimum(self.lengths, count))

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return unaligned[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]


def split_on_spaces(texts: pa.Array) -> WordSpans:
    """Split texts into words on ASCII whitespace."""
    data, bounds = to_byte_buffer(texts)
    return _find_word_spans(
        data, bounds, (data != ord(" ")) & ~in_range(data, "\t", "\r")
    )


def split_on_punctuation(texts: pa.Array) -> WordSpans:
    """Split texts into words made of consecutive letters and digits.

    All non-ASCII characters count as letters, except Latin-1 symbols and general punctuation.
    """
    data, bounds = to_byte_buffer(texts)
    in_word = (
        in_range(data | 0x20, "a", "z") | in_range(data, "0", "9") | (data >= 0x80)
    )
    in_word[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    three_byte_starts = np.flatnonzero(data == 0xE2)
    in_word[
        three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + np.arange(3)
    ] = False
    return _find_word_spans(data, bounds, in_word)


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between characters ``first`` and ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def _find_word_spans(
    data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray
) -> WordSpans:
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return WordSpans(
        padded, starts, inclusive_ends + 1 - starts, np.searchsorted(starts, bounds)
    )
