"""Comparing sequences of hashed words: Order MinHash sketches, overlap bounds and alignment."""

from dataclasses import dataclass
from functools import reduce

import numpy as np

from creditloom.llm.arrays import (
    lengths_to_bounds,
    chain_hash,
    owners,
    concat_ranges,
    splitmix64,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_BAND_MARGINS = (32, 1024, 1 << 40)
_MIN_WORDS_TO_TRIM = 2048
_CELLS_PER_STEP = 1 << 16
_WORDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class OrderMinHash:
    """The sketch of Marçais et al., "Locality-sensitive hashing for the edit distance", 2019.

    Each of ``tables`` permutations selects the ``picks`` lowest occurrence-labelled shingles of a
    text and hashes them in text order into a key. Texts that share a fraction ``s`` of their
    shingles, in the same order, collide on at least one key with probability
    ``1 - (1 - s**picks)**tables``: by default 0.998 at 0.5 and 1 - 1e-15 at 0.8. Reordered
    shingles lower this probability.
    """

    shingle_words: int = 5
    picks: int = 3
    tables: int = 48
    seed: int = 0

    def keys(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a row of ``tables`` LSH keys for each text. Keys differ across tables."""
        shingles, bounds = self._shingles(words, bounds)
        labelled = label_occurrences(shingles, owners(bounds))
        high_bits = labelled & ~_POSITION_MASK
        position = np.arange(len(labelled), dtype=np.uint64)
        multipliers = (
            np.random.default_rng(self.seed).integers(1 << 63, size=self.tables) | 1
        )
        multipliers = multipliers.astype(np.uint64)

        min_positions = np.empty((self.picks, self.tables, len(bounds) - 1), np.int64)
        ranks = np.empty_like(high_bits)
        for table, multiplier in enumerate(multipliers):
            np.multiply(high_bits, multiplier, out=ranks)
            ranks |= position
            for selected in min_positions[:, table]:
                selected[:] = np.minimum.reduceat(ranks, bounds[:-1]) & _POSITION_MASK
                ranks[selected] = np.iinfo(np.uint64).max
        return reduce(
            chain_hash, labelled[np.sort(min_positions, axis=0)], multipliers[:, None]
        ).T

    def _shingles(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and their bounds, padding short texts to ``picks`` shingles."""
        lengths = np.diff(bounds)
        counts = np.maximum(lengths - self.shingle_words + 1, self.picks)
        starts = lengths_to_bounds(counts + self.shingle_words - 1)
        padded = np.zeros(starts[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = words
        shifted = (
            padded[shift : shift + starts[-1]] for shift in range(self.shingle_words)
        )
        return reduce(chain_hash, shifted)[
            concat_ranges(starts[:-1], counts)
        ], lengths_to_bounds(counts)


def label_occurrences(values: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Hash each value together with its zero-based occurrence index within its text."""
    keys = chain_hash(text_idx.astype(np.uint64), values)
    order = np.argsort(keys)
    repeats = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(values), bool)
    is_repeated[order[repeats]] = is_repeated[order[repeats + 1]] = True
    # Only repeated values need the slower stable sort.
    repeated = np.flatnonzero(is_repeated)
    repeated = repeated[np.argsort(keys[repeated], kind="stable")]
    occurrence_idx = np.zeros(len(values), np.uint64)
    sorted_keys = keys[repeated]
    occurrence_idx[repeated] = np.arange(len(repeated)) - np.searchsorted(
        sorted_keys, sorted_keys
    )
    return splitmix64(chain_hash(occurrence_idx, values))


def overlap_upper_bounds(
    words: np.ndarray, bounds: np.ndarray, rows: slice, columns: slice
) -> np.ndarray:
    """Return an upper bound on the shared word count of each pair from two ranges of texts."""
    text_idx = owners(bounds)
    n_texts = len(bounds) - 1
    labelled = label_occurrences(words.astype(np.uint64), text_idx)
    _, term_idx, doc_freq = np.unique(labelled, return_inverse=True, return_counts=True)
    is_shared = doc_freq > 1
    shared = np.flatnonzero(is_shared[term_idx])
    # Bucketing several words into one column limits memory; collisions can only raise the bound.
    n_buckets = min(np.count_nonzero(is_shared), 16 * len(words) // n_texts) + 1
    flat_idx = (
        text_idx[shared] * n_buckets + is_shared.cumsum()[term_idx[shared]] % n_buckets
    )
    counts = (
        np.bincount(flat_idx, minlength=n_texts * n_buckets)
        .reshape(n_texts, n_buckets)
        .astype(np.float32)
    )
    return counts[rows] @ counts[columns].T


def min_required_matches(lengths: np.ndarray, threshold: float) -> np.ndarray:
    """Return how many words of a pair's longer text must match to reach ``threshold``."""
    return np.ceil(threshold * lengths - 1e-9).astype(np.int64)


def are_similar(
    words: np.ndarray, bounds: np.ndarray, pairs: np.ndarray, threshold: float
) -> np.ndarray:
    """Check ``1 - edit distance / longer length >= threshold`` for each column of ``pairs``.

    Narrow bands are tried first. Pairs that fail are retried with wider bands, up to the maximum
    number of edits, which covers every qualifying alignment. Two empty texts are similar.
    """
    starts = bounds[pairs]
    lengths = np.diff(bounds)[pairs]
    max_lengths = lengths.max(axis=0)
    length_diffs = np.abs(lengths[1] - lengths[0])
    max_edits = max_lengths - min_required_matches(max_lengths, threshold)
    similar = np.zeros(len(length_diffs), bool)
    undecided = length_diffs <= max_edits
    for pair_idx in np.flatnonzero(undecided & (max_lengths >= _MIN_WORDS_TO_TRIM)):
        _trim_common_affixes(words, starts[:, pair_idx], lengths[:, pair_idx])
        similar[pair_idx] = lengths[:, pair_idx].max() <= max_edits[pair_idx]
    undecided &= ~similar

    _, length_buckets = np.frexp(lengths.max(axis=0))
    for widths in (
        np.minimum(length_diffs + margin, max_edits) for margin in _BAND_MARGINS
    ):
        for bucket in np.unique(length_buckets[undecided]).tolist():
            bucket_pairs = np.flatnonzero(undecided & (length_buckets == bucket))
            width = int(widths[bucket_pairs].max())
            batch_size = max(
                min(_CELLS_PER_STEP // (width // 2 + 1), _WORDS_PER_BATCH >> bucket), 1
            )
            for batch in np.split(
                bucket_pairs, range(batch_size, len(bucket_pairs), batch_size)
            ):
                distances = _banded_distances(
                    words, starts[:, batch], lengths[:, batch], width
                )
                similar[batch] = distances <= max_edits[batch]
            undecided[bucket_pairs] = ~similar[bucket_pairs] & (
                width < max_edits[bucket_pairs]
            )
    return similar


def _trim_common_affixes(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> None:
    """Trim the common prefix and suffix from two text spans in place, as they need no edits."""

    def common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
        return int(np.append(left[: len(right)] != right[: len(left)], True).argmax())

    left, right = (
        words[start : start + length]
        for start, length in zip(starts, lengths, strict=True)
    )
    prefix_len = common_prefix_length(left, right)
    starts += prefix_len
    lengths -= prefix_len + common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )


def _banded_distances(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Compute banded edit distances for a batch of pairs.

    The band covers ``width + 1`` diagonals around the start and end corners of the DP table. It is
    filled by anti-diagonals, whose cells are independent: even diagonals first, then odd ones.
    Padding both texts equally preserves their distance, so pairs of different lengths can be
    processed together.
    """
    pair_idx = np.arange(lengths.shape[1])
    length_diffs = lengths[1] - lengths[0]
    half_width = width // 2 + 1
    min_diagonal = np.minimum(length_diffs, 0) - (width - np.abs(length_diffs)) // 2
    n_steps = int(lengths[0].max()) + half_width

    def pad_words(side: int, start_rows: np.ndarray) -> np.ndarray:
        padded = np.zeros((n_steps + 2 * half_width, len(pair_idx)), words.dtype)
        side_words = words[concat_ranges(starts[side], lengths[side])]
        padded[
            concat_ranges(start_rows, lengths[side]), pair_idx.repeat(lengths[side])
        ] = side_words
        return padded

    source = pad_words(0, np.full(len(pair_idx), half_width - 1))
    target = pad_words(1, -min_diagonal)
    sentinel = n_steps + 2 * half_width
    costs = np.full(
        (2 * half_width + 2, len(pair_idx)), sentinel, np.min_scalar_type(sentinel + 2)
    )
    costs[1:-1] = np.abs(np.arange(2 * half_width)[:, None] + min_diagonal)
    odd, even = costs[0::2].copy(), costs[1::2].copy()
    sweeps = (0, even[:-1], odd[:-1], odd[1:]), (1, odd[1:], even[:-1], even[1:])
    for step in range(n_steps):
        source_window = source[step : step + half_width][::-1]
        for shift, cells, left, above in sweeps:
            cells += source_window != target[step + shift : step + shift + half_width]
            np.minimum(cells, np.minimum(left, above) + 1, out=cells)
    costs[0::2], costs[1::2] = odd, even
    return costs[length_diffs - min_diagonal + 1, pair_idx]
