"""Locality-sensitive hashing (LSH) using cells of E8, the densest lattice in eight dimensions."""

import math
from itertools import product

import numpy as np

# Projected per-coordinate distance of two vectors at the similarity threshold, in lattice units.
_SPREAD = 0.2
_TRIAL_PAIRS = 8192


def e8_roots() -> np.ndarray:
    """Return the 240 shortest vectors of E8, the offsets from a cell to its neighbours."""
    points = np.array(
        [*product((-1.0, 0.0, 1.0), repeat=8), *product((-0.5, 0.5), repeat=8)]
    )
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each row (Conway and Sloane, 1982).

    E8 consists of the integer points with an even sum, plus those points shifted by 0.5 per axis.
    """
    integer = _nearest_even_sum_point(points)
    shifted = _nearest_even_sum_point(points - 0.5) + 0.5
    is_nearer = ((points - integer) ** 2).sum(axis=1) <= ((points - shifted) ** 2).sum(
        axis=1
    )
    return np.where(is_nearer[:, None], integer, shifted)


def _nearest_even_sum_point(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.copysign(
        1, points[odd_rows, max_error_cols] - rounded[odd_rows, max_error_cols]
    )
    return rounded


class LatticeHash:
    """Multi-probe LSH tables, each the product of ``blocks`` randomly projected, shifted E8 copies.

    The number of tables is chosen so that two unit vectors with similarity ``cosine`` collide with
    probability ``recall``. A pair collides when one vector falls in the other's cell or in one of
    the ``probes`` neighbouring cells nearest to the other.
    """

    def __init__(
        self,
        dimension: int,
        cosine: float,
        recall: float,
        blocks: int,
        probes: int,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        self._blocks, self._probes = blocks, probes
        # Roots come in opposite pairs, so one dot product per pair scores both.
        self._roots = e8_roots()[e8_roots() @ 3.0 ** np.arange(8) > 0]
        self.tables = math.ceil(
            math.log1p(-recall) / math.log1p(-self._meeting_rate(rng))
        )
        scale = _SPREAD / math.sqrt(max(2 - 2 * cosine, 1e-6))
        self._projection = rng.normal(0, scale, (dimension, self.tables * blocks * 8))
        self._shift = rng.uniform(0, 2, self.tables * blocks * 8)
        self._salts = rng.integers(1 << 63, size=(self.tables, blocks, 8))

    def own_cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's cell key in every table."""
        return self._keys(unit_vectors @ self._projection + self._shift, self._salts, 0)

    def probed_cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the keys of each unit vector's own cell and nearest cells in every table."""
        return self._keys(
            unit_vectors @ self._projection + self._shift, self._salts, self._probes
        )

    def _keys(
        self, projected: np.ndarray, salts: np.ndarray, probes: int
    ) -> np.ndarray:
        """Compute keys linear in the lattice point, so each neighbour's key takes one addition."""
        points = projected.reshape(-1, 8)
        num_tables = len(salts)
        nearest = nearest_e8(points)
        doubled = (2 * nearest).astype(np.int64).reshape(-1, *salts.shape)
        cell_keys = (doubled * salts).sum(axis=(2, 3))[..., None] + np.arange(
            num_tables
        )[:, None]
        if not probes:
            return cell_keys[..., 0]
        root_scores = (points - nearest).astype(np.float32) @ self._roots.T.astype(
            np.float32
        )
        root_scores = root_scores.reshape(len(projected), num_tables, -1)
        probe_indices = np.argpartition(np.abs(root_scores), -probes, axis=2)[
            ..., -probes:
        ]
        key_offsets = (salts @ (2 * self._roots.T).astype(np.int64)).reshape(
            1, num_tables, -1
        )
        signs = np.where(np.take_along_axis(root_scores, probe_indices, 2) < 0, -1, 1)
        neighbour_keys = cell_keys + signs * np.take_along_axis(
            key_offsets, probe_indices, 2
        )
        return np.concatenate([cell_keys, neighbour_keys], axis=2).reshape(
            len(projected), -1
        )

    def _meeting_rate(self, rng: np.random.Generator) -> float:
        """Simulate one table's collision rate. Projected differences are Gaussian for any data."""
        left = rng.uniform(0, 2, (_TRIAL_PAIRS, self._blocks * 8))
        right = left + rng.normal(0, _SPREAD, left.shape)
        salts = rng.integers(1 << 63, size=(1, self._blocks, 8))
        left, right = (
            self._keys(points, salts, self._probes) for points in (left, right)
        )
        collisions = ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1)
        return max(collisions.sum(), 1) / (_TRIAL_PAIRS + 1)
