"""Locality-sensitive hashing (LSH) of unit vectors on the E8 lattice (Jégou et al., 2008).

Each hash table randomly projects a vector onto several blocks of eight coordinates and decodes
each block to its nearest lattice point. Together, those points identify the vector's *home* cell.
Multi-probing adds the nearest cells that differ from the home cell by one of the 240 shortest
lattice vectors in one block. Two vectors collide if either home cell is among the other's cells.
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import product

import numpy as np

from tallyhouse.llm.hashing import mix64

ROOTS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if point.count(0) == 6]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)

# Cells are scaled so that a pair at the threshold differs by this much in a typical coordinate.
_SPREAD = 0.156
_CHUNK_ROWS = 512
_TRIAL_PAIRS = 500
_TRIAL_TABLES = 8
_TRIAL_DIMENSIONS = 64


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row of eight coordinates (Conway and Sloane, 1982)."""
    integers = _nearest_with_even_sum(points)
    half_integers = _nearest_with_even_sum(points - 0.5) + 0.5
    use_integers = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(use_integers[:, None], integers, half_integers)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_cols = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        errors[np.arange(len(odd_rows)), max_error_cols] < 0, -1, 1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """LSH tables for finding pairs with a cosine similarity of at least ``threshold``."""

    threshold: float
    n_tables: int
    n_blocks: int = 3
    n_probes: int = 4
    seed: int = 0

    @classmethod
    def for_recall(cls, threshold: float, recall: float, **shape: int) -> "LatticeHash":
        """Create a hasher with enough tables to reach ``recall`` for pairs at the threshold.

        The collision probability depends only on the angle, so it is estimated from random pairs.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")
        trial = cls(threshold, _TRIAL_TABLES, **shape)
        noise = np.random.default_rng(0).normal(
            size=(_TRIAL_PAIRS, _TRIAL_DIMENSIONS, 2)
        )
        left, orthogonal = np.linalg.qr(noise).Q.transpose(2, 0, 1)
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        cells = [
            (trial.cells(left, n), trial.cells(right, n)) for n in range(_TRIAL_TABLES)
        ]
        collision_rate = np.mean(
            [probes_home_cell(a, b) | probes_home_cell(b, a) for a, b in cells]
        )
        return replace(
            trial, n_tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_rate))
        )

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's home cell key, followed by the keys of its probed cells."""
        chunks = np.split(vectors, range(_CHUNK_ROWS, len(vectors), _CHUNK_ROWS))
        return np.concatenate([self._cells(chunk, table) for chunk in chunks])

    def _cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        projection, shift, multipliers, root_offsets = _table(
            self, table, vectors.shape[1]
        )
        points = (_quantize(vectors, 20) @ projection + shift).reshape(-1, 8)
        centres = nearest_e8(points)
        home_keys = (
            _to_doubled_coordinates(centres).reshape(len(vectors), len(multipliers))
            @ multipliers
        )
        probe_scores = ((points - centres) @ ROOTS.T).reshape(
            len(vectors), len(root_offsets)
        )
        keys = [home_keys]
        for _ in range(self.n_probes):
            nearest = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(vectors)), nearest] = -np.inf
            keys.append(home_keys + root_offsets[nearest])
        return mix64(np.stack(keys, axis=1)).view(np.int64)


def probes_home_cell(left_cells: np.ndarray, right_cells: np.ndarray) -> np.ndarray:
    """Check, row by row, whether ``left_cells`` contains the home cell of ``right_cells``."""
    return (left_cells == right_cells[:, :1]).any(axis=1)


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    """Round to fixed point so dot products are exact and every machine decodes the same cell."""
    return np.rint(values * (1 << bits)) / (1 << bits)


def _to_doubled_coordinates(points: np.ndarray) -> np.ndarray:
    return (2 * points).astype(np.int64).view(np.uint64)


@lru_cache(maxsize=256)
def _table(shape: LatticeHash, table: int, dimensions: int) -> tuple[np.ndarray, ...]:
    """Return a table's projection, shift, coordinate hash multipliers and per-root key offsets."""
    rng = np.random.default_rng([shape.seed, table])
    width = 8 * shape.n_blocks
    scale = _SPREAD / math.sqrt(2 - 2 * shape.threshold)
    projection = _quantize(rng.normal(scale=scale, size=(dimensions, width)), 16)
    shift = _quantize(rng.uniform(0, 2, width), 16)
    multipliers = rng.integers(1 << 64, size=width, dtype=np.uint64)
    return (
        projection,
        shift,
        multipliers,
        (multipliers.reshape(-1, 8) @ _to_doubled_coordinates(ROOTS).T).ravel(),
    )
