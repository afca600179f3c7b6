"""Spatial partitioning for the subspace join: a random rotation, coordinate blocks, and a grid per block."""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from cartsift.llm.vectors import normalise_rows

BLOCK_WIDTH = 8

# Coordinates are quantised to integers at this scale. Squared distances are then exact even in single
# precision, so all tasks agree on which blocks a pair matches in.
_SCALE = 1_024


@dataclass(frozen=True)
class Block:
    """A contiguous range of coordinates, with its squared-distance budget and the grid boundaries on each axis."""

    axes: slice
    budget: int
    cuts: list[np.ndarray]

    def cells_near(
        self, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's home cell, then the point indices and cell ids of all probes, ordered by point.

        A point probes its home cell (the one containing it) and the cells within the distance budget. Each pair of cells
        is probed in one direction only, so two points within the budget are compared once, in one of their home cells.
        """
        home_cells = np.zeros(len(codes), np.int64)
        points = np.arange(len(codes))
        cells = home_cells.copy()
        sq_dist = np.zeros(len(codes))
        for values, splits in zip(codes[:, self.axes].T, self.cuts):
            home_cells = home_cells * (len(splits) + 1) + np.searchsorted(
                splits, values
            )
            lower_bounds = np.r_[-np.inf, splits]
            upper_bounds = np.r_[splits, np.inf]
            coords = values[points, None]
            sq_dist = (
                sq_dist[:, None]
                + (coords - np.clip(coords, lower_bounds, upper_bounds)) ** 2
            )
            probes, bins = np.nonzero(sq_dist <= self.budget)
            points = points[probes]
            cells = cells[probes] * (len(splits) + 1) + bins
            sq_dist = sq_dist[probes, bins]
        source_cells = home_cells[points]
        # Choose the probe direction by the parity of the cell ids to spread probes evenly across cells.
        should_probe = (cells == source_cells) | (
            (cells < source_cells) == ((cells + source_cells) % 2 == 1)
        )
        return home_cells, points[should_probe], cells[should_probe]

    def is_near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of points, given in this block's coordinates, is within the distance budget."""
        return ((left - right) ** 2).sum(axis=1) <= self.budget


@dataclass(frozen=True)
class Subspaces:
    """A decomposition into ``blocks``. Unit vectors meeting the cosine threshold are within at least one block's budget."""

    centre: np.ndarray
    rotation: np.ndarray
    blocks: list[Block]

    @classmethod
    def plan(
        cls, centre: np.ndarray, min_cosine: float, target_cells: float, seed: int
    ) -> "Subspaces":
        """Build blocks for unit vectors with mean ``centre``, aiming for at least ``target_cells`` grid cells each."""
        dimension = len(centre)
        rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((dimension, dimension))
        ).Q
        # After a random rotation every coordinate is roughly normal, with an equal share of the variance.
        distribution = NormalDist(
            0, _SCALE * math.sqrt(max(1 - centre @ centre, 1e-9) / dimension)
        )
        blocks = []
        for axes in np.array_split(
            np.arange(dimension), math.ceil(dimension / BLOCK_WIDTH)
        ):
            # Allow for quantisation error, which can add up to 1 to the difference along each axis.
            radius = _SCALE * math.sqrt(
                (2 - 2 * min_cosine) * len(axes) / dimension
            ) + math.sqrt(len(axes))
            bin_counts = _intervals_per_axis(
                len(axes), target_cells, most=1 + int(4 * distribution.stdev / radius)
            )
            splits = [
                np.rint([distribution.inv_cdf(i / n_bins) for i in range(1, n_bins)])
                for n_bins in bin_counts
            ]
            blocks.append(
                Block(slice(axes[0], axes[-1] + 1), math.ceil(radius**2), splits)
            )
        return cls(centre, rotation, blocks)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise, centre, rotate and quantise non-zero vectors."""
        return np.rint(
            (normalise_rows(vectors) - self.centre) @ self.rotation * _SCALE
        ).astype(np.int16)


def _intervals_per_axis(n_axes: int, target_cells: float, most: int) -> list[int]:
    """Allocate intervals round-robin, up to ``most`` per axis: widths far below the radius would only replicate points."""
    counts = [1] * n_axes
    while math.prod(counts) < target_cells and min(counts) < most:
        counts[counts.index(min(counts))] += 1
    return counts
