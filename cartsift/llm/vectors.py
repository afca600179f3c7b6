"""Shared helpers for the embedding operators: vector validation and double-precision arithmetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_TILE_ELEMENTS = 1 << 22
_MAX_TILE_ROWS = 16_384


def is_valid_vector(vector: Column) -> Column:
    """Return false for a vector that is null, empty or zero, or that has a null or non-finite element."""
    all_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def max_tile_rows(dimension: int) -> int:
    """Return the maximum number of vectors on each side of a join tile, capped at 32 MB per side."""
    return max(1, min(_MAX_TILE_ROWS, _MAX_TILE_ELEMENTS // dimension))


def as_matrix(
    rows: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding rows shorter than ``width``."""
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    matrix = np.zeros((len(rows), width), dtype)
    matrix[np.arange(width) < rows.value_lengths().to_numpy()[:, None]] = (
        rows.flatten().to_numpy()
    )
    return matrix


def inner_products(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing left to right so that results are bit-identical across tasks."""
    return np.cumsum(first * second, axis=1)[:, -1].copy()


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two (an exact operation) to avoid overflow and underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero."""
    scaled = rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
