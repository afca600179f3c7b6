"""Helpers for running NumPy and Arrow code in Spark tasks on slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cartsift.sources.shipping import distribute_library

SLICE_BYTES = 2 << 20


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *input_cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one result per row.

    Each call receives about :data:`SLICE_BYTES` of the first input column, so its working memory depends only
    on that limit and on the largest row.
    """
    distribute_library(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_by_size(_row_bytes(columns[0]), SLICE_BYTES)
        results = pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )
        # Python workers are reused across stages, so their allocators would otherwise retain this stage's peak memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return results

    # Catalyst inlines a deterministic UDF into every filter on its result, which would evaluate it again.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()(*input_cols)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices. Excluding its last item, each slice totals at most ``target_size``."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def group_starts(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return a mask of the first row in each group. ``batch`` must be sorted by the integer columns ``keys``."""
    values = np.stack([batch[key].to_numpy() for key in keys])
    return np.concatenate([[True], (values[:, 1:] != values[:, :-1]).any(axis=0)])


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``keys`` so that no group is split across batches. Groups must be of bounded size."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(group_starts(batch, *keys))[-1]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


def bounds_of(lengths: Sequence[int]) -> np.ndarray:
    """Convert run lengths to offsets: the start of each run, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = bounds_of(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at the offsets in ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(column).fill_null(0).to_numpy()
