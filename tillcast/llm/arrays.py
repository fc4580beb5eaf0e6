"""Executor-side helpers for ragged arrays, stored as a flat NumPy array with row offsets."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row, returning 0 for empty rows."""
    is_non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(is_non_empty), dtype)
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=dtype
    )
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def rank_within_groups(
    group_keys: Sequence[np.ndarray], sort_keys: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each element's 0-based row number, partitioned by ``group_keys`` and ordered by ``sort_keys``."""
    order = np.lexsort([*group_keys, *sort_keys][::-1])
    ranks = np.zeros(len(group_keys[0]), np.int64)
    ranks[order] = ranges(
        0, np.diff(run_offsets(*(column[order] for column in group_keys)))
    )
    return ranks


def chunk_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into one or more contiguous slices.

    The total weight of each slice, excluding its last row, is less than ``limit``.
    """
    boundaries = run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return [slice(start, end) for start, end in pairwise(boundaries)] or [slice(0, 0)]


def distinct(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values in first-seen order and each element's code."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each dictionary code from :func:`distinct`."""
    return run_offsets(np.maximum.accumulate(codes))[:-1]


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values of a list column and the length of each list. Null lists are treated as empty."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return combined.flatten(), to_numpy(pc.list_value_length(combined).fill_null(0))


def to_list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return to_numpy(flatten(column)[0]).reshape(len(column), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
