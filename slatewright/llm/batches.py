"""Helpers for size-bounded Arrow batches and for ragged arrays stored as flat values plus offsets.

Sequence ``i`` of a ragged array is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices of about this size.
SLICE_SIZE = 1 << 20


def map_slices(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` to slices of a string or list column via an Arrow UDF. Individual values are never split."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(batch.type)
                else pc.binary_length
            )
            slice_ids = (
                lengths_to_offsets(length_fn(batch).fill_null(0).to_numpy() + 1)[:-1]
                // slice_size
            )
            boundaries = [*np.flatnonzero(run_start_mask(slice_ids)), len(batch)]
            for start, end in zip(boundaries, boundaries[1:]):
                yield func(batch[start:end])

    return F.arrow_udf(apply, return_type)(values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sequences_to_list_array(sequences: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(sequences),
        lengths_to_offsets([len(values) for values in sequences]),
    )


def group_into_lists(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``n_lists`` lists by ``parent_indices``, which must be sorted."""
    return to_list_array(
        values, np.searchsorted(parent_indices, np.arange(n_lists + 1))
    )


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
