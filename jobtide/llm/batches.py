"""Utilities for slicing Arrow batches by byte size and converting between Arrow and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use roughly 30 times as much memory as the input text.
SLICE_BYTES = 1 << 20


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def slice_by_bytes(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return contiguous slices of `values`, each at most `target_bytes` in size excluding its last value."""
    _disable_huge_pages()
    slice_ids = lengths_to_offsets(byte_lengths(values))[:-1] // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of `column`, so a task's working memory is independent of Spark's batch size."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], target_bytes):
            yield batch[row_slice]
        release_free_memory()


def release_free_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def pack_segments(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each numeric segment into one binary value to avoid per-element serialization in Spark."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values.tobytes())]
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null binary or string values into a flat `dtype` array and the element count of each value."""
    large_binary = packed.cast(pa.large_binary())
    if isinstance(large_binary, pa.ChunkedArray):
        large_binary = large_binary.combine_chunks()
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def _disable_huge_pages() -> None:
    """Apply the equivalent of NUMPY_MADVISE_HUGEPAGE=0, which a library cannot set on running workers.

    Linux repopulates the freed regions of a heap marked for huge pages, which undoes `release_free_memory`.
    """
    if set_madvise_hugepage := getattr(
        np._core.multiarray, "_set_madvise_hugepage", None
    ):
        set_madvise_hugepage(False)
