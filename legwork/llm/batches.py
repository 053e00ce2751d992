"""Helpers for tasks that process Arrow batches in bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 1 << 19

# Per-row overhead. Empty texts still use memory, so this bounds the number of rows per chunk.
_BYTES_PER_ROW = 64


def iter_text_chunks(
    batches: Batches, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield batch slices of about ``max_bytes`` with their ``text`` values; no text is split."""
    for batch in batches:
        texts = batch.column("text")
        sizes = pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW
        for row_slice in slice_by_budget(sizes, max_bytes):
            yield batch[row_slice], texts[row_slice].to_pylist()
    batch = texts = None
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS so idle workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that exceed the budget by less than their last item's cost."""
    offsets = group_offsets(offsets_from_counts(costs)[:-1] // budget).tolist()
    return (slice(start, stop) for start, stop in pairwise(offsets))


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no key spans multiple batches."""
    pending = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        if last_group_start := group_offsets(pending[key].to_numpy())[-2]:
            yield pending[:last_group_start]
            pending = pending[last_group_start:]
    if pending is not None:
        yield pending


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def offsets_from_counts(counts: Iterable[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - offsets_from_counts(counts)[group_ids]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from row offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """Build an Arrow binary array from byte offsets into the ``data`` buffer."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
