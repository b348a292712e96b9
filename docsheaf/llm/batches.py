"""Utilities for processing Arrow batches as flat NumPy arrays on executors.

Variable-length values (segments) are stored as a flat data array and an *offsets* array: segment
``i`` is ``data[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def binary_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary array with no nulls. The bytes are not copied."""
    values = values.cast(pa.large_binary())
    _, offsets_buf, data = values.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per segment. The data is not copied."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_byte_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Iterate over the byte slices given by each pair of start and end offsets."""
    raw_bytes = data.tobytes()
    return (raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def split_segments(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Return offsets that split each segment into chunks of ``max_length`` plus any remainder."""
    n_chunks = -(-np.diff(offsets) // max_length)
    return np.append(
        np.repeat(offsets[:-1], n_chunks) + concat_ranges(0, n_chunks) * max_length,
        offsets[-1],
    )


def chunk_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` to limit task memory. Texts are never split."""
    _, offsets = binary_to_buffers(texts)
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(offsets[:-1] // target_bytes).tolist())
    )


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`chunk_slices` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"], target_bytes)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` to about ``target_bytes`` without splitting a group."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        if not len(combined):
            continue
        group_starts = run_offsets(*(combined[key].to_numpy() for key in keys))[:-1]
        byte_offsets = sum(
            _byte_offsets(column, group_starts) for column in combined.columns
        )
        split_points = group_starts[
            run_offsets(byte_offsets // target_bytes)[:-1]
        ].tolist()
        yield from (combined[start:end] for start, end in pairwise(split_points))
        pending = [combined[split_points[-1] :]]
    yield from pending


def _byte_offsets(values: pa.Array, row_indices: np.ndarray) -> np.ndarray:
    if pa.types.is_primitive(values.type):
        return row_indices * values.type.bit_width // 8
    return binary_to_buffers(values)[1][row_indices]
