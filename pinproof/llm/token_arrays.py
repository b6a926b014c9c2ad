"""Executor-side helpers for storing batches of texts or token ids as flat arrays with offsets."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ID_TYPE = np.dtype("<u4")


class Tokens(NamedTuple):
    """Flattened token ids for a batch. Text ``i`` has ``ids[bounds[i] : bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    def only(self, mask: np.ndarray) -> "Tokens":
        """Keep the tokens of texts selected by ``mask``, leaving the other texts empty."""
        counts = np.diff(self.bounds)
        return Tokens(
            self.ids[np.repeat(mask, counts)], sizes_to_offsets(counts * mask)
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def as_binary(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``bounds``."""
    offsets = bounds.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary(
    values: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``as_binary``, returning the data and bounds of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def concat_parts(parts: pa.Array, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Concatenate the parts between each pair of consecutive ``bounds``."""
    data, offsets = from_binary(parts)
    return as_binary(data, offsets[bounds])


def prepend_space(texts: pa.Array) -> pa.LargeBinaryArray:
    """Prepend a space to each non-empty text."""
    data, bounds = from_binary(texts)
    is_non_empty = np.diff(bounds) > 0
    prefixed = np.insert(data, bounds[:-1][is_non_empty], ord(" "))
    return as_binary(prefixed, bounds + sizes_to_offsets(is_non_empty))


def split_batch(
    batch: pa.RecordBatch, sizes: pa.Array, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices whose total size exceeds ``target_size`` by at most one row."""
    slice_ids = sizes_to_offsets(sizes.to_numpy())[:-1] // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)
