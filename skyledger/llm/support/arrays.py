"""Small NumPy and Arrow kernels for ragged and sorted data within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Word-level processing needs dozens of bytes of memory per byte of text, so keep slices small.
SLICE_BYTES = 2**19


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and rows that differ from the previous in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def iter_runs(*columns: np.ndarray) -> Iterator[slice]:
    """Return an iterator of slices, one per run of equal adjacent rows."""
    bounds = [*np.flatnonzero(is_run_start(*columns)).tolist(), len(columns[0])]
    return map(slice, bounds, bounds[1:])


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and item offsets of a binary array, which must not contain nulls."""
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    dtype = np.dtype(np.int64 if pa.types.is_large_binary(texts.type) else np.int32)
    offsets = np.frombuffer(
        offsets, dtype, len(texts) + 1, texts.offset * dtype.itemsize
    )
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of `values`, split at `offsets`."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [
        None,
        offsets_buffer,
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.Array:
    """Build an Arrow list array with one list per NumPy array."""
    values = np.concatenate(
        [np.zeros(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    offsets = lengths_to_offsets(np.fromiter(map(len, arrays), np.int64, len(arrays)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, each at most `target_bytes` excluding its last text."""
    _, offsets = byte_view(texts)
    return iter_runs(offsets[:-1] // target_bytes)
