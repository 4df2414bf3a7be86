"""Ragged arrays backed by flat NumPy arrays. List `i` is `values[offsets[i]:offsets[i + 1]]`."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + lengths[i])`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key changes."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, size: int
) -> pa.ListArray:
    """Build an Arrow array of `size` lists. Values must be sorted by parent index."""
    offsets = np.searchsorted(parent_indices, np.arange(size + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each list into one binary value to avoid per-element serialization in Spark."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a null-free binary or string column. Inverse of `pack`."""
    packed = packed.cast(pa.large_binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    if not len(packed):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(packed) + 1, 8 * packed.offset
    )
    values = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
        dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
