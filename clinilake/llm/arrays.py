"""Vectorized helpers for ragged arrays, stored as flat values plus offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run, returning 0 for empty runs."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), np.result_type(values.dtype, np.int64))
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def run_distinct_and_mode_counts(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct count and the frequency of the mode for each run of 32-bit values."""
    keys = np.sort(lengths_to_run_ids(lengths) << 32 | values.astype(np.int64))
    key_offsets = run_offsets(keys)
    run_ids = keys[key_offsets[:-1]] >> 32
    mode_counts = np.zeros(len(lengths), np.int64)
    np.maximum.at(mode_counts, run_ids, np.diff(key_offsets))
    return np.bincount(run_ids, minlength=len(lengths)), mode_counts


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in ascending key order, and the inverse indices.

    Keys must be non-negative 64-bit integers. NumPy's sort is several times faster than argsort, so
    each index is packed into the low bits of its key. A second pass resolves the few ties caused by
    truncating the keys.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 63)
    packed = (keys >> dropped_bits).view(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    order = packed & (1 << index_bits) - 1
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[order]
    offsets = run_offsets(sorted_keys)
    inverse = np.empty_like(order)
    inverse[order] = lengths_to_run_ids(np.diff(offsets))
    return order[offsets[:-1]], inverse


def split_by_weight(weights: np.ndarray, limit: int) -> np.ndarray:
    """Return offsets of runs whose total weight, excluding the last element, is below ``limit``."""
    return run_offsets(lengths_to_offsets(weights)[:-1] // limit)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(offsets, values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array with one value per run of ``data``."""
    buffers = [offsets.astype(np.int64) * data.itemsize, np.ascontiguousarray(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def flatten_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into one array of ``dtype`` and the offsets of its values."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_by_key(name: str, keys: np.ndarray, **columns: np.ndarray) -> dict:
    """Group into one row per distinct key, packing each column's values into a single binary value.

    This lets Spark shuffle a few large rows instead of one small row per value.
    """
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order])
    packed = {
        column: binary_array(values[order], offsets)
        for column, values in columns.items()
    }
    return {name: keys[order[offsets[:-1]]], **packed}
