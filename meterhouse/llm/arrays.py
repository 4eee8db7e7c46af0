"""NumPy helpers for ragged arrays: variable-length lists stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are processed in slices of roughly this size to bound per-task memory usage.
SLICE_BYTES = 1 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integers between consecutive ``offsets``, wrapping on overflow. Empty segments sum to 0."""
    prefix_sums = np.concatenate(
        (np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype))
    )
    return np.diff(prefix_sums[offsets])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Encode each list as a binary value, or each matrix row if ``lengths`` is omitted."""
    if lengths is None:
        lengths = np.full(len(values), values.shape[1])
    buffers = [lengths_to_offsets(lengths) * values.itemsize, values.ravel()]
    large_binary = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )
    return large_binary.cast(pa.binary())


def as_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Decode one or more equal-length binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a batch into slices of roughly ``target_bytes``, never splitting an individual text."""
    slice_ids = get_bytes_and_offsets(texts)[1][:-1] // target_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))
