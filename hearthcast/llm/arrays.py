"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text that a task processes at a time. A longer text is never split across chunks.
CHUNK_BYTES = 1 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``n_bytes`` in their ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(mark_run_starts(offsets(sizes)[:-1] // n_bytes))
        for start, end in zip(chunk_starts, [*chunk_starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, replacing nulls with empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def mark_first_seen(keys: Iterable[Hashable], seen: set) -> np.ndarray:
    """Return a mask of the first occurrence of each key not already in ``seen``. Updates ``seen`` in place."""
    is_new = []
    for key in keys:
        is_new.append(key not in seen)
        seen.add(key)
    return np.array(is_new, bool)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the prefix sums modulo 2**64, with a leading zero."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=sums[1:])
    return sums


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment modulo 2**64. Empty segments sum to zero."""
    return np.diff(prefix_sums(values)[bounds])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine named columns into a struct array."""
    return pa.record_batch(fields).to_struct_array()
