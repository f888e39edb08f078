"""Zero-copy conversion of byte string batches between Arrow and NumPy within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` at `offsets`, given in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal True runs in `mask`, split at `boundaries`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def split_batch(
    batch: pa.RecordBatch, column: str, max_bytes: int, max_rows: int = 2**31
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most `max_rows` rows and `max_bytes` bytes in `column`.

    A row larger than `max_bytes` is yielded in its own slice.
    """
    offsets = unpack_strings(batch[column])[1]
    start = 0
    while start < len(batch):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        num_rows = max(min(rows_within_limit, max_rows), 1)
        yield batch.slice(start, num_rows)
        start += num_rows
