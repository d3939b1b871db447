"""Vectorized conversions between Arrow columns and NumPy arrays that avoid per-row Python objects."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def numbers(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a NumPy array. Numeric nulls become NaN."""
    return column.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return numbers(pc.list_value_length(lists).fill_null(0)).astype(np.int64)


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first row and wherever any key differs from the previous row."""
    start_mask = np.ones(len(keys[0]), bool)
    start_mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return start_mask


def rank_in_run(start_mask: np.ndarray) -> np.ndarray:
    """Return zero-based row numbers that restart wherever `start_mask` is true."""
    return local_indices(np.diff(np.flatnonzero(np.append(start_mask, True))))


def nth_unused_integers(excluded: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the values at `ranks` among the non-negative integers not in `excluded`, which must be ascending."""
    return ranks + np.searchsorted(
        excluded - np.arange(len(excluded)), ranks, side="right"
    )


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split the values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def split_lists(lists: pa.Array) -> list[np.ndarray]:
    """Return one NumPy view per list."""
    values = numbers(lists.flatten())
    offsets = lengths_to_offsets(list_lengths(lists)).tolist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert numeric lists (nulls become NaN) or binary values (as uint8) of length `width` to matrix rows."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        values, lengths = to_bytes(column)
    else:
        values = numbers(column.flatten())
        lengths = list_lengths(column)
    if (lengths != width).any():
        raise ValueError(f"expected {width} values in every row")
    return values.reshape(len(column), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Flatten each slice along the first axis into a list."""
    return to_lists(
        matrix.ravel(), np.full(len(matrix), np.prod(matrix.shape[1:], dtype=np.int64))
    )


def to_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary column and the length of each value, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary column from concatenated bytes and value lengths. Inverse of `to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def pack(values: np.ndarray, lengths: np.ndarray, dtype: np.dtype) -> pa.Array:
    """Cast the values to `dtype` and serialize each consecutive run as raw bytes."""
    return to_binary(values.astype(dtype).view(np.uint8), lengths * dtype.itemsize)


def unpack(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary column into flat `dtype` values and run lengths. Inverse of `pack`."""
    data, byte_lengths = to_bytes(column)
    return data.view(dtype), byte_lengths // dtype.itemsize


def join_binary(parts: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    """Concatenate consecutive binary values in groups of the given sizes."""
    data, lengths = to_bytes(parts)
    return to_binary(
        data, np.diff(lengths_to_offsets(lengths)[lengths_to_offsets(group_sizes)])
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each slice along the first axis as raw bytes."""
    bytes_per_row = matrix.itemsize * np.prod(matrix.shape[1:], dtype=np.int64)
    return to_binary(matrix.ravel().view(np.uint8), np.full(len(matrix), bytes_per_row))


def split_batches_by_rows(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split into non-empty batches of at most `max_rows` rows, for steps that expand their input."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def split_batch_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split into non-empty batches whose `row_sizes`, excluding each batch's last row, sum to less than `limit`."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(row_sizes)[:-1] // limit)
    ).tolist()
    return (batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)]))


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches such that no group spans two batches. Rows must be sorted by the numeric `keys`."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(
            run_start_mask(*(numbers(batch[key]) for key in keys))
        )[-1]
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def apply_in_chunks(
    func: Callable[..., pa.Array], chunk_size: int, *columns: pa.Array
) -> pa.Array:
    """Compute `func(*columns)` in chunks of at most `chunk_size` rows to limit peak memory use."""
    starts = range(0, max(len(columns[0]), 1), chunk_size)
    return pa.concat_arrays(
        [
            func(*(column.slice(start, chunk_size) for column in columns))
            for start in starts
        ]
    )
