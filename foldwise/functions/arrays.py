"""Conversions between Spark's Arrow record batches and NumPy arrays."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.values import quoted

TARGET_TABLE_ROWS = 1 << 17


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int = TARGET_TABLE_ROWS
) -> Iterator[pa.Table]:
    """Coalesce small batches into tables of about ``rows`` rows to amortize the NumPy call overhead of each fit."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += batch.num_rows
        if n_buffered_rows >= rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Return a column as a NumPy array. Numeric nulls become NaN."""
    return table.column(name).to_numpy(zero_copy_only=False)


def to_matrix(
    table: pa.Table | pa.RecordBatch, column_names: Sequence[str]
) -> np.ndarray:
    """Stack the given columns into a matrix of doubles. Nulls become NaN."""
    matrix = np.empty((table.num_rows, len(column_names)))
    for i, name in enumerate(column_names):
        matrix[:, i] = column(table, name)
    return matrix


def append_columns(
    table: pa.Table, keep_columns: Sequence[str], new_columns: Mapping[str, object]
) -> pa.Table:
    """Select ``keep_columns`` from a table and append ``new_columns``."""
    return pa.table(
        {**{name: table.column(name) for name in keep_columns}, **new_columns}
    )


def build_appended_schema(
    rows: DataFrame, keep_columns: Sequence[str], new_columns_ddl: str
) -> str:
    """Build the DDL schema of an `append_columns` result, given the DDL of the new columns."""
    dtypes = dict(rows.dtypes)
    return ", ".join(
        [*(f"{quoted(name)} {dtypes[name]}" for name in keep_columns), new_columns_ddl]
    )


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer key with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order])) + 1
    for indices in np.split(order, starts) if len(keys) else ():
        yield int(keys[indices[0]]), indices


def chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``chunk_size`` items (minimum 1) that cover ``length`` items."""
    chunk_size = max(1, int(chunk_size))
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its run, for consecutive runs of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def offsets(sizes: np.ndarray) -> pa.Array:
    """Return the Arrow offsets for consecutive runs of the given sizes."""
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())


def packed(array: np.ndarray, sizes: Sequence[int]) -> pa.Array:
    """Serialize an array into a binary column, with one value per run of consecutive rows."""
    byte_offsets = offsets(
        np.asarray(sizes) * array.itemsize * math.prod(array.shape[1:])
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, byte_offsets.buffers()[1], pa.py_buffer(array.tobytes())],
    )


def unpacked(values: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize all values of a `packed` column into one flat array."""
    return np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), dtype)


def unique_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix and the inverse indices that reconstruct it."""
    row_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.itemsize * matrix.shape[1]}")
        .ravel()
    )
    _, first_indices, inverse = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return matrix[first_indices], inverse


def build_map_column(keys: Sequence[int], values: np.ndarray) -> pa.Array:
    """Build a ``map<int, double>`` column that uses the same keys for every row of ``values``."""
    tiled_keys = pa.array(np.tile(np.asarray(keys, np.int32), len(values)))
    return pa.MapArray.from_arrays(
        offsets(np.full(len(values), len(keys))), tiled_keys, pa.array(values.ravel())
    )
