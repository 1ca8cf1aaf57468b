"""Quantize embeddings to integers so that distances and inner products are exact and reproducible across machines.

A vector table has an integer ``vec_id`` column and a numeric array ``embedding`` column.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Null ids sort last.
NULL_ID_SENTINEL = 2**63 - 1
VECTOR_RANK_SQL = f"coalesce(bigint(vec_id), {NULL_ID_SENTINEL}L)"
# Null arrays and arrays containing a null are filtered out too, because arrays_overlap returns null for them.
IS_FINITE_SQL = "NOT arrays_overlap(cast(embedding AS array<double>), array(double('nan'), double('inf'), double('-inf')))"


def quantize_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, scale: float, dimension: int
) -> np.ndarray:
    """Return a matrix with one row of ``floor(scale * x)`` per finite embedding, zero-padded to ``dimension``."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = np.floor(pc.list_flatten(embeddings).cast(pa.float64()).to_numpy() * scale)
    if (max_abs := np.abs(values).max(initial=0)) >= (2**61 / dimension) ** 0.5:
        raise ValueError(
            f"a component of {max_abs / scale:g} is too large for 64-bit distances at scale {scale}"
        )
    quantized = np.zeros(
        (len(lengths), dimension), np.min_scalar_type(-int(max_abs) - 1)
    )
    quantized[np.arange(dimension) < lengths[:, None]] = values
    return quantized


def get_max_dimension(*embeddings: pa.Array | pa.ChunkedArray) -> int:
    """Return the largest embedding dimension in the given columns, with a minimum of 1."""
    return max(
        pc.max(pc.list_value_length(column)).as_py() or 1 for column in embeddings
    )


def select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype in which all inner products between rows of ``left`` and ``right`` are exact."""
    max_abs = [
        max(-int(matrix.min(initial=0)), int(matrix.max(initial=1)))
        for matrix in (left, right)
    ]
    bound = max_abs[0] * max_abs[1] * left.shape[1]
    return np.float32 if bound <= 2**24 else np.float64 if bound <= 2**53 else np.int64
