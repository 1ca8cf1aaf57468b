"""Helpers for processing a text column in bounded chunks and splitting it into words without per-word Python objects."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.llm.hashing import sizes_to_offsets, hash_spans
from foldwise.runtime import map_batches, ship_package

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 256

# SQL expressions for a document's sort key (null ids last) and for a tie-breaker between texts that share an id.
DOC_RANK_SQL = f"coalesce(bigint(doc_id), {2**63 - 1}L)"
TEXT_HASH_SQL = "xxhash64(coalesce(string(text), ''))"

# Lookup tables that flag word bytes: anything but ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


class Words:
    """Word offsets for a list of UTF-8 texts, which are concatenated in ``data`` with a newline on either side of each.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at ``text_starts[t]`` and contains the words from
    ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(
        self,
        texts: list[bytes],
        word_byte_table: bytes = ALPHANUMERIC_TABLE,
        *,
        ignore_case: bool = True,
    ):
        data = b"\n".join([b"", *texts, b" " * 8])
        self.data = data.lower() if ignore_case else data
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        self.starts, self.ends = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def text_no(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` consecutive words within a single text."""
        end_text_idx = self.text_no[length - 1 :]
        return np.flatnonzero(self.text_no[: len(end_text_idx)] == end_text_idx)


def iter_text_chunks(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts in chunks of about ``target_bytes`` bytes. Nulls become empty texts."""
    chunk, buffered_bytes = [], 0
    for value in texts.cast(pa.large_binary()):
        if buffered_bytes >= target_bytes:
            yield chunk
            chunk, buffered_bytes = [], 0
        chunk.append(value.as_py() or b"")
        buffered_bytes += len(chunk[-1])
    yield chunk


def records(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def compute_text_column(
    spark: SparkSession, chunk_fn: Callable[[list[bytes]], pa.Array], data_type: str
) -> Column:
    """Return a column computed by applying ``chunk_fn`` to chunks of ``text``. No other column leaves the JVM."""
    ship_package(spark)

    @arrow_udf(data_type)
    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([chunk_fn(chunk) for chunk in iter_text_chunks(texts)])

    return apply_to_chunks(col("text").cast("string"))


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of record batches as dicts, converting only ``CHUNK_ROWS`` to Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            yield from batch.slice(start, CHUNK_ROWS).to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches. This is the inverse of ``batches_to_rows``."""
    for chunk in batched(rows, CHUNK_ROWS):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)


def flat_map_rows(
    df: DataFrame, row_fn: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``row_fn`` over the rows, passing columns as keyword arguments. For parsers that cannot be vectorized."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (result for row in batches_to_rows(batches) for result in row_fn(**row)),
            arrow_schema,
        )

    return map_batches(df, map_partition, spark_schema)
