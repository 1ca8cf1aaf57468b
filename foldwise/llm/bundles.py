"""Many integer records as one row, compressed byte by byte, so that shuffling a word costs about its entropy."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.llm.hashing import sizes_to_offsets
from foldwise.llm.texts import rows_to_batches
from foldwise.runtime import map_batches, get_shuffle_partitions

BUNDLE_SCHEMA = "struct<size: int, fields: array<array<binary>>>"
TASKS_PER_PARTITION = 16
# The settings M_TRIM_THRESHOLD and M_MMAP_THRESHOLD of the C library's allocator, by their numbers.
_ALLOCATOR_THRESHOLDS = {-1: 256 << 20, -3: 32 << 20}


def bundled(*fields: np.ndarray) -> dict:
    """A `BUNDLE` of equally long arrays of integers. Small ones that are not negative take the least room."""

    def planes(values: np.ndarray) -> list[bytes]:
        data = np.ascontiguousarray(values, "<i8").view("<u8")
        n_bytes = -(-int(data.max(initial=0)).bit_length() // 8)
        return [
            pa.compress(data.view(np.uint8)[at::8].copy(), "zstd", asbytes=True)
            for at in range(n_bytes)
        ]

    return {"size": len(fields[0]), "fields": [planes(values) for values in fields]}


def unpack_bundles(*bundles: dict) -> list[np.ndarray]:
    """The records of some bundles one after the other, as an array per field."""
    bounds = sizes_to_offsets([own["size"] for own in bundles])
    fields = [np.zeros((bounds[-1], 8), np.uint8) for _ in bundles[0]["fields"]]
    for own, start, end in zip(bundles, bounds, bounds[1:]):
        for field, planes in zip(fields, own["fields"]):
            for at, plane in enumerate(planes):
                field[start:end, at] = np.frombuffer(
                    pa.decompress(plane, own["size"], "zstd"), np.uint8
                )
    return [field.view("<i8").ravel() for field in fields]


def xor_delta_encode(values: np.ndarray) -> np.ndarray:
    """The bits in which each value differs from the one before. They are few if the values are mostly sorted."""
    return values ^ np.r_[0, values[:-1]]


def xor_delta_decode(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.accumulate(bits)


def repartition_by_group(rows: DataFrame, group: str, n_groups: int) -> DataFrame:
    """Give each value of the integer column ``group`` a task of its own, or else each task equally many."""
    return rows.repartitionById(
        max(
            2,
            min(
                n_groups,
                TASKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
            ),
        ),
        group,
    )


@cache
def reuse_freed_memory() -> None:
    """Let this worker keep the memory of its block-sized arrays for the next block.

    By default it goes back to the system and is faulted in afresh, which on a virtual machine can outweigh the work.
    """
    if mallopt := sys.platform == "linux" and getattr(
        ctypes.CDLL(None), "mallopt", None
    ):
        for setting, size in _ALLOCATOR_THRESHOLDS.items():
            mallopt(setting, size)


def map_large_rows(
    rows: DataFrame, task: Callable[[Iterator[dict]], Iterable[list[dict]]], schema: str
) -> DataFrame:
    """Run ``task`` over each partition's rows, one at a time. Each list of rows that it gives is sent on at once."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for some in task(
            batch.slice(at, 1).to_pylist()[0]
            for batch in batches
            for at in range(len(batch))
        ):
            yield from rows_to_batches(some, arrow_schema)
        pa.default_memory_pool().release_unused()

    return map_batches(rows, run, struct)
