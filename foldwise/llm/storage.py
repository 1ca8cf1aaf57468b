"""Task-side file I/O for formats that Spark has no writer for, on any file system that PyArrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import SparkSession

from foldwise.files import resolve_arrow_path, create_file

_CLAIM_MARKER_FILE = "_STARTED"


def claim_folder(spark: SparkSession, folder: str) -> str:
    """Reserve a folder for one run's output and return its fully qualified path. Fails if it is already claimed."""
    return create_file(spark, f"{folder}/{_CLAIM_MARKER_FILE}", b"").removesuffix(
        f"/{_CLAIM_MARKER_FILE}"
    )


@contextmanager
def publish(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never publish a partial file."""
    fs, path = resolve_arrow_path(address)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = resolve_arrow_path(address)
    return fs.open_input_file(path)


def memory_map_file(address: str) -> pa.Buffer:
    """Memory-map a file on a mounted file system. Other file systems do not support mapping, so read it in full."""
    fs, path = resolve_arrow_path(address)
    with (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    ) as file:
        return file.read_buffer()
