"""File operations that Spark's DataFrame API lacks, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Name prefixes of Spark's data files, marker files, temporary output and checksums.
SPARK_FILE_PREFIXES = ("part-", "_", ".part-", "._")


def _locate(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and host that Spark resolves it to."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path for use inside a task."""
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe=":/@"))


def create_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a new file and return its fully qualified path. Fail if the file already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return qualify_path(spark, path)


def iter_completed_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names of subdirectories with a ``_SUCCESS`` marker in descending order, checking each lazily."""
    fs, directory = _locate(spark, path)
    names = (
        [status.getPath().getName() for status in fs.listStatus(directory)]
        if fs.exists(directory)
        else []
    )
    return (
        name
        for name in sorted(names, reverse=True)
        if fs.exists(directory.suffix(f"/{name}/_SUCCESS"))
    )


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than Spark output, so that a rerun cannot delete unrelated files."""
    fs, directory = _locate(spark, path)
    for status in fs.listStatus(directory) if fs.exists(directory) else ():
        if not (name := status.getPath().getName()).startswith(SPARK_FILE_PREFIXES):
            raise FileExistsError(
                f"{path} is not an earlier output and is left alone: it holds {name}"
            )
