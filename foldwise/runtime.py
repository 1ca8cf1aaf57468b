"""Spark session setup, the shared directory, and helpers to checkpoint, cache and broadcast intermediate results."""

import atexit
import gc
import io
import pickle
import re
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import NamedTuple, TypeVar

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from foldwise.files import create_file
from foldwise.limits import BROADCAST_ROWS, TASK_ROWS

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
MAX_BROADCAST_BYTES = 512 << 20
MAX_CONCURRENT_JOBS = 8

_setup_lock = threading.RLock()
_supplied_contexts = weakref.WeakSet()


def session_builder(app_name: str = "foldwise") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The jobs also work with any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Iterative jobs plan the same small queries repeatedly. These three settings reduce that overhead.
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def is_single_machine(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory removed at process exit.
    """
    context = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = context.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not shared_dir:
            if not is_single_machine(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="foldwise-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            shared_dir = temp_dir.name
        if not checkpoint_dir:
            context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_compressed(rows: DataFrame) -> DataFrame:
    """Materialize large data as compressed Parquet. Uses far less disk than `materialize` but loses partitioning."""
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


class PinnedRows(NamedTuple):
    """A persisted DataFrame, split into ``n_tasks`` partitions by the integer column ``key``."""

    rows: DataFrame
    key: str
    n_tasks: int

    def beside(self, other: DataFrame) -> DataFrame:
        """Co-partition ``other`` with these rows so that aggregations and joins on the key need no further shuffle."""
        return other.repartitionById(self.n_tasks, self.key)


@contextmanager
def pinned(rows: DataFrame, key: str, n_tasks: int) -> Iterator[PinnedRows]:
    """Partition, sort and persist ``rows`` for repeated joins on ``key``. Lost partitions are recomputed."""
    # With a single partition, Spark would reshuffle the data for every join.
    n_tasks = max(2, n_tasks)
    cached_df = rows.repartitionById(n_tasks, key).sortWithinPartitions(key).persist()
    try:
        cached_df.count()
        yield PinnedRows(cached_df.hint("merge"), key, n_tasks)
    finally:
        cached_df.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a full-table shuffle."""
    return max(get_parallelism(spark), int(spark.conf.get(SHUFFLE_SETTING)))


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for an expensive stage: at least one per core, scaling up with ``n_rows``."""
    return max(
        get_parallelism(spark),
        min(get_shuffle_partitions(spark), n_rows // TASK_ROWS.of(spark)),
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Larger scans are returned unchanged."""
    min_partitions = get_parallelism(rows.sparkSession)
    return (
        rows.repartition(min_partitions)
        if rows.rdd.getNumPartitions() < min_partitions
        else rows
    )


def materialize_rebalanced(
    rows: DataFrame, fan_out: int = 1, n_rows: int | None = None
) -> DataFrame:
    """Materialize rows that each cost ``fan_out`` times as much to process as an ordinary row.

    Inputs too small to saturate the cluster are first repartitioned evenly, one partition per task.
    Triggers a count unless ``n_rows`` is provided.
    """
    spark = rows.sparkSession
    n_rows = rows.count() if n_rows is None else n_rows
    has_enough_rows = n_rows >= get_shuffle_partitions(spark) * TASK_ROWS.of(spark)
    return materialize(
        rows
        if has_enough_rows
        else rows.repartition(estimate_num_tasks(spark, n_rows * fan_out))
    )


def broadcast_if_small(table: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the broadcast limit; larger tables use a shuffle join."""
    return (
        broadcast(table) if n_rows <= BROADCAST_ROWS.of(table.sparkSession) else table
    )


def broadcast_value(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object whose size the caller has bounded. Raises if it still exceeds `MAX_BROADCAST_BYTES`."""
    size_bytes = len(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))
    if size_bytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{size_bytes} bytes are too many to broadcast; lower the spark.foldwise limits"
        )
    return spark.sparkContext.broadcast(value)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it does not have to be installed there."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        # If the package is not a directory, it was imported from an archive already shipped by ``--py-files``.
        if context in _supplied_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        context.addPyFile(
            create_file(
                spark, f"{scratch_path(spark, package_dir.name)}.zip", buffer.getvalue()
            )
        )
        _supplied_contexts.add(context)


def with_positional_names(rows: DataFrame) -> DataFrame:
    """Rename columns by position, since PySpark's Arrow functions reject dotted names. Tasks restore the originals."""
    return rows.toDF(*(f"_{position}" for position in range(len(rows.columns))))


@cache
def _exempt_modules_from_gc() -> None:
    """Freeze live objects. Workers run GC after every task, and scanning imported modules costs more than a short task."""
    gc.freeze()


def map_batches(
    rows: DataFrame, task: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that depends on this package."""
    ship_package(rows.sparkSession)
    column_names = rows.columns

    def run_task(batches: Iterator) -> Iterator:
        yield from task(batch.rename_columns(column_names) for batch in batches)
        _exempt_modules_from_gc()

    return (
        rows
        if all(map(str.isidentifier, column_names))
        else with_positional_names(rows)
    ).mapInArrow(run_task, schema)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
