"""Streaming file sources and the runner for streaming queries."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from foldwise.runtime import SHUFFLE_SETTING, get_parallelism, is_single_machine

# Late rows are never dropped, so state never expires. RocksDB keeps it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_as_stream(df: DataFrame, inbox_dir: str, n_batches: int = 3) -> DataFrame:
    """Backfill a streaming job: copy ``df`` to a new input directory and stream it in about ``n_batches`` micro-batches."""
    df.write.option("maxRecordsPerFile", max(1, df.count() // n_batches**2)).parquet(
        inbox_dir
    )
    n_files = len(
        df.sparkSession.read.schema(df.schema).parquet(inbox_dir).inputFiles()
    )
    return read_inbox(
        df.sparkSession, inbox_dir, df.schema, max(1, -(-n_files // n_batches))
    )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output: str
) -> None:
    """Process all input that has arrived since the last run checkpointed in ``output``."""
    settings = dict(STATE_SETTINGS)
    if is_single_machine(spark):
        # Streaming queries do not coalesce small partitions, and each partition opens its own state store.
        settings[SHUFFLE_SETTING] = str(get_parallelism(spark))
    with _settings_lock:
        # A query copies the session config when it starts. Values set by the user are not overridden.
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            query = (
                writer.option("checkpointLocation", f"{output}/progress")
                .trigger(availableNow=True)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
    query.awaitTermination()
