"""A merge-on-read Parquet table with one current row per key, updated by batch upserts.

Each merge writes only its own batch to a new version directory, which becomes visible once Spark marks it
complete. Reads select the highest-precedence row per key. Periodically, a merge compacts the table into a full
snapshot instead, which bounds the number of directories per read. Nothing is modified in place, so a failure at
any point leaves the previous state readable. Versions older than the latest snapshot are never read again. The
table never deletes them, but `UpsertTable.expired` lists those that are safe to remove.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from foldwise.files import iter_completed_folders
from foldwise.sources.reports import write_table
from foldwise.sources.tables import create_small_df

CHANGES_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class UpsertTable:
    """A table whose current row for each ``key`` is the one with the highest ``precedence`` column values.

    Merges are therefore idempotent, and batches may arrive in any order. Assumes a single writer at a time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    precedence: tuple[str, ...]

    def _newest_first(self) -> Iterator[str]:
        return (
            name
            for name in iter_completed_folders(self.spark, self.path)
            if re.fullmatch(r"\d{12}-\w+", name)
        )

    def _live_versions(self, n_snapshots: int = 1) -> list[str]:
        """List the last ``n_snapshots`` committed snapshots, if any, and later changes. Older versions are not opened."""
        versions = []
        for name in self._newest_first():
            versions.append(name)
            if not (n_snapshots := n_snapshots - name.endswith("snapshot")):
                break
        return versions[::-1]

    def expired(self, keep_snapshots: int = 2) -> list[str]:
        """List the directories that are safe to delete if readers may still use the last ``keep_snapshots`` snapshots."""
        retained_versions = self._live_versions(max(1, keep_snapshots))
        return [
            f"{self.path}/{name}"
            for name in self._newest_first()
            if retained_versions and name < retained_versions[0]
        ]

    def _current(self, rows: DataFrame) -> DataFrame:
        precedence_window = Window.partitionBy(*self.key).orderBy(
            *map(desc, self.precedence)
        )
        return (
            rows.withColumn("_place", row_number().over(precedence_window))
            .filter("_place = 1")
            .drop("_place")
        )

    def _stored(self, versions: list[str]) -> DataFrame:
        if not versions:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in versions)
        )

    def read(self) -> DataFrame:
        """Return the current row for each key, or an empty DataFrame before the first merge."""
        return self._current(self._stored(self._live_versions()))

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch. Its rows supersede stored rows with the same key and lower precedence."""
        versions = self._live_versions()
        next_version = int(versions[-1].split("-")[0]) + 1 if versions else 0
        rows = batch.select(*self.schema.names)
        version_type = "changes"
        if len(versions) >= CHANGES_PER_SNAPSHOT:
            rows = self._current(rows.unionByName(self._stored(versions)))
            version_type = "snapshot"
        write_table(rows, self.path, f"{next_version:012d}-{version_type}")
