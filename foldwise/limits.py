"""The sizes at which an operator changes from its small-input plan to its partitioned plan.

Each limit is a session setting, so a cluster can tune it to its executors' memory.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that the session config can override. A ``per_core`` default scales with the default parallelism."""

    setting: str
    default: int
    per_core: bool = False

    def of(self, spark: SparkSession) -> int:
        default = self.default * (
            spark.sparkContext.defaultParallelism if self.per_core else 1
        )
        return int(spark.conf.get(self.setting, str(default)))


# Maximum rows in the lookup table of a broadcast join.
BROADCAST_ROWS = ConfigurableLimit("spark.foldwise.broadcastRows", 50_000)
# Minimum rows per range partition, and therefore per task, when sorting.
RANGE_ROWS = ConfigurableLimit("spark.foldwise.rangeRows", 25_000)
# Maximum rows that a task holds in memory to search for neighbours, apply trees or finish a subtree.
TASK_ROWS = ConfigurableLimit("spark.foldwise.taskRows", 100_000)
# Maximum uncompressed bytes of rows sorted across all tasks for one batch of deep trees, or of a single tree.
WAVE_BYTES = ConfigurableLimit("spark.foldwise.waveBytes", 4 << 30, per_core=True)
# Maximum rows of a fit that exact neighbour search loads in full, and the maximum target cell size for larger fits.
CELL_ROWS = ConfigurableLimit("spark.foldwise.cellRows", 100_000)
# Maximum training rows, across all fits, that a neighbour search may broadcast.
BROADCAST_NEIGHBORS = ConfigurableLimit("spark.foldwise.broadcastNeighbors", 1_000_000)
# Maximum training rows per fit that any task may read directly, one cell at a time, to avoid shuffling row variants.
READ_NEIGHBORS = ConfigurableLimit("spark.foldwise.readNeighbors", 10_000_000)
# Maximum tree nodes, across all fits, that may be broadcast at once.
BROADCAST_NODES = ConfigurableLimit("spark.foldwise.broadcastNodes", 250_000)
