"""Tuning settings read from the Spark session. They affect execution plans but never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A positive integer setting that can be overridden per session, for example with ``--conf``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Approximate minimum number of rows per slice when splitting a skewed group.
MIN_SLICE_ROWS = ConfigLimit("spark.ratemill.minSliceRows", 16_384)
# Maximum number of quotes per day or month that a single task processes as an in-memory graph.
MAX_TASK_LINKS = ConfigLimit("spark.ratemill.maxTaskLinks", 1_000_000)
# Tile side length for pairwise currency comparisons.
TILE_ROWS = ConfigLimit("spark.ratemill.tileRows", 1_024)

# Target bytes per task when scanning a large input.
SCAN_BYTES_PER_TASK = 128 * 1024 * 1024


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the session is sized for, even before its executors have started."""
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch: one full scan task per core."""
    return parallelism(spark) * SCAN_BYTES_PER_TASK


def table_grain(spark: SparkSession) -> str:
    """Return the partition grain of new dated tables: ``day`` (smaller rewrites for late data) or ``month``."""
    return spark.conf.get("spark.ratemill.tableGrain", "day")
