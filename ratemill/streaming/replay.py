"""Replay a stored table as a stream, for example to bootstrap a job's state from historical data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratemill.settings import SCAN_BYTES_PER_TASK, max_batch_bytes, parallelism
from ratemill.sources.files import SharedPath
from ratemill.sources.tables import (
    choose_partition_grain,
    scan_table,
    stream_table,
    table_path,
)
from ratemill.sources.workspace import ScratchFolder

# The arrival timestamp column of each table.
ARRIVAL_COLUMNS = {
    "ingest_requests": "submitted_at",
    "provider_responses": "received_at",
    "raw_payloads": "landed_at",
    "quote_revisions": "received_at",
    "product_prices": "recorded_at",
    "job_polls": "polled_at",
    "job_events": "published_at",
}
MIN_BATCHES = 3
# Every state partition writes files in every batch, so it needs about this much input to justify the overhead.
MIN_BYTES_PER_STATE_PARTITION = 512 * 1024


@dataclass(frozen=True)
class Replay:
    """A table replayed as a ``stream``, with state ``partitions`` and a partition ``grain`` suited to its size."""

    stream: DataFrame
    partitions: int
    grain: str


def replay_table(
    spark: SparkSession, data_dir: str, name: str, min_batches: int = MIN_BATCHES
) -> Replay:
    """Stream all rows of an input table, unchanged, in at least ``min_batches`` size-limited micro-batches.

    A table with enough files is streamed in place. One with fewer files than ``min_batches`` is first
    range-partitioned by arrival time into the shared folder.
    """
    df = scan_table(spark, data_dir, name)
    folder = table_path(data_dir, name)
    size_bytes = SharedPath(spark, folder).size()
    num_files = len(df.inputFiles())
    if num_files < min_batches:
        scratch = ScratchFolder(spark, name)
        num_files = min_batches * _estimate_task_count(spark, size_bytes)
        # Use the row index as a tiebreaker so rows with the same arrival time can be split across partitions.
        indexed_df = df.select("*", "_metadata.row_index")
        scratch.fill(
            indexed_df.repartitionByRange(
                num_files, ARRIVAL_COLUMNS[name], "row_index"
            ).drop("row_index")
        )
        folder, size_bytes = scratch.path, scratch.size()
    # Leave headroom in the byte limit so small differences in file size do not cause an extra batch.
    stream = stream_table(
        spark,
        folder,
        name,
        min(max_batch_bytes(spark), int(size_bytes / (min_batches - 0.6)) + 1),
    )
    return Replay(
        stream,
        estimate_state_partitions(spark, data_dir, name),
        choose_partition_grain(spark, data_dir, name),
    )


def estimate_state_partitions(spark: SparkSession, data_dir: str, name: str) -> int:
    """Estimate the number of state partitions for a job that consumes the named table."""
    return min(
        _estimate_task_count(
            spark, SharedPath(spark, table_path(data_dir, name)).size()
        ),
        parallelism(spark),
    )


def _estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(size_bytes // MIN_BYTES_PER_STATE_PARTITION, num_cores),
        size_bytes // SCAN_BYTES_PER_TASK,
    )
