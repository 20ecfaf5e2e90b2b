"""Start streaming jobs and write their micro-batches to stored tables with exactly-once semantics."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratemill.sources.stored_table import DatedTable, TableVersion

# State is unbounded without a watermark, so keep it on disk in RocksDB unless the session configures otherwise.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition. It resumes from ``checkpoint`` on every start, and ``read`` returns its output.

    The optional ``discover`` callback runs on every start to find input that Spark's built-in sources would miss.
    """

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    read: Callable[[], DataFrame]
    discover: Callable[[], None] | None = None

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or with ``availableNow`` if omitted.

        ``partitions`` sets the number of state partitions, which Spark fixes on the first start.
        """
        if self.discover:
            self.discover()
        settings = {
            key: value
            for key, value in STATE_DEFAULTS.items()
            if self.spark.conf.get(key, None) is None
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writer = (
            self.writer.trigger(processingTime=interval)
            if interval
            else self.writer.trigger(availableNow=True)
        )
        # A query copies the session's settings when it starts, so they can be restored immediately.
        with _override_session_conf(self.spark, settings):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def run(self, interval: str | None = None) -> None:
        """Start the job and block until all available input is processed, or indefinitely if ``interval`` is set."""
        while interval and self.discover:
            self.start().awaitTermination()
            time.sleep(
                self.spark.range(1)
                .select(expr(f"INTERVAL {interval}"))
                .first()[0]
                .total_seconds()
            )
        self.start(interval).awaitTermination()

    def drain(self, partitions: int | None = None) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.start(partitions=partitions).awaitTermination()
        return self.read()


def get_checkpoint_path(location: str) -> str:
    """Return the checkpoint path, nested in the output location so the two are kept or deleted together."""
    return f"{location.rstrip('/')}/_checkpoint"


def build_foreach_batch_job(
    stream: DataFrame,
    output_mode: str,
    handler: BatchHandler,
    location: str,
    read_output: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that passes each micro-batch to ``handler`` using the given output mode."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
    return StreamJob(
        stream.sparkSession, writer, get_checkpoint_path(location), read_output
    )


def build_upsert_job(
    aggregated_df: DataFrame,
    table: DatedTable,
    keys: Sequence[str],
    reaching_back_to: Column | None = None,
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into ``table`` by key, so replaying a batch is idempotent."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, keys, reaching_back_to)

    return build_foreach_batch_job(
        aggregated_df, "update", upsert_batch, table.location, table.read
    )


def make_idempotent_handler(
    table: DatedTable, prepare_fn: Callable[[DataFrame], TableVersion]
) -> BatchHandler:
    """Return a batch handler that applies non-idempotent changes, such as count increments, exactly once.

    The batch ID is committed atomically with the data, and batches that are already committed are skipped.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.current().notes.get("last_batch", -1):
            # Stateful operators commit their state only when their output is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        version = prepare_fn(batch_df)
        table.commit(replace(version, notes={**version.notes, "last_batch": batch_id}))

    return handle_batch


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
