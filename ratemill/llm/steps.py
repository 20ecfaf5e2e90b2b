"""Checkpoint the intermediate results of long-running jobs, limiting disk usage to that of the current step."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ratemill.settings import shuffle_partitions
from ratemill.sources.workspace import ScratchFolder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class CheckpointManager:
    """Checkpoint DataFrames to shared storage, truncating lineage so that a lost executor costs at most one step.

    Checkpoints created by :meth:`store` are deleted when the ``with`` block exits.
    """

    def __init__(self, label: str):
        self._label = label
        self._folders: list[ScratchFolder] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly checkpoint ``df`` for use inside the ``with`` block."""
        self._folders.append(ScratchFolder(df.sparkSession, self._label))
        with _shuffle_cleanup_enabled(df.sparkSession):
            return self._folders[-1].fill(df)

    def result(self, df: DataFrame) -> DataFrame:
        """Eagerly checkpoint ``df`` for use until the application ends."""
        with _shuffle_cleanup_enabled(df.sparkSession):
            return ScratchFolder(df.sparkSession, self._label).fill(df)

    def bucketed_result(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Like :meth:`result`, with one bucket per shuffle partition so a join on ``keys`` shuffles only the other side.

        Spark reads bucketing metadata only from the catalog, so the files are registered as a table until it is loaded.
        """
        spark = df.sparkSession
        table_name = f"ratemill_{uuid4().hex}"
        folder = ScratchFolder(spark, self._label)
        n_buckets = shuffle_partitions(spark)
        # Use positional column names, since tables reject some names that DataFrames allow.
        renamed = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
        bucket_columns = [f"c{df.columns.index(key)}" for key in keys]
        writer = renamed.repartition(n_buckets, *bucket_columns).write.bucketBy(
            n_buckets, *bucket_columns
        )
        with _shuffle_cleanup_enabled(spark):
            writer.saveAsTable(table_name, "parquet", path=folder.path)
        try:
            return spark.table(table_name).toDF(*df.columns)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        while self._folders:
            self._folders.pop().remove()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Spark otherwise keeps a finished write's unused shuffle files until GC."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
