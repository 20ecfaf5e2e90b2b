"""The raw zone: one JSON file per payload, partitioned by year and month and read as one row per file."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    raise_error,
    regexp_substr,
    sha2,
    substr,
    when,
    zeroifnull,
)

from ratemill.functions.json_values import json_parse
from ratemill.functions.paths import MONTH_PARTITION_PATTERN, escape_path, unescape_path
from ratemill.settings import SCAN_BYTES_PER_TASK, parallelism
from ratemill.sources import zone_files
from ratemill.sources.files import SharedPath
from ratemill.sources.workspace import (
    materialize,
    materialize_with_metrics,
    ship_package,
)

# Opening a file takes about as long as reading and parsing this many bytes.
FILE_OPEN_COST_BYTES = 64 * 1024


class RawZone:
    """A folder that stands for a path prefix: ``s3://bucket/raw/x.json`` lies at ``<folder>/bucket/raw/x.json``."""

    def __init__(self, spark: SparkSession, folder: str, stands_for: str = "s3://"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.stands_for = stands_for
        self._root = SharedPath(spark, folder)
        ship_package(spark)

    def land(self, files: DataFrame) -> DataFrame:
        """Write each ``body`` to its ``file_path`` and return the other columns, deduplicated, with ``is_refused``.

        Rows with the same path must be identical. Each write is atomic and overwrites any existing file, so task
        retries and job restarts are idempotent. A path that is too long for the file system is rejected without
        affecting other writes.
        """
        SharedPath(self.spark, f"{self.folder}/{zone_files.DRAFT_FOLDER}").make_folder()
        path = col("file_path")
        relative_path = when(
            path.startswith(self.stands_for),
            substr(path, lit(len(self.stands_for) + 1)),
        ).otherwise(
            raise_error(concat(path, lit(f" is outside the zone of {self.stands_for}")))
        )
        output_schema = (
            files.drop("body").schema.toNullable().add("is_refused", "boolean")
        )
        write_results = files.withColumn(
            "stored_as", escape_path(relative_path)
        ).mapInArrow(partial(zone_files.write_files, self._root.uri), output_schema)
        return materialize(write_results, "landed").distinct()

    def restore(self, payloads: DataFrame) -> DataFrame:
        """Restore files from the payloads of a raw table, for example after losing a bucket.

        Each file keeps its year and month partition and is named by a hash of its old path, so buckets can be merged.
        """
        partition_dir = coalesce(
            regexp_substr("source_file", lit(MONTH_PARTITION_PATTERN)), lit("/other/")
        )
        file_path = concat(
            lit(f"{self.stands_for}restored"),
            partition_dir,
            sha2("source_file", 256),
            lit(".json"),
        )
        return self.land(
            payloads.filter(col("raw_data") != "")
            .select(file_path, "raw_data")
            .toDF("file_path", "body")
        )

    def listing(self) -> DataFrame:
        """List the existing files with their ``source_file``, ``landed_at``, ``size_bytes`` and storage path.

        Executors traverse the directories, repartitioning at each level, so no single process holds the full listing.
        A missing root directory raises an error, so a mistyped path is not mistaken for an empty zone.
        """
        if not self._root.exists():
            raise FileNotFoundError(f"There is no raw zone at {self._root}")
        list_dirs = partial(zone_files.list_folders, self._root.uri)
        files_by_level = []
        pending_dirs = self.spark.range(1, numPartitions=1).select(
            lit("").alias("stored_as")
        )
        while pending_dirs is not None:
            level_listing = pending_dirs.mapInArrow(list_dirs, zone_files.ENTRY_SCHEMA)
            entries, (num_subdirs,) = materialize_with_metrics(
                level_listing, "listing", count_if("is_folder")
            )
            files_by_level.append(entries.filter(~col("is_folder")))
            num_tasks = min(num_subdirs, parallelism(self.spark))
            pending_dirs = (
                entries.filter("is_folder").repartition(num_tasks)
                if num_tasks
                else None
            )
        source_file = concat(
            lit(self.stands_for), unescape_path(col("stored_as"))
        ).alias("source_file")
        return reduce(DataFrame.union, files_by_level).select(
            source_file, "landed_at", "size_bytes", "stored_as"
        )

    def read(self, files: DataFrame) -> DataFrame:
        """Add each file's full text to the given listing rows as ``raw_data``. No other files are opened.

        Tasks are sized by total file size. Files that have expired since they were listed are skipped.
        """
        files, (num_files, total_bytes) = materialize_with_metrics(
            files, "files", count("*"), zeroifnull(F.sum("size_bytes"))
        )
        min_tasks = min(
            math.ceil(num_files / zone_files.FILES_PER_BATCH), parallelism(self.spark)
        )
        num_tasks = max(
            1,
            min_tasks,
            (total_bytes + num_files * FILE_OPEN_COST_BYTES) // SCAN_BYTES_PER_TASK,
        )
        output_schema = files.schema.toNullable().add("content", "binary")
        file_contents = files.repartition(num_tasks).mapInArrow(
            partial(zone_files.read_files, self._root.uri), output_schema
        )
        content = col("content")
        return (
            file_contents.filter(content.isNotNull())
            .withColumn("raw_data", content.cast("string"))
            .drop("content")
        )

    def scan(self) -> DataFrame:
        """Read every file in the zone, with its full text and its ``parsed`` JSON (null if invalid)."""
        return self.read(self.listing()).withColumn(
            "parsed", json_parse(col("raw_data"))
        )
