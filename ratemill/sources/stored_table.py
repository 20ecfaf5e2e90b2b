"""Parquet tables with atomic commits, so an interrupted job cannot corrupt them.

Plain Parquet has no ``MERGE``, and overwriting a folder in place loses rows if the job stops halfway. So Spark
always writes to a new folder, and a small commit file then records which folders make up the table::

    <location>/data/write=<id>/period=2025-07-01/*.parquet
    <location>/_commits/0000000007.json

Readers always see a consistent snapshot. Nothing is deleted. A table must have one writer at a time. A commit
prepared from a stale version is rejected, but on an object store two simultaneous commits can both succeed.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error
from pyspark.sql.types import DateType, StructType

from ratemill.functions.dates import month_start, utc_date
from ratemill.operators.merge import upsert
from ratemill.settings import table_grain
from ratemill.sources.files import SharedPath
from ratemill.sources.workspace import IntermediateResult

COMMIT_FOLDER = "_commits"
PERIOD = "period"
GRAINS = ("month", "day")


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the folder of each partition, the column names, and metadata committed with the data."""

    number: int = 0
    parts: Mapping[str, str] = field(default_factory=dict)
    columns: Sequence[str] = ()
    notes: Mapping[str, str | int] = field(default_factory=dict)


def last_version(spark: SparkSession, location: str) -> TableVersion:
    """Return the latest committed version of the table at ``location``, or version 0 if it has no commits."""
    folder = f"{location}/{COMMIT_FOLDER}"
    commits = [
        name for name in SharedPath(spark, folder).names() if name.endswith(".json")
    ]
    return (
        TableVersion(**json.loads(SharedPath(spark, f"{folder}/{commits[-1]}").read()))
        if commits
        else TableVersion()
    )


class StoredTable:
    """A table of named partitions, such as one per batch or run. Writing a partition again overwrites it."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType | str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._last_seen: TableVersion | None = None

    def current(self) -> TableVersion:
        """Return the latest committed version, cached until another writer commits."""
        if (
            self._last_seen is None
            or self._commit_file(self._last_seen.number + 1).exists()
        ):
            self._last_seen = last_version(self.spark, self.location)
        return self._last_seen

    def exists(self) -> bool:
        return self.current().number > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all partitions, or only the given ones. Later commits do not affect the result."""
        return self._scan(self.current(), partitions, self.schema)

    def put(self, partition: str, df: DataFrame) -> None:
        """Write ``df`` as one partition. Retries with the same partition name are idempotent."""
        base, folder = self.current(), self._new_folder()
        df.select(*self.schema.names).write.parquet(f"{self.location}/{folder}")
        self.commit(
            TableVersion(
                base.number + 1,
                {**base.parts, partition: folder},
                self.schema.names,
                base.notes,
            )
        )

    def commit(self, version: TableVersion) -> None:
        """Commit a prepared version. Raises ``FileExistsError`` if another writer committed first."""
        self._commit_file(version.number).create(json.dumps(asdict(version)).encode())
        self._last_seen = version

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the table or its views. Expire them only when no job is running."""
        used = {
            folder.split("/")[1]
            for version in self._versions_in_use()
            for folder in version.parts.values()
        }
        return [
            f"{self.location}/data/{name}"
            for name in self._path("data").names()
            if name not in used
        ]

    def _versions_in_use(self) -> list[TableVersion]:
        return [self.current()]

    def _scan(
        self,
        version: TableVersion,
        partitions: Collection[str] | None,
        schema: StructType,
    ) -> DataFrame:
        if version.parts and list(version.columns) != self.schema.names:
            # Reading would fill the missing columns with nulls, and a merge would then persist them.
            raise ValueError(
                f"{self.location} has the columns {version.columns}, not {self.schema.names}"
            )
        folders = [
            folder
            for name, folder in version.parts.items()
            if partitions is None or name in partitions
        ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.location}/data"
        )
        return reader.parquet(
            *(f"{self.location}/{folder}" for folder in folders)
        ).select(*schema.names)

    def _commit_file(self, version_number: int) -> SharedPath:
        return self._path(f"{COMMIT_FOLDER}/{version_number:010d}.json")

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{relative_path}")

    @staticmethod
    def _new_folder() -> str:
        return f"data/write=w{uuid4().hex}"


class DatedTable(StoredTable):
    """A table partitioned by the month or day of one column. A change rewrites only the affected partitions.

    The ``prepare_*`` methods write the data and return a version, which takes effect with :meth:`commit`.
    ``grain`` defaults to the session setting and applies only to new tables; an existing table keeps its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        dated_by: str,
        grain: str | None = None,
    ):
        super().__init__(spark, location, schema)
        self.dated_by = dated_by
        self.grain = self.current().notes.get("grain", grain or table_grain(spark))
        if self.grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, not {self.grain!r}")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        base = self.current()
        self.commit(self.prepare_rewrite(base, df, base.parts))

    def upsert(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        reaching_back_to: Column | None = None,
    ) -> None:
        """Replace all existing rows that share a key with an update, and insert the other updates."""
        self.commit(self.prepare_upsert(updates, keys, reaching_back_to))

    def prepare_upsert(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        reaching_back_to: Column | None = None,
    ) -> TableVersion:
        """Write the data for an :meth:`upsert` and return the uncommitted version."""
        if self.dated_by not in keys and reaching_back_to is None:
            raise ValueError(
                f"A key without {self.dated_by} can change its period, so it needs reaching_back_to"
            )
        return self.prepare_merge(updates, partial(upsert, keys=keys), reaching_back_to)

    def prepare_merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        reaching_back_to: Column | None = None,
    ) -> TableVersion:
        """Rewrite the partitions affected by ``updates`` as ``merge_fn(existing, updates)``.

        If an update can affect rows with other dates, ``reaching_back_to`` gives the earliest such date, and all
        partitions from that date onward are rewritten.
        """
        base = self.current()
        if not base.parts:
            return self.prepare_rewrite(
                base, merge_fn(self._scan(base, None, self.schema), updates), ()
            )
        with IntermediateResult("updates") as intermediate:
            updates = intermediate.store(updates)
            if reaching_back_to is None:
                periods = self.periods_of(updates)
            else:
                start_periods = self.periods_of(
                    updates.select(reaching_back_to.alias(self.dated_by))
                )
                periods = {
                    period
                    for period in base.parts
                    if start_periods and period >= min(start_periods)
                }
            return self.prepare_rewrite(
                base, merge_fn(self._scan(base, periods, self.schema), updates), periods
            )

    def prepare_rewrite(
        self, base: TableVersion, df: DataFrame, replaced_periods: Collection[str]
    ) -> TableVersion:
        """Write ``df`` and return an uncommitted version in which it overwrites ``replaced_periods`` of ``base``.

        The rebalance hint produces one file for a small partition and splits a large one across tasks as needed.
        """
        folder = self._new_folder()
        (
            df.select(*self.schema.names, self._period().alias(PERIOD))
            .hint("rebalance", PERIOD)
            .sortWithinPartitions(PERIOD, self.dated_by)
            .write.partitionBy(PERIOD)
            .parquet(f"{self.location}/{folder}")
        )
        partitions = {
            period: path
            for period, path in base.parts.items()
            if period not in replaced_periods
        }
        for name in self._path(folder).names():
            column, _, period = name.partition("=")
            if column != PERIOD:
                continue
            if period in partitions:
                raise ValueError(
                    f"Rows dated {period} would hide stored rows that are not being replaced"
                )
            partitions[period] = f"{folder}/{name}"
        return TableVersion(
            base.number + 1,
            partitions,
            self.schema.names,
            {**base.notes, "grain": self.grain},
        )

    def periods_of(self, df: DataFrame) -> set[str]:
        """Return the distinct periods in ``df``. Collecting is safe, as there is at most one per calendar day."""
        return {
            period
            for (period,) in df.select(self._period().cast("string"))
            .distinct()
            .collect()
        }

    def _period(self) -> Column:
        day = col(self.dated_by)
        if self.schema[self.dated_by].dataType != DateType():
            day = utc_date(day)
        period = month_start(day) if self.grain == "month" else day
        return coalesce(
            period,
            raise_error(f"{self.dated_by} must not be null in a table dated by it"),
        )
