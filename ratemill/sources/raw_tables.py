"""Raw payload tables: a source backed by an existing table, and a catalog table that mirrors a raw zone."""

from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from ratemill.functions.json_values import json_parse
from ratemill.sources.published_table import PublishedTable
from ratemill.sources.raw_zone import RawZone
from ratemill.sources.workspace import materialize, materialize_with_metrics

# An overwritten file keeps its name but gets a new landing timestamp.
FILE_VERSION = ["source_file", "landed_at"]


class RawSource(Protocol):
    """A source whose payloads can be listed without reading them: a :class:`RawZone` or a :class:`RawTable`."""

    def listing(self) -> DataFrame:
        """Return one row per existing file, with its ``FILE_VERSION`` columns."""

    def read(self, files: DataFrame) -> DataFrame:
        """Read the payloads for the given listing rows, keeping the listing columns."""

    def scan(self) -> DataFrame:
        """Read all payloads, along with the listing columns."""


@dataclass(frozen=True)
class RawTable:
    """A table with one row per payload file."""

    rows: DataFrame

    @classmethod
    def refreshed(
        cls, spark: SparkSession, table_name: str, complete: bool = False
    ) -> Self:
        """Refresh and load the named table or view, so newly landed files and directories are visible.

        For a partitioned catalog table, also add new partitions; ``complete`` drops those that no longer exist.
        """
        is_temporary = spark.catalog.getTable(table_name).isTemporary
        if not is_temporary and any(
            column.isPartition for column in spark.catalog.listColumns(table_name)
        ):
            spark.sql(
                f"REPAIR TABLE IDENTIFIER(:name) {'SYNC' if complete else 'ADD'} PARTITIONS",
                args={"name": table_name},
            )
        spark.catalog.refreshTable(table_name)
        return cls(spark.table(table_name))

    def listing(self) -> DataFrame:
        return self.rows.select(*FILE_VERSION)

    def read(self, files: DataFrame) -> DataFrame:
        """Read the given files, pushing down their earliest ``landed_at`` as a filter to skip older data."""
        landed_micros = unix_micros("landed_at")
        files, (min_landed_micros,) = materialize_with_metrics(
            files.select(*FILE_VERSION), "files", F.min(landed_micros)
        )
        recent_rows = self.rows.filter(
            col("landed_at") >= timestamp_micros(lit(min_landed_micros))
        )
        return recent_rows.join(files, FILE_VERSION, "left_semi")

    def scan(self) -> DataFrame:
        return self.rows


class CatalogRawTable(PublishedTable):
    """A Parquet table with one row per raw zone file, which any session can query by name without listing the zone.

    ``parsed`` is null for files that are not valid JSON. The zone itself is never modified.
    """

    COLUMNS = "source_file string, landed_at timestamp, raw_data string, parsed variant"

    def __init__(self, zone: RawZone, location: str):
        super().__init__(zone.spark, location, self.COLUMNS, "landed_at")
        self.zone = zone

    def register(self, view_name: str) -> None:
        """Refresh the table and publish it as a view."""
        self.refresh()
        self.publish(view_name)

    def refresh(self) -> None:
        """Upsert new and overwritten files and drop expired ones, rewriting only affected ``landed_at`` partitions."""
        base_version = self.current()
        listing = self.zone.listing()
        existing_files = self.read().select(*FILE_VERSION)
        new_files = listing.join(existing_files, FILE_VERSION, "left_anti").withColumn(
            "is_new", lit(True)
        )
        removed_files = existing_files.join(listing, FILE_VERSION, "left_anti")
        changes = materialize(
            new_files.unionByName(removed_files, allowMissingColumns=True), "changes"
        )
        if periods := self.periods_of(changes):
            new_rows = self.zone.read(changes.filter("is_new")).withColumn(
                "parsed", json_parse(col("raw_data"))
            )
            unchanged = self.read(periods).join(changes, "source_file", "left_anti")
            self.commit(
                self.prepare_rewrite(
                    base_version,
                    unchanged.unionByName(new_rows.select(*unchanged.columns)),
                    periods,
                )
            )
