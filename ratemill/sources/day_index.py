"""An index of the dates in each raw file, used for file pruning during loads.

File paths do not reliably indicate which dates a file contains, so each file version is read once and its dates are
indexed. Later runs need only one listing, one scan of this narrow table, and reads of new or requested files.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_union, coalesce, col, exists

from ratemill.functions.dates import is_in_dates, is_in_date_range
from ratemill.operators.payloads import extract_candidate_dates
from ratemill.sources.raw_tables import RawSource
from ratemill.sources.stored_table import StoredTable
from ratemill.sources.workspace import materialize

# File metadata columns that a source listing may provide, and the columns that the index adds.
LISTING_COLUMNS = {
    "source_file": "string",
    "landed_at": "timestamp",
    "size_bytes": "bigint",
    "stored_as": "string",
}
INDEX_COLUMNS = {"days": "array<date>", "last_day": "date"}


class DayIndex:
    """An index with one row per raw source file. It contains only derived data and is rebuilt if lost."""

    def __init__(self, spark: SparkSession, source: RawSource, location: str):
        self.source = source
        self.table = StoredTable(
            spark,
            location,
            ", ".join(map(" ".join, (LISTING_COLUMNS | INDEX_COLUMNS).items())),
        )

    def refresh(self, on_change: Callable[[DataFrame], None] | None = None) -> None:
        """Index the dates of new and overwritten files, and remove entries for expired files.

        If any files are new or overwritten, ``on_change`` receives their rows before the index is written, with
        ``days`` covering both the new and the previous content. Delivery is at-least-once: if the job stops between
        the two steps, the next refresh reports the files again.
        """
        indexed_files = self.table.read()
        if not (on_change or self.table.exists()):
            self._store(indexed_files, _with_days(self.source.scan()))
            return
        listing = self.source.listing()
        unchanged = indexed_files.join(listing, listing.columns, "left_semi")
        updates = materialize(
            _with_days(
                self.source.read(
                    listing.join(indexed_files, listing.columns, "left_anti")
                )
            ),
            "days",
        )
        has_updates = not updates.isEmpty()
        if has_updates and on_change:
            changes = updates.join(
                indexed_files.select("source_file", col("days").alias("before")),
                "source_file",
                "left",
            )
            on_change(
                changes.withColumn(
                    "days", array_union("days", coalesce("before", "days"))
                ).drop("before")
            )
        if has_updates or unchanged.count() < indexed_files.count():
            self._store(unchanged, updates)

    def between(self, start_date: date, end_date: date | None = None) -> DataFrame:
        """Read the payloads of files that contain a date in the inclusive range."""
        has_day_in_range = exists(
            "days", lambda day: is_in_date_range(day, start_date, end_date)
        )
        return self.source.read(
            self.table.read()
            .filter((col("last_day") >= start_date) & has_day_in_range)
            .drop("days")
        )

    def on_days(self, days: Collection[date]) -> DataFrame:
        """Read the payloads of files that contain any of the given dates."""
        return self.source.read(
            self.table.read()
            .filter(exists("days", lambda day: is_in_dates(day, days)))
            .drop("days")
        )

    def _store(self, unchanged: DataFrame, updates: DataFrame) -> None:
        self.table.put(
            "all",
            unchanged.unionByName(updates, allowMissingColumns=True).hint("rebalance"),
        )


def _with_days(payloads: DataFrame) -> DataFrame:
    metadata_columns = [name for name in LISTING_COLUMNS if name in payloads.columns]
    return payloads.select(
        *metadata_columns, extract_candidate_dates(payloads).alias("days")
    ).withColumn("last_day", array_max("days"))
