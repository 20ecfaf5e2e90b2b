"""The persisted staging table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratemill.functions.codes import DEFAULT_TARGETS
from ratemill.functions.rates import get_target_codes
from ratemill.operators.staging import incremental_cutoff, staging_schema
from ratemill.sources.published_table import PublishedTable
from ratemill.sources.stored_table import StoredTable, last_version

# Loads store a raw file index alongside the table. A raw zone stream keeps a separate index in its own directory.
INDEX_FOLDER = "_day_index"
FOLLOW_FOLDER = "_follow"


class StagingTable(PublishedTable):
    """Daily rates with one row per base currency and day, partitioned by ``end_date``.

    ``targets`` defaults to the existing table's target currencies, or EUR, GBP and INR. Only a full load can change
    them. Use ``grain="month"`` when daily partitions would be too small.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        targets: Sequence[str] | None = None,
        grain: str | None = None,
    ):
        self.targets = tuple(
            targets
            or get_target_codes(last_version(spark, location).columns)
            or DEFAULT_TARGETS
        )
        super().__init__(
            spark, location, staging_schema(self.targets), "end_date", grain
        )

    def cutoff(self, lookback_days: int) -> date:
        """Return the earliest date that an incremental load may change, reading only the latest partition."""
        latest_period = sorted(self.current().parts)[-1:]
        return incremental_cutoff(self.read(latest_period), lookback_days)

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the rows in an inclusive date range, scanning only partitions that may contain them."""
        periods = [
            period
            for period in self.current().parts
            if start_date.replace(day=1) <= date.fromisoformat(period) <= end_date
        ]
        return self.read(periods).filter(col("end_date").between(start_date, end_date))

    def unused_folders(self) -> list[str]:
        """Return the obsolete directories of the table and its indexes."""
        index_paths = (
            f"{self.location}/{index_dir}"
            for index_dir in (INDEX_FOLDER, f"{FOLLOW_FOLDER}/{INDEX_FOLDER}")
        )
        indexes = (
            StoredTable(self.spark, path, "source_file string") for path in index_paths
        )
        return [
            *super().unused_folders(),
            *(folder for index in indexes for folder in index.unused_folders()),
        ]
