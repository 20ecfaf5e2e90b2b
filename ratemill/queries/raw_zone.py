"""Queries for raw zone payloads, files and lifecycle rules."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from ratemill.operators import payloads, raw_audits, retention
from ratemill.plans import archives
from ratemill.plans.daily import RAW_TABLE
from ratemill.queries.reporting_date import TODAY
from ratemill.sources.raw_tables import CatalogRawTable
from ratemill.sources.raw_zone import RawZone
from ratemill.sources.tables import read_table
from ratemill.sources.workspace import new_folder

FIRST_LISTING_TIME = datetime(2025, 6, 15, tzinfo=UTC)


def payload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the base currency, revision time and other header fields from each parseable payload."""
    return payloads.payload_headers(_read_raw_payloads(spark, data_dir))


def flatten_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten payloads into well-formed quotes, one row per file, day and currency pair."""
    return payloads.flatten_quotes(_read_raw_payloads(spark, data_dir))


def rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the files, days and entries that staging skips, and return them with their rejection reasons."""
    return archives.quarantine_rejects(
        _read_raw_payloads(spark, data_dir), new_folder(spark, "quarantine")
    ).drop("raw_text")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-level payload fields and their JSON types by month."""
    return raw_audits.payload_schema_drift(_read_raw_payloads(spark, data_dir))


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each raw file contributes to staging, and whether it contains days outside its partition."""
    return raw_audits.raw_file_audit(_read_raw_payloads(spark, data_dir))


def raw_zone_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw files into a table of deduplicated quotes and summarize it per base currency and month."""
    return raw_audits.describe_compacted(
        archives.compact_raw_zone(
            _read_raw_payloads(spark, data_dir), new_folder(spark, "quotes")
        )
    )


def raw_zone_refresh(
    spark: SparkSession, data_dir: str, first_listing: datetime = FIRST_LISTING_TIME
) -> DataFrame:
    """Restore the payloads as files and count the raw table's files per month partition before and after a refresh.

    The table is registered after restoring the files that landed before ``first_listing``, and refreshed after
    restoring the rest.
    """
    zone = RawZone(spark, new_folder(spark, "raw"))
    raw_payloads = _read_raw_payloads(spark, data_dir)
    table = CatalogRawTable(zone, new_folder(spark, "raw-table"))
    is_first_batch = col("landed_at") < first_listing

    zone.restore(raw_payloads.filter(is_first_batch))
    table.register(RAW_TABLE)
    inventory_before = raw_audits.folder_inventory(spark.table(RAW_TABLE)).select(
        "folder_month", "files"
    )
    zone.restore(raw_payloads.filter(~is_first_batch))
    table.refresh()
    inventory_after = raw_audits.folder_inventory(
        spark.table(RAW_TABLE)
    ).withColumnRenamed("files", "files_after")
    return inventory_after.join(inventory_before, "folder_month", "left").select(
        "folder_month",
        zeroifnull("files").alias("files_before"),
        "files_after",
        "unparsed_files",
        "text_bytes",
    )


def retention_report(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report the lifecycle action for each raw object version: keep, transition to colder storage or expire."""
    report = _build_retention_report(spark, data_dir, today)
    return report.select(
        "version_id", *retention.OBJECT_KEY, "is_current", "age_days", "action"
    )


def storage_by_action(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Summarize raw storage per bucket and lifecycle action, including bytes used by rewrites of unchanged content."""
    return retention.storage_by_action(_build_retention_report(spark, data_dir, today))


def _read_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_payloads")


def _build_retention_report(
    spark: SparkSession, data_dir: str, today: date
) -> DataFrame:
    return retention.retention_report(
        read_table(spark, data_dir, "object_versions"), today
    )
