"""Queries that load, repair and audit the staging table. Jobs that modify it work on a copy of ``staged_rates``."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratemill.operators import staging_audits
from ratemill.operators.staging import classify_changes, incremental_cutoff, stage_rates
from ratemill.plans import loads
from ratemill.plans.daily import RAW_TABLE, run_transform
from ratemill.queries.reporting_date import RUN_TIME
from ratemill.sources.raw_tables import RawTable
from ratemill.sources.staging_table import StagingTable
from ratemill.sources.tables import choose_partition_grain, read_table
from ratemill.sources.workspace import new_folder

LAST_QUARTER_START = date(2025, 4, 1)
LAST_QUARTER_END = date(2025, 6, 30)


def staging_full_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a staging table from all raw payloads and return its rows."""
    staging = new_staging_table(spark, data_dir, "raw_payloads")
    loads.full_load(RawTable(_read_raw_payloads(spark, data_dir)), staging, run_time)
    return staging.read()


def staging_incremental_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert new days and recent corrections into the staging table and return its rows."""
    staging = copy_staging_table(spark, data_dir)
    loads.incremental_load(
        RawTable(_read_raw_payloads(spark, data_dir)), staging, run_time
    )
    return staging.read()


def staging_load_preview(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run the next incremental load and return the rows it would write, classified as new, changed or unchanged."""
    staged_rates = _read_staged_rates(spark, data_dir)
    cutoff = incremental_cutoff(staged_rates)
    updates = stage_rates(_read_raw_payloads(spark, data_dir), run_time, since=cutoff)
    return classify_changes(updates, staged_rates.filter(col("end_date") >= cutoff))


def staging_with_rates_field(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build staging rows, also using payloads with daily data under ``rates``, which ingest lands but loads ignore."""
    return stage_rates(_read_raw_payloads(spark, data_dir), run_time, accept_rates=True)


def staging_successive_runs(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Replay the last three daily runs, each on the files landed before it started, and return the staging table.

    This also tests failure recovery: the second run stops after writing its data but before committing, and is retried.
    """
    staging = copy_staging_table(spark, data_dir)
    raw_payloads = _read_raw_payloads(spark, data_dir)
    for days_ago, simulate_failure in ((2, False), (1, True), (0, False)):
        started_at = run_time - timedelta(days=days_ago)
        raw_snapshot = RawTable(raw_payloads.filter(col("landed_at") < started_at))
        if simulate_failure:
            loads.prepare_incremental_load(raw_snapshot, staging, started_at)
        loads.incremental_load(raw_snapshot, staging, started_at)
    return staging.read()


def daily_transform_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily transform (refresh, merge, publish and check) and return the 30-day summary view."""
    _read_raw_payloads(spark, data_dir).createOrReplaceTempView(RAW_TABLE)
    staging = copy_staging_table(spark, data_dir)
    return run_transform(
        RawTable.refreshed(spark, RAW_TABLE),
        staging,
        new_folder(spark, "reports"),
        run_time,
    ).summary


def staging_backfill_merge(
    spark: SparkSession,
    data_dir: str,
    first: date = LAST_QUARTER_START,
    last: date = LAST_QUARTER_END,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill a date range, applying corrections that fall outside the incremental lookback window."""
    raw = RawTable(_read_raw_payloads(spark, data_dir))
    staging = copy_staging_table(spark, data_dir)
    return loads.backfill_merge(raw, staging, first, last, run_time)


def staging_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table deduplicated by base currency and day, quarantining the removed rows."""
    return loads.repair_duplicate_keys(
        copy_staging_table(spark, data_dir), new_folder(spark, "quarantine")
    )


def staging_reconciliation(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Reconcile the staging table against a rebuild from the raw files and return the mismatched keys."""
    return staging_audits.staging_reconciliation(
        stage_rates(_read_raw_payloads(spark, data_dir), run_time),
        _read_staged_rates(spark, data_dir),
    )


def rebuild_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deadline for rebuilding from raw files and the unrecoverable day count per base currency and month."""
    return staging_audits.rebuild_horizon(
        _read_raw_payloads(spark, data_dir), _read_staged_rates(spark, data_dir)
    )


def base_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each base currency's lag behind the high-water mark, and whether incremental loads will skip its gap."""
    return staging_audits.base_freshness(_read_staged_rates(spark, data_dir))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days missing from the staging table as month-aligned chunks to refetch."""
    return staging_audits.backfill_plan(_read_staged_rates(spark, data_dir))


def new_staging_table(
    spark: SparkSession, data_dir: str, made_from: str
) -> StagingTable:
    """Create an empty staging table with a partition grain suited to the size of the ``made_from`` input table."""
    return StagingTable(
        spark,
        new_folder(spark, "staging"),
        grain=choose_partition_grain(spark, data_dir, made_from),
    )


def copy_staging_table(spark: SparkSession, data_dir: str) -> StagingTable:
    """Create a staging table populated with the rows of ``staged_rates``."""
    staging = new_staging_table(spark, data_dir, "staged_rates")
    staging.overwrite(_read_staged_rates(spark, data_dir))
    return staging


def _read_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_payloads")


def _read_staged_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_rates")
