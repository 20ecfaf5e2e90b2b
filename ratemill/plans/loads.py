"""Load and repair jobs for the staging table. Each job updates the table in a single commit."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from ratemill.operators.quotes import DAY_KEY
from ratemill.operators.staging import (
    DEFAULT_LOOKBACK_DAYS,
    classify_changes,
    deduplicate_staging,
    stage_rates,
)
from ratemill.sources.day_index import DayIndex
from ratemill.sources.raw_tables import RawSource
from ratemill.sources.staging_table import INDEX_FOLDER, StagingTable
from ratemill.sources.stored_table import StoredTable, TableVersion
from ratemill.sources.workspace import materialize


def refresh_day_index(raw: RawSource, staging: StagingTable) -> DayIndex:
    """Refresh and return the raw file index stored alongside the staging table."""
    index = DayIndex(staging.spark, raw, f"{staging.location}/{INDEX_FOLDER}")
    index.refresh()
    return index


def full_load(
    raw: RawSource, staging: StagingTable, run_time: datetime | None = None
) -> None:
    """Overwrite the table with a rebuild from all raw payloads. Days whose raw files have expired are lost."""
    staging.overwrite(stage_rates(raw.scan(), run_time, staging.targets))


def incremental_load(
    raw: RawSource,
    staging: StagingTable,
    run_time: datetime | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> None:
    """Upsert new days and recent corrections, or run a full load if the table is missing or ``full_refresh`` is set."""
    if full_refresh or not staging.exists():
        full_load(raw, staging, run_time)
    else:
        staging.commit(prepare_incremental_load(raw, staging, run_time, lookback_days))


def prepare_incremental_load(
    raw: RawSource,
    staging: StagingTable,
    run_time: datetime | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> TableVersion:
    """Write the data for an incremental load and return the uncommitted table version.

    The cutoff is the table's high-water mark minus the lookback. Each day from the cutoff onward is rebuilt from all
    payloads that contain it, including old and misfiled ones, and fully replaces its stored rows. Corrections before
    the cutoff require :func:`backfill_merge`.
    """
    cutoff = staging.cutoff(lookback_days)
    updates = stage_rates(
        refresh_day_index(raw, staging).between(cutoff),
        run_time,
        staging.targets,
        cutoff,
    )
    return staging.prepare_upsert(updates, DAY_KEY)


def backfill_merge(
    raw: RawSource,
    staging: StagingTable,
    start_date: date,
    end_date: date,
    run_time: datetime | None = None,
) -> DataFrame:
    """Backfill an inclusive date range and return the stored row and ``change_type`` for each rebuilt key.

    Unchanged rows keep their load time. Stored days that the raw files no longer cover are preserved.
    """
    updates = stage_rates(
        refresh_day_index(raw, staging).between(start_date, end_date),
        run_time,
        staging.targets,
        start_date,
        end_date,
    )
    changes = materialize(
        classify_changes(
            updates, staging.read_between(start_date, end_date), staging.targets
        ),
        "changes",
    )
    staging.upsert(
        changes.filter(col("change_type") != "unchanged").drop("change_type"), DAY_KEY
    )
    return (
        staging.read_between(start_date, end_date)
        .join(changes.select(*DAY_KEY, "change_type"), DAY_KEY)
        .select(*staging.schema.names, "change_type")
    )


def repair_duplicate_keys(staging: StagingTable, quarantine_location: str) -> DataFrame:
    """Deduplicate the table by base currency and day, and return it with a ``removed_rows`` count per key.

    Only partitions with duplicate keys are rewritten. Removed rows are quarantined first, so a failure between the
    two writes loses no data. The quarantine stores each distinct row once, with its count in ``copies``.
    """
    initial_version = staging.current()
    existing_rows = staging.read()
    columns = staging.schema.names
    deduplicated_rows = materialize(
        deduplicate_staging(existing_rows, staging.targets).filter(
            col("removed_rows") > 0
        ),
        "kept",
    )
    if not deduplicated_rows.isEmpty():
        duplicate_rows = existing_rows.join(
            deduplicated_rows, DAY_KEY, "left_semi"
        ).withColumn("copies", lit(1))
        removed_rows = (
            duplicate_rows.unionByName(
                deduplicated_rows.select(*columns, lit(-1).alias("copies"))
            )
            .groupBy(*columns)
            .agg(F.sum("copies").alias("copies"))
            .filter(col("copies") > 0)
        )
        StoredTable(staging.spark, quarantine_location, removed_rows.schema).put(
            f"from_version_{initial_version.number}", removed_rows
        )
        staging.upsert(deduplicated_rows.drop("removed_rows"), DAY_KEY)
    return (
        staging.read()
        .join(deduplicated_rows.select(*DAY_KEY, "removed_rows"), DAY_KEY, "left")
        .select(*columns, zeroifnull("removed_rows").alias("removed_rows"))
    )
