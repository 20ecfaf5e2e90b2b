"""The daily pipeline: optionally ingest requests, then build and validate the marts from the raw zone."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ratemill.functions.dates import resolve_run_time
from ratemill.operators.marts import DAILY_SUMMARY_WINDOW_DAYS
from ratemill.operators.quality import STAGING_MODEL, SUMMARY_MODEL, TREND_MODEL
from ratemill.operators.staging import DEFAULT_LOOKBACK_DAYS
from ratemill.plans.checks import CheckRun, run_checks
from ratemill.plans.ingest import IngestRun, run_ingest
from ratemill.plans.loads import incremental_load
from ratemill.plans.views import publish_views, view_name
from ratemill.sources.provider import Provider
from ratemill.sources.raw_tables import RawSource
from ratemill.sources.raw_zone import RawZone
from ratemill.sources.staging_table import StagingTable

RAW_TABLE = "raw_rates"


@dataclass(frozen=True)
class TransformRun:
    """Result of a daily run: both published marts and the data-quality check results."""

    trend: DataFrame
    summary: DataFrame
    checks: CheckRun


def run_transform(
    raw: RawSource,
    staging: StagingTable,
    report_location: str,
    run_time: datetime | None = None,
    *,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    summary_window_days: int = DAILY_SUMMARY_WINDOW_DAYS,
    full_refresh: bool = False,
    database: str | None = None,
) -> TransformRun:
    """Find newly landed payloads, merge them into staging, publish both marts and run the checks.

    Checks run last and are non-blocking: a failure neither rolls back the merge nor filters rows. Passing
    ``run_time`` also pins the marts' as-of date; otherwise their windows follow the current date. Views are published
    to the catalog ``database`` if given, and are session-scoped otherwise.
    """
    spark = staging.spark
    started_at = resolve_run_time(run_time)
    incremental_load(raw, staging, started_at, lookback_days, full_refresh)
    staging_view = view_name(STAGING_MODEL, database)
    as_of_date = started_at.date() if run_time else None
    staging.publish(staging_view)
    publish_views(
        spark, staging_view, as_of_date, summary_window_days, staging.targets, database
    )
    checks = run_checks(spark, report_location, started_at, staging.targets, database)
    trend, summary = (
        spark.table(view_name(model, database))
        for model in (TREND_MODEL, SUMMARY_MODEL)
    )
    return TransformRun(trend, summary, checks)


def run_ingest_and_transform(
    requests: DataFrame,
    provider: Provider,
    raw_folder: str,
    staging: StagingTable,
    report_location: str,
    run_time: datetime | None = None,
    summary_window_days: int = DAILY_SUMMARY_WINDOW_DAYS,
) -> tuple[IngestRun, TransformRun]:
    """Ingest the requested rates, then read the entire raw zone from storage and transform it."""
    ingest_run = run_ingest(requests, provider, raw_folder)
    raw_zone = RawZone(staging.spark, raw_folder)
    return ingest_run, run_transform(
        raw_zone,
        staging,
        report_location,
        run_time,
        summary_window_days=summary_window_days,
    )
