"""Run data-quality checks on the published models and persist the report."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratemill.functions.codes import DEFAULT_TARGETS
from ratemill.functions.dates import resolve_run_time
from ratemill.operators.quality import quality_report, required_columns
from ratemill.plans.views import view_name
from ratemill.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

REPORT_SCHEMA = "model_name string, column_name string, failures bigint, passed boolean, checked_at timestamp"


@dataclass(frozen=True)
class CheckRun:
    """Result of a data-quality run: the ``report`` and the failed checks, formatted as ``model.column``."""

    report: DataFrame
    failed: list[str]

    @property
    def all_passed(self) -> bool:
        return not self.failed


def run_checks(
    spark: SparkSession,
    report_location: str,
    run_time: datetime | None = None,
    targets: Sequence[str] = DEFAULT_TARGETS,
    database: str | None = None,
) -> CheckRun:
    """Run all not-null checks and add the results to the report table. Failed checks do not raise an exception."""
    run_time = resolve_run_time(run_time)
    checks = required_columns(targets)
    report = quality_report(
        {model: spark.table(view_name(model, database)) for model in checks}, checks
    )
    report_table = StoredTable(spark, report_location, REPORT_SCHEMA)
    report_table.put(
        run_time.isoformat(), report.withColumn("checked_at", lit(run_time))
    )

    stored_report = report_table.read([run_time.isoformat()]).drop("checked_at")
    failed = sorted(
        f"{check.model_name}.{check.column_name}"
        for check in stored_report.filter("NOT passed").collect()
    )
    if failed:
        log.warning(
            "Not-null checks failed: %s; see %s", ", ".join(failed), report_location
        )
    return CheckRun(stored_report, failed)
