"""Queries for ingest job runs and their notifications."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.operators import job_runs, notifications
from ratemill.plans import notify
from ratemill.sources.outbox import Outbox
from ratemill.sources.tables import read_table
from ratemill.sources.workspace import new_folder


def job_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the status of each polled run and publish one success or failure message per finished run."""
    runs = notify.publish_notifications(
        _read_polls(spark, data_dir), Outbox(spark, new_folder(spark, "outbox"))
    )
    return runs.select(
        "run_id",
        "job_name",
        "status",
        "decided_at",
        "start_time",
        "end_time",
        "error_message",
    )


def run_status_to_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the notification pipeline: resolve each run's status, publish its message, then unwrap and route it."""
    routed_messages = notify.notify_and_route(
        _read_polls(spark, data_dir), Outbox(spark, new_folder(spark, "outbox"))
    )
    return routed_messages.select("run_id", *notifications.MESSAGE_FIELDS, "route")


def unwrap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the message from each event, unwrapping its envelope if present."""
    return notifications.describe_messages(
        notifications.unwrap_events(_events(spark, data_dir))
    )


def handle_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and normalize events, then route each to downstream processing or an alert, or ignore it."""
    return notifications.handle_notifications(_events(spark, data_dir))


def contradicted_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that were reported as failed but later succeeded, or vice versa."""
    return job_runs.contradicted_notifications(_read_polls(spark, data_dir))


def job_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run outcomes and time to resolution per job and month."""
    return job_runs.job_run_statistics(
        job_runs.resolve_run_statuses(_read_polls(spark, data_dir))
    )


def job_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed runs per job, and when the job recovered."""
    return job_runs.job_failure_streaks(
        job_runs.resolve_run_statuses(_read_polls(spark, data_dir))
    )


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that violated the limit of one concurrent run per job."""
    return job_runs.overlapping_runs(_read_polls(spark, data_dir))


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_polls")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_events").drop("published_at")
