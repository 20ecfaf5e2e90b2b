"""Publish ingest run status notifications to downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratemill.operators.job_runs import resolve_run_statuses
from ratemill.operators.notifications import (
    DEFAULT_ENVIRONMENT,
    DEFAULT_PROJECT,
    handle_notifications,
    wrap_in_envelope,
    run_messages,
)
from ratemill.sources.outbox import Outbox
from ratemill.sources.workspace import materialize


def publish_notifications(
    polls: DataFrame,
    outbox: Outbox,
    project: str = DEFAULT_PROJECT,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Publish one message per resolved run unless already published, and return all runs, including pending ones."""
    runs = materialize(resolve_run_statuses(polls), "runs")
    outbox.publish(run_messages(runs, project, environment))
    return runs


def notify_and_route(
    polls: DataFrame,
    outbox: Outbox,
    project: str = DEFAULT_PROJECT,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Publish each resolved run's message in an envelope, then route all messages in the outbox."""
    messages = run_messages(resolve_run_statuses(polls), project, environment)
    outbox.publish(messages.withColumn("message", wrap_in_envelope(col("message"))))
    return handle_notifications(outbox.read(), project, environment).withColumnRenamed(
        "event_id", "run_id"
    )
