"""Streaming jobs that monitor job runs, their notifications and provider responses."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    unix_micros,
    window,
)

from ratemill.operators.copies import deduplicate_by_key
from ratemill.operators.job_runs import DECISION_COLUMNS, POLL_KEY, resolve_run_statuses
from ratemill.operators.notifications import (
    ALERT,
    DOWNSTREAM,
    NO_ROUTE,
    UNKNOWN_JOB,
    handle_notifications,
)
from ratemill.operators.responses import CALL_KEY
from ratemill.sources.stored_table import DatedTable, TableVersion
from ratemill.streaming.job import (
    StreamJob,
    make_idempotent_handler,
    build_foreach_batch_job,
    get_checkpoint_path,
    build_upsert_job,
)

INCIDENT_GAP = timedelta(minutes=30)
ANSWER_DEADLINE = timedelta(hours=1)


def build_run_outcomes_job(
    polls: DataFrame, location: str, grain: str | None = None
) -> StreamJob:
    """Build a job that upserts each run's outcome. A late-arriving poll that resolves the run earlier overrides it."""
    distinct_polls = deduplicate_by_key(polls.select(*DECISION_COLUMNS), POLL_KEY)
    runs = resolve_run_statuses(distinct_polls, with_details=False).withColumnRenamed(
        "poll_rows", "poll_count"
    )
    table = DatedTable(
        polls.sparkSession, location, runs.schema, "last_polled_at", grain
    )
    return build_upsert_job(
        runs, table, ["run_id"], reaching_back_to=col("first_polled_at")
    )


def build_event_routing_job(events: DataFrame, location: str) -> StreamJob:
    """Write each event exactly once, to the folder ``route=downstream``, ``route=alert`` or ``route=none``."""
    spark = events.sparkSession
    routed_events = handle_notifications(events)
    writer = (
        routed_events.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", location)
    )
    read_output = partial(spark.read.schema(routed_events.schema).parquet, location)
    return StreamJob(spark, writer, get_checkpoint_path(location), read_output)


def build_health_metrics_job(
    events: DataFrame,
    location: str,
    duration: str = "1 hour",
    slide: str = "15 minutes",
    grain: str | None = None,
) -> StreamJob:
    """Build a job that counts events by route over sliding windows of ``published_at``."""
    route = col("route")
    windowed_counts = (
        handle_notifications(events)
        .groupBy(window("published_at", duration, slide))
        .agg(
            count("*").alias("event_count"),
            count_if(route == DOWNSTREAM).alias("succeeded"),
            count_if(route == ALERT).alias("failed"),
            count_if(route == NO_ROUTE).alias("unrouted"),
        )
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
    )
    table = DatedTable(
        events.sparkSession, location, windowed_counts.schema, "window_start", grain
    )
    return build_upsert_job(windowed_counts, table, ["window_start"])


def build_alert_incidents_job(
    events: DataFrame,
    location: str,
    gap: timedelta = INCIDENT_GAP,
    grain: str | None = None,
) -> StreamJob:
    """Build a job that sessionizes alerts at most ``gap`` apart into incidents per job name, including open ones.

    Each new alert starts as its own incident and is merged with the existing ones, so a late alert can bridge two
    incidents. Only incidents that end late enough to merge with the batch are read and rewritten.
    """
    alerts = (
        handle_notifications(events)
        .filter(col("route") == ALERT)
        .select(
            coalesce("job_name", lit(UNKNOWN_JOB)).alias("job_name"),
            col("published_at").alias("first_alert_at"),
            col("published_at").alias("last_alert_at"),
            lit(1).cast("bigint").alias("alert_count"),
        )
    )
    table = DatedTable(
        events.sparkSession, location, alerts.schema, "last_alert_at", grain
    )

    def prepare_batch(batch_df: DataFrame) -> TableVersion:
        cutoff = col("first_alert_at") - gap
        return table.prepare_merge(
            batch_df,
            lambda existing, updates: merge_incidents(
                existing.unionByName(updates), gap
            ),
            cutoff,
        )

    return build_foreach_batch_job(
        alerts,
        "append",
        make_idempotent_handler(table, prepare_batch),
        location,
        table.read,
    )


def merge_incidents(incidents: DataFrame, gap: timedelta = INCIDENT_GAP) -> DataFrame:
    """Merge each job's incidents that overlap or are at most ``gap`` apart.

    Incidents that start in the same ``gap``-sized time bucket always merge, so they are pre-aggregated. Each job's
    window partition then has at most one row per bucket, regardless of how many alerts the job raised.
    """
    aggregations = (
        F.min("first_alert_at").alias("first_alert_at"),
        F.max("last_alert_at").alias("last_alert_at"),
        F.sum("alert_count").alias("alert_count"),
    )
    gap_micros = gap // timedelta(microseconds=1)
    start = unix_micros("first_alert_at")
    job_window = Window.partitionBy("job_name").orderBy("slot")
    previous_end = F.max(unix_micros("last_alert_at")).over(
        job_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        incidents.groupBy("job_name", (start - pmod(start, gap_micros)).alias("slot"))
        .agg(*aggregations)
        .withColumn("after_gap", start - previous_end > gap_micros)
        .withColumn("incident", count_if("after_gap").over(job_window))
        .groupBy("job_name", "incident")
        .agg(*aggregations)
        .drop("incident")
    )


def build_request_responses_job(
    requests: DataFrame,
    responses: DataFrame,
    location: str,
    deadline: timedelta = ANSWER_DEADLINE,
    num_salts: int = 8,
    grain: str | None = None,
) -> StreamJob:
    """Build a job that counts each request's responses within ``deadline``; a request with none is ``overdue``.

    A stream-stream outer join needs a watermark, which would drop late rows. Instead, an inner join finds the on-time
    responses, whichever side arrives first, and is unioned with a zero-count row for each request. The join key is
    salted across ``num_salts`` values, a number that must not change between restarts.
    """
    http_responses = responses.filter(col("http_status").isNotNull()).select(
        *CALL_KEY, "received_at"
    )
    salt = pmod(F.hash(*CALL_KEY), num_salts)
    http_responses = deduplicate_by_key(http_responses, CALL_KEY).select(
        "request_id", "received_at", salt.alias("lane")
    )
    request_times = requests.select("request_id", "submitted_at")
    latency_micros = unix_micros("received_at") - unix_micros("submitted_at")
    on_time_responses = (
        request_times.withColumn("lane", explode(lit(list(range(num_salts)))))
        .join(http_responses, ["request_id", "lane"])
        .filter(latency_micros.between(0, deadline // timedelta(microseconds=1)))
        .select(
            "request_id", "submitted_at", col("received_at").alias("first_answer_at")
        )
    )
    response_counts = on_time_responses.unionByName(
        request_times, allowMissingColumns=True
    ).withColumn("answer_count", col("first_answer_at").isNotNull().cast("bigint"))
    table = DatedTable(
        requests.sparkSession, location, response_counts.schema, "submitted_at", grain
    )

    def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy("request_id", "submitted_at")
            .agg(
                F.min("first_answer_at").alias("first_answer_at"),
                F.sum("answer_count").alias("answer_count"),
            )
        )

    def read_output() -> DataFrame:
        is_overdue = col("answer_count") == 0
        return table.read().select(
            "request_id", "answer_count", "first_answer_at", is_overdue.alias("overdue")
        )

    handler = make_idempotent_handler(
        table, lambda batch_df: table.prepare_merge(batch_df, merge_counts)
    )
    return build_foreach_batch_job(
        response_counts, "append", handler, location, read_output
    )
