"""Statuses and statistics of ingestion job runs, derived from polls of their state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from ratemill.functions.dates import month_start, utc_date
from ratemill.operators.skew import OrderedGroups, count_before, mark_median_rows
from ratemill.sources.workspace import materialize

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
PENDING = "PENDING"

# Terminal failure states, and the running state, which is exempt from the poll limit.
FAILURE_STATES = ("FAILED", "STOPPED", "TIMEOUT")
RUNNING_STATE = "RUNNING"
# A run in any other non-terminal state is marked as failed after this many polls.
MAX_UNDECIDED_POLLS = 150

POLL_KEY = ["run_id", "polled_at"]
DECISION_COLUMNS = [*POLL_KEY, "job_name", "run_state", "attempts"]
MICROS_PER_SECOND = 1_000_000


def poll_decision(max_undecided_polls: int = MAX_UNDECIDED_POLLS) -> Column:
    """Return the terminal status a poll implies, or null if undecided. Matching is case- and whitespace-sensitive."""
    state = col("run_state")
    poll_limit_reached = ~state.eqNullSafe(RUNNING_STATE) & (
        col("attempts") >= max_undecided_polls
    )
    return when(state == SUCCEEDED, SUCCEEDED).when(
        state.isin(*FAILURE_STATES) | poll_limit_reached, FAILED
    )


def resolve_run_statuses(
    polls: DataFrame,
    max_undecided_polls: int = MAX_UNDECIDED_POLLS,
    with_details: bool = True,
) -> DataFrame:
    """Return one row per run with the status of its earliest deciding poll, or PENDING if there is none.

    This is a single aggregation, so it supports streaming and is unaffected by arrival order or duplicate polls. Only
    ``poll_rows`` counts duplicates. Without the notification details, only ``DECISION_COLUMNS`` are required.
    """
    decision = poll_decision(max_undecided_polls)
    decision_time = when(decision.isNotNull(), col("polled_at"))

    def value_at_decision(column: Column | str) -> Column:
        return min_by(column, decision_time)

    details = (
        value_at_decision("started_on").alias("start_time"),
        value_at_decision("completed_on").alias("end_time"),
        value_at_decision(when(decision == FAILED, col("error_message"))).alias(
            "error_message"
        ),
        value_at_decision("script_path").alias("script_path"),
        value_at_decision("metadata").alias("metadata"),
    )
    return polls.groupBy("run_id").agg(
        coalesce(value_at_decision("job_name"), max_by("job_name", "polled_at")).alias(
            "job_name"
        ),
        coalesce(value_at_decision(decision), lit(PENDING)).alias("status"),
        F.min(decision_time).alias("decided_at"),
        *(details if with_details else ()),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
        count("*").alias("poll_rows"),
    )


def contradicted_notifications(
    polls: DataFrame, max_undecided_polls: int = MAX_UNDECIDED_POLLS
) -> DataFrame:
    """Find runs whose published ``status`` was contradicted by a later poll, which triggers no new notification.

    Typically the run hit the poll limit while waiting and then succeeded, as its ``deciding_state`` shows.
    """
    decision = struct("polled_at", "job_name", "status", "run_state")
    success, failure = (
        F.min(when(col("status") == status, decision)) for status in (SUCCEEDED, FAILED)
    )
    earlier = least("success", "failure")
    later = greatest("success", "failure")
    return (
        polls.withColumn("status", poll_decision(max_undecided_polls))
        .filter(col("status").isNotNull())
        .groupBy("run_id")
        .agg(success.alias("success"), failure.alias("failure"))
        .dropna(subset=["success", "failure"])
        .select(
            "run_id",
            earlier["job_name"].alias("job_name"),
            earlier["status"].alias("status"),
            earlier["run_state"].alias("deciding_state"),
            earlier["polled_at"].alias("decided_at"),
            later["run_state"].alias("later_state"),
            later["polled_at"].alias("contradicted_at"),
        )
    )


def job_run_statistics(runs: DataFrame) -> DataFrame:
    """Compute run counts by status and the median and maximum time to decision, per job and month of first poll."""
    first_poll = col("first_polled_at")
    status = col("status")
    durations = runs.select(
        "run_id",
        "job_name",
        "status",
        month_start(utc_date(first_poll)).alias("run_month"),
        (
            (unix_micros("decided_at") - unix_micros(first_poll)) / MICROS_PER_SECOND
        ).alias("seconds"),
    )
    group_keys = ["job_name", "run_month"]
    return (
        mark_median_rows(
            materialize(durations, "runs"), group_keys, "seconds", "run_id"
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("runs"),
            *(
                count_if(status == value).alias(value.lower())
                for value in (SUCCEEDED, FAILED, PENDING)
            ),
            avg("middle").alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def job_failure_streaks(runs: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failed runs per job, with the time of the success that ended each one.

    Runs are grouped by their count of preceding successes, which a streak shares with the success that ends it.
    """
    is_failed = col("status") == FAILED
    decided_runs = runs.filter(col("status") != PENDING).select(
        "run_id", "job_name", "status", "decided_at"
    )
    decided_runs = materialize(decided_runs, "runs")
    ordered_groups = OrderedGroups(decided_runs, ["job_name"], ["decided_at", "run_id"])
    return (
        ordered_groups.annotate(decided_runs, streak=count_before(~is_failed))
        .groupBy("job_name", "streak")
        .agg(
            F.min(struct("decided_at", "run_id"))["run_id"].alias("first_run_id"),
            count_if(is_failed).alias("failures"),
            F.min("decided_at").alias("first_failed_at"),
            F.max(when(is_failed, col("decided_at"))).alias("last_failed_at"),
            F.max(when(~is_failed, col("decided_at"))).alias("recovered_at"),
        )
        .filter(col("failures") >= min_failures)
        .select(
            "first_run_id",
            "job_name",
            "failures",
            "first_failed_at",
            "last_failed_at",
            "recovered_at",
        )
    )


def overlapping_runs(polls: DataFrame) -> DataFrame:
    """Find runs that overlap other runs of the same job, and count their overlaps.

    A sweep line avoids a self-join: a run overlaps all runs started by its end, except itself and those that ended
    before its start. Both are running counts over the job's start and end events in time order.
    """
    runs = polls.groupBy("run_id").agg(
        min_by("job_name", "polled_at").alias("job_name"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )
    is_end = col("is_end")
    events = (
        materialize(runs, "runs")
        .withColumn("is_end", explode(lit([False, True])))
        .withColumn(
            "instant",
            when(is_end, col("last_polled_at")).otherwise(col("first_polled_at")),
        )
    )
    ordered_groups = OrderedGroups(
        events, ["job_name"], ["instant", "is_end", "run_id"]
    )
    return (
        ordered_groups.annotate(
            events, started=count_before(~is_end), ended=count_before(is_end)
        )
        .groupBy(*runs.columns)
        .agg(
            (F.sum(when(is_end, col("started")).otherwise(-col("ended"))) - 1).alias(
                "overlap_count"
            )
        )
        .filter(col("overlap_count") > 0)
    )
