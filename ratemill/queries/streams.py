"""Queries that replay tables through the streaming jobs in micro-batches and return the final output."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratemill.operators.conversion import build_rate_lookup
from ratemill.operators.notifications import MESSAGE_FIELDS
from ratemill.plans.notify import publish_notifications
from ratemill.queries.ingest import run_ingest_in_two_batches
from ratemill.queries.reporting_date import EARLIER_RUN_TIME, RUN_TIME, TODAY
from ratemill.queries.staging import copy_staging_table, new_staging_table
from ratemill.sources.outbox import Outbox
from ratemill.sources.raw_zone import RawZone
from ratemill.sources.tables import read_table
from ratemill.sources.workspace import new_folder
from ratemill.streaming import operations, rates
from ratemill.streaming.replay import replay_table, estimate_state_partitions


def stream_staging_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge a stream of payloads into the staging table and return the result."""
    payloads = replay_table(spark, data_dir, "raw_payloads")
    staging = copy_staging_table(spark, data_dir)
    return rates.build_staging_load_job(payloads.stream, staging, run_time).drain(
        payloads.partitions
    )


def stream_relanded_files(
    spark: SparkSession,
    data_dir: str,
    earlier_run: datetime = EARLIER_RUN_TIME,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Stream the raw zone into a staging table across two ingest runs, the second of which overwrites files."""
    zone = RawZone(spark, new_folder(spark, "raw"))
    staging = new_staging_table(spark, data_dir, "provider_responses")
    for _ in run_ingest_in_two_batches(spark, data_dir, zone, earlier_run):
        rates.build_zone_load_job(zone, staging, run_time).drain()
    return staging.read()


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest rate per base, day and target from a stream of out-of-order revisions."""
    quotes = replay_table(spark, data_dir, "quote_revisions")
    return rates.build_latest_quotes_job(
        quotes.stream, new_folder(spark, "latest"), quotes.grain
    ).drain(quotes.partitions)


def stream_currency_summary(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Maintain the 30-day summary from a stream of quote revisions."""
    quotes = replay_table(spark, data_dir, "quote_revisions")
    job = rates.build_live_summary_job(
        quotes.stream, new_folder(spark, "summary"), today, grain=quotes.grain
    )
    return job.drain(quotes.partitions)


def stream_convert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a stream of prices to EUR and return both converted and unconverted rows."""
    prices = replay_table(spark, data_dir, "product_prices")
    lookup = build_rate_lookup(read_table(spark, data_dir, "quote_revisions"))
    conversions = rates.build_price_conversion_job(
        prices.stream, lookup, new_folder(spark, "prices")
    ).drain(prices.partitions)
    return conversions.select("amount_id", "currency_code", "amount_eur", "outcome")


def stream_job_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current outcome of each job run from a stream of status polls."""
    polls = replay_table(spark, data_dir, "job_polls")
    runs = operations.build_run_outcomes_job(
        polls.stream, new_folder(spark, "runs"), polls.grain
    ).drain(polls.partitions)
    return runs.select(
        "run_id", "job_name", "status", "decided_at", "poll_count", "last_polled_at"
    )


def stream_route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each job notification exactly once to the sink for its route."""
    events = replay_table(spark, data_dir, "job_events")
    routed = operations.build_event_routing_job(
        events.stream, new_folder(spark, "routes")
    ).drain(events.partitions)
    return routed.select("event_id", "published_at", "job_name", "status", "route")


def stream_outbox_routing(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN_TIME
) -> DataFrame:
    """Publish to an outbox in two rounds and route each message once, tagged with its round number."""
    polls = read_table(spark, data_dir, "job_polls")
    routes_dir = new_folder(spark, "routes")
    outbox = Outbox(spark, new_folder(spark, "outbox"))
    num_partitions = estimate_state_partitions(spark, data_dir, "job_polls")
    for round_no, round_polls in enumerate(
        (polls.filter(col("polled_at") < earlier_run), polls), start=1
    ):
        publish_notifications(round_polls, outbox)
        messages = outbox.stream().withColumn("round_no", lit(round_no))
        routed = operations.build_event_routing_job(messages, routes_dir).drain(
            num_partitions
        )
    return routed.select(
        col("event_id").alias("run_id"), "round_no", *MESSAGE_FIELDS, "route"
    )


def stream_hourly_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count job successes and failures in one-hour windows that slide every 15 minutes."""
    events = replay_table(spark, data_dir, "job_events")
    job = operations.build_health_metrics_job(
        events.stream, new_folder(spark, "health"), grain=events.grain
    )
    return job.drain(events.partitions)


def stream_alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each job's bursts of failure alerts into incidents, so operators are paged once per incident."""
    events = replay_table(spark, data_dir, "job_events")
    job = operations.build_alert_incidents_job(
        events.stream, new_folder(spark, "incidents"), grain=events.grain
    )
    return job.drain(events.partitions)


def stream_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requests to provider responses and flag requests with no response within an hour."""
    requests = replay_table(spark, data_dir, "ingest_requests")
    responses = replay_table(spark, data_dir, "provider_responses")
    output_dir = new_folder(spark, "answers")
    job = operations.build_request_responses_job(
        requests.stream, responses.stream, output_dir, grain=requests.grain
    )
    return job.drain(max(requests.partitions, responses.partitions))
