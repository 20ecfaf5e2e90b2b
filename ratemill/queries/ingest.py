"""Ingest queries that replay recorded responses instead of calling the live provider."""

from collections.abc import Iterator
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratemill.operators import completeness, raw_audits, requests, responses
from ratemill.operators.marts import SUMMARY_WINDOW_DAYS
from ratemill.plans import ingest
from ratemill.plans.daily import RAW_TABLE, run_ingest_and_transform
from ratemill.queries.reporting_date import EARLIER_RUN_TIME, RUN_TIME
from ratemill.queries.staging import new_staging_table
from ratemill.sources.provider import RecordedProvider
from ratemill.sources.raw_tables import CatalogRawTable
from ratemill.sources.raw_zone import RawZone
from ratemill.sources.tables import read_table
from ratemill.sources.workspace import new_folder


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with defaults applied, or with its rejection reason."""
    return _read_normalized_requests(spark, data_dir).drop("submitted_at")


def month_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split accepted requests into provider calls, each within one month and the request's day limit."""
    return requests.month_chunks(_read_normalized_requests(spark, data_dir)).drop(
        "root", "submitted_at"
    )


def merged_request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the requested date ranges per output root and count the days requested more than once."""
    return requests.merged_request_ranges(_read_normalized_requests(spark, data_dir))


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each provider response and return its verdict and action (fail, skip or land)."""
    return _read_calls(spark, data_dir).select(*responses.CALL_KEY, "verdict", "action")


def provider_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize provider failures, retries and latency per day."""
    return responses.provider_reliability(_read_calls(spark, data_dir))


def fetch_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each planned chunk with up to three attempts and return its final outcome."""
    fetch_results = _fetch(_read_normalized_requests(spark, data_dir), data_dir)
    return fetch_results.select(
        *responses.CHUNK_KEY, "attempts", "http_status", "verdict", "action"
    )


def provider_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every provider call, including retries, with its request parameters and response verdict."""
    provider_responses = ingest.call_provider(
        requests.month_chunks(_read_normalized_requests(spark, data_dir)),
        _provider(spark, data_dir),
    )
    calls = responses.explode_attempts(provider_responses.chunks)
    return calls.select(
        "request_id", "chunk_no", "attempt", "params.*", "http_status", "verdict"
    )


def ingest_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request succeeded, along with the outcomes of its chunks."""
    normalized_requests = _read_normalized_requests(spark, data_dir)
    return responses.ingest_outcomes(
        normalized_requests, _fetch(normalized_requests, data_dir)
    ).drop("reject_reason")


def answer_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the requested days and currencies missing from each landed response."""
    chunks = requests.month_chunks(_read_normalized_requests(spark, data_dir))
    return completeness.check_response_completeness(
        ingest.fetch_payloads(chunks, _provider(spark, data_dir))
    )


def missing_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw files that need a retry because every request for them failed to fetch them."""
    return responses.missing_files(
        _fetch(_read_normalized_requests(spark, data_dir), data_dir)
    )


def ingest_to_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into an empty raw zone and return the resulting file manifest."""
    raw_dir = new_folder(spark, "raw")
    ingest.run_ingest(
        read_table(spark, data_dir, "ingest_requests"),
        _provider(spark, data_dir),
        raw_dir,
    )
    return ingest.zone_manifest(spark, raw_dir)


def raw_catalog_table(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN_TIME
) -> DataFrame:
    """Compare snapshots of the raw catalog table, read from another session before and after a second ingest run."""
    zone = RawZone(spark, new_folder(spark, "raw"))
    reader_session = spark.newSession()
    table = CatalogRawTable(zone, new_folder(spark, "raw-table"))
    table_name = f"default.{RAW_TABLE}_{uuid4().hex}"
    snapshots = []
    for _ in run_ingest_in_two_batches(spark, data_dir, zone, earlier_run):
        table.register(table_name)
        snapshots.append(reader_session.table(table_name))
    report_dir = new_folder(spark, "readings")
    raw_audits.compare_raw_snapshots(*snapshots).write.parquet(report_dir)
    spark.sql(f"DROP VIEW {table_name}")
    return spark.read.parquet(report_dir)


def request_to_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the end-to-end pipeline from requests, through raw files and a new staging table, to the 365-day summary."""
    work_dir = new_folder(spark, "chain")
    _, transform_result = run_ingest_and_transform(
        read_table(spark, data_dir, "ingest_requests"),
        _provider(spark, data_dir),
        f"{work_dir}/raw",
        new_staging_table(spark, data_dir, "provider_responses"),
        f"{work_dir}/reports",
        run_time,
        SUMMARY_WINDOW_DAYS,
    )
    return transform_result.summary


def run_ingest_in_two_batches(
    spark: SparkSession, data_dir: str, zone: RawZone, between: datetime
) -> Iterator[ingest.IngestRun]:
    """Lazily yield two ingest runs: one for requests submitted before ``between``, then one for the rest."""
    ingest_requests = read_table(spark, data_dir, "ingest_requests")
    is_first_batch = col("submitted_at") < between
    for batch_filter in (is_first_batch, ~is_first_batch):
        yield ingest.run_ingest(
            ingest_requests.filter(batch_filter),
            _provider(spark, data_dir),
            zone.folder,
        )


def _read_normalized_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.normalize_requests(read_table(spark, data_dir, "ingest_requests"))


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.deduplicate_calls(
        read_table(spark, data_dir, "provider_responses")
    )


def _provider(spark: SparkSession, data_dir: str) -> RecordedProvider:
    return RecordedProvider(read_table(spark, data_dir, "provider_responses"))


def _fetch(normalized_requests: DataFrame, data_dir: str) -> DataFrame:
    return ingest.fetch_chunks(
        requests.month_chunks(normalized_requests),
        _provider(normalized_requests.sparkSession, data_dir),
    )
