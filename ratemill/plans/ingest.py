"""Ingest requested rates into the raw zone as JSON files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratemill.operators import responses
from ratemill.operators.merge import upsert
from ratemill.operators.requests import (
    DEFAULT_CURRENCIES,
    month_chunks,
    normalize_requests,
    request_params,
)
from ratemill.operators.responses import MAX_ATTEMPTS
from ratemill.sources.provider import ProviderResponses, Provider
from ratemill.sources.raw_zone import RawZone
from ratemill.sources.stored_table import StoredTable
from ratemill.sources.workspace import materialize

log = logging.getLogger(__name__)

# The leading underscores hide these folders from readers of the raw zone.
REPORT_FOLDER = "_ingest_report"
MANIFEST_FOLDER = "_ingest_manifest"
MANIFEST_COLUMNS = "file_path string, request_id bigint, chunk_start date, chunk_end date, attempts int, day_count int"


@dataclass(frozen=True)
class IngestRun:
    """Result of an ingest run: landed ``files``, ``missing`` files, request ``outcomes`` and ``counts`` per outcome."""

    files: DataFrame
    missing: DataFrame
    outcomes: DataFrame
    counts: dict[str, int]

    @property
    def all_succeeded(self) -> bool:
        return self.counts.keys() <= {"succeeded"}


def call_provider(
    chunks: DataFrame, provider: Provider, max_attempts: int = MAX_ATTEMPTS
) -> ProviderResponses:
    """Build the request ``params`` for each chunk and call the provider."""
    return provider.answer(chunks.withColumn("params", request_params()), max_attempts)


def fetch_chunks(
    chunks: DataFrame, provider: Provider, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Fetch each chunk from the provider with retries, and add the outcome of its final attempt."""
    return responses.select_final_attempts(
        call_provider(chunks, provider, max_attempts).chunks, max_attempts
    )


def fetch_payloads(
    chunks: DataFrame, provider: Provider, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the accepted chunks with their response ``body``. Bodies recorded more than once are not deduplicated."""
    provider_responses = call_provider(chunks, provider, max_attempts)
    accepted = responses.select_final_attempts(
        provider_responses.chunks, max_attempts
    ).filter(col("action") == "land")
    return responses.with_body(
        materialize(accepted, "accepted"), provider_responses.bodies
    )


def run_ingest(
    requests: DataFrame,
    provider: Provider,
    raw_folder: str,
    max_attempts: int = MAX_ATTEMPTS,
    default_currencies: Sequence[str] = DEFAULT_CURRENCIES,
) -> IngestRun:
    """Validate the requests, fetch their chunks and write each accepted response under ``raw_folder``.

    A rejected or failed request does not abort the run. Its successful chunks are still written, and it is reported
    in the result, the log and a report table stored alongside the files.
    """
    spark = requests.sparkSession
    normalized = normalize_requests(requests, default_currencies)
    provider_responses = call_provider(month_chunks(normalized), provider, max_attempts)
    fetched = materialize(
        responses.select_final_attempts(provider_responses.chunks, max_attempts).drop(
            "params"
        ),
        "fetched",
    )
    write_results = RawZone(spark, raw_folder).land(
        responses.with_body(responses.files_to_land(fetched), provider_responses.bodies)
    )
    files = write_results.filter(~col("is_refused")).drop("is_refused")
    manifest = _manifest(spark, raw_folder)
    manifest.put("all", upsert(manifest.read(), files, ["file_path"]))

    fetched = responses.mark_refused_paths_failed(
        fetched, write_results.filter("is_refused")
    )
    outcomes = responses.ingest_outcomes(normalized, fetched)
    report_table = StoredTable(spark, f"{raw_folder}/{REPORT_FOLDER}", outcomes.schema)
    report_table.put("last_run", outcomes)
    stored_report = report_table.read()
    run = IngestRun(
        files,
        responses.missing_files(fetched),
        stored_report,
        dict(stored_report.groupBy("outcome").count().collect()),
    )
    log.log(
        logging.INFO if run.all_succeeded else logging.WARNING,
        "Requests: %s; see %s",
        run.counts,
        report_table.location,
    )
    return run


def zone_manifest(spark: SparkSession, raw_folder: str) -> DataFrame:
    """List the files currently in the raw zone with the call that ingested each, or nulls if no run wrote the file."""
    current_files = (
        RawZone(spark, raw_folder)
        .listing()
        .select(col("source_file").alias("file_path"))
    )
    return current_files.join(_manifest(spark, raw_folder).read(), "file_path", "left")


def _manifest(spark: SparkSession, raw_folder: str) -> StoredTable:
    return StoredTable(spark, f"{raw_folder}/{MANIFEST_FOLDER}", MANIFEST_COLUMNS)
