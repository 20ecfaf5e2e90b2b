"""Classify provider responses, derive chunk and request outcomes, and report API reliability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    get,
    least,
    lit,
    max_by,
    sequence,
    struct,
    to_json,
    when,
)

from ratemill.functions.dates import utc_date
from ratemill.functions.evaluation import evaluate_once
from ratemill.functions.json_values import parse_json_document, json_keys, json_truthy
from ratemill.functions.paths import build_raw_path

CHUNK_KEY = ["request_id", "chunk_start", "chunk_end"]
CALL_KEY = [*CHUNK_KEY, "attempt"]
MAX_ATTEMPTS = 3

# Failed calls are retried; skipped calls succeeded but returned no data to land.
FAILING_VERDICTS = (
    "transport_error",
    "non_json",
    "api_failure",
    "api_error",
    "http_error",
)
SKIPPED_VERDICTS = ("not_object", "no_rates")

RESPONSE_BODY_SCHEMA = (
    "struct<success: variant, error: variant, rates: variant, quotes: variant>"
)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add a ``verdict``, its ``action`` (fail, skip or land) and the number of quoted days to each response.

    The body is checked before the HTTP status code, because providers also report errors with status 200.
    """
    document = col("document")
    payload = document["value"]
    verdict = (
        when(col("http_status").isNull(), "transport_error")
        .when(document.isNull(), "non_json")
        .when(to_json(payload["success"]) == "false", "api_failure")
        .when(json_truthy(payload["error"]), "api_error")
        .when(col("http_status") >= 400, "http_error")
        .when(payload.isNull(), "not_object")
        .when(
            (col("day_count") > 0)
            | json_truthy(payload["rates"])
            | json_truthy(payload["quotes"]),
            "ok",
        )
        .otherwise("no_rates")
    )
    action = (
        when(col("verdict").isin(*FAILING_VERDICTS), "fail")
        .when(col("verdict").isin(*SKIPPED_VERDICTS), "skip")
        .otherwise("land")
    )
    return (
        responses.withColumn(
            "document",
            evaluate_once(parse_json_document(col("body"), RESPONSE_BODY_SCHEMA)),
        )
        .withColumn(
            "day_count", coalesce(array_size(json_keys(payload["quotes"])), lit(0))
        )
        .withColumn("verdict", evaluate_once(verdict))
        .withColumn("action", action)
        .drop("document")
    )


def deduplicate_calls(responses: DataFrame) -> DataFrame:
    """Classify and deduplicate the calls in a response log. Bodies are dropped before the shuffle."""
    return (
        classify_responses(responses)
        .select(*CALL_KEY, "received_at", "latency_ms", "verdict", "action")
        .distinct()
    )


def with_responses(chunks: DataFrame, responses: DataFrame) -> DataFrame:
    """Add an ``answers`` array with each chunk's classified responses, excluding their bodies.

    Responses are joined on ``request_id`` and the dates in ``params``. Duplicates are removed, so the array size is
    bounded by the number of attempts.
    """
    join_keys = ["request_id", "start_date", "end_date"]
    outcome = struct("attempt", "http_status", "verdict", "action", "day_count")
    grouped_responses = responses.select(
        "request_id", "params.*", outcome.alias("outcome")
    ).groupBy(*join_keys)
    keyed_chunks = chunks.select("*", "params.start_date", "params.end_date")
    joined = keyed_chunks.join(
        grouped_responses.agg(collect_set("outcome").alias("answers")),
        join_keys,
        "left",
    )
    return joined.select(*chunks.columns, "answers")


def explode_attempts(chunks: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return one row per chunk and ``attempt``, through the first non-failing one, with the total in ``attempts``.

    An attempt with no response is treated as a transport error.
    """
    non_failures = F.filter("answers", lambda response: response["action"] != "fail")
    attempt_count = least(array_min(non_failures["attempt"]), lit(max_attempts))
    attempt_response = get(
        F.filter("answers", lambda response: response["attempt"] == col("attempt")), 0
    )
    return (
        chunks.withColumn("attempts", attempt_count)
        .withColumn("attempt", explode(sequence(lit(1), "attempts")))
        .withColumn("answer", attempt_response.dropFields("attempt"))
        .select("*", "answer.*")
        .fillna({"verdict": "transport_error", "action": "fail"})
        .drop("answers", "answer")
    )


def select_final_attempts(
    chunks: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each chunk's final attempt: the first non-failing one, or the last if all fail."""
    return (
        explode_attempts(chunks, max_attempts)
        .filter(col("attempt") == col("attempts"))
        .drop("attempt")
    )


def with_body(final_attempts: DataFrame, bodies: DataFrame) -> DataFrame:
    """Add the response ``body`` of each chunk's final attempt. Duplicate responses produce duplicate rows."""
    return bodies.withColumnRenamed("attempt", "attempts").join(
        final_attempts, [*CHUNK_KEY, "attempts"]
    )


def files_to_land(fetch_results: DataFrame) -> DataFrame:
    """Return one accepted call per raw file, keeping the most recently submitted request for each path."""
    candidate = struct("submitted_at", *CHUNK_KEY, "attempts", "day_count")
    return (
        fetch_results.filter(col("action") == "land")
        .groupBy(_file_path())
        .agg(F.max(candidate).alias("winner"))
        .select("file_path", "winner.*")
        .drop("submitted_at")
    )


def mark_refused_paths_failed(
    fetch_results: DataFrame, refused_paths: DataFrame
) -> DataFrame:
    """Mark accepted chunks as failed with ``path_refused`` if the store rejected their ``file_path``."""
    joined = fetch_results.select("*", _file_path()).join(
        refused_paths.select("file_path", "is_refused"), "file_path", "left"
    )
    is_write_failure = col("is_refused") & (col("action") == "land")
    failure = {"verdict": "path_refused", "action": "fail"}
    updates = {
        name: when(is_write_failure, value).otherwise(col(name))
        for name, value in failure.items()
    }
    return joined.withColumns(updates).select(*fetch_results.columns)


def missing_files(fetch_results: DataFrame) -> DataFrame:
    """Return raw files that failed to fetch and were not landed by another request, with their retry parameters."""
    action = col("action")
    submission_order = struct("submitted_at", "request_id")
    last_failure = max_by(
        struct("currencies", "verdict"), when(action == "fail", submission_order)
    )
    return (
        fetch_results.groupBy("root", "chunk_start", "chunk_end")
        .agg(
            count_if(action == "fail").alias("failed_requests"),
            bool_or(action == "land").alias("has_landed"),
            last_failure.alias("last_failure"),
        )
        .filter((col("failed_requests") > 0) & ~col("has_landed"))
        .select(
            _file_path(),
            "root",
            "chunk_start",
            "chunk_end",
            "last_failure.*",
            "failed_requests",
        )
    )


def ingest_outcomes(
    normalized_requests: DataFrame, fetch_results: DataFrame
) -> DataFrame:
    """Return the chunk counts and overall outcome of each request.

    The ``outcome`` is ``rejected``, ``fetch_failed`` (at least one chunk failed), ``nothing_landed`` or
    ``succeeded``. Skipped chunks do not fail a request that landed at least one chunk.
    """
    action = col("action")
    counts = {
        "chunk_count": F.count("*"),
        "landed": count_if(action == "land"),
        "skipped": count_if(action == "skip"),
        "failed": count_if(action == "fail"),
        "calls": F.sum("attempts"),
    }
    request_stats = fetch_results.groupBy("request_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    outcome = (
        when(col("reject_reason").isNotNull(), "rejected")
        .when(col("failed") > 0, "fetch_failed")
        .when(col("landed") == 0, "nothing_landed")
        .otherwise("succeeded")
    )
    return (
        normalized_requests.join(request_stats, "request_id", "left")
        .fillna(0, list(counts))
        .select("request_id", outcome.alias("outcome"), *counts, "reject_reason")
    )


def provider_reliability(calls: DataFrame) -> DataFrame:
    """Aggregate failures, retries and latency per UTC day, including the most frequent failure type."""
    action = col("action")
    is_retry = col("attempt") > 1
    top_failure = least(
        *(
            struct(
                (-count_if(col("verdict") == verdict)).alias("rarity"),
                lit(verdict).alias("verdict"),
            )
            for verdict in FAILING_VERDICTS
        )
    )
    return calls.groupBy(utc_date(col("received_at")).alias("call_date")).agg(
        F.count("*").alias("calls"),
        count_if(action == "fail").alias("failed"),
        count_if(action == "skip").alias("skipped"),
        count_if(is_retry).alias("retries"),
        count_if(is_retry & (action == "land")).alias("recovered"),
        when(top_failure["rarity"] < 0, top_failure["verdict"]).alias("top_failure"),
        avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


def _file_path() -> Column:
    return build_raw_path(col("root"), col("chunk_start"), col("chunk_end")).alias(
        "file_path"
    )
