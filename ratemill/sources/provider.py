"""Rate providers: a live provider called from the executors, and one that replays recorded responses."""

import math
import os
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from ratemill.operators.requests import request_params
from ratemill.operators.responses import (
    CALL_KEY,
    CHUNK_KEY,
    classify_responses,
    with_responses,
)
from ratemill.sources.workspace import (
    ScratchFolder,
    materialize_with_metrics,
    ship_package,
)

# Request timeout and retry delay for a live provider.
TIMEOUT_SECONDS = 30.0
RETRY_PAUSE_SECONDS = 1.5
MAX_CONCURRENT_CALLS = 8
# Approximate number of calls per task before responses are persisted. Limits the calls repeated if a task is lost.
CALLS_PER_TASK = 256
RESPONSES_PER_BATCH = 64

# Executes one call: query parameters -> (HTTP status, body). Raises OSError if there is no response.
Transport = Callable[[Mapping[str, str]], tuple[int, str]]


@dataclass(frozen=True)
class ProviderResponses:
    """The requested ``chunks``, each with its ``answers``, and the response ``bodies`` in a separate DataFrame.

    Attempts and requests are selected using the narrow rows, so only the selected bodies are ever shuffled.
    """

    chunks: DataFrame
    bodies: DataFrame


class Provider(Protocol):
    """Interface for executing the calls planned by ingest."""

    def answer(self, chunks: DataFrame, max_attempts: int) -> ProviderResponses:
        """Execute the call described by each chunk's ``params``, retrying on failure."""


@dataclass(frozen=True)
class RecordedProvider:
    """Replays responses from a log, for example to rebuild a raw zone without refetching."""

    responses: DataFrame

    def answer(self, chunks: DataFrame, max_attempts: int) -> ProviderResponses:
        recorded = self.responses.filter(col("attempt").between(1, max_attempts))
        # The log does not record a call's currencies; they come from its request.
        calls = recorded.withColumn("currencies", lit(None)).withColumn(
            "params", request_params()
        )
        return ProviderResponses(
            with_responses(chunks, classify_responses(calls)),
            recorded.select(*CALL_KEY, "body"),
        )


@dataclass(frozen=True)
class LiveProvider:
    """Calls a transport for each chunk, using at most ``max_concurrent_calls`` tasks with one in-flight call each.

    Each attempt runs in batches. A batch is one Spark job whose responses are persisted before the next starts.
    """

    transport: Transport
    max_concurrent_calls: int = MAX_CONCURRENT_CALLS
    pause_seconds: float = RETRY_PAUSE_SECONDS
    calls_per_task: int = CALLS_PER_TASK

    def answer(self, chunks: DataFrame, max_attempts: int) -> ProviderResponses:
        spark = chunks.sparkSession
        pending = chunks.select(*CHUNK_KEY, "params")
        ship_package(spark)
        scratch_dir = ScratchFolder(spark, "answers")
        scratch_dir.make_folder()
        read_responses = partial(
            spark.read.schema(self._call(pending, 1).schema).parquet, scratch_dir.path
        )
        for attempt in range(1, max_attempts + 1):
            pending, (num_calls,) = materialize_with_metrics(
                pending, "calls", count("*")
            )
            if not num_calls:
                break
            if attempt > 1:
                time.sleep(self.pause_seconds)
            num_batches = math.ceil(
                num_calls / (self.max_concurrent_calls * self.calls_per_task)
            )
            for batch_index in range(num_batches):
                batch_calls = pending.filter(
                    pmod(xxhash64(*CHUNK_KEY), lit(num_batches)) == batch_index
                )
                self._call(batch_calls, attempt).write.mode("append").parquet(
                    scratch_dir.path
                )
            failed = read_responses().filter(
                (col("attempt") == attempt) & (col("action") == "fail")
            )
            pending = failed.select(*pending.columns)
        responses = read_responses()
        return ProviderResponses(
            with_responses(chunks, responses), responses.select(*CALL_KEY, "body")
        )

    def _call(self, calls: DataFrame, attempt: int) -> DataFrame:
        response_schema = (
            calls.schema.toNullable()
            .add("http_status", "integer")
            .add("body", "string")
        )
        responses = calls.repartition(self.max_concurrent_calls).mapInArrow(
            partial(_execute_call_batches, self.transport), response_schema
        )
        return classify_responses(responses).withColumn("attempt", lit(attempt))


def _execute_call_batches(
    transport: Transport, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def try_call(params: Mapping[str, str]) -> tuple[int | None, str | None]:
        try:
            return transport(params)
        except (OSError, HTTPException):
            # Do not log the error: its message may include the URL, which contains the access key.
            return None, None

    for batch in batches:
        for offset in range(0, batch.num_rows, RESPONSES_PER_BATCH):
            calls = batch.slice(offset, RESPONSES_PER_BATCH)
            statuses, bodies = zip(
                *map(try_call, calls["params"].to_pylist()), strict=True
            )
            responses = calls.append_column(
                "http_status", pa.array(statuses, pa.int32())
            )
            yield responses.append_column("body", pa.array(bodies, pa.string()))


@dataclass(frozen=True)
class HttpTransport:
    """HTTP client for a provider's time-frame endpoint.

    ``key_variable`` names the environment variable that holds the access key on the executors. The key is read
    at call time, so it is never serialized into a plan, task or table. It is also redacted from response bodies.
    """

    url: str
    key_variable: str | None = None
    timeout_seconds: float = TIMEOUT_SECONDS

    def __post_init__(self) -> None:
        if not self.url.startswith(("https://", "http://")):
            raise ValueError("The provider's URL must start with https:// or http://")

    def __call__(self, params: Mapping[str, str]) -> tuple[int, str]:
        access_key = os.environ[self.key_variable] if self.key_variable else ""
        params = dict(params) | ({"access_key": access_key} if access_key else {})
        try:
            response = urlopen(
                f"{self.url}?{urlencode(params)}", timeout=self.timeout_seconds
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode("utf-8", errors="replace")
        if access_key:
            body = body.replace(access_key, "***").replace(
                quote_plus(access_key), "***"
            )
        return response.status, body
