"""Build, unwrap, normalise and route job notifications.

All operators support batch and streaming input. Malformed events never raise an error and are never dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    sort_array,
    struct,
    to_variant_object,
    try_variant_get,
    upper,
    when,
)

from ratemill.functions.evaluation import evaluate_once
from ratemill.functions.json_values import (
    first_present_field,
    json_keys,
    json_kind,
    json_parse,
    json_text,
)
from ratemill.operators.copies import deduplicate_by_key
from ratemill.operators.job_runs import FAILED, PENDING, SUCCEEDED

DEFAULT_PROJECT = "fx-rates"
DEFAULT_ENVIRONMENT = "dev"

# The event source that identifies an SNS envelope, and the acknowledgement text for a handled event.
ENVELOPE_SOURCE = "aws:sns"
RESULT_TEXT = "Lambda executed successfully"

UNKNOWN_JOB = "N/A"
# Maps each normalised field to its source keys, in priority order, and its default value.
MESSAGE_FIELDS = {
    "job_name": (("GlueJob", "glue_job_name"), UNKNOWN_JOB),
    "status": (("Status", "status"), "UNKNOWN"),
    "start_time": (("StartTime", "start_time"), None),
    "end_time": (("EndTime", "end_time"), None),
}

DOWNSTREAM = "downstream"
ALERT = "alert"
NO_ROUTE = "none"

# The ID alone identifies an event. Including the timestamp lets a watermark evict old deduplication state.
STREAM_EVENT_KEY = ["event_id", "published_at"]


def run_messages(
    runs: DataFrame,
    project: str = DEFAULT_PROJECT,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Build the JSON ``message`` for each decided run. Null fields are included; only failures have an error field."""
    fields = {
        "Project": lit(project),
        "Environment": lit(environment),
        "GlueJob": col("job_name"),
        "Status": col("status"),
        "RunId": col("run_id"),
        "ScriptS3": col("script_path"),
        "StartTime": col("start_time"),
        "EndTime": col("end_time"),
        "Metadata": col("metadata"),
    }

    def to_json(values: dict[str, Column]) -> Column:
        return F.to_json(
            struct(*(value.alias(key) for key, value in values.items())),
            {"ignoreNullFields": "false"},
        )

    failure_message = to_json(fields | {"ErrorMessage": col("error_message")})
    message = when(col("status") == FAILED, failure_message).otherwise(to_json(fields))
    return runs.filter(col("status") != PENDING).select(
        "run_id", message.alias("message")
    )


def wrap_in_envelope(message: Column) -> Column:
    """Wrap a message string in a single-record envelope, as an SNS topic delivers it."""
    record = struct(
        lit(ENVELOPE_SOURCE).alias("EventSource"),
        struct(message.alias("Message")).alias("Sns"),
    )
    return F.to_json(struct(array(record).alias("Records")))


def unwrap_events(events: DataFrame) -> DataFrame:
    """Replace ``event_json`` with ``delivery`` (enveloped, direct or unreadable) and a variant ``message``.

    Only the first record of an envelope is read. A missing or non-string message yields an empty object, and a
    string that is not valid JSON yields ``{"raw_message": text}``.
    """
    event = col("event")
    is_enveloped = (
        try_variant_get(event, "$.Records[0].EventSource", "string") == ENVELOPE_SOURCE
    )
    sns_message = try_variant_get(event, "$.Records[0].Sns.Message", "variant")
    delivery = (
        when(event.isNull(), "unreadable")
        .when(is_enveloped, "enveloped")
        .otherwise("direct")
    )
    text = col("text")
    parsed_message = coalesce(
        json_parse(text), to_variant_object(struct(text.alias("raw_message")))
    )
    return (
        events.withColumn("event", evaluate_once(json_parse(col("event_json"))))
        .withColumn(
            "text",
            when(json_kind(sns_message) == "string", json_text(sns_message)).otherwise(
                "{}"
            ),
        )
        .withColumn("delivery", delivery)
        .withColumn(
            "message",
            evaluate_once(when(is_enveloped, parsed_message).otherwise(event)),
        )
        .drop("event_json", "event", "text")
    )


def describe_messages(unwrapped: DataFrame) -> DataFrame:
    """Return distinct unwrapped events with the message as a JSON string and its sorted top-level keys."""
    keys = array_join(sort_array(json_keys(col("message"))), ",")
    return unwrapped.select(
        "event_id",
        "delivery",
        keys.alias("message_keys"),
        F.to_json("message").alias("message_json"),
    ).distinct()


def normalize_events(
    unwrapped: DataFrame,
    project: str = DEFAULT_PROJECT,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Flatten ``message`` into string columns. Project and environment come from the arguments, not the message."""
    fields = {
        name: first_present_field(col("message"), keys, default)
        for name, (keys, default) in MESSAGE_FIELDS.items()
    }
    constants = {"project": lit(project), "environment": lit(environment)}
    return unwrapped.withColumns(
        {**constants, **fields, "result_text": lit(RESULT_TEXT)}
    ).drop("delivery", "message")


def route_events(normalized: DataFrame) -> DataFrame:
    """Add ``route``: successes trigger downstream work and failures an alert. Status matching is case-insensitive."""
    status = upper("status")
    route = (
        when(status == SUCCEEDED, DOWNSTREAM)
        .when(status == FAILED, ALERT)
        .otherwise(NO_ROUTE)
    )
    return normalized.withColumn("route", route)


def handle_notifications(
    events: DataFrame,
    project: str = DEFAULT_PROJECT,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """Unwrap, normalise and route events, deduplicating by ``event_id`` because delivery is at-least-once."""
    routed = route_events(normalize_events(unwrap_events(events), project, environment))
    is_event_time_stream = events.isStreaming and "published_at" in events.columns
    return deduplicate_by_key(
        routed, STREAM_EVENT_KEY if is_event_time_stream else ["event_id"]
    )
