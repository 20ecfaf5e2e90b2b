"""Tests for publishing and routing notifications from job polls. All events, valid or malformed, are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from ratemill.operators.job_runs import resolve_run_statuses
from ratemill.operators.notifications import handle_notifications
from ratemill.plans.notify import notify_and_route, publish_notifications
from ratemill.queries import jobs
from ratemill.sources.outbox import Outbox
from ratemill.sources.tables import SCHEMAS, table_path
from tests.frames import collect_sorted_rows

NOON = datetime(2025, 7, 10, 12, tzinfo=UTC)
SPECIAL_CHARS_TEXT = 'a "quoted"\\ line\r\nbreak é'
INVALID = object()


def make_polls_df(spark, *polls):
    details = (SPECIAL_CHARS_TEXT, None, "boom", "a.py", ("cron", None))
    rows = [
        (run_id, NOON + timedelta(minutes=minute), "job", 1, state, attempts, *details)
        for minute, (run_id, state, attempts) in enumerate(polls)
    ]
    return spark.createDataFrame(rows, SCHEMAS["job_polls"])


def make_sns_envelope(message):
    return json.dumps(
        {"Records": [{"EventSource": "aws:sns", "Sns": {"Message": message}}]}
    )


def test_earliest_terminal_poll_determines_run_status(spark):
    polls_df = make_polls_df(
        spark,
        ("a", "SUCCEEDED", 150),
        ("a", "FAILED", 0),
        ("b", "TIMEOUT", 0),
        ("c", "RUNNING", 999),
        ("d", "STARTING", 149),
        ("e", None, 150),
        ("f", "succeeded", 0),
    )
    statuses = [
        status
        for _, status in collect_sorted_rows(
            resolve_run_statuses(polls_df), "run_id", "status"
        )
    ]
    assert statuses == [
        "SUCCEEDED",
        "FAILED",
        "PENDING",
        "PENDING",
        "FAILED",
        "PENDING",
    ]


def test_events_are_routed_by_status(spark):
    expected = {
        make_sns_envelope('{"GlueJob": "j1", "Status": "SUCCEEDED"}'): (
            "j1",
            "SUCCEEDED",
            "downstream",
        ),
        make_sns_envelope("oops"): ("N/A", "UNKNOWN", "none"),
        '{"glue_job_name": "j2", "status": "failed"}': ("j2", "failed", "alert"),
        '{"Status": "FAILED", "status": "succeeded"}': ("N/A", "FAILED", "alert"),
        '{"Status": null, "status": "FAILED"}': ("N/A", None, "none"),
        '{"Records": []}': ("N/A", "UNKNOWN", "none"),
        None: ("N/A", "UNKNOWN", "none"),
    }
    events_df = spark.createDataFrame(
        list(enumerate(expected)) * 2, "event_id bigint, event_json string"
    )
    routed_rows = collect_sorted_rows(
        handle_notifications(events_df), "event_id", "job_name", "status", "route"
    )
    assert [row[1:] for row in routed_rows] == list(expected.values())


def test_rerun_publishes_only_newly_resolved_runs(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    initial_polls = [("a", "SUCCEEDED", 0), ("b", "RUNNING", 0), ("c", "RUNNING", 0)]
    publish_notifications(make_polls_df(spark, *initial_polls), outbox)
    publish_notifications(
        make_polls_df(spark, *initial_polls, ("b", "STOPPED", 0)), outbox
    )

    messages = [
        json.loads(line)
        for path in tmp_path.rglob("part-*")
        for line in path.read_text().splitlines()
    ]
    common_fields = {
        "Project": "fx-rates",
        "Environment": "dev",
        "GlueJob": "job",
        "ScriptS3": "a.py",
    }
    common_fields |= {
        "StartTime": SPECIAL_CHARS_TEXT,
        "EndTime": None,
        "Metadata": {"triggered_by": "cron", "ticket": None},
    }
    assert sorted(messages, key=lambda message: message["RunId"]) == [
        common_fields | {"RunId": "a", "Status": "SUCCEEDED"},
        common_fields | {"RunId": "b", "Status": "FAILED", "ErrorMessage": "boom"},
    ]
    assert collect_sorted_rows(
        handle_notifications(outbox.read()), "event_id", "route"
    ) == [("a", "downstream"), ("b", "alert")]


def test_uncommitted_task_output_does_not_duplicate_messages(spark, tmp_path):
    uncommitted_dir = tmp_path / "_temporary/0/task_202507101200_0001_m_000000"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-00000.txt").write_text(
        '{"RunId": "a", "Status": "SUCCEEDED"}\n'
    )
    outbox = Outbox(spark, str(tmp_path))
    publish_notifications(make_polls_df(spark, ("a", "SUCCEEDED", 0)), outbox)
    assert collect_sorted_rows(outbox.read(), "event_id") == [("a",)]


def test_notify_and_route_is_idempotent_and_preserves_special_chars(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    for _ in range(2):
        routed_df = notify_and_route(
            make_polls_df(
                spark, (SPECIAL_CHARS_TEXT, "FAILED", 0), ("", "SUCCEEDED", 0)
            ),
            outbox,
        )
    assert collect_sorted_rows(routed_df, "run_id", "start_time") == [
        ("", SPECIAL_CHARS_TEXT),
        (SPECIAL_CHARS_TEXT, SPECIAL_CHARS_TEXT),
    ]
    assert outbox.read().count() == 2


def try_parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return INVALID


def unwrap_envelope_reference(event_json):
    match try_parse_json(event_json):
        case {
            "Records": [
                {"EventSource": "aws:sns", "Sns": {"Message": str(message)}},
                *_,
            ]
        }:
            return "enveloped", (
                {"raw_message": message}
                if try_parse_json(message) is INVALID
                else try_parse_json(message)
            )
        case {"Records": [{"EventSource": "aws:sns"}, *_]}:
            return "enveloped", {}
        case event:
            return "unreadable" if event is INVALID else "direct", event


def test_unwrap_events_matches_python_reference(spark, data_dir):
    events = pq.read_table(table_path(data_dir, "job_events")).to_pylist()
    expected = {
        event["event_id"]: unwrap_envelope_reference(event["event_json"])
        for event in events
    }
    actual = collect_sorted_rows(jobs.unwrap_events(spark, data_dir))
    assert [
        (event_id, (delivery, try_parse_json(text)))
        for event_id, delivery, _, text in actual
    ] == sorted(expected.items())
    for _, _, keys, text in actual:
        assert keys == (
            ",".join(sorted(try_parse_json(text)))
            if isinstance(try_parse_json(text), dict)
            else None
        )
