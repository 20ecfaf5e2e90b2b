"""Tests for requests, provider calls and the ingest job. All responses and the access key are fake."""

import io
import json
import pickle
import time
from datetime import UTC, date, datetime
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit
from uuid import uuid4

import pytest

from ratemill.operators.completeness import check_response_completeness
from ratemill.operators.requests import month_chunks, normalize_requests
from ratemill.operators.responses import classify_responses
from ratemill.plans.ingest import (
    fetch_chunks,
    fetch_payloads,
    run_ingest,
    zone_manifest,
)
from ratemill.sources import provider
from ratemill.sources.provider import HttpTransport, LiveProvider, RecordedProvider
from ratemill.sources.tables import SCHEMAS
from tests.frames import collect_sorted_rows

SUBMITTED_AT = datetime(2025, 7, 10, 23, tzinfo=UTC)
MAY = (date(2025, 5, 1), date(2025, 5, 31))
JUNE = (date(2025, 6, 1), date(2025, 6, 30))
VALID_BODY = '{"quotes": {"2025-05-01": {"USDEUR": 0.875}}}'
FAKE_API_KEY = "not a real key/1"


def make_request(
    request_id, start, end, max_chunk_days=None, root="s3://bucket/raw", currencies=None
):
    return request_id, SUBMITTED_AT, start, end, currencies, max_chunk_days, root


def make_requests_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS["ingest_requests"])


def make_chunks_df(spark, *rows):
    return month_chunks(normalize_requests(make_requests_df(spark, *rows)))


def make_recorded_provider(spark, *responses):
    rows = [
        (request_id, *chunk, attempt, SUBMITTED_AT, 5, 200, body)
        for request_id, chunk, attempt, body in responses
    ]
    return RecordedProvider(spark.createDataFrame(rows, SCHEMAS["provider_responses"]))


@pytest.mark.parametrize(
    ("start", "end", "cap", "expected"),
    [
        ("2025-05-01", "today", None, "05-01..05-31 06-01..06-30 07-01..07-10"),
        (
            "2024-01-25",
            "2024-03-02",
            "10",
            "01-25..01-31 02-01..02-10 02-11..02-20 02-21..02-29 03-01..03-02",
        ),
        ("2025-01-02", "2024-12-30", "2147483647", "12-30..12-31 01-01..01-02"),
        (" ", None, "", "07-10..07-10"),
        ("2025-05-01", "2025-05-02", "0", ""),
    ],
)
def test_chunks_respect_month_boundaries_and_max_days(spark, start, end, cap, expected):
    chunks = collect_sorted_rows(
        make_chunks_df(spark, make_request(1, start, end, cap)),
        "chunk_no",
        "chunk_start",
        "chunk_end",
    )
    assert (
        " ".join(
            f"{chunk_start:%m-%d}..{chunk_end:%m-%d}"
            for _, chunk_start, chunk_end in chunks
        )
        == expected
    )


def test_reject_reason_is_first_failed_validation(spark):
    requests_df = make_requests_df(
        spark,
        make_request(1, "May 1", None, "0", root=""),
        make_request(2, "May 1", None, "0", root="s3://bucket/currency-script/"),
        make_request(3, "May 1", None, "0"),
        make_request(4, None, None, "0"),
        make_request(5, None, None),
    )
    assert collect_sorted_rows(
        normalize_requests(requests_df), "request_id", "reject_reason", "currencies"
    ) == [
        (1, "missing_root", None),
        (2, "bad_root", None),
        (3, "bad_date", None),
        (4, "bad_cap", None),
        (5, None, "USD,EUR,INR"),
    ]


def test_classify_responses_assigns_verdict_and_action(spark):
    expected = {
        (None, None, "transport_error", "fail"),
        (200, "<html>", "non_json", "fail"),
        (200, '{"success": false, "error": {"code": 101}}', "api_failure", "fail"),
        (200, '{"error": {"code": 104}}', "api_error", "fail"),
        (503, '{"message": "busy"}', "http_error", "fail"),
        (200, "[1, 2]", "not_object", "skip"),
        (200, '{"success": true, "quotes": {}}', "no_rates", "skip"),
        (200, '{"error": {}, "rates": {"2025-05-01": {"EUR": 0.875}}}', "ok", "land"),
        (200, '{"success": "false", "quotes": {"2025-05-01": {}}}', "ok", "land"),
    }
    responses_df = spark.createDataFrame(
        [row[:2] for row in expected], "http_status int, body string"
    )
    assert (
        set(
            collect_sorted_rows(
                classify_responses(responses_df),
                "http_status",
                "body",
                "verdict",
                "action",
            )
        )
        == expected
    )


def test_completeness_check_reports_missing_rates_in_partial_responses(spark):
    date_range = date(2025, 5, 1), date(2025, 5, 3)
    quotes = {
        "2025-05-01": {"USDEUR": 1, "USDGBP": 1},
        "2025-05-02": {"USDJPY": 1},
        "2025-05-03": {"USDJPY": 1},
    }
    rates = {
        f"2025-05-0{day}": {"USD": 1, "GBP": "n/a" if day == 2 else 1}
        for day in (1, 2, 3, 4)
    }
    bodies = {1: {"quotes": quotes}, 2: {"base": "EUR", "rates": rates}}
    chunks_df = make_chunks_df(
        spark,
        *(
            make_request(request_id, *map(str, date_range), currencies="usd,gbp,eur")
            for request_id in bodies
        ),
    )
    recorded_provider = make_recorded_provider(
        spark,
        *[
            (request_id, date_range, 1, json.dumps(body))
            for request_id, body in bodies.items()
        ]
        * 2,
    )
    assert collect_sorted_rows(
        check_response_completeness(fetch_payloads(chunks_df, recorded_provider))
    ) == [
        (
            1,
            *date_range,
            "USD",
            6,
            4,
            2,
            0,
            "EUR,GBP",
            "2025-05-02 EUR,GBP; 2025-05-03 EUR,GBP",
        ),
        (2, *date_range, "EUR", 6, 1, 1, 1, "GBP", "2025-05-02 GBP"),
    ]


def test_live_provider_retries_only_failures_and_limits_concurrent_calls(
    spark, tmp_path
):
    valid_body = VALID_BODY

    def fake_transport(params):
        start_date = date.fromisoformat(params["start_date"])
        currencies = params["currencies"]
        is_retry = any(tmp_path.glob(f"{start_date}*"))
        started_at = time.time()
        time.sleep(0.05)
        (tmp_path / f"{start_date}-{uuid4()}").write_text(
            json.dumps([started_at, time.time(), currencies])
        )
        if start_date.month == 1 or (start_date.month == 2 and not is_retry):
            raise TimeoutError
        return 200, "{}" if start_date.month == 3 else valid_body

    chunks_df = make_chunks_df(
        spark, make_request(1, "2024-01-01", "2024-12-31", currencies="eur, gbp")
    )
    fetched_df = fetch_chunks(
        chunks_df,
        LiveProvider(
            fake_transport, max_concurrent_calls=2, pause_seconds=0, calls_per_task=2
        ),
    )
    outcomes = [
        row[1:]
        for row in collect_sorted_rows(fetched_df, "chunk_no", "attempts", "verdict")
    ]
    assert outcomes == [
        (3, "transport_error"),
        (2, "ok"),
        (1, "no_rates"),
        *[(1, "ok")] * 9,
    ]

    calls = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert [currencies for *_, currencies in calls] == ["EUR,GBP"] * 15
    assert (
        max(
            sum(started_at <= instant < ended_at for started_at, ended_at, _ in calls)
            for instant, *_ in calls
        )
        <= 2
    )


def test_access_key_is_sent_to_provider_but_not_leaked(monkeypatch):
    sent_requests = []

    def fake_urlopen(url, timeout):
        sent_requests.append((parse_qs(urlsplit(url).query), timeout))
        raise HTTPError(
            url,
            401,
            "refused",
            None,
            io.BytesIO(f"bad key {FAKE_API_KEY} in {url}".encode()),
        )

    monkeypatch.setenv("RATES_KEY", FAKE_API_KEY)
    monkeypatch.setattr(provider, "urlopen", fake_urlopen)
    transport = HttpTransport("https://rates.example/timeframe", "RATES_KEY")
    status, body = transport(
        {"start_date": "2025-05-01", "end_date": "2025-05-31", "currencies": "EUR,GBP"}
    )

    expected_params = {
        "start_date": ["2025-05-01"],
        "end_date": ["2025-05-31"],
        "currencies": ["EUR,GBP"],
    }
    assert sent_requests == [(expected_params | {"access_key": [FAKE_API_KEY]}, 30)]
    assert status == 401
    assert "real" not in body
    assert b"real" not in pickle.dumps(transport)


def test_ingest_is_idempotent_and_keeps_files_from_failed_requests(spark, tmp_path):
    requests_df = make_requests_df(
        spark,
        make_request(1, "2025-05-01", "2025-05-31"),
        make_request(2, "2025-05-01", "2025-06-30"),
        make_request(3, "2025-06-01", "2025-06-30"),
        make_request(4, None, None, root="s3://bucket/currency-script"),
    )
    recorded_provider = make_recorded_provider(
        spark, (1, MAY, 1, '{"rates": 1}'), (2, MAY, 2, VALID_BODY), (3, JUNE, 1, "{}")
    )
    for _ in range(2):
        run = run_ingest(requests_df, recorded_provider, str(tmp_path))
        files = {
            path.relative_to(tmp_path): path.read_text()
            for path in tmp_path.glob("bucket/**/*.*")
        }
        assert files == {
            Path(
                "bucket/raw/year=2025/month=05/timeframe_2025-05-01_to_2025-05-31.json"
            ): VALID_BODY
        }
        assert collect_sorted_rows(
            run.files, "request_id", "attempts", "day_count"
        ) == [(2, 2, 1)]
        assert [
            outcome
            for _, outcome in collect_sorted_rows(run.outcomes, "request_id", "outcome")
        ] == [
            "succeeded",
            "fetch_failed",
            "nothing_landed",
            "rejected",
        ]
        assert not run.all_succeeded


def test_path_rejected_by_storage_fails_only_affected_request(spark, tmp_path):
    roots = {1: "s3://bucket/raw", 2: f"s3://{'x' * 5000}"}
    requests_df = make_requests_df(
        spark,
        *(
            make_request(request_id, *map(str, MAY), root=root)
            for request_id, root in roots.items()
        ),
    )
    run = run_ingest(
        requests_df,
        make_recorded_provider(
            spark, *((request_id, MAY, 1, VALID_BODY) for request_id in roots)
        ),
        str(tmp_path),
    )
    assert collect_sorted_rows(run.files, "request_id") == [(1,)]
    assert collect_sorted_rows(run.missing, "root", "verdict") == [
        (roots[2], "path_refused")
    ]
    assert run.counts == {"succeeded": 1, "fetch_failed": 1}


def test_manifest_includes_files_from_all_runs_and_external_tools(spark, tmp_path):
    for request_id, chunk in enumerate((MAY, JUNE)):
        requests_df = make_requests_df(
            spark, make_request(request_id, *map(str, chunk))
        )
        run_ingest(
            requests_df,
            make_recorded_provider(spark, (request_id, chunk, 1, VALID_BODY)),
            str(tmp_path),
        )
    (tmp_path / "foreign.json").write_text("{}")
    assert collect_sorted_rows(zone_manifest(spark, str(tmp_path)), "request_id") == [
        (None,),
        (0,),
        (1,),
    ]
