"""Small edge-case input tables that satisfy only the minimal input constraints.

All data is synthetic, including the deliberately malformed JSON. Values are drawn from low-cardinality domains
so that ties, duplicates and key collisions are common.
"""

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratemill.sources.tables import SCHEMAS, table_path

LAST_DAY = date(2025, 7, 12)
NOON = datetime(2025, 7, 10, 12, tzinfo=UTC)
CURRENCY_CODES = [
    "USD",
    "EUR",
    "GBP",
    "INR",
    "CHF",
    "JPY",
    "usd",
    "USD ",
    "",
    "ÄÖÜ",
    "\U0001f4b6",
    "Ａ",
]
INVALID_RATES = [None, math.nan, math.inf, -math.inf, 0.0, -1.5]
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "{",
    '{"quotes": {"2025',
    "<html>",
    "null",
    "[]",
    "7",
    '"ok"',
    "{}",
    '{"a": 1} x',
    "{}{}",
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    requests = [_generate_request(rng, request_id) for request_id in range(120)]
    return {
        "ingest_requests": requests,
        "provider_responses": _add_duplicates(rng, _generate_responses(rng, requests)),
        "raw_payloads": [
            _generate_raw_file(rng, file_index) for file_index in range(250)
        ],
        "quote_revisions": _add_duplicates(rng, _generate_quotes(rng)),
        "staged_rates": _generate_staging_rows(rng),
        "product_prices": [
            _generate_price(rng, amount_id) for amount_id in range(1500)
        ],
        "job_polls": _add_duplicates(rng, _generate_polls(rng)),
        "job_events": _add_duplicates(
            rng, [_generate_event(rng, event_id) for event_id in range(400)]
        ),
        "object_versions": [
            _generate_object_version(rng, version_id) for version_id in range(400)
        ],
    }


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 50
    rng.shuffle(rows)
    return rows


def _generate_date(rng: Random, lookback_days: int) -> date:
    return LAST_DAY - timedelta(days=rng.randrange(lookback_days))


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: list, probability: float = 0.15
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_rate(rng: Random) -> float | None:
    """Generate a possibly invalid rate. Valid rates are multiples of 1/256, so their sums are order-independent."""
    return _maybe_edge_case(
        rng, rng.randrange(240, 272) / 256, [*INVALID_RATES, 16.0, 0.0625]
    )


def _generate_request(rng: Random, request_id: int) -> tuple:
    edge_dates = [
        None,
        "",
        "\t today\n",
        "2025-06-20T23:59:59+09:00",
        "2025-06-20 noon",
        "2025-02-30",
        "2025-6-1",
    ]
    edge_dates += ["2025-06-20x", "2024-02-29", "2023-12-31", "2025-07-01"]
    edge_roots = [
        None,
        "",
        "/",
        "s3://",
        "S3://a",
        "s3://a/currency-script",
        "s3://a/currency-scripts",
        "s3://a/raw//",
    ]
    edge_roots += [
        "s3://../../up",
        "s3://a//b/./_c/.d",
        "s3://a/x y+z%41*[?]{:}#!~é",
        "s3://a/" + "long" * 90,
    ]
    return (
        request_id,
        NOON + timedelta(hours=rng.choice([-13, 0, 0, 11, 12])),
        _maybe_edge_case(
            rng, rng.choice(["2025-06-20", "2025-07-01"]), edge_dates, 0.3
        ),
        _maybe_edge_case(rng, "2025-07-10", edge_dates, 0.3),
        rng.choice([None, "", " ", ",", " usd,\teur ,,EUR,", "gbp"]),
        _maybe_edge_case(
            rng,
            None,
            ["", " ", " 5\n", "1", "0", "-1", "7.0", "2147483647", "2147483648", "007"],
            0.3,
        ),
        _maybe_edge_case(rng, f"s3://{rng.choice('abcdef')}/raw", edge_roots, 0.4),
    )


def _generate_payload(rng: Random) -> str:
    base = _maybe_edge_case(rng, rng.choice(["USD", "CHF"]), CURRENCY_CODES, 0.3)
    edge_values = [
        None,
        True,
        "1.5",
        " 2e-1 ",
        "1,5",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p1",
        "",
    ]
    edge_values += [[1], {"a": 1}, 0, -2]

    def generate_daily_quotes() -> object:
        keys = [
            base + "EUR",
            base + "GBP",
            base + "INR",
            base.lower() + "eur",
            "GBP",
            base,
            base * 2,
            "JPY",
            "a.b[0]",
        ]
        quotes = {
            key: _maybe_edge_case(rng, rng.randrange(1, 9) / 4, edge_values)
            for key in rng.sample(keys, 3)
        }
        return _maybe_edge_case(rng, quotes, [None, 7, [], {}, "text", [quotes]])

    edge_dates = [
        "2025-02-30",
        "2025-7-1",
        "2025-07-10 ",
        "2025-07-10\n",
        "2025-07-10T00:00:00",
        "",
        "2025-04-01",
    ]
    quotes_by_date = {
        _maybe_edge_case(
            rng, str(_generate_date(rng, rng.choice([5, 45]))), edge_dates
        ): generate_daily_quotes()
        for _ in range(4)
    }
    timestamps = [
        None,
        1752000000,
        "1752000000",
        1752000000000,
        1752000000000001,
        1752000000000001999,
        "9" * 19,
    ]
    timestamps += [
        "2025-07-08T18:40:00Z",
        "2025-07-09T00:10:00+05:30",
        "2025-07-08 18:40:00.5",
        "2025-07-08T18:40-0100",
    ]
    timestamps += [
        "2025-07-09",
        "pending",
        -1,
        1752000000.5,
        True,
        "12345678901234567890",
        "2025-13-01",
        "2025",
        "",
    ]
    timestamps += [{"a": 1}]
    errors = [{}, [], "", 0, 0.0, False, "0", "null", " ", {"code": 1}, [0], 0.5, True]
    fields = {
        rng.choice(["source", "source", "base", "Source"]): base,
        "base": rng.choice([None, base.lower()]),
        "timestamp": rng.choice(timestamps),
        "end_date": rng.choice([None, "2025-07-10", 20250710]),
        "privacy": rng.choice(['say "no"\n', False, [1, "a"]]),
        "success": _maybe_edge_case(rng, True, [False, 0, "false", None]),
        "error": _maybe_edge_case(rng, None, errors, 0.3),
        _maybe_edge_case(rng, "quotes", ["rates", "Quotes"]): _maybe_edge_case(
            rng, quotes_by_date, [None, {}, [], [quotes_by_date], "x", 0, 1]
        ),
    }
    sampled_fields = {
        key: value for key, value in fields.items() if rng.random() < 0.92
    }
    return json.dumps(
        sampled_fields, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _generate_responses(rng: Random, requests: list[tuple]) -> list[tuple]:
    date_ranges = [
        (date(2025, 6, 20), date(2025, 6, 30)),
        (date(2025, 7, 1), date(2025, 7, 10)),
    ]
    date_ranges += [
        (date(2025, 7, 10), date(2025, 7, 10)),
        (date(2025, 7, 5), date(2025, 7, 1)),
    ]
    delays = [
        timedelta(microseconds=micros)
        for micros in (-1, 0, 10**9, 3_600_000_000, 3_600_000_001, 10**11, -(10**13))
    ]
    return [
        (
            request_id,
            *chunk,
            attempt,
            submitted_at + rng.choice(delays),
            rng.choice([None, 0, 5, 2**31 - 1]),
            _maybe_edge_case(rng, 200, [None, 399, 400, 503], 0.3),
            _maybe_edge_case(rng, _generate_payload(rng), INVALID_PAYLOADS, 0.3),
        )
        for request_id, submitted_at, *_ in [*requests[5:], (-1, NOON)]
        for chunk in date_ranges
        for attempt in range(5)
        if rng.random() < 0.5
    ]


def _generate_raw_file(rng: Random, file_index: int) -> tuple:
    partition_path = rng.choice(
        [
            "year=2025/month=07",
            "year=2025/month=06",
            "year=2025/month=7",
            "year=2025/month=13",
            "x",
        ]
    )
    edge_payloads = [
        *INVALID_PAYLOADS,
        '{"quotes": {"2025-07-10": {"USDEUR": 1, "USDEUR": 2}}}',
    ]
    edge_payloads += [
        '{"source": "ESC", "quotes": {"\\u0032025-07-1\\u0030": {"EUR": 3}}}\r\n'
    ]
    return (
        f"s3://{rng.choice(['a', 'B', 'é'])}/raw/{partition_path}/file {file_index}.json",
        datetime(2025, 7, 10, 2, tzinfo=UTC)
        - timedelta(hours=rng.choice([-24, 0, 1, 24, 25, 602, 603, 1500])),
        _maybe_edge_case(
            rng, None, [_generate_payload(rng), rng.choice(edge_payloads)], 0.4
        ),
        _maybe_edge_case(rng, _generate_payload(rng), edge_payloads, 0.25),
    )


def _generate_quotes(rng: Random) -> list[tuple]:
    def make_revision(
        base: str, target: str, day: date | None, rate: float | None
    ) -> tuple:
        revised_at = rng.choice(
            [
                None,
                NOON,
                NOON + timedelta(microseconds=1),
                NOON - timedelta(days=20_500),
            ]
        )
        return (
            base,
            day,
            target,
            rate,
            revised_at,
            NOON - timedelta(hours=12 * rng.randrange(100)),
        )

    def sample_currency() -> str:
        return _maybe_edge_case(
            rng, rng.choice(CURRENCY_CODES[:4]), CURRENCY_CODES, 0.3
        )

    currency_chain = ["GBP", *(f"C{i:02d}" for i in rng.sample(range(100), 9))]
    return [
        *(
            make_revision("USD", "EUR", LAST_DAY, _generate_rate(rng))
            for _ in range(200)
        ),
        *(
            make_revision(
                "USD", sample_currency(), _generate_date(rng, 50), _generate_rate(rng)
            )
            for _ in range(700)
        ),
        *(
            make_revision(
                sample_currency(),
                sample_currency(),
                _maybe_edge_case(rng, _generate_date(rng, 50), [None]),
                _generate_rate(rng),
            )
            for _ in range(900)
        ),
        *(
            make_revision("USD", "PEG", LAST_DAY - timedelta(days=days_ago), 2.0)
            for days_ago in range(60)
            if days_ago not in (4, 10)
        ),
        *(
            make_revision(*rng.sample(pair, 2), LAST_DAY, 1.25)
            for pair in zip(currency_chain, currency_chain[1:], strict=False)
        ),
        make_revision("FAR", "OFF", LAST_DAY, 3.0),
        make_revision("FAR", "OFF", date(1969, 12, 31), 3.0),
    ]


def _generate_staging_rows(rng: Random) -> list[tuple]:
    def make_row(base: str, day: date) -> tuple:
        default_rates = (_generate_rate(rng), _generate_rate(rng), _generate_rate(rng))
        rates = _maybe_edge_case(
            rng, default_rates, [(None, None, None), (1.0, None, None)], 0.05
        )
        return (
            day - timedelta(days=1),
            day,
            base,
            *rates,
            NOON - timedelta(days=rng.randrange(2)),
        )

    days = [
        LAST_DAY - timedelta(days=days_ago)
        for days_ago in (*range(3, 95), 170, 366, 367)
    ]
    rows = [
        make_row(base, day)
        for base in CURRENCY_CODES
        for day in days
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2]))
    ]
    constant_rate_rows = [
        (day - timedelta(days=1), day, "FLAT", 2.0, None, -1.0, NOON)
        for day in days[2:]
    ]
    return (
        rows
        + constant_rate_rows
        + constant_rate_rows[:9]
        + [(date(2025, 1, 30), date(2025, 1, 31), "BLANK", None, None, None, NOON)]
    )


def _generate_price(rng: Random, amount_id: int) -> tuple:
    return (
        amount_id,
        rng.choice([None, 1, 1, 1, 2, 3]),
        _maybe_edge_case(rng, _generate_date(rng, 62), [None], 0.05),
        _maybe_edge_case(rng, float(rng.randrange(1, 6)), INVALID_RATES),
        _maybe_edge_case(
            rng,
            rng.choice(CURRENCY_CODES[:4]),
            [*CURRENCY_CODES, None, " inr ", "\tINR", "  ", "€"],
            0.3,
        ),
        NOON - timedelta(hours=12 * rng.randrange(100)),
    )


def _generate_polls(rng: Random) -> list[tuple]:
    states = ["RUNNING"] * 3 + [
        "SUCCEEDED",
        "FAILED",
        "STOPPED",
        "TIMEOUT",
        "WAITING",
        "succeeded",
        "FAILED ",
        None,
    ]
    texts = [
        None,
        "",
        "2025-07-10T12:00:00Z",
        'a "quoted"\\ line\r\nbreak   \x00 é \U0001f4b6',
    ]
    return [
        (
            (
                f"{rng.choice(['run', 'Run', 'é'])}{run_index}"
                if minute < 0
                else f"run{run_index}"
            ),
            NOON
            + timedelta(
                days=-10 * (run_index % 2),
                minutes=run_index % 40 + minute,
                microseconds=run_index % 3,
            ),
            _maybe_edge_case(
                rng, ["hot", "hot", "other"][run_index % 3], ["Hot", ""], 0.1
            ),
            None,
            rng.choice(states),
            rng.choice([0, 0, 149, 150]),
            *rng.choices(texts, k=4),
            rng.choice([None, {"triggered_by": "test", "ticket": None}]),
        )
        for run_index in range(300)
        for minute in rng.sample(range(-1, 5), rng.randrange(1, 4))
    ]


def _generate_event(rng: Random, event_id: int) -> tuple:
    field_choices = {
        "Status": ["FAILED", "FAILED", "SUCCEEDED", "failed", " FAILED", None, 7],
        "status": ["Succeeded", "FAILED", None, {"a": 1}],
        "GlueJob": ["one", "one", "two", None],
        "glue_job_name": ["N/A", "é"],
        "StartTime": [None, 976, "noon"],
        "start_time": ["dawn"],
        "end_time": [True, ""],
        "Ａ": [1],
        "\U0001f4b6": [2],
    }
    message = json.dumps(
        {
            key: rng.choice(choices)
            for key, choices in field_choices.items()
            if rng.random() < 0.7
        }
    )
    sns_payload = _maybe_edge_case(
        rng, {"Message": message}, [{}, None, {"Message": {"Status": "FAILED"}}], 0.1
    )
    sns_payload = _maybe_edge_case(
        rng, sns_payload, [{"Message": text} for text in INVALID_PAYLOADS]
    )
    record = {
        "EventSource": _maybe_edge_case(rng, "aws:sns", ["AWS:SNS", None]),
        "Sns": sns_payload,
    }
    envelope = json.dumps(
        {
            "Records": _maybe_edge_case(
                rng, [record], [[], [7, record], [record, record], record, None]
            )
        }
    )
    published_at = NOON - timedelta(
        days=9.5, minutes=15 * rng.randrange(-60, 60), microseconds=rng.randrange(2)
    )
    return (
        event_id,
        published_at,
        _maybe_edge_case(rng, rng.choice([message, envelope]), INVALID_PAYLOADS, 0.1),
    )


def _generate_object_version(rng: Random, version_id: int) -> tuple:
    def generate_timestamp() -> datetime:
        age_days = rng.choice([-2, 0, 29, 30, 89, 90, 364, 365])
        return datetime(2025, 7, 11, tzinfo=UTC) - timedelta(
            days=age_days, microseconds=rng.randrange(2)
        )

    return (
        version_id,
        rng.choice(["a", "A"]),
        rng.choice(
            [
                "raw/x",
                "raw/x",
                "raw/x",
                "raw/",
                "raw/y",
                "raw",
                "Raw/x",
                "raw_old/x",
                "tmp/raw/x",
            ]
        ),
        rng.choice([0, 1, 2**40]),
        rng.choice([None, "", "same", "same"]),
        generate_timestamp(),
        rng.random() < 0.5,
        _maybe_edge_case(rng, generate_timestamp(), [None]),
    )
