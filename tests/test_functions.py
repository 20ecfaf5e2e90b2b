"""Unit tests for column functions on hand-picked inputs. The malformed strings are synthetic."""

from datetime import UTC, date, datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import concat, lit

from ratemill.functions import codes, dates, json_values, paths, rates
from ratemill.functions.json_values import json_parse
from tests.frames import evaluate_column_function

MAY_3 = datetime(2025, 5, 3, tzinfo=UTC)


def test_extract_target_currency_strips_base_prefix_once(spark):
    expected = {
        "usdgbp": "GBP",
        "USDUSD": "USD",
        "EUR": "EUR",
        "USD": "",
        "EURUSD": "EURUSD",
        " USDEUR": " USDEUR",
    }
    assert (
        evaluate_column_function(
            spark, lambda key: codes.extract_target_currency(key, lit("USD")), expected
        )
        == expected
    )


def test_base_prefix_is_not_treated_as_regex(spark):
    expected = {"U.DEUR": "EUR", "USDEUR": "USDEUR"}
    assert (
        evaluate_column_function(
            spark, lambda key: codes.extract_target_currency(key, lit("U.D")), expected
        )
        == expected
    )


def test_currency_list_preserves_order_and_duplicates(spark):
    expected = {" usd,\teur ,,EUR": ["USD", "EUR", "EUR"], " ": [], None: None}
    assert evaluate_column_function(spark, codes.currency_list, expected) == expected


def test_parse_rate_date_requires_valid_date_in_strict_format(spark):
    invalid = [
        "2025-02-30",
        "2025-5-1",
        "2025-05-01 ",
        "2025-05-01\n",
        "2025-05-01T00:00",
        "0000-01-01",
        "",
        None,
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert evaluate_column_function(spark, dates.parse_rate_date, expected) == expected


def test_request_dates_default_to_today(spark):
    today = date(2025, 7, 10)
    expected = dict.fromkeys([None, "", " \t", "today", " ToDay\n"], today)
    expected |= dict.fromkeys(
        [" 2025-05-01", "2025-05-01T23:00:00-11:00", "2025-05-01 noon"],
        date(2025, 5, 1),
    )
    expected |= dict.fromkeys(["May 1", "2025-05-01x", "2025-02-30", "today!"])
    assert (
        evaluate_column_function(
            spark, lambda col: dates.resolve_date(col, lit(today)), expected
        )
        == expected
    )


def test_parse_api_timestamp_accepts_epoch_and_iso_regardless_of_session_timezone(
    spark, set_conf
):
    set_conf("spark.sql.session.timeZone", "Asia/Kolkata")
    same_instant = [
        "1746230400",
        "1746230400000",
        "1746230400000000",
        "1746230400000000999",
        "2025-05-03",
    ]
    same_instant += [
        "2025-05-03 00:00:00",
        "2025-05-03T00:00Z",
        "2025-05-03T05:30:00+05:30",
        "2025-05-02T23:00-0100",
    ]
    invalid = [
        "-1",
        "1746230400.5",
        "17462304000000000000",
        "2025-13-01",
        "pending",
        "",
        None,
    ]
    expected = dict.fromkeys(same_instant, MAY_3) | dict.fromkeys(invalid)
    assert (
        evaluate_column_function(spark, dates.parse_api_timestamp, expected) == expected
    )


def test_utc_date_rounds_down_before_1970(spark):
    expected = {
        "1969-12-31T23:59:59.999999Z": date(1969, 12, 31),
        "1970-01-01T00:00:00Z": date(1970, 1, 1),
    }
    assert (
        evaluate_column_function(
            spark, lambda col: dates.utc_date(col.cast("timestamp")), expected
        )
        == expected
    )


def test_resolve_run_time_returns_utc():
    assert dates.resolve_run_time(datetime(2025, 5, 3)) == MAY_3
    assert (
        dates.resolve_run_time(
            datetime(2025, 5, 2, 20, tzinfo=timezone(timedelta(hours=-4)))
        ).date()
        == MAY_3.date()
    )
    assert abs(dates.resolve_run_time() - datetime.now(UTC)) < timedelta(minutes=1)


def test_parse_rate_accepts_only_decimal_numbers(spark):
    expected = {"1.0625": 1.0625, " 2e-1 ": 0.2, "-3": -3.0, ".5": 0.5, "0": 0.0}
    expected |= dict.fromkeys(
        ["true", "NaN", "Infinity", "1,5", "1d", "0x1p1", "n/a", "", None]
    )
    assert evaluate_column_function(spark, rates.parse_rate, expected) == expected


def test_rate_column_rejects_sql_injection():
    with pytest.raises(ValueError, match="letters and digits"):
        rates.rate_column("eur) FROM x --")


def test_json_parse_requires_single_value_without_duplicate_keys(spark):
    expected = dict.fromkeys(["null", "7", '"a"', ' {"a": [1]}\n'], True)
    expected |= dict.fromkeys(
        [None, "", "{", '{"a": 1}<html>', "1,2", "1]", "{}{}", '{"a": 1, "a": 2}'],
        False,
    )
    assert (
        evaluate_column_function(
            spark, lambda col: json_parse(col).isNotNull(), expected
        )
        == expected
    )


def test_strict_parsing_raises_on_invalid_json(spark):
    with pytest.raises(SparkRuntimeException, match="Invalid JSON"):
        spark.range(1).select(json_parse(concat(lit("{"), "id"), strict=True)).collect()


def test_json_kinds(spark):
    expected = {
        "{}": "object",
        "[{}]": "array",
        '"1"': "string",
        "1": "number",
        "1e400": "number",
    }
    expected |= {"false": "boolean", "null": "null", None: None}
    assert (
        evaluate_column_function(
            spark, lambda col: json_values.json_kind(json_parse(col)), expected
        )
        == expected
    )


def test_empty_json_values_are_falsy(spark):
    expected = dict.fromkeys(
        [None, "null", "false", "0", "0.00", "0e0", "-0.0", '""', "[ ]", "{}"], False
    )
    expected |= dict.fromkeys(
        ["true", "0.1", '"0"', '"false"', "[0]", '{"a": null}'], True
    )
    assert (
        evaluate_column_function(
            spark, lambda col: json_values.json_truthy(json_parse(col)), expected
        )
        == expected
    )


def test_first_present_field_takes_precedence_even_if_null(spark):
    expected = {
        '{"A": "x", "a": "y"}': "x",
        '{"A": null, "a": "y"}': None,
        '{"a": 7}': "7",
        "{}": "?",
        "[]": "?",
    }
    assert (
        evaluate_column_function(
            spark,
            lambda col: json_values.first_present_field(json_parse(col), "Aa", "?"),
            expected,
        )
        == expected
    )


def test_raw_path_has_zero_padded_partitions(spark):
    def build_path(root):
        return paths.build_raw_path(root, lit(date(2025, 5, 1)), lit(date(2025, 5, 31)))

    expected = {
        "s3://b/raw//": "s3://b/raw/year=2025/month=05/timeframe_2025-05-01_to_2025-05-31.json"
    }
    assert evaluate_column_function(spark, build_path, expected) == expected


def test_split_uri(spark):
    expected = {"s3://b/raw/x": {"scheme": "s3", "bucket": "b", "key": "raw/x"}}
    expected |= {"/raw": {"scheme": "", "bucket": "", "key": ""}}
    assert evaluate_column_function(spark, paths.split_uri, expected) == expected


def test_escape_path_round_trips_with_short_non_hidden_segments(spark):
    rng = Random(0)
    tokens = [
        "/",
        "/",
        ".",
        "..",
        "_",
        "~",
        "!",
        "%",
        "%2F",
        "+",
        " ",
        "*",
        "=",
        "é",
        "a" * 150,
    ]
    input_paths = {
        "".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(500)
    }
    segments = [
        segment
        for path in evaluate_column_function(
            spark, paths.escape_path, input_paths
        ).values()
        for segment in path.split("/")
    ]
    assert all(
        0 < len(segment) < 230 and segment[0] not in "._" for segment in segments
    )
    round_trip = evaluate_column_function(
        spark, lambda col: paths.unescape_path(paths.escape_path(col)), input_paths
    )
    assert round_trip == {path: path for path in input_paths}
