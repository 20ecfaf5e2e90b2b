"""Tests for currency conversion, lifecycle rules and time series reports on synthetic data with hand-computed results."""

from datetime import UTC, datetime, timedelta

import pytest

from ratemill.operators import conversion
from ratemill.operators.consistency import triangular_consistency
from ratemill.operators.retention import retention_report
from ratemill.operators.series import max_drawdown
from ratemill.sources.tables import SCHEMAS
from tests.frames import collect_sorted_rows
from tests.payloads import may_date


def may_noon(day):
    return datetime(2025, 5, day, 12, tzinfo=UTC)


def make_quote(day, target, rate, base="USD", revised=None):
    return (
        base,
        may_date(day),
        target,
        rate,
        may_noon(revised or day),
        may_noon(revised or day),
    )


def make_quotes_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS["quote_revisions"])


def make_prices_df(spark, *prices):
    """Build a product prices DataFrame from (day, amount, currency, recorded_day) tuples."""
    rows = [
        (i, 1, day and may_date(day), amount, currency, may_noon(recorded_day))
        for i, (day, amount, currency, recorded_day) in enumerate(prices)
    ]
    return spark.createDataFrame(rows, SCHEMAS["product_prices"])


def collect_sorted_by_amount_id(df, *columns):
    return [row[1:] for row in collect_sorted_rows(df, "amount_id", *columns)]


def test_convert_prices_uses_same_day_rates_via_usd(spark):
    quotes = [
        make_quote(1, "INR", 50.0),
        make_quote(1, "INR", 80.0, revised=2),
        make_quote(1, "EUR", 0.5),
        make_quote(1, "XXX", 0.0),
    ]
    expected = {
        (1, 160.0, " inr ", 1): (2.0, 1.0),
        (1, -3.0, "USD", 1): (-3.0, -1.5),
        (1, 7.0, "EUR", 1): (14.0, 7.0),
        (2, 160.0, "INR", 2): (None, None),
        (None, 5.0, "USD", 1): (5.0, None),
        (1, 5.0, "XXX", 1): (None, None),
        (1, float("inf"), "USD", 1): (None, None),
    }
    lookup_df = conversion.build_rate_lookup(
        make_quotes_df(spark, *quotes, make_quote(2, "INR", 90.0, base="EUR"))
    )
    converted_df = conversion.convert_prices(
        make_prices_df(spark, *expected), lookup_df
    )
    assert collect_sorted_by_amount_id(
        converted_df, "amount_usd", "amount_eur"
    ) == list(expected.values())


def test_convert_at_latest_rate_forward_fills_positive_rates_up_to_seven_days(spark):
    quotes_df = make_quotes_df(
        spark,
        make_quote(2, "INR", 80.0),
        make_quote(4, "INR", 40.0),
        make_quote(5, "INR", -1.0),
    )
    prices_df = make_prices_df(
        spark, *((day, 160.0, "INR", day) for day in (1, 3, 5, 11, 12))
    )
    assert collect_sorted_by_amount_id(
        conversion.convert_at_latest_rate(prices_df, quotes_df),
        "rate_date",
        "amount_usd",
    ) == [
        (None, None),
        (may_date(2), 2.0),
        (may_date(4), 4.0),
        (may_date(4), 4.0),
        (None, None),
    ]


def test_convert_point_in_time_ignores_future_revisions_and_duplicate_quotes(spark):
    initial_quotes = [make_quote(1, "INR", 80.0), make_quote(2, "INR", 40.0, revised=3)]
    prices_df = make_prices_df(spark, (2, 160.0, "INR", 2), (2, 160.0, "INR", 3))
    for quotes in (
        initial_quotes,
        [*initial_quotes, *initial_quotes, make_quote(2, "INR", 10.0, revised=4)],
    ):
        converted_df = conversion.convert_point_in_time(
            prices_df, make_quotes_df(spark, *quotes)
        )
        assert collect_sorted_by_amount_id(converted_df, "rate_date", "amount_usd") == [
            (may_date(1), 2.0),
            (may_date(2), 4.0),
        ]


def test_cross_rates_of_inverse_pairs_are_reciprocal(spark):
    quotes_df = make_quotes_df(
        spark,
        make_quote(1, "EUR", 0.5),
        make_quote(1, "INR", 80.0),
        make_quote(1, "USD", 9.0),
        make_quote(2, "XXX", 0.0),
    )
    assert collect_sorted_rows(
        conversion.cross_rates(conversion.build_rate_lookup(quotes_df))
    ) == [
        (may_date(1), "EUR", "INR", 160.0),
        (may_date(1), "EUR", "USD", 2.0),
        (may_date(1), "INR", "EUR", 1 / 160),
        (may_date(1), "INR", "USD", 1 / 80),
        (may_date(1), "USD", "EUR", 0.5),
        (may_date(1), "USD", "INR", 80.0),
        (may_date(2), "USD", "XXX", 0.0),
        (may_date(2), "XXX", "USD", None),
    ]


def test_triangular_consistency_reports_only_directly_quoted_triangles_outside_tolerance(
    spark,
):
    def make_triangle(day, third_leg):
        return (
            make_quote(day, "B", 2.0, base="A"),
            make_quote(day, "C", 5.0, base="B"),
            third_leg,
        )

    quotes_df = make_quotes_df(
        spark,
        *make_triangle(1, make_quote(1, "C", 10.04, base="A")),
        *make_triangle(2, make_quote(2, "C", 9.9, base="A")) * 2,
        *make_triangle(3, make_quote(3, "A", 7.0, base="C")),
    )
    assert collect_sorted_rows(triangular_consistency(quotes_df)) == [
        (may_date(2), "A", "B", "C", 9.9, 10.0, pytest.approx(0.99))
    ]


def test_max_drawdown_reports_earliest_peak_trough_and_recovery_dates(spark):
    rates_by_scenario = {
        "falls": [4, 8, 8, 2, 6, 2, 8, 10, 5],
        "rises": [1, 1, 2],
        "stays down": [4, 3],
    }
    rows = [
        (name, "EUR", may_date(day), float(rate))
        for name, rates in rates_by_scenario.items()
        for day, rate in enumerate(rates, 1)
    ]
    series_df = spark.createDataFrame(
        rows, "base_currency string, target_currency string, end_date date, rate double"
    )
    assert collect_sorted_rows(max_drawdown(series_df).drop("target_currency")) == [
        ("falls", may_date(2), 8.0, may_date(4), 0.25, may_date(7)),
        ("rises", may_date(1), 1.0, may_date(1), 1.0, may_date(2)),
        ("stays down", may_date(1), 4.0, may_date(2), 0.75, None),
    ]


def test_retention_report_applies_lifecycle_rules_at_age_thresholds(spark):
    expected = {
        (True, -1): "keep",
        (True, 29): "keep",
        (True, 30): "cool",
        (True, 364): "cool",
        (True, 365): "expire",
        (False, 89): "keep",
        (False, 90): "cool",
        (False, 365): "expire",
        (False, None): "keep",
    }

    def make_object_version(version_id, is_current, age_days, key="raw/a"):
        age_start_ts = age_days and may_noon(1) - timedelta(days=age_days)
        old_ts = may_noon(1) - timedelta(days=999)
        return (
            version_id,
            "b",
            key,
            1,
            "e",
            age_start_ts if is_current else old_ts,
            is_current,
            None if is_current else age_start_ts,
        )

    unmatched_prefix_rows = [
        make_object_version(99, True, 999, key)
        for key in ("Raw/a", "raw_old/a", "tmp/raw/a")
    ]
    rows = [
        make_object_version(version_id, *case)
        for version_id, case in enumerate(expected)
    ]
    report_df = retention_report(
        spark.createDataFrame(rows + unmatched_prefix_rows, SCHEMAS["object_versions"]),
        may_date(1),
    )
    assert {
        row[:2]: row[2]
        for row in collect_sorted_rows(report_df, "is_current", "age_days", "action")
    } == expected
