"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from ratemill.operators.quality import STAGING_MODEL, SUMMARY_MODEL
from ratemill.plans.views import publish_views
from ratemill.queries.catalog import named_queries
from ratemill.queries.reporting_date import TODAY
from ratemill.queries.staging import copy_staging_table


@pytest.fixture
def plan_of(spark, awkward_dir, set_conf, capsys):
    set_conf("spark.sql.maxMetadataStringLength", 1000)

    def explain(query):
        (
            named_queries()[query](spark, awkward_dir)
            if isinstance(query, str)
            else query
        ).explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("month_chunks", 0),
        ("flatten_quotes", 0),
        ("convert_prices", 0),
        ("convert_prices_last_rate", 0),
        ("retention_report", 0),
        ("staging_with_rates_field", 1),
        ("latest_quotes", 1),
        ("pivot_rates", 1),
        ("classify_responses", 1),
        ("handle_notifications", 1),
        ("trend_series", 1),
        ("summary_series", 1),
        ("frozen_rate_runs", 2),
        ("moving_rate_statistics", 2),
        ("monthly_rate_bars", 2),
        ("max_drawdown", 2),
        ("smoothed_rates", 2),
        ("rate_forecast_backtest", 2),
        ("raw_to_summary", 3),
    ],
)
def test_plan_limits_shuffles_and_avoids_python_udfs_and_cross_joins(
    plan_of, name, most_shuffles
):
    plan = plan_of(name)
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "texts"),
    [("raw_to_summary", 2), ("fetch_chunks", 1), ("handle_notifications", 2)],
)
def test_each_json_input_is_parsed_once(plan_of, name, texts):
    assert plan_of(name).count("parseJson") == texts


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("currency_trend", "GreaterThanOrEqual(end_date,2025-04-12)"),
        ("trend_series", "LessThanOrEqual(end_date,2025-06-30)"),
        ("rate_trend_forecast", "GreaterThanOrEqual(end_date,2025-04-12)"),
        ("not_null_failures", "IsNull(inr_rate)"),
        ("retention_report", "StringStartsWith(object_key,raw/)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("trend_series", "inr_rate"),
        ("approx_latency_percentiles", "body"),
        ("pivot_rates", "received_at"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    assert unread not in plan_of(name)


def test_top_movers_applies_partial_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("top_movers"))


def test_rates_are_broadcast_only_below_threshold(plan_of, set_conf):
    assert "Broadcast" in plan_of("convert_prices")
    set_conf("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "Broadcast" not in plan_of("convert_prices")


def test_views_prune_partitions_outside_date_window(spark, awkward_dir, plan_of):
    copy_staging_table(spark, awkward_dir).publish(STAGING_MODEL)
    publish_views(spark, STAGING_MODEL, TODAY, summary_window_days=30)
    assert re.search(
        r"PartitionFilters: \[[^]]*period#\d+ >= 2025-06-01",
        plan_of(spark.table(SUMMARY_MODEL)),
    )
