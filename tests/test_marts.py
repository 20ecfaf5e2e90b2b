"""Tests for published views, data quality checks and dashboard SQL."""

import re
from datetime import UTC, date, datetime, timedelta

import pytest

from ratemill.operators import marts
from ratemill.operators.quality import STAGING_MODEL, SUMMARY_MODEL, TREND_MODEL
from ratemill.operators.quotes import DAY_KEY
from ratemill.plans.checks import REPORT_SCHEMA, run_checks
from ratemill.plans.views import dashboard_sql, publish_views
from ratemill.sources.staging_table import StagingTable
from ratemill.sources.stored_table import StoredTable
from tests.frames import raw_table, collect_sorted_rows
from tests.payloads import FILES, FIRST_RUN, SECOND_RUN, EXPECTED_STAGED_ROWS, may_date


def make_staging_df(staging, rows):
    staging_rows = [
        (day - timedelta(days=1), day, base, *rates, FIRST_RUN)
        for base, day, *rates in rows
    ]
    return staging.spark.createDataFrame(staging_rows, staging.schema)


@pytest.fixture
def staging(spark, tmp_path):
    table = StagingTable(spark, f"{tmp_path}/staging")
    table.overwrite(make_staging_df(table, reversed(EXPECTED_STAGED_ROWS)))
    table.publish(STAGING_MODEL)
    publish_views(spark, STAGING_MODEL, may_date(31), summary_window_days=30)
    return table


def test_summary_includes_window_start_and_counts_rows_with_null_rates(spark, staging):
    summary_rows = spark.table(SUMMARY_MODEL).collect()
    assert [row.base_currency for row in summary_rows] == ["CAD", "CHF", "USD"]
    assert summary_rows[-1] == (
        "USD",
        4,
        0.875,
        0.8125,
        0.9375,
        0.6875,
        0.625,
        0.75,
        84.25,
        84.0,
        84.5,
    )
    assert (
        collect_sorted_rows(marts.currency_summary(staging.read(), may_date(31), 30))
        == summary_rows
    )
    assert (
        marts.summary_from_raw(raw_table(spark, FILES), may_date(31)).collect()
        == summary_rows
    )
    assert collect_sorted_rows(
        marts.currency_summary(staging.read(), date(2025, 6, 1), 30),
        "observation_count",
    ) == [(3,)]


def test_trend_is_ordered_by_date_then_base(spark, staging):
    trend_rows = spark.table(TREND_MODEL).collect()
    assert trend_rows == sorted(
        (day, base, *rates) for base, day, *rates in EXPECTED_STAGED_ROWS
    )
    assert (
        collect_sorted_rows(marts.currency_trend(staging.read(), date(2025, 7, 31)))
        == trend_rows[3:]
    )


def test_views_reflect_table_updates_and_current_date(spark, staging):
    publish_views(spark, STAGING_MODEL, summary_window_days=30)
    assert spark.table(SUMMARY_MODEL).isEmpty()
    staging.upsert(
        make_staging_df(staging, [("NEW", datetime.now(UTC).date(), 1.0, 2.0, 3.0)]),
        DAY_KEY,
    )
    assert collect_sorted_rows(spark.table(SUMMARY_MODEL), "base_currency") == [
        ("NEW",)
    ]


def test_catalog_views_expose_only_committed_rows_to_other_sessions(
    spark, tmp_path, capsys
):
    staging = StagingTable(spark, f"{tmp_path}/it's staging")
    dashboard_session = spark.newSession()
    spark.sql("CREATE DATABASE published")
    staging.publish(f"published.{STAGING_MODEL}")
    publish_views(
        spark, f"published.{STAGING_MODEL}", may_date(31), 30, database="published"
    )
    assert dashboard_session.table("published.currency_summary").isEmpty()

    staging.overwrite(make_staging_df(staging, EXPECTED_STAGED_ROWS))
    staging.upsert(
        make_staging_df(staging, [("CAD", may_date(1), 7.0, None, None)]), DAY_KEY
    )
    staging.prepare_upsert(
        make_staging_df(staging, [("UNFINISHED", may_date(1), 1.0, None, None)]),
        DAY_KEY,
    )
    summary_df = dashboard_session.table("published.currency_summary")
    assert collect_sorted_rows(summary_df, "base_currency", "avg_eur_rate_30d") == [
        ("CAD", 7.0),
        ("CHF", 1.0625),
        ("USD", 0.875),
    ]
    summary_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*period#\d+ >= 2025-05-01", capsys.readouterr().out
    )


def test_views_reflect_commit_from_another_table_instance_and_session(spark, staging):
    spark.sql("CREATE DATABASE followed")
    staging.publish(f"followed.{STAGING_MODEL}")
    publish_views(
        spark, f"followed.{STAGING_MODEL}", may_date(31), 30, database="followed"
    )
    other_table = StagingTable(spark.newSession(), staging.location)
    other_table.overwrite(
        make_staging_df(other_table, [("NEW", may_date(9), 1.0, 2.0, 3.0)])
    )
    for view_name in (SUMMARY_MODEL, f"followed.{SUMMARY_MODEL}"):
        assert collect_sorted_rows(spark.table(view_name), "base_currency") == [
            ("NEW",)
        ]
    (stale_folder,) = staging.unused_folders()
    assert not any(
        stale_folder in file
        for file in spark.table(f"followed.{STAGING_MODEL}").inputFiles()
    )


def test_unused_folders_excludes_folders_referenced_by_stale_view_after_interrupted_job(
    spark, staging
):
    staging.publish("default.left_behind")
    replacement_df = make_staging_df(staging, [("NEW", may_date(9), 1.0, 2.0, 3.0)])
    StoredTable.commit(
        staging,
        staging.prepare_rewrite(
            staging.current(), replacement_df, staging.current().parts
        ),
    )
    assert spark.table("left_behind").count() == len(EXPECTED_STAGED_ROWS)
    assert staging.unused_folders() == []


def test_all_checks_run_and_report_writes_are_idempotent(spark, staging, tmp_path):
    report_table = StoredTable(spark, f"{tmp_path}/reports", REPORT_SCHEMA)
    failed_run = run_checks(spark, report_table.location, FIRST_RUN)
    staging_failures_df = failed_run.report.filter(
        f"model_name = '{STAGING_MODEL}' AND NOT passed"
    )
    assert collect_sorted_rows(staging_failures_df, "column_name", "failures") == [
        ("eur_rate", 1),
        ("gbp_rate", 3),
        ("inr_rate", 3),
    ]
    assert not failed_run.all_passed

    staging.overwrite(make_staging_df(staging, EXPECTED_STAGED_ROWS[1:4]))
    assert all(
        run_checks(spark, report_table.location, SECOND_RUN).all_passed
        for _ in range(2)
    )
    assert collect_sorted_rows(report_table.read().groupBy("checked_at").count()) == [
        (FIRST_RUN, 18),
        (SECOND_RUN, 18),
    ]


def test_dashboard_sql_binds_parameters(spark, staging):
    query = "WITH t AS (FROM currency_trend) SELECT count(*) FROM t WHERE base_currency = :base; "
    assert collect_sorted_rows(dashboard_sql(spark, query, {"base": "USD"})) == [(4,)]
    assert collect_sorted_rows(dashboard_sql(spark, query, {"base": "' OR ''='"})) == [
        (0,)
    ]


def test_dashboard_sql_rejects_non_query_statements(spark, staging):
    statements = (
        "DROP VIEW currency_trend",
        "SET spark.sql.shuffle.partitions = 1",
        "SELECT 1; DROP VIEW currency_trend",
        "WITH t AS (SELECT 1) INSERT INTO stg_currency SELECT * FROM t",
    )
    for statement in statements:
        with pytest.raises(ValueError, match="one valid query"):
            dashboard_sql(spark, statement)
    assert spark.table(TREND_MODEL).count() == len(EXPECTED_STAGED_ROWS)


def test_dashboard_sql_rejects_insert_injection(spark, tmp_path):
    spark.sql(f"CREATE TABLE victim (c int) USING parquet LOCATION '{tmp_path}'")
    with pytest.raises(ValueError, match="one valid query"):
        dashboard_sql(spark, "SELECT 1) INSERT INTO victim (c")
    assert spark.table("victim").isEmpty()
