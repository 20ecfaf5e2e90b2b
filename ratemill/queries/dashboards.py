"""Queries for data marts, data quality checks and dashboard charts."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ratemill.operators import marts, quality
from ratemill.plans.checks import run_checks
from ratemill.plans.views import dashboard_sql, publish_views
from ratemill.queries.reporting_date import RUN_TIME, TODAY
from ratemill.sources.tables import read_table
from ratemill.sources.workspace import new_folder

CHART_START = date(2025, 5, 1)
CHART_END = date(2025, 6, 30)

# Example dashboard query: the position of each base currency's latest EUR rate within its 30-day range.
LATEST_RATE_IN_RANGE = """
SELECT base_currency, latest.latest_date, latest.latest_eur_rate, summary.avg_eur_rate_30d,
       (latest.latest_eur_rate - summary.min_eur_rate_30d)
           / nullif(summary.max_eur_rate_30d - summary.min_eur_rate_30d, 0) AS position_in_range,
       history.stored_since
FROM currency_summary AS summary
JOIN (
    SELECT base_currency, max(end_date) AS latest_date, max_by(eur_rate, end_date) AS latest_eur_rate
    FROM currency_trend
    WHERE eur_rate IS NOT NULL
    GROUP BY base_currency
) AS latest USING (base_currency)
JOIN (
    SELECT base_currency, min(end_date) AS stored_since FROM stg_currency GROUP BY base_currency
) AS history USING (base_currency)
"""


def raw_to_summary(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    window_days: int = marts.DAILY_SUMMARY_WINDOW_DAYS,
) -> DataFrame:
    """Compute recent mean, min and max rates per base currency directly from raw JSON, without writing any tables."""
    return marts.summary_from_raw(
        read_table(spark, data_dir, "raw_payloads"), today, window_days
    )


def currency_trend(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the trend view: daily EUR, GBP and INR rates per base currency over the last 90 days."""
    _publish(spark, data_dir, today)
    return spark.table(quality.TREND_MODEL)


def currency_summary(
    spark: SparkSession,
    data_dir: str,
    window_days: int = marts.SUMMARY_WINDOW_DAYS,
    today: date = TODAY,
) -> DataFrame:
    """Return the summary view: row count and mean, min and max rates per base currency over a trailing window."""
    _publish(spark, data_dir, today, window_days)
    return spark.table(quality.SUMMARY_MODEL)


def trend_series(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[str] = marts.CHARTED_TARGETS,
    start: date = CHART_START,
    end: date = CHART_END,
    today: date = TODAY,
) -> DataFrame:
    """Return line chart data: rates by day, base currency and target currency over the given date range."""
    return marts.trend_series(
        marts.currency_trend(_read_staged_rates(spark, data_dir), today),
        targets,
        start,
        end,
    )


def summary_series(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return bar chart data: the three 30-day mean rates for each base currency."""
    summary = marts.currency_summary(
        _read_staged_rates(spark, data_dir), today, marts.DAILY_SUMMARY_WINDOW_DAYS
    )
    return marts.summary_series(summary)


def dashboard_custom_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = LATEST_RATE_IN_RANGE,
    today: date = TODAY,
) -> DataFrame:
    """Run a user-supplied query against ``stg_currency``, ``currency_trend`` and the 30-day ``currency_summary``."""
    _publish(spark, data_dir, today)
    return dashboard_sql(spark, sql)


def quality_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the 18 not-null checks on the staging table and both marts, and return the report."""
    _publish(spark, data_dir, run_time.date())
    return run_checks(spark, new_folder(spark, "reports"), run_time).report


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging rows that fail not-null checks, once per null column."""
    failures = quality.not_null_failures(
        _read_staged_rates(spark, data_dir),
        quality.required_columns()[quality.STAGING_MODEL],
    )
    return failures.select("column_name", "base_currency", "end_date", "loaded_at")


def _read_staged_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_rates")


def _publish(
    spark: SparkSession,
    data_dir: str,
    today: date,
    window_days: int = marts.DAILY_SUMMARY_WINDOW_DAYS,
) -> None:
    _read_staged_rates(spark, data_dir).createOrReplaceTempView(quality.STAGING_MODEL)
    publish_views(spark, quality.STAGING_MODEL, today, window_days)
