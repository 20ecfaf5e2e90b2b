"""Queries that train models on the input tables and return their predictions or scores."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ratemill.models import (
    anomalies,
    clusters,
    factors,
    fetch_failures,
    neighbours,
    regressions,
)
from ratemill.operators.marts import TREND_WINDOW_DAYS, filter_trailing_window
from ratemill.operators.responses import deduplicate_calls
from ratemill.operators.series import daily_moves, daily_series, daily_moves_for_base
from ratemill.queries.reporting_date import TODAY
from ratemill.sources.tables import read_table

# Train/test split points: each model is trained on data before its cutoff and applied to the rest.
FORECAST_TEST_START = date(2025, 6, 15)
FAILURE_TEST_START = datetime(2025, 4, 1, tzinfo=UTC)
ANOMALY_SCORING_START = datetime(2025, 6, 1, tzinfo=UTC)


def rate_trend_forecast(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Fit a trend to the last 90 days of each rate series and forecast one week ahead."""
    return regressions.rate_trend_forecast(
        daily_series(_read_staged_rates(spark, data_dir)), today
    )


def rate_forecast_backtest(
    spark: SparkSession, data_dir: str, test_from: date = FORECAST_TEST_START
) -> DataFrame:
    """Backtest a next-day forecast for each series against a no-change baseline on held-out days."""
    return regressions.rate_forecast_backtest(
        daily_moves(daily_series(_read_staged_rates(spark, data_dir))), test_from
    )


def basket_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit USD, EUR, GBP and INR basket weights for each of the other currencies to detect pegs."""
    numeraire_rates = daily_series(
        _read_staged_rates(spark, data_dir), [regressions.BASKET_NUMERAIRE]
    )
    return regressions.fit_basket_weights(daily_moves(numeraire_rates))


def currency_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group base currencies into four clusters by their volatility against EUR, GBP and INR."""
    return clusters.cluster_currencies(
        daily_moves(daily_series(_read_staged_rates(spark, data_dir)))
    )


def approx_similar_currencies(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find each base currency's three nearest neighbours by recent moves against EUR, as proxies if its feed fails."""
    # Include one extra day because the window's first move needs the previous day's rate.
    recent_rates = filter_trailing_window(
        _read_staged_rates(spark, data_dir), TREND_WINDOW_DAYS + 1, today
    )
    return neighbours.find_similar_currencies(
        daily_moves(daily_series(recent_rates, ["EUR"]))
    )


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three common factors of daily currency moves against USD."""
    return factors.compute_market_factors(
        daily_moves_for_base(read_table(spark, data_dir, "quote_revisions"))
    )


def fetch_failure_model(
    spark: SparkSession, data_dir: str, test_from: datetime = FAILURE_TEST_START
) -> DataFrame:
    """Train on provider calls before ``test_from`` and predict the failure probability of each remaining call."""
    return fetch_failures.predict_failures(
        deduplicate_calls(read_table(spark, data_dir, "provider_responses")), test_from
    )


def quote_anomaly_model(
    spark: SparkSession, data_dir: str, arriving_from: datetime = ANOMALY_SCORING_START
) -> DataFrame:
    """Score recently received quotes for anomalies against their pair's history and the moves of related pairs."""
    return anomalies.score_quotes(
        read_table(spark, data_dir, "quote_revisions"), arriving_from
    )


def _read_staged_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_rates")
