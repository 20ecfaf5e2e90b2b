"""Queries over the quote revision log: latest rates, revision history and consistency checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ratemill.operators import consistency, conversion, quotes, revisions, series
from ratemill.operators.graph import islands, routes, valuations
from ratemill.plans import archives
from ratemill.sources.tables import read_table
from ratemill.sources.workspace import new_folder

MAJOR_CURRENCIES = ("USD", "EUR", "GBP", "INR", "CHF", "JPY")


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest well-formed revision and the revision count per base currency, day and target currency."""
    return quotes.latest_quotes(
        _read_quote_revisions(spark, data_dir), revision_count=count("*")
    )


def pivot_rates(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = MAJOR_CURRENCIES
) -> DataFrame:
    """Pivot the latest quotes into one column per target currency."""
    return quotes.pivot_rates(_read_quote_revisions(spark, data_dir), targets)


def rate_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the revision history of each daily rate, with a validity interval for each value."""
    return archives.store_revision_history(
        _read_quote_revisions(spark, data_dir), new_folder(spark, "history")
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days rates take to reach their final value, to help size the incremental lookback window."""
    return revisions.lookback_coverage(_read_quote_revisions(spark, data_dir))


def frozen_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale rates: streaks of five or more days in which a currency pair's rate did not change."""
    return series.frozen_rate_runs(
        quotes.latest_quotes(_read_quote_revisions(spark, data_dir))
    )


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cross rates for every pair of currencies quoted against USD."""
    return conversion.cross_rates(
        conversion.build_rate_lookup(_read_quote_revisions(spark, data_dir))
    )


def triangular_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find direct quotes that deviate by more than 0.5% from the rate implied by a third currency."""
    return consistency.triangular_consistency(_read_quote_revisions(spark, data_dir))


def inverse_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly deviation of round-trip rates from 1 for pairs quoted in both directions."""
    return consistency.check_inverse_consistency(_read_quote_revisions(spark, data_dir))


def conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily USD value along the shortest path in the quote graph."""
    return routes.conversion_routes(_read_conversion_links(spark, data_dir))


def best_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each currency's best daily rate to EUR over paths of up to four quoted conversions."""
    return routes.best_conversion_rates(_read_conversion_links(spark, data_dir))


def currency_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each month's quote graph, and whether each contains USD."""
    return islands.currency_islands(_read_conversion_links(spark, data_dir))


def consistent_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one USD value per currency and day to all of that day's quotes, so that all conversion paths agree."""
    return valuations.consistent_valuations(_read_conversion_links(spark, data_dir))


def _read_quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_revisions")


def _read_conversion_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.conversion_links(_read_quote_revisions(spark, data_dir))
