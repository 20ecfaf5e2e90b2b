"""Statistics over the staged daily rates and approximate aggregations over the delivery logs."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.operators import consistency, series, sketches
from ratemill.plans import archives
from ratemill.sources.tables import read_table, scan_table
from ratemill.sources.workspace import new_folder


def filled_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rate series with missing days forward-filled."""
    return series.filled_daily_rates(_read_daily_series(spark, data_dir))


def moving_rate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily change and the 30-day moving mean, range and volatility."""
    return series.moving_rate_statistics(_read_daily_series(spark, data_dir))


def smoothed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages for each series."""
    return series.smoothed_rates(_read_daily_series(spark, data_dir))


def monthly_rate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly open, high, low, close (OHLC) and mean rates for period accounting."""
    return series.monthly_rate_bars(_read_daily_series(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five base currencies with the largest moves per target currency and day."""
    return series.top_movers(_read_daily_series(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown and its recovery date for each series."""
    return series.max_drawdown(_read_daily_series(spark, data_dir))


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily rates that are outliers relative to the median of the surrounding days."""
    return series.rate_spikes(_read_daily_series(spark, data_dir))


def currency_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly correlations between the daily moves of currencies against USD."""
    return consistency.currency_correlations(
        series.daily_moves_for_base(_read_quote_revisions(spark, data_dir))
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the delivered rates for each currency pair."""
    return sketches.approx_rate_quantiles(_read_quote_revisions(spark, data_dir))


def approx_quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pair and pair-day counts per month, per year and overall from persisted monthly sketches."""
    monthly_sketches = archives.store_coverage_sketches(
        _read_quote_revisions(spark, data_dir), new_folder(spark, "coverage")
    )
    return sketches.quote_coverage(monthly_sketches)


def approx_busiest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently delivered currency pairs, where refetching costs the most."""
    return sketches.frequent_pairs(_read_quote_revisions(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the provider's median and tail latency by chunk length, for tuning day limits and timeouts."""
    return sketches.approx_latency_percentiles(
        scan_table(spark, data_dir, "provider_responses")
    )


def _read_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_series(read_table(spark, data_dir, "staged_rates"))


def _read_quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_revisions")
