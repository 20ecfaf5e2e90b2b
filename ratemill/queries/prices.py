"""Queries that convert product prices to a common currency."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.operators import conversion, price_reports
from ratemill.sources.tables import read_table


def convert_prices(spark: SparkSession, data_dir: str, to: str = "EUR") -> DataFrame:
    """Convert each price to USD and the target currency using same-day rates."""
    prices, quotes = _read_prices_and_quotes(spark, data_dir)
    amount_columns = dict.fromkeys(map(conversion.amount_column, ("USD", to)))
    converted = conversion.convert_prices(
        prices, conversion.build_rate_lookup(quotes), to
    )
    return converted.select(
        "amount_id", *conversion.RATE_JOIN_KEYS, "from_rate", "to_rate", *amount_columns
    )


def convert_prices_last_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each price to USD at the latest usable rate, forward-filling feed gaps of up to a week."""
    return conversion.convert_at_latest_rate(*_read_prices_and_quotes(spark, data_dir))


def convert_prices_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each price to USD using a quote available when it was recorded, for point-in-time audits."""
    return conversion.convert_point_in_time(*_read_prices_and_quotes(spark, data_dir))


def converted_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up EUR totals by month and original currency, with subtotals and a count of unconverted prices."""
    return price_reports.converted_price_rollup(convert_prices(spark, data_dir))


def constant_currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly USD totals at actual and previous-month rates to isolate the exchange-rate effect."""
    prices, quotes = _read_prices_and_quotes(spark, data_dir)
    rates = conversion.build_rate_lookup(quotes)
    return price_reports.constant_currency_totals(
        conversion.convert_prices(prices, rates, to="USD"), rates
    )


def product_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the currencies with the lowest and highest converted price per product and month."""
    prices, quotes = _read_prices_and_quotes(spark, data_dir)
    return price_reports.product_price_spread(
        conversion.convert_prices(prices, conversion.build_rate_lookup(quotes))
    )


def _read_prices_and_quotes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "product_prices"), read_table(
        spark, data_dir, "quote_revisions"
    )
