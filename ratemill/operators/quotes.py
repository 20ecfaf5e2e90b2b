"""Deduplicate long-format quotes to their latest revision and pivot them to one row per base and day.

The latest revision of a key is the max of a struct whose first field is the revision time. This allows partial
aggregation, so each key shuffles at most one row per input partition regardless of its revision count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, struct

from ratemill.functions.codes import DEFAULT_BASE, DEFAULT_TARGETS
from ratemill.functions.rates import is_finite, rate_column, rate_for_target

DAY_KEY = ["base_currency", "end_date"]
QUOTE_KEY = [*DAY_KEY, "target_currency"]
PAIR_KEY = ["base_currency", "target_currency"]

# Columns used to rank revisions, in priority order. Nulls rank lowest.
TIME_PRECEDENCE = ("api_timestamp", "rate")
TIME_AND_FILE_PRECEDENCE = ("api_timestamp", "source_file", "rate")


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Drop quotes without a date or a finite rate, so an invalid revision cannot supersede an older valid one."""
    return quotes.filter(col("end_date").isNotNull() & is_finite(col("rate")))


def latest_quotes(
    quotes: DataFrame, precedence: Sequence[str] = TIME_PRECEDENCE, **measures: Column
) -> DataFrame:
    """Return the latest revision per base, day and target, with ``measures`` aggregated over all valid revisions."""
    return (
        filter_valid_quotes(quotes)
        .groupBy(*QUOTE_KEY)
        .agg(
            F.max(struct(*precedence)).alias("winner"),
            *(value.alias(name) for name, value in measures.items())
        )
        .select(
            *QUOTE_KEY,
            *(col("winner")[name].alias(name) for name in reversed(precedence)),
            *measures
        )
    )


def pivot_rates(
    quotes: DataFrame,
    targets: Sequence[str] = DEFAULT_TARGETS,
    precedence: Sequence[str] = TIME_PRECEDENCE,
) -> DataFrame:
    """Pivot quotes to one row per base and day, with a column for the latest rate of each target.

    Deduplication and pivoting share one aggregation, which needs a single shuffle and also supports streaming.
    A day with quotes only for currencies outside ``targets`` still produces a row, with null rates.
    """
    revision = struct(*precedence)
    rates = {
        rate_column(code): F.max(
            rate_for_target(col("target_currency"), code, revision)
        )["rate"]
        for code in targets
    }
    return (
        filter_valid_quotes(quotes)
        .groupBy(*DAY_KEY)
        .agg(*(rate.alias(name) for name, rate in rates.items()))
        .select(
            date_sub("end_date", 1).alias("start_date"),
            "end_date",
            "base_currency",
            *rates
        )
    )


def filter_by_base(quotes: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Keep quotes from ``base`` to any other non-empty currency code. The filter is pushed down to the scan."""
    return quotes.filter(
        (col("base_currency") == base) & ~col("target_currency").isin("", base)
    )


def latest_rates_for_base(quotes: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Return ``(end_date, currency_code, rate)`` with each other currency's latest rate per unit of ``base``."""
    return latest_quotes(filter_by_base(quotes, base)).select(
        "end_date", col("target_currency").alias("currency_code"), "rate"
    )


def filter_valid_pairs(quotes: DataFrame) -> DataFrame:
    """Keep quotes whose base and target currency codes are non-empty and different."""
    base = col("base_currency")
    target = col("target_currency")
    return quotes.filter((base != "") & (target != "") & (base != target))


def conversion_links(quotes: DataFrame) -> DataFrame:
    """Return the latest rates usable for conversion: positive rates for valid currency pairs."""
    return (
        latest_quotes(filter_valid_pairs(quotes))
        .filter(col("rate") > 0)
        .select(*QUOTE_KEY, "rate")
    )
