"""Delivery log profiling with mergeable sketches, which stay small regardless of group size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from ratemill.functions.dates import month_start, utc_date
from ratemill.functions.rates import is_positive
from ratemill.operators.quotes import PAIR_KEY, QUOTE_KEY, filter_valid_quotes
from ratemill.operators.responses import CALL_KEY

RATE_QUANTILES = {"p05_rate": 0.05, "p50_rate": 0.5, "p95_rate": 0.95}
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# A HyperLogLog sketch of 2^14 buckets has a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def approx_rate_quantiles(quotes: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate quantiles of all delivered positive rates per pair, for use as bounds in plausibility checks."""
    return (
        quotes.filter(is_positive(col("rate")))
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("quote_count"),
            *_quantiles("rate", RATE_QUANTILES, rank_error)
        )
    )


def approx_latency_percentiles(
    responses: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the provider's median and tail latency by number of days requested, including failed calls."""
    return (
        responses.filter(col("latency_ms").isNotNull())
        .select(*CALL_KEY, "latency_ms")
        .distinct()
        .groupBy((datediff("chunk_end", "chunk_start") + 1).alias("chunk_days"))
        .agg(
            count("*").alias("calls"),
            *_quantiles("latency_ms", LATENCY_QUANTILES, rank_error)
        )
    )


def frequent_pairs(quotes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the pairs that account for at least ``min_share`` of all delivered rows.

    Pair cardinality is low and counts are partially aggregated before the shuffle, so a frequency sketch would
    offer no benefit. ``estimated_rows`` is therefore exact.
    """
    return (
        quotes.groupBy(*PAIR_KEY)
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", quotes.agg(count("*")).scalar())
        .filter(col("estimated_rows") / col("total_rows") >= min_share)
    )


def monthly_coverage_sketches(quotes: DataFrame) -> DataFrame:
    """Count valid quotes and build HyperLogLog sketches of their pairs and pair-days per delivery month."""
    return (
        filter_valid_quotes(quotes)
        .groupBy(month_start(utc_date(col("received_at"))).alias("delivery_month"))
        .agg(
            count("*").alias("quote_count"),
            hll_sketch_agg(xxhash64(*PAIR_KEY), SKETCH_PRECISION).alias("pairs"),
            hll_sketch_agg(xxhash64(*QUOTE_KEY), SKETCH_PRECISION).alias("pair_days"),
        )
    )


def quote_coverage(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct pairs and pair-days per month, per year and overall (``all``)."""
    periods = array(
        date_format("delivery_month", "yyyy-MM"),
        date_format("delivery_month", "yyyy"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("quote_count").alias("quote_count"),
            hll_sketch_estimate(hll_union_agg("pairs")).alias("distinct_pairs"),
            hll_sketch_estimate(hll_union_agg("pair_days")).alias("distinct_pair_days"),
        )
    )


def _quantiles(
    column: str, probabilities: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Build named quantiles from one shared sketch. Each is an observed value within ``rank_error`` of its rank."""
    estimates = percentile_approx(
        column, list(probabilities.values()), int(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
