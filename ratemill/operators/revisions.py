"""Track revisions to daily rates after they are first received."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, max_by, struct

from ratemill.functions.dates import utc_date
from ratemill.operators.quotes import TIME_PRECEDENCE, QUOTE_KEY, filter_valid_quotes
from ratemill.operators.skew import OrderedGroups, count_before, lead_value, max_before


def rate_revision_history(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each daily rate, with one numbered version per validity period.

    A revision starts a new version only if it outranks all previously received revisions and changes the rate.
    The current version has a null ``valid_to`` and holds the latest rate.
    """
    valid_quotes = filter_valid_quotes(quotes)
    ordered_groups = OrderedGroups(valid_quotes, QUOTE_KEY, ["received_at"])
    revisions = valid_quotes.groupBy(*QUOTE_KEY, "received_at").agg(
        F.max(struct(*TIME_PRECEDENCE)).alias("offered")
    )
    incoming = col("offered")
    existing = col("held")
    changes = ordered_groups.annotate(revisions, held=max_before(incoming)).filter(
        existing.isNull()
        | ((incoming > existing) & (incoming["rate"] != existing["rate"]))
    )
    versions = ordered_groups.annotate(
        changes,
        earlier=count_before(lit(True)),
        valid_to=lead_value(col("received_at")),
    )
    return versions.select(
        *QUOTE_KEY,
        (col("earlier") + 1).cast("int").alias("version_no"),
        incoming["rate"].alias("rate"),
        col("received_at").alias("valid_from"),
        "valid_to",
    )


def lookback_coverage(quotes: DataFrame) -> DataFrame:
    """Return the distribution of the lag in days between a rate's date and the first arrival of its final value.

    ``covered_share`` is the cumulative fraction of final values an incremental load with that lookback captures.
    """
    distinct_rates = (
        filter_valid_quotes(quotes)
        .groupBy(*QUOTE_KEY, "rate")
        .agg(
            F.max("api_timestamp").alias("api_timestamp"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    final_arrivals = distinct_rates.groupBy(*QUOTE_KEY).agg(
        max_by("first_received_at", struct(*TIME_PRECEDENCE)).alias("settled_at"),
        (count("*") > 1).alias("corrected"),
    )
    lags = final_arrivals.groupBy(
        datediff(utc_date(col("settled_at")), "end_date").alias("lag_days")
    ).agg(count("*").alias("quote_keys"), count_if("corrected").alias("corrected_keys"))
    # The unpartitioned window has one row per lag, so its size is bounded by the date range.
    lag_window = Window.orderBy("lag_days")
    full_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lags.withColumn(
        "covered_share",
        F.sum("quote_keys").over(lag_window) / F.sum("quote_keys").over(full_window),
    )
