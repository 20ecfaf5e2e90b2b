"""Monthly reports on prices converted to EUR by :func:`ratemill.operators.conversion.convert_prices`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    get,
    grouping_id,
    lit,
    struct,
    try_divide,
    when,
)

from ratemill.functions.codes import DEFAULT_BASE
from ratemill.functions.dates import month_start
from ratemill.operators.skew import mark_median_rows
from ratemill.sources.workspace import materialize

# Labels for the month and currency grouping sets, indexed by Spark's grouping ID.
TOTAL_LEVELS = ("month_currency", "month", "currency", "total")


def converted_price_rollup(converted: DataFrame) -> DataFrame:
    """Compute EUR totals and unconverted price counts by month and original currency, by each alone, and overall.

    Prices are pre-aggregated before the cube, which would otherwise expand every price row four times.
    """
    subtotals = converted.groupBy(
        month_start("amount_date").alias("price_month"), "currency_code"
    ).agg(
        count("*").alias("prices"),
        count("amount_eur").alias("converted"),
        F.sum("amount_eur").alias("total_eur"),
    )
    # A cube over empty input returns no rows, so add a zero row to guarantee a grand total.
    zero_row = converted.sparkSession.sql("SELECT 0L AS prices, 0L AS converted")
    return (
        subtotals.unionByName(zero_row, allowMissingColumns=True)
        .cube("price_month", "currency_code")
        .agg(
            get(lit(list(TOTAL_LEVELS)), grouping_id().cast("int")).alias(
                "total_level"
            ),
            F.sum("prices").alias("prices"),
            F.sum(col("prices") - col("converted")).alias("unconverted"),
            F.sum("total_eur").alias("total_eur"),
            try_divide(F.sum("total_eur"), F.sum("converted")).alias("mean_eur"),
        )
        .select(
            "total_level",
            "price_month",
            "currency_code",
            "prices",
            "unconverted",
            "total_eur",
            "mean_eur",
        )
        .filter((col("prices") > 0) | (col("total_level") == "total"))
    )


def constant_currency_totals(converted: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute monthly USD totals per currency, at actual rates and at the previous month's mean rate.

    Their ratio, ``rate_effect``, measures the change in the total attributable to the exchange rate.
    """
    totals = (
        converted.filter((col("amount") > 0) & (col("from_rate") > 0))
        .dropna(subset=["amount_usd", "amount_date"])
        .groupBy("currency_code", month_start("amount_date").alias("price_month"))
        .agg(
            count("*").alias("prices"),
            F.sum("amount").alias("local_total"),
            F.sum("amount_usd").alias("actual_usd"),
        )
    )
    prior_rates = (
        rates.filter(col("rate") > 0)
        .groupBy(
            "currency_code", add_months(month_start("end_date"), 1).alias("price_month")
        )
        .agg(avg("rate").alias("prior_rate"))
    )
    return (
        totals.join(prior_rates, ["currency_code", "price_month"], "left")
        .withColumn(
            "prior_rate",
            when(col("currency_code") == DEFAULT_BASE, 1.0).otherwise(
                col("prior_rate")
            ),
        )
        .withColumn("constant_usd", try_divide("local_total", "prior_rate"))
        .withColumn("rate_effect", try_divide("actual_usd", "constant_usd"))
    )


def product_price_spread(converted: DataFrame) -> DataFrame:
    """Find the currencies with the lowest and highest median EUR price per multi-currency product and month."""
    product_month_keys = ["product_id", "price_month"]
    keys = [*product_month_keys, "currency_code"]
    prices = converted.filter(
        col("product_id").isNotNull() & (col("amount_eur") > 0)
    ).select(
        "product_id",
        month_start("amount_date").alias("price_month"),
        "currency_code",
        "amount_eur",
        "amount_id",
    )
    prices = materialize(prices, "prices")
    medians = (
        mark_median_rows(prices, keys, "amount_eur", "amount_id")
        .groupBy(*keys)
        .agg(avg("middle").alias("median"))
    )
    median = col("median")
    return (
        medians.groupBy(*product_month_keys)
        .agg(
            count("*").alias("currency_count"),
            F.min(struct(median, "currency_code"))["currency_code"].alias(
                "cheapest_currency"
            ),
            F.min(median).alias("lowest_eur"),
            F.min(struct(-median, "currency_code"))["currency_code"].alias(
                "dearest_currency"
            ),
            F.max(median).alias("highest_eur"),
        )
        .filter(col("currency_count") >= 2)
        .withColumn("spread_ratio", try_divide("highest_eur", "lowest_eur"))
    )
