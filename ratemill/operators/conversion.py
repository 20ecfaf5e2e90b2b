"""Convert prices to a common currency using rates quoted against a single base (USD by default).

Every conversion returns exactly one row per input price. Values that cannot be computed are null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from ratemill.functions.codes import DEFAULT_BASE, normalize_currency_code
from ratemill.functions.rates import is_finite
from ratemill.operators.quotes import (
    filter_valid_quotes,
    filter_by_base,
    latest_rates_for_base,
)
from ratemill.operators.skew import OrderedGroups, matrix_cells, max_before
from ratemill.sources.workspace import materialize

MAX_RATE_AGE_DAYS = 7
RATE_JOIN_KEYS = ["amount_date", "currency_code"]


def amount_column(code: str) -> str:
    return f"amount_{code.lower()}"


def build_rate_lookup(quotes: DataFrame, via: str = DEFAULT_BASE) -> DataFrame:
    """Materialize the daily rates against ``via`` for reuse across joins.

    Materializing gives Spark their size. Below the broadcast threshold it broadcasts them, so prices are not
    shuffled. Above it, Spark uses a shuffle join in which adaptive query execution splits skewed days and currencies.
    """
    return materialize(latest_rates_for_base(quotes, via), "rates")


def convert_prices(
    prices: DataFrame, rates: DataFrame, to: str = "EUR", via: str = DEFAULT_BASE
) -> DataFrame:
    """Add each price's amount in ``via`` and in ``to``, using the same-day ``rates`` against ``via``."""
    daily_rates = rates.select(
        col("end_date").alias("amount_date"), "currency_code", "rate"
    )
    target_rates = daily_rates.filter(col("currency_code") == to).select(
        "amount_date", col("rate").alias("to_rate")
    )
    return (
        _with_currency_code(prices)
        .join(daily_rates, RATE_JOIN_KEYS, "left")
        .join(target_rates, "amount_date", "left")
        .withColumns(
            {
                "from_rate": _rate_or_one(via),
                "to_rate": lit(1.0) if to == via else col("to_rate"),
            }
        )
        .withColumn(amount_column(via), _divide_amount_by("from_rate"))
        .withColumn(amount_column(to), col(amount_column(via)) * col("to_rate"))
        .drop("rate")
    )


def conversion_outcome(to: str = "EUR") -> Column:
    """Return ``converted`` on success, ``incomplete`` if a price field is missing or invalid, otherwise ``no_rate``."""
    is_complete = (
        is_finite(col("amount"))
        & col("amount_date").isNotNull()
        & (col("currency_code") != "")
    )
    return (
        when(col(amount_column(to)).isNotNull(), "converted")
        .when(is_complete, "no_rate")
        .otherwise("incomplete")
    )


def convert_at_latest_rate(
    prices: DataFrame,
    quotes: DataFrame,
    max_age_days: int = MAX_RATE_AGE_DAYS,
    via: str = DEFAULT_BASE,
) -> DataFrame:
    """Convert to ``via`` at the latest positive rate that is at most ``max_age_days`` older than the price.

    Each rate is forward-filled until it expires or the next one starts, which turns the as-of join into an
    equi-join with at most one match.
    """
    rate_date = col("end_date")
    next_rate_date = lead(rate_date).over(
        Window.partitionBy("currency_code").orderBy(rate_date)
    )
    daily_rates = (
        latest_rates_for_base(quotes, via)
        .filter(col("rate") > 0)
        .withColumn(
            "greatest_age",
            least(datediff(next_rate_date, rate_date) - 1, lit(max_age_days)),
        )
        .withColumn("age", explode(sequence(lit(0), "greatest_age")))
        .select(
            date_add(rate_date, "age").alias("amount_date"),
            "currency_code",
            "end_date",
            "rate",
        )
    )
    return _apply_rate(
        _with_currency_code(prices).join(
            materialize(daily_rates, "rates"), RATE_JOIN_KEYS, "left"
        ),
        via,
    )


def convert_point_in_time(
    prices: DataFrame,
    quotes: DataFrame,
    max_age_days: int = MAX_RATE_AGE_DAYS,
    via: str = DEFAULT_BASE,
) -> DataFrame:
    """Convert to ``via`` at the latest quote available when the price was recorded, avoiding look-ahead bias.

    Prices and eligible quotes are unioned into one timeline per currency and day, and each price takes the running
    maximum of the preceding quotes. The cost is linear regardless of how many prices and revisions share a day.
    """
    quote_events = (
        filter_valid_quotes(filter_by_base(quotes, via))
        .filter(col("rate") > 0)
        .groupBy(
            col("target_currency").alias("currency_code"), "end_date", "received_at"
        )
        .agg(F.max(struct("end_date", "api_timestamp", "rate")).alias("quote"))
        .withColumn("age", explode(sequence(lit(0), lit(max_age_days))))
        .select(
            date_add("end_date", "age").alias("amount_date"),
            "currency_code",
            col("received_at").alias("instant"),
            lit(False).alias("is_price"),
            "quote",
        )
    )
    price_events = _with_currency_code(prices).select(
        *RATE_JOIN_KEYS,
        col("recorded_at").alias("instant"),
        lit(True).alias("is_price"),
        "amount_id",
        "amount",
    )
    timeline = price_events.unionByName(quote_events, allowMissingColumns=True)
    ordered_groups = OrderedGroups(
        timeline, RATE_JOIN_KEYS, ["instant", "is_price", "amount_id"]
    )
    matched_prices = ordered_groups.annotate(
        timeline, known=max_before(col("quote"))
    ).filter("is_price")
    return _apply_rate(matched_prices.select("*", "known.*"), via)


def cross_rates(rates: DataFrame, via: str = DEFAULT_BASE) -> DataFrame:
    """Compute the daily cross-rate matrix (``to_currency`` units per ``from_currency``) from rates against ``via``."""
    identity_rates = rates.select(
        "end_date", lit(via).alias("currency_code"), lit(1.0).alias("rate")
    ).distinct()
    return (
        matrix_cells(rates.unionByName(identity_rates), "end_date", "currency_code")
        .filter(col("a.currency_code") != col("b.currency_code"))
        .select(
            "end_date",
            col("a.currency_code").alias("from_currency"),
            col("b.currency_code").alias("to_currency"),
            try_divide("b.rate", "a.rate").alias("cross_rate"),
        )
    )


def _with_currency_code(prices: DataFrame) -> DataFrame:
    return prices.withColumn("currency_code", normalize_currency_code(col("currency")))


def _rate_or_one(via: str) -> Column:
    return when(col("currency_code") == via, 1.0).otherwise(col("rate"))


def _divide_amount_by(rate_col: str) -> Column:
    return when(is_finite(col("amount")), try_divide("amount", rate_col))


def _apply_rate(matched_prices: DataFrame, via: str) -> DataFrame:
    rate_date = when(col("currency_code") == via, col("amount_date")).otherwise(
        col("end_date")
    )
    return matched_prices.withColumns(
        {"rate_date": rate_date, "rate": _rate_or_one(via)}
    ).select(
        "amount_id",
        "currency_code",
        "rate_date",
        "rate",
        _divide_amount_by("rate").alias(amount_column(via)),
    )
