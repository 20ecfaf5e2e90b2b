"""Quote consistency checks and currency correlations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    datediff,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    stddev_pop,
    struct,
    transform,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from ratemill.functions.dates import month_start
from ratemill.operators.quotes import (
    TIME_PRECEDENCE,
    filter_valid_pairs,
    conversion_links,
    filter_valid_quotes,
)
from ratemill.operators.skew import skew_join, matrix_cells
from ratemill.sources.workspace import materialize

MAX_DAYS_PER_QUARTER = 92
# Break-even degree: pairing yields three rows per quote, about what joining both endpoints' degrees would shuffle.
MAX_PAIRED_QUOTES = 7


def triangular_consistency(quotes: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return same-day quote triangles whose direct rate deviates from the rate implied through a third currency.

    A triangle is a first leg whose endpoints are both quoted against the same target. Candidates are enumerated from
    one endpoint and looked up at the other. For a hub, enumeration starts at the lower-degree endpoint, which avoids
    pairing its many low-degree neighbours with each other.
    """
    links = materialize(conversion_links(quotes), "links")
    closing_links = links.select(
        "end_date",
        *_sorted_pair("base_currency", "target_currency", "from_low"),
        col("rate").alias("probed_rate"),
    )
    return (
        _triangle_candidates(links)
        .join(closing_links, ["end_date", "low", "high"])
        .withColumn("as_listed", col("leg_to_low") == col("from_low"))
        .filter(col("as_listed") | col("both_ways"))
        .withColumn("probed", _choose_column("from_low", "low", "high"))
        .withColumn("first_rate", _choose_column("as_listed", "leg_rate", "third_rate"))
        .withColumn(
            "listed_rate", _choose_column("as_listed", "third_rate", "leg_rate")
        )
        .select(
            "end_date",
            _choose_column("from_base", "listed", "probed").alias("base_currency"),
            _choose_column("from_base", "probed", "listed").alias("via_currency"),
            _choose_column("from_low", "high", "low").alias("target_currency"),
            _choose_column("from_base", "listed_rate", "probed_rate").alias(
                "direct_rate"
            ),
            (
                col("first_rate")
                * _choose_column("from_base", "probed_rate", "listed_rate")
            ).alias("implied_rate"),
        )
        .withColumn("ratio", try_divide("direct_rate", "implied_rate"))
        .filter(~col("ratio").between(1 - tolerance, 1 + tolerance))
    )


def _triangle_candidates(links: DataFrame) -> DataFrame:
    """Pair each first leg with every other quote of its ``listed`` endpoint to form candidate triangles.

    A quote between ``low`` and ``high`` closes the triangle. Degrees are joined only for hubs, which have more than
    ``MAX_PAIRED_QUOTES`` quotes on a day. Other legs are enumerated from their base, and each pair of its quotes
    yields one candidate flagged ``both_ways``, meaning that either quote may be the first leg.
    """
    degrees = links.groupBy("end_date", "base_currency").count()
    hubs = materialize(degrees.filter(col("count") > MAX_PAIRED_QUOTES), "hubs")
    first_legs = links.toDF("base_currency", "end_date", "via_currency", "leg_rate")
    for endpoint in ("base", "via"):
        hub_degrees = hubs.toDF(
            "end_date", f"{endpoint}_currency", f"{endpoint}_quotes"
        )
        first_legs = skew_join(
            first_legs, hub_degrees, ["end_date", f"{endpoint}_currency"], "left"
        )

    pair_cols = _sorted_pair("other_end", "third", "leg_to_low")
    return (
        first_legs.withColumn("both_ways", col("base_quotes").isNull())
        .withColumn(
            "from_base",
            col("both_ways") | (col("base_quotes") <= zeroifnull("via_quotes")),
        )
        .withColumn(
            "listed", _choose_column("from_base", "base_currency", "via_currency")
        )
        .withColumn(
            "other_end", _choose_column("from_base", "via_currency", "base_currency")
        )
        .join(
            links.toDF("listed", "end_date", "third", "third_rate"),
            ["end_date", "listed"],
        )
        .select(
            "end_date",
            "listed",
            "from_base",
            "both_ways",
            *pair_cols,
            "leg_rate",
            "third_rate",
        )
        .filter((col("low") != col("high")) & (col("leg_to_low") | ~col("both_ways")))
    )


def _sorted_pair(
    first: str, second: str, flag_name: str
) -> tuple[Column, Column, Column]:
    """Sort two currency codes into ``low`` and ``high``, with a flag that is true if ``first`` is the lower one."""
    flag = col(first) < col(second)
    return (
        least(first, second).alias("low"),
        greatest(first, second).alias("high"),
        flag.alias(flag_name),
    )


def _choose_column(flag_col: str, true_col: str, false_col: str) -> Column:
    return when(col(flag_col), col(true_col)).otherwise(col(false_col))


def check_inverse_consistency(quotes: DataFrame) -> DataFrame:
    """Return monthly statistics of the round-trip rate (forward times reverse) for pairs quoted in both directions.

    A single aggregation groups both directions of a day and selects their latest revisions, avoiding a self-join.
    """
    base = col("base_currency")
    target = col("target_currency")

    def latest_rate(direction: Column) -> Column:
        return F.max(when(direction, struct(*TIME_PRECEDENCE)))["rate"]

    round_trip = col("there") * col("back")
    return (
        filter_valid_pairs(filter_valid_quotes(quotes))
        .groupBy(
            least(base, target).alias("currency_a"),
            greatest(base, target).alias("currency_b"),
            "end_date",
        )
        .agg(
            latest_rate(base < target).alias("there"),
            latest_rate(base > target).alias("back"),
        )
        .filter((col("there") > 0) & (col("back") > 0))
        .groupBy(
            "currency_a", "currency_b", month_start("end_date").alias("rate_month")
        )
        .agg(
            count("*").alias("day_count"),
            F.min(round_trip).alias("min_round_trip"),
            avg(round_trip).alias("mean_round_trip"),
            F.max(round_trip).alias("max_round_trip"),
        )
    )


def currency_correlations(moves: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute the quarterly correlation matrix (upper triangle) of the targets' daily ``moves`` against one base.

    Each currency's quarter is collected into an array first, so currencies are joined once per result row instead of
    once per day. The correlation is null if either side is constant over their overlapping days.
    """
    quarter_start = trunc("end_date", "quarter")
    moves_by_day = map_from_entries(
        collect_list(struct(datediff("end_date", quarter_start), "move"))
    )
    quarterly_moves = (
        moves.groupBy(
            quarter_start.alias("quarter_start"), col("target_currency").alias("code")
        )
        .agg(moves_by_day.alias("moves"))
        .withColumn(
            "moves",
            transform(
                lit(list(range(MAX_DAYS_PER_QUARTER))), lambda day: col("moves")[day]
            ),
        )
    )
    pair_keys = ["quarter_start", "currency_a", "currency_b"]
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return (
        matrix_cells(materialize(quarterly_moves, "quarters"), "quarter_start", "code")
        .select("quarter_start", "a.code", "b.code", "a.moves", "b.moves")
        .toDF(*pair_keys, "x", "y")
        .filter(col("currency_a") < col("currency_b"))
        .select(*pair_keys, inline(arrays_zip("x", "y")))
        .dropna(subset=["x", "y"])
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("day_count"),
            when(both_vary, correlation).alias("correlation"),
        )
        .filter(col("day_count") >= min_days)
    )
