"""Score incoming quotes to detect provider glitches.

A quote is anomalous when it deviates from its pair's recent level and related pairs do not explain the deviation. A
real devaluation moves every pair of a currency at once; a misplaced decimal point moves only one.

Scoring is point-in-time: it uses only data received by the time a quote arrived, so later data never changes a score.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    exp,
    get,
    greatest,
    inline,
    last,
    lit,
    log,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from ratemill.functions.rates import is_positive
from ratemill.operators.quotes import PAIR_KEY, QUOTE_KEY, filter_valid_pairs
from ratemill.operators.running_medians import running_medians
from ratemill.operators.series import MAX_PLAUSIBLE_MOVE, series_window
from ratemill.operators.skew import skew_join
from ratemill.sources.workspace import materialize

# Window size and minimum number of prior days for the rolling median that defines a pair's level.
LEVEL_DAYS, MIN_LEVEL_DAYS = 5, 3
# A currency's daily move is the running median over its pairs. Require enough pairs to be robust to one outlier.
MIN_RELATED_PAIRS = 3
# Estimates for pairs with little history shrink towards this daily spread, weighted as PRIOR_DAYS observations.
PRIOR_SPREAD, PRIOR_DAYS = 0.01, 10
PRIOR_SQUARES = PRIOR_DAYS * PRIOR_SPREAD**2
# Default parameters for pairs with no plausible training days.
PRIOR_BEHAVIOUR = {
    "follows_base": 1.0,
    "follows_target": 0.0,
    "base_leverage": 1 / PRIOR_SQUARES,
    "target_leverage": 1 / PRIOR_SQUARES,
    "spread": PRIOR_SPREAD,
}


def score_quotes(
    quotes: DataFrame, arriving_from: datetime, threshold: float = 6.0
) -> DataFrame:
    """Train on quotes received before ``arriving_from`` and score every quote received at or after it.

    ``anomaly_score`` is the absolute log deviation from ``expected_rate``, divided by the pair's fitted spread. The
    ``verdict`` is ``invalid_key`` (null date, or empty or identical currency codes), ``invalid_rate`` (not a positive
    number), ``no_history``, ``glitch`` or ``normal``.
    """
    valid_quotes = filter_valid_pairs(quotes).filter(col("end_date").isNotNull())
    daily_rates = materialize(
        with_related_moves(get_first_received_rates(valid_quotes)), "moves"
    )
    pair_params = fit_pair_behaviour(
        daily_rates.filter(col("first_received_at") < arriving_from)
    )
    expected_rates = _compute_expected_rates(
        daily_rates.join(pair_params, PAIR_KEY, "left").fillna(PRIOR_BEHAVIOUR)
    )
    rate = col("rate")
    score = col("anomaly_score")
    base = col("base_currency")
    target = col("target_currency")
    received_at = col("received_at")
    verdict = (
        when(
            col("end_date").isNull() | (base == "") | (target == "") | (base == target),
            "invalid_key",
        )
        .when(rate.isNull() | ~is_positive(rate), "invalid_rate")
        .when(score.isNull(), "no_history")
        .when(score > threshold, "glitch")
        .otherwise("normal")
    )
    abs_z_score = F.abs(log(rate) - log("expected_rate")) / col("spread")
    return (
        skew_join(
            quotes.filter(received_at >= arriving_from),
            expected_rates,
            QUOTE_KEY,
            "left",
        )
        .withColumn(
            "expected_rate",
            when(col("first_received_at") <= received_at, col("expected_rate")),
        )
        .withColumn("anomaly_score", when(is_positive(rate), abs_z_score))
        .select(
            *QUOTE_KEY,
            "received_at",
            rate,
            "expected_rate",
            score,
            verdict.alias("verdict"),
        )
    )


def get_first_received_rates(quotes: DataFrame) -> DataFrame:
    """Return the first ``log_rate`` received per pair and day, ignoring corrections to avoid look-ahead bias.

    ``is_timely`` is false if a later day for the same pair arrived first. A pair's history contains only timely days,
    so its date order matches arrival order. Only those days have a ``move``; ``step`` counts the preceding timely days.
    """
    first_quote = F.min(struct("received_at", "rate"))
    first_received_at = col("first_received_at")
    is_timely = col("is_timely")
    descending_window = Window.partitionBy(*PAIR_KEY).orderBy(desc("end_date"))
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    previous_log_rate = last(when(is_timely, col("log_rate")), ignorenulls=True).over(
        preceding_window
    )
    return (
        quotes.filter(is_positive(col("rate")))
        .groupBy(*QUOTE_KEY)
        .agg(
            first_quote["received_at"].alias("first_received_at"),
            log(first_quote["rate"]).alias("log_rate"),
        )
        .withColumn(
            "is_timely",
            first_received_at == F.min(first_received_at).over(descending_window),
        )
        .withColumn("move", when(is_timely, col("log_rate") - previous_log_rate))
        .withColumn("step", count_if(is_timely).over(preceding_window))
    )


def with_related_moves(daily_rates: DataFrame) -> DataFrame:
    """Add ``base_move`` and ``target_move``: the day's median move across pairs with the same base or target.

    Each median covers exactly the pairs received by the row's ``first_received_at``.
    """
    enriched = daily_rates = materialize(daily_rates, "days")
    time_cols = "end_date", "first_received_at"

    def build_side_struct(side: str, other_side: str) -> Column:
        currency = col(f"{side}_currency").alias("currency")
        partner = col(f"{other_side}_currency").alias("partner")
        return struct(lit(side).alias("side"), currency, partner)

    moves = daily_rates.select(
        inline(
            array(
                build_side_struct("base", "target"), build_side_struct("target", "base")
            )
        ),
        *time_cols,
        "move",
    )
    medians = running_medians(
        moves, ["side", "currency", "end_date"], "first_received_at", "move", "partner"
    )
    medians = materialize(
        medians.filter(col("n_known") >= MIN_RELATED_PAIRS), "medians"
    )
    for side in ("base", "target"):
        join_keys = [f"{side}_currency", *time_cols]
        side_medians = medians.filter(col("side") == side).select(
            "currency", *time_cols, "median"
        )
        enriched = skew_join(
            enriched, side_medians.toDF(*join_keys, f"{side}_move"), join_keys, "left"
        )
    return enriched.fillna(0.0, ["base_move", "target_move"])


def fit_pair_behaviour(daily_rates: DataFrame) -> DataFrame:
    """Regress each pair's moves on its base and target moves, returning the coefficients and residual ``spread``.

    Uses ridge regression on days with plausible moves, with a prior that the pair exactly tracks its base. Each
    ``leverage`` column is the variance of a coefficient divided by the squared spread.
    """
    u = col("base_move")
    v = col("target_move")
    y = col("move") - col("base_move")
    uu = F.sum(u * u) + PRIOR_SQUARES
    uv = F.sum(u * v)
    vv = F.sum(v * v) + PRIOR_SQUARES
    uy = F.sum(u * y)
    vy = F.sum(v * y)
    determinant = uu * vv - uv * uv
    base_coef = (uy * vv - vy * uv) / determinant
    target_coef = (vy * uu - uy * uv) / determinant
    residual_sum_squares = F.sum(y * y) - base_coef * uy - target_coef * vy
    return (
        daily_rates.filter(
            y.isNotNull()
            & (greatest(F.abs(u), F.abs(v), F.abs("move")) <= MAX_PLAUSIBLE_MOVE)
        )
        .groupBy(*PAIR_KEY)
        .agg(
            (1 + base_coef).alias("follows_base"),
            target_coef.alias("follows_target"),
            (vv / determinant).alias("base_leverage"),
            (uu / determinant).alias("target_leverage"),
            sqrt(
                (residual_sum_squares + PRIOR_SQUARES) / (count("*") + PRIOR_DAYS)
            ).alias("spread"),
        )
    )


def _compute_expected_rates(daily_rates: DataFrame) -> DataFrame:
    """Compute ``expected_rate`` and ``spread`` for each pair and day.

    Moves explained by related pairs are subtracted before estimating the level, so a devaluation does not shift it.
    The spread widens with the level's age, and when related pairs move more than they did in the training data.
    """
    base_move = col("base_move")
    target_move = col("target_move")
    prior_levels = col("earlier")
    explained_move = (
        col("follows_base") * base_move + col("follows_target") * target_move
    )
    leverage = (
        col("base_leverage") * base_move**2 + col("target_leverage") * target_move**2
    )
    is_timely = col("is_timely")
    history_window = Window.partitionBy(*PAIR_KEY).orderBy("step")

    def aggregate_preceding(
        n_steps: int, agg_func: Callable[[Column], Column], value: Column
    ) -> Column:
        return agg_func(when(is_timely, value)).over(
            history_window.rangeBetween(-n_steps, -1)
        )

    return (
        daily_rates.select(
            *QUOTE_KEY,
            *("first_received_at", "is_timely", "step", "log_rate", "spread"),
            (
                explained_move
                + zeroifnull(
                    aggregate_preceding(
                        Window.unboundedFollowing, F.sum, explained_move
                    )
                )
            ).alias("explained"),
            (leverage + aggregate_preceding(LEVEL_DAYS, F.sum, leverage)).alias(
                "novelty"
            ),
            datediff(
                "end_date", aggregate_preceding(MIN_LEVEL_DAYS, F.min, col("end_date"))
            ).alias("level_age"),
        )
        .withColumn(
            "earlier",
            aggregate_preceding(
                LEVEL_DAYS, collect_list, col("log_rate") - col("explained")
            ),
        )
        .filter(size(prior_levels) >= MIN_LEVEL_DAYS)
        .select(
            *QUOTE_KEY,
            "first_received_at",
            exp(_median(prior_levels) + col("explained")).alias("expected_rate"),
            (col("spread") * sqrt(col("level_age") + col("novelty"))).alias("spread"),
        )
    )


def _median(values: Column) -> Column:
    return get(sort_array(values), (size(values) / 2).cast("int"))
