"""Least-squares regressions per series or base, solved in closed form from aggregates to fit all groups at once."""

import math
from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    exp,
    lag,
    log,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    when,
)

from ratemill.functions.dates import resolve_today
from ratemill.operators.marts import TREND_WINDOW_DAYS, filter_trailing_window
from ratemill.operators.quotes import PAIR_KEY
from ratemill.operators.series import series_window

# A basket consists of the numeraire it is measured in and three anchor currencies.
BASKET_NUMERAIRE = "EUR"
BASKET_ANCHORS = ("USD", "GBP", "INR")
# Anchors are treated as collinear when their Gram determinant is below this fraction of its upper bound.
COLLINEARITY_THRESHOLD = 1e-12


def rate_trend_forecast(
    series: DataFrame,
    today: date | None = None,
    window_days: int = TREND_WINDOW_DAYS,
    days_ahead: int = 7,
    min_days: int = 10,
) -> DataFrame:
    """Fit a recent exponential trend per series: today's fitted rate, daily growth and a ``days_ahead`` forecast."""
    day_offset = datediff("end_date", resolve_today(today))
    log_rate = log("rate")
    intercept = regr_intercept(log_rate, day_offset)
    slope = regr_slope(log_rate, day_offset)
    return (
        filter_trailing_window(series, window_days, today)
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("day_count"),
            exp(intercept).alias("fitted_rate"),
            exp(slope).alias("daily_factor"),
            exp(intercept + days_ahead * slope).alias("forecast_rate"),
        )
        .filter(col("day_count") >= min_days)
    )


def rate_forecast_backtest(
    moves: DataFrame, test_from: date, min_training_days: int = 10
) -> DataFrame:
    """Fit a zero-intercept AR(1) model to each series' moves and test it on later days against a no-change baseline."""
    x = col("last_move")
    y = col("move")
    is_training = col("end_date") < test_from
    unbounded_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_consecutive_day = (
        datediff("end_date", lag("end_date").over(series_window())) == 1
    )

    def training_sum(value: Column) -> Column:
        return F.sum(when(is_training, value)).over(unbounded_window)

    def holdout_rmse(error: Column) -> Column:
        return sqrt(avg(when(~is_training, error * error)))

    return (
        moves.withColumn(
            "last_move", when(is_consecutive_day, lag(y).over(series_window()))
        )
        .filter(x.isNotNull())
        .withColumn("factor", try_divide(training_sum(x * y), training_sum(x * x)))
        .groupBy(*PAIR_KEY)
        .agg(
            count_if(is_training).alias("train_count"),
            count_if(~is_training).alias("test_count"),
            F.max("factor").alias("coefficient"),
            holdout_rmse(y - col("factor") * x).alias("model_rmse"),
            holdout_rmse(y).alias("naive_rmse"),
        )
        .filter((col("train_count") >= min_training_days) & (col("test_count") > 0))
        .filter(col("coefficient").isNotNull())
    )


def fit_basket_weights(moves: DataFrame, min_days: int = 10) -> DataFrame:
    """Estimate the USD, EUR, GBP and INR basket weights of every other base from the bases' ``moves`` against EUR.

    A pegged currency has one weight near 1 and a very small ``residual_rms``. A base is excluded if the anchors
    are collinear over its observed days.
    """
    base, y = col("base_currency"), col("move")
    anchor_moves = (
        moves.filter(base.isin(*BASKET_ANCHORS))
        .groupBy("end_date")
        .agg(*(F.max(when(base == code, y)).alias(code) for code in BASKET_ANCHORS))
        .dropna()
    )
    # The anchors and each base have one row per day, so the date range bounds the broadcast and window sizes.
    samples = moves.filter(~base.isin(BASKET_NUMERAIRE, *BASKET_ANCHORS)).join(
        broadcast(anchor_moves), "end_date"
    )
    weight_cols = [_weight_column_name(code) for code in BASKET_ANCHORS]
    residual = y - sum(
        col(_weight_column_name(code)) * col(code) for code in BASKET_ANCHORS
    )
    return (
        _with_fitted_weights(samples)
        .groupBy(base)
        .agg(
            count("*").alias("day_count"),
            *(F.max(name).alias(name) for name in weight_cols),
            sqrt(avg(residual * residual)).alias("residual_rms"),
        )
        .filter(col("day_count") >= min_days)
        .withColumn(
            _weight_column_name(BASKET_NUMERAIRE), 1 - sum(map(col, weight_cols))
        )
        .select(
            base,
            "day_count",
            *map(_weight_column_name, ("USD", "EUR", "GBP", "INR")),
            "residual_rms",
        )
    )


def _with_fitted_weights(samples: DataFrame) -> DataFrame:
    """Add each base's weights by solving the normal equations with Cramer's rule. Drop near-singular systems."""
    sums_of_products = {
        f"{a}_{b}": F.sum(col(a) * col(b)).over(Window.partitionBy("base_currency"))
        for a, b in combinations_with_replacement(sorted([*BASKET_ANCHORS, "move"]), 2)
    }

    def compute_determinant(columns: Sequence[str]) -> Column:
        return _determinant(
            [
                [col("_".join(sorted((row, column)))) for column in columns]
                for row in BASKET_ANCHORS
            ]
        )

    def solve_weight(code: str) -> Column:
        numerator_cols = [
            "move" if anchor == code else anchor for anchor in BASKET_ANCHORS
        ]
        return try_divide(compute_determinant(numerator_cols), "determinant")

    max_determinant = math.prod(col(f"{code}_{code}") for code in BASKET_ANCHORS)
    return (
        samples.withColumns(sums_of_products)
        .withColumn("determinant", compute_determinant(BASKET_ANCHORS))
        .filter(col("determinant") > COLLINEARITY_THRESHOLD * max_determinant)
        .withColumns(
            {_weight_column_name(code): solve_weight(code) for code in BASKET_ANCHORS}
        )
    )


def _weight_column_name(code: str) -> str:
    return f"{code.lower()}_weight"


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
