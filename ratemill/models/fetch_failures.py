"""Predict provider call failures using only features available before the call is made."""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    exp,
    get,
    greatest,
    least,
    lit,
)

from ratemill.functions.dates import utc_hour
from ratemill.operators.requests import MAX_DAYS_IN_MONTH
from ratemill.operators.responses import CALL_KEY, MAX_ATTEMPTS

HOURS_PER_DAY = 24
# Ridge penalties. Individual hours and attempts have few samples, so they are regularized more than the trend terms.
TREND_PENALTY = 0.25
LEVEL_PENALTY = 3.0
NEWTON_STEPS = 25


@dataclass(frozen=True)
class FailureModel:
    """Logistic regression model in which the log odds of failure are a sum of feature effects."""

    baseline: float
    per_retry: float
    per_month_of_days: float
    by_attempt: list[float]
    by_hour: list[float]

    def probability(self) -> Column:
        """Return a call's failure probability as an expression over the response log columns."""
        attempt, days, hour = _feature_columns()
        log_odds = (
            self.baseline
            + self.per_retry * (attempt > 0).cast("double")
            + self.per_month_of_days * days / MAX_DAYS_IN_MONTH
            + get(lit(self.by_attempt), attempt)
            + get(lit(self.by_hour), hour)
        )
        return 1 / (1 + exp(-log_odds))


def fit_failure_model(calls: DataFrame) -> FailureModel:
    """Fit the model to classified calls.

    A single aggregation counts calls and failures per feature combination. These counts, a few thousand at most, are
    sufficient statistics for the likelihood, so the fit is exact without a second pass over the calls.
    """
    counts = (
        calls.groupBy(*_feature_columns())
        .agg(count("*"), count_if(_is_failure()))
        .collect()
    )
    attempt, days, hour, n_calls, n_failures = (
        np.array(counts, dtype=np.int64).reshape(-1, 5).T
    )
    trend_features = np.column_stack(
        [np.ones(len(n_calls)), attempt > 0, days / MAX_DAYS_IN_MONTH]
    )
    one_hot_features = np.column_stack(
        [np.eye(MAX_ATTEMPTS + 1)[attempt], np.eye(HOURS_PER_DAY)[hour]]
    )
    design = np.column_stack([trend_features, one_hot_features])
    penalty = np.repeat(
        [TREND_PENALTY, LEVEL_PENALTY],
        [trend_features.shape[1], one_hot_features.shape[1]],
    )

    coefs = np.zeros(len(penalty))
    for _ in range(NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ coefs))
        gradient = design.T @ (n_failures - n_calls * probability) - penalty * coefs
        hessian = (
            design.T * (n_calls * probability * (1 - probability))
        ) @ design + np.diag(penalty)
        coefs += np.linalg.solve(hessian, gradient)
    baseline, per_retry, per_month_of_days, *one_hot_coefs = coefs.tolist()
    return FailureModel(
        baseline,
        per_retry,
        per_month_of_days,
        one_hot_coefs[:-HOURS_PER_DAY],
        one_hot_coefs[-HOURS_PER_DAY:],
    )


def predict_failures(calls: DataFrame, train_before: datetime) -> DataFrame:
    """Train on calls before ``train_before`` and return each remaining call's failure probability and actual outcome."""
    is_training = col("received_at") < train_before
    probability = fit_failure_model(calls.filter(is_training)).probability()
    return calls.filter(~is_training).select(
        *CALL_KEY,
        _is_failure().alias("failed"),
        probability.alias("failure_probability")
    )


def _is_failure() -> Column:
    return col("action") == "fail"


def _feature_columns() -> tuple[Column, Column, Column]:
    """Return the prior attempt count, number of days requested and UTC hour, each bounded to a fixed integer range."""

    def clamp(value: Column, upper_bound: int) -> Column:
        return least(greatest(value, lit(1)), lit(upper_bound))

    return (
        clamp(col("attempt"), MAX_ATTEMPTS + 1) - 1,
        clamp(datediff("chunk_end", "chunk_start") + 1, MAX_DAYS_IN_MONTH),
        utc_hour(col("received_at")),
    )
