"""Trend and summary marts built on the staging table, and the chart series derived from them.

Sorting requires a shuffle, so it is deferred to the published views, which order by ``TREND_KEY`` and ``SUMMARY_KEY``.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, expr

from ratemill.functions.codes import DEFAULT_TARGETS
from ratemill.functions.dates import is_in_date_range, resolve_today
from ratemill.functions.rates import rate_column
from ratemill.operators.staging import stage_rates

# Trailing window lengths for the marts, in days. The daily run uses a shorter summary window.
TREND_WINDOW_DAYS = 90
SUMMARY_WINDOW_DAYS = 365
DAILY_SUMMARY_WINDOW_DAYS = 30

TREND_KEY = ["end_date", "base_currency"]
SUMMARY_KEY = ["base_currency"]
CHARTED_TARGETS = ("EUR", "GBP")


def summary_column(statistic: str, code: str) -> str:
    """Return a summary column name. Dashboards depend on the ``_30d`` suffix regardless of the window length."""
    return f"{statistic}_{rate_column(code)}_30d"


def trend_measures(targets: Sequence[str]) -> list[str]:
    """Return the trend's SQL aggregate expressions, shared by the DataFrame and the published view."""
    return [f"avg({name}) AS {name}" for name in map(rate_column, targets)]


def summary_measures(targets: Sequence[str]) -> list[str]:
    """Return the summary's SQL aggregate expressions, shared by the DataFrame and the published view."""
    return ["count(*) AS observation_count"] + [
        f"{statistic}({rate_column(code)}) AS {summary_column(statistic, code)}"
        for code in targets
        for statistic in ("avg", "min", "max")
    ]


def filter_trailing_window(
    df: DataFrame, window_days: int, today: date | None = None
) -> DataFrame:
    """Keep rows dated no more than ``window_days`` before today, including future-dated rows."""
    return df.filter(col("end_date") >= date_sub(resolve_today(today), window_days))


def currency_trend(
    staged: DataFrame,
    today: date | None = None,
    window_days: int = TREND_WINDOW_DAYS,
    targets: Sequence[str] = DEFAULT_TARGETS,
) -> DataFrame:
    """Return recent rates per day and base currency, averaging rows with duplicate keys."""
    recent = filter_trailing_window(staged, window_days, today)
    return recent.groupBy(*TREND_KEY).agg(*map(expr, trend_measures(targets)))


def currency_summary(
    staged: DataFrame,
    today: date | None = None,
    window_days: int = SUMMARY_WINDOW_DAYS,
    targets: Sequence[str] = DEFAULT_TARGETS,
) -> DataFrame:
    """Aggregate recent rows per base currency into a row count and each target's mean, minimum and maximum rate."""
    recent = filter_trailing_window(staged, window_days, today)
    return recent.groupBy(*SUMMARY_KEY).agg(*map(expr, summary_measures(targets)))


def summary_from_raw(
    raw: DataFrame, today: date, window_days: int = DAILY_SUMMARY_WINDOW_DAYS
) -> DataFrame:
    """Build the summary directly from raw payloads, sorted like its view. Only recent payloads are parsed."""
    staged = stage_rates(raw, since=today - timedelta(days=window_days))
    return currency_summary(staged, today, window_days).orderBy(*SUMMARY_KEY)


def trend_series(
    trend: DataFrame,
    targets: Sequence[str] = CHARTED_TARGETS,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return line chart data: one rate per day, base and target. Null rates are kept so they render as gaps."""
    return unpivot_targets(
        trend.filter(is_in_date_range(col("end_date"), start, end)),
        TREND_KEY,
        targets,
        rate_column,
        "rate",
    )


def summary_series(
    summary: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Return bar chart data: the mean rate per base and target."""
    return unpivot_targets(
        summary,
        SUMMARY_KEY,
        targets,
        lambda code: summary_column("avg", code),
        "avg_rate",
    )


def unpivot_targets(
    df: DataFrame,
    keys: Sequence[str],
    targets: Sequence[str],
    name_fn: Callable[[str], str],
    value_name: str,
) -> DataFrame:
    """Unpivot one column per target into one row per ``target_currency``."""
    return df.unpivot(
        list(keys),
        [col(name_fn(code)).alias(code) for code in targets],
        "target_currency",
        value_name,
    )
