"""Not-null checks on the staging table and the marts."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, explode, lit, when

from ratemill.functions.codes import DEFAULT_TARGETS
from ratemill.functions.rates import rate_column
from ratemill.operators.marts import summary_column

STAGING_MODEL = "stg_currency"
TREND_MODEL = "currency_trend"
SUMMARY_MODEL = "currency_summary"


def required_columns(targets: Sequence[str] = DEFAULT_TARGETS) -> dict[str, list[str]]:
    """Return the non-nullable columns of each model (18 in total for the default targets).

    The summary checks cover the average rate of every target, plus the minimum and maximum of the first target.
    """
    rate_columns = [rate_column(code) for code in targets]
    primary_target, *other_targets = targets
    stat_columns = [
        summary_column(statistic, primary_target) for statistic in ("avg", "min", "max")
    ]
    stat_columns += [summary_column("avg", code) for code in other_targets]
    return {
        STAGING_MODEL: ["start_date", "end_date", "base_currency", *rate_columns],
        TREND_MODEL: ["end_date", "base_currency", *rate_columns],
        SUMMARY_MODEL: ["base_currency", "observation_count", *stat_columns],
    }


def quality_report(
    models: Mapping[str, DataFrame], checks: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``passed`` flag, scanning each model once."""

    def count_nulls(model: str, columns: Sequence[str]) -> DataFrame:
        null_counts = (count_if(col(name).isNull()).alias(name) for name in columns)
        counts_df = _filter_any_null(models[model], columns).agg(
            lit(model).alias("model_name"), *null_counts
        )
        return counts_df.unpivot("model_name", list(columns), "column_name", "failures")

    report = reduce(
        DataFrame.unionByName,
        (count_nulls(model, columns) for model, columns in checks.items()),
    )
    return report.withColumn("passed", col("failures") == 0)


def not_null_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each failing row once per null column, with that column's name in ``column_name``."""
    null_column_names = array(*(when(col(name).isNull(), name) for name in columns))
    return (
        _filter_any_null(df, columns)
        .select(explode(null_column_names).alias("column_name"), "*")
        .filter(col("column_name").isNotNull())
    )


def _filter_any_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with a null in any of ``columns``. Predicate pushdown skips Parquet row groups without nulls."""
    return df.filter(reduce(or_, (col(name).isNull() for name in columns)))
