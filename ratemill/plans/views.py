"""SQL views for dashboards."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from ratemill.functions.codes import DEFAULT_TARGETS
from ratemill.operators import marts
from ratemill.operators.quality import STAGING_MODEL, SUMMARY_MODEL, TREND_MODEL
from ratemill.sources.stored_table import PERIOD


def view_name(model: str, database: str | None = None) -> str:
    return f"{database}.{model}" if database else model


def publish_views(
    spark: SparkSession,
    staging_table_name: str = STAGING_MODEL,
    today: date | None = None,
    summary_window_days: int = marts.SUMMARY_WINDOW_DAYS,
    targets: Sequence[str] = DEFAULT_TARGETS,
    database: str | None = None,
) -> None:
    """Create or replace the ``currency_trend`` and ``currency_summary`` views over the given staging table or view.

    The views are defined as SQL text, so each read sees the current table contents and, unless ``today`` is set,
    a window relative to the current date. If the table is partitioned by period, partitions before the window are
    pruned. The views are persisted in the catalog if ``database`` is given, and are temporary otherwise.
    """
    today_expr = (
        f"DATE '{today.isoformat()}'"
        if today
        else "to_date(convert_timezone('UTC', localtimestamp()))"
    )
    is_partitioned = PERIOD in spark.table(staging_table_name).columns
    for model, keys, measures, window_days in (
        (
            TREND_MODEL,
            marts.TREND_KEY,
            marts.trend_measures(targets),
            marts.TREND_WINDOW_DAYS,
        ),
        (
            SUMMARY_MODEL,
            marts.SUMMARY_KEY,
            marts.summary_measures(targets),
            summary_window_days,
        ),
    ):
        window_start_expr = f"date_sub({today_expr}, {int(window_days)})"
        partition_filter = (
            f"AND {PERIOD} >= trunc({window_start_expr}, 'month')"
            if is_partitioned
            else ""
        )
        spark.sql(
            f"""CREATE OR REPLACE {"" if database else "TEMPORARY"} VIEW {view_name(model, database)} AS
            SELECT {", ".join([*keys, *measures])}
            FROM {staging_table_name}
            WHERE end_date >= {window_start_expr} {partition_filter}
            GROUP BY {", ".join(keys)}
            ORDER BY {", ".join(keys)}"""
        )


def dashboard_sql(
    spark: SparkSession, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a dashboard user's query against the published views, binding ``parameters`` to its ``:name`` markers.

    Spark executes commands eagerly, so the SQL is first validated with the query-only parser.
    This guards against mistakes; it is no substitute for access control.
    """
    query = sql.strip().removesuffix(";")
    args = dict(parameters or {})
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
    except ParseException as error:
        raise ValueError("Dashboard SQL must be one valid query") from error
    return spark.sql(query, args=args)
