"""Test helpers for building and inspecting DataFrames."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from ratemill.sources.raw_tables import RawTable
from ratemill.sources.raw_zone import RawZone


def raw_table(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    return spark.createDataFrame(
        list(files.items()), "source_file string, raw_data string"
    )


def make_raw_source(spark: SparkSession, files: Mapping[str, str]) -> RawTable:
    return RawTable(
        raw_table(spark, files).withColumn("landed_at", timestamp_seconds(lit(0)))
    )


def land(zone: RawZone, files: Mapping[str, str]) -> DataFrame:
    return zone.land(
        zone.spark.createDataFrame(
            list(files.items()), "file_path string, body string"
        ).coalesce(1)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in ascending order, with timestamps in UTC regardless of the system time zone."""
    selected_df = df.select(*columns) if columns else df
    table = selected_df.orderBy(*selected_df.columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply a column function to each string and return the results keyed by input."""
    input_df = spark.createDataFrame([(text,) for text in texts], "text string")
    table = input_df.select("text", column_fn(col("text")).alias("result")).toArrow()
    return dict(
        zip(table["text"].to_pylist(), table["result"].to_pylist(), strict=True)
    )
