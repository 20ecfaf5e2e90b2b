"""Utilities for document spans: zero-based, half-open ``[start, stop)`` ranges of bytes, words or lines."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from ratemill.llm.corpus import DOCUMENT_KEY, temp_column_name, with_annotation

SPANS = "array<struct<start: int, stop: int>>"


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans for each key.

    ``keys`` must identify a document, so that the size of each window partition is bounded by the document's length.
    """
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens",
            when(prev_max_stop.isNull() | (col("start") > prev_max_stop), col("start")),
        )
        .withColumn("start", F.max("opens").over(window))
        .groupBy(*keys, "start")
        .agg(F.max("stop").alias("stop"))
    )


def with_spans(documents: DataFrame, spans: DataFrame, name: str) -> DataFrame:
    """Add an array column ``name`` containing each document's merged and sorted ``spans``."""
    sorted_spans = sort_array(collect_list(struct("start", "stop")))
    annotations = (
        merge_spans(spans, DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(sorted_spans.alias("note"))
    )
    temp_col = temp_column_name()
    return (
        with_annotation(documents, annotations, temp_col)
        .withColumn(name, coalesce(temp_col, array()).cast(SPANS))
        .drop(temp_col)
    )


def map_span_gaps(
    spans: Column, size: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn(position, length)`` to each gap that merged ``spans`` leave in a sequence of ``size`` items.

    ``position`` is one-based.
    """
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], size)
    return zip_with(
        starts,
        stops,
        lambda start, stop: slice_fn(start + 1, greatest(stop - start, lit(0))),
    )


def total_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
