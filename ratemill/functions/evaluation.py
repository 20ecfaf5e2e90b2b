"""Prevent expensive expressions, such as JSON parsing, from being evaluated more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a top-level generator column so downstream filters do not recompute it.

    Predicate pushdown inlines projected expressions into filters, but Spark cannot push a filter below the
    generator that produces its input column.
    """
    return explode(array(value))
