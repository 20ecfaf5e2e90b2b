"""Discover named queries and parse their parameters from strings."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame

from ratemill.functions.dates import resolve_run_time
from ratemill.queries import (
    dashboards,
    ingest,
    jobs,
    learning,
    prices,
    quotes,
    raw_zone,
    staging,
    statistics,
    streams,
)

Query = Callable[..., DataFrame]

MODULES = (
    ingest,
    raw_zone,
    staging,
    dashboards,
    quotes,
    prices,
    statistics,
    learning,
    jobs,
    streams,
)

# String parsers, keyed by the type of the parameter's default value.
PARSERS: dict[type, Callable[[str], object]] = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: lambda text: resolve_run_time(datetime.fromisoformat(text)),
    tuple: lambda text: tuple(text.split(",")),
}


def named_queries() -> dict[str, Query]:
    """Return the query modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }


def get_query_parameters(query: Query) -> dict[str, object]:
    """Return the query's optional parameters and their default values."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def parse_parameters(query: Query, raw_values: Mapping[str, str]) -> dict[str, object]:
    """Parse string values into keyword arguments for the query."""
    defaults = get_query_parameters(query)
    if unknown := raw_values.keys() - defaults.keys():
        raise ValueError(
            f"{query.__name__} takes {sorted(defaults)}, not {sorted(unknown)}"
        )
    return {
        name: PARSERS[type(defaults[name])](text) for name, text in raw_values.items()
    }
