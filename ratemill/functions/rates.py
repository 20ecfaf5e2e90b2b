"""Helpers for exchange rates, expressed as target currency units per unit of base currency."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import when

DECIMAL_NUMBER = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN fails the check because Spark orders it above every number."""
    return (value > float("-inf")) & (value < float("inf"))


def is_positive(value: Column) -> Column:
    """Check whether a value is finite and greater than zero."""
    return (value > 0) & (value < float("inf"))


def parse_rate(text: Column) -> Column:
    """Parse a decimal string as a double. Other input, such as ``true``, ``NaN``, ``1,5`` or ``1d``, returns null."""
    return when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def rate_for_target(target: Column, code: str, rate: Column) -> Column:
    """Return ``rate`` when ``target`` equals ``code``, else null. Used to pivot rates by currency."""
    return when(target == code, rate)


def rate_column(code: str) -> str:
    """Return the rate column name for the target currency ``code``."""
    if not (code.isascii() and code.isalnum()):
        raise ValueError(
            f"A pivoted currency code must consist of letters and digits, not {code!r}"
        )
    return f"{code.lower()}_rate"


def get_target_codes(columns: Iterable[str]) -> list[str]:
    """Return the currency codes that have a :func:`rate_column` in ``columns``."""
    return [
        name.removesuffix("_rate").upper() for name in columns if name.endswith("_rate")
    ]
