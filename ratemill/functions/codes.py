"""Parse and normalize currency codes in requests, payloads and prices."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    length,
    lit,
    split,
    substr,
    transform,
    trim,
    upper,
    when,
)

from ratemill.functions.text import strip

DEFAULT_BASE = "USD"
# Target currencies that have a rate column in the staging table and the marts.
DEFAULT_TARGETS = ("EUR", "GBP", "INR")


def resolve_base_currency(
    source: Column, base: Column, default: str = DEFAULT_BASE
) -> Column:
    """Return a payload's base currency: the first non-null argument, uppercased but not trimmed."""
    return upper(coalesce(source, base, lit(default)))


def extract_target_currency(quote_key: Column, base: Column) -> Column:
    """Extract the target currency from a key such as ``USDEUR`` by uppercasing it and removing the base prefix once."""
    key = upper(quote_key)
    return substr(key, when(key.startswith(base), length(base) + 1).otherwise(1))


def normalize_currency_code(currency: Column) -> Column:
    """Trim surrounding spaces from a price's currency code and uppercase it."""
    return upper(trim(currency))


def currency_list(text: Column) -> Column:
    """Split on commas into trimmed, uppercase codes, dropping blanks and preserving order and duplicates."""
    return array_remove(transform(split(upper(text), ","), strip), "")
