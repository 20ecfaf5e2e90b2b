"""String helpers for user input."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def strip(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def is_null_or_empty(text: Column) -> Column:
    """Check whether a string is null or empty."""
    return text.isNull() | (text == "")
