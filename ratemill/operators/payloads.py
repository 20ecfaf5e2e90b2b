"""Parse raw JSON payloads into well-formed quotes. Every step is row-level and supports batch and streaming input.

A payload looks like ``{"source": "USD", "timestamp": ..., "quotes": {"2025-05-01": {"USDEUR": 0.9}}}``, but
every field is optional and any part may be malformed.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    size,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import VariantType

from ratemill.functions.codes import (
    DEFAULT_BASE,
    resolve_base_currency,
    extract_target_currency,
)
from ratemill.functions.dates import (
    is_in_date_range,
    parse_api_timestamp,
    parse_rate_date,
)
from ratemill.functions.evaluation import evaluate_once
from ratemill.functions.json_values import parse_json_document, json_field, json_keys
from ratemill.functions.rates import is_finite, parse_rate

# Raw table columns that may hold the payload, as a string or a variant, in priority order.
PAYLOAD_COLUMNS = ("value_json", "raw_data")
HEADER_FIELDS = ("source", "base", "timestamp", "end_date", "privacy")

# Schemas for a quoted day: parse its entries as strings, or skip them and read only the date key.
DAY_ENTRIES_TYPE = "map<string,string>"
UNPARSED_DAY_TYPE = "struct<>"

# Regex for a date key in JSON text, and the prefix of a Unicode escape that could hide a key from that regex.
DAY_KEY_PATTERN = r'"(\d{4}-\d{2}-\d{2})"\s*:'
ASCII_ESCAPE = "\\u00"


def prefilter_by_date_range(
    raw: DataFrame, since: date | None = None, until: date | None = None
) -> DataFrame:
    """Keep raw rows that may contain a date in the inclusive range, using a text scan that is far cheaper than parsing.

    File paths do not reliably indicate a payload's dates, so this checks its date keys and never drops a match.
    """
    min_date = (since or date.min).isoformat()
    max_date = (until or date.max).isoformat()

    def may_match_range(name: str) -> Column:
        if _is_variant(raw, name):
            return col(name).isNotNull()
        date_keys = regexp_extract_all(name, lit(DAY_KEY_PATTERN))
        return exists(date_keys, lambda key: key.between(min_date, max_date)) | col(
            name
        ).contains(ASCII_ESCAPE)

    return raw.filter(reduce(or_, map(may_match_range, payload_columns(raw))))


def extract_candidate_dates(raw: DataFrame) -> Column:
    """Extract a raw row's candidate quote dates. Strings are parsed only if their date keys may contain escapes."""

    def extract_date_keys(name: str) -> Column:
        column = col(name)
        quotes = json_field(
            column if _is_variant(raw, name) else try_parse_json(column), "quotes"
        )
        parsed = F.filter(
            json_keys(quotes), lambda key: parse_rate_date(key).isNotNull()
        )
        if _is_variant(raw, name):
            return parsed
        return when(column.contains(ASCII_ESCAPE), parsed).otherwise(
            regexp_extract_all(name, lit(DAY_KEY_PATTERN))
        )

    date_keys = array_distinct(
        flatten(array_compact(array(*map(extract_date_keys, payload_columns(raw)))))
    )
    return array_compact(date_keys.try_cast("array<date>"))


def payload_columns(raw: DataFrame) -> list[str]:
    """Return the ``PAYLOAD_COLUMNS`` present in the raw table."""
    names = [name for name in PAYLOAD_COLUMNS if name in raw.columns]
    if not names:
        raise ValueError(f"A raw table needs one of the columns {PAYLOAD_COLUMNS}")
    return names


def coalesce_payload(raw: DataFrame, schema: str = "variant") -> DataFrame:
    """Add ``payload`` as ``struct<value: schema>`` from the first column with valid JSON, or null if there is none."""

    def parse_column(name: str) -> Column:
        column = col(name)
        if _is_variant(raw, name):
            return when(
                column.isNotNull(),
                struct(try_variant_get(column, "$", schema).alias("value")),
            )
        return parse_json_document(column, schema)

    return raw.withColumn(
        "payload", evaluate_once(coalesce(*map(parse_column, payload_columns(raw))))
    )


def extract_header(
    raw: DataFrame,
    day_schema: str = DAY_ENTRIES_TYPE,
    default_base: str = DEFAULT_BASE,
    accept_rates: bool = False,
    carried: Sequence[str] = ("source_file",),
) -> DataFrame:
    """Extract the header fields and map of quoted days from each valid payload, passing through ``carried`` columns.

    Some API responses use ``rates`` instead of ``quotes``; that field is read only if ``accept_rates`` is set. Its
    keys are plain currency codes, so ``key_prefix`` is empty. For ``quotes``, the prefix is the base currency.
    """
    day_fields = ("quotes", "rates") if accept_rates else ("quotes",)
    fields = [f"{name}: string" for name in HEADER_FIELDS] + [
        f"{name}: map<string,{day_schema}>" for name in day_fields
    ]
    payload = col("payload")["value"]
    base = resolve_base_currency(payload["source"], payload["base"], default_base)
    return (
        coalesce_payload(raw, f"struct<{', '.join(fields)}>")
        .filter(col("payload").isNotNull())
        .select(
            *carried,
            base.alias("base_currency"),
            when(size(payload["quotes"]) > 0, base).otherwise("").alias("key_prefix"),
            parse_api_timestamp(payload["timestamp"]).alias("api_timestamp"),
            payload["end_date"].alias("header_end_date"),
            payload["privacy"].alias("privacy"),
            coalesce(
                *(when(size(payload[name]) > 0, payload[name]) for name in day_fields)
            ).alias("days"),
        )
    )


def payload_headers(raw: DataFrame) -> DataFrame:
    """Return one row per parseable payload with its base, revision time, other header fields and quoted day count."""
    day_count = greatest(size("days"), lit(0))
    return (
        extract_header(raw, UNPARSED_DAY_TYPE)
        .withColumn("day_count", day_count)
        .drop("days", "key_prefix")
    )


def flatten_dates(headers: DataFrame) -> DataFrame:
    """Explode each payload into one row per valid date key, with its ``end_date`` and ``entries``."""
    return (
        headers.select("*", explode("days").alias("day_key", "entries"))
        .withColumn("end_date", evaluate_once(parse_rate_date(col("day_key"))))
        .filter(col("end_date").isNotNull())
        .drop("days", "day_key")
    )


def flatten_pairs(days: DataFrame) -> DataFrame:
    """Explode each day's entries into one quote per finite rate. Zero and negative rates are kept."""
    return (
        days.select("*", explode("entries").alias("quote_key", "rate_text"))
        .withColumn("rate", evaluate_once(parse_rate(col("rate_text"))))
        .filter(is_finite(col("rate")))
        .withColumn(
            "target_currency",
            extract_target_currency(col("quote_key"), col("key_prefix")),
        )
        .drop("entries", "rate_text", "key_prefix")
    )


def flatten_quotes(
    raw: DataFrame,
    since: date | None = None,
    until: date | None = None,
    default_base: str = DEFAULT_BASE,
    accept_rates: bool = False,
) -> DataFrame:
    """Flatten payloads into well-formed quotes, with one row per file, day and currency pair.

    ``since`` and ``until`` are inclusive date bounds. Payloads are prefiltered by date before parsing, and
    out-of-range days are dropped before their entries are exploded.
    """
    if since or until:
        raw = prefilter_by_date_range(raw, since, until)
    days = flatten_dates(
        extract_header(raw, DAY_ENTRIES_TYPE, default_base, accept_rates)
    )
    return flatten_pairs(
        days.filter(is_in_date_range(col("end_date"), since, until))
    ).select(
        "source_file",
        "end_date",
        "quote_key",
        "base_currency",
        "target_currency",
        "rate",
        "api_timestamp",
    )


def _is_variant(raw: DataFrame, name: str) -> bool:
    return isinstance(raw.schema[name].dataType, VariantType)
