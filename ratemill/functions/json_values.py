"""Parse JSON with an unknown schema using Spark's variant type, tolerating malformed input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    map_keys,
    raise_error,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from ratemill.functions.evaluation import bind_once

# Falsy JSON values, as serialized by ``to_json``.
FALSY_JSON = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def parse_json_document(text: Column, data_type: str = "variant") -> Column:
    """Return ``struct<value: data_type>`` if the text is exactly one JSON value without duplicate keys, else null.

    Fields that cannot be cast to their type in ``data_type`` become null without affecting the rest of the document.

    Spark's parser stops after the first value and would accept ``{"a": 1}<html>``. To detect trailing content, the
    text is parsed as ``[text, checksum]``: the checksum is the second element only if nothing follows the value.
    """
    checksum = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )
    return bind_once(
        wrapped,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == checksum,
            struct(try_variant_get(pair, "$[0]", data_type).alias("value")),
        ),
    )


def json_parse(text: Column, strict: bool = False) -> Column:
    """Parse a JSON string into a variant. Invalid JSON returns null, or fails the query if ``strict`` is set."""
    parsed = parse_json_document(text)["value"]
    if not strict:
        return parsed
    return when(
        text.isNotNull(),
        coalesce(parsed, raise_error(concat(lit("Invalid JSON: "), text))),
    )


def json_field(value: Column, name: str, data_type: str = "variant") -> Column:
    """Extract a JSON object field by its case-sensitive name, returning null if it is missing."""
    return try_variant_get(value, f'$["{name}"]', data_type)


def json_text(value: Column) -> Column:
    """Return a JSON value as an unquoted string. JSON null becomes SQL null."""
    return try_variant_get(value, "$", "string")


def json_keys(value: Column) -> Column:
    """Return the keys of a JSON object, or null for any other value."""
    return map_keys(try_variant_get(value, "$", "map<string,struct<>>"))


def json_kind(value: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; SQL null for a missing value."""
    spark_type = schema_of_variant(value)
    # Detect objects first with a cast to avoid inferring their nested schema.
    return (
        when(try_variant_get(value, "$", "struct<>").isNotNull(), "object")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(value.isNotNull(), "number")
    )


def json_truthy(value: Column) -> Column:
    """Return true unless the value is missing, null, false, zero, or an empty string, array or object."""
    return coalesce(~to_json(value).isin(*FALSY_JSON), lit(False))


def first_present_field(
    value: Column, field_names: Sequence[str], default: str | None = None
) -> Column:
    """Return the first existing field as a string (null for JSON null), or ``default`` if none exists."""
    fields = [json_field(value, name) for name in field_names]
    return json_text(coalesce(*fields, lit(default).cast("string").cast("variant")))
