"""Audit raw file contents, including which records staging loads and which it silently drops."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    explode_outer,
    expr,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    size,
    struct,
    to_json,
    try_variant_get,
    when,
    zeroifnull,
)

from ratemill.functions.dates import month_start, parse_rate_date, utc_date
from ratemill.functions.json_values import json_kind, json_text
from ratemill.functions.paths import MONTH_PARTITION_PATTERN, extract_partition_month
from ratemill.functions.rates import is_finite, parse_rate
from ratemill.operators.payloads import (
    coalesce_payload,
    flatten_quotes,
    payload_columns,
    payload_headers,
)
from ratemill.operators.quotes import TIME_AND_FILE_PRECEDENCE, latest_quotes
from ratemill.sources.workspace import materialize


def rejected_quotes(raw: DataFrame) -> DataFrame:
    """Return every file, day and entry that staging drops, with the ``reason`` and its ``raw_text``.

    Each item is reported at the highest applicable level: ``no_payload`` or ``no_quotes`` for a file, ``bad_date``
    or ``bad_day`` for a day, ``bad_rate`` for an entry. Runs in one pass and does not explode rejected items further.
    """
    reason = col("reason")
    day = col("day")
    entries = col("entries")
    entry = col("entry")
    days = col("payload")["value"]["quotes"]
    file_text = to_json(struct(*payload_columns(raw)))

    def is_empty(map_col: Column) -> Column:
        return zeroifnull(size(map_col)) <= 0

    def explode_if_valid(map_col: Column) -> Column:
        return explode_outer(when(reason.isNull(), map_col))

    file_reason = when(col("payload").isNull(), "no_payload").when(
        is_empty(days), "no_quotes"
    )
    day_reason = when(parse_rate_date(col("day_key")).isNull(), "bad_date").when(
        is_empty(entries), "bad_day"
    )
    entry_reason = when(is_finite(parse_rate(json_text(entry))), None).otherwise(
        "bad_rate"
    )
    return (
        coalesce_payload(raw, "struct<quotes: map<string,variant>>")
        .withColumn("reason", file_reason)
        .withColumn("raw_text", when(reason.isNotNull(), file_text))
        .select(
            "source_file",
            "reason",
            "raw_text",
            explode_if_valid(days).alias("day_key", "day"),
        )
        .withColumn("entries", try_variant_get(day, "$", "map<string,variant>"))
        .withColumn("reason", coalesce(reason, day_reason))
        .withColumn(
            "raw_text", coalesce("raw_text", when(reason.isNotNull(), to_json(day)))
        )
        .select(
            "source_file",
            "day_key",
            "reason",
            "raw_text",
            explode_if_valid(entries).alias("quote_key", "entry"),
        )
        .withColumn("reason", coalesce(reason, entry_reason))
        .filter(reason.isNotNull())
        .withColumn("raw_text", coalesce("raw_text", to_json(entry)))
        .select("source_file", "day_key", "quote_key", "reason", "raw_text")
    )


def payload_schema_drift(raw: DataFrame) -> DataFrame:
    """Count JSON object payloads by landing month, top-level field and JSON type.

    ``is_new`` flags the first month in which a field and type appear, indicating a provider schema change.
    """
    fields = col("payload")["value"]
    field_counts = (
        coalesce_payload(raw, "map<string,variant>")
        .filter(fields.isNotNull())
        .select(
            month_start(utc_date(col("landed_at"))).alias("landing_month"),
            posexplode_outer(fields).alias("position", "field_name", "value"),
        )
        .groupBy(
            "landing_month", "field_name", json_kind(col("value")).alias("json_kind")
        )
        # Every payload, even an empty object, has exactly one first row, so these sum to the monthly payload count.
        .agg(
            count("*").alias("payloads"),
            count_if(zeroifnull("position") == 0).alias("first_rows"),
        )
    )
    field_counts = materialize(field_counts, "fields")
    monthly_totals = field_counts.groupBy("landing_month").agg(
        F.sum("first_rows").alias("month_payloads")
    )
    first_month = F.min("landing_month").over(
        Window.partitionBy("field_name", "json_kind")
    )
    return (
        field_counts.filter(col("field_name").isNotNull())
        .join(monthly_totals, "landing_month")
        .select(
            "landing_month",
            "field_name",
            "json_kind",
            "payloads",
            (col("payloads") / col("month_payloads")).alias("month_share"),
            (col("landing_month") == first_month).alias("is_new"),
        )
    )


def raw_file_audit(raw: DataFrame) -> DataFrame:
    """Count each raw file's quotes: total, retained after deduplication, and dated outside its month partition.

    A ``superseded`` file has quotes but none are retained, so removing it would not change staging.
    """
    quotes = materialize(flatten_quotes(raw).drop("quote_key"), "quotes")
    matches_partition = date_format("rate_month", "yyyy-MM") == extract_partition_month(
        col("source_file")
    )
    file_month_stats = (
        quotes.groupBy("source_file", month_start("end_date").alias("rate_month"))
        .agg(
            count("*").alias("held"),
            F.min("end_date").alias("first_date"),
            F.max("end_date").alias("last_date"),
        )
        .withColumn("misfiled", when(matches_partition, 0).otherwise(col("held")))
    )
    retained = latest_quotes(quotes, TIME_AND_FILE_PRECEDENCE).select(
        "source_file", lit(True).alias("won")
    )
    quote_count = zeroifnull(F.sum("held"))
    retained_count = count("won")
    return (
        raw.select("source_file")
        .unionByName(file_month_stats, allowMissingColumns=True)
        .unionByName(retained, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            quote_count.alias("quote_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            retained_count.alias("winning_quotes"),
            ((quote_count > 0) & (retained_count == 0)).alias("superseded"),
            zeroifnull(F.sum("misfiled")).alias("misfiled_quotes"),
        )
    )


def folder_inventory(files: DataFrame) -> DataFrame:
    """Return the file count, non-JSON file count and total size per raw zone month partition (or ``other``)."""
    return files.groupBy(
        coalesce(extract_partition_month(col("source_file")), lit("other")).alias(
            "folder_month"
        )
    ).agg(
        count("*").alias("files"),
        count_if(col("parsed").isNull()).alias("unparsed_files"),
        F.sum(octet_length("raw_data")).alias("text_bytes"),
    )


def describe_compacted(compacted_quotes: DataFrame) -> DataFrame:
    """Count quotes, days, targets and source files per base and month in a deduplicated quotes table."""
    # The days of a month fit in a single bitmask, which avoids one of three distinct aggregations.
    day_bitmask = bit_or(expr("shiftleft(1L, dayofmonth(end_date))"))
    return compacted_quotes.groupBy(
        "base_currency", month_start("end_date").alias("rate_month")
    ).agg(
        count("*").alias("quote_count"),
        bit_count(day_bitmask).cast("bigint").alias("day_count"),
        count_distinct("target_currency").alias("target_count"),
        count_distinct("source_file").alias("file_count"),
        F.max("api_timestamp").alias("newest_api_timestamp"),
    )


def compare_raw_snapshots(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return each current raw file with its partition, header fields and state in the ``previous`` snapshot."""

    def get_file_headers(raw: DataFrame) -> DataFrame:
        return raw.select("source_file").join(
            payload_headers(raw), "source_file", "left"
        )

    previous_headers = get_file_headers(previous).select(
        "source_file", struct("api_timestamp").alias("before")
    )
    partition_pattern = rf"{MONTH_PARTITION_PATTERN}[^/]*\z"
    year, month = (
        regexp_extract("source_file", partition_pattern, group).try_cast("int")
        for group in (1, 2)
    )
    return (
        get_file_headers(current)
        .join(previous_headers, "source_file", "left")
        .select(
            col("source_file").alias("file_path"),
            year.alias("folder_year"),
            month.alias("folder_month"),
            "base_currency",
            "api_timestamp",
            "day_count",
            col("before").isNotNull().alias("seen_before"),
            col("before.api_timestamp").alias("earlier_api_timestamp"),
        )
    )
