"""Check that provider responses contain all the requested data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat_ws,
    date_add,
    datediff,
    flatten,
    greatest,
    lit,
    map_filter,
    map_keys,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    transform_values,
    try_element_at,
)

from ratemill.functions.codes import extract_target_currency
from ratemill.functions.dates import parse_rate_date
from ratemill.functions.evaluation import evaluate_once
from ratemill.functions.rates import is_finite, parse_rate
from ratemill.operators.payloads import extract_header
from ratemill.operators.responses import CHUNK_KEY


def check_response_completeness(accepted_responses: DataFrame) -> DataFrame:
    """Report the requested (day, currency) cells that are missing from each accepted chunk's ``body``.

    Ingestion accepts any non-empty response, so it does not detect partial ones. A cell is delivered if it has a
    well-formed quote; the response's base currency needs none. ``gaps`` lists the missing currencies per day, and
    ``stray_days`` counts quoted days outside the chunk. Responses are checked row by row and results are deduplicated.
    """

    def extract_delivered_codes(_: Column, entries: Column) -> Column:
        valid_entries = map_filter(
            entries, lambda _, raw_rate: is_finite(parse_rate(raw_rate))
        )
        return transform(
            map_keys(valid_entries),
            lambda key: extract_target_currency(key, col("key_prefix")),
        )

    def find_gap(offset: Column) -> Column:
        day = date_add("chunk_start", offset).cast("string")
        delivered = coalesce(try_element_at("delivered", day), array())
        return struct(day.alias("day"), array_except("asked", delivered).alias("codes"))

    def is_unrequested_day(day_key: Column, codes: Column) -> Column:
        return (size(codes) > 0) & ~parse_rate_date(day_key).between(
            col("chunk_start"), col("chunk_end")
        )

    requested = sort_array(
        array_except(split("currencies", ","), array("base_currency", lit("")))
    )
    last_offset = datediff("chunk_end", "chunk_start")
    missing_codes = flatten("gaps.codes")
    gaps = F.filter(
        transform(sequence(lit(0), last_offset), find_gap),
        lambda gap: size(gap["codes"]) > 0,
    )
    formatted_gaps = transform(
        "gaps", lambda gap: concat_ws(" ", gap["day"], array_join(gap["codes"], ","))
    )
    payloads = accepted_responses.withColumnRenamed("body", "raw_data")
    return (
        extract_header(payloads, accept_rates=True, carried=[*CHUNK_KEY, "currencies"])
        .withColumns(
            {
                "asked": requested,
                "delivered": evaluate_once(
                    transform_values("days", extract_delivered_codes)
                ),
            }
        )
        .withColumn("gaps", evaluate_once(gaps))
        .select(
            *CHUNK_KEY,
            "base_currency",
            ((last_offset + 1) * size("asked")).alias("asked_cells"),
            size(missing_codes).alias("missing_cells"),
            size("gaps").alias("missing_days"),
            greatest(size(map_filter("delivered", is_unrequested_day)), lit(0)).alias(
                "stray_days"
            ),
            array_join(array_intersect("asked", missing_codes), ",").alias(
                "missing_currencies"
            ),
            array_join(formatted_gaps, "; ").alias("gaps"),
        )
        .distinct()
    )
