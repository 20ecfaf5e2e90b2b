"""Validate ingest requests, split them into provider calls, and detect overlapping date ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    flatten,
    greatest,
    last_day,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

from ratemill.functions.codes import currency_list
from ratemill.functions.dates import months_in_range, resolve_date, utc_date
from ratemill.functions.evaluation import evaluate_once
from ratemill.functions.paths import split_uri, strip_trailing_slashes
from ratemill.functions.text import is_null_or_empty, strip

# Defaults for omitted request arguments.
DEFAULT_CURRENCIES = ("USD", "EUR", "INR")
DEFAULT_MAX_DAYS = 365

# Output roots must be in the object store and outside the job scripts folder.
ROOT_SCHEME = "s3"
SCRIPT_FOLDER = "/currency-script/"

MAX_DAYS_IN_MONTH = 31


def normalize_requests(
    requests: DataFrame,
    default_currencies: Sequence[str] = DEFAULT_CURRENCIES,
    scheme: str = ROOT_SCHEME,
) -> DataFrame:
    """Return one row per request, with arguments parsed and defaults applied.

    "today" resolves to the request's UTC submission date, and reversed dates are swapped. An invalid request
    has null arguments and a ``reject_reason``: ``missing_root``, ``bad_root``, ``bad_date`` or
    ``bad_cap``, whichever applies first.
    """
    root, max_days = col("root"), col("max_days")
    reject_reason = (
        when(is_null_or_empty(col("output_root")), "missing_root")
        .when(
            (split_uri(root)["scheme"] != scheme)
            | concat(root, lit("/")).contains(SCRIPT_FOLDER),
            "bad_root",
        )
        .when(col("start").isNull() | col("end").isNull(), "bad_date")
        .when(max_days.isNull() | (max_days < 1), "bad_cap")
    )
    arguments = {
        "range_start": least("start", "end"),
        "range_end": greatest("start", "end"),
        "currencies": col("currencies"),
        "max_days": max_days,
        "root": root,
    }
    parsed = _parse_arguments(requests, default_currencies)
    return parsed.withColumn("reject_reason", evaluate_once(reject_reason)).select(
        "request_id",
        "submitted_at",
        *(when(_is_accepted(), value).alias(name) for name, value in arguments.items()),
        "reject_reason",
    )


def month_chunks(normalized_requests: DataFrame) -> DataFrame:
    """Split each accepted request into inclusive date ranges, one per provider call, without a shuffle.

    Chunks never cross a month boundary, because each raw file belongs to one month partition. They span at most
    ``max_days`` days, restarting on the first of each month. Request metadata is copied to each chunk.
    """
    range_start = col("range_start")
    range_end = col("range_end")
    step = least("max_days", lit(MAX_DAYS_IN_MONTH))

    def get_chunk_starts(month: Column) -> Column:
        return sequence(
            unix_date(greatest(month, range_start)),
            unix_date(least(last_day(month), range_end)),
            step,
        )

    chunk_starts = flatten(
        transform(months_in_range(range_start, range_end), get_chunk_starts)
    )
    chunk_start = date_from_unix_date("start_day")
    return (
        normalized_requests.filter(_is_accepted())
        .select("*", posexplode(chunk_starts).alias("position", "start_day"))
        .select(
            "request_id",
            (col("position") + 1).alias("chunk_no"),
            chunk_start.alias("chunk_start"),
            least(
                last_day(chunk_start), range_end, date_add(chunk_start, step - 1)
            ).alias("chunk_end"),
            "currencies",
            "root",
            "submitted_at",
        )
    )


def request_params() -> Column:
    """Build a struct of a chunk's API query parameters, cast to strings. The access key is never included."""
    param_columns = {
        "start_date": "chunk_start",
        "end_date": "chunk_end",
        "currencies": "currencies",
    }
    return struct(
        *(
            col(column).cast("string").alias(name)
            for name, column in param_columns.items()
        )
    )


def merged_request_ranges(normalized_requests: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent accepted date ranges per root, and count redundantly requested days.

    Requests are pre-aggregated to one row per root and start date, so each window partition is bounded by the
    number of distinct dates rather than the number of requests.
    """
    ranges_by_start = (
        normalized_requests.filter(_is_accepted())
        .groupBy("root", "range_start")
        .agg(
            F.max("range_end").alias("range_end"),
            count("*").alias("request_count"),
            F.sum(_range_days()).alias("requested_days"),
        )
    )
    root_window = Window.partitionBy("root").orderBy("range_start")
    prior_max_end = F.max("range_end").over(
        root_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_by_start.withColumn(
            "after_gap", datediff("range_start", prior_max_end) > 1
        )
        .withColumn("range_no", count_if("after_gap").over(root_window))
        .groupBy("root", "range_no")
        .agg(
            F.min("range_start").alias("range_start"),
            F.max("range_end").alias("range_end"),
            F.sum("request_count").alias("request_count"),
            F.sum("requested_days").alias("requested_days"),
        )
        .withColumn("redundant_days", col("requested_days") - _range_days())
        .drop("range_no")
    )


def _parse_arguments(
    requests: DataFrame, default_currencies: Sequence[str]
) -> DataFrame:
    """Parse arguments into typed columns, using defaults for omitted values and null for unparseable ones."""
    today = utc_date(col("submitted_at"))
    raw_codes = col("currencies")
    raw_max_days = col("max_days_per_call")
    currencies = when(
        is_null_or_empty(raw_codes), lit(list(default_currencies))
    ).otherwise(currency_list(raw_codes))
    parsed_max_days = when(
        strip(raw_max_days).rlike(r"^\+?\d+\z"), strip(raw_max_days).try_cast("int")
    )
    return requests.select(
        "request_id",
        "submitted_at",
        "output_root",
        resolve_date(col("start_date"), today).alias("start"),
        resolve_date(col("end_date"), today).alias("end"),
        array_join(currencies, ",").alias("currencies"),
        when(is_null_or_empty(raw_max_days), DEFAULT_MAX_DAYS)
        .otherwise(parsed_max_days)
        .alias("max_days"),
        strip_trailing_slashes(col("output_root")).alias("root"),
    )


def _is_accepted() -> Column:
    return col("reject_reason").isNull()


def _range_days() -> Column:
    return datediff("range_end", "range_start") + 1
