"""UTC date arithmetic, and date and timestamp parsing for requests and payloads."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    current_timestamp,
    date_from_unix_date,
    datediff,
    left,
    length,
    lit,
    month,
    pmod,
    regexp_extract,
    sequence,
    substr,
    substring,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    transform,
    trunc,
    unix_micros,
    when,
    year,
)

from ratemill.functions.text import is_null_or_empty, strip

ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
ISO_TIME = r"\d{2}(?::\d{2}(?::\d{2}(?:\.\d+)?)?)?"
ISO_OFFSET = r"Z|[+-]\d{2}(?::?\d{2})?"
ISO_TIMESTAMP = rf"^({ISO_DATE})(?:[T ]({ISO_TIME}) ?({ISO_OFFSET})?)?\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def resolve_run_time(run_time: datetime | None = None) -> datetime:
    """Return the run time in UTC, defaulting to now. Naive datetimes are treated as UTC."""
    if run_time is None:
        return datetime.now(UTC)
    return run_time.astimezone(UTC) if run_time.tzinfo else run_time.replace(tzinfo=UTC)


def resolve_today(today: date | None) -> Column:
    """Return ``today`` as a literal, defaulting to the UTC date at query evaluation time."""
    return lit(today) if today else utc_date(current_timestamp())


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp. Spark's ``to_date`` would use the session time zone."""
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return (pmod(unix_micros(timestamp), MICROS_PER_DAY) / MICROS_PER_HOUR).cast("int")


def is_in_date_range(day: Column, start: date | None, end: date | None) -> Column:
    """Check whether ``day`` is in an inclusive range. A ``None`` bound leaves that side unbounded."""
    return (day >= start if start else lit(True)) & (day <= end if end else lit(True))


def is_in_dates(day: Column, dates: Collection[date]) -> Column:
    """Check whether ``day`` is in ``dates``, using a single mask literal with one byte per day in their range."""
    start = min(dates, default=date.min)
    ordinals = {d.toordinal() for d in dates}
    mask = "".join(
        "x" if n in ordinals else "-"
        for n in range(start.toordinal(), max(ordinals, default=0) + 1)
    )
    return (day >= start) & (
        substring(lit(mask.encode()), datediff(day, lit(start)) + 1, 1) == b"x"
    )


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def months_in_range(start: Column, end: Column) -> Column:
    """Return the first day of each month that overlaps the inclusive range from ``start`` to ``end``."""
    month_diff = (year(end) - year(start)) * 12 + month(end) - month(start)
    return transform(
        sequence(lit(0), month_diff), lambda n: add_months(month_start(start), n)
    )


def parse_rate_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid dates or other formats."""
    return when(text.rlike(rf"^{ISO_DATE}\z"), text.try_cast("date"))


def resolve_date(text: Column, today: Column) -> Column:
    """Parse a request date from an ISO date or datetime. Missing values and ``TODAY`` resolve to ``today``."""
    value = strip(text)
    date_part = regexp_extract(value, rf"^({ISO_DATE})(?:[T ]|\z)", 1)
    return when(
        is_null_or_empty(value) | value.rlike(r"(?i)^today\z"), today
    ).otherwise(date_part.try_cast("date"))


def parse_api_timestamp(text: Column) -> Column:
    """Parse a provider's revision timestamp from an epoch or ISO string, returning null for anything else.

    The epoch unit is inferred from the digit count: seconds up to 11, milliseconds up to 14, microseconds up to
    17 and nanoseconds up to 19. ISO strings without an offset are treated as UTC.
    """
    num_digits = length(text)
    epoch = text.try_cast("bigint")
    epoch_timestamp = (
        when(num_digits <= 11, timestamp_seconds(epoch))
        .when(num_digits <= 14, timestamp_millis(epoch))
        .when(num_digits <= 17, timestamp_micros(epoch))
        .otherwise(timestamp_micros(left(text, num_digits - 3).try_cast("bigint")))
    )
    date_part, time_part, offset = (
        regexp_extract(text, ISO_TIMESTAMP, group) for group in (1, 2, 3)
    )
    time_padding = substr(lit("00:00:00"), length(time_part) + 1)
    iso_string = concat(
        date_part,
        lit("T"),
        time_part,
        time_padding,
        when(offset == "", "Z").otherwise(offset),
    )
    return when(text.rlike(r"^\d{1,19}\z"), epoch_timestamp).when(
        date_part != "", iso_string.try_cast("timestamp")
    )
