"""Build, parse and escape raw file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    try_url_decode,
    when,
)

RAW_FILE_FORMAT = "%s/year=%04d/month=%02d/timeframe_%s_to_%s.json"
MONTH_PARTITION_PATTERN = r"/year=(\d{4})/month=(\d{2})/"
URI_PATTERN = r"(?s)^([^:/]+)://([^/]*)/?(.*)"

# ESCAPE_MARK prefixes percent-encoded path segments. A CONTINUED suffix means the name continues in the next segment.
ESCAPE_MARK, CONTINUED = "~escaped~", "!"
ESCAPED_CHARACTERS = "%+:_!\x00"
# Segments that need escaping: empty, hidden, rejected by Hadoop, or already prefixed with ESCAPE_MARK.
INVALID_NAME_PATTERN = rf"\A(?:[._]|{ESCAPE_MARK}|\z)|[:\x00]|\._COPYING_\z"
MAX_NAME_BYTES = 255
CHARACTERS_PER_NAME = 60


def strip_trailing_slashes(path: Column) -> Column:
    return regexp_replace(path, r"(?<!/)/++\z", "")


def build_raw_path(root: Column, start: Column, end: Column) -> Column:
    """Build the payload path under ``root`` for the chunk from ``start`` to ``end``."""
    bounds = (start.cast("string"), end.cast("string"))
    return format_string(
        RAW_FILE_FORMAT,
        strip_trailing_slashes(root),
        F.year(start),
        F.month(start),
        *bounds,
    )


def split_uri(uri: Column) -> Column:
    """Parse ``scheme://bucket/key`` into ``struct<scheme, bucket, key>``. Invalid URIs yield three empty strings."""
    fields = ("scheme", "bucket", "key")
    return struct(
        *(
            regexp_extract(uri, URI_PATTERN, group).alias(name)
            for group, name in enumerate(fields, 1)
        )
    )


def extract_partition_month(path: Column) -> Column:
    """Return ``YYYY-MM`` from the first ``/year=YYYY/month=MM/`` partition in a path, or null if there is none."""
    year, month = (
        regexp_extract(path, MONTH_PARTITION_PATTERN, group) for group in (1, 2)
    )
    return when(year != "", concat(year, lit("-"), month))


def escape_path(path: Column) -> Column:
    """Escape any string into a relative path that is safe from path traversal and visible in file listings.

    Output roots are user input, so they may contain ``..``, ``//``, hidden names, or names that exceed file system
    length limits. Only those segments are escaped, and they are prefixed with ``ESCAPE_MARK``.
    """

    def encode_chunk(chunk: Column) -> Column:
        for character in ESCAPED_CHARACTERS:
            chunk = replace(chunk, lit(character), lit(f"%{ord(character):02X}"))
        return concat(lit(ESCAPE_MARK), chunk)

    def escape_segment(segment: Column) -> Column:
        chunks = regexp_extract_all(
            segment, lit(rf"(?s).{{1,{CHARACTERS_PER_NAME}}}|\A"), 0
        )
        is_invalid = segment.rlike(INVALID_NAME_PATTERN) | (
            octet_length(segment) > MAX_NAME_BYTES
        )
        return when(
            is_invalid, array_join(transform(chunks, encode_chunk), f"{CONTINUED}/")
        ).otherwise(segment)

    return array_join(transform(split(path, "/"), escape_segment), "/")


def unescape_path(path: Column) -> Column:
    """Reverse :func:`escape_path`. Segments without ``ESCAPE_MARK`` are unchanged, even if written externally."""

    def unescape_segment(segment: Column) -> Column:
        encoded = substr(segment, lit(len(ESCAPE_MARK) + 1))
        decoded = try_url_decode(
            replace(concat(encoded, lit("/")), lit(f"{CONTINUED}/"))
        )
        return coalesce(
            when(segment.startswith(ESCAPE_MARK), decoded), concat(segment, lit("/"))
        )

    return regexp_replace(
        array_join(transform(split(path, "/"), unescape_segment), ""), r"/\z", ""
    )
