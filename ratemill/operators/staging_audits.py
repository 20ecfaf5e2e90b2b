"""Completeness, freshness and reconciliation audits for the stored staging table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    last_day,
    lead,
    least,
    lit,
    sort_array,
    when,
)

from ratemill.functions.codes import DEFAULT_TARGETS
from ratemill.functions.dates import month_start, months_in_range, utc_date
from ratemill.functions.rates import rate_column, rate_for_target
from ratemill.operators.payloads import extract_header, flatten_dates, flatten_pairs
from ratemill.operators.quotes import DAY_KEY
from ratemill.operators.retention import RAW_ZONE_LIFECYCLE, Lifecycle
from ratemill.operators.staging import (
    DEFAULT_LOOKBACK_DAYS,
    compare_with_stored,
    high_water_mark,
)


def base_freshness(
    staged: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Report how far each base lags the table's high-water mark.

    The mark is shared by all bases, so incremental loads never fill gaps older than the lookback window.
    ``will_skip_days`` flags the bases that need a backfill.
    """
    return (
        staged.groupBy("base_currency")
        .agg(
            F.min("end_date").alias("first_date"),
            F.max("end_date").alias("last_date"),
            count_distinct("end_date").alias("stored_days"),
        )
        .withColumn("high_water_mark", high_water_mark(staged).scalar())
        .withColumn("days_behind", datediff("high_water_mark", "last_date"))
        .withColumn("will_skip_days", col("days_behind") > lookback_days + 1)
    )


def backfill_plan(
    staged: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Return month-aligned chunks to backfill, covering the days with no rates in each base's date range.

    ``blank_days`` counts the ``missing_days`` that have stored rows with only null rates. Gaps are derived from
    their boundaries without enumerating days: each stored day contributes the days until the next stored one, plus
    itself if it is blank. All intervals between two complete days share one ``stretch`` ID.
    """
    has_rate = coalesce(*map(rate_column, targets)).isNotNull()
    date_window = Window.partitionBy("base_currency").orderBy("end_date")
    is_blank = ~col("is_complete")
    month = col("month")
    return (
        staged.groupBy(*DAY_KEY)
        .agg(bool_or(has_rate).alias("is_complete"))
        .withColumns(
            {
                "stretch": count_if("is_complete").over(date_window),
                "gap_start": date_add("end_date", col("is_complete").cast("int")),
                "gap_end": coalesce(
                    date_sub(lead("end_date").over(date_window), 1), "end_date"
                ),
            }
        )
        .filter(col("gap_start") <= col("gap_end"))
        .withColumn("month", explode(months_in_range(col("gap_start"), col("gap_end"))))
        .groupBy("base_currency", "stretch", month)
        .agg(
            greatest(F.min("gap_start"), month).alias("chunk_start"),
            least(F.max("gap_end"), last_day(month)).alias("chunk_end"),
            count_if(is_blank & (col("end_date") >= month))
            .cast("int")
            .alias("blank_days"),
        )
        .withColumn("missing_days", datediff("chunk_end", "chunk_start") + 1)
        .select(
            "base_currency", "chunk_start", "chunk_end", "missing_days", "blank_days"
        )
    )


def staging_reconciliation(
    rebuilt: DataFrame,
    staged: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    targets: Sequence[str] = DEFAULT_TARGETS,
) -> DataFrame:
    """Return the keys where the stored table differs from a rebuild from raw files.

    ``not_stored`` and ``differs`` mark changes missed by the lookback window, unless ``fixed_by_next_run`` is true.
    ``not_in_raw`` marks history that a full refresh would lose because its raw files have expired.
    """
    is_rebuilt = col("loaded_at").isNotNull()
    finding = (
        when(~is_rebuilt, "not_in_raw")
        .when(col("stored_rows") == 0, "not_stored")
        .when(~col("agrees"), "differs")
    )
    cutoff = date_sub(high_water_mark(staged).scalar(), lookback_days)
    return (
        compare_with_stored(rebuilt, staged, "full", targets)
        .select(
            *DAY_KEY,
            finding.alias("finding"),
            "stored_rows",
            (is_rebuilt & (col("end_date") >= cutoff)).alias("fixed_by_next_run"),
        )
        .filter(col("finding").isNotNull())
    )


def rebuild_horizon(
    raw: DataFrame,
    staged: DataFrame,
    rules: Lifecycle = RAW_ZONE_LIFECYCLE,
    targets: Sequence[str] = DEFAULT_TARGETS,
) -> DataFrame:
    """Report, per base and month, how long the stored days can still be fully rebuilt from raw files.

    A full refresh loses a stored rate once the last file quoting that target and day expires. A day expires with
    its earliest-expiring rate; a day with no rates only needs any one quote. ``unbacked_days`` already cannot be
    rebuilt, and the remaining days expire between ``first_expiry`` and ``last_expiry``.
    """
    quotes = flatten_pairs(flatten_dates(extract_header(raw, carried=["landed_at"])))
    expiry_date = date_add(utc_date(col("landed_at")), rules.expire_after).alias(
        "expiry"
    )
    rate_cols = [rate_column(code) for code in targets]

    def target_expiry(code: str) -> Column:
        latest_expiry = F.max(
            rate_for_target(col("target_currency"), code, col("expiry"))
        )
        return when(count(rate_column(code)) > 0, latest_expiry).otherwise(
            F.max("expiry")
        )

    # Nulls sort first, so the day's expiry is null if any stored rate has no raw quote.
    earliest_expiry = sort_array(array(*map(target_expiry, targets)))[0]
    return (
        staged.select(*DAY_KEY, *rate_cols, lit(True).alias("is_stored"))
        .unionByName(
            quotes.select(*DAY_KEY, "target_currency", expiry_date),
            allowMissingColumns=True,
        )
        .groupBy(*DAY_KEY)
        .agg(F.max("is_stored").alias("is_stored"), earliest_expiry.alias("expiry"))
        .filter("is_stored")
        .groupBy("base_currency", month_start("end_date").alias("rate_month"))
        .agg(
            count("*").alias("stored_days"),
            count_if(col("expiry").isNull()).alias("unbacked_days"),
            F.min("expiry").alias("first_expiry"),
            F.max("expiry").alias("last_expiry"),
        )
    )
