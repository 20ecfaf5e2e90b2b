"""Build the staging table (one row per base and day) from payloads, and determine which rows a load may change."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    struct,
    when,
)

from ratemill.functions.codes import DEFAULT_TARGETS
from ratemill.functions.dates import resolve_run_time
from ratemill.functions.rates import rate_column
from ratemill.operators.payloads import flatten_quotes
from ratemill.operators.quotes import TIME_AND_FILE_PRECEDENCE, DAY_KEY, pivot_rates

# Incremental loads look back this many days from the high-water mark. An empty table uses the default mark.
DEFAULT_LOOKBACK_DAYS = 1
DEFAULT_HIGH_WATER_MARK = date(1900, 1, 1)


def staging_schema(targets: Sequence[str] = DEFAULT_TARGETS) -> str:
    rate_fields = ", ".join(f"{rate_column(code)} double" for code in targets)
    return f"start_date date, end_date date, base_currency string, {rate_fields}, loaded_at timestamp"


def stage_rates(
    raw: DataFrame,
    loaded_at: datetime | None = None,
    targets: Sequence[str] = DEFAULT_TARGETS,
    since: date | None = None,
    until: date | None = None,
    accept_rates: bool = False,
) -> DataFrame:
    """Build staging rows from raw payloads: flatten, clean, keep each quote's latest revision, and pivot.

    Timestamp ties are broken by the greatest file name, then the greatest rate, so the result does not
    depend on file order. ``since`` and ``until`` are inclusive bounds on the rate date.
    """
    quotes = flatten_quotes(raw, since, until, accept_rates=accept_rates)
    load_time = lit(resolve_run_time(loaded_at)) if loaded_at else current_timestamp()
    return pivot_rates(quotes, targets, TIME_AND_FILE_PRECEDENCE).withColumn(
        "loaded_at", load_time
    )


def high_water_mark(staged: DataFrame) -> DataFrame:
    """Return a single row with the latest stored date across all bases."""
    return staged.agg(
        coalesce(F.max("end_date"), lit(DEFAULT_HIGH_WATER_MARK)).alias(
            "high_water_mark"
        )
    )


def incremental_cutoff(
    staged: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> date:
    """Return the earliest date an incremental load may change: the high-water mark minus the lookback.

    This is computed eagerly because the load needs a literal date to skip older payloads without parsing them.
    """
    if lookback_days < 0:
        raise ValueError(f"The lookback must not be negative, but is {lookback_days}")
    (latest_date,) = high_water_mark(staged).first()
    return latest_date - timedelta(days=lookback_days)


def deduplicate_staging(
    staged: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Keep the most recently loaded row per base and day, counting dropped duplicates in ``removed_rows``.

    Ties on load time are broken by the rates, so the result is deterministic.
    """
    row = struct("loaded_at", *map(rate_column, targets), "start_date")
    return (
        staged.groupBy(*DAY_KEY)
        .agg(F.max(row).alias("kept"), (count("*") - 1).alias("removed_rows"))
        .select(*DAY_KEY, "kept.*", "removed_rows")
        .select(*staged.columns, "removed_rows")
    )


def compare_with_stored(
    rebuilt: DataFrame,
    staged: DataFrame,
    how: str,
    targets: Sequence[str] = DEFAULT_TARGETS,
) -> DataFrame:
    """Join rebuilt staging rows to the stored rows with the same key.

    Adds ``stored_rows`` and ``agrees``, which is true if every stored row matches the rebuilt rates under null-safe
    equality. Stored rows are aggregated to one per key first, so duplicate keys cannot fan out the join.
    """
    rate_cols = [rate_column(code) for code in targets]

    def is_uniform(name: str) -> Column:
        return (count(name) == 0) | (
            (count(name) == count("*")) & (F.min(name) == F.max(name))
        )

    stored = staged.groupBy(*DAY_KEY).agg(
        count("*").alias("stored_rows"),
        when(
            array_min(array(*map(is_uniform, rate_cols))), array(*map(F.max, rate_cols))
        ).alias("stored_rates"),
    )
    return (
        rebuilt.join(stored, DAY_KEY, how)
        .withColumn("agrees", col("stored_rates").eqNullSafe(array(*rate_cols)))
        .fillna(0, ["stored_rows"])
        .drop("stored_rates")
    )


def classify_changes(
    candidates: DataFrame, staged: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS
) -> DataFrame:
    """Add ``change_type``, classifying each merge candidate as inserted, unchanged or updated."""
    change_type = (
        when(col("stored_rows") == 0, "inserted")
        .when((col("stored_rows") == 1) & col("agrees"), "unchanged")
        .otherwise("updated")
    )
    compared = compare_with_stored(candidates, staged, "left", targets)
    return compared.select(*candidates.columns, change_type.alias("change_type"))
