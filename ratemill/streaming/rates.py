"""Keep rate tables up to date from streams of payloads and quotes, and convert prices as they arrive."""

from datetime import date, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when

from ratemill.functions.dates import is_in_dates
from ratemill.operators.conversion import (
    amount_column,
    conversion_outcome,
    convert_prices,
)
from ratemill.operators.marts import (
    DAILY_SUMMARY_WINDOW_DAYS,
    currency_summary,
    filter_trailing_window,
)
from ratemill.operators.quotes import (
    DAY_KEY,
    QUOTE_KEY,
    filter_valid_quotes,
    latest_quotes,
    pivot_rates,
)
from ratemill.operators.staging import DEFAULT_LOOKBACK_DAYS, stage_rates
from ratemill.settings import max_batch_bytes
from ratemill.sources.day_index import DayIndex
from ratemill.sources.files import SharedPath
from ratemill.sources.raw_zone import RawZone
from ratemill.sources.staging_table import FOLLOW_FOLDER, INDEX_FOLDER, StagingTable
from ratemill.sources.stored_table import DatedTable, StoredTable
from ratemill.sources.workspace import passing_scratch
from ratemill.streaming.job import (
    StreamJob,
    build_foreach_batch_job,
    get_checkpoint_path,
    build_upsert_job,
)


def build_staging_load_job(
    raw: DataFrame,
    staging: StagingTable,
    run_time: datetime | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> StreamJob:
    """Build a job that upserts arriving payloads into the staging table, matching an incremental batch load.

    The state holds the latest revision of each rate, so a later file neither erases a rate that it lacks nor
    replaces one with an older revision. Each file must arrive once; use :func:`build_zone_load_job` if files can be
    overwritten.
    """
    cutoff = _get_or_create_cutoff(
        staging, get_checkpoint_path(staging.location), lookback_days
    )
    return build_upsert_job(
        stage_rates(raw, run_time, staging.targets, since=cutoff), staging, DAY_KEY
    )


def build_zone_load_job(
    zone: RawZone,
    staging: StagingTable,
    run_time: datetime | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> StreamJob:
    """Build a job that upserts new and overwritten raw zone files into the staging table, matching a batch load.

    Spark's file source reads each path only once, so the job streams a change log published by the zone's index.
    Each batch recomputes the days that its files contain or used to contain, from all current files for those days.
    Overwritten content therefore leaves no stale values in keys that still have quotes, and replays are idempotent.
    """
    spark = zone.spark
    folder = f"{staging.location}/{FOLLOW_FOLDER}"
    cutoff = _get_or_create_cutoff(staging, folder, lookback_days)
    index = DayIndex(spark, zone, f"{folder}/{INDEX_FOLDER}")
    SharedPath(spark, f"{folder}/changes").make_folder()

    def publish_changes(changed_files: DataFrame) -> None:
        num_batches = 1 + changed_files.agg(F.sum("size_bytes")).first()[
            0
        ] // max_batch_bytes(spark)
        partitioned_files = changed_files.repartitionByRange(
            num_batches, "last_day", "source_file"
        )
        partitioned_files.select("source_file", "days").write.parquet(
            f"{folder}/changes/{uuid4().hex}"
        )

    def discover_changes() -> None:
        with passing_scratch():
            index.refresh(publish_changes)

    def rebuild_days(changed_days: DataFrame, _: int) -> None:
        # Safe to collect: there is at most one row per calendar day.
        if days := [day for (day,) in changed_days.distinct().collect()]:
            with passing_scratch():
                rebuilt_rates = stage_rates(
                    index.on_days(days), run_time, staging.targets
                )
                staging.upsert(
                    rebuilt_rates.filter(is_in_dates(col("end_date"), days)), DAY_KEY
                )

    reader = spark.readStream.schema("days array<date>").options(
        recursiveFileLookup=True, maxFilesPerTrigger=1
    )
    changes = (
        reader.parquet(f"{folder}/changes")
        .select(explode("days").alias("day"))
        .filter(col("day") >= cutoff)
    )
    return StreamJob(
        spark,
        changes.writeStream.foreachBatch(rebuild_days),
        get_checkpoint_path(folder),
        staging.read,
        discover_changes,
    )


def build_latest_quotes_job(
    quotes: DataFrame, location: str, grain: str | None = None
) -> StreamJob:
    """Build a job that maintains the latest rate and last arrival time for each base, day and target.

    The table itself serves as the state: existing rows are deduplicated against the batch like any other revision,
    so replays are idempotent. Each batch is deduplicated first, only its keys are compared, and only the affected
    partitions are rewritten.
    """

    def get_latest_revisions(df: DataFrame) -> DataFrame:
        return latest_quotes(df, last_received_at=F.max("last_received_at"))

    revisions = filter_valid_quotes(quotes).withColumnRenamed(
        "received_at", "last_received_at"
    )
    table = DatedTable(
        quotes.sparkSession,
        location,
        get_latest_revisions(revisions).schema,
        "end_date",
        grain,
    )

    def merge_revisions(existing: DataFrame, updates: DataFrame) -> DataFrame:
        latest_revisions = get_latest_revisions(
            existing.join(updates, QUOTE_KEY, "left_semi").unionByName(updates)
        )
        return existing.join(updates, QUOTE_KEY, "left_anti").unionByName(
            latest_revisions
        )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        table.commit(
            table.prepare_merge(get_latest_revisions(batch_df), merge_revisions)
        )

    return build_foreach_batch_job(
        revisions, "append", merge_batch, location, table.read
    )


def build_live_summary_job(
    quotes: DataFrame,
    location: str,
    today: date | None = None,
    window_days: int = DAILY_SUMMARY_WINDOW_DAYS,
    grain: str | None = None,
) -> StreamJob:
    """Build a job that refreshes the currency summary after every batch of quotes.

    A running minimum cannot retract a value, so the job stores the window's latest daily rates and recomputes the
    summary from them. Superseded rates therefore do not affect the result.
    """
    spark = quotes.sparkSession
    daily_rates = pivot_rates(filter_trailing_window(quotes, window_days, today))
    daily_table = DatedTable(
        spark, f"{location}/days", daily_rates.schema, "end_date", grain
    )

    def compute_summary() -> DataFrame:
        return currency_summary(daily_table.read(), today, window_days)

    summary_table = StoredTable(spark, f"{location}/summary", compute_summary().schema)

    def refresh_summary(batch_df: DataFrame, _: int) -> None:
        daily_table.upsert(batch_df, DAY_KEY)
        summary_table.put("all", compute_summary().hint("rebalance"))

    return build_foreach_batch_job(
        daily_rates, "update", refresh_summary, location, summary_table.read
    )


def build_price_conversion_job(
    prices: DataFrame, rates: DataFrame, location: str, target: str = "EUR"
) -> StreamJob:
    """Append converted prices to the folder ``output=converted``, and the others, with the reason, to ``output=held``.

    ``rates`` is a static rate lookup. Held prices keep all their columns, so they can be fed in again. The job has no
    state, so Spark still plans it adaptively, and splits a hot currency when the rates are too large to broadcast.
    """
    spark = prices.sparkSession
    conversions = convert_prices(prices, rates, target).select(
        *prices.columns,
        "currency_code",
        amount_column(target),
        conversion_outcome(target).alias("outcome"),
    )
    routed_prices = conversions.withColumn(
        "output", when(col("outcome") == "converted", "converted").otherwise("held")
    )
    writer = (
        routed_prices.writeStream.format("parquet")
        .partitionBy("output")
        .option("path", location)
    )
    read_output = partial(spark.read.schema(routed_prices.schema).parquet, location)
    return StreamJob(spark, writer, get_checkpoint_path(location), read_output)


def _get_or_create_cutoff(
    staging: StagingTable, folder: str, lookback_days: int
) -> date:
    """Return the cutoff, persisted on first use. If it advanced with the table, later batches could lose days."""
    cutoff_file = SharedPath(staging.spark, f"{folder}/cutoff")
    if not cutoff_file.exists():
        cutoff_file.create(staging.cutoff(lookback_days).isoformat().encode())
    return date.fromisoformat(cutoff_file.read().decode())
