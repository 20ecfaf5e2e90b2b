"""Run the jobs from a shell or a scheduler. The exit status is 1 if a request or a data-quality check failed."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ratemill.functions.codes import DEFAULT_BASE, DEFAULT_TARGETS
from ratemill.functions.dates import resolve_run_time
from ratemill.operators.marts import DAILY_SUMMARY_WINDOW_DAYS
from ratemill.operators.notifications import DEFAULT_ENVIRONMENT, DEFAULT_PROJECT
from ratemill.operators.quality import STAGING_MODEL
from ratemill.operators.staging import DEFAULT_LOOKBACK_DAYS
from ratemill.plans import archives, loads
from ratemill.plans.daily import RAW_TABLE, run_transform
from ratemill.plans.ingest import run_ingest
from ratemill.plans.notify import publish_notifications
from ratemill.plans.views import dashboard_sql, publish_views, view_name
from ratemill.queries.catalog import named_queries, parse_parameters
from ratemill.session import build_session
from ratemill.sources.outbox import Outbox
from ratemill.sources.provider import (
    MAX_CONCURRENT_CALLS,
    HttpTransport,
    LiveProvider,
    RecordedProvider,
)
from ratemill.sources.raw_tables import CatalogRawTable, RawSource, RawTable
from ratemill.sources.raw_zone import RawZone
from ratemill.sources.staging_table import StagingTable
from ratemill.sources.stored_table import GRAINS
from ratemill.sources.tables import SCHEMAS, stream_table
from ratemill.streaming.operations import build_event_routing_job
from ratemill.streaming.rates import build_zone_load_job, build_staging_load_job

Command = Callable[[SparkSession, Namespace], int | None]

# A request that names no currencies gets all those that the staging table needs.
STAGED_CURRENCIES = (DEFAULT_BASE, *DEFAULT_TARGETS)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the command that the arguments name, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratemill").setLevel(logging.INFO)
    return (
        options.run(
            build_session(f"ratemill {options.command}", dict(options.conf)), options
        )
        or 0
    )


def ingest(spark: SparkSession, options: Namespace) -> int:
    """Fetch the requested rates and land them in the raw zone."""
    if options.url:
        provider = LiveProvider(
            HttpTransport(options.url, options.key_variable),
            options.max_concurrent_calls,
        )
    else:
        provider = RecordedProvider(
            _read_table(spark, options.responses, "provider_responses")
        )
    if options.requests:
        requests = _read_table(spark, options.requests, "ingest_requests")
    else:
        typed = (
            options.start,
            options.end,
            options.currencies,
            options.max_days,
            options.output_root,
        )
        requests = spark.createDataFrame(
            [(1, resolve_run_time(), *typed)], SCHEMAS["ingest_requests"]
        )
    run = run_ingest(
        requests, provider, options.raw, default_currencies=STAGED_CURRENCIES
    )
    if run.all_succeeded:
        return 0
    run.outcomes.filter("outcome <> 'succeeded'").show()
    run.missing.select("file_path", "verdict").show(truncate=False)
    return 1


def transform(spark: SparkSession, options: Namespace) -> int:
    """The daily run: merge the raw zone into the staging table, then check it and both marts."""
    run = run_transform(
        _load_raw_source(spark, options),
        _load_staging_table(spark, options),
        options.reports,
        run_time=options.run_time,
        lookback_days=options.lookback_days,
        summary_window_days=options.window_days,
        full_refresh=options.full_refresh,
        database=options.database,
    )
    return 0 if run.checks.all_passed else 1


def follow(spark: SparkSession, options: Namespace) -> None:
    """Merge new and overwritten files into the staging table as a restartable stream."""
    staging = _load_staging_table(spark, options)
    if options.raw:
        job = build_zone_load_job(
            RawZone(spark, options.raw), staging, lookback_days=options.lookback_days
        )
    elif options.raw_name:
        job = build_staging_load_job(
            spark.readStream.table(options.raw_name),
            staging,
            lookback_days=options.lookback_days,
        )
    else:
        payloads = stream_table(spark, options.raw_table, "raw_payloads")
        job = build_staging_load_job(
            payloads, staging, lookback_days=options.lookback_days
        )
    job.run(options.every)


def catalog(spark: SparkSession, options: Namespace) -> None:
    """Publish the raw zone in the catalog as raw_rates, or bring that table up to date."""
    CatalogRawTable(RawZone(spark, options.raw), options.table).register(
        view_name(RAW_TABLE, options.database)
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Merge a past range of days, which the daily run's lookback never reaches."""
    merged = loads.backfill_merge(
        _load_raw_source(spark, options),
        _load_staging_table(spark, options),
        options.first,
        options.last,
    )
    merged.groupBy("change_type").count().show()


def repair(spark: SparkSession, options: Namespace) -> None:
    """Leave one staging row per base and day, and set the others aside."""
    loads.repair_duplicate_keys(_load_staging_table(spark, options), options.quarantine)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Keep the raw zone's winning quotes in a table that outlives the files."""
    archives.compact_raw_zone(_load_raw_source(spark, options).scan(), options.archive)


def unused(spark: SparkSession, options: Namespace) -> None:
    """List the staging table's outdated folders, which may be expired while no job runs."""
    for folder in _load_staging_table(spark, options).unused_folders():
        print(folder)


def notify(spark: SparkSession, options: Namespace) -> None:
    """Publish one message for every ingest run that has ended and has none yet."""
    polls = _read_table(spark, options.polls, "job_polls")
    publish_notifications(
        polls, Outbox(spark, options.outbox), options.project, options.environment
    )


def route(spark: SparkSession, options: Namespace) -> None:
    """Route arriving job notifications to the downstream, alert and other outputs, each exactly once."""
    if options.outbox:
        events = Outbox(spark, options.outbox).stream()
    else:
        events = stream_table(spark, options.events, "job_events")
    build_event_routing_job(events, options.routes).run(options.every)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Answer a query over stg_currency, currency_trend and currency_summary."""
    staging = _load_staging_table(spark, options)
    staging.publish(STAGING_MODEL)
    publish_views(
        spark, STAGING_MODEL, options.today, options.window_days, staging.targets
    )
    _write_or_show(dashboard_sql(spark, options.statement), options.output)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a folder of input tables."""
    chosen = named_queries()[options.name]
    _write_or_show(
        chosen(spark, options.data, **parse_parameters(chosen, dict(options.set))),
        options.output,
    )


def _read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _load_raw_source(spark: SparkSession, options: Namespace) -> RawSource:
    if options.raw:
        return RawZone(spark, options.raw)
    if options.raw_name:
        return RawTable.refreshed(spark, options.raw_name, options.complete)
    return RawTable(_read_table(spark, options.raw_table, "raw_payloads"))


def _load_staging_table(spark: SparkSession, options: Namespace) -> StagingTable:
    staging = StagingTable(spark, options.staging, options.targets, options.grain)
    if options.database:
        staging.publish(view_name(STAGING_MODEL, options.database))
    return staging


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)


def _codes(text: str) -> list[str]:
    return text.upper().split(",")


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    raw, staging, lookback, window, trigger, output = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    payloads = raw.add_mutually_exclusive_group(required=True)
    payloads.add_argument("--raw", help="the raw zone's folder")
    payloads.add_argument(
        "--raw-table", help="a folder of Parquet files that hold the payloads instead"
    )
    payloads.add_argument(
        "--raw-name",
        help="a table in the catalog that holds them; it is refreshed first",
    )
    raw.add_argument(
        "--complete",
        action="store_true",
        help="let that table also forget vanished partitions",
    )
    staging.add_argument(
        "--staging", required=True, help="the staging table's location"
    )
    staging.add_argument(
        "--targets",
        type=_codes,
        help="the currencies of a new table; EUR,GBP,INR by default",
    )
    staging.add_argument(
        "--grain", choices=GRAINS, help="how a new table is divided; by day by default"
    )
    staging.add_argument(
        "--database",
        help="the catalog database in which it is published for dashboards",
    )
    lookback.add_argument(
        "--lookback-days",
        type=int,
        default=DEFAULT_LOOKBACK_DAYS,
        help="days open to corrections",
    )
    window.add_argument(
        "--window-days",
        type=int,
        default=DAILY_SUMMARY_WINDOW_DAYS,
        help="the summary's window",
    )
    trigger.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without it, stop when up to date",
    )
    output.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )

    parser = ArgumentParser(prog="ratemill", description=__doc__)
    pairs = {"action": "append", "type": _pair, "default": [], "metavar": "KEY=VALUE"}
    parser.add_argument("--conf", help="a Spark setting", **pairs)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Command, *shared: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__, parents=shared, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    _add_ingest_options(add(ingest))

    command = add(transform, raw, staging, lookback, window)
    command.add_argument(
        "--reports", required=True, help="the location of the table of check reports"
    )
    command.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the time of the run; now by default",
    )
    command.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the table from the raw zone",
    )

    add(follow, raw, staging, lookback, trigger)

    command = add(catalog)
    command.add_argument("--raw", required=True, help="the raw zone's folder")
    command.add_argument(
        "--table", required=True, help="where the table keeps its rows"
    )
    command.add_argument(
        "--database",
        required=True,
        help="the catalog database in which it is published",
    )

    command = add(backfill, raw, staging)
    command.add_argument("--first", type=date.fromisoformat, required=True)
    command.add_argument("--last", type=date.fromisoformat, required=True)

    add(repair, staging).add_argument(
        "--quarantine", required=True, help="where the removed rows go"
    )
    add(compact, raw).add_argument(
        "--archive", required=True, help="the location of the table of quotes"
    )
    add(unused, staging)

    command = add(notify)
    command.add_argument(
        "--polls", required=True, help="a Parquet table of polled run states"
    )
    command.add_argument(
        "--outbox", required=True, help="the folder of published messages"
    )
    command.add_argument("--project", default=DEFAULT_PROJECT)
    command.add_argument("--environment", default=DEFAULT_ENVIRONMENT)

    command = add(route, trigger)
    events = command.add_mutually_exclusive_group(required=True)
    events.add_argument(
        "--outbox", help="the folder that the notify command publishes to"
    )
    events.add_argument(
        "--events", help="a folder in which Parquet files of events arrive instead"
    )
    command.add_argument(
        "--routes", required=True, help="the folder of the three outputs"
    )

    command = add(sql, staging, window, output)
    command.add_argument("statement")
    command.add_argument(
        "--today",
        type=date.fromisoformat,
        help="the day on which the views' windows end",
    )

    command = add(query, output)
    command.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    command.add_argument("--data", required=True, help="the folder of the input tables")
    command.add_argument(
        "--set", help="one of the query's parameters, as in today=2026-01-31", **pairs
    )
    return parser


def _add_ingest_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--raw", required=True, help="the raw zone's folder, which stands for s3://"
    )
    requests = command.add_mutually_exclusive_group(required=True)
    requests.add_argument("--requests", help="a Parquet table of requests")
    requests.add_argument(
        "--output-root",
        help="make one request, whose files belong under this s3://bucket/prefix",
    )
    command.add_argument("--start", help="its first day; today by default")
    command.add_argument("--end", help="its last day; today by default")
    command.add_argument("--currencies", help="its currencies, as in EUR,GBP,INR")
    command.add_argument(
        "--max-days", help="the most days that one of its calls may ask for"
    )
    provider = command.add_mutually_exclusive_group(required=True)
    provider.add_argument("--url", help="the provider's time-frame endpoint")
    provider.add_argument(
        "--responses", help="a Parquet table of recorded answers to use instead"
    )
    command.add_argument(
        "--key-variable",
        help="the executors' environment variable that holds the access key",
    )
    command.add_argument(
        "--max-concurrent-calls", type=int, default=MAX_CONCURRENT_CALLS
    )
