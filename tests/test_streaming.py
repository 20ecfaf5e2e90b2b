"""Tests that streaming jobs write the same output regardless of input order, micro-batch boundaries and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from ratemill.operators.conversion import build_rate_lookup
from ratemill.plans.loads import full_load
from ratemill.queries.reporting_date import RUN_TIME, TODAY
from ratemill.sources.outbox import Outbox
from ratemill.sources.raw_zone import RawZone
from ratemill.sources.staging_table import StagingTable
from ratemill.sources.stored_table import last_version
from ratemill.sources.tables import SCHEMAS, read_table, stream_table, table_path
from ratemill.streaming import operations, rates
from ratemill.streaming.replay import ARRIVAL_COLUMNS, replay_table
from tests.compare import assert_same_rows, run_sql
from tests.frames import land, collect_sorted_rows
from tests.payloads import (
    FILES,
    LATER_FILES,
    RATE_COLUMNS,
    EXPECTED_STAGED_ROWS,
    may_date,
    make_payload,
)

FILE_COUNT = 4


class InputFeed:
    """Randomly splits the input tables into files and writes them to the stream source directories on demand."""

    def __init__(self, spark, data_dir, work_dir):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = work_dir
        self.output = f"{work_dir}/output"

    def deliver(self, *file_ids):
        for name in ARRIVAL_COLUMNS:
            table = pq.read_table(table_path(self.data_dir, name))
            row_file_ids = np.random.default_rng(0).integers(
                FILE_COUNT, size=table.num_rows
            )
            (self.folder / name).mkdir(exist_ok=True)
            for file_id in file_ids:
                pq.write_table(
                    table.filter(row_file_ids == file_id),
                    self.folder / name / f"{file_id}.parquet",
                )

    def stream(self, name):
        two_file_byte_limit = (
            sum(
                (self.folder / name / f"{file_id}.parquet").stat().st_size
                for file_id in range(3)
            )
            - 1
        )
        return stream_table(
            self.spark,
            str(self.folder / name),
            name,
            bytes_per_batch=two_file_byte_limit,
        )

    def staging(self):
        table = StagingTable(self.spark, self.output)
        if not table.exists():
            table.overwrite(read_table(self.spark, self.data_dir, "staged_rates"))
        return table

    def rates(self):
        return build_rate_lookup(
            read_table(self.spark, self.data_dir, "quote_revisions")
        )


JOBS = {
    "stream_staging_load": lambda feed: rates.build_staging_load_job(
        feed.stream("raw_payloads"), feed.staging(), RUN_TIME
    ),
    "stream_latest_quotes": lambda feed: rates.build_latest_quotes_job(
        feed.stream("quote_revisions"), feed.output
    ),
    "stream_currency_summary": lambda feed: rates.build_live_summary_job(
        feed.stream("quote_revisions"), feed.output, TODAY
    ),
    "stream_convert_prices": lambda feed: rates.build_price_conversion_job(
        feed.stream("product_prices"), feed.rates(), feed.output
    ),
    "stream_job_notifications": lambda feed: operations.build_run_outcomes_job(
        feed.stream("job_polls"), feed.output
    ),
    "stream_route_events": lambda feed: operations.build_event_routing_job(
        feed.stream("job_events"), feed.output
    ),
    "stream_hourly_job_status": lambda feed: operations.build_health_metrics_job(
        feed.stream("job_events"), feed.output
    ),
    "stream_alert_incidents": lambda feed: operations.build_alert_incidents_job(
        feed.stream("job_events"), feed.output
    ),
    "stream_request_answers": lambda feed: operations.build_request_responses_job(
        feed.stream("ingest_requests"), feed.stream("provider_responses"), feed.output
    ),
}


def simulate_crash_before_commit(job, batch_id):
    """Delete a batch's commit log entry to simulate a crash between writing its output and the checkpoint commit."""
    for path in Path(job.checkpoint, "commits").iterdir():
        if path.name.strip(".").split(".")[0] == str(batch_id):
            path.unlink()


@pytest.fixture(scope="module")
def results(run_side_by_side, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_with_crash_recovery(session, name):
        (root / name).mkdir()
        session.conf.set("spark.ratemill.tableGrain", "month")
        feed = InputFeed(session, awkward_dir, root / name)
        feed.deliver(0, 1, 2)
        job = JOBS[name](feed)
        job.drain(partitions=2)
        simulate_crash_before_commit(job, 1)
        feed.deliver(3)
        return JOBS[name](feed).drain().toArrow()

    return run_side_by_side(run_with_crash_recovery)


def test_events_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    events = [(0, RUN_TIME, "{}")] * 5000 + [
        (event_id, RUN_TIME, "{}") for event_id in range(1, 100)
    ]
    spark.createDataFrame(events, SCHEMAS["job_events"]).coalesce(2).write.parquet(
        f"{tmp_path}/inbox"
    )
    job = operations.build_event_routing_job(
        stream_table(spark, f"{tmp_path}/inbox", "job_events"), f"{tmp_path}/routes"
    )
    query = job.start(partitions=2)
    query.awaitTermination()
    assert job.read().count() == 100
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        <= 1
    )


def test_event_watermark_bounds_state_size(spark, awkward_dir, tmp_path):
    feed = InputFeed(spark, awkward_dir, tmp_path)
    feed.deliver(*range(FILE_COUNT))
    events_df = stream_table(spark, f"{tmp_path}/job_events", "job_events")
    job = operations.build_health_metrics_job(
        events_df.withWatermark("published_at", "1 hour"), feed.output
    )
    query = job.start(partitions=1)
    query.awaitTermination()
    assert_same_rows(
        job.read().toArrow(), run_sql(awkward_dir, "stream_hourly_job_status")
    )
    assert all(
        state.numRowsRemoved > 5 * state.numRowsTotal
        for state in query.lastProgress.stateOperators
    )


def test_streaming_new_and_overwritten_files_matches_batch_load(spark, tmp_path):
    zone = RawZone(spark, f"{tmp_path}/raw", stands_for="")
    staging = StagingTable(spark, f"{tmp_path}/staging")
    land(zone, FILES)
    job = rates.build_zone_load_job(zone, staging)
    assert collect_sorted_rows(job.drain(), *RATE_COLUMNS) == EXPECTED_STAGED_ROWS

    simulate_crash_before_commit(job, 0)
    overwritten_files = {
        "b revised": make_payload({6: {"USDEUR": 0.25}}),
        "i tied": "{",
        "d loose spelling": "{}",
    }
    land(
        zone,
        {"k": LATER_FILES["k"], "absurd": make_payload({"+123456-01-01": {}}, note="é")}
        | overwritten_files,
    )
    streamed_rows = collect_sorted_rows(
        rates.build_zone_load_job(zone, staging).drain(), *RATE_COLUMNS
    )
    rebuilt_table = StagingTable(spark, f"{tmp_path}/rebuilt")
    full_load(zone, rebuilt_table)
    orphaned_row = EXPECTED_STAGED_ROWS[1]
    assert streamed_rows == sorted(
        [*collect_sorted_rows(rebuilt_table.read(), *RATE_COLUMNS), orphaned_row]
    )
    assert {
        ("CAD", may_date(1), 0.625, None, None),
        ("USD", may_date(2), 0.5, 0.625, 84.0),
    } <= set(streamed_rows)


def test_late_quote_rewrites_only_its_daily_partition(spark, tmp_path):
    def append_and_process_quotes(days, rate):
        rows = [("USD", may_date(day), "EUR", rate, None, RUN_TIME) for day in days]
        spark.createDataFrame(rows, SCHEMAS["quote_revisions"]).write.parquet(
            f"{tmp_path}/inbox", "append"
        )
        quotes_df = stream_table(spark, f"{tmp_path}/inbox", "quote_revisions")
        rates.build_latest_quotes_job(quotes_df, f"{tmp_path}/latest").drain(
            partitions=2
        )
        return set(last_version(spark, f"{tmp_path}/latest").parts.items())

    initial_partitions = append_and_process_quotes(range(1, 9), 1.0)
    assert [
        day for day, _ in append_and_process_quotes([3], 2.0) - initial_partitions
    ] == ["2025-05-03"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_price_conversion_stream_uses_aqe(spark, awkward_dir, tmp_path, capsys):
    feed = InputFeed(spark, awkward_dir, tmp_path)
    feed.deliver(0, 1, 2)
    query = JOBS["stream_convert_prices"](feed).start()
    query.awaitTermination()
    query.explain()
    assert "AdaptiveSparkPlan" in capsys.readouterr().out
    assert {path.name for path in tmp_path.glob("output/output=*")} == {
        "output=converted",
        "output=held",
    }


def test_outbox_routing_tolerates_malformed_messages(spark, tmp_path):
    (tmp_path / "outbox").mkdir()
    # These messages are synthetic, and two are intentionally malformed.
    (tmp_path / "outbox/lines").write_text(
        '{"RunId": "a", "Status": "FAILED"}\n' * 2 + "{cut\n[]\n"
    )
    job = operations.build_event_routing_job(
        Outbox(spark, f"{tmp_path}/outbox").stream(), f"{tmp_path}/routes"
    )
    assert collect_sorted_rows(job.drain(partitions=1), "route") == [
        ("alert",),
        ("none",),
        ("none",),
    ]


@pytest.mark.parametrize("files", [1, 5])
def test_replay_emits_all_rows_across_multiple_batches(
    spark, awkward_dir, tmp_path, files
):
    table_dir = Path(table_path(str(tmp_path), "product_prices"))
    table_dir.mkdir()
    for file_id in range(files):
        shutil.copy(
            table_path(awkward_dir, "product_prices"), table_dir / f"{file_id}.parquet"
        )
    stream_df = replay_table(spark, str(tmp_path), "product_prices").stream
    batch_sizes = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == pq.read_table(table_dir).num_rows
