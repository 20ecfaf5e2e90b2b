"""Test the CLI commands, from ingestion through to dashboard queries."""

import shutil

import pytest

from ratemill.cli import main
from ratemill.plans.loads import full_load
from ratemill.queries.catalog import PARSERS, named_queries, get_query_parameters
from ratemill.sources.staging_table import StagingTable
from ratemill.sources.tables import SCHEMAS, table_path
from tests.compare import assert_same_rows, run_sql
from tests.frames import make_raw_source, collect_sorted_rows
from tests.payloads import FILES, FIRST_RUN, may_date, make_payload


def test_ingest_accepts_single_request_as_arguments(spark, tmp_path):
    response = (
        1,
        may_date(1),
        may_date(2),
        1,
        FIRST_RUN,
        5,
        200,
        make_payload({1: {"EUR": 1}}),
    )
    spark.createDataFrame([response], SCHEMAS["provider_responses"]).write.parquet(
        f"{tmp_path}/answers"
    )
    request_args = [
        "--output-root=s3://bucket/raw/",
        "--start=2025-05-02",
        "--end=2025-05-01",
    ]
    assert (
        main(
            [
                "ingest",
                f"--raw={tmp_path}",
                f"--responses={tmp_path}/answers",
                *request_args,
            ]
        )
        == 0
    )
    assert (
        tmp_path
        / "bucket/raw/year=2025/month=05/timeframe_2025-05-01_to_2025-05-02.json"
    ).exists()


def test_maintenance_commands_support_custom_target_currencies(spark, tmp_path, capsys):
    raw_arg = f"--raw={tmp_path}/raw"
    staging_args = [f"--staging={tmp_path}/staging", "--targets=jpy", "--database=yen"]
    spark.sql("CREATE DATABASE yen")
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/a.json").write_text(make_payload({9: {"JPY": 144}}))
    assert main(["follow", raw_arg, *staging_args]) == 0
    (tmp_path / "raw/b.json").write_text(
        make_payload({1: {"JPY": 141}, 2: {"JPY": 142}, 10: {"JPY": 145}})
    )
    assert (
        main(["transform", raw_arg, *staging_args, f"--reports={tmp_path}/reports"])
        == 0
    )
    assert (
        main(
            [
                "backfill",
                raw_arg,
                *staging_args,
                "--first=2025-05-02",
                "--last=2025-05-03",
            ]
        )
        == 0
    )
    assert "inserted" in capsys.readouterr().out
    assert main(["repair", *staging_args, f"--quarantine={tmp_path}/quarantine"]) == 0
    assert main(["unused", *staging_args]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1
    assert (
        main(["catalog", raw_arg, f"--table={tmp_path}/raw-table", "--database=yen"])
        == 0
    )
    assert collect_sorted_rows(
        spark.newSession().table("yen.raw_rates"), "source_file"
    ) == [("s3://a.json",), ("s3://b.json",)]
    assert main(["compact", raw_arg, f"--archive={tmp_path}/archive"]) == 0

    staged_df = spark.table("yen.stg_currency")
    assert collect_sorted_rows(staged_df, "end_date", "jpy_rate") == [
        (may_date(2), 142.0),
        (may_date(9), 144.0),
        (may_date(10), 145.0),
    ]


@pytest.mark.parametrize("by_name", [False, True])
def test_transform_reads_payloads_from_parquet_table(
    spark, sample_dir, tmp_path, by_name
):
    raw_path = table_path(sample_dir, "raw_payloads")
    staging = StagingTable(spark, f"{tmp_path}/staging")
    spark.read.parquet(raw_path).createOrReplaceTempView("payloads")
    source_arg = "--raw-name=payloads" if by_name else f"--raw-table={raw_path}"
    location_args = [
        source_arg,
        f"--staging={staging.location}",
        f"--reports={tmp_path}/reports",
    ]
    main(["transform", *location_args, "--run-time=2025-07-11T02:00", "--grain=month"])
    assert_same_rows(staging.read().toArrow(), run_sql(sample_dir, "staging_full_load"))


def test_route_consumes_events_published_by_notify(spark, sample_dir, tmp_path):
    outbox_arg = f"--outbox={tmp_path}/outbox"
    for _ in range(2):
        assert (
            main(["notify", "--polls", table_path(sample_dir, "job_polls"), outbox_arg])
            == 0
        )
        assert main(["route", outbox_arg, f"--routes={tmp_path}/routes"]) == 0
    expected = run_sql(sample_dir, "run_status_to_route")
    routed_df = spark.read.parquet(f"{tmp_path}/routes").withColumnRenamed(
        "event_id", "run_id"
    )
    assert_same_rows(routed_df.select(*expected.column_names).toArrow(), expected)


def test_route_partitions_output_by_route(spark, sample_dir, tmp_path):
    (tmp_path / "events").mkdir()
    shutil.copy(table_path(sample_dir, "job_events"), tmp_path / "events")
    assert (
        main(["route", f"--events={tmp_path}/events", f"--routes={tmp_path}/routes"])
        == 0
    )
    assert {path.name for path in tmp_path.glob("routes/route=*")} == {
        "route=alert",
        "route=downstream",
        "route=none",
    }


def test_named_query_accepts_parameters_and_reads_staging_table(spark, tmp_path):
    full_load(
        make_raw_source(spark, FILES), StagingTable(spark, f"{tmp_path}/staged_rates")
    )
    query_args = [
        "--set=today=2025-05-31",
        "--set=start=2025-05-02",
        "--set=end=2025-05-02",
        "--set=targets=INR,EUR",
    ]
    assert (
        main(
            [
                "query",
                "trend_series",
                f"--data={tmp_path}",
                *query_args,
                f"--output={tmp_path}/chart",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/chart"), "rate") == [
        (0.9375,),
        (84.0,),
    ]
    with pytest.raises(ValueError, match="not .'colour'"):
        main(["query", "trend_series", f"--data={tmp_path}", "--set=colour=red"])


def test_named_queries_have_docstrings_and_parsable_parameters():
    for query in named_queries().values():
        assert query.__doc__
        assert {
            type(default) for default in get_query_parameters(query).values()
        } <= PARSERS.keys()
