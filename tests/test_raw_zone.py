"""Tests for landing, listing, indexing and publishing raw files. All payloads, valid or malformed, are synthetic."""

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ratemill.plans import loads
from ratemill.sources import zone_files
from ratemill.sources.day_index import DayIndex
from ratemill.sources.raw_tables import CatalogRawTable, RawTable
from ratemill.sources.raw_zone import RawZone
from ratemill.sources.staging_table import StagingTable
from tests.frames import land, collect_sorted_rows
from tests.payloads import FIRST_RUN, RATE_COLUMNS, SECOND_RUN, may_date, make_payload

MAY_FILE = "s3://b/raw/year=2025/month=05/a.json"
JUNE_FILE = "s3://b/raw/year=2025/month=06/a.json"


class SpyZone(RawZone):
    """RawZone spy that records which files are passed to ``read``."""

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.opened = set()

    def read(self, files_df):
        self.opened |= {
            name for (name,) in collect_sorted_rows(files_df, "source_file")
        }
        return super().read(files_df)


def test_file_names_and_contents_round_trip_without_path_traversal(spark, tmp_path):
    files = {
        MAY_FILE: '{\n"é": 1\r\n}\n',
        "s3://../../up.json": "{cut",
        "s3://b//_hidden/.a b+%41*[?]{:}#\x00!/~escaped~x/a._COPYING_": "null",
        "s3://b/" + "long!" * 100: "[" + "1," * 100_000 + "1]",
        "s3://b/" + "🙂" * 300 + "/": "1",
    }
    zone = RawZone(spark, f"{tmp_path}/nested/a zone")
    land(zone, files)
    scanned_df = zone.scan()
    assert dict(collect_sorted_rows(scanned_df, "source_file", "raw_data")) == files
    assert collect_sorted_rows(scanned_df.filter("parsed IS NULL"), "raw_data") == [
        ("{cut",)
    ]
    assert all(
        path.is_relative_to(zone.folder)
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


def test_externally_written_file_names_are_not_decoded(spark, tmp_path):
    names = ["a b.json", "a%20b.json", "a+b.json", "~a.json"]
    for name in names:
        (tmp_path / name).write_text("{}")
    assert collect_sorted_rows(
        RawZone(spark, str(tmp_path), "").listing(), "source_file"
    ) == [(name,) for name in names]


def test_long_non_ascii_file_name_preserves_tiebreak_order(spark, tmp_path):
    zone = RawZone(spark, f"{tmp_path}/raw")
    staging = StagingTable(spark, f"{tmp_path}/staging")
    land(
        zone,
        {
            f"s3://{'為' * 100}/a.json": make_payload({1: {"EUR": 2}}),
            "s3://z/a.json": make_payload({1: {"EUR": 1}}),
        },
    )
    loads.full_load(zone, staging)
    assert collect_sorted_rows(staging.read(), "eur_rate") == [(2.0,)]


def test_listing_is_complete_when_directories_exceed_per_task_limit(spark, tmp_path):
    names = {f"{i % 70}/{i}/a.json" for i in range(4_596)}
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).touch()
    assert collect_sorted_rows(
        RawZone(spark, str(tmp_path), "").listing(), "source_file"
    ) == [(name,) for name in sorted(names)]


def test_month_directories_under_one_root_are_listed_in_parallel(spark, tmp_path):
    month_dirs = [
        f"b/raw/{year}/{month}" for year in (2024, 2025) for month in range(1, 13)
    ]
    names = [
        "a.json",
        "b/a.json",
        *(f"{month_dir}/{i}.json" for month_dir in month_dirs for i in range(3)),
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    listing_df = RawZone(spark, str(tmp_path), "").listing()
    assert collect_sorted_rows(listing_df, "source_file") == [
        (name,) for name in sorted(names)
    ]
    # Each task writes its listing to a separate Parquet file, so counts per file are counts per task.
    task_counts_df = (
        spark.read.parquet(*listing_df.inputFiles())
        .filter("NOT is_folder")
        .groupBy("_metadata.file_path")
        .count()
    )
    assert task_counts_df.agg(F.max("count")).first()[0] < len(names) / 2


def test_scan_raises_when_zone_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no raw zone"):
        RawZone(spark, f"{tmp_path}/mistyped").scan()


def test_paths_outside_zone_are_rejected(spark, tmp_path):
    with pytest.raises(PySparkException, match="outside the zone"):
        land(RawZone(spark, str(tmp_path), stands_for="s3://other/"), {MAY_FILE: "{}"})


def test_failed_landing_leaves_no_partial_files_and_can_be_retried(spark, tmp_path):
    zone = RawZone(spark, str(tmp_path))
    files = {MAY_FILE: "[1]", JUNE_FILE: "[2]"}
    conflicting_dir = tmp_path / JUNE_FILE.removeprefix("s3://")
    conflicting_dir.mkdir(parents=True)
    with pytest.raises(PySparkException, match="directory"):
        land(zone, files)
    assert set(collect_sorted_rows(zone.scan(), "source_file", "raw_data")) <= {
        (MAY_FILE, "[1]")
    }

    conflicting_dir.rmdir()
    land(zone, files)
    assert dict(collect_sorted_rows(zone.scan(), "source_file", "raw_data")) == files
    assert [path.name for path in tmp_path.glob("b/**/*") if path.is_file()] == [
        "a.json",
        "a.json",
    ]


def test_object_store_writes_skip_temp_files(tmp_path, monkeypatch):
    store = SubTreeFileSystem(str(tmp_path.parent), LocalFileSystem())
    monkeypatch.setattr(
        zone_files, "task_store", {"s3a://b": (store, tmp_path.name)}.get
    )
    monkeypatch.setattr(zone_files, "OBJECT_STORES", (store.type_name,))
    names = [f"{i}.json" for i in range(100)]
    input_batch = pa.record_batch(
        {"file_path": names, "stored_as": names, "body": names}
    )
    (result_batch,) = zone_files.write_files("s3a://b", iter([input_batch]))
    assert result_batch.to_pydict() == {"file_path": names, "is_refused": [False] * 100}
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        name: name for name in names
    }


def test_incremental_load_skips_unchanged_files_with_only_dates_before_cutoff(
    spark, tmp_path
):
    zone = SpyZone(spark, f"{tmp_path}/raw", "")
    staging = StagingTable(spark, f"{tmp_path}/staging")
    wrong_partition_path = "year=2020/month=01/misfiled"
    escaped_payload = '{"quotes": {"2025-05-2\\u0030": {"INR": 80}}}'
    old_files = {
        "old": make_payload({1: {"EUR": 1}}),
        "overwritten": make_payload({2: {"EUR": 1}}),
        "broken": "{",
    }
    land(
        zone,
        old_files
        | {
            wrong_partition_path: make_payload({3: {"EUR": 1}, 20: {"EUR": 0.9}}),
            "escaped": escaped_payload,
        },
    )
    loads.full_load(zone, staging, FIRST_RUN)
    loads.incremental_load(zone, staging, FIRST_RUN)

    land(
        zone,
        {
            "overwritten": make_payload({21: {"EUR": 3}}),
            "new": make_payload({20: {"GBP": 2}, "2099-01-01": {"EUR": 4}}),
        },
    )
    zone.opened.clear()
    loads.incremental_load(zone, staging, SECOND_RUN)
    assert zone.opened == {wrong_partition_path, "escaped", "overwritten", "new"}
    merged_df = staging.read_between(may_date(20), may_date(31))
    assert collect_sorted_rows(merged_df, *RATE_COLUMNS) == [
        ("USD", may_date(20), 0.9, 2.0, 80.0),
        ("USD", may_date(21), 3.0, None, None),
    ]
    assert staging.cutoff(0).year == 2099


def test_index_refresh_drops_expired_files_and_is_noop_when_unchanged(spark, tmp_path):
    zone = RawZone(spark, f"{tmp_path}/raw", "")
    land(
        zone,
        {
            "expiring": make_payload({1: {"EUR": 1}}),
            "staying": make_payload({2: {"EUR": 1}, "2025-02-30": {}}),
        },
    )
    index = DayIndex(spark, zone, f"{tmp_path}/index")
    index.refresh()
    (tmp_path / "raw/expiring").unlink()
    assert collect_sorted_rows(index.between(may_date(1)), "source_file") == [
        ("staying",)
    ]
    for _ in range(2):
        index.refresh()
    assert collect_sorted_rows(index.table.read(), "source_file", "days") == [
        ("staying", [may_date(2)])
    ]
    assert index.table.current().number == 2


def test_min_landed_at_filter_is_pushed_down_to_raw_table_scan(spark, tmp_path, capsys):
    rows = [
        ("old", FIRST_RUN, make_payload({1: {"EUR": 1}})),
        ("new", SECOND_RUN, make_payload({5: {"EUR": 1}})),
    ]
    schema = "source_file string, landed_at timestamp, raw_data string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/t")
    index = DayIndex(
        spark, RawTable(spark.read.parquet(f"{tmp_path}/t")), f"{tmp_path}/index"
    )
    index.refresh()
    filtered_df = index.between(may_date(3))
    assert collect_sorted_rows(filtered_df, "source_file") == [("new",)]
    filtered_df.explain("formatted")
    assert "GreaterThanOrEqual(landed_at,2025-05-0" in capsys.readouterr().out


def test_file_changes_are_visible_to_other_sessions_after_refresh(spark, tmp_path):
    zone = RawZone(spark, f"{tmp_path}/raw")
    other_session = spark.newSession()

    def read_from_other_session():
        return collect_sorted_rows(
            other_session.sql("SELECT raw_data, parsed IS NULL FROM default.raw_files")
        )

    land(zone, {MAY_FILE: "1", "s3://b/expiring": "2", "s3://b/broken": "{"})
    CatalogRawTable(zone, f"{tmp_path}/table").register("default.raw_files")
    land(zone, {MAY_FILE: "3", JUNE_FILE: "4"})
    (tmp_path / "raw/b/expiring").unlink()
    assert read_from_other_session() == [("1", False), ("2", False), ("{", True)]

    reopened = CatalogRawTable(zone, f"{tmp_path}/table")
    for _ in range(2):
        reopened.refresh()
        assert read_from_other_session() == [("3", False), ("4", False), ("{", True)]
    assert reopened.current().number == 2


def test_refresh_discovers_new_catalog_table_partitions(spark, tmp_path):
    spark.sql(
        f"CREATE TABLE listed (raw_data string, year int) USING text PARTITIONED BY (year) LOCATION '{tmp_path}'"
    )
    (tmp_path / "year=2025").mkdir()
    (tmp_path / "year=2025/a.json").write_text("{}")
    assert spark.table("listed").isEmpty()
    assert collect_sorted_rows(RawTable.refreshed(spark, "listed").scan()) == [
        ("{}", 2025)
    ]

    (tmp_path / "year=2025").rename(tmp_path / "year=2024")
    assert collect_sorted_rows(
        RawTable.refreshed(spark, "listed", complete=True).scan()
    ) == [("{}", 2024)]
    assert collect_sorted_rows(spark.sql("SHOW PARTITIONS listed")) == [("year=2024",)]
