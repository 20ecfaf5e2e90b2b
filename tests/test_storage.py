"""Tests for stored tables and the shared working directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import date_sub

from ratemill.sources.stored_table import DatedTable, StoredTable
from ratemill.sources.workspace import IntermediateResult, materialize, shared_folder
from tests.frames import collect_sorted_rows

SCHEMA = "day date, key string, value int"
APRIL, MAY = date(2025, 4, 30), date(2025, 5, 1)


@pytest.fixture
def table(spark, tmp_path):
    dated_table = DatedTable(spark, str(tmp_path), SCHEMA, "day")
    dated_table.overwrite(make_df(spark, (APRIL, "a", 1), (MAY, "b", 2)))
    return dated_table


def make_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def get_input_dir(df):
    return Path(urlsplit(df.inputFiles()[0]).path).parent


def test_upsert_rewrites_only_affected_partitions_and_deletes_no_files(
    spark, table, tmp_path
):
    old_version = table.current()
    old_files = set(tmp_path.rglob("*"))
    snapshot_df = table.read()
    table.upsert(make_df(spark, (MAY, "b", 3)), ["day", "key"])
    assert [
        partition
        for partition, path in table.current().parts.items()
        if path != old_version.parts[partition]
    ] == ["2025-05-01"]
    assert old_files < set(tmp_path.rglob("*"))
    assert collect_sorted_rows(table.read(), "value") == [(1,), (3,)]
    assert collect_sorted_rows(snapshot_df, "value") == [(1,), (2,)]


def test_upsert_can_move_key_across_partitions(spark, table):
    with pytest.raises(ValueError, match="reaching_back_to"):
        table.upsert(make_df(spark, (MAY, "a", 3)), ["key"])
    table.upsert(
        make_df(spark, (MAY, "a", 3)), ["key"], reaching_back_to=date_sub("day", 1)
    )
    assert collect_sorted_rows(table.read()) == [(MAY, "a", 3), (MAY, "b", 2)]
    assert len(table.unused_folders()) == 1


def test_commit_based_on_stale_version_is_rejected(spark, table):
    pending_commit = table.prepare_upsert(
        make_df(spark, (MAY, "late", 0)), ["day", "key"]
    )
    DatedTable(spark, table.location, SCHEMA, "day").upsert(
        make_df(spark, (MAY, "first", 0)), ["day", "key"]
    )
    with pytest.raises(FileExistsError):
        table.commit(pending_commit)
    assert collect_sorted_rows(table.read(), "key") == [("a",), ("b",), ("first",)]


def test_null_dates_are_rejected(spark, table):
    with pytest.raises(PySparkException, match="must not be null"):
        table.overwrite(make_df(spark, (None, "a", 1)))
    assert table.read().count() == 2


def test_put_overwrites_existing_partition(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    for partition, value in (("first", 1), ("second", 2), ("second", 3)):
        table.put(partition, make_df(spark, (MAY, partition, value)))
    assert collect_sorted_rows(table.read(), "key", "value") == [
        ("first", 1),
        ("second", 3),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert get_input_dir(materialize(spark.range(3), "numbers")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_intermediate_result_is_deleted_when_replaced_and_on_exit(spark):
    with IntermediateResult("numbers") as intermediate:
        first_df = intermediate.store(spark.range(3))
        second_df = intermediate.store(first_df.union(first_df))
        assert second_df.count() == 6
        assert not get_input_dir(first_df).exists()
    assert not get_input_dir(second_df).exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
