"""Tests for building, merging and repairing the staging table."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, datediff, raise_error, try_parse_json, when

from ratemill.operators.merge import upsert
from ratemill.operators.payloads import flatten_quotes, prefilter_by_date_range
from ratemill.operators.staging import stage_rates
from ratemill.operators.staging_audits import rebuild_horizon
from ratemill.plans import archives, loads
from ratemill.sources.raw_tables import RawTable
from ratemill.sources.staging_table import StagingTable
from ratemill.sources.stored_table import GRAINS, StoredTable
from tests.frames import make_raw_source, raw_table, collect_sorted_rows
from tests.payloads import (
    FILES,
    FIRST_RUN,
    LATER_FILES,
    EXPECTED_MERGED_ROWS,
    RATE_COLUMNS,
    SECOND_RUN,
    EXPECTED_STAGED_ROWS,
    may_date,
    make_payload,
)


@pytest.fixture
def staging(spark, tmp_path):
    table = StagingTable(spark, f"{tmp_path}/staging")
    loads.incremental_load(make_raw_source(spark, FILES), table, FIRST_RUN)
    return table


@pytest.fixture
def all_files(spark):
    return make_raw_source(spark, FILES | LATER_FILES)


def test_initial_load_keeps_latest_valid_quotes(staging):
    assert collect_sorted_rows(staging.read(), *RATE_COLUMNS) == EXPECTED_STAGED_ROWS
    assert set(
        collect_sorted_rows(
            staging.read().select(datediff("end_date", "start_date"), "loaded_at")
        )
    ) == {(1, FIRST_RUN)}


def test_stage_rates_accepts_variant_payloads(spark):
    variant_df = raw_table(spark, FILES).select(
        "source_file", try_parse_json("raw_data").alias("value_json")
    )
    assert (
        collect_sorted_rows(stage_rates(variant_df, since=may_date(2)), *RATE_COLUMNS)
        == EXPECTED_STAGED_ROWS[3:]
    )


def test_stage_rates_supports_rates_field_and_custom_targets(spark):
    staged_df = stage_rates(
        raw_table(spark, FILES),
        targets=["JPY", "EUR"],
        since=may_date(4),
        accept_rates=True,
    )
    assert collect_sorted_rows(staged_df, "end_date", "jpy_rate", "eur_rate") == [
        (may_date(4), 144.0, None),
        (may_date(5), None, 0.875),
    ]


def test_base_prefix_is_not_stripped_from_codes_in_rates_field(spark):
    payload = '{"base": "EUR", "rates": {"2025-05-01": {"EUR": 1.0, "EURGBP": 9.0, "inr": 95.0}}}'
    staged_df = stage_rates(raw_table(spark, {"plain": payload}), accept_rates=True)
    assert collect_sorted_rows(staged_df, *RATE_COLUMNS) == [
        ("EUR", may_date(1), 1.0, None, 95.0)
    ]


def test_rebuild_horizon_ends_at_earliest_rate_expiry(spark):
    def make_raw_row(landing_day, quotes_by_day):
        return (
            str(landing_day),
            datetime(2025, 6, landing_day, tzinfo=UTC),
            make_payload(quotes_by_day),
        )

    raw_rows = [
        make_raw_row(1, {1: {"EUR": 1, "GBP": 1}, 2: {"JPY": 1}, 3: {"EUR": 1}}),
        make_raw_row(5, {1: {"EUR": 1}}),
        make_raw_row(9, {1: {"JPY": 1}, 4: {"JPY": 1}}),
    ]
    raw_df = spark.createDataFrame(
        raw_rows, "source_file string, landed_at timestamp, raw_data string"
    )
    rates_by_day = {
        1: (1.0, 1.0),
        2: (1.0, None),
        3: (1.0, 1.0),
        4: (None, None),
        5: (None, None),
    }
    schema = "base_currency string, end_date date, eur_rate double, gbp_rate double"
    staged_df = spark.createDataFrame(
        [("USD", may_date(day), *rates) for day, rates in rates_by_day.items()], schema
    )
    horizon_df = rebuild_horizon(raw_df, staged_df, targets=["EUR", "GBP"])
    assert collect_sorted_rows(horizon_df) == [
        ("USD", may_date(1), 5, 3, date(2026, 6, 1), date(2026, 6, 9))
    ]


def test_prefilter_skips_payloads_with_no_dates_in_range(spark):
    files = {
        "around": make_payload({1: {"EUR": 1}, 9: {"EUR": 1}}, end_date="2025-05-04"),
        "escaped": '{"quotes": {"2025\\u002d05-0\\u0034": {"EUR": 2}}}',
        "spaced": '{"quotes": {"2025-05-03"\r\n\t : {"EUR": 3}}}',
    }
    raw_df = raw_table(spark, files)
    assert collect_sorted_rows(
        prefilter_by_date_range(raw_df, may_date(3), may_date(4)), "source_file"
    ) == [("escaped",), ("spaced",)]
    assert collect_sorted_rows(
        flatten_quotes(raw_df, may_date(3), may_date(4)), "end_date", "rate"
    ) == [(may_date(3), 3.0), (may_date(4), 2.0)]


def test_upsert_replaces_entire_rows_and_preserves_unmatched_duplicates(spark):
    target_df = spark.createDataFrame(
        [(1.0, "a"), (2.0, "a"), (3.0, "b"), (3.0, "b")], "rate double, key string"
    )
    updates_df = spark.createDataFrame(
        [("a", None), ("c", 4.0)], "key string, rate double"
    )
    merged_df = upsert(target_df, updates_df, ["key"])
    assert collect_sorted_rows(merged_df) == [
        (None, "a"),
        (3.0, "b"),
        (3.0, "b"),
        (4.0, "c"),
    ]
    assert collect_sorted_rows(
        upsert(merged_df, updates_df, ["key"])
    ) == collect_sorted_rows(merged_df)


@pytest.mark.parametrize("grain", GRAINS)
def test_incremental_load_updates_only_dates_on_or_after_cutoff(
    spark, tmp_path, all_files, grain
):
    loads.full_load(
        make_raw_source(spark, FILES),
        StagingTable(spark, str(tmp_path), grain=grain),
        FIRST_RUN,
    )
    for _ in range(2):
        reopened = StagingTable(spark, str(tmp_path))
        loads.incremental_load(all_files, reopened, SECOND_RUN)
        assert (
            collect_sorted_rows(reopened.read(), *RATE_COLUMNS) == EXPECTED_MERGED_ROWS
        )
    rewritten_df = reopened.read().filter(col("loaded_at") == SECOND_RUN)
    assert collect_sorted_rows(rewritten_df, "end_date") == [
        (may_date(3),),
        (may_date(4),),
        (may_date(5),),
    ]


@pytest.mark.parametrize("option", [{"lookback_days": 2}, {"full_refresh": True}])
def test_longer_lookback_or_full_refresh_applies_older_corrections(
    staging, all_files, option
):
    loads.incremental_load(all_files, staging, SECOND_RUN, **option)
    corrected_df = staging.read_between(may_date(2), may_date(2))
    assert collect_sorted_rows(corrected_df, "base_currency", "eur_rate") == [
        ("CHF", 1.125),
        ("USD", 2.0),
    ]


def test_changing_target_currencies_requires_full_load(spark, staging, all_files):
    jpy_staging = StagingTable(spark, staging.location, ["JPY", "EUR"])
    with pytest.raises(ValueError, match="has the columns"):
        loads.incremental_load(all_files, jpy_staging)
    loads.full_load(all_files, jpy_staging)
    reopened = StagingTable(spark, staging.location)
    assert reopened.targets == ("JPY", "EUR")
    assert collect_sorted_rows(
        reopened.read_between(may_date(4), may_date(4)), "jpy_rate"
    ) == [(144.0,)]


def test_failed_or_uncommitted_loads_leave_table_unchanged(staging, all_files):
    failing_expr = when(col("source_file") == "k", raise_error("stopped")).otherwise(
        col("raw_data")
    )
    with pytest.raises(PySparkException, match="stopped"):
        loads.full_load(
            RawTable(all_files.rows.withColumn("raw_data", failing_expr)),
            staging,
            SECOND_RUN,
        )
    loads.prepare_incremental_load(all_files, staging, SECOND_RUN)

    reopened = StagingTable(staging.spark, staging.location)
    assert collect_sorted_rows(reopened.read(), *RATE_COLUMNS) == EXPECTED_STAGED_ROWS
    loads.incremental_load(all_files, reopened, SECOND_RUN)
    assert collect_sorted_rows(staging.read(), *RATE_COLUMNS) == EXPECTED_MERGED_ROWS


def test_backfill_applies_old_corrections_and_preserves_dates_without_source_files(
    spark, staging
):
    raw_source = make_raw_source(
        spark,
        {
            name: payload
            for name, payload in (FILES | LATER_FILES).items()
            if "tied" not in name
        },
    )
    merged_df = loads.backfill_merge(
        raw_source, staging, may_date(1), may_date(2), SECOND_RUN
    )
    assert collect_sorted_rows(
        merged_df, "base_currency", "end_date", "change_type", "loaded_at"
    ) == [
        ("CHF", may_date(1), "unchanged", FIRST_RUN),
        ("CHF", may_date(2), "inserted", SECOND_RUN),
        ("USD", may_date(1), "unchanged", FIRST_RUN),
        ("USD", may_date(2), "updated", SECOND_RUN),
    ]
    assert EXPECTED_STAGED_ROWS[0] in collect_sorted_rows(staging.read(), *RATE_COLUMNS)
    rerun_df = loads.backfill_merge(
        raw_source, staging, may_date(1), may_date(2), SECOND_RUN
    )
    assert set(collect_sorted_rows(rerun_df, "change_type")) == {("unchanged",)}


def test_repair_duplicate_keys_quarantines_exactly_the_removed_rows(spark, tmp_path):
    def make_row(day, rate, loaded_at):
        return may_date(day - 1), may_date(day), "USD", rate, None, None, loaded_at

    latest_row = make_row(2, 1.0, SECOND_RUN)
    stale_row = make_row(2, 9.0, FIRST_RUN)
    unique_row = make_row(3, 2.0, FIRST_RUN)
    staging = StagingTable(spark, f"{tmp_path}/staging")
    staging.overwrite(
        spark.createDataFrame(
            [latest_row] * 3 + [stale_row, unique_row], staging.schema
        )
    )
    quarantine = StoredTable(
        spark, f"{tmp_path}/quarantine", f"{staging.schema.toDDL()}, copies bigint"
    )

    assert collect_sorted_rows(
        loads.repair_duplicate_keys(staging, quarantine.location)
    ) == [(*latest_row, 3), (*unique_row, 0)]
    assert collect_sorted_rows(
        loads.repair_duplicate_keys(staging, quarantine.location)
    ) == [(*latest_row, 0), (*unique_row, 0)]
    assert collect_sorted_rows(quarantine.read()) == [(*latest_row, 2), (*stale_row, 1)]


def test_compaction_retains_quotes_from_expired_files(spark, tmp_path, all_files):
    archives.compact_raw_zone(raw_table(spark, FILES), f"{tmp_path}/in_steps")
    incremental_df = archives.compact_raw_zone(
        raw_table(spark, LATER_FILES), f"{tmp_path}/in_steps"
    )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        archives.compact_raw_zone(all_files.scan(), f"{tmp_path}/at_once")
    )


def test_rejected_records_are_quarantined_with_raw_values(spark, tmp_path):
    assert collect_sorted_rows(
        archives.quarantine_rejects(raw_table(spark, FILES), str(tmp_path))
    )[:5] == [
        ("b revised", "2025-05-02", "USDGBP", "bad_rate", '"n/a"'),
        ("d loose spelling", "2025-05-02", None, "bad_day", "7"),
        ("e bad entries", "2025-02-30", None, "bad_date", '{"USDEUR":1}'),
        ("e bad entries", "2025-05-03", "USDGBP", "bad_rate", "true"),
        ("e bad entries", "2025-05-03", "USDINR", "bad_rate", "null"),
    ]
