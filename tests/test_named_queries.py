"""Compare each named query with its reference SQL, run by DuckDB on the same tables."""

from typing import NamedTuple

import pytest

from ratemill.queries.catalog import named_queries
from ratemill.queries.sql import has_sql
from ratemill.settings import MAX_TASK_LINKS, MIN_SLICE_ROWS, TILE_ROWS
from tests.compare import assert_same_rows, run_sql


class QueryCase(NamedTuple):
    name: str
    tables: str
    setting: tuple[str, str] = ("spark.sql.session.timeZone", "UTC")

    def __str__(self) -> str:
        return self.name


QUERIES_WITH_SQL = [name for name in named_queries() if has_sql(name)]
ANSI_DISABLED_CONF = ("spark.sql.ansi.enabled", "false")
NON_UTC_TIMEZONE_CONF = ("spark.sql.session.timeZone", "Pacific/Chatham")

# Queries that switch plans for large groups, keyed by a threshold low enough for the edge-case tables to exceed.
LARGE_GROUP_PLANS = {
    (MIN_SLICE_ROWS.key, "3"): (
        "convert_prices_as_known",
        "job_failure_streaks",
        "job_run_statistics",
        "overlapping_runs",
        "product_price_spread",
        "rate_revision_history",
        "storage_by_action",
    ),
    (TILE_ROWS.key, "2"): ("cross_rates", "currency_correlations"),
    (MAX_TASK_LINKS.key, "14"): ("conversion_routes", "currency_islands"),
    ("spark.sql.autoBroadcastJoinThreshold", "-1"): (
        "convert_prices",
        "triangular_consistency",
    ),
}


@pytest.fixture(scope="module")
def results(run_side_by_side, sample_dir, awkward_dir, empty_dir):
    data_dirs = {"realistic": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def run_spark_and_duckdb(session, case):
        session.conf.set(*case.setting)
        data_dir = data_dirs[case.tables]
        return named_queries()[case.name](session, data_dir).toArrow(), run_sql(
            data_dir, case.name
        )

    return run_side_by_side(run_spark_and_duckdb)


@pytest.mark.parametrize(
    "case",
    [
        QueryCase(name, "awkward", limit)
        for limit, names in LARGE_GROUP_PLANS.items()
        for name in names
    ],
    ids=str,
)
def test_large_group_plans_match_reference_sql(results, case):
    assert_same_rows(*results[case].result())
