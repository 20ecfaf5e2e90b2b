"""Tests for approximate queries, compared with exact brute-force results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit

from ratemill.models.neighbours import find_similar_currencies
from ratemill.operators import sketches
from ratemill.plans.archives import store_coverage_sketches
from ratemill.queries import learning, statistics
from ratemill.settings import TILE_ROWS
from ratemill.sources.tables import read_table, table_path
from tests.compare import run_sql
from tests.frames import collect_sorted_rows


def assert_quantiles(values, estimates, probabilities, rank_error):
    """Assert that each estimate is an input value whose rank is within tolerance of the requested quantile."""
    sorted_values = sorted(values)
    tolerance = rank_error * len(values) + 1
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= probability * len(values) <= max_rank + tolerance


def test_rate_quantiles(spark, data_dir):
    rates_by_pair = defaultdict(list)
    for quote in pq.read_table(table_path(data_dir, "quote_revisions")).to_pylist():
        if 0 < (quote["rate"] or 0) < np.inf:
            rates_by_pair[quote["base_currency"], quote["target_currency"]].append(
                quote["rate"]
            )
    actual = collect_sorted_rows(statistics.approx_rate_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*pair, len(values)) for pair, values in rates_by_pair.items()
    )
    for base, target, _, *estimates in actual:
        assert_quantiles(
            rates_by_pair[base, target], estimates, (0.05, 0.5, 0.95), 0.01
        )


def test_latency_percentiles(spark, data_dir):
    calls_pdf = (
        pq.read_table(table_path(data_dir, "provider_responses"))
        .to_pandas()
        .drop_duplicates()
    )
    latencies = defaultdict(list)
    for call in calls_pdf.dropna(subset="latency_ms").itertuples():
        latencies[(call.chunk_end - call.chunk_start).days + 1].append(call.latency_ms)
    actual = collect_sorted_rows(statistics.approx_latency_percentiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (chunk_days, len(values)) for chunk_days, values in latencies.items()
    )
    for chunk_days, _, *estimates in actual:
        assert_quantiles(latencies[chunk_days], estimates, (0.5, 0.95, 0.99), 0.002)


def test_quote_coverage(spark, data_dir):
    keys_by_period = defaultdict(list)
    for quote in run_sql(data_dir, "well_formed_quotes").to_pylist():
        for period in (
            "all",
            f"{quote['received_at']:%Y}",
            f"{quote['received_at']:%Y-%m}",
        ):
            keys_by_period[period].append(
                (quote["base_currency"], quote["target_currency"], quote["end_date"])
            )
    actual = collect_sorted_rows(statistics.approx_quote_coverage(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (period, len(keys)) for period, keys in keys_by_period.items()
    )
    for period, _, distinct_pairs, distinct_pair_days in actual:
        assert distinct_pairs == pytest.approx(
            len({key[:2] for key in keys_by_period[period]}), rel=0.05, abs=3
        )
        assert distinct_pair_days == pytest.approx(
            len(set(keys_by_period[period])), rel=0.05, abs=3
        )


def test_merged_delivery_sketches_match_full_computation(spark, awkward_dir, tmp_path):
    quotes_df = read_table(spark, awkward_dir, "quote_revisions")
    is_early = col("received_at") < datetime(2025, 6, 15, tzinfo=UTC)
    for delivery_id, predicate in (
        ("early", is_early),
        ("late", ~is_early),
        ("late", ~is_early),
    ):
        sketches_df = store_coverage_sketches(
            quotes_df.where(predicate), str(tmp_path), delivery_id
        )
    assert collect_sorted_rows(
        sketches.quote_coverage(sketches_df)
    ) == collect_sorted_rows(statistics.approx_quote_coverage(spark, awkward_dir))


def test_sketches_stay_accurate_when_group_exceeds_sketch_capacity(spark):
    row_count, row_id = 300_000, col("id")
    quotes_df = spark.range(row_count, numPartitions=16).select(
        lit("USD").alias("base_currency"),
        lit("EUR").alias("target_currency"),
        date_from_unix_date((row_id / 2).cast("int")).alias("end_date"),
        (row_id * 7919 % row_count + 1.0).alias("rate"),
        (
            lit(datetime(2025, 1, 1, tzinfo=UTC))
            + lit(timedelta(days=40)) * (row_id % 2)
        ).alias("received_at"),
    )
    ((*_, p05, p50, p95),) = collect_sorted_rows(
        sketches.approx_rate_quantiles(quotes_df)
    )
    assert_quantiles(range(1, row_count + 1), (p05, p50, p95), (0.05, 0.5, 0.95), 0.01)
    coverage_df = sketches.quote_coverage(sketches.monthly_coverage_sketches(quotes_df))
    assert (
        collect_sorted_rows(coverage_df, "distinct_pairs", "distinct_pair_days")
        == [(1, pytest.approx(row_count / 2, rel=0.05))] * 4
    )


def assert_near_true_neighbours(actual, moves_pdf):
    vectors = moves_pdf.pivot(
        index="base_currency", columns="end_date", values="move"
    ).fillna(0)
    vectors = vectors[(vectors != 0).sum(axis=1) >= 20]
    unit_vectors = vectors.to_numpy() / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = pd.DataFrame(
        unit_vectors @ unit_vectors.T, vectors.index, vectors.index
    )
    ranks = range(1, min(4, len(vectors)))
    assert [row[:2] for row in actual] == [
        (base, rank) for base in sorted(vectors.index) for rank in ranks
    ]
    assert len(
        {(base, neighbour) for base, _, neighbour, _ in actual if neighbour != base}
    ) == len(actual)
    assert [row[3] for row in actual] == pytest.approx(
        [similarities.at[base, neighbour] for base, _, neighbour, _ in actual]
    )
    num_within_tolerance = sum(
        similarity >= np.sort(similarities[base])[-1 - rank] - 0.05
        for base, rank, _, similarity in actual
    )
    assert num_within_tolerance >= 0.9 * len(actual)


def test_similar_currencies(spark, data_dir):
    moves_pdf = run_sql(data_dir, "daily_moves").to_pandas()
    recent_pdf = moves_pdf[
        (moves_pdf["target_currency"] == "EUR")
        & (moves_pdf["end_date"] >= date(2025, 4, 12))
    ]
    assert_near_true_neighbours(
        collect_sorted_rows(learning.approx_similar_currencies(spark, data_dir)),
        recent_pdf,
    )


def test_similarity_search_handles_pegged_and_uncorrelated_currencies_across_tile_sizes(
    spark, set_conf
):
    rng, num_days = np.random.default_rng(0), 60
    pegged = np.tile(rng.normal(size=num_days), (300, 1))
    correlated = np.repeat(rng.normal(size=(10, num_days)), 30, axis=0) + rng.normal(
        size=(300, num_days)
    )
    vectors = np.vstack([pegged, correlated, rng.normal(size=(300, num_days))]) / 100
    moves_pdf = pd.DataFrame(
        [
            (f"B{base}", date(2025, 1, 1) + timedelta(days=day), move)
            for (base, day), move in np.ndenumerate(vectors)
        ],
        columns=["base_currency", "end_date", "move"],
    )
    actual = collect_sorted_rows(
        find_similar_currencies(spark.createDataFrame(moves_pdf))
    )
    assert_near_true_neighbours(actual, moves_pdf)
    set_conf(TILE_ROWS.key, 64)
    assert [
        row[:3]
        for row in collect_sorted_rows(
            find_similar_currencies(spark.createDataFrame(moves_pdf))
        )
    ] == [row[:3] for row in actual]
