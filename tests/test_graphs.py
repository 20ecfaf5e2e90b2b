"""Tests for routes and valuations on hand-computed graphs and on long chains too large for a single task."""

import random

import pytest

from ratemill.operators.graph import valuations
from ratemill.operators.graph.routes import best_conversion_rates, conversion_routes
from ratemill.operators.graph.valuations import consistent_valuations
from ratemill.settings import MAX_TASK_LINKS
from ratemill.sources.workspace import ScratchFolder
from tests.frames import collect_sorted_rows
from tests.payloads import may_date

CHAIN = ["USD", *(f"C{i:04d}" for i in range(1, 1_001))]
# Each currency is alternately worth twice or half as much as the previous one.
CHAIN_EDGES = [
    (CHAIN[i], CHAIN[i - 1], 2.0 if i % 2 else 0.5) for i in range(1, len(CHAIN))
]


def make_edges_df(spark, *daily_edges):
    rows = [
        (may_date(day), *edge)
        for day, edges in enumerate(daily_edges, start=1)
        for edge in edges
    ]
    return spark.createDataFrame(
        rows, "end_date date, base_currency string, target_currency string, rate double"
    )


def approx_rows(rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.fixture
def stored_steps(set_conf, monkeypatch):
    """Force the join-based solvers for every day and record the intermediate tables they write."""
    set_conf(MAX_TASK_LINKS.key, 1)
    written_folders = []
    original_fill = ScratchFolder.fill
    monkeypatch.setattr(
        ScratchFolder,
        "fill",
        lambda folder, rows: written_folders.append(folder)
        or original_fill(folder, rows),
    )
    return written_folders


def test_routes_minimize_hops_break_ties_by_code_and_prefer_quoted_direction(spark):
    edges = [
        ("A", "USD", 2.0),
        ("USD", "A", 0.1),
        ("USD", "B", 0.25),
        ("C", "B", 9.0),
        ("A", "C", 0.5),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            conversion_routes(make_edges_df(spark, [*edges, ("X", "Y", 1.0)]))
        )
    ] == [
        ("A", 1, "USD", 2.0),
        ("B", 1, "USD", 4.0),
        ("C", 2, "A", 4.0),
        ("USD", 0, None, 1.0),
        ("X", None, None, None),
        ("Y", None, None, None),
    ]


def test_best_conversion_rates_allow_indirect_routes_up_to_four_hops(spark):
    core_edges = [
        ("A", "EUR", 1.0),
        ("A", "B", 2.0),
        ("B", "EUR", 3.0),
        ("EUR", "A", 9.0),
    ]
    chain_edges = [("C", "B", 2.0), ("D", "C", 2.0), ("E", "D", 2.0), ("F", "E", 2.0)]
    assert collect_sorted_rows(
        best_conversion_rates(make_edges_df(spark, core_edges + chain_edges)).drop(
            "end_date"
        )
    ) == [
        ("A", 6.0, 1, 1.0),
        ("B", 3.0, 1, 3.0),
        ("C", 6.0, 2, None),
        ("D", 12.0, 3, None),
        ("E", 24.0, 4, None),
    ]


def test_routes_on_long_chain_converge_in_few_iterations(spark, stored_steps):
    routes = collect_sorted_rows(
        conversion_routes(make_edges_df(spark, CHAIN_EDGES)),
        "hops",
        "next_currency",
        "usd_value",
    )
    assert routes == [
        (0, None, 1.0),
        *((hops, CHAIN[hops - 1], 1.0 + hops % 2) for hops in range(1, len(CHAIN))),
    ]
    assert len(stored_steps) < 30


def test_valuations_spread_residual_evenly_over_long_cycle_in_few_iterations(
    spark, stored_steps
):
    cycle_df = make_edges_df(spark, [*CHAIN_EDGES, (CHAIN[-1], "USD", 8.0)])
    expected = {
        code: (1 + i % 2) * 8 ** (i / len(CHAIN)) for i, code in enumerate(CHAIN)
    }
    assert dict(
        collect_sorted_rows(
            consistent_valuations(cycle_df), "currency_code", "usd_value"
        )
    ) == pytest.approx(expected)
    assert len(stored_steps) < 30


@pytest.mark.parametrize("solve", [conversion_routes, consistent_valuations])
def test_join_based_and_single_task_solvers_match_on_trees_cycles_and_disconnected_graphs(
    spark, set_conf, solve
):
    rng = random.Random(0)
    daily_pairs = [
        {tuple(rng.sample(CHAIN[:12], 2)) for _ in range(8 + day // 2)}
        for day in range(25)
    ]
    daily_pairs.append({("X", "Y"), ("Y", "Z"), ("Z", "X"), ("USD", "A")})
    edges_df = make_edges_df(
        spark,
        *(
            [(*pair, rng.uniform(0.5, 2)) for pair in sorted(pairs)]
            for pairs in daily_pairs
        ),
    )
    single_task_rows = collect_sorted_rows(solve(edges_df))
    set_conf(MAX_TASK_LINKS.key, 1)
    assert collect_sorted_rows(solve(edges_df)) == approx_rows(single_task_rows)


def test_valuations_raise_on_non_convergence(spark, stored_steps, monkeypatch):
    monkeypatch.setattr(valuations, "MAX_STEPS_PER_CURRENCY", 0)
    complete_graph = [
        (base, target, 2.0)
        for base in CHAIN[:4]
        for target in CHAIN[:4]
        if base < target
    ]
    with pytest.raises(ArithmeticError, match="do not converge"):
        consistent_valuations(make_edges_df(spark, complete_graph))
