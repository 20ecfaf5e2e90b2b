"""Compare the triangular consistency check with a brute-force reference on synthetic quotes."""

import random
from itertools import permutations

import pytest

from ratemill.operators.consistency import MAX_PAIRED_QUOTES, triangular_consistency
from ratemill.sources.tables import SCHEMAS
from tests.frames import collect_sorted_rows
from tests.payloads import FIRST_RUN, SECOND_RUN, may_date


def make_quotes_df(spark, rates, *extra_rows):
    rows = [
        (base, may_date(1), target, rate, SECOND_RUN, SECOND_RUN)
        for (base, target), rate in rates.items()
    ]
    return spark.createDataFrame([*rows, *extra_rows], SCHEMAS["quote_revisions"])


def find_inconsistent_triangles(rates):
    return sorted(
        (may_date(1), base, via, target, rates[base, target], implied_rate, ratio)
        for (base, via), (second_leg_base, target) in permutations(rates, 2)
        if second_leg_base == via and (base, target) in rates
        for implied_rate in [rates[base, via] * rates[via, target]]
        if not 0.995 <= (ratio := rates[base, target] / implied_rate) <= 1.005
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_hub_and_non_hub_triangles_are_reported_once_despite_dirty_data(
    spark, set_conf, broadcast_bytes
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = random.Random(0)
    codes = [f"C{n}" for n in range(4 * MAX_PAIRED_QUOTES)]
    rates = {
        (base, target): rng.uniform(0.98, 1.02)
        for n, base in enumerate(codes)
        for target in rng.sample([code for code in codes if code != base], n // 2)
    }
    dirty_rows = [
        (*row, SECOND_RUN)
        for (base, target), rate in rates.items()
        for row in [
            (base, may_date(1), target, rate, SECOND_RUN),
            (base, may_date(1), target, 9.0, FIRST_RUN),
            (base, may_date(1), target, None, SECOND_RUN),
            (base, may_date(2), target, -rate, None),
            (base, None, target, rate, None),
            (None, may_date(1), target, rate, None),
            *(
                (base, may_date(1), invalid_target, rate, None)
                for invalid_target in (None, "", base)
            ),
        ]
    ]
    assert collect_sorted_rows(
        triangular_consistency(make_quotes_df(spark, rates, *dirty_rows))
    ) == find_inconsistent_triangles(rates)


def test_quote_count_join_does_not_shuffle_legs_with_few_hubs(spark, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", 8_192)
    rng = random.Random(0)
    codes = [f"C{n}" for n in range(2_000)]
    rates = {
        pair: rng.uniform(1, 2)
        for code in codes
        for pair in [(code, "USD"), (code, "EUR"), ("USD", code)]
    }
    triangular_consistency(make_quotes_df(spark, rates)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 4
