"""Tests for fitted models against dense NumPy solutions, synthetic ground truth and held-out data."""

from datetime import UTC, date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, format_string, lit, when

from ratemill.models import anomalies, factors, fetch_failures, regressions
from ratemill.models.clusters import cluster_currencies
from ratemill.operators import series
from ratemill.operators.graph.valuations import consistent_valuations
from ratemill.queries import learning, quotes
from ratemill.settings import MAX_TASK_LINKS, MIN_SLICE_ROWS
from ratemill.sources.tables import SCHEMAS, read_table
from tests.compare import connect, run_sql
from tests.frames import collect_sorted_rows

START = datetime(2025, 1, 1, tzinfo=UTC)
ANCHOR_CURRENCIES = ["USD", "GBP", "INR"]


def date_from_offset(offset: int) -> date:
    return START.date() + timedelta(days=offset)


def approx_sorted_rows(rows):
    def approx_if_numeric(value):
        return (
            pytest.approx(value, rel=1e-6, abs=1e-9)
            if isinstance(value, float | int)
            else value
        )

    return [tuple(map(approx_if_numeric, row)) for row in sorted(rows)]


def test_basket_weights_match_least_squares(spark, data_dir):
    moves_pdf = (
        run_sql(data_dir, "daily_moves").to_pandas().query("target_currency == 'EUR'")
    )
    pivoted_pdf = moves_pdf.pivot(
        index="end_date", columns="base_currency", values="move"
    )
    expected = []
    for base in pivoted_pdf.columns.difference(["EUR", *ANCHOR_CURRENCIES]):
        samples = pivoted_pdf[[base, *ANCHOR_CURRENCIES]].dropna()
        weights, _, rank, _ = np.linalg.lstsq(samples[ANCHOR_CURRENCIES], samples[base])
        if len(samples) >= 10 and rank == 3:
            rmse = np.sqrt(
                np.mean((samples[base] - samples[ANCHOR_CURRENCIES] @ weights) ** 2)
            )
            expected.append(
                (base, len(samples), weights[0], 1 - weights.sum(), *weights[1:], rmse)
            )
    assert collect_sorted_rows(
        learning.basket_weights(spark, data_dir)
    ) == approx_sorted_rows(expected)


@pytest.mark.parametrize(
    ("inr_follows_usd", "expected"),
    [(False, [("PEG", 20, 0.5, 0.3, 0.2, 0, 0)]), (True, [])],
)
def test_recovers_known_basket_weights_unless_anchors_are_collinear(
    spark, inr_follows_usd, expected
):
    usd, gbp, inr = np.random.default_rng(0).normal(0, 0.01, (3, 20))
    moves_by_base = {
        "USD": usd,
        "GBP": gbp,
        "INR": 3 * usd if inr_follows_usd else inr,
        "PEG": 0.5 * usd + 0.2 * gbp,
    }
    rows = [
        (base, date_from_offset(day), float(move))
        for base, moves in moves_by_base.items()
        for day, move in enumerate(moves)
    ]
    moves_df = spark.createDataFrame(
        rows, "base_currency string, end_date date, move double"
    )
    assert collect_sorted_rows(
        regressions.fit_basket_weights(moves_df)
    ) == approx_sorted_rows(expected)


def compute_dense_valuations(edges_pdf):
    expected = []
    for day, day_edges in edges_pdf.groupby("end_date"):
        connected, pairs = {"USD"}, [
            set(pair)
            for pair in zip(day_edges["base"], day_edges["target"], strict=True)
        ]
        while (
            frontier := set().union(*(pair for pair in pairs if pair & connected))
            - connected
        ):
            connected |= frontier
        day_edges, codes = day_edges[day_edges["base"].isin(connected)], [
            "USD",
            *sorted(connected - {"USD"}),
        ]
        if len(day_edges):
            incidence_matrix = np.column_stack(
                [
                    1.0 * (day_edges["base"] == code) - (day_edges["target"] == code)
                    for code in codes
                ]
            )
            usd_values = np.exp(
                [
                    0,
                    *np.linalg.lstsq(
                        incidence_matrix[:, 1:], np.log(day_edges["rate"])
                    )[0],
                ]
            )
            expected += [
                (day, *row)
                for row in zip(
                    codes, usd_values, np.abs(incidence_matrix).sum(axis=0), strict=True
                )
            ]
    return approx_sorted_rows(expected)


def test_valuations_match_least_squares(spark, data_dir):
    expected = compute_dense_valuations(
        run_sql(data_dir, "conversion_links").to_pandas()
    )
    assert (
        collect_sorted_rows(quotes.consistent_valuations(spark, data_dir)) == expected
    )


def test_valuations_match_least_squares_when_graph_exceeds_task_limit(spark, set_conf):
    set_conf(MAX_TASK_LINKS.key, 2)
    daily_edges = [
        "USD>A A>USD A>B B>USD C>B X>Y P>A P>B Q>A B>Q R>A R>B B>R",
        "A>USD A>EUR B>USD B>EUR C>USD C>EUR",
        "A>USD A>P A>Q B>USD B>P B>Q",
        "A>USD",
        "X>Y Y>Z Z>X",
    ]
    rows = [
        (date_from_offset(day), *edge.split(">"))
        for day, edges in enumerate(daily_edges)
        for edge in edges.split()
    ]
    edges_pdf = pd.DataFrame(rows, columns=["end_date", "base", "target"])
    edges_pdf["rate"] = np.exp(np.random.default_rng(0).normal(size=len(edges_pdf)))
    edges_df = spark.createDataFrame(edges_pdf).toDF(
        "end_date", "base_currency", "target_currency", "rate"
    )
    assert collect_sorted_rows(
        consistent_valuations(edges_df)
    ) == compute_dense_valuations(edges_pdf)


def compute_dense_factors(moves_pdf):
    pivoted_pdf = moves_pdf.pivot(
        index="end_date", columns="code", values="move"
    ).fillna(0)
    if pivoted_pdf.empty:
        return []
    _, singular_values, components = np.linalg.svd(
        pivoted_pdf - pivoted_pdf.mean(), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return approx_sorted_rows(
        (
            i + 1,
            code,
            loading * np.sign(component[np.abs(component).argmax()]),
            variance_ratios[i],
        )
        for i, component in enumerate(components[:3])
        for code, loading in zip(pivoted_pdf.columns, component, strict=True)
    )


def test_factors_match_principal_components(spark, data_dir):
    expected = compute_dense_factors(run_sql(data_dir, "usd_moves").to_pandas())
    assert collect_sorted_rows(learning.market_factors(spark, data_dir)) == expected


@pytest.mark.parametrize(("currencies", "days"), [(40, 9), (10, 9), (9, 9), (2, 9)])
def test_factors_match_principal_components_across_currency_counts(
    spark, currencies, days
):
    cells = np.ndenumerate(
        np.random.default_rng(0).normal(0.002, 0.01, (currencies, days))
    )
    rows = [
        (f"C{code}", date_from_offset(day), move)
        for (code, day), move in cells
        if (code + day) % 7
    ]
    moves_pdf = pd.DataFrame(rows, columns=["code", "end_date", "move"])
    factors_df = factors.compute_market_factors(
        spark.createDataFrame(moves_pdf).withColumnRenamed("code", "target_currency")
    )
    assert collect_sorted_rows(factors_df) == compute_dense_factors(moves_pdf)


@pytest.mark.parametrize(("currencies", "days"), [(3, 5), (5, 2), (1_025, 2), (4, 1)])
def test_rank_deficient_moves_yield_three_orthonormal_factors(spark, currencies, days):
    rows = [
        (f"C{code}", date_from_offset(day), (day + 1) * (code + 1) / 1e4)
        for code, day in np.ndindex(currencies, days)
    ]
    moves_df = spark.createDataFrame(
        rows, "target_currency string, end_date date, move double"
    )
    factors_pdf = factors.compute_market_factors(moves_df).toPandas()
    loadings = factors_pdf.pivot(
        index="currency_code", columns="factor_no", values="loading"
    ).to_numpy()
    assert loadings.shape == (currencies, 3)
    assert loadings.T @ loadings == pytest.approx(np.eye(3), abs=1e-9)
    assert list(
        factors_pdf.groupby("factor_no")["variance_share"].max()
    ) == pytest.approx([min(days - 1, 1), 0, 0], abs=1e-9)


def test_four_distinct_points_yield_four_clusters_despite_skew(spark):
    magnitudes = [0.0] * 200 + [1e-7, 1e-4, 1e-1]
    rows = [(f"B{base}", "EUR", magnitude) for base, magnitude in enumerate(magnitudes)]
    moves_df = spark.createDataFrame(
        rows, "base_currency string, target_currency string, move double"
    )
    clusters_df = cluster_currencies(moves_df, min_moves=1, targets=["EUR"])
    assert set(collect_sorted_rows(clusters_df, "cluster_no", "eur_move")) == set(
        enumerate(magnitudes[-4:])
    )


def test_clusters_are_compact_and_assign_points_to_nearest_centroid(spark, data_dir):
    moves_pdf = (
        run_sql(data_dir, "daily_moves")
        .to_pandas()
        .assign(size=lambda pdf: pdf["move"].abs())
    )
    magnitudes = moves_pdf.groupby(["base_currency", "target_currency"])["size"]
    expected_features = magnitudes.mean()[magnitudes.count() >= 10].unstack().dropna()
    actual = collect_sorted_rows(learning.currency_clusters(spark, data_dir))
    assert [row[:4] for row in actual] == approx_sorted_rows(
        expected_features.itertuples(name=None)
    )
    if actual:
        labels = np.array([row[4] for row in actual])
        features = np.array([row[1:4] for row in actual])
        assert set(labels) == {0, 1, 2, 3}
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(4)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).all()
        assert (
            squared_distances.min(axis=1).sum()
            <= 0.5 * ((features - features.mean(axis=0)) ** 2).sum()
        )
        assert (np.diff(centroids.sum(axis=1)) > 0).all()


def compute_roc_auc(predictions_pdf):
    scores = predictions_pdf["failure_probability"].to_numpy()
    labels = predictions_pdf["failed"].to_numpy()
    positive_scores = scores[labels]
    negative_scores = scores[~labels]
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_failure_model_scores_every_held_out_call(spark, data_dir):
    calls_pdf = run_sql(data_dir, "judged_calls").to_pandas()
    held_out_pdf = calls_pdf[calls_pdf["received_at"] >= learning.FAILURE_TEST_START]
    predictions_pdf = learning.fetch_failure_model(spark, data_dir).toPandas()
    assert (len(predictions_pdf), predictions_pdf["failed"].sum()) == (
        len(held_out_pdf),
        (held_out_pdf["action"] == "fail").sum(),
    )
    assert predictions_pdf["failure_probability"].between(0, 1).all()


def test_failure_model_is_accurate_on_held_out_calls(spark, large_sample_dir):
    predictions_pdf = learning.fetch_failure_model(spark, large_sample_dir).toPandas()
    assert compute_roc_auc(predictions_pdf) >= 0.7
    assert predictions_pdf["failure_probability"].mean() == pytest.approx(
        predictions_pdf["failed"].mean(), abs=0.1
    )


def test_failure_model_has_no_label_leakage_from_test_period(spark):
    cutoff = START + timedelta(days=20)
    rows = [
        (
            n,
            date_from_offset(0),
            date_from_offset(n % 31),
            1,
            START + timedelta(hours=n),
            n % 24 < 6,
        )
        for n in range(720)
    ]
    schema = "request_id long, chunk_start date, chunk_end date, attempt int, received_at timestamp, at_night boolean"

    def predict(is_failure):
        calls_df = spark.createDataFrame(rows, schema).withColumn(
            "action", when(is_failure, "fail").otherwise("land")
        )
        return (
            fetch_failures.predict_failures(calls_df, cutoff)
            .orderBy("request_id")
            .toPandas()
        )

    baseline_pdf = predict(col("at_night"))
    flipped_labels_pdf = predict(col("at_night") == (col("received_at") < cutoff))
    assert compute_roc_auc(baseline_pdf) == 1
    assert list(flipped_labels_pdf["failure_probability"]) == pytest.approx(
        list(baseline_pdf["failure_probability"])
    )


def test_anomaly_model_flags_glitches_but_not_devaluation(spark):
    rng = np.random.default_rng(0)
    bases = "ABCDEF"
    targets = ("USD", "EUR", "GBP", "INR")
    daily_values = {
        code: np.exp(rng.normal(0, 0.003, 60).cumsum()) for code in (*bases, *targets)
    }
    daily_values["A"][50:] /= 2
    glitches = {
        ("B", date_from_offset(45), "EUR"): 10.0,
        ("C", date_from_offset(55), "INR"): 0.85,
        ("A", date_from_offset(51), "GBP"): 2.0,
    }

    def make_quote(base, day, target, multiplier=1.0):
        rate = (
            daily_values[base][day]
            / daily_values[target][day]
            * glitches.get((base, date_from_offset(day), target), multiplier)
        )
        return (
            base,
            date_from_offset(day),
            target,
            float(rate),
            None,
            START + timedelta(days=day),
        )

    rows = [
        make_quote(base, day, target)
        for base in bases
        for day in range(60)
        for target in targets
    ]
    rows += [
        make_quote("D", 58, "USD", np.nan),
        make_quote("D", 58, "USD", -1.0),
        make_quote("D", 58, "E"),
    ]
    scored_df = anomalies.score_quotes(
        spark.createDataFrame(rows, SCHEMAS["quote_revisions"]),
        START + timedelta(days=40),
    )
    counts = dict(collect_sorted_rows(scored_df.groupBy("verdict").count()))
    assert counts == {
        "normal": 20 * 24 - 3,
        "glitch": 3,
        "invalid_rate": 2,
        "no_history": 1,
    }
    assert [
        row[:3] for row in collect_sorted_rows(scored_df.where("verdict = 'glitch'"))
    ] == sorted(glitches)


@pytest.mark.parametrize("slice_rows", [MIN_SLICE_ROWS.default, 7])
def test_related_move_is_point_in_time_median_of_related_pairs(
    spark, set_conf, slice_rows
):
    set_conf(MIN_SLICE_ROWS.key, slice_rows)
    rng, rows = np.random.default_rng(0), []
    for target, trend in {"USD": 1, "EUR": -1, "GBP": 0, "INR": 0}.items():
        for base, minute in enumerate(rng.integers(0, 80, 120).tolist()):
            move = (
                float(trend * minute + rng.integers(-20, 20))
                if rng.random() < 0.9
                else None
            )
            rows.append(
                (
                    f"B{base}",
                    target,
                    date_from_offset(0),
                    START + timedelta(minutes=minute),
                    move,
                )
            )

    def compute_median_as_of(row, key_index):
        known_moves = sorted(
            other[4]
            for other in rows
            if other[key_index] == row[key_index]
            and other[3] <= row[3]
            and other[4] is not None
        )
        return (
            known_moves[len(known_moves) // 2]
            if len(known_moves) >= anomalies.MIN_RELATED_PAIRS
            else 0.0
        )

    schema = "base_currency string, target_currency string, end_date date, first_received_at timestamp, move double"
    related_moves_df = anomalies.with_related_moves(spark.createDataFrame(rows, schema))
    expected = sorted(
        (*row[:2], compute_median_as_of(row, 0), compute_median_as_of(row, 1))
        for row in rows
    )
    assert (
        collect_sorted_rows(
            related_moves_df,
            "base_currency",
            "target_currency",
            "base_move",
            "target_move",
        )
        == expected
    )


def test_anomaly_model_detects_injected_glitches_with_few_false_positives(
    spark, sample_dir
):
    revisions_df = read_table(spark, sample_dir, "quote_revisions")
    scoring_start = learning.ANOMALY_SCORING_START
    injected_at = scoring_start + timedelta(days=365)
    # Inject anomalies by redelivering every recent quote with its rate inflated by 50%.
    injected_df = revisions_df.where(col("received_at") >= scoring_start).withColumns(
        {"rate": col("rate") * 1.5, "received_at": lit(injected_at)}
    )
    scored_df = anomalies.score_quotes(
        revisions_df.union(injected_df), scoring_start
    ).where(col("anomaly_score").isNotNull())
    flagged_fraction = avg((col("verdict") == "glitch").cast("int")).alias("share")
    flagged_fractions = dict(
        collect_sorted_rows(
            scored_df.groupBy((col("received_at") == injected_at).alias("planted")).agg(
                flagged_fraction
            )
        )
    )
    assert flagged_fractions[True] > 0.98
    assert flagged_fractions[False] < 0.01


def test_anomaly_model_classifies_every_incoming_quote(spark, data_dir):
    verdicts = collect_sorted_rows(
        learning.quote_anomaly_model(spark, data_dir), "verdict", "anomaly_score"
    )
    with connect(data_dir) as connection:
        incoming_quotes = connection.sql(
            "FROM quote_revisions WHERE received_at >= '2025-06-01'"
        ).to_arrow_table()
    assert len(verdicts) == incoming_quotes.num_rows
    assert all(
        score >= 0 if verdict in ("normal", "glitch") else score is None
        for verdict, score in verdicts
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_anomaly_scores_have_no_lookahead_bias(spark, request, tables):
    revisions_df = read_table(spark, request.getfixturevalue(tables), "quote_revisions")
    scoring_start = learning.ANOMALY_SCORING_START
    is_early = col("received_at") < scoring_start + timedelta(days=20, hours=3)

    def collect_early_scores(quotes_df):
        rounded_cols = {
            name: format_string("%.6e", name) for name in ("rate", "expected_rate")
        }
        scored_df = anomalies.score_quotes(quotes_df, scoring_start).where(is_early)
        return collect_sorted_rows(
            scored_df.withColumns(
                rounded_cols | {"anomaly_score": F.round("anomaly_score", 5)}
            )
        )

    assert collect_early_scores(revisions_df) == collect_early_scores(
        revisions_df.where(is_early)
    )


@pytest.mark.parametrize("extreme", [1e300, 1e-300])
def test_smoothing_is_numerically_stable_for_extreme_rates(spark, extreme):
    rates = pd.Series([extreme] * 400 + [1.0] * 200 + [extreme] + [1.0] * 200)
    rows = [("USD", "EUR", date_from_offset(day), rate) for day, rate in rates.items()]
    rates_df = spark.createDataFrame(
        rows, "base_currency string, target_currency string, end_date date, rate double"
    )
    smoothed_pdf = series.smoothed_rates(rates_df).orderBy("end_date").toPandas()
    assert list(
        smoothed_pdf["fast_rate"] / rates.ewm(alpha=0.2, adjust=False).mean()
    ) == pytest.approx([1] * len(rates))


@pytest.mark.parametrize("fast", [0.2, 0.9])
def test_smoothing_matches_recursive_ewma_over_long_history(spark, fast):
    rates = pd.Series(np.exp(np.random.default_rng(0).normal(0, 1, 4000)))
    rows = [
        ("USD", "EUR", date_from_offset(2 * day), rate) for day, rate in rates.items()
    ]
    rates_df = spark.createDataFrame(
        rows, "base_currency string, target_currency string, end_date date, rate double"
    )
    smoothed_pdf = (
        series.smoothed_rates(rates_df, fast, 0.001).orderBy("end_date").toPandas()
    )
    for col_name, alpha in (("fast_rate", fast), ("slow_rate", 0.001)):
        assert list(smoothed_pdf[col_name]) == pytest.approx(
            list(rates.ewm(alpha=alpha, adjust=False).mean()), rel=1e-11
        )
