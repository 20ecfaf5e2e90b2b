"""Test the positive-unlabelled classifier on held-out labels. Low-quality samples are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratemill.llm import queries
from ratemill.llm.kernels.text_features import extract_text_features
from ratemill.llm.quality_classifier import fit_quality_model, score_quality
from ratemill.sources.tables import table_path
from tests.frames import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(word for word in text.split()[:5] for _ in range(20)),
)


def make_mixed_quality_texts(n_good, n_bad):
    texts = [generate_text(seed, 40 + seed % 100) for seed in range(n_good + n_bad)]
    return texts[:n_good] + [
        TEXT_CORRUPTIONS[index % len(TEXT_CORRUPTIONS)](text)
        for index, text in enumerate(texts[n_good:])
    ]


@pytest.mark.parametrize(("good", "bad"), [(540, 60), (240, 360)])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(
    spark, good, bad
):
    documents_df = make_documents_df(
        spark, enumerate(make_mixed_quality_texts(good, bad))
    )
    model = fit_quality_model(
        documents_df,
        documents_df.where(f"doc_id < {good} AND doc_id % 2 = 0"),
        max_positives=100,
    )
    assert model.prior == pytest.approx(good / (good + bad), abs=0.05)
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_quality(documents_df, model), "doc_id", "score"
        )
    ]
    assert min(scores[:good]) > 0.5
    assert max(scores[good:]) < 0.3


@pytest.mark.parametrize("prior", [0.5, 0.95])
def test_weights_minimise_non_negative_risk(spark, prior):
    texts = make_mixed_quality_texts(160, 40)
    n_trusted = 64
    ridge = 0.02
    documents_df = make_documents_df(spark, enumerate(texts))
    model = fit_quality_model(
        documents_df, documents_df.where(f"doc_id < {n_trusted}"), prior, ridge=ridge
    )
    features = np.column_stack(
        [extract_text_features(pa.array(texts).cast(pa.binary())), np.ones(len(texts))]
    )

    def compute_risk(weights):
        positive_loss = np.logaddexp(0, -features @ weights)
        negative_loss = np.logaddexp(0, features @ weights)
        negative_risk = max(
            0, negative_loss.mean() - prior * negative_loss[:n_trusted].mean()
        )
        return (
            prior * positive_loss[:n_trusted].mean()
            + negative_risk
            + ridge / n_trusted**0.5 * weights @ weights / 2
        )

    perturbed_weights = model.weights + np.random.default_rng(0).normal(
        0, 0.1, (500, len(model.weights))
    )
    assert (
        compute_risk(np.array(model.weights))
        <= min(map(compute_risk, perturbed_weights)) + 1e-4
    )


def test_edge_case_texts_and_trusted_ids_produce_valid_probabilities(spark):
    documents_df = make_documents_df(
        spark,
        [
            *enumerate([*EDGE_CASE_TEXTS, *make_mixed_quality_texts(30, 6)]),
            (20, "repeated id"),
            (None, "no id"),
        ],
    )
    trusted_df = make_documents_df(
        spark, [(doc_id, None) for doc_id in (None, 0, 20, 20, 21, 22, 999)]
    )
    scores = dict(
        collect_sorted_rows(
            score_quality(documents_df, fit_quality_model(documents_df, trusted_df)),
            "text",
            "score",
        )
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""]


def test_scores_are_one_half_without_trusted_documents(spark):
    documents_df = make_documents_df(spark, enumerate(make_mixed_quality_texts(3, 3)))
    assert set(
        collect_sorted_rows(
            score_quality(
                documents_df, fit_quality_model(documents_df, documents_df.limit(0))
            ),
            "score",
        )
    ) == {(0.5,)}


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = pq.read_table(table_path(sample_dir, "labels")).to_pandas()
    is_held_out = labels["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    predictions = collect_by_id(
        queries.quality_scores(spark, sample_dir), "held_out", "predicted", "score"
    )
    assert [predictions[doc_id][0] for doc_id in labels["doc_id"]] == list(is_held_out)
    for quality, doc_ids in labels[is_held_out].groupby("quality")["doc_id"]:
        assert (
            np.mean([predictions[doc_id][1] == quality for doc_id in doc_ids]) >= 0.95
        )

    flipped_labels = labels["quality"].mask(is_held_out, 1 - labels["quality"])
    labels.assign(quality=flipped_labels).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(table_path(sample_dir, "documents"))
    refit_scores = collect_by_id(queries.quality_scores(spark, str(tmp_path)), "score")
    assert [refit_scores[doc_id][0] for doc_id in predictions] == pytest.approx(
        [score for *_, score in predictions.values()], abs=1e-6
    )
