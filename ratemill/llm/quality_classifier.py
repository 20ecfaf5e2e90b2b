"""Train a text quality classifier with positive-unlabelled (PU) learning.

Trusted documents are easy to identify, but representative negatives are not. The corpus is a mixture of both classes,
so its negative-class loss, minus the positives' contribution, estimates the loss on negatives without any negative
labels (du Plessis et al. 2015). A model can overfit by driving this estimate below zero, so it is clamped at zero
(Kiryo et al. 2017):

    risk = prior * loss(positives, +1) + max(0, loss(corpus, -1) - prior * loss(positives, -1))

With logistic loss and a linear model the risk is convex, and Newton's method converges in a few passes. Each pass
aggregates a checkpointed feature table covering all documents. Only the trusted examples are sampled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ratemill.llm.corpus import BlockColumns, require_positive, with_computed_columns
from ratemill.llm.kernels.blocks import to_list_array
from ratemill.llm.kernels.text_features import FEATURES, extract_text_features
from ratemill.llm.steps import CheckpointManager

NUM_WEIGHTS = len(FEATURES) + 1
# Each task returns one small row per pass, so this limits the data collected to the driver.
MAX_AGGREGATION_TASKS = 4_096
# Oversampling factor: the pre-filter keeps about this many times the requested sample size.
SAMPLE_MARGIN = 4
MAX_PASSES = 40
TOLERANCE = 1e-5

# An initial model fitted with this prior ranks the documents; the actual prior is estimated from that ranking.
INITIAL_PRIOR = 0.5
PRIOR_RANGE = (0.01, 0.99)
PRIOR_THRESHOLDS = 100
PRIOR_ERROR_PROBABILITY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Linear model ``weights`` for the ``FEATURES`` and an intercept, and the class prior used to fit them."""

    weights: tuple[float, ...]
    prior: float


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_positives: int = 200_000,
    ridge: float = 0.002,
) -> QualityModel:
    """Fit a model to all ``documents``, using those with a ``doc_id`` in ``trusted`` as positive examples.

    ``prior`` is the fraction of high-quality documents and is estimated if omitted. At most ``max_positives`` trusted
    documents are sampled by hash. ``ridge`` sets the L2 penalty, which decreases as the number of positives grows.

    Null and duplicate ids in ``trusted`` are ignored, but ``documents`` is not deduplicated. If no document is
    trusted, the returned model scores everything 0.5.
    """
    require_positive(max_positives=max_positives, ridge=ridge)
    if prior is not None and not 0 < prior < 1:
        raise ValueError(f"prior must lie between 0 and 1, not {prior}")
    with CheckpointManager("quality-features") as checkpoints:
        featurized = with_computed_columns(
            documents.select("doc_id", "text"),
            "features array<double>",
            _featurize_block,
        )
        corpus = checkpoints.store(featurized.drop("text"))
        positives = _sample_features(
            corpus.join(trusted.select("doc_id").distinct(), "doc_id"), max_positives
        )
        if not len(positives):
            return QualityModel((0.0,) * NUM_WEIGHTS, prior or INITIAL_PRIOR)

        objective, weights = _RiskObjective(
            corpus, positives, ridge / np.sqrt(len(positives))
        ), np.zeros(NUM_WEIGHTS)
        if prior is None:
            weights = objective.minimise(INITIAL_PRIOR, weights)
            prior = _estimate_prior(corpus, positives, weights)
        return QualityModel(tuple(objective.minimise(prior, weights).tolist()), prior)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each document is high quality, based only on its text.

    Null text is scored as an empty string. An existing ``score`` column is replaced; other columns are preserved.
    """
    return with_computed_columns(
        documents, "score double", partial(_score_block, model)
    )


class _LogisticLoss(NamedTuple):
    """Mean logistic loss with its gradient (``slope``) and Hessian (``curvature``) with respect to the weights."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray

    @classmethod
    def of(cls, means: np.ndarray) -> Self:
        return cls(
            means[0],
            means[1 : NUM_WEIGHTS + 1],
            means[NUM_WEIGHTS + 1 :].reshape(NUM_WEIGHTS, NUM_WEIGHTS),
        )


@dataclass(frozen=True)
class _RiskObjective:
    corpus: DataFrame
    positives: np.ndarray
    penalty: float

    def minimise(self, prior: float, weights: np.ndarray) -> np.ndarray:
        """Minimise the risk with Newton's method, halving any step that would increase it."""
        risk, step = self._risk_and_step(prior, weights)
        for _ in range(MAX_PASSES):
            next_risk, next_step = self._risk_and_step(prior, weights + step)
            improvement = risk - next_risk
            if improvement >= 0:
                weights = weights + step
                risk = next_risk
                step = next_step
            else:
                step = step / 2
            if abs(improvement) < TOLERANCE:
                break
        return weights

    def _risk_and_step(
        self, prior: float, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        sample_weight = prior / len(self.positives)
        corpus_means = _corpus_mean(self.corpus, partial(_negative_class_loss, weights))
        pos_loss = _LogisticLoss.of(
            sample_weight * _negative_class_loss(weights, -self.positives)
        )
        neg_loss = _LogisticLoss.of(
            corpus_means - sample_weight * _negative_class_loss(weights, self.positives)
        )
        risk = (
            pos_loss.value
            + max(neg_loss.value, 0.0)
            + self.penalty * weights @ weights / 2
        )

        # Apply the full negative-class correction while that loss stays positive; otherwise scale it to reach zero.
        inv_hessian = np.linalg.inv(
            _LogisticLoss.of(corpus_means).curvature
            + self.penalty * np.eye(NUM_WEIGHTS)
        )
        base_step = -inv_hessian @ (pos_loss.slope + self.penalty * weights)
        correction = inv_hessian @ neg_loss.slope
        scale = (neg_loss.value + neg_loss.slope @ base_step) / max(
            neg_loss.slope @ correction, np.finfo(float).eps
        )
        return risk, base_step - np.clip(scale, 0, 1) * correction


def _sample_features(df: DataFrame, sample_size: int) -> np.ndarray:
    """Return features for the rows with the lowest hashes, pre-filtering because a single task merges the top-k."""
    unit_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    fraction = SAMPLE_MARGIN * sample_size / max(df.count(), 1)
    sampled = (
        df.filter(unit_hash <= fraction)
        .orderBy(unit_hash, "features")
        .limit(sample_size)
    )
    return _to_feature_matrix(sampled.toArrow()["features"].combine_chunks())


def _estimate_prior(
    corpus: DataFrame, positives: np.ndarray, weights: np.ndarray
) -> float:
    """Estimate the class prior as the fraction of the corpus above a score threshold divided by that of the positives.

    This assumes that nearly all high-scoring documents are positive. The threshold is chosen to minimise the upper
    confidence bound of the ratio (Garg et al. 2021).
    """
    thresholds = (
        np.quantile(positives @ weights, np.arange(PRIOR_THRESHOLDS) / PRIOR_THRESHOLDS)
        - 1e-9
    )
    count_fn = partial(_count_above, weights, thresholds)
    corpus_fractions = _corpus_mean(corpus, count_fn)
    positive_fractions = count_fn(positives) / len(positives)
    error_bound = 2 * np.sqrt(
        np.log(4 / PRIOR_ERROR_PROBABILITY) / (2 * len(positives))
    )
    best_index = np.argmin((corpus_fractions + error_bound) / positive_fractions)
    return float(
        np.clip(
            corpus_fractions[best_index] / positive_fractions[best_index], *PRIOR_RANGE
        )
    )


def _corpus_mean(
    corpus: DataFrame, sum_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the results of ``sum_fn`` over all feature batches and divide by the document count."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            np.append(sum_fn(_to_feature_matrix(batch["features"])), len(batch))
            for batch in batches
        )
        if np.ndim(sums):
            yield pa.record_batch({"sums": [sums]})

    partials = (
        corpus.select("features")
        .coalesce(MAX_AGGREGATION_TASKS)
        .mapInArrow(sum_partition, "sums array<double>")
    )
    sums = np.sum([row.sums for row in partials.collect()], axis=0)
    return sums[:-1] / sums[-1]


def _negative_class_loss(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the summed loss, gradient and Hessian as a flat array for :class:`_LogisticLoss`.

    Negate the features to get the positive-class loss.
    """
    logits = features @ weights
    probs = _sigmoid(logits)
    hessian = (features.T * (probs * (1 - probs))) @ features
    return np.concatenate(
        [[np.logaddexp(0, logits).sum()], probs @ features, hessian.ravel()]
    )


def _count_above(
    weights: np.ndarray, thresholds: np.ndarray, features: np.ndarray
) -> np.ndarray:
    return float(len(features)) - np.searchsorted(
        np.sort(features @ weights), thresholds
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, NUM_WEIGHTS)


def _features_with_intercept(block: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([extract_text_features(block["text"]), np.ones(len(block))])


def _featurize_block(block: pa.RecordBatch) -> BlockColumns:
    return {
        "features": to_list_array(
            _features_with_intercept(block).ravel(),
            np.arange(len(block) + 1) * NUM_WEIGHTS,
        )
    }


def _score_block(model: QualityModel, block: pa.RecordBatch) -> BlockColumns:
    return {
        "score": _sigmoid((_features_with_intercept(block) * model.weights).sum(axis=1))
    }
