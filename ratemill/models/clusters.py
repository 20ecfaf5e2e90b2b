"""Cluster base currencies by volatility."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, count, get, lit, var_pop

from ratemill.functions.codes import DEFAULT_TARGETS
from ratemill.functions.rates import rate_for_target
from ratemill.sources.workspace import materialize

# k-means can converge to a poor local optimum, so restart with a new seed if a cluster is empty or the clusters
# explain less than this share of the variance.
MIN_EXPLAINED_SHARE = 0.5
MAX_STARTS = 5


def cluster_currencies(
    moves: DataFrame,
    n_clusters: int = 4,
    min_moves: int = 10,
    targets: Sequence[str] = DEFAULT_TARGETS,
) -> DataFrame:
    """Cluster base currencies with k-means on their mean absolute daily move against each target.

    This separates pegged, managed and volatile currencies. Clusters are numbered in order of increasing volatility.
    """
    points = materialize(_mean_absolute_moves(moves, min_moves, targets), "points")
    feature_cols = points.columns[1:]
    (total_sum_squares,) = points.agg(
        count("*") * sum(map(var_pop, feature_cols))
    ).first()
    if not total_sum_squares:
        return points.withColumn("cluster_no", lit(0))

    features = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        points
    )
    model = _fit_best_kmeans(
        features, n_clusters, (1 - MIN_EXPLAINED_SHARE) * total_sum_squares
    )
    cluster_ranks = np.argsort(
        np.argsort([centroid.sum() for centroid in model.clusterCenters()])
    ).tolist()
    cluster_no = get(lit(cluster_ranks), "prediction")
    return model.transform(features).select(
        *points.columns, cluster_no.alias("cluster_no")
    )


def _mean_absolute_moves(
    moves: DataFrame, min_moves: int, targets: Sequence[str]
) -> DataFrame:
    """Return one feature row per base currency with at least ``min_moves`` moves against every target."""
    abs_moves = {
        f"{code.lower()}_move": rate_for_target(
            col("target_currency"), code, F.abs("move")
        )
        for code in targets
    }
    return (
        moves.groupBy("base_currency")
        .agg(
            *(avg(abs_move).alias(name) for name, abs_move in abs_moves.items()),
            array_min(array(*map(count, abs_moves.values()))).alias("fewest_moves"),
        )
        .filter(col("fewest_moves") >= min_moves)
        .drop("fewest_moves")
    )


def _fit_best_kmeans(
    features: DataFrame, n_clusters: int, max_cost: float
) -> KMeansModel:
    """Return the first model with no empty clusters and a cost within ``max_cost``, or else the best of all runs."""

    def evaluate_fit(model: KMeansModel) -> tuple[int, float]:
        n_empty_clusters = n_clusters - np.count_nonzero(model.summary.clusterSizes)
        return n_empty_clusters, model.summary.trainingCost

    models = []
    for attempt in range(MAX_STARTS):
        # Later attempts use more initialization steps, which helps to sample points very close to a dense cluster.
        models.append(
            KMeans(
                k=n_clusters,
                seed=attempt,
                initSteps=2 + 2 * attempt,
                maxIter=100,
                tol=1e-9,
            ).fit(features)
        )
        if evaluate_fit(models[-1]) <= (0, max_cost):
            break
    return min(models, key=evaluate_fit)
