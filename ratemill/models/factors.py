"""Extract common factors from the covariance of daily currency moves using principal component analysis (PCA)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count_distinct,
    get,
    inline,
    lit,
    max_by,
    signum,
    sqrt,
    struct,
    zeroifnull,
)

from ratemill.models.vectors import to_dense_matrix, collect_sparse_vector
from ratemill.sources.workspace import materialize, ship_package

# Factors explaining less than this share of the moves' sum of squares are treated as floating-point noise.
NEGLIGIBLE_VARIANCE_SHARE = 1e-12
AXIS_COLUMNS = (
    "factor_no int, currency_code string, weight double, variance_share double"
)


def compute_market_factors(moves: DataFrame, factors: int = 3) -> DataFrame:
    """Compute the leading factors' target loadings and explained variance shares for ``moves`` against one base.

    Moves form a day-by-currency matrix with missing values set to zero. Spark sums cross products over the longer
    dimension, and only the resulting Gram matrix is decomposed, so its size is bounded by the number of days. Either
    orientation gives the same factors. The number of factors is capped at the number of currencies. Signs are
    normalized so that each factor's largest-magnitude loading is positive.
    """
    cells = materialize(
        moves.select(col("target_currency").alias("currency_code"), "end_date", "move"),
        "moves",
    )
    n_currencies, n_days = cells.agg(
        count_distinct("currency_code"), count_distinct("end_date")
    ).first()
    axes, n_axes = (_axes_by_currency if n_currencies <= n_days else _axes_by_day)(
        cells, n_days, factors
    )
    if n_axes < min(factors, n_currencies):
        axes = axes.unionByName(_zero_variance_axes(cells, axes, n_axes, factors))
    weight = col("weight")
    signed_norm = sqrt(F.sum(weight * weight)) * signum(max_by(weight, F.abs(weight)))
    norms = axes.groupBy("factor_no").agg(signed_norm.alias("length"))
    return axes.join(broadcast(norms), "factor_no").select(
        "factor_no",
        "currency_code",
        (weight / col("length")).alias("loading"),
        "variance_share",
    )


def _axes_by_currency(
    cells: DataFrame, days: int, factors: int
) -> tuple[DataFrame, int]:
    labels, gram, sums = _cross_products(cells, "currency_code", "end_date")
    scatter = gram - np.outer(sums, sums) / max(days, 1)
    axes, n_axes = _leading_axes(
        scatter, np.trace(gram), "currency_code", labels, factors
    )
    return cells.sparkSession.createDataFrame(axes), n_axes


def _axes_by_day(cells: DataFrame, _days: int, factors: int) -> tuple[DataFrame, int]:
    """Compute the factors' daily moves, then project each currency onto them to get its weights."""
    labels, gram, _ = _cross_products(cells, "end_date", "currency_code")
    scatter = gram - gram.mean(axis=0) - gram.mean(axis=1, keepdims=True) + gram.mean()
    axes, n_axes = _leading_axes(scatter, np.trace(gram), "end_date", labels, factors)
    projected = cells.join(
        broadcast(cells.sparkSession.createDataFrame(axes)), "end_date"
    )
    weight = F.sum(col("move") * col("weight")).alias("weight")
    return (
        projected.groupBy("factor_no", "currency_code", "variance_share").agg(weight),
        n_axes,
    )


def _zero_variance_axes(
    cells: DataFrame, axes: DataFrame, n_axes: int, factors: int
) -> DataFrame:
    """Build the remaining zero-variance axes when there are too few days to determine every factor.

    Any directions orthogonal to the existing axes are valid, so they are built from a small subset of currencies.
    """
    codes = cells.select("currency_code").distinct()
    selected_codes = [
        code for (code,) in codes.orderBy("currency_code").limit(factors).collect()
    ]
    known_weights = np.zeros((len(selected_codes), len(selected_codes)))
    for axis in axes.filter(col("currency_code").isin(selected_codes)).collect():
        known_weights[axis.factor_no - 1, selected_codes.index(axis.currency_code)] = (
            axis.weight
        )
    null_space = np.linalg.svd(known_weights).Vh[n_axes:].tolist()
    code_index = (
        array_position(lit(selected_codes), col("currency_code")).cast("int") - 1
    )
    rows = (
        struct(
            lit(factor_no),
            "currency_code",
            zeroifnull(get(lit(weights), code_index)),
            lit(0.0),
        )
        for factor_no, weights in enumerate(null_space, start=n_axes + 1)
    )
    return codes.select(inline(array(*rows).cast(f"array<struct<{AXIS_COLUMNS}>>")))


def _cross_products(
    cells: DataFrame, label_col: str, group_col: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted labels, Gram matrix and column sums of the ``group_col`` by ``label_col`` matrix of moves."""
    ship_package(cells.sparkSession)
    labels = (
        cells.select(label_col).distinct().toArrow()[label_col].combine_chunks().sort()
    )
    totals = (
        cells.groupBy(group_col)
        .agg(collect_sparse_vector(label_col, "move").alias("line"))
        .mapInArrow(partial(_partial_products, labels), "position bigint, total double")
        .groupBy("position")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    products = np.zeros((len(labels) + 1, len(labels)))
    products.flat[totals["position"].to_numpy()] = totals["total"].to_numpy()
    return labels, products[:-1], products[-1]


def _partial_products(
    labels: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((len(labels) + 1, len(labels)))
    for batch in batches:
        block = to_dense_matrix(batch["line"], labels)
        totals += np.vstack([block.T @ block, block.sum(axis=0)])
    yield pa.record_batch({"position": np.arange(totals.size), "total": totals.ravel()})


def _leading_axes(
    scatter: np.ndarray,
    sum_squares: float,
    label_col: str,
    labels: pa.Array,
    factors: int,
) -> tuple[pa.Table, int]:
    """Return the leading principal axes with non-negligible variance, and their count."""
    variances, axes = np.linalg.eigh(scatter)
    top_indices = np.argsort(-variances)[:factors]
    top_indices = top_indices[
        variances[top_indices] > NEGLIGIBLE_VARIANCE_SHARE * sum_squares
    ]
    variance_shares = variances[top_indices] / np.trace(scatter)
    table = pa.table(
        {
            "factor_no": np.repeat(
                np.arange(1, len(top_indices) + 1, dtype=np.int32), len(labels)
            ),
            label_col: labels.take(np.tile(np.arange(len(labels)), len(top_indices))),
            "weight": axes[:, top_indices].T.ravel(),
            "variance_share": np.repeat(variance_shares, len(labels)),
        }
    )
    return table, len(top_indices)
