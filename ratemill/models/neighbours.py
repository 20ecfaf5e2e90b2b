"""Approximate nearest-neighbour search for base currencies with similar daily moves.

Uses an inverted file (IVF) index: the n profile vectors are clustered into about sqrt(n) cells, and each base probes
only the cells with the nearest centroids. The number of probes depends on the data, so it is calibrated first with an
exact search on a small sample of bases. The same method is used for any number of bases.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    posexplode,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ratemill.models.vectors import to_dense_matrix, collect_sparse_vector
from ratemill.operators.skew import TILE_KEY, replicate_to_tiles
from ratemill.sources.workspace import materialize, ship_package

# Sample size for training the centroids. Raised to the number of cells if that is larger.
TRAINING_BASES = 65_536
TRAINING_PASSES = 8
# Maximum number of profile-to-centroid similarities held in memory at once.
SIMILARITY_BATCH_SIZE = 1 << 22
# Round similarities so that ties do not depend on floating-point summation order within a tile.
SIMILARITY_DIGITS = 10
CALIBRATION_BASES = 256
# Fraction of the calibration sample's neighbours that must be within the tolerance.
TARGET_RECALL = 0.97


def find_similar_currencies(
    moves: DataFrame, neighbours: int = 3, min_moves: int = 20, tolerance: float = 0.05
) -> DataFrame:
    """Return the nearest neighbours by cosine similarity for each base with at least ``min_moves`` non-zero moves.

    Similarities are exact. The search is approximate: nearly all rows are within ``tolerance`` of the true
    neighbour of the same rank.
    """
    spark = moves.sparkSession
    ship_package(spark)
    profiles = (
        moves.where(col("move") != 0)
        .groupBy("base_currency")
        .agg(collect_sparse_vector("end_date", "move").alias("profile"))
        .where(size("profile") >= min_moves)
        .withColumn("draw", xxhash64("base_currency"))
    )
    profiles = materialize(profiles, "profiles")
    move_dates = profiles.select(posexplode("profile.label").alias("position", "day"))
    num_bases, days = move_dates.agg(
        count_if(col("position") == 0), collect_set("day")
    ).first()
    search = _NeighbourSearch(pa.array(sorted(days), pa.date32()), neighbours)

    indexed = _assign_to_cells(profiles, search, math.isqrt(num_bases), tolerance)
    return _top_k_neighbours(
        search.candidates(indexed, indexed), ["base_currency"], neighbours
    ).select("base_currency", "neighbour_rank", "neighbour_currency", "similarity")


@dataclass(frozen=True)
class _NeighbourSearch:
    """Executor-side search steps, run on dense profile matrices with one column per date in ``days``."""

    days: pa.Array
    neighbours: int

    def unit_vectors(self, profiles: pa.Table | pa.RecordBatch) -> np.ndarray:
        matrix = to_dense_matrix(profiles["profile"], self.days)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def place(
        self, profiles: DataFrame, centroids: np.ndarray, num_probes: int
    ) -> DataFrame:
        """Add a ``cells`` column with each profile's nearest cells. The first is its assigned cell."""

        def add_nearest_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = _nearest_centroids(
                    self.unit_vectors(batch), centroids, num_probes
                )
                yield batch.append_column(
                    "cells", pa.array(list(cells), pa.list_(pa.int32()))
                )

        schema = StructType(
            [*profiles.schema, StructField("cells", ArrayType(IntegerType()))]
        )
        return profiles.mapInArrow(add_nearest_cells, schema)

    def candidates(self, queries: DataFrame, indexed: DataFrame) -> DataFrame:
        """Return each query's top matches per tile of its probed cells. ``probe`` is the cell's rank by distance."""

        def search_tile(query_tile: pa.Table, index_tile: pa.Table) -> pa.Table:
            index_tile = index_tile.sort_by("base_currency")
            similarity = (
                self.unit_vectors(query_tile) @ self.unit_vectors(index_tile).T
            ).round(SIMILARITY_DIGITS)
            k = min(self.neighbours + 1, index_tile.num_rows)
            row_idx = np.repeat(np.arange(query_tile.num_rows), k)
            col_idx = np.argsort(-similarity, axis=1, kind="stable")[:, :k].ravel()
            return pa.table(
                {
                    "base_currency": query_tile["base_currency"].take(row_idx),
                    "probe": query_tile["probe"].take(row_idx),
                    "neighbour_currency": index_tile["base_currency"].take(col_idx),
                    "similarity": similarity[row_idx, col_idx],
                }
            ).filter(pc.field("base_currency") != pc.field("neighbour_currency"))

        query_tiles, index_tiles = replicate_to_tiles(
            queries.select(
                "base_currency", "profile", posexplode("cells").alias("probe", "cell")
            ),
            indexed.select("base_currency", "profile", col("cells")[0]).toDF(
                "base_currency", "profile", "cell"
            ),
            "cell",
            "base_currency",
        )
        tiles = query_tiles.groupBy("cell", *TILE_KEY).cogroup(
            index_tiles.groupBy("cell", *TILE_KEY)
        )
        return tiles.applyInArrow(
            search_tile,
            "base_currency string, probe int, neighbour_currency string, similarity double",
        )


def _assign_to_cells(
    profiles: DataFrame, search: _NeighbourSearch, num_cells: int, tolerance: float
) -> DataFrame:
    """Train the centroids, calibrate the probe count on a sample, and add that many nearest cells to each profile."""
    training_sample = (
        profiles.orderBy("draw").limit(max(TRAINING_BASES, num_cells)).toArrow()
    )
    centroids = _train_centroids(search.unit_vectors(training_sample), num_cells)
    calibration_sample = profiles.orderBy(desc("draw")).limit(CALIBRATION_BASES)
    exhaustive_queries = materialize(
        search.place(calibration_sample, centroids, len(centroids)), "sample"
    )
    indexed = materialize(search.place(profiles, centroids, 1), "cells")
    num_probes = _estimate_probe_count(
        search.candidates(exhaustive_queries, indexed), search.neighbours, tolerance
    )
    return materialize(search.place(profiles, centroids, num_probes), "cells")


def _train_centroids(vectors: np.ndarray, num_cells: int) -> np.ndarray:
    """Train centroids with spherical k-means, dropping those of empty clusters."""
    centroids = vectors[:num_cells]
    for _ in range(TRAINING_PASSES if num_cells else 0):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(vectors, centroids, 1)[:, 0], vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return (
        centroids[np.unique(_nearest_centroids(vectors, centroids, 1))]
        if num_cells
        else centroids
    )


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    def search_batch(batch: np.ndarray) -> np.ndarray:
        distance = -(batch @ centroids.T).round(SIMILARITY_DIGITS)
        return (
            distance.argmin(axis=1, keepdims=True)
            if k == 1
            else distance.argsort(kind="stable")[:, :k]
        )

    batches = np.array_split(
        vectors, 1 + len(vectors) * len(centroids) // SIMILARITY_BATCH_SIZE
    )
    return np.concatenate([search_batch(batch) for batch in batches])


def _top_k_neighbours(candidates: DataFrame, keys: list[str], k: int) -> DataFrame:
    similarity_window = Window.partitionBy(*keys).orderBy(
        desc("similarity"), "neighbour_currency"
    )
    ranked = candidates.withColumn(
        "neighbour_rank", row_number().over(similarity_window)
    )
    return ranked.where(col("neighbour_rank") <= k)


def _estimate_probe_count(exact_matches: DataFrame, k: int, tolerance: float) -> int:
    """Estimate the number of probes needed to reach ``TARGET_RECALL`` on the calibration sample."""
    top_k = (
        _top_k_neighbours(exact_matches, ["base_currency", "probe"], k)
        .toArrow()
        .to_pandas()
        .sort_values("probe")
    )
    required_probes = [
        group["probe"][group["similarity"] >= true_similarity - tolerance].iloc[rank]
        + 1
        for _, group in top_k.groupby("base_currency")
        for rank, true_similarity in enumerate(group["similarity"].nlargest(k))
    ]
    # No cell is empty, so k + 1 cells always contain at least k other bases.
    return max(
        int(np.quantile(required_probes or [0], TARGET_RECALL, method="higher")), k + 1
    )
