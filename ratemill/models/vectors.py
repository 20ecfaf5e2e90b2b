"""Build sparse vectors in Spark rows and convert them to dense matrices inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col, collect_list, struct


def collect_sparse_vector(label_col: str, value_col: str) -> Column:
    """Aggregate a group into an array of (label, value) structs. The caller must ensure the label count is bounded."""
    return collect_list(
        struct(col(label_col).alias("label"), col(value_col).alias("value"))
    )


def to_dense_matrix(
    vectors: pa.Array | pa.ChunkedArray, labels: pa.Array
) -> np.ndarray:
    """Return a matrix with one row per sparse vector and one column per label, filling missing values with zero."""
    entries = pc.list_flatten(vectors)
    row_idx = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors).to_numpy()
    )
    matrix = np.zeros((len(vectors), len(labels)))
    col_idx = pc.index_in(pc.struct_field(entries, "label"), labels).to_numpy()
    matrix[row_idx, col_idx] = pc.struct_field(entries, "value").to_numpy()
    return matrix
