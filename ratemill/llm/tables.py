"""Read the corpus tables from a data directory.

- ``documents``: ``doc_id``, ``text``, its length ``n_chars``, and optional columns such as ``lang`` and ``source``.
- ``benchmark``: the ``item_id`` and ``text`` of test items that must be excluded from training data.
- ``labels``: a ``quality`` label of 0 or 1 for a subset of ``doc_id`` values.
- ``conversations``: ``conv_id``, ``turn``, ``role`` and ``text``.
"""

from pyspark.sql import DataFrame, SparkSession

from ratemill.sources.tables import repartition_if_small, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    path = table_path(data_dir, name)
    table = spark.read.parquet(path)
    return repartition_if_small(table, path) if name == "documents" else table
