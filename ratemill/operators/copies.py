"""Deduplicate rows that are delivered more than once."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratemill.sources.workspace import ship_package


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are exact duplicates.

    Spark deduplicates map-side before the shuffle in batch queries but not in streaming ones, where a burst of
    redeliveries would all go to one task. Streaming input is therefore deduplicated within each Arrow batch first.
    """
    if df.isStreaming:
        ship_package(df.sparkSession)
        df = df.mapInArrow(
            partial(_deduplicate_within_blocks, list(keys)), df.schema.toNullable()
        )
    return df.dropDuplicates(list(keys))


def _deduplicate_within_blocks(
    keys: list[str], blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in blocks:
        indexed = pa.table(
            batch.select(keys).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
        )
        first_occurrences = indexed.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        yield batch.take(first_occurrences["_row_min"].combine_chunks())
