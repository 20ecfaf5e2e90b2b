"""Key-based upserts of new rows into existing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``: fully replace all rows with a matching key, nulls included, or else insert.

    The operation is idempotent, never deletes a key, and preserves duplicates among unmatched target rows.
    """
    return (
        target.join(updates, list(keys), "left_anti")
        .select(*target.columns)
        .unionByName(updates)
    )
