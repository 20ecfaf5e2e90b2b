"""Shared operator helpers for adding columns to a documents DataFrame."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ratemill.llm.kernels.blocks import iter_text_blocks
from ratemill.sources.workspace import ship_package

# The checksum distinguishes documents that share an ID but have different text.
DOCUMENT_KEY = ("doc_id", "checksum")

BlockColumns = Mapping[str, Sequence | np.ndarray | pa.Array]


def utf8_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_bytes() -> Column:
    return utf8_text().cast("binary")


def document_key(key_columns: Sequence[str] = ()) -> tuple[Column, Column]:
    """Return the ``DOCUMENT_KEY`` columns, read from ``key_columns`` if given and computed otherwise."""
    computed_key = col("doc_id").cast("bigint"), zeroifnull(
        crc32(col("text").cast("string").cast("binary"))
    )
    doc_id, checksum = map(col, key_columns) if key_columns else computed_key
    return doc_id.alias("doc_id"), checksum.alias("checksum")


def select_keyed_texts(df: DataFrame, key_columns: Sequence[str] = ()) -> DataFrame:
    """Select the document key and binary ``text`` for rows with a non-null ID."""
    return df.where(col("doc_id").isNotNull()).select(
        *document_key(key_columns), text_bytes().alias("text")
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{uuid4().hex}"


def with_computed_columns(
    df: DataFrame,
    output_ddl: str,
    compute_fn: Callable[[pa.RecordBatch], BlockColumns],
    **inputs: Column,
) -> DataFrame:
    """Apply ``compute_fn`` to each block of documents and add the columns declared in ``output_ddl``.

    Each block contains binary ``text`` and any additional ``inputs``. No other columns leave the JVM, and only
    the declared output columns are sent back.
    """
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def compute_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_text_blocks(pa.RecordBatch.from_struct_array(batch)):
                outputs = compute_fn(block)
                yield pa.StructArray.from_arrays(
                    [pa.array(outputs[f.name], f.type) for f in fields], fields=fields
                )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on its result.
    compute_udf = arrow_udf(compute_blocks, schema).asNondeterministic()
    input_struct = struct(
        *(
            value.alias(name)
            for name, value in ({"text": text_bytes()} | inputs).items()
        )
    )
    result_col = temp_column_name()
    result_df = df.withColumn(result_col, compute_udf(input_struct))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def with_annotation(
    df: DataFrame, annotations_df: DataFrame, name: str, key_columns: Sequence[str] = ()
) -> DataFrame:
    """Left join the ``note`` column as ``name``. ``annotations_df`` must be unique on ``DOCUMENT_KEY``."""
    right_id_col = temp_column_name()
    right_checksum_col = temp_column_name()
    doc_id, checksum = document_key(key_columns)
    renamed_df = annotations_df.select(*DOCUMENT_KEY, "note").toDF(
        right_id_col, right_checksum_col, name
    )
    join_condition = (doc_id == col(right_id_col)) & (
        checksum == col(right_checksum_col)
    )
    return df.join(renamed_df, join_condition, "left").drop(
        right_id_col, right_checksum_col
    )


def pack_columns(df: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and an ``others`` struct that protects all columns but ``text`` from overwrites."""
    other_columns = [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() != "text"
    ]
    return df.select("doc_id", "text", struct(*other_columns).alias("others"))


def unpack_columns(
    df: DataFrame, original_df: DataFrame, overrides: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns of ``original_df``, applying ``overrides`` keyed by lowercase column name."""
    values = {"text": col("text")} | dict(overrides or {})
    return df.select(
        *(
            values.get(name.lower(), col("others")[name]).alias(name)
            for name in original_df.columns
        )
    )


def filter_documents(
    df: DataFrame, annotate_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter by ``condition`` on the output of ``annotate_fn``, restoring the input columns even if names collide."""
    return unpack_columns(annotate_fn(pack_columns(df)).where(condition), df)


def require_positive(**parameters: float) -> None:
    for name, value in parameters.items():
        if value <= 0:
            raise ValueError(f"{name} must be positive, not {value}")
