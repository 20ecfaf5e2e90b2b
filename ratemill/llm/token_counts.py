"""Maintain exact token counts incrementally as documents are edited, at a cost that scales with the edits.

:func:`build_token_trees` tokenizes a corpus once and returns a regular table that can be persisted.
:func:`apply_edits` produces the next version of that table. Special token literals are treated as plain text. If
``ranks_file`` is ``None``, ``byte_bpe_50k.tiktoken`` is read from the directory set in ``TOKENIZER_DIR``.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tiktoken import Encoding

from ratemill.llm.corpus import BlockColumns, utf8_text, with_computed_columns
from ratemill.llm.kernels.blocks import BLOCK_BYTES, iter_text_blocks
from ratemill.llm.kernels.pre_tokens import BOUNDED_PATTERN
from ratemill.llm.kernels.token_tree import TokenTree
from ratemill.llm.vocabularies import read_ranks
from ratemill.sources.workspace import ship_package

TREE_COLUMNS = "char_sums array<int>, token_sums array<int>, n_tokens bigint"
EDITED_COLUMNS = f"""doc_id bigint, text string, {TREE_COLUMNS},
    n_tokens_before bigint, n_edits bigint, n_reencoded_chars bigint"""
# Approximate memory overhead per row, excluding its text.
ROW_BYTES = 256

BroadcastRanks = Broadcast[dict[bytes, int]]


def build_token_trees(documents: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Add each document's ``n_tokens`` and its segment tree, stored as ``char_sums`` and ``token_sums``.

    Null or empty text has zero tokens. Rows are processed independently, so null ids and duplicate rows need no
    special handling. Other columns are preserved unless an output column has the same name.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    return with_computed_columns(
        documents, TREE_COLUMNS, partial(_build_tree_block, ranks)
    )


def apply_edits(
    trees: DataFrame, edits: DataFrame, ranks_file: str | None = None
) -> DataFrame:
    """Apply ``edits`` and return ``EDITED_COLUMNS`` for every row of ``trees``, re-encoding only the affected leaves.

    An edit has a ``doc_id``, an ``edit_no``, a zero-based character ``position``, the number of characters ``deleted``
    there and the ``inserted`` text. Edits are applied sequentially in ``edit_no`` order. They are streamed, so there is
    no limit on the number of edits per document.

    Null edit fields default to 0 or the empty string. A null ``edit_no`` sorts first, and ties are broken by position,
    deleted length and text. Duplicate edits are each applied, and edits with no matching document are ignored. Rows
    that share an id all receive its edits; rows with a null id receive none. Null text becomes the empty string. No
    other input columns are read or returned.
    """
    spark = trees.sparkSession
    schema = StructType.fromDDL(EDITED_COLUMNS)
    ship_package(spark)
    doc_id = col("doc_id").cast("bigint")
    tree_rows = trees.select(
        doc_id,
        lit(False).alias("is_edit"),
        utf8_text().alias("text"),
        "char_sums",
        "token_sums",
    )
    edit_rows = edits.where(doc_id.isNotNull()).select(
        doc_id,
        lit(True).alias("is_edit"),
        make_valid_utf8(coalesce("inserted", lit(""))).alias("text"),
        "edit_no",
        *(
            zeroifnull(name).cast("bigint").alias(name)
            for name in ("position", "deleted")
        ),
    )
    sorted_rows = (
        tree_rows.unionByName(edit_rows, allowMissingColumns=True)
        .repartition(coalesce("doc_id", xxhash64("text")))
        .sortWithinPartitions(
            "doc_id", "is_edit", "edit_no", "position", "deleted", "text"
        )
    )
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_file))
    return sorted_rows.drop("edit_no").mapInArrow(
        partial(_edit_batches, ranks, to_arrow_schema(schema)), schema
    )


@lru_cache(maxsize=1)
def _make_token_counter(ranks: BroadcastRanks) -> Callable[[str], int]:
    encoding = Encoding(
        "ranks", pat_str=BOUNDED_PATTERN, mergeable_ranks=ranks.value, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


def _build_tree_block(ranks: BroadcastRanks, block: pa.RecordBatch) -> BlockColumns:
    trees = [
        TokenTree.build(text.decode(), _make_token_counter(ranks))
        for text in block["text"].to_pylist()
    ]
    return {
        "char_sums": [tree.chars for tree in trees],
        "token_sums": [tree.tokens for tree in trees],
        "n_tokens": [tree.total for tree in trees],
    }


def _edit_batches(
    ranks: BroadcastRanks, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for block in iter_text_blocks(batch)
        for row in block.to_pylist()
    )
    buffer, buffer_size = [], 0
    for doc_id, doc_rows in groupby(rows, itemgetter("doc_id")):
        for row in _edit_document(doc_id, doc_rows, _make_token_counter(ranks)):
            buffer.append(row)
            buffer_size += len(row["text"]) + ROW_BYTES
            if buffer_size >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _edit_document(
    doc_id: int | None, rows: Iterator[dict], count_tokens: Callable[[str], int]
) -> Iterator[dict]:
    """Apply the edits for one document id and yield its result rows. Tree rows must precede edit rows."""
    pending_trees, n_edits = [], 0
    for row in rows:
        if row["is_edit"]:
            n_edits += 1
            for tree, _ in pending_trees:
                tree.replace(row["position"], row["deleted"], row["text"])
            continue
        tree = TokenTree(row["text"], row["char_sums"], row["token_sums"], count_tokens)
        if doc_id is None:
            yield _build_result_row(doc_id, tree, tree.total, n_edits)
        else:
            pending_trees.append((tree, tree.total))
    yield from (
        _build_result_row(doc_id, tree, n_tokens_before, n_edits)
        for tree, n_tokens_before in pending_trees
    )


def _build_result_row(
    doc_id: int | None, tree: TokenTree, n_tokens_before: int, n_edits: int
) -> dict:
    return {
        "doc_id": doc_id,
        "text": tree.text,
        "char_sums": tree.chars,
        "token_sums": tree.tokens,
        "n_tokens": tree.total,
        "n_tokens_before": n_tokens_before,
        "n_edits": n_edits,
        "n_reencoded_chars": tree.reencoded_chars,
    }
