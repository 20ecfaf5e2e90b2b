"""Byte-level BPE encoding and decoding that exactly matches the ``tokenizers`` library.

No shuffle is required. The vocabulary is broadcast after a size check, and each task encodes its documents in
blocks using :mod:`ratemill.llm.kernels.speculative_bpe`. ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in
the directory specified by ``TOKENIZER_DIR``.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, size

from ratemill.llm.corpus import BlockColumns, with_computed_columns
from ratemill.llm.kernels.blocks import TextArray, to_list_array, lengths_to_offsets
from ratemill.llm.kernels.speculative_bpe import NONE, BytePairCodec
from ratemill.llm.vocabularies import read_codec


def encode_documents(
    df: DataFrame, tokenizer_file: str | None = None, decode: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. If ``decode`` is set, also add ``decoded_text`` in the same pass.

    No extra tokens, truncation or padding are applied. Special tokens that appear in the text map to their IDs.

    Null or empty text produces no tokens and decodes to an empty string. Rows are encoded independently, so null IDs
    and duplicates need no special handling. Other columns are preserved unless an output column has the same name.
    """
    codec = df.sparkSession.sparkContext.broadcast(read_codec(tokenizer_file))
    output_ddl = (
        "token_ids array<int>, decoded_text string"
        if decode
        else "token_ids array<int>"
    )
    encoded_df = with_computed_columns(
        df, output_ddl, partial(_encode_block, codec, decode)
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


def decode_documents(
    encoded_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded_text`` column.

    Null arrays are treated as empty, and null or unknown IDs are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """
    codec = encoded_df.sparkSession.sparkContext.broadcast(read_codec(tokenizer_file))
    token_ids = coalesce(col("token_ids").cast("array<bigint>"), array())
    return with_computed_columns(
        encoded_df, "decoded_text string", partial(_decode_block, codec), text=token_ids
    )


def _encode_block(
    codec: Broadcast[BytePairCodec], decode: bool, block: pa.RecordBatch
) -> BlockColumns:
    token_ids, offsets = codec.value.encode(TextArray.of(block["text"]))
    decoded = {"decoded_text": codec.value.decode(token_ids, offsets)} if decode else {}
    return {"token_ids": to_list_array(token_ids, offsets)} | decoded


def _decode_block(
    codec: Broadcast[BytePairCodec], block: pa.RecordBatch
) -> BlockColumns:
    token_ids = block["text"].flatten().fill_null(NONE)
    lengths = pc.list_value_length(block["text"])
    return {
        "decoded_text": codec.value.decode(
            token_ids.to_numpy(), lengths_to_offsets(lengths.to_numpy())
        )
    }
