"""Read the vocabulary files of public byte-level tokenizers."""

import json
import os
from base64 import b64decode
from pathlib import Path

import numpy as np

from ratemill.llm.kernels.speculative_bpe import BytePairCodec

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Limit the file size because the vocabulary is broadcast to every executor. Public vocabularies are a few megabytes.
MAX_VOCABULARY_BYTES = 64 << 20

# Byte-level vocabularies map these bytes to the same code point, and all other bytes to code points from 256 upward.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def read_codec(path: str | None = None) -> BytePairCodec:
    """Load a codec from a byte-level BPE file in the JSON format of the ``tokenizers`` library.

    Files that require features beyond plain byte-level BPE are rejected to avoid producing a different encoding.
    """
    spec = json.loads(_read_vocabulary_file(path, "byte_bpe_50k.json"))
    _require_plain_byte_level(spec)
    vocab = spec["model"]["vocab"]
    non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_decoder = {256 + index: byte for index, byte in enumerate(non_printable_bytes)}
    tokens = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in vocab.items()
    }
    added_tokens = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    tokens |= {token_id: content for content, token_id in added_tokens.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = np.array(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        np.int64,
    ).reshape(-1, 3)
    return BytePairCodec(
        [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
        merges,
        added_tokens,
    )


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a file in ``tiktoken`` format."""
    lines = _read_vocabulary_file(path, "byte_bpe_50k.tiktoken").splitlines()
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _read_vocabulary_file(path: str | None, default_name: str) -> bytes:
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Give a tokenizer file, or name the folder of {default_name} in {TOKENIZER_DIR_ENV_VAR}"
        )
    file = Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    return file.read_bytes()


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE is supported")
