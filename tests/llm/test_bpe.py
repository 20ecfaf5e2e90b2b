"""Tests for byte-pair encoding: parity with the ``tokenizers`` library and encode/decode round trips."""

import json
import random
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemill.llm.bpe import decode_documents, encode_documents
from ratemill.llm.kernels.blocks import TextArray
from ratemill.llm.kernels.speculative_bpe import NONE, BytePairCodec
from ratemill.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, read_codec
from tests.llm.corpora import collect_by_id, make_documents_df

FRAGMENTS = [
    *" \n\t\r\xa0\x85\x1c'!-0٣éß日🙂aSstmd",
    "  ",
    "re",
    "ve",
    "ll",
    "ing",
    "the",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def codec():
    return read_codec()


def encode(codec, texts):
    ids, offsets = codec.encode(TextArray.of(pa.array(texts, pa.string())))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def get_expected_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_reference_tokenizer(codec, tokenizer, texts):
    assert encode(codec, texts) == get_expected_token_ids(tokenizer, texts)


def test_encodes_all_unicode_planes_and_long_words(codec, tokenizer):
    rng = random.Random(0)
    characters = [
        chr(code)
        for code in range(0, sys.maxunicode, 97)
        if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "".join(f"a{character}1 {character}'s" for character in characters),
        "=" * 5_001,
        " " * 5_000 + "x",
    ]
    texts += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("etaoinshr", "0123456789", "ab")
    ]
    assert encode(codec, texts) == get_expected_token_ids(tokenizer, texts)


def test_token_pair_is_compatible_iff_it_round_trips(codec):
    left, right = np.random.default_rng(0).integers(3_000, size=(2, 20_000))
    token_bytes = codec._tokens.to_pylist()
    pairs = np.column_stack([left, right]).tolist()
    expected = [
        [
            token
            for token in codec.merge_alone(token_bytes[a] + token_bytes[b])
            if token != NONE
        ]
        == [a, b]
        for a, b in pairs
    ]
    assert codec.are_compatible(left, right).tolist() == expected
    assert 0 < sum(expected) < len(expected)


def test_falls_back_to_merging_only_when_speculation_fails(monkeypatch):
    tokens = [bytes([byte]) for byte in range(256)] + [b"bc", b"ab", b"abc"]
    merges = np.array(
        [[ord("b"), ord("c"), 256], [ord("a"), ord("b"), 257], [257, ord("c"), 258]]
    )
    small_codec = BytePairCodec(tokens, merges, {})
    merged_words = []

    def spy_on_merge(words):
        merged_words.extend(words.to_arrow().to_pylist())
        return BytePairCodec.merge_side_by_side(small_codec, words)

    monkeypatch.setattr(small_codec, "merge_side_by_side", spy_on_merge)
    assert encode(small_codec, ["abd", "abc", "bcab"]) == [
        [257, ord("d")],
        [ord("a"), 256],
        [256, 257],
    ]
    assert merged_words == [b"abc"]


def test_document_encode_decode_round_trip(spark, tokenizer, corpus):
    texts = {doc_id: text or "" for doc_id, text in corpus}
    encoded_df = encode_documents(make_documents_df(spark, corpus), decode=True)
    expected_ids = get_expected_token_ids(tokenizer, list(texts.values()))
    assert collect_by_id(encoded_df, "token_ids", "n_tokens", "decoded_text") == {
        doc_id: (ids, len(ids), texts[doc_id])
        for doc_id, ids in zip(texts, expected_ids, strict=True)
    }
    decoded_df = decode_documents(encoded_df.select("doc_id", "token_ids"))
    assert collect_by_id(decoded_df, "decoded_text") == {
        doc_id: (text,) for doc_id, text in texts.items()
    }


def test_decoding_matches_reference_tokenizer(spark, tokenizer):
    rng = random.Random(0)
    id_lists = [
        None,
        [],
        [50_256, 10**6, None, -1, 15_496],
        *(rng.choices(range(400), k=20) for _ in range(200)),
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(
            enumerate(id_lists), "doc_id bigint, token_ids array<int>"
        )
    )
    filtered_id_lists = (
        [token for token in ids or () if token not in (None, -1)] for ids in id_lists
    )
    expected = [
        (tokenizer.decode(ids, skip_special_tokens=False),) for ids in filtered_id_lists
    ]
    assert collect_by_id(decoded_df, "decoded_text") == dict(enumerate(expected))


def test_rejects_unsupported_tokenizer_and_unset_tokenizer_dir(
    tokenizer_file, tmp_path, monkeypatch
):
    unsupported_file = tmp_path / "lower_case.json"
    unsupported_file.write_text(
        json.dumps(
            json.loads(tokenizer_file.read_bytes())
            | {"normalizer": {"type": "Lowercase"}}
        )
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        read_codec(str(unsupported_file))
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ValueError, match=TOKENIZER_DIR_ENV_VAR):
        read_codec()
