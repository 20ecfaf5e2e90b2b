"""Compare suffix-array deduplication with brute-force window counts, and the column-wise BWT with a suffix sort."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from ratemill.llm.kernels.blocks import TextArray
from ratemill.llm.kernels.column_bwt import (
    NO_SYMBOL,
    SuffixCollection,
    external_suffix_sort,
)
from ratemill.llm.suffix_array_dedup import remove_repeated_bytes
from tests.frames import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents_df, generate_text


def make_collection(strings, max_lcp):
    return SuffixCollection(TextArray.of(pa.array(strings, pa.binary())), max_lcp)


@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=12), min_size=1, max_size=8),
    st.integers(1, 300),
)
def test_column_wise_bwt_and_lcp_match_naive_suffix_sort(texts, max_lcp):
    strings = sorted((text.encode() for text in texts), key=len, reverse=True)
    collection = make_collection(strings, max_lcp)
    bwt = np.empty(0, np.uint8)
    lcp = np.empty(0, collection.prefix_type)
    for column in reversed(range(collection.longest + 1)):
        bwt, lcp = collection.insert_column(column, bwt, lcp)

    rows = sorted(
        (string[start:], index, string[start - 1] if start else NO_SYMBOL)
        for index, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    suffixes = [suffix for suffix, *_ in rows]
    assert bwt.tolist() == [symbol for *_, symbol in rows]
    assert lcp.tolist() == [
        min(max_lcp, len(commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes)
    ]


def test_external_sort_handles_multiple_collections_and_removes_shared_files(tmp_path):
    collections = [
        make_collection([b"abc", b"bc"], 2),
        make_collection([b"mississippi"], 3),
        make_collection([b"abcd"], 1),
    ]
    duplicate_starts = external_suffix_sort(
        collections, LocalFileSystem(), f"{tmp_path}/pass"
    )
    assert [starts.tolist() for starts in duplicate_starts] == [
        [1, 3],
        [1, 2, 4, 5],
        [],
    ]
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("max_group", [128, 3])
def test_removes_all_occurrences_of_duplicate_windows_regardless_of_group_size(
    spark, corpus, max_group
):
    result_df = remove_repeated_bytes(
        make_documents_df(spark, corpus), max_group=max_group
    )
    assert collect_by_id(
        result_df, "removed_spans", "kept_bytes"
    ) == brute_force.deduplicate_bytes(corpus, 200)
    assert result_df.filter("n_bytes <> n_removed + length(kept_bytes)").isEmpty()


@pytest.mark.parametrize("window", [1, 13, 300])
def test_custom_window_sizes_match_brute_force_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(400))) for _ in range(25)]
    rows = list(enumerate([*texts, *(text[5:-5] for text in texts[:8])]))
    result_df = remove_repeated_bytes(make_documents_df(spark, rows), window)
    assert collect_by_id(
        result_df, "removed_spans", "kept_bytes"
    ) == brute_force.deduplicate_bytes(rows, window)


def test_matches_respect_minimum_length_and_document_boundaries(spark):
    first, second, third = (
        generate_text(seed, 100).encode("ascii", "replace").decode()
        for seed in range(3)
    )
    texts = [
        f"<{first[:200]}>",
        f"({first[:200]})",
        f"<{second[:199]}>",
        f"({second[:199]})",
    ]
    result_df = remove_repeated_bytes(
        make_documents_df(
            spark, enumerate([*texts, third[:150], third[150:300], third[:300]])
        )
    )
    assert [
        n_removed
        for _, n_removed in collect_sorted_rows(result_df, "doc_id", "n_removed")
    ] == [200, 200, 0, 0, 0, 0, 0]


def test_duplicate_rows_match_each_other_and_null_id_rows_are_unchanged(spark):
    rows = [
        (1, "repeated row"),
        (1, "repeated row"),
        (1, "same id"),
        (None, "no id here"),
        (2, "no id here"),
    ]
    assert collect_sorted_rows(
        remove_repeated_bytes(make_documents_df(spark, rows), window=6),
        "doc_id",
        "kept_bytes",
    ) == [
        (None, b"no id here"),
        (1, b""),
        (1, b""),
        (1, b"same id"),
        (2, b"no id here"),
    ]
