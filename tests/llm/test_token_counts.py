"""Compare incremental token counts with a full re-encoding of the edited text. All edits are synthetic."""

import random

import pytest
from tiktoken import Encoding

from ratemill.llm.kernels import token_tree
from ratemill.llm.kernels.pre_tokens import PRE_TOKEN_PATTERN
from ratemill.llm.kernels.token_tree import TokenTree
from ratemill.llm.token_counts import apply_edits, build_token_trees
from ratemill.llm.vocabularies import read_ranks
from ratemill.sources.workspace import materialize
from tests.frames import collect_sorted_rows
from tests.llm.corpora import collect_by_id, make_documents_df, generate_text

EDIT_SCHEMA = "doc_id bigint, edit_no int, position int, deleted int, inserted string"
FRAGMENTS = [*"   \n\t\xa0\x1c'.,!。0é日🙂_st", "ll", "the", "ing", "word"]


@pytest.fixture(scope="module")
def count():
    encoding = Encoding(
        "test",
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=read_ranks(),
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text))


@pytest.mark.parametrize("leaf_chars", [1, 5, 40])
def test_tree_sums_are_correct_after_each_edit(count, monkeypatch, leaf_chars):
    monkeypatch.setattr(token_tree, "LEAF_CHARS", leaf_chars)
    rng = random.Random(leaf_chars)
    for _ in range(60):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(80)))
        tree = TokenTree.build(text, count)
        for _ in range(40):
            start = rng.randint(0, len(text))
            n_deleted = rng.choice([0, 0, 1, 3, 30, 1_000])
            inserted = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 2, 100])))
            text = text[:start] + inserted + text[start + n_deleted :]
            tree.replace(start, n_deleted, inserted)
            assert (tree.text, tree.chars[1], tree.total) == (
                text,
                len(text),
                count(text),
            )
        internal_nodes = range(1, len(tree.tokens) // 2)
        assert all(
            tree.tokens[node] == tree.tokens[2 * node] + tree.tokens[2 * node + 1]
            for node in internal_nodes
        )


def test_reencoding_cost_is_bounded_for_sequential_inserts_in_long_text(count):
    tree = TokenTree.build(generate_text(0, 100_000), count)
    for edit_no in range(1_000):
        tree.replace(300_000 + 5 * edit_no, 0, "word ")
    assert tree.total == count(tree.text)
    assert (
        tree.reencoded_chars
        < 1_000 * token_tree.MAX_LEAF_GROWTH * token_tree.LEAF_CHARS
    )


def test_applies_successive_edit_batches_to_materialized_trees(
    spark, corpus, tokenizer
):
    texts = {doc_id: text or "" for doc_id, text in corpus}
    rng = random.Random(0)
    trees_df = build_token_trees(make_documents_df(spark, corpus))
    for _ in range(2):
        edits = []
        for edit_no, doc_id in enumerate(rng.choices(list(texts), k=300)):
            text = texts[doc_id]
            start = rng.randint(0, len(text))
            n_deleted = rng.randrange(50)
            inserted = rng.choice(FRAGMENTS)
            texts[doc_id] = text[:start] + inserted + text[start + n_deleted :]
            edits.append((doc_id, edit_no, start, n_deleted, inserted))
        counts_before = collect_by_id(trees_df, "n_tokens")
        trees_df = materialize(
            apply_edits(trees_df, spark.createDataFrame(edits[::-1], EDIT_SCHEMA)),
            "trees",
        )
        assert collect_by_id(trees_df, "n_tokens_before") == counts_before
    expected = {
        doc_id: (text, len(tokenizer.encode(text))) for doc_id, text in texts.items()
    }
    assert collect_by_id(trees_df, "text", "n_tokens") == expected


def test_counts_tokens_in_long_whitespace_runs(spark, tokenizer):
    texts = [
        " " * 1_500_000 + "x",
        *(
            "\n" * length + suffix
            for length in (1_000, 1_001, 2_002)
            for suffix in ("", "x")
        ),
    ]
    trees_df = build_token_trees(make_documents_df(spark, enumerate(texts)))
    assert collect_by_id(trees_df, "n_tokens") == {
        doc_id: (len(tokenizer.encode(text)),) for doc_id, text in enumerate(texts)
    }


def test_handles_out_of_range_edits_nulls_duplicates_and_unmatched_ids(spark):
    documents_df = make_documents_df(
        spark, [(1, "abc"), (2, "abc"), (3, "x"), (3, "y"), (4, None), (None, "abc")]
    )
    edits = [
        (1, 1, 99, 99, "!"),
        (1, None, None, 1, None),
        (2, 1, -5, -5, "b"),
        (2, 1, -5, -5, "a"),
        (3, 1, 0, 0, "+"),
        (3, 1, 0, 0, "+"),
        (4, 1, 3, 0, "new"),
        (5, 1, 0, 0, "lost"),
        (None, 1, 0, 0, "lost"),
    ]
    edited_df = apply_edits(
        build_token_trees(documents_df), spark.createDataFrame(edits, EDIT_SCHEMA)
    )
    assert collect_sorted_rows(edited_df, "doc_id", "text", "n_edits") == [
        (None, "abc", 0),
        (1, "bc!", 2),
        (2, "baabc", 2),
        (3, "++x", 2),
        (3, "++y", 2),
        (4, "new", 1),
    ]
