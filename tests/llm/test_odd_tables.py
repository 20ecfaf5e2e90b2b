"""Test every operator and stage with empty input, edge-case rows and conflicting column names."""

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from ratemill.llm.bpe import encode_documents
from ratemill.llm.decontamination import find_contamination
from ratemill.llm.line_dedup import remove_repeated_lines
from ratemill.llm.near_dedup import group_near_duplicates
from ratemill.llm.quality_classifier import fit_quality_model, score_quality
from ratemill.llm.quality_rules import judge_quality
from ratemill.llm.substring_dedup import remove_repeated_phrases
from ratemill.llm.suffix_array_dedup import remove_repeated_bytes
from ratemill.llm.tables import read_corpus_table
from ratemill.llm.token_counts import apply_edits, build_token_trees
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_corpus,
)

CONFLICTING_COLUMNS = """note others checksum offset start stop length anchor digest copies node label home signature shingles
    phrases origin features is_edit position n_words N_Removed removed_spans kept kept_text kept_bytes score matches
    contaminated token_ids n_tokens decoded_text char_sums n_shingles a.b `quoted`""".split()

DUPLICATE_TEXT = generate_text("twice", 120)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, DUPLICATE_TEXT),
    (20, DUPLICATE_TEXT),
    (21, DUPLICATE_TEXT),
    (None, generate_text(1, 60)),
    (22, generate_text(2, 200_000)),
]


def edit_all(spark, documents, _):
    edit = {"edit_no": 1, "position": 2, "deleted": 1, "inserted": "x"}
    edits_df = documents.withColumns({name: lit(value) for name, value in edit.items()})
    return apply_edits(build_token_trees(documents), edits_df)


OPERATORS = {
    "repeated bytes": lambda spark, documents, _: remove_repeated_bytes(documents),
    "judge quality": lambda spark, documents, _: judge_quality(documents),
    "repeated lines": lambda spark, documents, _: remove_repeated_lines(documents),
    "score quality": lambda spark, documents, _: score_quality(
        documents, fit_quality_model(documents, documents, 0.5)
    ),
    "edit": edit_all,
    "repeated phrases": lambda spark, documents, _: remove_repeated_phrases(documents),
    "encode": lambda spark, documents, _: encode_documents(documents, decode=True),
    "near duplicates": lambda spark, documents, _: group_near_duplicates(documents),
    "contamination": lambda spark, documents, data_dir: find_contamination(
        documents,
        read_corpus_table(spark, data_dir, "benchmark").withColumn(
            "doc_id", lit("other")
        ),
    ),
}
STEPS = OPERATORS | dict(STAGES)


@pytest.fixture(scope="module")
def results(run_side_by_side, tmp_path_factory):
    data_dir = write_corpus(
        tmp_path_factory.mktemp("odd"), [], [(1, "one"), (None, None)]
    )

    def run_input_variants(session, step_name):
        baseline_df = make_documents_df(session, ROWS)
        conflicting_df = baseline_df.select(
            "*", *(lit("other").alias(column) for column in CONFLICTING_COLUMNS)
        )
        return [
            STEPS[step_name](session, documents, data_dir).toArrow()
            for documents in (baseline_df, conflicting_df, baseline_df.limit(0))
        ]

    return run_side_by_side(run_input_variants)


def to_sorted_rows(table):
    return sorted(table.to_pylist(), key=repr)


@pytest.mark.parametrize("case", STEPS)
def test_handles_conflicting_columns_and_empty_input(results, case):
    baseline, conflicting, empty = results[case].result()
    lowercased = conflicting.rename_columns(
        [name.lower() for name in conflicting.column_names]
    )
    assert to_sorted_rows(lowercased.select(baseline.column_names)) == to_sorted_rows(
        baseline
    )
    assert (empty.num_rows, empty.column_names, empty.schema.types) == (
        0,
        baseline.column_names,
        baseline.schema.types,
    )
    if case in dict(STAGES[:-1]):
        assert conflicting.column_names == ["doc_id", "text", *CONFLICTING_COLUMNS]
        assert {
            value
            for name in CONFLICTING_COLUMNS
            for value in conflicting[name].to_pylist()
        } == {"other"}
        assert {None, 20, 22} <= set(baseline["doc_id"].to_pylist())
    else:
        assert baseline.num_rows == len(ROWS)
