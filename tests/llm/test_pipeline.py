"""Test the corpus pipeline with synthetic documents that target each stage."""

import corpus_pipeline
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    replace_random_words,
    write_corpus,
)

FOOTER = "\n" + generate_text("footer", 36)
ARTICLE = generate_text("article", 200, words_per_line=200)
ESSAY = generate_text("essay", 120)
QUESTION = generate_text("question", 15)

DOCUMENTS = {
    1: generate_text(1, 96) + FOOTER,
    2: generate_text(2, 96) + FOOTER,
    3: ARTICLE,
    4: ESSAY,
    10: None,
    11: "too short",
    12: "buy now " * 100,
    20: ESSAY,
    30: ARTICLE,
    31: replace_random_words(ARTICLE, 2, 0),
    40: f"{generate_text(40, 60)} {QUESTION.replace(' ', ', ')} {generate_text(41, 60)}",
}


def test_each_stage_drops_expected_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, DOCUMENTS.items(), [(1, QUESTION)])
    documents_df = make_documents_df(spark, DOCUMENTS.items())
    remaining_ids = set(DOCUMENTS)
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = spark.createDataFrame(
            stage(spark, documents_df, data_dir).toArrow()
        )
        dropped_by_stage[name] = remaining_ids - collect_by_id(documents_df).keys()
        remaining_ids -= dropped_by_stage[name]
    assert dropped_by_stage == {
        "quality_rules": {10, 11, 12},
        "line_dedup": {20},
        "near_dedup": {30, 31},
        "decontamination": {40},
    }


def test_pipeline_writes_tokens_for_cleaned_text(spark, tmp_path, tokenizer):
    data_dir = write_corpus(tmp_path, DOCUMENTS.items(), [(1, QUESTION)])
    corpus_pipeline.main([f"--data={data_dir}", f"--output={data_dir}/tokens"])
    result_df = spark.read.parquet(f"{data_dir}/tokens")
    expected_texts = {1: DOCUMENTS[1], 2: generate_text(2, 96), 3: ARTICLE, 4: ESSAY}
    assert collect_by_id(result_df, "token_ids", "decode_to_text") == {
        doc_id: (tokenizer.encode(text).ids, True)
        for doc_id, text in expected_texts.items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
