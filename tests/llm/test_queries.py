"""Compare the corpus reports with reference SQL run in DuckDB and with the ``tokenizers`` library."""

from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from ratemill.llm import queries, sql
from ratemill.sources.tables import table_path
from tests.compare import assert_same_rows
from tests.llm.corpora import collect_by_id, generate_text, write_corpus

SQL_BY_QUERY = {
    queries.repeated_bytes: sql.REPEATED_BYTES_SQL,
    queries.compression_quality: sql.WORD_COUNTS_SQL,
    queries.repeated_lines: sql.REPEATED_LINES_SQL,
    queries.repeated_phrases: sql.REPEATED_PHRASES_SQL,
    queries.near_duplicates: sql.NEAR_DUPLICATES_SQL,
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP_SQL,
}
# These columns depend on text compression, which the reference SQL cannot perform.
NON_SQL_COLUMNS = {
    queries.compression_quality: ("kept", "compression_ratio", "reject_reason")
}


@pytest.fixture(scope="module")
def results(run_side_by_side, sample_dir, corpus, tmp_path_factory):
    short_documents = [
        (doc_id, text) for doc_id, text in corpus if len(text or "") < 10_000
    ]
    benchmark_items = [
        (10, generate_text("licence", 14)),
        (9, generate_text("licence", 3)),
        (1, "na " * 12),
        (2, None),
    ]
    data_dirs = {
        "realistic": sample_dir,
        "awkward": write_corpus(
            tmp_path_factory.mktemp("corpus"), short_documents, benchmark_items
        ),
    }

    def run_spark_and_duckdb(session, case):
        query, data_dir = case[0], data_dirs[case[1]]
        with duckdb.connect() as connection:
            for name in ("documents", "benchmark"):
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
            expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
        return (
            query(session, data_dir).drop(*NON_SQL_COLUMNS.get(query, ())).toArrow(),
            expected,
        )

    return run_side_by_side(run_spark_and_duckdb)


@pytest.mark.parametrize(
    "case",
    [
        (query, dataset)
        for query in SQL_BY_QUERY
        for dataset in ("realistic", "awkward")
    ],
    ids=lambda case: f"{case[0].__name__}-{case[1]}",
)
def test_reports_match_reference_sql(results, case):
    assert_same_rows(*results[case].result())


def test_token_digests_match_reference_tokenizer(spark, sample_dir, tokenizer):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    expected = {}
    for row in pq.read_table(table_path(sample_dir, "documents")).to_pylist():
        token_ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected[row["doc_id"]] = (
            len(token_ids),
            hash_text(",".join(map(str, token_ids))),
            hash_text(decoded),
        )
    assert (
        collect_by_id(
            queries.token_round_trip(spark, sample_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
