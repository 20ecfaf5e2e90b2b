"""Small test corpora. All text is synthetic, and the malformed samples are intentional."""

import random
from collections.abc import Iterable
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ré su tan vor ße qui el dra on ish pe wy".split()
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
FREQUENCIES = [1 / (rank + 10) for rank in range(len(VOCABULARY))]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "\t \v\f\r\n",
    "one",
    "\x00",
    "nul\x00in\x00side and\xa0other spaces\x1c\x85 stay",
    "ÀÉÎ İstanbul STRASSE 日本語のテキスト 🙂🙂",
    "a" * 3_000,
    "na " * 2_000,
    "x\n" * 500,
]


def generate_text(seed: object, num_words: int, words_per_line: int = 12) -> str:
    """Generate text with Zipf-like word frequencies, in which long phrases do not repeat by chance."""
    words = random.Random(str(seed)).choices(VOCABULARY, FREQUENCIES, k=num_words)
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    words = text.split(" ")
    rng = random.Random(str(seed))
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"changed{rng.randrange(10**9)}"
    return " ".join(words)


def make_corpus_with_duplicates() -> list[Document]:
    """Build a corpus of edge cases, exact and near duplicates, shared passages and a very long text, with random IDs."""
    original = generate_text("original", 300)
    licence = generate_text("licence", 60)
    long_text = generate_text("long", 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[original] * 3,
        original.replace(" ", "  \t"),
        original.upper(),
        *(
            replace_random_words(original, num_edits, num_edits)
            for num_edits in (1, 3, 8, 20)
        ),
        *(
            f"{generate_text(('head', n), 30 + n)}\n{licence}\n{generate_text(('tail', n), 70 - n)}"
            for n in range(40)
        ),
        *(f"{licence[: 170 + 3 * n]}{n}" for n in range(20)),
        f"{generate_text('twice', 48)}\n" * 2,
        f"{generate_text('period', 7)} " * 40,
        long_text,
        f"{long_text[500_000:501_000]}\n{long_text[-400:]}",
        *(generate_text(("clean", n), 20 * n) for n in range(1, 15)),
    ]
    doc_ids = random.Random(0).sample(range(-50, 1_000), len(texts))
    return list(zip(doc_ids, texts, strict=True))


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, "doc_id"))


def make_benchmark_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, "item_id"))


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    table = df.select("doc_id", *columns).toArrow()
    rows_by_id = {
        doc_id: tuple(values)
        for doc_id, *values in zip(*table.to_pydict().values(), strict=True)
    }
    assert len(rows_by_id) == table.num_rows
    return rows_by_id


def write_corpus(
    output_dir: Path, documents: Iterable[Document], benchmark: Iterable[Document]
) -> str:
    pq.write_table(
        _to_arrow_table(documents, "doc_id"), output_dir / "documents.parquet"
    )
    pq.write_table(
        _to_arrow_table(benchmark, "item_id"), output_dir / "benchmark.parquet"
    )
    return str(output_dir)


def _to_arrow_table(rows: Iterable[Document], id_column: str) -> pa.Table:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
