"""Helpers for small test corpora. All texts, names, addresses, numbers and secrets in these tests are synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

_SYLLABLES = "ba ko ri tel mun sha do vex li pra no gu wen ith or ast é ñu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "a b\tc\x0bd\x0ce\rf  g \n",
    "\x00 nul \x00",
    "𝒳 😀 中文 İstanbul ß é   no break   ▁ ▁mark▁ x",
    "<s> </s> <unk> <|endoftext|>x it's",
    "z" * 3000,
    "ab " * 700,
]


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random synthetic words with few duplicates."""
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed: int, count: int = 80) -> str:
    """Generate a text of ``count`` synthetic words, split into sentences and lines."""
    sampled_words = words(seed, count)
    sentences = [
        " ".join(sampled_words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    ]
    return "".join(
        sentence + " \n"[index % 3 == 2] for index, sentence in enumerate(sentences)
    ).strip()


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 2
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).coalesce(
        num_partitions
    )


def collect_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def read_texts(corpus_dir: str) -> list[str | None]:
    """Read the document texts in ``corpus_dir``, ordered by ``doc_id``."""
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def write_corpus(
    output_dir: Path,
    texts: Sequence[str | None] = (),
    labels: Sequence[tuple] = (),
    items: Sequence[str | None] = (),
) -> str:
    """Write the input tables for the corpus queries. Each text is also written as a single-paragraph HTML page."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [
                (doc_id, text, None, "web", text and len(text) or None)
                for doc_id, text in enumerate(texts)
            ],
        ),
        "labels": (
            {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
            labels,
        ),
        "benchmark": (
            {"item_id": long_type, "text": string_type},
            list(enumerate(items)),
        ),
        "pages": (
            {"page_id": long_type, "url": string_type, "html": string_type},
            [
                (page_id, None, text and f"<p>{text}")
                for page_id, text in enumerate(texts)
            ],
        ),
    }
    for table_name, (columns, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def run_sql(corpus_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the documents table in ``corpus_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{corpus_dir}/documents.parquet'"
        )
        return connection.sql(query).to_arrow_table()
