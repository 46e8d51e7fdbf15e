"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the other tables.
All but the last preserve their input columns, including extra columns of any name. Every stage processes full
texts of any length and treats null text as empty. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.decontamination import mark_contamination
from claimloom.llm.near_duplicates import drop_near_duplicates
from claimloom.llm.packing import pack_documents
from claimloom.llm.personal_data import redact_personal_data
from claimloom.llm.quality_classifier import fit_quality_model, score_quality
from claimloom.llm.queries import (
    DECISION_THRESHOLD,
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    QUALITY_HELD_OUT,
    read_corpus_table,
    with_checksums,
)
from claimloom.llm.tasks import build_and_store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality classifier score is at or above the threshold.

    The score depends only on the text, so duplicate rows get the same result, with or without an id, as do all
    empty texts.
    """
    model = fit_quality_model(
        docs,
        read_corpus_table(spark, sf_dir, "labels").filter(f"NOT {QUALITY_HELD_OUT}"),
    )
    return (
        score_quality(_wrap_rows(docs), model)
        .filter(f"quality >= {DECISION_THRESHOLD}")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Rows that share that id count as one document and are all kept, as are rows with a null id or no words.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose coverage of a benchmark item is at or above the threshold.

    The check depends only on the text, so duplicate rows get the same result, with or without an id.
    Empty texts are kept.
    """
    marked_df = mark_contamination(
        _wrap_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return marked_df.filter("NOT contaminated").select("row.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for redacted texts.

    No rows are dropped, and rows without PII, including those with null text, are unchanged. When spans start
    at the same offset, the longest determines the placeholder.
    """
    redacted_row = F.col("row").withField("text", F.col("redacted_text"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("redacted_text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.size("personal_spans") > 0, redacted_row).otherwise(
        F.col("row")
    )
    return (
        redact_personal_data(_wrap_rows(docs))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks, with their ids, into training sequences.

    Every row is packed, including duplicates; an empty text yields only the end-of-document token. Ties between
    candidate sequences go to the fullest one.
    """
    return with_checksums(pack_documents(docs, PACKING_TOKENIZER, END_OF_DOCUMENT_ID))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet, read by the next stage, and deleted once that stage has been written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (_, last_stage) = stages
        return build_and_store(
            spark, lambda: last_stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest all columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.selectExpr("doc_id", "text", "struct(*) AS row")
