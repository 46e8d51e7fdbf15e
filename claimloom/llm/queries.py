"""Queries that run each corpus operator with its production parameters on a folder of tables.

The folder contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Where an operator's output is as large as its
input, the query returns a digest.
"""

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm.decontamination import mark_contamination
from claimloom.llm.encoding import decode_ids, encode_texts
from claimloom.llm.main_text import extract_main_text
from claimloom.llm.near_duplicates import find_near_duplicate_groups
from claimloom.llm.packing import SEQUENCE_TOKENS, pack_documents
from claimloom.llm.periodic_runs import collapse_periodic_runs, summarise_runs
from claimloom.llm.personal_data import find_personal_data
from claimloom.llm.personal_patterns import PATTERN_KINDS
from claimloom.llm.quality_classifier import fit_quality_model, score_quality
from claimloom.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules
from claimloom.llm.repeated_passages import remove_repeated_passages
from claimloom.llm.token_counts import count_tokens
from claimloom.llm.toxicity import fit_toxicity, score_toxicity
from claimloom.llm.training import in_fold
from claimloom.llm.whitening import explode_components, fit_whitening, whiten

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3

# Documents whose labels are excluded from each classifier's training, so they can be used for evaluation.
TOXICITY_HELD_OUT = in_fold(2, 4)
QUALITY_HELD_OUT = in_fold(0, 5)

# Tokenizer files relative to TOKENIZER_DIR, and the token id that terminates a packed document.
COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# A repeated passage of this many words is reported even if it has too few bytes to be removed.
PASSAGE_WORDS = 51

_N_BYTES_EXPR = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_toxicity(
        docs,
        read_corpus_table(spark, folder, "labels").filter(f"NOT {TOXICITY_HELD_OUT}"),
    )
    return _select_predictions(
        score_toxicity(docs, model), "toxicity", TOXICITY_HELD_OUT
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's PII pattern matches, plus all spans as 'kind:start:end'."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pattern_spans = f"filter(personal_spans, span -> span.kind IN {PATTERN_KINDS})"
    return find_personal_data(read_corpus_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(personal_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('personal_spans')} AS spans",
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages and return each document's removal statistics and remaining text.

    The digest covers the remaining bytes. In ``kept_text``, partially removed characters become U+FFFD.
    ``n_repeated_words`` counts the words in repeated passages of over 50 words, whether or not they are removed.
    ``has_repeats`` is true if the document contains such a passage or had any bytes removed.
    """

    def total_length_expr(spans: str) -> str:
        return f"aggregate({spans}, 0L, (total, span) -> total + span.end - span.start)"

    return remove_repeated_passages(
        read_corpus_table(spark, folder, "documents"), min_words=PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        _N_BYTES_EXPR,
        f"{total_length_expr('removed_spans')} AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "size(removed_spans) > 0 OR size(repeated_word_spans) > 0 AS has_repeats",
        "make_valid_utf8(string(kept_bytes)) AS kept_text",
        f"{total_length_expr('repeated_word_spans')} AS n_repeated_words",
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum item coverage."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "coalesce(array_max(benchmark_matches.coverage), 0D) AS coverage",
        "array_join(benchmark_matches.item_id, ',') AS items",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counted = count_tokens(
        read_corpus_table(spark, folder, "documents"), COUNTING_TOKENIZER
    )
    return counted.selectExpr(
        "doc_id",
        _N_BYTES_EXPR,
        "n_tokens",
        f"n_tokens > {SEQUENCE_TOKENS} AS over_limit",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out of training."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_quality_model(
        docs,
        read_corpus_table(spark, folder, "labels").filter(f"NOT {QUALITY_HELD_OUT}"),
    )
    return _select_predictions(score_quality(docs, model), "quality", QUALITY_HELD_OUT)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, folder, "documents")
    return with_checksums(
        pack_documents(docs, PACKING_TOKENIZER, END_OF_DOCUMENT_ID)
    ).drop("ids")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(read_corpus_table(spark, folder, "documents"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base metrics and whether it passes the base checks and all rules."""
    return apply_quality_rules(read_corpus_table(spark, folder, "documents")).select(
        "doc_id", *METRIC_COLUMNS, "kept"
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    encoded = encode_texts(
        read_corpus_table(spark, folder, "documents"), ENCODING_TOKENIZER
    )
    return decode_ids(encoded, ENCODING_TOKENIZER).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the whitened value of each valid embedding on each of the top components."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    model = fit_whitening(vectors)
    return explode_components(whiten(vectors, model), model, "vec_id")


def periodic_run_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's periodic run count, its most repetitive run and a digest of the collapsed text."""
    return summarise_runs(
        collapse_periodic_runs(read_corpus_table(spark, folder, "documents"))
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed ``chunks`` so that readers can verify the token ids."""
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _select_predictions(
    scored: DataFrame, score_column: str, held_out_expr: str
) -> DataFrame:
    return scored.selectExpr(
        "doc_id",
        f"{held_out_expr} AS held_out",
        f"{score_column} AS score",
        f"int({score_column} >= {DECISION_THRESHOLD}) AS predicted",
    )
